"""Write pages as WARC archives and read them back in chunks of bounded size."""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.llm.common import read, stored
from taplist.session import scratch_dir

CHUNK_BYTES = 1 << 20
REVISIT_BYTES = 1000  # smaller payloads are stored each time
FILE_BYTES = 1 << 26
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2020-01-01T00:00:00Z"  # pages carry no time of their own, and archives should not differ between runs


def _digest(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record_head(page_id, url: str | None, size: int, digest: str, refers_to) -> bytes:
    """Headers of a record and of the HTTP message in it; a revisit has no payload, but still names its size and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {_DATE}",
             "WARC-Target-URI: " + "".join((url or "urn:unknown").split()), f"WARC-Payload-Digest: {_digest(digest)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else size)}"]
    lines += [f"X-Page-ID: {page_id}"] if page_id is not None else []
    lines += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: {record_id(refers_to)}", f"X-Refers-To-Page: {refers_to}"] if revisit else []
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload a page with a larger id also has."""
    facts = pages.select("page_id", F.octet_length("html").alias("size"), F.sha1(F.col("html").cast("binary")).alias("digest")).where(F.col("size") >= REVISIT_BYTES)
    facts = stored(facts, "payload-digests")
    latest = stored(facts.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    return facts.join(latest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to WARC files in ``folder``; returns ``path, records``.

    Of pages with the same payload of at least ``REVISIT_BYTES``, the one with the largest id
    is stored and the others are revisits of it.  A null payload is empty.  Each record is a gzip
    member of its own, compressed chunk by chunk.  A repeated task writes files of its own, and only those of the successful
    attempt are listed, so read what the result lists.
    """
    repeats = stored(repeated_payloads(pages), "revisits").select(F.col("page_id").alias("_page"), "digest", "refers_to")
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.join(repeats, (F.col("page_id") == F.col("_page")) & (F.sha1("payload") == F.col("digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, written, done = None, None, 0, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                if out is None:
                    path, written = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                body = memoryview(payload.as_buffer() or b"")
                member = zlib.compressobj(3, zlib.DEFLATED, 31)
                out.write(member.compress(record_head(page_id, url, len(body), sha1(body).hexdigest(), refers_to)))
                for start in range(0, len(body) if refers_to is None else 0, CHUNK_BYTES):
                    out.write(member.compress(body[start : start + CHUNK_BYTES]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                written += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    done.append((path, written))
                    out = None
        if out is not None:
            out.close()
            done.append((path, written))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return stored(rows.drop("_page", "digest").mapInArrow(write, "path string, records long"), "archive-files")


class _Members:
    """Bytes of a file of gzip members, read as a stream and never held whole."""

    def __init__(self, file):
        self.file, self.raw, self.text, self.member = file, b"", bytearray(), zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.member.eof:
            self.raw, self.member = self.member.unused_data, zlib.decompressobj(31)
        self.raw = self.raw or self.file.read(1 << 18)
        if not self.raw:
            return False
        self.text += self.member.decompress(self.raw, CHUNK_BYTES)
        self.raw = self.member.unconsumed_tail
        return True

    def take(self, size: int) -> bytes:
        while len(self.text) < size:
            if not self._more():
                raise EOFError("the archive ends inside a record")
        part = bytes(self.text[:size])
        del self.text[:size]
        return part

    def head(self) -> dict[str, str] | None:
        """The next block of header lines, by lower-case name; None at the end of the file."""
        while (end := self.text.find(b"\r\n\r\n")) < 0:
            if not self._more():
                return None
        lines = self.take(end + 4).decode().split("\r\n")
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:] if line)} | {"first": lines[0]}


def read_records(file, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """``(headers, http headers, chunk number, data, digest so far, last)`` for each chunk of each record's payload; an empty payload is one empty chunk."""
    source = _Members(file)
    while (head := source.head()) is not None:
        http = source.head()
        size = int(http["content-length"]) if head["warc-type"] == "response" else 0
        so_far, number = sha1(), 0
        while True:
            data = source.take(min(chunk_bytes, size))
            size -= len(data)
            so_far.update(data)
            yield head, http, number, data, so_far.hexdigest(), not size
            number += 1
            if not size:
                break
        source.take(4)


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The payloads of archive files (``path``) as one row per record and chunk.

    ``page_id, record_type, refers_to, payload_bytes`` and ``payload_digest`` (of the whole payload, as the record names it) repeat for each chunk;
    ``chunk``, ``data`` and ``digest`` (SHA-1 of the payload up to this chunk) are its own, and ``last`` marks the final one.
    No payload is ever held whole, however large.  A payload that does not match its record's digest is an error.
    """
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "chunk", "digest", "last", "data"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.string(), pa.bool_(), pa.binary()]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names=names)

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for head, http, number, data, digest, last in read_records(file, chunk_bytes):
                    whole = base64.b32decode(head["warc-payload-digest"][5:]).hex()
                    if last and head["warc-type"] == "response" and digest != whole:
                        raise ValueError(f"{path}: the payload of {head['warc-record-id']} does not match its digest")
                    ids = [int(head[k]) if k in head else None for k in ("x-page-id", "x-refers-to-page")]
                    rows.append((ids[0], head["warc-type"], ids[1], int(http["content-length"]), whole, number, digest, last, data if with_data else None))
                    held += len(data) + 500
                    if held > 4 * CHUNK_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, chunk int, digest string, last boolean, data binary"
    paths = files.select("path").repartition(max(1, files.count()), "path")
    return paths.mapInArrow(chunks, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and report the records as they read back."""
    target = scratch_dir(spark, "archives")
    files = write_archives(read(spark, folder, "pages"), target if target.startswith("file:") or "://" in target else f"file://{target}")
    return read_chunks(files, with_data=False).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
