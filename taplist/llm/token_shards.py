"""Tokenise documents into shards in a shuffled, reproducible training order."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.llm.common import read, stored
from taplist.session import scratch_dir

STRIDE = 4096  # sequences per shard
_MOST_TASKS = 20_000  # beyond as many shards, a task writes several that follow each other
RANKS = "byte_bpe_50k.tiktoken"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMO = 250_000  # words whose tokens a worker remembers


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1: a four-round Feistel network on the next even number of bits.

    Results beyond the range are fed back until they fall inside (cycle
    walking), so the result is again a permutation of 0..n-1.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ mixed >> np.uint64(32) & low
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


class Tokenizer:
    """Byte-level BPE whose token ids fit two bytes; remembers the tokens of frequent words."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end = len(table)  # the free id after the vocabulary ends a sequence
        self.coder = tiktoken.Encoding("shards", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={})
        self.words: dict[str, bytes] = {}

    def _tokens(self, text: str) -> bytes:
        return np.array(self.coder.encode_ordinary(text), dtype="<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids, two bytes each, low byte first.

        The vocabulary's pattern never joins a word to what precedes its space,
        so words are encoded one by one unless white space is doubled.
        """
        first, *rest = text.split(" ")
        if not all(rest) or any(w[-1:].isspace() for w in (first, *rest)):
            return self._tokens(text)
        out = [self._tokens(first)]
        for word in rest:
            known = self.words.get(word)
            if known is None:
                known = self._tokens(" " + word)
                if len(self.words) < _MEMO:
                    self.words[word] = known
            out.append(known)
        return b"".join(out)


_loaded: dict[int, Tokenizer] = {}


def _tokenizer(ranks: bytes) -> Tokenizer:
    """One tokenizer per worker process, kept between tasks."""
    key = hash(ranks)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizer(ranks)
    return _loaded[key]


def _slots(texts: DataFrame, key: int) -> tuple[DataFrame, int]:
    """``texts`` with each row's place in the permuted order, and their number.

    Rows are numbered by scan partition: their counts (one number per task)
    give the offsets, as a row's index within its partition is known in the scan.
    """
    numbered = texts.withColumn("index", F.monotonically_increasing_id())
    counts = {r["part"]: r["count"] for r in texts.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    parts = max(counts, default=0) + 1
    sizes = np.array([counts.get(p, 0) for p in range(parts)])
    before, total = np.cumsum(sizes) - sizes, int(sizes.sum())

    @F.arrow_udf("long")
    def slot(index: pa.Array) -> pa.Array:
        i = index.to_numpy(zero_copy_only=False)
        return pa.array(permuted(before[i >> 33] + (i & (1 << 33) - 1), total, key))

    return numbered.withColumn("slot", slot("index")).drop("index"), total


def write_shards(docs: DataFrame, folder: str, ranks: bytes, key: int = 1, stride: int = STRIDE, text_col: str = "text") -> DataFrame:
    """Write one token sequence per row of ``docs`` to ``folder``; returns where each went.

    A keyed permutation gives every sequence a global slot, and shard ``k`` holds
    slots ``k * stride`` to ``(k + 1) * stride - 1`` in order.  ``shard-k.bin`` has their tokens
    (two bytes each, an end token after each sequence), ``shard-k.idx`` the
    ``stride + 1`` bounds in tokens (eight bytes each).  A reader therefore finds any slot
    by arithmetic, reads on sequentially, and resumes from a slot number alone.

    A shard is written under a name of its own and then renamed, so a repeated
    task leaves the same shard once.  ``docs`` must be a table or files, whose scan
    gives the same rows again; a source that changes meanwhile is an error.
    Null and empty texts become a lone end token.  Columns: ``doc_id, slot, shard, start, n_tokens``.
    """
    texts, total = _slots(docs.select("doc_id", F.col(text_col).alias("text")), key)
    kind = docs.schema["doc_id"].dataType.simpleString()
    shards = max(1, -(-total // stride))
    run = -(-shards // _MOST_TASKS)  # shards per task

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        tokenizer, shard, out, bounds = _tokenizer(ranks), None, None, []
        end = tokenizer.end.to_bytes(2, "little")

        def close() -> None:
            if out is not None:
                out.close()
                with store.open_output_stream(f"{temporary}.idx") as index:
                    index.write(np.array(bounds, dtype="<u8").tobytes())
                for suffix in ("bin", "idx"):
                    store.move(f"{temporary}.{suffix}", f"{root}/shard-{shard:08d}.{suffix}")

        for batch in batches:
            starts, sizes = [], []
            for text, slot in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if slot // stride != shard:
                    close()
                    shard, bounds = slot // stride, [0]
                    temporary = f"{root}/writing-{shard:08d}-{os.urandom(6).hex()}"
                    out = store.open_output_stream(f"{temporary}.bin")
                tokens = tokenizer.encode(text or "") + end
                out.write(tokens)
                starts.append(bounds[-1])
                sizes.append(len(tokens) // 2)
                bounds.append(bounds[-1] + sizes[-1])
            slots = batch.column(2)
            shard_ids = pa.array(slots.to_numpy() // stride)
            yield pa.RecordBatch.from_arrays([batch.column(0), slots, shard_ids, pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "slot", "shard", "start", "n_tokens"])
        close()

    fs_store, fs_root = fs.FileSystem.from_uri(folder)
    fs_store.create_dir(fs_root, recursive=True)
    dealt = texts.repartitionById(-(-shards // run), (F.col("slot") / (stride * run)).cast("int")).sortWithinPartitions("slot")
    written = stored(dealt.mapInArrow(write, f"doc_id {kind}, slot long, shard long, start long, n_tokens long"), "shard-index")
    seen = written.agg(F.count("*").alias("n"), F.sum("slot").alias("sum")).first()
    if seen["n"] != total or (seen["sum"] or 0) != total * (total - 1) // 2:
        raise RuntimeError("the documents changed while they were written; write them to a table first")
    return written


def read_sequence(folder: str, slot: int, stride: int = STRIDE) -> np.ndarray:
    """The token ids of one slot, read from its shard."""
    store, root = fs.FileSystem.from_uri(folder)
    name = f"{root}/shard-{slot // stride:08d}"
    with store.open_input_file(f"{name}.idx") as index:
        index.seek(slot % stride * 8)
        start, end = np.frombuffer(index.read(16), "<u8").tolist()
    with store.open_input_file(f"{name}.bin") as data:
        data.seek(2 * start)
        return np.frombuffer(data.read(2 * (end - start)), "<u2")


def load_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file of the tokenizer, from ``folder`` or else the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def shard_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write shards of ``docs`` to a new folder under the shared checkpoint folder and return their index."""
    folder = scratch_dir(docs.sparkSession, "token-shards")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return write_shards(docs, folder, load_ranks(tokenizers)).withColumn("folder", F.lit(folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and size in tokens of every document, after writing all of them."""
    return shard_documents(read(spark, folder, "documents"))
