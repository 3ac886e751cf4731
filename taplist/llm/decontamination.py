"""Benchmark passages inside documents, found by an exact set join on rare word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.llm.common import read, stored

WINDOW = 10
SHINGLE = 3
_FILTER_BITS = (22, 28)  # least and greatest size of the scan's filter, as powers of two: 0.5 to 32 MiB

# Only 0-9, a-z and everything beyond ASCII belong to words; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ single[k : len(single) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Every window of an item with its words and shingle hashes: ``item_id, window, words, size, shingles``.

    A window is ``window`` consecutive words; a shorter item is one window.
    Items without words have none.  Windows shorter than a shingle have their
    whole as the only shingle.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                size = min(len(words), window)
                for start in range(len(words) - size + 1 if words else 0):
                    part = words[start : start + size]
                    rows.append((item, b" ".join(part).decode(), size, shingle_hashes(part, min(size, shingle)).view(np.int64)))
            columns = zip(*rows) if rows else [[], [], [], []]
            kinds = (pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["item_id", "words", "size", "shingles"])

    texts = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    found = texts.mapInArrow(cut, "item_id string, words string, size int, shingles array<long>")
    return stored(found.withColumn("window", F.monotonically_increasing_id()), "benchmark-windows")


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """A filter over shingle hashes, with at least sixteen bits for each shingle until it has its greatest size.

    From then on, more shingles only let more candidates through to the join.  Tasks put the filter together in parts.
    """
    least, greatest = _FILTER_BITS
    bits = min(max((16 * shingles.count()).bit_length(), least), greatest)
    place = F.col("shingle").bitwiseAND((1 << bits) - 1) + 1  # the bitmap functions count from one
    parts = shingles.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for part in parts.collect():
        held = np.frombuffer(part["bits"], np.uint8)
        bitmap[(part["part"] - 1) * len(held) :][: len(held)] = held
    return bitmap


def _passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return np.flatnonzero(bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def _frequencies(texts: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """How often each benchmark shingle (and any that shares its filter bit) occurs in all documents."""
    bitmap = _bitmap(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for text in batch.column(0).to_pylist():
                words = words_of(text)
                found += [h[_passes(bitmap, h)] for h in (shingle_hashes(words, n) for n in sizes)]
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))], names=["shingle", "n"])

    return texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, prefixes: DataFrame, sizes: list[int], window: int) -> DataFrame:
    """One row per document: its words counted, and each occurrence of a prefix shingle with the words around it."""
    bitmap = _bitmap(prefixes)
    found = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits = [], []
            for text in batch.column(1).to_pylist():
                words, own = words_of(text), []
                for n in sizes:
                    hashes = shingle_hashes(words, n)
                    for at in _passes(bitmap, hashes).tolist():
                        start = max(0, at - window + n)
                        own.append((int(hashes[at].view(np.int64)), at, at - start, b" ".join(words[start : at + window]).decode()))
                counts.append(len(words))
                hits.append([dict(zip(("shingle", "at", "lead", "around"), x)) for x in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, found)], names=["doc_id", "n_words", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(scan, f"doc_id {kind}, n_words long, found array<struct<shingle:long,at:int,lead:int,around:string>>")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "prefix-hits")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Per document row: ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``.

    A benchmark window can only occur where all its shingles do, so it is
    looked up by one of them: the rarest in the documents (its prefix).  Each
    occurrence of that shingle fixes where the window would start; windows that
    would begin before or end after the document are passed over, and the
    rest are compared word by word.  A document word is hit if an occurring
    window covers it.  Null and empty texts have no words.
    """
    windows = benchmark_windows(benchmark, window, shingle)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    parts = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = sorted(min(r["size"], shingle) for r in windows.select(F.least("size", F.lit(shingle)).alias("size")).distinct().collect())
    frequency = stored(_frequencies(texts, parts, sizes), "shingle-counts")
    rarest = parts.join(frequency, "shingle").groupBy("window").agg(F.min(F.struct("n", "shingle", "offset")).alias("p"), F.count("*").alias("known"))
    prefixes = windows.join(rarest, "window").where(F.col("known") == F.size("shingles"))
    prefixes = stored(prefixes.select("item_id", "words", "size", "p.shingle", "p.offset"), "prefixes")
    rows = _candidates(texts, prefixes, sizes, window)
    hits = rows.select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*")
    start = F.col("at") - F.col("offset")
    same = F.slice(F.split("around", " "), F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1, F.col("size"))
    inside = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    found = hits.alias("h").join(prefixes.alias("p"), (F.col("h.shingle") == F.col("p.shingle")) & inside & (F.array_join(same, " ") == F.col("words")))
    spans = found.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(start.alias("a"), (start + F.col("size")).alias("b")))).alias("spans"),
                                     F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, s: F.struct(
        F.greatest(done["end"], s["b"]).alias("end"), (done["n"] + F.greatest(s["b"] - F.greatest(s["a"], done["end"]), F.lit(0))).alias("n")))
    spans = spans.select("row", covered["n"].cast("long").alias("n_hit"), "item_ids")
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.drop("found").join(spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        items.alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, with a digest of the items' ids."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark window; all columns stay as they are.

    Whether a document is dropped depends on its text alone, so texts are matched by digest and ids may be null or repeated.
    """
    digest = F.sha2(docs["text"].cast("binary"), 256)
    found = contamination(docs.select(digest.alias("doc_id"), "text"), benchmark).where("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(stored(found, "contaminated"), digest == F.col("_hit"), "left_anti")
