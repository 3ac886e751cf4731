"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taplist.llm.common import connected_components, read, stored

BITS = 64
WORDS = 4
MAX_BITS = 4
LARGEST_BUCKET = 4096  # larger buckets go by shared neighbours instead of comparisons

# Number of ones at each bit position, for every value of one byte.
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """Majority of the bits of all shingle hashes (XXH64, seed 42); zero for a text without words.

    Words are separated by ASCII white space and only A-Z are lower-cased.  A
    text shorter than one shingle counts as a single shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, sizes = b" ".join(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    last = max(len(tokens) - words, 0)
    spans = zip((ends - sizes)[: last + 1].tolist(), ends[-last - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("jv,vb->jb", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), _ONES).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits in a long; one row per input row."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(prints, T.StructType([texts.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def segment_masks(max_bits: int) -> list[int]:
    """The fewest segments of which one differs in at most one bit whenever the whole differs in ``max_bits``."""
    n = max_bits // 2 + 1
    edges = [BITS * k // n for k in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def variant_masks(max_bits: int) -> list[int]:
    """Every segment with one of its bits left out."""
    return [segment & ~(1 << bit) for segment in segment_masks(max_bits) for bit in range(BITS) if segment >> bit & 1]


def _first_shared(x: np.ndarray, max_bits: int) -> np.ndarray:
    """The mask of the first variant in which two fingerprints agree, given their differing bits."""
    out = np.zeros_like(x)
    for segment in map(np.uint64, reversed(segment_masks(max_bits))):
        part = x & segment
        lowest = segment & (~segment + np.uint64(1))
        out = np.where(np.bitwise_count(part) <= 1, segment & ~np.where(part == 0, lowest, part), out)
    return out


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as the pairs (a, b), with one pair per node at most: node and smallest node reached."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _compare(masks: np.ndarray, keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs among sorted rows that share mask and key; a pair counts in its first shared variant only."""
    same = (masks[1:] == masks[:-1]) & (keys[1:] == keys[:-1])
    left, found, shift = np.flatnonzero(same), [], 1
    run_end = np.searchsorted(np.flatnonzero(np.append(~same, True)), np.arange(len(keys)))
    while len(left):
        x = prints[left] ^ prints[left + shift]
        hit = np.bitwise_count(x) <= max_bits
        hit[hit] = _first_shared(x[hit], max_bits) == masks[left[hit]]
        found.append((prints[left[hit]], prints[left[hit] + shift]))
        shift += 1
        left = left[left + shift < len(keys)]
        left = left[run_end[left] == run_end[left + shift]]
    if not found:
        return prints[:0], prints[:0]
    return _forest(*(np.concatenate(x) for x in zip(*found)))


def _bucket_links(max_bits: int, largest: int):
    """Links inside each bucket of sorted rows (mask, key, fingerprint); rows of too large buckets come back with a null partner."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
            a = pa.array(a.view(np.int64))
            return pa.RecordBatch.from_arrays([a, pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))], names=["a", "b"])

        kept, draining = np.zeros((3, 0), np.uint64), None
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns])
            if draining is not None:
                more = (new[:2] == draining[:, None]).all(axis=0)
                yield rows(new[2, more])
                new = new[:, ~more]
                if not new.shape[1]:
                    continue
                draining = None
            kept = np.hstack([kept, new])
            starts = np.flatnonzero(np.append(True, (kept[:2, 1:] != kept[:2, :-1]).any(axis=0)))
            whole, kept = kept[:, : starts[-1]], kept[:, starts[-1] :]
            yield from _whole(whole, starts, rows)
            if kept.shape[1] > largest:
                yield rows(kept[2])
                draining, kept = kept[:2, 0].copy(), kept[:, :0]
        if kept.shape[1]:
            yield rows(*_compare(*kept, max_bits))

    def _whole(part: np.ndarray, starts: np.ndarray, rows) -> Iterator[pa.RecordBatch]:
        if part.shape[1]:
            large = np.repeat(np.diff(starts) > largest, np.diff(starts))
            if large.any():
                yield rows(part[2, large])
            yield rows(*_compare(*part[:, ~large], max_bits))

    return links


def _neighbour_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded buckets, without comparing them pair by pair.

    Two fingerprints differ in at most ``max_bits`` bits exactly if some value
    lies within half of that of both.  Every fingerprint therefore names all
    values near it, and those that name the same value are linked to one of
    them.  The work is linear in the number of fingerprints.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(_signed(sum(1 << b for b in bits)), n <= near) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    spread = prints.select("fingerprint", F.explode(F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(c).alias("close")) for m, c in flips))).alias("flip"))
    spread = spread.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("value"), "flip.close")
    named = Window.partitionBy("value")
    centre = F.min(F.when(F.col("close"), F.col("fingerprint"))).over(named)
    return spread.select(centre.alias("a"), F.col("fingerprint").alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    max_bits: int = MAX_BITS, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and a
    component holds what links reach.  ``component_id`` is its smallest doc_id.
    Copies share a fingerprint and are compared once.  Texts without words
    share the fingerprint zero and are linked like any other.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    unique = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "unique-fingerprints")
    masks = F.array(*(F.lit(_signed(m)) for m in variant_masks(max_bits)))
    variants = unique.select(F.explode(masks).alias("mask"), "fingerprint")
    variants = variants.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
    buckets = variants.repartition("mask", "key").sortWithinPartitions("mask", "key")
    links = stored(buckets.mapInArrow(_bucket_links(max_bits, largest_bucket), "a long, b long"), "fingerprint-links")
    crowded = links.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    edges = links.where("b is not null")
    if not crowded.isEmpty():
        edges = edges.unionByName(_neighbour_links(crowded, max_bits))
    roots = connected_components(edges).select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    rooted = stored(unique.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    smallest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    classes = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def one_per_component(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest doc_id.

    Of rows that repeat that doc_id, one stays.  Rows without a doc_id cannot be named and all stay.
    """
    keep = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    kept = packed.join(stored(keep, "kept"), F.col("doc_id") == F.col("_kept"))
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("row")))
    once = kept.withColumn("n", first).where("n = 1").select("row.*")
    return once.unionByName(docs.where("doc_id is null"))
