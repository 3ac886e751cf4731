"""Mine hard negatives: for an anchor and a similar vector of its label, the closest vectors of other labels.

Scores are exact inner products by the method of the Four Russians.  Entries are
whole numbers, stored as bit planes: one byte holds the same bit of eight
neighbouring entries.  For each group of eight entries an anchor has a table of
the sums of all their 256 subsets, so a byte picks a sum, and sums of successive
planes are shifted and added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplist.llm.common import stored

SCALE = 256  # steps per unit when entries are rounded down to whole numbers
POSITIVES, NEGATIVES = 5, 3
SCORE_SHARES = (50, 95)  # a negative's score, in percent of the positive's
ANCHOR_ROWS, LARGEST_PART = 16_384, 65_536  # anchors and candidates that one task compares
TABLE_ROWS = 128  # anchors whose tables are held at once
STRIP_ROWS = 4096
LARGEST_ROWS = 1 << 20  # more than a part can hold, so that a key keeps a row's place beside its score
_NONE = np.iinfo(np.int64).min
_FOUND = ("anchor_id", "positive_id", "positive_score", "found_id", "found_score")


def pack_planes(rows: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers (rows x entries) as two's complement bit planes, lowest first: rows x bits x groups of eight entries."""
    planes = rows[:, None, :] >> np.arange(bits)[:, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers again, padded with zeros to whole groups."""
    ones = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return np.einsum("rbe,b->re", ones, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight entries, the sum of every subset of them: groups x 256 x anchors."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + groups[:, k, None]
    return sums


def exact_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with the anchors behind ``sums`` (columns)."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for plane in reversed(range(planes.shape[1])):
        total <<= 1
        for group, table in enumerate(sums):
            total += table[planes[:, plane, group]]
        if plane == planes.shape[1] - 1:
            np.negative(total, out=total)  # the highest bit of a two's complement counts negative
    return total


def _planes(column: pa.ChunkedArray, bits: int) -> np.ndarray:
    column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), bits, -1)


def _search(same_label: bool, most: int, bits: int, shares: tuple[int, int]):
    """Compares a block of anchors with a part of the candidates; returns the best ``most`` per anchor and positive."""

    def search(group: pa.Table) -> pa.Table:
        anchors = group.filter(group.column("as_anchor"))
        others = group.filter(pc.invert(group.column("as_anchor"))).sort_by("vec_id")  # of equal scores the smaller id wins
        if not len(anchors) or not len(others):
            return pa.table({name: pa.array([], pa.int64()) for name in _FOUND})
        label, ids, planes = others.column("label").to_numpy(), others.column("vec_id").to_numpy(), _planes(others.column("planes"), bits)
        anchor_label, anchor_ids = anchors.column("label").to_numpy(), anchors.column("vec_id").to_numpy()
        entries, positives = unpack_planes(_planes(anchors.column("planes"), bits)), anchors.column("positives").to_pylist()
        narrow = entries.shape[1] << (2 * bits) < 1 << 31
        found = []
        blocks = [np.flatnonzero(anchor_label == a) for a in np.unique(anchor_label)] if same_label else [np.arange(len(anchors))]
        for members in blocks:
            rows = np.flatnonzero(label == anchor_label[members[0]]) if same_label else np.arange(len(ids))
            for start in range(0, len(members), TABLE_ROWS):
                part = members[start : start + TABLE_ROWS]
                sums = subset_sums(entries[part].astype(np.int32 if narrow else np.int64))
                keys = np.empty((len(part), len(rows)), np.int64)  # score, then place from the end
                for strip in range(0, len(rows), STRIP_ROWS):
                    chosen = rows[strip : strip + STRIP_ROWS]
                    barred = ids[chosen, None] == anchor_ids[part] if same_label else label[chosen, None] == anchor_label[part]
                    ranked = exact_scores(sums, planes[chosen]).astype(np.int64) * LARGEST_ROWS + (LARGEST_ROWS - 1 - chosen)[:, None]
                    keys[:, strip : strip + STRIP_ROWS] = np.where(barred, _NONE, ranked).T
                keys.sort(axis=1)
                for anchor, ordered in zip(part, keys):
                    for positive in positives[anchor] or [None]:
                        low, end = _NONE + 1, len(ordered)
                        if positive:
                            low = -(-shares[0] * positive["score"] // 100) * LARGEST_ROWS
                            end = np.searchsorted(ordered, (shares[1] * positive["score"] // 100 + 1) * LARGEST_ROWS)
                        for key in ordered[max(end - most, 0) : end][::-1]:
                            if key < low:
                                break
                            score, place = divmod(int(key), LARGEST_ROWS)
                            known = positive or {"id": None, "score": None}
                            found.append((anchor_ids[anchor], known["id"], known["score"], ids[LARGEST_ROWS - 1 - place], score))
        columns = list(zip(*found)) or [()] * 5
        return pa.table({name: pa.array(list(column), pa.int64()) for name, column in zip(_FOUND, columns)})

    return search


def _best(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], same_label: bool, most: int, bits: int, shares: tuple[int, int]) -> DataFrame:
    """The ``most`` best rows of the same or of other labels per anchor and positive, compared in blocks and ranked over all of them."""
    blocks, parts = sizes
    place = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["vec_id", "label", "planes"]
    queries = anchors.select(*columns, "positives", F.lit(True).alias("as_anchor"), place(blocks, 1).alias("block"), every(parts).alias("part"))
    none = F.lit(None).cast(anchors.schema["positives"].dataType)
    candidates = rows.select(*columns, none.alias("positives"), F.lit(False).alias("as_anchor"), every(blocks).alias("block"), place(parts, 2).alias("part"))
    pairs = queries.unionByName(candidates).repartition(2 * blocks * parts, "block", "part")
    found = pairs.groupBy("block", "part").applyInArrow(
        _search(same_label, most, bits, shares), ", ".join(f"{name} long" for name in _FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SCORE_SHARES) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, label, embedding``; whole-number ids and labels) that ``is_anchor`` marks.

    Entries are rounded down to whole multiples of 1/256, and a row's score is its
    exact inner product with the anchor.  An anchor's positives are the best ``positives`` other
    rows of its label.  For each, the best ``negatives`` rows of other labels count
    whose score lies within ``shares`` percent of the positive's.  Equal scores rank by the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Anchors are compared with all rows, in blocks.  No row takes part that has a null id or label, or a vector that is null, holds
    null or non-finite entries or has another length than most.  Of rows that share an id, the one with the smallest label and vector counts.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    usable = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).where("vec_id is not null and label is not null")
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("x"), is_anchor.alias("is_anchor"))
    sizes = usable.groupBy(F.size("x").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.array_max(F.transform("x", F.abs))).alias("largest"))
    most = sizes.orderBy(F.desc("n"), "size").limit(1).collect()
    if not most or not most[0]["anchors"]:
        return usable.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    size, n, anchors, largest = most[0]
    bits = int(largest).bit_length() + 1
    if size << 2 * bits >= 1 << 43:
        raise ValueError(f"entries of about {largest // SCALE} in {size} dimensions give scores too large to rank exactly")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, size)
            packed = [row.tobytes() for row in pack_planes(np.pad(x, ((0, 0), (0, -size % 8))), bits)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())], names=["vec_id", "label", "is_anchor", "planes"])

    once = usable.where(F.size("x") == size).groupBy("vec_id").agg(F.min(F.struct("label", "x", "is_anchor")).alias("row"))
    rows = stored(once.select("vec_id", "row.label", "row.is_anchor", "row.x").mapInArrow(pack, "vec_id long, label long, is_anchor boolean, planes binary"), "bit-planes")
    blocks = -(-anchors // ANCHOR_ROWS), -(-n // min(LARGEST_PART, max(STRIP_ROWS, n // 64)))
    chosen = rows.where("is_anchor")
    alone = F.lit(None).cast("array<struct<id:long,score:long>>")
    near = _best(chosen.withColumn("positives", alone), rows, blocks, True, positives, bits, shares)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives"))
    with_positives = stored(chosen.join(near, "vec_id"), "anchors")
    return _best(with_positives, rows, blocks, False, negatives, bits, shares).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("found_score").alias("negative_score"))
