"""Near-duplicate vectors by cosine, compared in blocks within the cells of a spherical k-means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.llm.common import connected_components, read, stored

COSINE = 0.9
SAMPLE_ROWS = 20_000  # vectors that the cells are fitted on
MOST_CELLS = 4096
BLOCK_ROWS = 8192  # vectors of a cell that one task compares with others
STRIP_ROWS = 2048  # others are compared so many at a time


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit rows in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(flat.flatten(), dtype=np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, steps: int = 8) -> np.ndarray:
    """Unit centres of a spherical k-means over unit rows."""
    centres = sample[np.random.default_rng(0).choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(steps):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def border_margin(cosine: float) -> float:
    """How far from the border between two cells a unit vector can lie and still link across it.

    The angles of two vectors to a border between them add up to at most their own angle.
    """
    return float(np.sqrt(1 - max(cosine, 0.0) ** 2)) if cosine < 1 else 0.0


def _assigned(vectors: DataFrame, centres: np.ndarray, margin: float) -> DataFrame:
    """``rep, copies, embedding`` with each vector's own cell (``cell``) and the earlier cells it may have links in (``guest_in``)."""
    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                near = _matrix(part.column(2)) @ centres.T
                home = np.argmax(near, axis=1)
                close = near[np.arange(len(home)), home][:, None] - near <= margin * gaps[home] + 1e-6
                close &= np.arange(len(centres)) < home[:, None]
                ends = np.concatenate([[0], np.cumsum(close.sum(axis=1))])
                guest_in = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(close)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home, pa.int32()), guest_in], names=["rep", "copies", "embedding", "cell", "guest_in"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(assign, f"{fields}, cell int, guest_in array<int>")


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a 0/1 matrix, the first row that links reach; every row and column has a link."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in range(len(rows)):
        if rows[first] < 0:
            rows[first], waiting = first, [first]
            while waiting:
                found = np.flatnonzero(linked[waiting.pop()] & (columns < 0))
                if len(found):
                    columns[found] = first
                    more = np.flatnonzero(linked[:, found].any(axis=1) & (rows < 0))
                    rows[more] = first
                    waiting.extend(more.tolist())
    return rows, columns


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit rows of ``a`` and ``b`` link: in single precision where that is certain, else in double."""
    near = a.astype(np.float32) @ b.astype(np.float32).T
    slack = 1e-6 + 2e-7 * a.shape[1]
    linked = near >= cosine - slack
    rows = np.flatnonzero(linked.any(axis=1))
    unsure = linked[rows] & (near[rows] < cosine + slack)
    rows, columns = rows[unsure.any(axis=1)], np.flatnonzero(unsure.any(axis=0))
    linked[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= cosine
    return linked


def _compare(cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links of a block's own vectors with each other and with the others, counted per vector and strip, with one neighbour that connects it."""
        own = group.filter(group.column("own"))
        others = group.filter(pc.invert(group.column("own")))
        rows, rep, copies = _matrix(own.column("embedding")), own.column("rep").to_numpy(), own.column("copies").to_numpy()
        inner = [(own, start) for start in range(0, len(own), STRIP_ROWS)] if group.column("part")[0].as_py() == 0 else []
        found = [(rep[:0], np.zeros(0), rep[:0])]
        for side, start in inner + [(others, start) for start in range(0, len(others), STRIP_ROWS)]:
            strip = side.slice(start, STRIP_ROWS)
            last = start + len(strip) if side is own else len(own)
            linked = _linked(rows[:last], _matrix(strip.column("embedding")), cosine)
            if side is own:
                linked &= np.arange(last)[:, None] < np.arange(start, last)  # each pair once
            a, b = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            linked = linked[np.ix_(a, b)]
            counted, (root_a, root_b) = linked.astype(np.float64), _roots(linked)
            found.append((rep[a], counted @ strip.column("copies").to_numpy()[b], rep[a][root_a]))
            found.append((strip.column("rep").to_numpy()[b], copies[a] @ counted, rep[a][root_b]))
        reps, links, roots = map(np.concatenate, zip(*found))
        return pa.table({"rep": reps, "links": links.astype(np.int64), "root": roots})

    return compare


def near_vectors(vectors: DataFrame, cosine: float = COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine``; no link below it is ever made.  A component is what links
    reach, named after its smallest id, which is the one kept.  Equal vectors are
    compared once and counted as often as they occur.

    Vectors that are null, zero or of another length than most, or that hold
    null or non-finite components, link with nothing.

    A vector is compared in its own cell and in every earlier cell that could hold
    a link across the border, so no link is missed.  The more evenly vectors spread
    over all directions, the fewer cells that leaves out.  Large cells are cut into blocks.
    Counts and connections of single vectors leave a comparison, never the pairs.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    lengths = rows.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.withColumn("embedding", F.when(F.size("embedding") == (lengths[0]["n"] if lengths else 0), F.col("embedding")))
    unique = rows.where("embedding is not null and vec_id is not null").groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    unique = stored(unique.select("rep", "copies", "embedding"), "unique-vectors")
    n = unique.count()
    none = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return none
    sample = unique.orderBy(F.xxhash64("rep")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    centres = fit_cells(_matrix(sample.column(0)), min(MOST_CELLS, -(-n // block_rows)))
    cells = stored(_assigned(unique, centres, border_margin(cosine)), "cells")
    places = cells.select("cell", F.lit(1).alias("own")).unionAll(cells.select(F.explode("guest_in"), F.lit(0)))
    sizes = places.groupBy("cell").agg(F.greatest(F.ceil(F.sum("own") / block_rows), F.lit(1)).cast("int").alias("blocks"),
                                       F.ceil(F.count("*") / (4 * block_rows)).cast("int").alias("parts"))  # one row per cell, MOST_CELLS at most
    homes = cells.select("rep", "copies", "embedding", "cell", F.lit(True).alias("home"))
    guests = cells.select("rep", "copies", "embedding", F.explode("guest_in").alias("cell"), F.lit(False).alias("home"))
    placed = homes.unionAll(guests).join(F.broadcast(sizes), "cell")
    block, part = (F.pmod(F.xxhash64("rep", F.lit(k)), n).cast("int") for k, n in enumerate(("blocks", "parts")))
    placed = placed.withColumn("own_block", F.when(F.col("home"), block)).withColumn("own_part", part)
    as_own = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.col("own_block").alias("block"), p.alias("part"), F.lit(True).alias("own")))
    earlier = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: ~F.col("home") | (b < F.col("own_block")))
    as_other = F.transform(earlier, lambda b: F.struct(b.alias("block"), F.col("own_part").alias("part"), F.lit(False).alias("own")))
    pairs = placed.select("cell", "rep", "copies", "embedding", F.explode(F.when(F.col("home"), F.concat(as_own, as_other)).otherwise(as_other)).alias("to"))
    pairs = pairs.select("cell", "to.*", "rep", "copies", "embedding")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = stored(pairs.groupBy("cell", "block", "part").applyInArrow(_compare(cosine), f"rep {kind}, links long, root {kind}"), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    facts = stored(unique.join(links, "rep", "left").join(components, "rep", "left").select(
        F.col("embedding").alias("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component")), "vector-facts")
    out = rows.join(facts, rows["embedding"] == facts["vector"], "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector, whatever its label."""
    return near_vectors(read(spark, folder, "embeddings"))
