"""Whiten vectors along their strongest directions, found by contour integration (FEAST)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.llm.common import read, stored

SCALE = 256  # steps per unit when entries are rounded down to whole numbers
LARGEST = 1 << 20  # whole numbers up to this size keep every sum of products exact
COMPONENTS = 4
NODES = 8  # quadrature points on the half circle
BLOCK_ROWS = 2048


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: the positive pivots of a factorisation L D L'.

    Pivots are single entries or 2 x 2 blocks, whichever is larger, so the count holds for indefinite matrices too.
    """
    rest, above = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        one = int(np.argmax(np.diag(size)))
        row, column = np.unravel_index(np.argmax(size), size.shape)
        pivot = [one] if size[one, one] >= 0.64 * size[row, column] else [int(row), int(column)]
        block = rest[np.ix_(pivot, pivot)]
        if not block.any():
            break
        above += int((np.linalg.eigvalsh(block) > 0).sum())
        left = np.delete(np.arange(len(rest)), pivot)
        rest = rest[np.ix_(left, left)] - rest[np.ix_(left, pivot)] @ np.linalg.solve(block, rest[np.ix_(pivot, left)])
    return above


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval with the ``wanted`` largest eigenvalues, its ends apart from all eigenvalues if possible, and how many it holds."""
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    low, high = -0.01 * top, top  # the matrix has no negative eigenvalues
    for _ in range(20):
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= wanted else (low, middle)
    below = (low - 1e-3 * top, low - 1e-4 * top, low)  # stay clear of the last eigenvalue, which lies just above low
    low = min(below, key=lambda bound: (count_above(matrix, bound), -bound))
    return low, top, count_above(matrix, low)


def largest_components(matrix: np.ndarray, wanted: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    A quadrature of shifted solves (z I - V)^-1 Y on a circle around the wanted
    eigenvalues keeps just their directions of Y; Rayleigh-Ritz then separates
    them.  This repeats until the residuals reach rounding error.  The result
    must hold as many eigenvalues as the inertia counts say lie in the interval.
    """
    n, wanted = len(matrix), min(wanted, len(matrix))
    low, high, inside = _interval(matrix, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    basis, best = np.random.default_rng(0).standard_normal((n, min(n, 2 * inside + 4))), np.inf
    for _ in range(rounds):
        filtered = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(n) - matrix, basis)).real for t, w in zip(turns, weights))
        space = np.linalg.qr(filtered)[0]
        values, mixed = np.linalg.eigh(space.T @ matrix @ space)
        basis = space @ mixed
        found = values > low
        error = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0).max(initial=0)
        if found.sum() == inside and error < 1e-11 * high and error >= best / 2:
            order = np.argsort(-values)[:wanted]
            return values[order], basis[:, order]
        best = min(best, error) if found.sum() == inside else np.inf
    raise ArithmeticError(f"found {int(found.sum())} of {inside} eigenvalues, residual {error:.3g}")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _sums_of_products(rows: DataFrame, transform, size: int, kind: str) -> np.ndarray:
    """Summed outer products of the transformed rows of ``x``, added up in Spark; only ``size`` squared sums reach the driver."""
    dtype = {"long": np.int64, "double": np.float64}[kind]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), dtype)
        for block in _blocks(batches):
            part = transform(_matrix(block.column(0)))
            total += (part.T @ part).astype(dtype)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "part"])

    kept = F.sum(F.col("part").cast("decimal(38,0)")) if kind == "long" else F.sum("part")
    out = np.zeros((size, size), object if kind == "long" else float)
    for row in rows.select("x").mapInArrow(add, f"i int, j int, part {kind}").groupBy("i", "j").agg(kept.alias("total")).collect():
        out[row["i"], row["j"]] = out[row["j"], row["i"]] = int(row["total"]) if kind == "long" else row["total"]
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``vectors`` (``vec_id, embedding``) and component, from the strongest direction down.

    Entries are first rounded down to whole multiples of 1/256.  The directions
    and their spread come from all distinct rounded vectors, each counted once.  Columns:

    - ``n``: number of distinct vectors
    - ``deviation``: summed squares of n * x - S, where S sums the distinct vectors; null if it does not fit a long
    - ``whitened``: the vector less the mean, along the component, in units of its spread
    - ``explained``: the component's share of the whole variance
    - ``identity_error``: how far the covariance of the whitened distinct vectors is from the identity

    Vectors that are null, hold null or non-finite entries or have another length
    than most are left out.  Repeated rows and null ids stay.  Directions without
    variance have no spread to divide by and give no rows, so a table with a single distinct vector
    gives none.  An entry of 4096 or more in size is an error, as sums would no longer be exact.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    empty = usable.sparkSession.createDataFrame([], schema)
    names = empty.columns
    lengths = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not lengths:
        return empty
    size = lengths[0]["size"]
    rows = usable.where(F.size("embedding") == size).select("vec_id", whole.alias("x"))
    fitted = stored(rows.select("x").distinct(), "distinct-vectors")
    facts = fitted.agg(F.count("*").alias("n"), F.max(F.array_max(F.transform("x", F.abs))).alias("largest")).first()
    n = facts["n"]
    if facts["largest"] >= LARGEST:
        raise ValueError(f"entries must be smaller than {LARGEST // SCALE}, but one is about {facts['largest'] // SCALE}")
    by_place = fitted.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("total")).collect()
    sums = np.zeros(size, np.int64)
    for row in by_place:
        sums[row["place"]] = row["total"]
    near = np.array([round(int(s) / n) for s in sums])  # whole numbers next to the mean, so that centred products stay exact
    products = _sums_of_products(fitted, lambda x: (x - near).astype(np.float64), size, "long")
    rest = [int(s) - n * int(m) for s, m in zip(sums, near)]
    covariance = np.array([[(n * products[i, j] - rest[i] * rest[j]) / (n * n) for j in range(size)] for i in range(size)])
    trace = float(np.trace(covariance))
    if not trace:
        return empty
    values, directions = largest_components(covariance, components)
    spread = values > 1e-12 * trace
    values, directions = values[spread], directions[:, spread]

    def centred(x: np.ndarray) -> np.ndarray:
        """n * x - S, as whole numbers of any size."""
        fits = n * 2 * LARGEST < 1 << 62
        return n * (x - near) - np.array(rest, np.int64) if fits else n * (x - near).astype(object) - np.array(rest, object)

    def scores(x: np.ndarray) -> np.ndarray:
        return (centred(x) / n).astype(np.float64) @ directions / np.sqrt(values)

    error = float(np.abs(_sums_of_products(fitted, scores, len(values), "double") / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            x, k = _matrix(block.column(1)), len(values)
            apart = centred(x)
            if int(np.abs(apart).max(initial=0)) ** 2 * size >= 1 << 63:
                apart = apart.astype(object)
            squares = [int(s) if s < 1 << 63 else None for s in (apart * apart).sum(axis=1)]
            yield pa.RecordBatch.from_arrays([
                block.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(np.full(len(x) * k, n)),
                pa.array(squares, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(scores(x).ravel()),
                pa.array(np.tile(values / trace, len(x))), pa.array(np.full(len(x) * k, error))], names=names)

    return rows.mapInArrow(project, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, whitened along their four strongest directions."""
    return whiten(read(spark, folder, "embeddings"))
