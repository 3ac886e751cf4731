"""Visibility filters, de-duplication and many-to-one lookups."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_counter = itertools.count()

LIVE, DELETED, ALL = "false", "true", "all"


def visible(df: DataFrame, mode: str = LIVE, stamp: str = "deleted_at") -> DataFrame:
    """Rows by soft-delete state: 'false' live (default), 'true' deleted, 'all' every row."""
    mode = (mode or LIVE).lower()
    if mode == LIVE:
        return df.filter(F.col(stamp).isNull())
    if mode == DELETED:
        return df.filter(F.col(stamp).isNotNull())
    if mode == ALL:
        return df
    raise ValueError(f"visibility mode must be 'false', 'true' or 'all', not {mode!r}")


def once_per_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical copies.

    The copies are collapsed by a partial aggregation inside each map task
    before the shuffle, so even a key whose copies make up a large share of
    the table sends one row per task.  The result is partitioned (and sorted)
    by the key, so a following join or aggregation on it needs no further
    shuffle.
    """
    return df.dropDuplicates([key])


def lookup(df: DataFrame, dim: DataFrame, left_key, columns: dict[str, str], dim_key: str = "id") -> DataFrame:
    """Many-to-one left join that adds ``columns`` ({output name: dimension column}).

    The dimension must be unique on ``dim_key``.  Rows with no match, or a null
    key, keep null values.  No broadcast hint is given to the dimension: it
    grows with the data, so the strategy is left to the planner's size
    estimate and to adaptive execution, which broadcasts only a measured small
    side and splits skewed partitions otherwise.
    """
    k = f"_lk{next(_counter)}"
    d = dim.select(F.col(dim_key).alias(k), *[F.col(src).alias(dst) for dst, src in columns.items()])
    left = F.col(left_key) if isinstance(left_key, str) else left_key
    return df.join(d, left == F.col(k), "left").drop(k)


def tagged_union(frames: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Stack frames of different entities with a literal source tag; missing columns become null."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def union_by_columns(frames: dict[str, DataFrame], required: list[str], tag_col: str, allow=None) -> DataFrame | None:
    """Stack, with a source tag, every frame that has all ``required`` columns (and is in ``allow``).

    Frames are chosen by their schema (``df.columns``), so a table that gains
    the columns joins the union without code changes; ``allow`` narrows the
    choice to named tables.
    """
    chosen = {
        name: df.select(*required)
        for name, df in frames.items()
        if all(c in df.columns for c in required) and (allow is None or name in allow)
    }
    return tagged_union(chosen, tag_col) if chosen else None


def exists_flag(probes: DataFrame, rows: DataFrame, on: list[tuple[Column, str]], id_col: str, flag: str, found_id: str) -> DataFrame:
    """Left join on a unique key; flag whether a row exists and give its id."""
    cond = None
    for probe_col, row_col in on:
        c = probe_col == F.col(row_col)
        cond = c if cond is None else cond & c
    hit = rows.select(*[rc for _, rc in on], F.col(id_col).alias(found_id))
    joined = probes.join(hit, cond, "left")
    return joined.withColumn(flag, F.col(found_id).isNotNull())
