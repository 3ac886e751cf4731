"""Ranking and paging: a global rank over a whole table, per-key pages, keyset pages.

A global rank never goes through a single task.  The rows are range-partitioned
and sorted by the order (Spark samples the composite key, so one hot sort value
is still split across partitions by the tie-breaker), numbered inside each
partition, and shifted by the row counts of the partitions before them.  The
counts table has one row per partition, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplist.session import checkpoint_dir

DEFAULT_LIMIT = 10
MAX_LIMIT = 100
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def page_bounds(limit=None, offset=None, max_limit: int | None = MAX_LIMIT) -> tuple[int, int]:
    """Normalise page parameters: a missing or zero limit means 10; limit 1..max; offset >= 0."""
    limit = DEFAULT_LIMIT if limit in (None, 0, "") else int(limit)
    offset = 0 if offset in (None, "") else int(offset)
    if limit < 1 or (max_limit is not None and limit > max_limit):
        raise ValueError(f"limit must be 1..{max_limit}, not {limit}")
    if offset < 0:
        raise ValueError(f"offset must be >= 0, not {offset}")
    return limit, offset


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank", total_col: str | None = "total") -> DataFrame:
    """Every row with its 1-based position in ``order`` (which must be total) and the row count.

    The sorted, numbered rows are checkpointed to the shared checkpoint folder
    so that the partition counts and the rows come from one materialisation.
    """
    checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(every).alias("_total"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = numbered.join(F.broadcast(offsets), pid == F.col("_pid"), "inner").withColumn(
        rank_col, (F.col("_offset") + local + F.lit(1)).cast("long")
    )
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("long"))
    return out.drop("_mid", "_pid", "_offset", "_total")


def offset_page(ranked: DataFrame, limit=None, offset=None, rank_col: str = "rank") -> DataFrame:
    """The rows of one page of a ranked frame: offset < rank <= offset + limit."""
    limit, offset = page_bounds(limit, offset)
    return ranked.filter((F.col(rank_col) > offset) & (F.col(rank_col) <= offset + limit))


def top_page(df: DataFrame, order: list[Column], limit=None, offset=None) -> DataFrame:
    """One page without ranking the rest: a bounded top-k, never a full sort."""
    limit, offset = page_bounds(limit, offset)
    return df.orderBy(*order).offset(offset).limit(limit)


def listing(df: DataFrame, order: list[Column], limit=None, offset=None) -> DataFrame:
    """``df`` with each row's ``rank`` in ``order`` and the ``total`` number of rows.

    With a ``limit`` or ``offset`` only that page is returned, and the rest is
    neither sorted nor ranked: tasks keep their first ``offset + limit`` rows.
    """
    if limit is None and offset is None:
        return rank_rows(df, order)
    limit, offset = page_bounds(limit, offset)
    place = F.row_number().over(Window.orderBy(*order)) + offset  # over the rows of one page
    return top_page(df, order, limit, offset).select("*", place.cast("long").alias("rank"), F.lit(df.count()).cast("long").alias("total"))


def top_k_per_key(
    df: DataFrame,
    key: str,
    order: list[Column],
    limit: int,
    offset: int = 0,
    rank_col: str = "rank",
    total_col: str | None = "total",
) -> DataFrame:
    """The page (offset, offset + limit] of every key at once.

    The rank filter sits right above a single ``row_number`` so the planner
    applies a partial group limit before the shuffle: each map task sends at
    most offset + limit rows per key, so a key that holds a third of the rows
    does not land whole in one task.  Totals come from a separate partial
    aggregation, joined to the (small) page rows.
    """
    w = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    page = ranked.filter(F.col(rank_col) <= offset + limit)
    if offset:
        page = page.filter(F.col(rank_col) > offset)
    page = page.withColumn(rank_col, F.col(rank_col).cast("long"))
    if total_col:
        totals = df.groupBy(key).agg(F.count(F.lit(1)).alias(total_col))
        page = page.join(totals, key, "left")
    return page


def after_cursor(df: DataFrame, ts: str, id_col: str, cursor_ts, cursor_id) -> DataFrame:
    """Keyset predicate: rows strictly after (cursor_ts, cursor_id) in (ts DESC, id DESC) order."""
    return df.filter((F.col(ts) < F.lit(cursor_ts)) | ((F.col(ts) == F.lit(cursor_ts)) & (F.col(id_col) < F.lit(cursor_id))))
