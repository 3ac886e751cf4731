"""Shared machinery of the batch change operators.

A change operator takes the catalogue and the change queue and returns a
``ChangeResult``: one outcome row per change and the new versions of the
tables it changes, all lazy.  Status columns follow one rule: the first
failing check names the status; changes that pass every check compete for
their target, and only one per target is applied.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist import model
from taplist.plans.quality import distinct_changes, error_names
from taplist.session import scratch_dir, stored
from taplist.sources.catalog import publish

APPLIED = "applied"


@dataclass
class ChangeResult:
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def run_time(now=None) -> dt.datetime:
    """The stamp shared by every row a batch writes; pass one in to make reruns identical."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(now, str):
        return dt.datetime.fromisoformat(now)
    return now


CHECKED = "_checked_changes"


def checked_changes(changes: DataFrame) -> DataFrame:
    """Distinct queued changes with their validation errors and ``valid`` flag."""
    ch = distinct_changes(changes)
    return ch.withColumn("errors", error_names(ch)).withColumn("valid", F.size("errors") == 0)


def with_checked_changes(catalog: model.Catalog) -> model.Catalog:
    """The catalogue carrying its change batch already de-duplicated and validated (stored once)."""
    checked = checked_changes(catalog["change_requests"]).transform(stored, "changes")
    return catalog.replace(**{CHECKED: checked})


def changes_of(catalog: model.Catalog, op, entities) -> DataFrame:
    """Distinct queued changes of one kind, with their validation errors."""
    ops = [op] if isinstance(op, str) else list(op)
    ents = [entities] if isinstance(entities, str) else list(entities)
    if CHECKED in catalog.tables:
        checked = catalog[CHECKED]
    else:
        checked = checked_changes(catalog["change_requests"])
    return checked.filter(F.col("op").isin(*ops) & F.col("entity").isin(*ents))


def named_rows(table: DataFrame, keys: DataFrame, column: str = "id") -> DataFrame:
    """Rows of a (large) table whose ``column`` is among ``keys`` (one column).

    A semi join whose small side is the change batch: the planner can
    broadcast the batch's keys, so the table is filtered where it is scanned
    instead of being shuffled to meet the batch.
    """
    k = keys.toDF("_want").filter(F.col("_want").isNotNull()).distinct()
    return table.join(k, F.col(column) == F.col("_want"), "left_semi")


def with_actor(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``known`` (actor is a user) and ``is_admin``.

    The users table is first cut down to the batch's actors, so only those
    rows meet the batch.
    """
    u = named_rows(users, changes.select("actor_id"))
    u = u.select(F.col("id").alias("_actor"), F.col("role").alias("_actor_role")).dropDuplicates(["_actor"])
    joined = changes.join(u, F.col("actor_id") == F.col("_actor"), "left")
    return (
        joined.withColumn("known", F.col("_actor").isNotNull())
        .withColumn("is_admin", F.coalesce(F.col("_actor_role") == "admin", F.lit(False)))
        .drop("_actor", "_actor_role")
    )


def with_target(changes: DataFrame, table: DataFrame, columns: dict[str, str], key: Column | None = None) -> DataFrame:
    """Left-joins the target row (by ``key``, default target_id) as ``t_found`` plus ``columns``.

    Only the table rows the batch names are carried to the join.
    """
    key = F.col("target_id") if key is None else key
    rows = named_rows(table, changes.select(key))
    rows = rows.select(F.col("id").alias("_tid"), *[F.col(src).alias(dst) for dst, src in columns.items()])
    rows = rows.dropDuplicates(["_tid"])
    joined = changes.join(rows, key == F.col("_tid"), "left")
    return joined.withColumn("t_found", F.col("_tid").isNotNull()).drop("_tid")


def first_status(*rules: tuple[Column, str]) -> Column:
    """The status of the first rule whose condition holds, else 'applied'."""
    expr = None
    for cond, status in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(APPLIED))


def settle(df: DataFrame, key, status: str = "status", winner: str = "lowest", loser: str = "conflict") -> DataFrame:
    """Among changes still 'applied', keep one per target key; the others get ``loser``.

    ``winner='lowest'`` keeps the lowest seq (first come), ``'highest'`` the
    latest.  The window holds one change batch's rows per target key.
    """
    keys = [key] if isinstance(key, (str, Column)) else list(key)
    keys = [F.col(k) if isinstance(k, str) else k for k in keys]
    order = F.col("seq").asc() if winner == "lowest" else F.col("seq").desc()
    live = F.col(status) == APPLIED
    w = Window.partitionBy(*keys, live).orderBy(order)
    ranked = df.withColumn("_pos", F.row_number().over(w))
    settled = ranked.withColumn(status, F.when(live & (F.col("_pos") > 1), F.lit(loser)).otherwise(F.col(status))).drop("_pos")
    # The settled batch feeds the outcomes and every table rewrite; storing
    # it once keeps those branches from each re-running the checks, and tells the
    # planner how small it is, so that tables needn't be shuffled to meet it.
    return settled.transform(stored, "changes")


def applied(df: DataFrame, status: str = "status") -> DataFrame:
    return df.filter(F.col(status) == APPLIED)


def overlay(table: DataFrame, updates: DataFrame, key: str, new_values: dict[str, Column]) -> DataFrame:
    """Table rows with ``new_values`` where ``updates`` (unique on ``key``) has a match.

    ``new_values`` are expressions over the update's columns (prefixed ``u_``)
    and the row's own columns.  Unmatched rows are unchanged; the column order
    of the table is kept.
    """
    u = updates.select(F.col(key).alias("_uk"), *[F.col(c).alias(f"u_{c}") for c in updates.columns if c != key])
    joined = table.join(u, F.col("id") == F.col("_uk"), "left")
    hit = F.col("_uk").isNotNull()
    cols = [F.when(hit, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values else F.col(c) for c in table.columns]
    return joined.select(*cols)


def cover_path(now: dt.datetime, row_id: Column, original_name: Column) -> Column:
    """'/uploads/CoverImage-{millis}-{row id}{extension}', unique per row within a batch."""
    millis = int(now.replace(tzinfo=now.tzinfo or dt.timezone.utc).timestamp() * 1000)
    ext = F.regexp_extract(original_name, r"(\.[^./\\]+)$", 1)
    return F.concat(F.lit(f"/uploads/CoverImage-{millis}-"), row_id, ext)


def first_accepted(changes: DataFrame) -> DataFrame:
    """Per seq, the original name of the first accepted upload."""
    from taplist.plans.quality import accepted_uploads

    acc = accepted_uploads(changes)
    return acc.groupBy(F.col("seq").alias("_aseq")).agg(
        F.min_by("originalname", "upload_index").alias("first_upload"),
        F.count(F.lit(1)).alias("accepted_count"),
    )


def with_uploads(changes: DataFrame) -> DataFrame:
    """Adds ``first_upload`` (name of the first accepted file, or null) and ``accepted_count``."""
    fa = first_accepted(changes)
    joined = changes.join(fa, F.col("seq") == F.col("_aseq"), "left").drop("_aseq")
    return joined.withColumn("accepted_count", F.coalesce(F.col("accepted_count"), F.lit(0)))


def publish_result(spark: SparkSession, result: ChangeResult, target: str | None = None) -> DataFrame:
    """Write the tables that a batch changed as one new version under ``target``; returns the batch's outcomes.

    Without a target they go to a new folder under the shared checkpoint folder.
    """
    publish(spark, {name: df for name, df in result.tables.items() if not name.startswith("_")}, target or scratch_dir(spark, "changes"))
    return result.outcomes
