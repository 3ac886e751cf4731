"""Audit-trail rows for applied changes, and the whole change queue applied in one pass."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model
from taplist.functions.expressions import stable_uuid
from taplist.plans import changes as C
from taplist.plans import lifecycle as L
from taplist.plans.batch import CHECKED, ChangeResult, publish_result, run_time, with_checked_changes
from taplist.plans.layers import change_layers
from taplist.plans.reach import reachable
from taplist.session import stored

# The audit action logged for each (operation, table) that succeeds: the 19
# action names of the catalogue's audit trail.
ACTIONS = {
    ("insert", "beers"): "beer_created",
    ("soft_delete", "beers"): "beer_soft_deleted",
    ("restore", "beers"): "beer_soft_deleted_undo",
    ("update", "beers"): "beer_edited",
    ("purge", "beers"): "beer_hard_deleted",
    ("insert", "beer_reviews"): "review_created",
    ("update", "beer_reviews"): "review_edited",
    ("soft_delete", "beer_reviews"): "review_soft_delete",
    ("restore", "beer_reviews"): "review_undo_soft_delete",
    ("purge", "beer_reviews"): "review_hard_deleted",
    ("soft_delete", "review_photos"): "review_deletePhoto",
    ("purge", "review_photos"): "photo_hard_deleted",
    ("insert", "breweries"): "brewery_post",
    ("update", "breweries"): "brewery_edited",
    ("soft_delete", "breweries"): "brewery_soft_delete",
    ("restore", "breweries"): "brewery_undo_soft_delete",
    ("purge", "breweries"): "brewery_hard_deleted",
    ("insert", "beers_favorites"): "favorite_created",
    ("insert", "breweries_favorites"): "favorite_created",
    ("delete", "beers_favorites"): "favorite_deleted",
    ("delete", "breweries_favorites"): "favorite_deleted",
}

# The entity type written with each table's actions.
ENTITY_TYPES = {
    "beers": "beers",
    "beer_reviews": "reviews",
    "review_photos": "review_photos",
    "breweries": "breweries",
    "beers_favorites": "beers_favorites",
    "breweries_favorites": "breweries_favorites",
}

# Every kind of change with the function that applies a batch of it.
KINDS = [
    ("insert", "users", C.insert_users_result),
    ("insert", "breweries", C.insert_breweries_result),
    ("insert", "beers", C.insert_beers_result),
    ("insert", "beer_reviews", C.insert_reviews_result),
    ("insert", "favorites", C.add_favorites_result),
    ("update", "users", C.update_users_result),
    ("update", "breweries", lambda c, now: C.update_breweries_result(c, now)[0]),
    ("update", "beers", lambda c, now: C.update_beers_result(c, now)[0]),
    ("update", "beer_reviews", C.update_reviews_result),
    ("soft_delete", "review_photos", L.soft_delete_photos_result),
    ("soft_delete", "beer_reviews", L.soft_delete_reviews_result),
    ("soft_delete", "beers", L.soft_delete_beers_result),
    ("soft_delete", "breweries", L.soft_delete_breweries_result),
    ("restore", "breweries", L.restore_breweries_result),
    ("restore", "beers", L.restore_beers_result),
    ("restore", "beer_reviews", L.restore_reviews_result),
    ("purge", "review_photos", L.purge_photos_result),
    ("purge", "beer_reviews", L.purge_reviews_result),
    ("purge", "beers", L.purge_beers_result),
    ("purge", "breweries", L.purge_breweries_result),
    ("delete", "favorites", C.remove_favorites_result),
    ("delete", "users", L.delete_users_result),
]


def _action_column():
    expr = None
    for (op, entity), action in ACTIONS.items():
        cond = (F.col("op") == op) & (F.col("entity") == entity)
        expr = F.when(cond, F.lit(action)) if expr is None else expr.when(cond, F.lit(action))
    return expr


def _entity_type_column():
    expr = None
    for entity, etype in ENTITY_TYPES.items():
        cond = F.col("entity") == entity
        expr = F.when(cond, F.lit(etype)) if expr is None else expr.when(cond, F.lit(etype))
    return expr


def audit_rows(outcomes: DataFrame, changes: DataFrame, now) -> DataFrame:
    """Audit rows for successful changes (applied, or an idempotent no-op).

    ``outcomes`` has seq, status and optionally id (a new or found row id);
    the entity id is that id when present, else the change's target.
    """
    now = run_time(now)
    has_id = "id" in outcomes.columns
    o = outcomes.select("seq", "status", (F.col("id") if has_id else F.lit(None).cast("string")).alias("new_id"))
    ch = changes.select("seq", "actor_id", "op", "entity", "target_id")
    rows = o.filter(F.col("status").isin("applied", "noop")).join(ch, "seq")
    rows = rows.withColumn("action", _action_column()).filter(F.col("action").isNotNull())
    return rows.select(
        stable_uuid("activity_log", F.col("seq")).alias("id"),
        F.col("actor_id").alias("user_id"),
        "action",
        _entity_type_column().alias("entity_type"),
        F.coalesce("new_id", "target_id").alias("entity_id"),
        F.lit(None).cast("string").alias("metadata"),
        F.lit(now.replace(tzinfo=None)).cast("timestamp_ntz").alias("created_at"),
    )


def _present(changes: DataFrame) -> list[tuple]:
    """The entries of ``KINDS`` that occur among the changes."""
    found = {(r.op, r.entity) for r in changes.select("op", "entity").distinct().collect()}
    return [kind for kind in KINDS if any(op == kind[0] and (entity == kind[1] or kind[1] == "favorites" and entity.endswith("_favorites")) for op, entity in found)]


def _deltas(kind, c: model.Catalog, now) -> tuple[DataFrame, dict[str, tuple[DataFrame | None, DataFrame | None]]]:
    """What one kind of change does: its outcomes, and per table the ids that it replaces or removes and its new rows."""
    result = kind[2](c, now)
    done = result.outcomes.select("seq", "status", *(["id"] if "id" in result.outcomes.columns else [])).transform(stored, "changes")
    deltas = {}
    if done.where("status = 'applied'").isEmpty():
        return done, deltas
    for name, table in result.tables.items():
        if name.startswith("_"):
            continue
        added, removed, touched = (result.tables.get(f"_{what}_{name}") for what in ("added", "removed", "touched"))
        gone = [df.toDF("id") for df in (removed, touched) if df is not None]
        gone = reduce(DataFrame.unionByName, gone).distinct().transform(stored, "changes") if gone else None
        fresh = [added] if added is not None else []
        if touched is not None:
            fresh.append(table.join(touched.toDF("_touched").distinct(), F.col("id") == F.col("_touched"), "left_semi"))
        deltas[name] = gone, reduce(DataFrame.unionByName, fresh).transform(stored, "changes") if fresh else None
    return done, deltas


def _after(table: DataFrame, deltas: list[tuple[DataFrame | None, DataFrame | None]]) -> DataFrame:
    """The table after one layer's changes."""
    gone, fresh = ([part for part in parts if part is not None] for parts in zip(*deltas))
    if gone:
        table = table.join(reduce(DataFrame.unionByName, gone).toDF("_gone"), F.col("id") == F.col("_gone"), "left_anti")
    return reduce(DataFrame.unionByName, fresh, table)


def _after_all(table: DataFrame, deltas: list[tuple[int, DataFrame | None, DataFrame | None]]) -> DataFrame:
    """The table after all layers' changes ``(layer, ids replaced or removed, new rows)``.

    A row stays unless a later layer than its own replaced or removed it, so one join settles all layers.
    """
    rows = [table.withColumn("_layer", F.lit(-1))] + [fresh.withColumn("_layer", F.lit(layer)) for layer, _, fresh in deltas if fresh is not None]
    gone = [ids.select(F.col("id").alias("_gone"), F.lit(layer).alias("_last")) for layer, ids, _ in deltas if ids is not None]
    every = reduce(DataFrame.unionByName, rows)
    if gone:
        last = reduce(DataFrame.unionByName, gone).groupBy("_gone").agg(F.max("_last").alias("_last"))
        every = every.join(last, (F.col("id") == F.col("_gone")) & (F.col("_last") > F.col("_layer")), "left_anti")
    return every.select(*table.columns)


AT_ONCE = 16  # kinds of change of one layer whose jobs run side by side


def apply_all(c: model.Catalog, now=None) -> ChangeResult:
    """Apply every queued change as if one by one in ``seq`` order.

    Changes are layered by what they depend on (``plans.layers``).  The changes
    of a layer don't disturb each other, so all its kinds are applied at once to the tables
    that the layers before it left.  A queue takes as many layers as its longest chain of dependent
    changes, such as edits of one row.

    Returns all outcomes (seq, op, entity, status) and the tables that
    changed, with the audit trail and its new rows.
    """
    now = run_time(now)
    spark = c["change_requests"].sparkSession
    current = with_checked_changes(c)
    changes = current[CHECKED]
    layers = change_layers(current)
    layered = changes.join(layers, "seq", "left").withColumn("layer", F.coalesce("layer", F.lit(0))).transform(stored, "changes")
    deltas: dict[str, list] = {}
    outcomes = []
    with ThreadPoolExecutor(AT_ONCE) as pool:
        def run(function, items):
            return list(pool.map(inheritable_thread_target(spark)(function), items))

        for layer in range((layered.agg(F.max("layer")).first()[0] or 0) + 1):
            if layer:
                layered = layered.where(F.col("layer") >= layer).transform(stored, "changes")
            current = reachable(current, layered, run)
            own = current.replace(**{CHECKED: layered.where(F.col("layer") == layer).drop("layer")})
            results = run(lambda kind: _deltas(kind, own, now), _present(own[CHECKED]))
            changed: dict[str, list] = {}
            for _, tables in results:
                for name, delta in tables.items():
                    changed.setdefault(name, []).append(delta)
            if results:
                done = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (done for done, _ in results))
                outcomes.append(done.select("seq", "status"))
                changed["activity_log"] = [(None, audit_rows(done, own[CHECKED], now).transform(stored, "changes"))]
            for name, parts in changed.items():
                deltas.setdefault(name, []).extend((layer, *part) for part in parts)
            current = current.replace(**{name: _after(current[name], parts) for name, parts in changed.items()})
    if not outcomes:
        outcomes.append(spark.createDataFrame([], "seq bigint, status string"))
    all_outcomes = reduce(DataFrame.unionByName, outcomes).join(changes.select("seq", "op", "entity"), "seq")
    tables = {name: _after_all(c[name], parts) for name, parts in deltas.items()}
    tables.setdefault("activity_log", c["activity_log"])
    return ChangeResult(all_outcomes.select("seq", "op", "entity", "status"), tables)


def audit_events_frame(c: model.Catalog, now=None) -> DataFrame:
    """The audit rows a batch of changes adds, each kind judged against the same starting tables."""
    now = run_time(now)
    c = with_checked_changes(c)
    changes = c[CHECKED]
    parts = [audit_rows(fn(c, now).outcomes, changes, now) for _, _, fn in _present(changes)]
    if not parts:
        return c["change_requests"].sparkSession.createDataFrame([], model.schema_of("activity_log"))
    return reduce(DataFrame.unionByName, parts)


def audit_events(spark: SparkSession, folder: str, now=None, target=None) -> DataFrame:
    """Audit-trail rows for the successful changes of the queue, after publishing the trail with them appended."""
    c = model.load(spark, folder)
    rows = audit_events_frame(c, now).transform(stored, "changes")
    return publish_result(spark, ChangeResult(rows, {"activity_log": c["activity_log"].unionByName(rows)}), target)
