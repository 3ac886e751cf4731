"""Compare what the audit trail says last happened to each row with the row's present state."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model

# Audit actions by the state that they leave a row in.  Entity types are logged unreliably, so the action also gives the table.
EXPECTED = {
    "live": {"breweries": ("brewery_post", "brewery_undo_soft_delete"), "beers": ("beer_created", "beer_soft_deleted_undo"),
             "beer_reviews": ("review_created", "review_undo_soft_delete")},
    "deleted": {"breweries": ("brewery_soft_delete",), "beers": ("beer_soft_deleted",), "beer_reviews": ("review_soft_delete",),
                "review_photos": ("review_deletePhoto",)},
    "purged": {"breweries": ("brewery_hard_deleted",), "beers": ("beer_hard_deleted",), "beer_reviews": ("review_hard_deleted",),
               "review_photos": ("photo_hard_deleted",)},
}
PARENTS = {"breweries": None, "beers": "brewery_id", "beer_reviews": "beer_id", "review_photos": "review_id"}


def last_audited(activity: DataFrame) -> DataFrame:
    """``table_name, entity_id, expected_state, audit_id`` by each row's latest audit event; events without a row or time don't count."""
    effects = {action: (table, state) for state, tables in EXPECTED.items() for table, actions in tables.items() for action in actions}
    part = lambda k: F.create_map(*map(F.lit, chain(*((action, effect[k]) for action, effect in effects.items()))))[F.col("action")]
    events = activity.where(F.col("action").isin(*effects)).where("entity_id is not null and created_at is not null")
    events = events.select(part(0).alias("table_name"), "entity_id", F.struct("created_at", "id", part(1).alias("state")).alias("event"))
    latest = events.groupBy("table_name", "entity_id").agg(F.max("event").alias("event"))
    return latest.select("table_name", "entity_id", F.col("event.state").alias("expected_state"), F.col("event.id").alias("audit_id"))


def reconcile(c: model.Catalog) -> DataFrame:
    """Rows whose present state differs from the last audited one.

    A row that was last logged as live may have been deleted together with
    something above it: it then carries the same time stamp and is left out.
    Parents are looked up for those few rows only.
    """
    rows = reduce(DataFrame.unionByName, [
        c[table].select(F.lit(table).alias("table_name"), F.col("id").alias("entity_id"), "deleted_at", (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent"))
        for table, parent in PARENTS.items()
    ]).dropDuplicates(["table_name", "entity_id"]).withColumn("found", F.lit(True))
    actual = F.when(F.col("found").isNull(), "purged").when(F.col("deleted_at").isNotNull(), "deleted").otherwise("live")
    judged = last_audited(c["activity_log"]).join(rows, ["table_name", "entity_id"], "left").withColumn("actual_state", actual)
    differing = judged.where("expected_state <> actual_state")
    # A review's brewery is found through its beer.
    beers = c["beers"].select(F.col("id").alias("beer"), F.col("brewery_id").alias("brewery"))
    of_review = F.when(F.col("table_name") == "beer_reviews", F.col("parent"))
    above = differing.join(beers, of_review == F.col("beer"), "left").withColumn("above", F.when(F.col("table_name") == "beer_reviews", F.col("brewery")).otherwise(F.col("parent")))
    above = above.withColumn("above_table", F.when(F.col("table_name") == "review_photos", "beer_reviews").otherwise("breweries"))
    stamps = reduce(DataFrame.unionByName, [
        c[table].where("deleted_at is not null").select(F.lit(table).alias("above_table"), F.col("id").alias("above"), F.col("deleted_at").alias("stamp")).distinct()
        for table in ("breweries", "beer_reviews")
    ])
    explained = F.coalesce((F.col("expected_state") == "live") & (F.col("deleted_at") == F.col("stamp")), F.lit(False))
    return above.join(stamps, ["above_table", "above"], "left").where(~explained).select("table_name", "entity_id", "expected_state", "actual_state", "audit_id")


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows that the audit trail doesn't account for."""
    return reconcile(model.load(spark, folder, ["activity_log", *PARENTS]))


AUDIT_RECONCILIATION_SQL = """
WITH events AS (
  SELECT CASE WHEN action IN ('review_deletePhoto', 'photo_hard_deleted') THEN 'review_photos' WHEN action LIKE 'brewery%' THEN 'breweries'
              WHEN action LIKE 'beer%' THEN 'beers' ELSE 'beer_reviews' END AS table_name, entity_id, id, created_at,
         CASE WHEN action LIKE '%hard_deleted' THEN 'purged' WHEN action LIKE '%undo%' OR action LIKE '%created' OR action = 'brewery_post' THEN 'live' ELSE 'deleted' END AS state
  FROM activity_log WHERE entity_id IS NOT NULL AND created_at IS NOT NULL
    AND action NOT LIKE 'favorite%' AND action NOT LIKE '%edited'),
latest AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY table_name, entity_id ORDER BY created_at DESC, id DESC) = 1),
states AS (
  SELECT 'breweries' AS table_name, id, deleted_at, NULL AS above FROM breweries
  UNION SELECT 'beers', b.id, b.deleted_at, w.deleted_at FROM beers b LEFT JOIN breweries w ON w.id = b.brewery_id
  UNION SELECT 'beer_reviews', r.id, r.deleted_at, w.deleted_at FROM beer_reviews r LEFT JOIN beers b ON b.id = r.beer_id LEFT JOIN breweries w ON w.id = b.brewery_id
  UNION SELECT 'review_photos', p.id, p.deleted_at, r.deleted_at FROM review_photos p LEFT JOIN beer_reviews r ON r.id = p.review_id),
judged AS (SELECT l.table_name, entity_id, l.state AS expected_state,
                  CASE WHEN s.id IS NULL THEN 'purged' WHEN s.deleted_at IS NOT NULL THEN 'deleted' ELSE 'live' END AS actual_state, l.id AS audit_id, s.deleted_at, s.above
           FROM latest l LEFT JOIN states s ON s.table_name = l.table_name AND s.id = l.entity_id)
SELECT table_name, entity_id, expected_state, actual_state, audit_id FROM judged
WHERE expected_state <> actual_state AND NOT (expected_state = 'live' AND coalesce(deleted_at = above, false))
"""
