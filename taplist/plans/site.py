"""Pages of the statically generated site that a new build must write again or remove."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model
from taplist.operators.relational import lookup, once_per_key

LAST_BUILD = "2026-06-01T00:00:00Z"


def _changed(table: DataFrame, *columns: str) -> DataFrame:
    return table.select(*columns, F.greatest("date_updated", "deleted_at").alias("changed"))


def page_changes(c: model.Catalog, since: str = LAST_BUILD) -> DataFrame:
    """``page, id, action, changed_at`` of every beer and brewery page that is out of date.

    A beer's page also shows its brewery and its ratings, a brewery's page its
    beers, so a change or deletion of those counts as well.  Child rows are
    reduced to one time per parent before they meet it.
    """
    breweries, beers = (once_per_key(c[t]) for t in ("breweries", "beers"))
    rated = _changed(c["beer_reviews"], "beer_id").groupBy("beer_id").agg(F.max("changed").alias("changed"))
    brewed = _changed(c["beers"], "brewery_id").groupBy("brewery_id").agg(F.max("changed").alias("changed"))
    beer_pages = lookup(_changed(beers, "id", "brewery_id", "deleted_at"), _changed(breweries, "id"), "brewery_id", {"parent": "changed"})
    beer_pages = lookup(beer_pages, rated, "id", {"children": "changed"}, dim_key="beer_id")
    brewery_pages = lookup(_changed(breweries, "id", "deleted_at"), brewed, "id", {"children": "changed"}, dim_key="brewery_id")
    pages = beer_pages.select(F.lit("beers").alias("page"), "id", "deleted_at", F.greatest("changed", "parent", "children").alias("latest")).unionByName(
        brewery_pages.select(F.lit("breweries").alias("page"), "id", "deleted_at", F.greatest("changed", "children").alias("latest")))
    changed_at = F.coalesce("deleted_at", "latest")
    action = F.when(F.col("deleted_at").isNull(), "rebuild").otherwise("remove")
    return pages.select("page", "id", action.alias("action"), changed_at.alias("changed_at")).filter(F.col("changed_at") > F.lit(since).cast("timestamp"))


def static_page_rebuilds(spark: SparkSession, folder: str, since: str = LAST_BUILD) -> DataFrame:
    """Beer and brewery pages to rebuild or remove since the last build of the site."""
    return page_changes(model.load(spark, folder, ["breweries", "beers", "beer_reviews"]), since)


STATIC_PAGE_REBUILDS_SQL = """
WITH b AS (SELECT DISTINCT ON (id) *, greatest(date_updated, deleted_at) AS t FROM beers),
w AS (SELECT DISTINCT ON (id) *, greatest(date_updated, deleted_at) AS t FROM breweries),
p AS (
  SELECT 'beers' AS page, id, deleted_at,
         greatest(t, (SELECT max(w.t) FROM w WHERE w.id = b.brewery_id),
                  (SELECT max(greatest(r.date_updated, r.deleted_at)) FROM beer_reviews r WHERE r.beer_id = b.id)) AS latest FROM b
  UNION ALL
  SELECT 'breweries', id, deleted_at, greatest(t, (SELECT max(b.t) FROM b WHERE b.brewery_id = w.id)) FROM w)
SELECT page, id, 'rebuild' AS action, latest AS changed_at FROM p WHERE deleted_at IS NULL AND latest > TIMESTAMPTZ '2026-06-01 00:00:00+00'
UNION ALL
SELECT page, id, 'remove', deleted_at FROM p WHERE deleted_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""
