"""Beer listings: the catalogue page, detail views, rating summary and admin listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model
from taplist.functions.expressions import abv_decode
from taplist.operators.aggregates import rating_summary as _rating_summary
from taplist.operators.aggregates import rating_totals, with_ratings
from taplist.operators.paging import listing
from taplist.operators.relational import LIVE, lookup, visible

BEER_COLUMNS = [
    "id", "name", "brewery_id", "brewery_name", "description", "style", "ibu", "abv", "color",
    "cover_image", "author_id", "author_name", "date_created", "date_updated",
]


def newest_updated_first():
    return [F.col("date_updated").desc_nulls_first(), F.col("id").desc()]


def beer_rows(beers: DataFrame, breweries: DataFrame, users: DataFrame) -> DataFrame:
    """Beers with brewery and author names (deleted parents still name) and decoded abv."""
    named = lookup(beers, breweries, "brewery_id", {"brewery_name": "name"})
    named = lookup(named, users, "author_id", {"author_name": "display_name"})
    return named.withColumn("abv", abv_decode("abv"))


def beer_catalog_frame(beers, breweries, users, reviews, limit=None, offset=None) -> DataFrame:
    """Live beers with rating aggregates that count deleted reviews, ranked by last update.

    Ratings are aggregated per beer before the join (partial aggregation makes
    a heavily reviewed beer cheap), so the join sees one row per beer.
    """
    live = visible(beers, LIVE)
    rated = with_ratings(beer_rows(live, breweries, users), rating_totals(reviews), include_deleted=True)
    ranked = listing(rated.select(*BEER_COLUMNS, "avg_rating", "review_count"), newest_updated_first(), limit, offset)
    return ranked.select(*BEER_COLUMNS, "avg_rating", "review_count", "rank", "total")


def beer_catalog(spark: SparkSession, folder: str, limit=None, offset=None) -> DataFrame:
    """Catalogue listing: every live beer ranked by date_updated (newest first) with its page total."""
    c = model.load(spark, folder, ["beers", "breweries", "users", "beer_reviews"])
    return beer_catalog_frame(c["beers"], c["breweries"], c["users"], c["beer_reviews"], limit, offset)


def beer_detail_frame(beers, breweries, users, reviews) -> DataFrame:
    live = visible(beers, LIVE)
    rated = with_ratings(beer_rows(live, breweries, users), rating_totals(reviews), include_deleted=False)
    return rated.select(*BEER_COLUMNS, "avg_rating", "review_count")


def beer_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Detail view of every live beer; ratings count only live reviews."""
    c = model.load(spark, folder, ["beers", "breweries", "users", "beer_reviews"])
    return beer_detail_frame(c["beers"], c["breweries"], c["users"], c["beer_reviews"])


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewed beer id: counts and means with and without deleted reviews."""
    return _rating_summary(model.read_table(spark, folder, "beer_reviews"))


def deleted_beers(spark: SparkSession, folder: str, limit=None, offset=None) -> DataFrame:
    """Soft-deleted beers ranked by deletion time, newest first."""
    c = model.load(spark, folder, ["beers", "breweries", "users"])
    rows = beer_rows(visible(c["beers"], "true"), c["breweries"], c["users"]).select(*BEER_COLUMNS, "deleted_at")
    ranked = listing(rows, [F.col("deleted_at").desc_nulls_first(), F.col("id").desc()], limit, offset)
    return ranked.select(*BEER_COLUMNS, "deleted_at", "rank", "total")


def admin_beers(spark: SparkSession, folder: str, mode: str = LIVE, limit=None, offset=None) -> DataFrame:
    """Admin listing of beers in a visibility mode, newest update first."""
    c = model.load(spark, folder, ["beers", "breweries", "users"])
    rows = beer_rows(visible(c["beers"], mode), c["breweries"], c["users"]).select(*BEER_COLUMNS, "deleted_at")
    ranked = listing(rows, newest_updated_first(), limit, offset)
    return ranked.select(*BEER_COLUMNS, "deleted_at", "rank", "total")


def live_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all live beers and breweries, unordered."""
    c = model.load(spark, folder, ["beers", "breweries"])
    beers = visible(c["beers"], LIVE).select(F.lit("beers").alias("kind"), "id")
    breweries = visible(c["breweries"], LIVE).select(F.lit("breweries").alias("kind"), "id")
    return beers.unionByName(breweries).dropDuplicates(["kind", "id"])


# Reference SQL (DuckDB dialect) stating what the jobs above return, used as
# their tests.  Tables are views named like the Parquet files.
_RATINGS_SQL = """
  SELECT beer_id,
         count(*) AS n_all, sum(rating) AS s_all,
         count(*) FILTER (WHERE deleted_at IS NULL) AS n_live,
         coalesce(sum(rating) FILTER (WHERE deleted_at IS NULL), 0) AS s_live
  FROM (SELECT DISTINCT ON (id) id, beer_id, rating, deleted_at FROM beer_reviews)
  WHERE beer_id IS NOT NULL GROUP BY beer_id
"""


def _mean_sql(s: str, n: str) -> str:
    return f"CASE WHEN coalesce({n},0) > 0 THEN CAST(((200*{s} + {n}) // (2*{n})) / 100.0 AS DECIMAL(3,2)) ELSE 0.00 END"


_BEER_SELECT = """
  b.id, b.name, b.brewery_id, br.name AS brewery_name, b.description, b.style, b.ibu,
  CAST(b.abv AS DOUBLE) / 10 AS abv, b.color, b.cover_image, b.author_id, u.display_name AS author_name,
  b.date_created, b.date_updated
"""

BEER_CATALOG_SQL = f"""
WITH r AS ({_RATINGS_SQL})
SELECT {_BEER_SELECT},
  {_mean_sql('r.s_all', 'r.n_all')} AS avg_rating, coalesce(r.n_all, 0) AS review_count,
  row_number() OVER (ORDER BY b.date_updated DESC NULLS FIRST, b.id DESC) AS rank,
  count(*) OVER () AS total
FROM beers b LEFT JOIN breweries br ON br.id = b.brewery_id LEFT JOIN users u ON u.id = b.author_id
LEFT JOIN r ON r.beer_id = b.id
WHERE b.deleted_at IS NULL
"""

BEER_DETAIL_SQL = f"""
WITH r AS ({_RATINGS_SQL})
SELECT {_BEER_SELECT},
  {_mean_sql('r.s_live', 'r.n_live')} AS avg_rating, coalesce(r.n_live, 0) AS review_count
FROM beers b LEFT JOIN breweries br ON br.id = b.brewery_id LEFT JOIN users u ON u.id = b.author_id
LEFT JOIN r ON r.beer_id = b.id
WHERE b.deleted_at IS NULL
"""

RATING_SUMMARY_SQL = f"""
WITH r AS ({_RATINGS_SQL})
SELECT beer_id, n_all AS count_all, {_mean_sql('s_all', 'n_all')} AS avg_all,
       n_live AS count_live, {_mean_sql('s_live', 'n_live')} AS avg_live
FROM r
"""

DELETED_BEERS_SQL = f"""
SELECT {_BEER_SELECT}, b.deleted_at,
  row_number() OVER (ORDER BY b.deleted_at DESC, b.id DESC) AS rank, count(*) OVER () AS total
FROM beers b LEFT JOIN breweries br ON br.id = b.brewery_id LEFT JOIN users u ON u.id = b.author_id
WHERE b.deleted_at IS NOT NULL
"""

ADMIN_BEERS_LIVE_SQL = f"""
SELECT {_BEER_SELECT}, b.deleted_at,
  row_number() OVER (ORDER BY b.date_updated DESC NULLS FIRST, b.id DESC) AS rank, count(*) OVER () AS total
FROM beers b LEFT JOIN breweries br ON br.id = b.brewery_id LEFT JOIN users u ON u.id = b.author_id
WHERE b.deleted_at IS NULL
"""

LIVE_IDS_SQL = """
SELECT DISTINCT 'beers' AS kind, id FROM beers WHERE deleted_at IS NULL
UNION ALL
SELECT DISTINCT 'breweries' AS kind, id FROM breweries WHERE deleted_at IS NULL
"""


def beer_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per live beer, how many live reviews gave each number of stars."""
    c = model.load(spark, folder, ["beers", "beer_reviews"])
    reviews = c["beer_reviews"].where("deleted_at is null and beer_id is not null").select("id", "beer_id", "rating").distinct()
    stars = [F.count_if(F.col("rating") == n).alias(f"stars_{n}") for n in range(1, 6)]
    counts = reviews.groupBy(F.col("beer_id").alias("id")).agg(*stars)
    return c["beers"].where("deleted_at is null").select("id").join(counts, "id", "left").fillna(0)


BEER_RATING_HISTOGRAM_SQL = """
SELECT b.id, """ + ", ".join(f"count(r.id) FILTER (r.rating = {n}) AS stars_{n}" for n in range(1, 6)) + """
FROM beers b LEFT JOIN (SELECT DISTINCT id, beer_id, rating FROM beer_reviews WHERE deleted_at IS NULL) r ON r.beer_id = b.id
WHERE b.deleted_at IS NULL GROUP BY b.id
"""
