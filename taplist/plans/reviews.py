"""Review listings: detail and global list, per-beer pages, deleted reviews and photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist import model
from taplist.operators.aggregates import nest_photos, with_photos
from taplist.operators.paging import listing, page_bounds
from taplist.operators.relational import LIVE, lookup, once_per_key, visible

REVIEW_COLUMNS = ["id", "author_id", "beer_id", "review", "rating", "date_created", "date_updated"]


def beer_names(beers: DataFrame, breweries: DataFrame) -> DataFrame:
    """One row per beer: its name, brewery id and name, and its own deletion stamp."""
    b = beers.select(
        "id",
        F.col("name").alias("beer_name"),
        F.col("brewery_id").alias("beer_brewery_id"),
        F.col("deleted_at").alias("beer_deleted_at"),
    )
    return lookup(b, breweries, "beer_brewery_id", {"brewery_name": "name"})


def named_reviews(reviews: DataFrame, beers: DataFrame, breweries: DataFrame, users: DataFrame, keep_deleted_beers: bool) -> DataFrame:
    """Reviews (each id once) with author, beer and brewery names.

    The beer dimension (beers joined to brewery names) is joined once; reviews
    whose beer exists and is soft-deleted are dropped unless
    ``keep_deleted_beers``.  Null or unmatched beer ids stay with null names.
    """
    r = lookup(reviews, users, "author_id", {"author_name": "display_name"})
    r = lookup(
        r,
        beer_names(beers, breweries),
        "beer_id",
        {"beer_name": "beer_name", "beer_brewery_id": "beer_brewery_id", "brewery_name": "brewery_name",
         "beer_deleted_at": "beer_deleted_at"},
    )
    if not keep_deleted_beers:
        r = r.filter(F.col("beer_deleted_at").isNull())
    return r


def review_detail_frame(c: model.Catalog) -> DataFrame:
    reviews = once_per_key(visible(c["beer_reviews"], LIVE).select(*REVIEW_COLUMNS))
    # Photos join on the review id right after the de-duplication, which
    # already hash-partitioned the reviews by id, so that join adds no shuffle
    # of the reviews.
    photos = nest_photos(visible(c["review_photos"], LIVE), order="position")
    out = named_reviews(with_photos(reviews, photos), c["beers"], c["breweries"], c["users"], keep_deleted_beers=False)
    return out.select(*REVIEW_COLUMNS, "author_name", "beer_name", "brewery_name", "photos")


_REVIEW_TABLES = ["beer_reviews", "beers", "breweries", "users", "review_photos"]


def review_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every live review whose beer is not deleted, with names and live photos by position."""
    return review_detail_frame(model.load(spark, folder, _REVIEW_TABLES))


def review_list(spark: SparkSession, folder: str, limit=None, offset=None) -> DataFrame:
    """The global review listing: review_detail's rows ranked newest created first."""
    detail = review_detail_frame(model.load(spark, folder, _REVIEW_TABLES))
    return listing(detail, [F.col("date_created").desc_nulls_first(), F.col("id").desc()], limit, offset)


def _pages_per_beer(c: model.Catalog, beer_ids: DataFrame, limit: int, offset: int) -> DataFrame:
    """One page of live reviews, newest first, for each of ``beer_ids``, with author names.

    Copies of a review share a ``dense_rank``, so every task can cut each beer's rows
    before the shuffle, and texts that are on no page never move.  Copies are removed from the pages.
    """
    live = visible(c["beer_reviews"], LIVE).where("beer_id is not null")
    newest = Window.partitionBy("beer_id").orderBy(F.col("date_created").desc_nulls_first(), F.col("id").desc())
    page = live.withColumn("rank", F.dense_rank().over(newest)).where(F.col("rank") <= offset + limit)
    page = page.where(F.col("rank") > offset).withColumn("rank", F.col("rank").cast("long"))
    page = once_per_key(page.join(beer_ids.toDF("_beer"), F.col("beer_id") == F.col("_beer"), "left_semi"))
    totals = live.groupBy("beer_id").agg(F.countDistinct("id").alias("total"))
    return lookup(page.join(totals, "beer_id"), c["users"], "author_id", {"author_name": "display_name"})


def beer_review_pages(spark: SparkSession, folder: str, limit=None, offset=None) -> DataFrame:
    """For every live beer, one page of its live reviews (newest first) with names and photos.

    Reviews are paged per beer before any lookup, so a beer holding a large
    share of all reviews contributes only its page to the later joins.
    """
    limit, offset = page_bounds(limit, offset)
    c = model.load(spark, folder, ["beers", "beer_reviews", "users", "review_photos"])
    page = _pages_per_beer(c, visible(c["beers"], LIVE).select("id"), limit, offset)
    photos = nest_photos(
        visible(c["review_photos"], LIVE).join(page.select(F.col("id").alias("_pr")), F.col("review_id") == F.col("_pr"), "left_semi"),
        order="newest",
    )
    out = with_photos(page, photos)
    return out.select(
        "beer_id", "rank", "id", "rating", "review", "author_id", "author_name", "date_created",
        "date_updated", "photos", F.col("total").cast("long").alias("total"),
    )


def deleted_beer_detail(spark: SparkSession, folder: str, limit=None, offset=None) -> DataFrame:
    """Every soft-deleted beer with names, decoded abv and a nested page of its live reviews.

    Each beer gets its live reviews ranked newest created first (nulls
    first, then id descending); the page (offset, offset + limit] is nested
    as an array in rank order, each review with author name and live photos
    (newest first).  review_total counts the beer's live reviews.
    """
    from taplist.plans.beers import BEER_COLUMNS, beer_rows

    limit, offset = page_bounds(limit, offset)
    c = model.load(spark, folder, ["beers", "breweries", "users", "beer_reviews", "review_photos"])
    dead = beer_rows(visible(c["beers"], "true"), c["breweries"], c["users"]).select(*BEER_COLUMNS, "deleted_at")
    page = _pages_per_beer(c, dead.select("id"), limit, offset)
    photos = nest_photos(
        visible(c["review_photos"], LIVE).join(page.select(F.col("id").alias("_pr")), F.col("review_id") == F.col("_pr"), "left_semi"),
        order="newest",
    )
    page = with_photos(page, photos)
    element = F.struct(
        "rank",
        F.struct("id", "rating", "review", "author_id", "author_name", "date_created", "date_updated", "photos").alias("r"),
    )
    nested = page.groupBy(F.col("beer_id").alias("_nb")).agg(
        F.transform(F.array_sort(F.collect_list(element)), lambda e: e["r"]).alias("reviews"),
        F.first("total").alias("review_total"),
    )
    out = dead.join(nested, F.col("id") == F.col("_nb"), "left")
    return out.select(
        *BEER_COLUMNS, "deleted_at", F.coalesce("review_total", F.lit(0)).cast("long").alias("review_total"),
        F.coalesce("reviews", F.array()).alias("reviews"),
    )


def own_review(spark: SparkSession, folder: str) -> DataFrame:
    """For each queued review insert, the actor's existing review of that beer, deleted or not."""
    c = model.load(spark, folder, ["change_requests", "beer_reviews"])
    probes = (
        c["change_requests"]
        .filter((F.col("op") == "insert") & (F.col("entity") == "beer_reviews") & F.col("review.beer_id").isNotNull())
        .select("seq", "actor_id", F.col("review.beer_id").alias("probe_beer"))
        .dropDuplicates(["seq"])
    )
    wanted = probes.select(F.col("actor_id").alias("_a"), F.col("probe_beer").alias("_b"))
    reviews = c["beer_reviews"].select("id", "author_id", "beer_id", "rating", "review", "date_created", "deleted_at")
    reviews = once_per_key(reviews.join(wanted, (F.col("author_id") == F.col("_a")) & (F.col("beer_id") == F.col("_b")), "left_semi"))
    hit = probes.join(
        reviews,
        (F.col("author_id") == F.col("actor_id")) & (F.col("beer_id") == F.col("probe_beer")),
        "inner",
    )
    return hit.select("seq", "id", "rating", "review", "date_created", "deleted_at")


def deleted_reviews(spark: SparkSession, folder: str, limit=None, offset=None) -> DataFrame:
    """Soft-deleted reviews, latest deletion first, with names, the beer's stamp and all photos."""
    c = model.load(spark, folder, _REVIEW_TABLES)
    reviews = once_per_key(visible(c["beer_reviews"], "true").select(*REVIEW_COLUMNS, "deleted_at"))
    reviews = with_photos(reviews, nest_photos(c["review_photos"], order="position"))
    out = named_reviews(reviews, c["beers"], c["breweries"], c["users"], keep_deleted_beers=True)
    out = out.select(
        "id", "author_id", "beer_id", "review", "rating", "date_created", "deleted_at", "author_name",
        "beer_name", "brewery_name", F.col("beer_deleted_at"), "photos",
    )
    return listing(out, [F.col("deleted_at").desc_nulls_first(), F.col("id").desc()], limit, offset)


def deleted_photos(spark: SparkSession, folder: str, limit=None, offset=None) -> DataFrame:
    """Soft-deleted photos, latest deletion first, with the review's rating, text and beer name."""
    c = model.load(spark, folder, ["review_photos", "beer_reviews", "users", "beers"])
    photos = visible(c["review_photos"], "true").select("id", "review_id", "user_id", "photo_url", "position", "deleted_at")
    reviews = c["beer_reviews"].select("id", "rating", "review", "beer_id")
    reviews = once_per_key(reviews.join(photos.select(F.col("review_id").alias("_r")), F.col("id") == F.col("_r"), "left_semi"))
    reviews = lookup(reviews, c["beers"], "beer_id", {"beer_name": "name"})
    out = lookup(photos, reviews, "review_id", {"rating": "rating", "review": "review", "beer_name": "beer_name"})
    out = lookup(out, c["users"], "user_id", {"user_name": "display_name"})
    out = out.select("id", "review_id", "user_id", "photo_url", "position", "deleted_at", "rating", "review", "user_name", "beer_name")
    return listing(out, [F.col("deleted_at").desc_nulls_first(), F.col("id").desc()], limit, offset)


def admin_reviews(spark: SparkSession, folder: str, mode: str = LIVE, limit=None, offset=None) -> DataFrame:
    """Admin listing of reviews in a visibility mode, never of deleted beers, newest update first."""
    c = model.load(spark, folder, ["beer_reviews", "beers", "breweries", "users"])
    reviews = once_per_key(visible(c["beer_reviews"], mode))
    named = named_reviews(reviews, c["beers"], c["breweries"], c["users"], keep_deleted_beers=False)
    out = named.select(
        *REVIEW_COLUMNS, "deleted_at", "author_name", "beer_name",
        F.col("beer_brewery_id").alias("brewery_id"), "brewery_name",
    )
    return listing(out, [F.col("date_updated").desc_nulls_first(), F.col("id").desc()], limit, offset)


_PHOTO_JSON = "to_json(struct(id, photo_url, date_updated, position))"

REVIEW_DETAIL_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM beer_reviews WHERE deleted_at IS NULL),
p AS (SELECT review_id, list({'id': id, 'photo_url': photo_url, 'date_updated': date_updated, 'position': position}
                            ORDER BY position NULLS LAST, id) AS photos
      FROM review_photos WHERE deleted_at IS NULL GROUP BY review_id)
SELECT r.id, r.author_id, r.beer_id, r.review, r.rating, r.date_created, r.date_updated,
       u.display_name AS author_name, b.name AS beer_name, br.name AS brewery_name,
       coalesce(p.photos, []) AS photos
FROM r LEFT JOIN users u ON u.id = r.author_id
LEFT JOIN beers b ON b.id = r.beer_id
LEFT JOIN breweries br ON br.id = b.brewery_id
LEFT JOIN p ON p.review_id = r.id
WHERE b.deleted_at IS NULL
"""

REVIEW_LIST_SQL = f"""
SELECT *, row_number() OVER (ORDER BY date_created DESC NULLS FIRST, id DESC) AS rank, count(*) OVER () AS total
FROM ({REVIEW_DETAIL_SQL})
"""

BEER_REVIEW_PAGES_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM beer_reviews WHERE deleted_at IS NULL AND beer_id IS NOT NULL),
lr AS (SELECT r.* FROM r JOIN beers b ON b.id = r.beer_id AND b.deleted_at IS NULL),
ranked AS (SELECT lr.*, row_number() OVER (PARTITION BY beer_id ORDER BY date_created DESC NULLS FIRST, id DESC) AS rank,
                  count(*) OVER (PARTITION BY beer_id) AS total FROM lr),
p AS (SELECT review_id, list({'id': id, 'photo_url': photo_url, 'date_updated': date_updated, 'position': position}
                            ORDER BY date_created DESC NULLS FIRST, id DESC) AS photos
      FROM review_photos WHERE deleted_at IS NULL GROUP BY review_id)
SELECT k.beer_id, k.rank, k.id, k.rating, k.review, k.author_id, u.display_name AS author_name,
       k.date_created, k.date_updated, coalesce(p.photos, []) AS photos, k.total
FROM ranked k LEFT JOIN users u ON u.id = k.author_id LEFT JOIN p ON p.review_id = k.id
WHERE k.rank <= 10
"""

OWN_REVIEW_SQL = """
WITH probes AS (SELECT DISTINCT seq, actor_id, review.beer_id AS beer_id FROM change_requests
                WHERE op = 'insert' AND entity = 'beer_reviews' AND review.beer_id IS NOT NULL),
r AS (SELECT DISTINCT ON (id) * FROM beer_reviews)
SELECT p.seq, r.id, r.rating, r.review, r.date_created, r.deleted_at
FROM probes p JOIN r ON r.author_id = p.actor_id AND r.beer_id = p.beer_id
"""

DELETED_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM beer_reviews WHERE deleted_at IS NOT NULL),
p AS (SELECT review_id, list({'id': id, 'photo_url': photo_url, 'date_updated': date_updated, 'position': position}
                            ORDER BY position NULLS LAST, id) AS photos
      FROM review_photos GROUP BY review_id)
SELECT r.id, r.author_id, r.beer_id, r.review, r.rating, r.date_created, r.deleted_at,
       u.display_name AS author_name, b.name AS beer_name, br.name AS brewery_name,
       b.deleted_at AS beer_deleted_at, coalesce(p.photos, []) AS photos,
       row_number() OVER (ORDER BY r.deleted_at DESC, r.id DESC) AS rank, count(*) OVER () AS total
FROM r LEFT JOIN users u ON u.id = r.author_id
LEFT JOIN beers b ON b.id = r.beer_id
LEFT JOIN breweries br ON br.id = b.brewery_id
LEFT JOIN p ON p.review_id = r.id
"""

DELETED_PHOTOS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM beer_reviews)
SELECT p.id, p.review_id, p.user_id, p.photo_url, p.position, p.deleted_at, r.rating, r.review,
       u.display_name AS user_name, b.name AS beer_name,
       row_number() OVER (ORDER BY p.deleted_at DESC, p.id DESC) AS rank, count(*) OVER () AS total
FROM review_photos p LEFT JOIN r ON r.id = p.review_id
LEFT JOIN users u ON u.id = p.user_id LEFT JOIN beers b ON b.id = r.beer_id
WHERE p.deleted_at IS NOT NULL
"""

ADMIN_REVIEWS_LIVE_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM beer_reviews WHERE deleted_at IS NULL)
SELECT r.id, r.author_id, r.beer_id, r.review, r.rating, r.date_created, r.date_updated, r.deleted_at,
       u.display_name AS author_name, b.name AS beer_name, b.brewery_id, br.name AS brewery_name,
       row_number() OVER (ORDER BY r.date_updated DESC NULLS FIRST, r.id DESC) AS rank, count(*) OVER () AS total
FROM r LEFT JOIN users u ON u.id = r.author_id
LEFT JOIN beers b ON b.id = r.beer_id
LEFT JOIN breweries br ON br.id = b.brewery_id
WHERE b.deleted_at IS NULL
"""

DELETED_BEER_DETAIL_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM beer_reviews WHERE deleted_at IS NULL AND beer_id IS NOT NULL),
k AS (SELECT r.*, row_number() OVER (PARTITION BY beer_id ORDER BY date_created DESC NULLS FIRST, id DESC) AS rn,
             count(*) OVER (PARTITION BY beer_id) AS n FROM r),
p AS (SELECT review_id, list({'id': id, 'photo_url': photo_url, 'date_updated': date_updated, 'position': position}
                            ORDER BY date_created DESC NULLS FIRST, id DESC) AS photos
      FROM review_photos WHERE deleted_at IS NULL GROUP BY review_id),
nested AS (SELECT k.beer_id, max(k.n) AS review_total,
                  list({'id': k.id, 'rating': k.rating, 'review': k.review, 'author_id': k.author_id,
                        'author_name': u.display_name, 'date_created': k.date_created, 'date_updated': k.date_updated,
                        'photos': coalesce(p.photos, [])} ORDER BY k.rn) AS reviews
           FROM k LEFT JOIN users u ON u.id = k.author_id LEFT JOIN p ON p.review_id = k.id
           WHERE k.rn <= 10 GROUP BY k.beer_id)
SELECT b.id, b.name, b.brewery_id, br.name AS brewery_name, b.description, b.style, b.ibu,
       CAST(b.abv AS DOUBLE) / 10 AS abv, b.color, b.cover_image, b.author_id, u.display_name AS author_name,
       b.date_created, b.date_updated, b.deleted_at,
       coalesce(nested.review_total, 0) AS review_total, coalesce(nested.reviews, []) AS reviews
FROM beers b LEFT JOIN breweries br ON br.id = b.brewery_id LEFT JOIN users u ON u.id = b.author_id
LEFT JOIN nested ON nested.beer_id = b.id
WHERE b.deleted_at IS NOT NULL
"""
