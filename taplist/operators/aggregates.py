"""Rating aggregates and nested photo arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplist.functions.expressions import mean_2dp
from taplist.operators.relational import once_per_key

PHOTO_FIELDS = ("id", "photo_url", "date_updated", "position")


def rating_totals(reviews: DataFrame) -> DataFrame:
    """Per beer_id: review count and rating sum over all reviews and over live ones.

    Repeated review rows are identical copies, so each review id is taken once
    (a shuffle on the unique id) before a partially aggregated group-by on
    beer_id: each map task combines its rows first, so a beer holding a tenth
    of all reviews sends one partial row per task, not its reviews.
    """
    r = once_per_key(reviews.select("id", "beer_id", "rating", "deleted_at"))
    live = F.col("deleted_at").isNull()
    return (
        r.filter(F.col("beer_id").isNotNull())
        .groupBy("beer_id")
        .agg(
            F.count(F.lit(1)).alias("count_all"),
            F.sum("rating").alias("sum_all"),
            F.count(F.when(live, F.lit(1))).alias("count_live"),
            F.coalesce(F.sum(F.when(live, F.col("rating"))), F.lit(0)).alias("sum_live"),
        )
    )


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Per beer id referenced by any review: counts and half-up 2-place means, all and live."""
    t = rating_totals(reviews)
    return t.select(
        "beer_id",
        F.col("count_all").cast("long").alias("count_all"),
        mean_2dp("sum_all", "count_all").alias("avg_all"),
        F.col("count_live").cast("long").alias("count_live"),
        mean_2dp("sum_live", "count_live").alias("avg_live"),
    )


def with_ratings(beers: DataFrame, totals: DataFrame, include_deleted: bool) -> DataFrame:
    """Left join beers to rating totals; a beer with no reviews gets 0 and 0."""
    n, s = ("count_all", "sum_all") if include_deleted else ("count_live", "sum_live")
    t = totals.select(F.col("beer_id").alias("_rb"), F.col(n).alias("_n"), F.col(s).alias("_s"))
    joined = beers.join(t, F.col("id") == F.col("_rb"), "left")
    n_col = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return (
        joined.withColumn("avg_rating", mean_2dp(F.coalesce(F.col("_s"), F.lit(0)), n_col))
        .withColumn("review_count", n_col)
        .drop("_rb", "_n", "_s")
    )


def nest_photos(photos: DataFrame, order: str = "position", key: str = "review_id") -> DataFrame:
    """Per review: its photos as array<struct<id, photo_url, date_updated, position>>.

    ``order='position'`` sorts by position (nulls last) then id ascending;
    ``'newest'`` by date_created descending (nulls first) then id descending.  A review has at most a handful
    of photos (four slots), so each array is small.
    """
    if order == "position":
        # position ascending with nulls last, then id
        sort_key = F.struct(F.col("position").isNull().alias("k0"), F.col("position").alias("k1"), F.col("id").alias("k2"))
        arr = F.array_sort(F.collect_list(F.struct(sort_key.alias("k"), *[F.col(c) for c in PHOTO_FIELDS])))
    elif order == "newest":
        # date_created descending with nulls first, then id descending
        sort_key = F.struct(F.col("date_created").isNull().alias("k0"), F.col("date_created").alias("k1"), F.col("id").alias("k2"))
        arr = F.reverse(F.array_sort(F.collect_list(F.struct(sort_key.alias("k"), *[F.col(c) for c in PHOTO_FIELDS]))))
    else:
        raise ValueError(order)
    strip = F.transform(arr, lambda e: F.struct(*[e[c].alias(c) for c in PHOTO_FIELDS]))
    return photos.groupBy(F.col(key).alias("_photo_review")).agg(strip.alias("photos"))


def with_photos(reviews: DataFrame, nested: DataFrame) -> DataFrame:
    """Left join nested photo arrays onto reviews; a review without photos gets an empty array."""
    empty = F.array().cast("array<struct<id:string,photo_url:string,date_updated:timestamp,position:int>>")
    return (
        reviews.join(nested, F.col("id") == F.col("_photo_review"), "left")
        .withColumn("photos", F.coalesce(F.col("photos"), empty))
        .drop("_photo_review")
    )
