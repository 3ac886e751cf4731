"""Export of live beers as nested JSON documents with their live reviews and photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model
from taplist.operators.aggregates import nest_photos, with_photos
from taplist.operators.relational import LIVE, lookup, once_per_key, visible
from taplist.plans.beers import beer_rows
from taplist.session import scratch_dir

# Reviews per document.  A beer with more live reviews is exported as several
# documents (parts), so no document, and no task building one, has to hold an
# unbounded number of reviews.
REVIEWS_PER_DOCUMENT = 1000


def beer_documents(c: model.Catalog, per_document: int = REVIEWS_PER_DOCUMENT) -> DataFrame:
    """One row per (live beer, part): beer fields, names and a bounded array of its live reviews.

    Reviews are spread over a beer's parts by a hash of their id, so the
    grouping key (beer, part) splits a heavily reviewed beer into parts of
    about ``per_document`` reviews each.  Each review's part and author are looked up by ids alone;
    its text is shuffled only twice, to meet them and its photos, and to join the document.
    """
    beers = beer_rows(visible(c["beers"], LIVE), c["breweries"], c["users"]).select(
        "id", "name", "brewery_id", "brewery_name", "description", "style", "ibu", "abv", "color", "cover_image",
        "author_id", "author_name", "date_created", "date_updated",
    )
    live = visible(c["beer_reviews"], LIVE).filter(F.col("beer_id").isNotNull())
    ids = once_per_key(live.select("id", "beer_id", "author_id"))
    counts = ids.groupBy(F.col("beer_id").alias("_cb")).agg(F.count(F.lit(1)).alias("live_reviews"))
    counts = counts.withColumn("parts", F.ceil(F.col("live_reviews") / F.lit(per_document)))
    places = ids.join(visible(c["beers"], LIVE).select(F.col("id").alias("_live")), F.col("beer_id") == F.col("_live"), "left_semi")
    places = places.join(counts, F.col("beer_id") == F.col("_cb")).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    places = lookup(places, c["users"], "author_id", {"author_name": "display_name"}).select(F.col("id").alias("_review"), "part", "author_name")
    reviews = once_per_key(live).join(places, F.col("id") == F.col("_review"))
    reviews = with_photos(reviews, nest_photos(visible(c["review_photos"], LIVE), order="position"))
    element = F.struct(
        F.col("date_created").alias("k1"), F.col("id").alias("k2"),
        F.struct("id", "author_id", "author_name", "rating", "review", "date_created", "date_updated", "photos").alias("r"),
    )
    nested = reviews.groupBy(F.col("beer_id").alias("_nb"), F.col("part").alias("_np")).agg(
        F.transform(F.reverse(F.array_sort(F.collect_list(element))), lambda e: e["r"]).alias("reviews"))
    docs = beers.join(counts, F.col("id") == F.col("_cb"), "left").withColumn("live_reviews", F.coalesce(F.col("live_reviews"), F.lit(0)).cast("long"))
    docs = docs.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts") - 1, F.lit(0)).cast("int"))))
    docs = docs.join(nested, (F.col("id") == F.col("_nb")) & (F.col("part") == F.col("_np")), "left").where("live_reviews = 0 or _nb is not null")
    return docs.select(*beers.columns, "part", F.coalesce(F.col("reviews"), F.array()).alias("reviews"), "live_reviews")


TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_documents(docs: DataFrame, target: str) -> None:
    """Write documents as JSON lines, keeping null fields."""
    docs.write.mode("errorifexists").option("ignoreNullFields", "false").option("timestampFormat", TIMES).json(target)


def export_beer_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write live beers as JSON documents (one or more parts per beer) with live reviews and photos, and read them back.

    Without a target they go to a new folder under the shared checkpoint folder.
    """
    docs = beer_documents(model.load(spark, folder, ["beers", "breweries", "users", "beer_reviews", "review_photos"]))
    target = target or scratch_dir(spark, "beer-documents")
    write_documents(docs, target)
    return spark.read.schema(docs.schema).option("timestampFormat", TIMES).json(target)
