"""The streaming jobs: kept request log, quota counts, audit-trail ingest and live rating summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist.functions.expressions import mean_2dp
from taplist.plans.requests import QUOTA_LIMIT, QUOTA_WINDOW_SECONDS, log_lines
from taplist.streaming.common import paths, run_to_end, scratch, table_stream, write_dated_batch

MICROS_PER_DAY = 86_400_000_000


# ------------------------------------------------------------------ kept request log


def start_request_log(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None,
                      lateness: str = "3 hours") -> None:
    """Stream the request log into ``target``: redacted lines, one per request id, partitioned by UTC date.

    Repeated deliveries are dropped by request id in the streaming state,
    which the watermark bounds to ``lateness`` of event time; a row up to that
    late is still kept.  Each micro-batch writes its own folders, replaced as
    a whole if the batch runs again, so restarts add nothing twice.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / F.lit(MICROS_PER_DAY)).cast("int"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_dated_batch(log_lines(batch).withColumn("log_date", day), target, "log_date", "request_id", batch_id)

    stream = table_stream(spark, source, "api_requests", max_files)
    unique = stream.withWatermark("started_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    run_to_end(unique.writeStream.foreachBatch(write_batch), checkpoint)


def read_request_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("log_date", "batch_id")


def request_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the kept-log stream over a table folder into a fresh output and return the kept log."""
    out, ck = paths(scratch(spark, "request-log"))
    start_request_log(spark, folder, out, ck)
    return read_request_log(spark, out)


# ------------------------------------------------------------------ quota counts


def start_quota_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, lateness: str = "3 hours",
    window_seconds: int = QUOTA_WINDOW_SECONDS, max_files: int | None = None,
) -> None:
    """Per-client request counts in aligned windows, kept current as the log streams in.

    Repeated deliveries are dropped by request id within the watermark; rows
    up to ``lateness`` behind the newest event still count.  Each micro-batch
    appends the windows it changed; the reader keeps the newest count per
    window.
    """
    stream = table_stream(spark, source, "api_requests", max_files)
    counts = (
        stream.withWatermark("started_at", lateness)
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(F.window("started_at", f"{window_seconds} seconds"), "ip")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("ip", F.col("window.start").alias("window_start"), "requests")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(target)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_quota_counts(spark: SparkSession, target: str, limit: int = QUOTA_LIMIT) -> DataFrame:
    latest = spark.read.parquet(target).groupBy("ip", "window_start").agg(F.max("requests").alias("requests"))
    return latest.withColumn("over_limit", F.greatest(F.col("requests") - F.lit(limit), F.lit(0)).cast("long"))


def request_quota_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quota-count stream over a table folder and return the final counts."""
    out, ck = paths(scratch(spark, "quota"))
    start_quota_counts(spark, folder, out, ck, lateness="3 hours")
    return read_quota_counts(spark, out)


# ------------------------------------------------------------------ audit trail ingest


def start_activity_ingest(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None,
                          lateness: str = "4 days") -> None:
    """Stream the audit trail into ``target``, one row per id, partitioned by created_date; late rows kept.

    De-duplication keys on (id, created_at) under a watermark of ``lateness``,
    so the state holds only that much event time; rows up to that late are
    kept.  created_at has no time zone, so the watermark runs on its UTC
    reading.  Each micro-batch replaces only its own folders, so a re-run
    batch adds nothing twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("_event").withColumn("created_date", F.to_date("created_at"))
        write_dated_batch(rows, target, "created_date", "id", batch_id)

    stream = table_stream(spark, source, "activity_log", max_files)
    event = F.to_utc_timestamp(F.col("created_at").cast("timestamp"), "UTC")
    unique = (
        stream.withColumn("_event", event)
        .withWatermark("_event", lateness)
        .dropDuplicates(["id", "_event"])
    )
    run_to_end(unique.writeStream.foreachBatch(write_batch), checkpoint)


def read_activity(spark: SparkSession, target: str) -> DataFrame:
    cols = ["id", "user_id", "action", "entity_type", "entity_id", "metadata", "created_at", "created_date"]
    return spark.read.parquet(target).select(*cols)


def activity_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the audit ingest over a table folder and return the deduplicated audit table."""
    out, ck = paths(scratch(spark, "audit-ingest"))
    start_activity_ingest(spark, folder, out, ck)
    return read_activity(spark, out)


# ------------------------------------------------------------------ live rating summary


def start_rating_summary(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> None:
    """Per-beer rating totals kept current as reviews stream in; each review id counts once.

    The de-duplication state holds every review id seen; use the RocksDB
    state store for large inputs so it lives on disk.
    """
    stream = table_stream(spark, source, "beer_reviews", max_files)
    live = F.col("deleted_at").isNull()
    totals = (
        stream.dropDuplicates(["id"])
        .filter(F.col("beer_id").isNotNull())
        .groupBy("beer_id")
        .agg(
            F.count(F.lit(1)).alias("count_all"),
            F.sum("rating").alias("sum_all"),
            F.count(F.when(live, 1)).alias("count_live"),
            F.sum(F.when(live, F.col("rating"))).alias("sum_live"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(target)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_rating_summary(spark: SparkSession, target: str) -> DataFrame:
    latest = spark.read.parquet(target).groupBy("beer_id").agg(
        F.max_by(F.struct("count_all", "sum_all", "count_live", "sum_live"), "batch_id").alias("t")
    )
    t = F.col("t")
    return latest.select(
        "beer_id",
        t["count_all"].cast("long").alias("count_all"),
        mean_2dp(t["sum_all"], t["count_all"]).alias("avg_all"),
        t["count_live"].cast("long").alias("count_live"),
        mean_2dp(F.coalesce(t["sum_live"], F.lit(0)), t["count_live"]).alias("avg_live"),
    )


def rating_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rating stream over a table folder and return the current per-beer summary."""
    out, ck = paths(scratch(spark, "ratings"))
    start_rating_summary(spark, folder, out, ck)
    return read_rating_summary(spark, out)


ACTIVITY_INGEST_SQL = """
SELECT DISTINCT ON (id) id, user_id, action, entity_type, entity_id, metadata, created_at,
       CAST(created_at AS DATE) AS created_date
FROM activity_log
"""
