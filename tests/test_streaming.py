import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from taplist import model
from taplist.operators.aggregates import rating_summary
from taplist.plans import requests as rq
from taplist.streaming import jobs
from tests.oracle import normalise


def _split_source(spark, folder, table, scratch, parts=3, arrival=None):
    """Copy one table into ``parts`` files of consecutive rows, in stored order or by ``arrival`` column."""
    src = os.path.join(scratch, "src")
    df = model.read_table(spark, folder, table)
    df = df.withColumn("_pos", F.col(arrival) if arrival else F.monotonically_increasing_id())
    n = df.count()
    df = df.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")) - 1)
    staged = []
    for p in range(parts):
        path = os.path.join(scratch, f"stage-{p}")
        lo, hi = p * n // parts, (p + 1) * n // parts
        df.filter((F.col("_rank") >= lo) & (F.col("_rank") < hi)).drop("_pos", "_rank").coalesce(1).write.parquet(path)
        staged.append(path)
    os.makedirs(src)
    return src, staged


def _arrive(staged_path, src, table, n):
    files = [f for f in os.listdir(staged_path) if f.endswith(".parquet")]
    for i, f in enumerate(files):
        os.link(os.path.join(staged_path, f), os.path.join(src, f"{table}-{n}-{i}.parquet"))


def _same(a, b):
    cols = sorted(a.columns)
    assert cols == sorted(b.columns)
    got, want = normalise(a.select(*cols).collect()), normalise(b.select(*cols).collect())
    assert got == want, (len(got - want), len(want - got))


@pytest.mark.parametrize("folder", ["odd"])
def test_request_log_stream_survives_restarts(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    src, staged = _split_source(spark, path, "api_requests", scratch, arrival="started_at")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for n, stage in enumerate(staged):
        _arrive(stage, src, "api_requests", n)
        jobs.start_request_log(spark, src, out, ck)
    _arrive(staged[0], src, "api_requests", 9)  # the same rows delivered again in a new file
    jobs.start_request_log(spark, src, out, ck)
    got = jobs.read_request_log(spark, out)
    _same(got, rq.request_log_lines(spark, path))


def test_quota_stream_equals_batch(spark, odd, scratch):
    src, staged = _split_source(spark, odd, "api_requests", scratch, arrival="started_at")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for n, stage in enumerate(staged):
        _arrive(stage, src, "api_requests", n)
        jobs.start_quota_counts(spark, src, out, ck, lateness="3 hours")
    got = jobs.read_quota_counts(spark, out)
    batch = rq.request_quota_windows(spark, odd).groupBy("ip", "window_start").agg(F.count(F.lit(1)).alias("requests"))
    batch = batch.withColumn("over_limit", F.greatest(F.col("requests") - 200, F.lit(0)).cast("long"))
    _same(got.select("ip", "window_start", "requests", "over_limit"), batch.select("ip", "window_start", "requests", "over_limit"))


def test_activity_ingest_dedups_across_restarts(spark, odd, scratch):
    src, staged = _split_source(spark, odd, "activity_log", scratch, arrival="created_at")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for n, stage in enumerate(staged):
        _arrive(stage, src, "activity_log", n)
        jobs.start_activity_ingest(spark, src, out, ck)
    _arrive(staged[1], src, "activity_log", 7)
    jobs.start_activity_ingest(spark, src, out, ck)
    got = jobs.read_activity(spark, out)
    want = model.read_table(spark, odd, "activity_log").dropDuplicates(["id"]).withColumn("created_date", F.to_date("created_at"))
    _same(got, want)


def test_rating_stream_equals_batch(spark, odd, scratch):
    src, staged = _split_source(spark, odd, "beer_reviews", scratch)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for n, stage in enumerate(staged):
        _arrive(stage, src, "beer_reviews", n)
        jobs.start_rating_summary(spark, src, out, ck)
    _arrive(staged[2], src, "beer_reviews", 5)
    jobs.start_rating_summary(spark, src, out, ck)
    _same(jobs.read_rating_summary(spark, out), rating_summary(model.read_table(spark, odd, "beer_reviews")))


def test_stream_jobs_match_sql(spark, odd):
    from tests.oracle import assert_matches

    assert_matches(jobs.activity_log_ingest(spark, odd), odd, jobs.ACTIVITY_INGEST_SQL)
    assert_matches(jobs.request_quota_stream(spark, odd).select("ip", "window_start", "requests", "over_limit"), odd,
                   rq.QUOTA_WINDOW_COUNTS_SQL)


def test_streams_read_tables_kept_as_folders_of_part_files(spark, sf001, scratch):
    folder = f"{scratch}/parts"
    spark.read.parquet(f"{sf001}/api_requests.parquet").repartition(3).write.parquet(f"{folder}/api_requests.parquet")
    assert jobs.request_log_stream(spark, folder).count() == jobs.request_log_stream(spark, sf001).count() > 0


def test_audit_ingest_writes_few_files_a_day(spark, scratch):
    rows = spark.range(2000).selectExpr("cast(id as string) id", "timestamp_ntz'2024-01-01 05:00:00' + make_dt_interval(cast(id % 50 as int)) created_at", "'beer_created' action")
    for field in model.schema_of("activity_log").fields:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    rows.write.parquet(f"{scratch}/activity_log.parquet")
    jobs.start_activity_ingest(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint")
    got = jobs.read_activity(spark, f"{scratch}/out")
    assert got.count() == 2000 and len(got.inputFiles()) <= 50 + 4  # a day is shared only where the ranges of the four tasks meet
