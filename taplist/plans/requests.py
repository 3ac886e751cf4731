"""The kept request log: redaction, log lines, and per-client request quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist import model
from taplist.functions.redact import redact
from taplist.operators.relational import once_per_key
from taplist.session import checkpointed, scratch_dir
from taplist.sources.catalog import new_version

QUOTA_LIMIT = 200
QUOTA_WINDOW_SECONDS = 60


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_key(model.read_table(spark, folder, "api_requests"), "request_id")


def redacted_bodies(requests: DataFrame) -> DataFrame:
    return requests.withColumn("request_body", redact(F.col("request_body"))).withColumn(
        "response_body", redact(F.col("response_body"))
    )


def redact_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """Request and response bodies with secret values masked at any JSON depth."""
    reqs = distinct_requests(spark, folder).select("request_id", "request_body", "response_body")
    return redacted_bodies(reqs)


def log_lines(requests: DataFrame) -> DataFrame:
    """Kept log columns of distinct requests: duration text and redacted bodies."""
    micros = F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))
    duration = F.when(
        micros.isNotNull(), F.concat(F.floor(micros / F.lit(1000)).cast("long").cast("string"), F.lit("ms"))
    )
    lines = requests.select(
        "request_id", "started_at", "method", "url", "status", duration.alias("duration"), "ip",
        "request_body", "response_body",
    )
    return redacted_bodies(lines)


def request_log_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The kept request log, one line per distinct request, as this run wrote it.

    The log is partitioned by the UTC date of the request and, within a date, by
    ``run``, so every run has folders of its own and a repeated run replaces or mixes with none.
    Without a ``target`` the log goes to a new folder under the shared checkpoint folder.
    """
    target, run = target or scratch_dir(spark, "request-log"), new_version()
    lines = log_lines(distinct_requests(spark, folder))
    day = F.date_from_unix_date(F.floor(F.unix_micros("started_at") / F.lit(86_400_000_000)).cast("int"))
    lines.withColumn("log_date", day).withColumn("run", F.lit(run)).write.mode("append").partitionBy("log_date", "run").parquet(target)
    return spark.read.parquet(target).where(F.col("run") == run).select(*lines.columns)


def aligned_window_start(ts: str, window_seconds: int):
    micros = F.lit(window_seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / micros) * micros)


def quota_windows(requests: DataFrame, limit: int = QUOTA_LIMIT, window_seconds: int = QUOTA_WINDOW_SECONDS) -> DataFrame:
    """Position of each request in its clock-aligned window per client, and whether it is over quota.

    The window partition is (client, window start): even a client sending a
    large share of all requests is split into one group per window.
    """
    rows = requests.select("request_id", "ip", "started_at").withColumn(
        "window_start", aligned_window_start("started_at", window_seconds)
    )
    w = Window.partitionBy("ip", "window_start").orderBy("started_at", "request_id")
    rows = rows.withColumn("window_position", F.row_number().over(w).cast("long"))
    return rows.select("request_id", "ip", "window_start", "window_position", (F.col("window_position") > limit).alias("blocked"))


def request_quota_windows(spark: SparkSession, folder: str, limit: int = QUOTA_LIMIT, window: int = QUOTA_WINDOW_SECONDS) -> DataFrame:
    """Requests beyond the quota in clock-aligned windows."""
    return quota_windows(distinct_requests(spark, folder), limit, window)


def window_starts(times: DataFrame, window_seconds: int) -> DataFrame:
    """The times at which anchored windows open: ``times`` (``ip, segment, t``, distinct) reduced to those.

    Every time points to the first one at or after the end of a window that
    it would open.  The segment's first time opens one; following the
    pointers from there gives all others.  Each pass doubles how far the pointers reach,
    so the number of passes grows with the logarithm of the longest run of windows.
    """
    span = window_seconds * 1_000_000
    bucket = lambda t: F.floor(t / F.lit(span))
    ends = times.select("ip", "segment", F.col("t").alias("opened"), (F.col("t") + span).alias("t"))
    both = times.withColumn("opened", F.lit(None).cast("long")).unionByName(ends).withColumn("bucket", bucket(F.col("t")))
    later = Window.partitionBy("ip", "segment", "bucket").orderBy("t", F.col("opened").isNull()).rowsBetween(0, Window.unboundedFollowing)
    pointed = both.withColumn("next", F.min(F.when(F.col("opened").isNull(), F.col("t"))).over(later)).where("opened is not null")
    # No gap within a segment is as long as a window, so what is not in the end's bucket starts the one after it.
    firsts = times.groupBy("ip", "segment", (bucket(F.col("t")) - 1).alias("bucket")).agg(F.min("t").alias("after"))
    pointed = pointed.join(firsts, ["ip", "segment", "bucket"], "left")
    jumps = pointed.select("ip", "segment", F.col("opened").alias("t"), F.coalesce("next", "after").alias("next")).where("next is not null").transform(checkpointed)
    reached = times.where("t = segment").transform(checkpointed)
    key = ["ip", "segment", "t"]
    while True:
        further = reached.join(jumps, key).select("ip", "segment", F.col("next").alias("t")).transform(checkpointed)
        if further.isEmpty():
            return reached
        reached = reached.unionByName(further).transform(checkpointed)
        beyond = jumps.select("ip", "segment", F.col("t").alias("next"), F.col("next").alias("beyond"))
        jumps = jumps.join(beyond, ["ip", "segment", "next"]).select("ip", "segment", "t", F.col("beyond").alias("next")).transform(checkpointed)


def activity_segments(requests: DataFrame, window_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Tag each request with the start time of its activity segment.

    A request that comes ``window_seconds`` or more after the client's
    previous request always opens a new anchored window, so the client's
    timeline can be cut there and each piece anchored on its own, exactly.
    Finding the previous request uses windows over (client, hour) plus one
    row per client-hour, never a window over a whole client's requests.
    """
    w_us = window_seconds * 1_000_000
    b_us = bucket_seconds * 1_000_000
    rows = requests.select("request_id", "ip", F.unix_micros("started_at").alias("t")).withColumn(
        "bucket", F.floor(F.col("t") / F.lit(b_us))
    )
    in_bucket = Window.partitionBy("ip", "bucket").orderBy("t", "request_id")
    rows = rows.withColumn("prev_t", F.lag("t").over(in_bucket))
    per_bucket = rows.groupBy("ip", "bucket").agg(F.max("t").alias("last_t"))
    by_bucket = Window.partitionBy("ip").orderBy("bucket")
    carried = per_bucket.select("ip", "bucket", F.lag("last_t").over(by_bucket).alias("carry_t"))
    rows = rows.join(carried, ["ip", "bucket"]).withColumn("prev_t", F.coalesce("prev_t", "carry_t"))
    rows = rows.withColumn(
        "opens", F.when(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") >= F.lit(w_us)), F.col("t"))
    )
    last_open = F.max("opens").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("segment", last_open)
    bucket_open = rows.groupBy("ip", "bucket").agg(F.max("opens").alias("bucket_open"))
    carry_open = bucket_open.select(
        "ip", "bucket",
        F.max("bucket_open").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("carry_open"),
    )
    rows = rows.join(carry_open, ["ip", "bucket"]).withColumn("segment", F.coalesce("segment", "carry_open"))
    return rows.select("request_id", "ip", "t", "segment")


def anchored_quota(requests: DataFrame, limit: int = QUOTA_LIMIT, window_seconds: int = QUOTA_WINDOW_SECONDS) -> DataFrame:
    """Quota windows that open at a client's first request and at the first request after each window ends.

    Activity segments shorter than one window form a single window.  In longer
    ones the opening times are found by ``window_starts``, and each request joins the latest one before it.
    All windows over rows hold one client's requests of a single quota window, however busy the client is.
    """
    span = window_seconds * 1_000_000
    segments = activity_segments(requests, window_seconds)
    lasts = segments.groupBy("ip", "segment").agg(F.max("t").alias("last"))
    segments = segments.join(lasts, ["ip", "segment"]).transform(checkpointed)
    is_long = F.col("last") - F.col("segment") >= span
    short = segments.where(~is_long).select("request_id", "ip", "t", F.col("segment").alias("start"))
    long_rows = segments.where(is_long).select("request_id", "ip", "segment", "t").withColumn("bucket", F.floor(F.col("t") / F.lit(span)))
    starts = window_starts(long_rows.select("ip", "segment", "t").distinct(), window_seconds).withColumn("bucket", F.floor(F.col("t") / F.lit(span)))
    # A window is as long as a bucket, so each bucket holds one opening time at most; a request belongs to that or to the one before.
    own = starts.select("ip", "segment", "bucket", F.col("t").alias("own"))
    before = starts.select("ip", "segment", (F.col("bucket") + 1).alias("bucket"), F.col("t").alias("before"))
    placed = long_rows.join(own, ["ip", "segment", "bucket"], "left").join(before, ["ip", "segment", "bucket"], "left")
    placed = placed.select("request_id", "ip", "t", F.when(F.col("own") <= F.col("t"), F.col("own")).otherwise(F.col("before")).alias("start"))
    order = Window.partitionBy("ip", "start").orderBy("t", "request_id")
    counted = short.unionByName(placed).withColumn("window_position", F.row_number().over(order).cast("long"))
    return counted.select("request_id", "ip", F.timestamp_micros("start").alias("window_start"), "window_position", (F.col("window_position") > limit).alias("blocked"))


def request_quota_anchored(spark: SparkSession, folder: str, limit: int = QUOTA_LIMIT, window: int = QUOTA_WINDOW_SECONDS) -> DataFrame:
    """Requests beyond the quota with windows anchored at each client's requests."""
    return anchored_quota(distinct_requests(spark, folder), limit, window)


def quota_offenders(requests: DataFrame, limit: int = QUOTA_LIMIT, window_seconds: int = QUOTA_WINDOW_SECONDS, slack: float = 0.02) -> DataFrame:
    """Client windows over the quota, found without de-duplicating the whole log.

    Step one counts raw rows per (client, window) with a partially aggregated
    group-by: one long per group and no shuffle of request ids.  Raw counts
    over-count only by repeated deliveries, so a window whose raw count is
    below (1 - slack) * limit is certainly not an offender.  Only the rows of
    the remaining candidate windows are de-duplicated and counted.
    """
    rows = requests.select("request_id", "ip", aligned_window_start("started_at", window_seconds).alias("window_start"))
    raw = rows.groupBy("ip", "window_start").agg(F.count(F.lit(1)).alias("raw"))
    candidates = raw.filter(F.col("raw") >= F.lit((1 - slack) * limit)).select("ip", "window_start")
    exact = (
        rows.join(candidates, ["ip", "window_start"], "left_semi")
        .dropDuplicates(["request_id"])
        .groupBy("ip", "window_start")
        .agg(F.count(F.lit(1)).alias("est_requests"))
    )
    return exact.filter(F.col("est_requests") > limit)


def quota_offenders_approx(spark: SparkSession, folder: str, limit: int = QUOTA_LIMIT) -> DataFrame:
    """Clients over the quota in aligned 60-second windows, for very large logs."""
    reqs = model.read_table(spark, folder, "api_requests")
    return quota_offenders(reqs, limit).select("ip", "window_start", "est_requests")


REQUEST_QUOTA_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, ip, started_at FROM api_requests),
w AS (SELECT request_id, ip, started_at,
             make_timestamptz((epoch_us(started_at) // 60000000) * 60000000) AS window_start FROM r)
SELECT request_id, ip, window_start,
       row_number() OVER (PARTITION BY ip, window_start ORDER BY started_at, request_id) AS window_position,
       row_number() OVER (PARTITION BY ip, window_start ORDER BY started_at, request_id) > 200 AS blocked
FROM w
"""

REQUEST_LOG_DURATION_SQL = """
SELECT DISTINCT ON (request_id) request_id, started_at, method, url, status,
  CASE WHEN finished_at IS NULL THEN NULL
       ELSE CAST(floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000) AS BIGINT) || 'ms' END AS duration, ip
FROM api_requests
"""

QUOTA_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, ip, started_at FROM api_requests)
SELECT ip, make_timestamptz((epoch_us(started_at) // 60000000) * 60000000) AS window_start,
       count(*) AS requests, greatest(count(*) - 200, 0) AS over_limit
FROM r GROUP BY 1, 2
"""

QUOTA_OFFENDERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, ip, started_at FROM api_requests)
SELECT ip, make_timestamptz((epoch_us(started_at) // 60000000) * 60000000) AS window_start, count(*) AS est_requests
FROM r GROUP BY 1, 2 HAVING count(*) > 200
"""


_UUID = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def traffic_report(requests: DataFrame) -> DataFrame:
    """Requests, clients, errors and response times per UTC day, method and route.

    A route is the path of a url with its ids replaced by ``:id``.  Percentiles
    are exact values of the group, never interpolated.
    """
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    status = lambda low, high: F.count(F.when(F.col("status").between(low, high), 1))
    rows = requests.select(
        F.date_from_unix_date(F.floor(F.unix_micros("started_at") / F.lit(86_400_000_000)).cast("int")).alias("day"), "method",
        F.regexp_replace(F.substring_index("url", "?", 1), f"(?<![^/]){_UUID}(?![^/])", ":id").alias("route"),
        "ip", "status", "finished_at", F.floor(micros / F.lit(1000)).cast("long").alias("ms"))
    return rows.groupBy("day", "method", "route").agg(
        F.count("*").alias("requests"), F.countDistinct("ip").alias("clients"), status(400, 499).alias("client_errors"),
        status(429, 429).alias("throttled"), status(500, 599).alias("server_errors"),
        F.count(F.when(F.col("finished_at").isNull(), 1)).alias("aborted"),
        *(F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY ms)").cast("long").alias(name) for q, name in ((0.5, "median_ms"), (0.95, "p95_ms"))))


def api_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily health report of the service, per method and route; each request counts once."""
    log = model.read_table(spark, folder, "api_requests").select("request_id", "started_at", "finished_at", "method", "url", "ip", "status")
    return traffic_report(once_per_key(log, "request_id"))


API_TRAFFIC_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) *, floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000)::BIGINT AS ms FROM api_requests)
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, method,
       array_to_string(list_transform(string_split(string_split(url, '?')[1], '/'),
                       lambda x: CASE WHEN regexp_full_match(x, '{_UUID}') THEN ':id' ELSE x END), '/') AS route,
       count(*), count(DISTINCT ip), count(*) FILTER (status BETWEEN 400 AND 499), count(*) FILTER (status = 429),
       count(*) FILTER (status BETWEEN 500 AND 599), count(*) FILTER (finished_at IS NULL),
       quantile_disc(ms, 0.5), quantile_disc(ms, 0.95)
FROM r GROUP BY ALL
"""
