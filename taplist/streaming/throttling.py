"""The rate limiter on the live request log: quota windows that start at each client's first request."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from taplist.functions.expressions import client_of
from taplist.plans.requests import QUOTA_LIMIT, QUOTA_WINDOW_SECONDS
from taplist.streaming.common import paths, run_to_end, scratch, table_stream, write_batch_partitions


CLIENT_GROUPS = 1000  # clients are handled in so many groups, as a call of Python for each client would take most of the time


def next_windows(clients: np.ndarray, times: np.ndarray, counts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First rows and sizes of the windows of all clients; rows are sorted by client and time, and each stands for ``counts`` requests.

    A request opens a window in any case if the client sent none for the length of a window.  From all these
    requests on, windows are followed side by side.
    """
    gaps = np.minimum(np.diff(times, prepend=times[:1]), span)
    gaps[1:][clients[1:] != clients[:-1]] = span
    gaps[0] = span
    passed = np.cumsum(gaps)  # time, with longer pauses and changes of client cut to one window's length
    after = np.searchsorted(passed, passed + span)
    opens = np.append(gaps == span, True)
    at = np.flatnonzero(opens[:-1])
    starts = []
    while len(at):
        starts.append(at)
        at = after[at]
        at = at[~opens[at]]
    starts = np.sort(np.concatenate(starts))
    return starts, np.add.reduceat(counts, starts)


def _keep_windows(window_seconds: int):
    span = window_seconds * 1_000_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Counts the new requests of a group of clients.

        The state has, per client, the window that was open when the watermark last passed (no request
        before it can still come) as one row with its count, and the times since, which late requests may regroup.
        """
        watermark = state.getCurrentWatermarkMs() * 1000
        kept = pd.DataFrame(dict(zip(("client", "t", "n"), state.get if state.exists else ([], [], []))))
        new = pd.concat([batch[["client", "t"]] for batch in batches]).assign(n=1)
        rows = pd.concat([kept, new]) if len(kept) else new
        codes, names = pd.factorize(rows["client"], use_na_sentinel=False)
        times, counts = rows["t"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        seen = np.zeros(len(names), bool)
        seen[codes[len(kept):]] = True
        order = np.lexsort((times, codes))
        codes, times, counts = codes[order], times[order], counts[order]

        starts, sizes = next_windows(codes, times, counts, span)
        windows = pd.DataFrame({"code": codes[starts], "start": times[starts], "requests": sizes})
        windows["since"] = windows.groupby("code")["start"].transform("first")
        windows = windows[seen[windows["code"]]]
        yield windows.assign(client=names[windows["code"]])[["client", "start", "requests", "since"]]

        settled = times < watermark
        if settled.any():
            old = codes[settled], times[settled], counts[settled]
            starts, sizes = next_windows(*old, span)
            last = np.append(old[0][starts][1:] != old[0][starts][:-1], True) & (old[1][starts] + span > watermark)  # later requests open new windows after the others
            codes = np.concatenate([old[0][starts][last], codes[~settled]])
            times = np.concatenate([old[1][starts][last], times[~settled]])
            counts = np.concatenate([sizes[last], counts[~settled]])
        state.update((names[codes].tolist(), times.tolist(), counts.tolist()))

    return update


def start_throttling(spark: SparkSession, source: str, target: str, checkpoint: str, window_seconds: int = QUOTA_WINDOW_SECONDS,
                     lateness: str = "3 hours", max_files: int | None = None) -> None:
    """Count each client's requests in windows that open at its first request after the last window's end.

    A request counts once, however often it is delivered, if it comes at most
    ``lateness`` after newer ones.  The state holds the times within that lateness only.  Each
    micro-batch writes the windows of the clients it saw, from the first that could still change.
    """
    stream = table_stream(spark, source, "api_requests", max_files)
    unique = stream.withWatermark("started_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    times = unique.select(client_of("ip").alias("client"), F.unix_micros("started_at").alias("t"), "started_at")
    windows = times.withColumn("clients", F.pmod(F.xxhash64("client"), F.lit(CLIENT_GROUPS))).groupBy("clients").applyInPandasWithState(
        _keep_windows(window_seconds), "client string, start long, requests long, since long", "client array<string>, t array<long>, n array<long>",
        "append", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partitions(batch.withColumn("kind", F.lit("windows")), target, "kind", batch_id)

    run_to_end(windows.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def read_throttling(spark: SparkSession, target: str, limit: int = QUOTA_LIMIT) -> DataFrame:
    """``client, window_start, requests, blocked`` as of the last micro-batch.

    What a micro-batch wrote for a client replaces the client's earlier windows from its first one on.
    """
    rows = spark.read.parquet(target)
    later = Window.partitionBy("client").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    replaced = rows.select("client", "batch_id", "since").distinct().withColumn("replaced_from", F.min("since").over(later)).drop("since")
    current = rows.join(replaced, ["client", "batch_id"]).where("replaced_from is null or start < replaced_from")
    blocked = F.greatest(F.col("requests") - limit, F.lit(0)).cast("long")
    return current.select("client", F.timestamp_micros("start").alias("window_start"), "requests", blocked.alias("blocked"))


def client_throttling_stream(spark: SparkSession, folder: str, limit: int = QUOTA_LIMIT, window: int = QUOTA_WINDOW_SECONDS) -> DataFrame:
    """Run the rate limiter over the request log of a table folder and return every client's windows."""
    out, checkpoint = paths(scratch(spark, "throttling"))
    start_throttling(spark, folder, out, checkpoint, window)
    return read_throttling(spark, out, limit)
