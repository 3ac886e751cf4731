"""The change queue as a stream: every micro-batch is validated, authorised and applied.

Each micro-batch reads the newest committed tables, applies its changes kind
by kind (``plans.audit.ORDER``), writes its outcomes under its own batch
folder, and then publishes the new tables together under a version named
after the batch.  A batch counts as done once its version is committed.  A
batch that runs again after a failure first drops the changes of committed
batches, then overwrites its own outcome folder and publishes afresh, so no
change is applied twice and none is lost.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from taplist import model
from taplist.plans.audit import apply_all
from taplist.sources.catalog import committed_paths, publish
from taplist.streaming.common import run_to_end, scratch, table_stream


def _committed(spark: SparkSession, target: str) -> dict[str, str]:
    try:
        return committed_paths(spark, os.path.join(target, "tables"))
    except AnalysisException:
        return {}


def _last_batch(paths: dict[str, str]) -> int:
    """The highest batch whose tables are committed, or -1."""
    batches = [int(p.rstrip("/").split("/v-b")[-1].split("-")[0]) for p in paths.values() if "/v-b" in p]
    return max(batches, default=-1)


def _current_catalog(spark: SparkSession, initial: str, paths: dict[str, str]) -> model.Catalog:
    tables = {}
    for name in model.CATALOG_TABLES:
        if name in paths:
            tables[name] = spark.read.schema(model.schema_of(name)).parquet(paths[name])
        else:
            tables[name] = model.read_table(spark, initial, name)
    return model.Catalog(tables)


def start_change_queue(spark: SparkSession, initial: str, source: str, target: str, checkpoint: str, now=None,
                       max_files: int | None = None) -> None:
    """Apply the queued changes in ``source`` to the catalogue, starting from the tables in ``initial``."""
    outcomes_dir = os.path.join(target, "outcomes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        paths = _committed(spark, target)
        last = _last_batch(paths)
        if last >= batch_id:
            return
        try:
            done = spark.read.parquet(outcomes_dir).filter(F.col("batch_id") <= last).select(F.col("seq").alias("_done"))
            batch = batch.join(done, F.col("seq") == F.col("_done"), "left_anti")
        except AnalysisException:
            pass
        catalog = _current_catalog(spark, initial, paths).replace(change_requests=batch)
        result = apply_all(catalog, now)
        (
            result.outcomes.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(outcomes_dir)
        )
        publish(spark, result.tables, os.path.join(target, "tables"), version=f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    stream = table_stream(spark, source, "change_requests", max_files)
    run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Outcomes of the committed batches."""
    last = _last_batch(_committed(spark, target))
    try:
        done = spark.read.parquet(os.path.join(target, "outcomes"))
    except AnalysisException:
        return spark.createDataFrame([], "seq bigint, op string, entity string, status string")
    return done.filter(F.col("batch_id") <= last).drop("batch_id")


def apply_change_queue(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Apply the whole queue of a table folder as a stream and return every change's outcome."""
    base = scratch(spark, "change-queue")
    start_change_queue(spark, folder, folder, base, os.path.join(base, "checkpoint"), now)
    return read_outcomes(spark, base).select("seq", "op", "entity", "status")
