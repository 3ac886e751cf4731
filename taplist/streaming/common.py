"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model


def table_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files in ``source`` (``{table}.parquet`` or ``{table}-*.parquet``).

    Each of these may be a single file or a folder of part files.
    """
    reader = spark.readStream.schema(model.schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(source, f"{table}*.parquet"))


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_dated_batch(rows: DataFrame, target: str, day_col: str, key: str, batch_id: int) -> None:
    """``write_batch_partitions`` for many days: each task writes few of them, so a day gets few files.

    Rows are dealt out in ranges of day and ``key``, so that a busy day is shared by several tasks.
    The ranges need a look at the rows first, hence the batch is kept for the second pass.
    """
    rows = rows.persist()
    try:
        write_batch_partitions(rows.repartitionByRange(day_col, key), target, day_col, batch_id)
    finally:
        rows.unpersist()


def write_batch_partitions(rows: DataFrame, target: str, part_col: str, batch_id: int) -> None:
    """Write one micro-batch under ``{part_col}=.../batch_id=...`` folders, replacing only those.

    A batch that is run again after a failure overwrites exactly the folders
    it wrote the first time, so the sink stays exactly-once without reading
    back what was written before.
    """
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col, "batch_id")
        .parquet(target)
    )


def scratch(spark: SparkSession, name: str) -> str:
    from taplist.session import scratch_dir

    return scratch_dir(spark, name)


def paths(base: str) -> tuple[str, str]:
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")
