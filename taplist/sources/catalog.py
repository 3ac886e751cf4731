"""Typed scans, bulk loads and versioned publication of catalogue tables.

Published tables live in ``{target}/{table}/v-{version}`` folders.  A new
version is written beside the old one, and only after every table of a batch
is written does a commit marker ``{target}/_commits/v-{version}`` name the
versions that belong together.  Readers follow the newest marker, so they
never see a half-written table or a mix of old and new tables.  Nothing is
renamed or deleted, which keeps this safe on object stores.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplist import model


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue table: rows read and distinct non-null ids, each scan with its declared schema.

    Any part file whose columns or types differ from the declaration fails the job.
    The per-table counts are one aggregation each, unioned into one result.
    """
    parts = []
    for name in model.CATALOG_TABLES:
        df = model.read_table(spark, folder, name, every_file=True)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("id").alias("distinct_ids"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_version() -> str:
    """Sortable version name: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, tables: dict[str, DataFrame], target: str, version: str | None = None) -> str:
    """Write every table as a new version under ``target`` and then commit them together.

    Returns the version name.  Each table is written with the declared schema
    of its name when it has one.
    """
    version = version or new_version()
    entries = []
    for name, df in tables.items():
        if name.startswith("_"):
            continue
        if name in model.SCHEMAS:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in model.schema_of(name).fields])
        path = os.path.join(target, name, f"v-{version}")
        df.write.mode("errorifexists").parquet(path)
        entries.append((name, path))
    marker = spark.createDataFrame(entries, "table_name string, path string")
    marker.coalesce(1).write.mode("errorifexists").json(os.path.join(target, "_commits", f"v-{version}"))
    return version


def committed_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Table name to folder for the newest committed version of each table under ``target``."""
    commits = spark.read.json(os.path.join(target, "_commits", "*")).withColumn("_file", F.input_file_name())
    if not commits.columns or "table_name" not in commits.columns:
        return {}
    latest = commits.withColumn("_v", F.regexp_extract("_file", r"/_commits/v-([^/]+)/", 1))
    rows = latest.groupBy("table_name").agg(F.max_by("path", "_v").alias("path")).collect()
    return {r.table_name: r.path for r in rows}


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The newest committed version of one table."""
    path = committed_paths(spark, target)[name]
    if name in model.SCHEMAS:
        return spark.read.schema(model.schema_of(name)).parquet(path)
    return spark.read.parquet(path)


def bulk_load(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Replace the contents of the catalogue tables under ``target`` with the given rows.

    Exact repeated rows are written once.  Returns rows written per table,
    counted from the committed files.
    """
    distinct = {name: df.distinct() for name, df in tables.items()}
    version = publish(spark, distinct, target)
    parts = []
    for name in distinct:
        written = spark.read.parquet(os.path.join(target, name, f"v-{version}"))
        parts.append(written.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bulk_load_catalog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bulk-load the eight catalogue tables from ``folder`` into ``target``.

    Without a target the load goes to a fresh folder under the session's
    checkpoint folder.
    """
    from taplist.session import scratch_dir

    target = target or scratch_dir(spark, "bulk-load")
    tables = {name: model.read_table(spark, folder, name) for name in model.CATALOG_TABLES}
    return bulk_load(spark, tables, target)


LOAD_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM {name}"
    for name in model.CATALOG_TABLES
)
