"""Helpers shared by the training-data jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from taplist.operators.graph import connected_components
from taplist.session import stored

__all__ = ["connected_components", "read", "stored"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
