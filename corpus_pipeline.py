"""From raw documents to shuffled token shards: the stages of corpus preparation, in order.

Every stage reads what the one before it kept.  All but the last return documents with
their columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taplist.llm.common import read, stored
from taplist.llm.decontamination import without_benchmark
from taplist.llm.mixing import mixed_documents
from taplist.llm.simhash import one_per_component
from taplist.llm.token_shards import shard_documents
from taplist.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, read(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_per_component(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark(docs, read(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
