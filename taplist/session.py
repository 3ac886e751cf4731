"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that keep plans adaptive: AQE re-plans joins from measured shuffle
# sizes (a sort-merge join becomes a broadcast only when the measured side is
# small) and splits skewed join partitions; UTC keeps timestamp text stable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "taplist") -> SparkSession:
    """A local session for development and tests (UI off, no server ports)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="taplist-wh-"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and job scratch output.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or one
    already set on the SparkContext).  Only a local-mode session without one
    gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="taplist-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running taplist jobs")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, in as few files as its size needs.

    Meant for results the size of a batch: unions and joins leave them in many
    tiny partitions, and each would become a file.
    """
    checkpoint_dir(df.sparkSession)
    return df.hint("rebalance").checkpoint()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate tables, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint folder, and read back.

    Later steps then scan a table that survives lost executors, instead of
    repeating the work.  Joins against it keep an exchange on both sides, so
    adaptive execution can split a hot key.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
