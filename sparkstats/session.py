"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sparkstats") -> SparkSession:
    """A session tuned for these jobs: AQE on (coalescing and skew splits), UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.

    A session that runs in one process (``local[n]``) may leave it unset: it then
    gets a fresh private folder, recorded so that every later call agrees. On a
    cluster a machine-local folder would be invisible to the other machines, so
    there the setting is required.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="sparkstats-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, for tables that several later steps read.

    Unlike a checkpoint, later steps read only the columns they need, and Spark
    knows the table's size, so it sends small ones to all tasks instead of
    sorting both sides of a join.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "sparkstats", "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
