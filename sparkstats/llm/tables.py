"""Reading the corpus tables and writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

import gc
import time
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.session import checkpoint_dir

# Everything Spark's SQL counts as white space between words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> str:
    """The path under ``spark.checkpoint.dir`` to which ``df`` was written as Parquet."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def release_shuffles(spark: SparkSession) -> None:
    """Frees the shuffle files of finished jobs.

    Spark deletes them once the driver's garbage collector finds the job gone.
    A chain of large jobs would fill the disks before that happens by itself.
    The first pass lets go of the plans, the second finds their shuffles.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: later stages, and tasks run again after an executor is
    lost, read the files instead of computing everything anew.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))


def stored_by_few(df: DataFrame, name: str, rows: int = 1000) -> DataFrame:
    """stored() for Python functions on whole texts: they get at most ``rows`` rows at a time.

    Spark and the worker each hold a batch several times over, which with
    Spark's usual 10,000 texts takes most of a worker's memory.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(key)
    conf.set(key, str(rows))
    try:
        return stored(df, name)
    finally:
        conf.set(key, before)


def discard(spark: SparkSession, path: str) -> None:
    """Removes a table that written() has just made and nothing reads any more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def collected(df: DataFrame) -> pd.DataFrame:
    """A table of bounded size in the driver's memory, moved as columns rather than row objects."""
    return df.toArrow().to_pandas()


def crc32_of_id(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
