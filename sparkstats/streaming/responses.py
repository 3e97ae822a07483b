"""Structured Streaming over the response feed: exactly-once dedup and live daily counts.

Both jobs keep every distinct response version in streaming state instead of
dropping late rows behind a watermark, because a late or re-delivered version
must still be counted exactly once. The state therefore grows with the number
of distinct versions; use the RocksDB state store (see
:func:`use_rocksdb_state`) so it lives on local disk, not the JVM heap. The
checkpoint folder makes a restart resume without losing or repeating input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to disk) for large key sets.

    The provider can only be chosen before a query's first checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def response_stream(spark: SparkSession, source_dir: str, file_glob: str = "responses.parquet", files_per_trigger: int = 64) -> DataFrame:
    """The response files of a folder read as a stream (schema taken from the files once).

    A table stored as a folder of part files is read from that folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir, file_glob)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    if any(status.isDirectory() for status in found):
        source_dir, file_glob = f"{source_dir}/{file_glob}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def dedup_versions(stream: DataFrame, key: tuple[str, ...] = ("response_id", "ingested_at")) -> DataFrame:
    """Each response version once, however late or often it is delivered."""
    return stream.dropDuplicates(list(key))


def run_dedup_to_sink(stream: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True):
    """Append each version once to a Parquet sink; the file sink's log makes it exactly-once."""
    writer = dedup_versions(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_path)


def daily_counts(stream: DataFrame) -> DataFrame:
    """Per survey and submission day: distinct versions, distinct responses and delivered rows.

    Each count is fed by its own de-duplicated branch, and the three branches
    are summed in one streaming aggregation.
    """
    s = stream.withColumn("day", F.to_date("submitted_at"))
    versions = s.dropDuplicates(["response_id", "ingested_at"]).select("survey_id", "day", F.lit(1).alias("v"), F.lit(0).alias("r"), F.lit(0).alias("n"))
    responses = s.dropDuplicates(["survey_id", "day", "response_id"]).select("survey_id", "day", F.lit(0).alias("v"), F.lit(1).alias("r"), F.lit(0).alias("n"))
    rows = s.select("survey_id", "day", F.lit(0).alias("v"), F.lit(0).alias("r"), F.lit(1).alias("n"))
    return (
        versions.unionByName(responses)
        .unionByName(rows)
        .groupBy("survey_id", "day")
        .agg(F.sum("v").cast("long").alias("n_versions"), F.sum("r").cast("long").alias("n_responses"), F.sum("n").cast("long").alias("n_rows"))
    )


def run_daily_counts(stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Keep the counts table current: each micro-batch's updated rows are merged by key.

    Updated (survey_id, day) rows replace their previous values; the merge
    writes a numbered snapshot per batch id, so replaying a batch after a
    restart rewrites the same snapshot instead of adding to it.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_dirs = _snapshot_ids(spark, table_path)
        older = [b for b in prev_dirs if b < batch_id]
        key = ["survey_id", "day"]
        if older:
            prev = spark.read.parquet(os.path.join(table_path, f"batch={older[-1]}"))
            same = [prev[k].eqNullSafe(batch[k]) for k in key]  # responses without a submission time have a null day
            merged = prev.join(batch, same, "left_anti").unionByName(batch)
        else:
            merged = batch
        merged.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch_id}"))

    writer = daily_counts(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshot_ids(spark: SparkSession, table_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    ids = _snapshot_ids(spark, table_path)
    return spark.read.parquet(os.path.join(table_path, f"batch={ids[-1]}"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

DISTINCT_VERSIONS_SQL = "SELECT DISTINCT ON (response_id, ingested_at) * FROM responses"

DAILY_RESPONSE_COUNTS_SQL = """
SELECT survey_id, CAST(submitted_at AS DATE) AS day, count(DISTINCT (response_id, ingested_at)) AS n_versions,
       count(DISTINCT response_id) AS n_responses, count(*) AS n_rows
FROM responses GROUP BY ALL
"""
