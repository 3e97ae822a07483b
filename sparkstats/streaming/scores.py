"""Live satisfaction and pass rate per survey, from a stream of response versions.

Responses arrive late, repeatedly and in edited versions. For each response the
state holds what its newest version adds to its survey's scores. When a newer
version arrives, the old share is taken back and the new one added; so the
scores depend neither on the order of arrival nor on how the stream is cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators.inference import FAIL_LEVELS, PASS_LEVELS
from sparkstats.streaming.responses import _snapshot_ids

#: What a response adds to its survey: itself, whether it was edited, its valid rating and its pass result.
SHARES = ("n_responses", "n_edited", "sat_n", "sat_sum", "pass_n", "passed")
_CHANGES = "survey_id long, " + ", ".join(f"{c} long" for c in SHARES)
#: What is kept of a response: its newest version and that version's share.
_KEPT = ["response_id", "version", "survey_id", *SHARES]
#: Responses share this many states, so that Python works on hundreds of them at a time, not on each one.
STATES = 1 << 14


def _replace(key: tuple, deliveries: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of survey scores caused by new deliveries of the responses in one state."""
    old = pd.DataFrame(np.frombuffer(state.get[0], np.int64).reshape(-1, len(_KEPT)) if state.exists else np.empty((0, len(_KEPT)), np.int64), columns=_KEPT)
    rows = pd.concat(deliveries).assign(n_responses=1, n_edited=0)[_KEPT]
    found = pd.concat([old, rows]).astype("int64").sort_values(["response_id", "version"])
    versions = found.groupby("response_id").agg({"version": ["min", "max"], "n_edited": "max"})
    new = found.drop_duplicates("response_id", keep="last")
    new = new.assign(n_edited=((versions["version", "min"] != versions["version", "max"]) | (versions["n_edited", "max"] > 0)).to_numpy("int64"))
    state.update((new.to_numpy("int64").tobytes(),))
    taken = old[["survey_id"]].join(-old[list(SHARES)])
    changes = pd.concat([new[["survey_id", *SHARES]], taken]).groupby("survey_id", as_index=False).sum()
    yield changes[changes[list(SHARES)].any(axis=1)]


def score_changes(stream: DataFrame) -> DataFrame:
    """The stream of changes (survey_id and SHARES) that response versions make to their surveys' scores."""
    rating, result = F.col("overall_satisfaction"), F.col("passed")
    rated, known = F.coalesce(rating.between(1, 5), F.lit(False)), F.coalesce(result.isin([*PASS_LEVELS, *FAIL_LEVELS]), F.lit(False))
    shares = stream.select(
        "response_id",
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST(ingested_at AS TIMESTAMP_NTZ))").alias("version"),
        "survey_id",
        rated.cast("long").alias("sat_n"),
        F.when(rated, rating).otherwise(0).cast("long").alias("sat_sum"),
        known.cast("long").alias("pass_n"),
        (known & result.isin(list(PASS_LEVELS))).cast("long").alias("passed"),
    )
    shares = shares.withColumn("state", F.pmod(F.xxhash64("response_id"), F.lit(STATES)))
    return shares.groupBy("state").applyInPandasWithState(_replace, _CHANGES, "kept binary", "update", "NoTimeout")


def run_live_scores(stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Keeps the sums behind the scores of every survey current in the table at ``table_path``.

    Each micro-batch adds its changes to the sums of the batch before and writes
    them under its own number, so a batch that is repeated after a restart
    replaces its result instead of adding to it.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        older = [b for b in _snapshot_ids(spark, table_path) if b < batch_id]
        sums = batch.select("survey_id", *SHARES)
        if older:
            sums = sums.unionByName(spark.read.parquet(os.path.join(table_path, f"batch={older[-1]}")))
        totals = sums.groupBy("survey_id").agg(*(F.sum(c).alias(c) for c in SHARES)).where("n_responses > 0")
        totals.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch_id}"))

    writer = score_changes(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_live_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """The current scores of every survey with a response."""
    sums = spark.read.parquet(os.path.join(table_path, f"batch={_snapshot_ids(spark, table_path)[-1]}"))
    mean, rate = F.col("sat_sum") / F.nullif("sat_n", F.lit(0)), F.col("passed") / F.nullif("pass_n", F.lit(0))
    return sums.select("survey_id", "n_responses", "n_edited", "sat_n", mean.alias("sat_mean"), "pass_n", rate.alias("pass_rate"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

LIVE_SCORES_SQL = """
WITH v AS (SELECT response_id, count(DISTINCT ingested_at) AS versions FROM responses GROUP BY ALL),
r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY ingested_at DESC) = 1)
SELECT survey_id, count(*) AS n_responses, count(*) FILTER (versions > 1) AS n_edited,
       count(*) FILTER (overall_satisfaction BETWEEN 1 AND 5) AS sat_n, avg(overall_satisfaction) FILTER (overall_satisfaction BETWEEN 1 AND 5) AS sat_mean,
       count(*) FILTER (passed IN ('pass', '及格', 'fail', '不及格')) AS pass_n,
       avg(CAST(passed IN ('pass', '及格') AS INT)) FILTER (passed IN ('pass', '及格', 'fail', '不及格')) AS pass_rate
FROM r JOIN v USING (response_id) GROUP BY ALL
"""
