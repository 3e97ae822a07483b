"""Re-runnable stores and restartable streams."""

import os
import tempfile

from helpers import responses
from sparkstats.streaming import responses as streams


def _versions(spark):
    base = {"survey_id": 1, "respondent_id": 5}
    import datetime as dt

    t0 = dt.datetime(2024, 3, 1)
    rows = [
        {**base, "response_id": 1, "ingested_at": t0, "overall_satisfaction": 3},
        {**base, "response_id": 1, "ingested_at": t0 + dt.timedelta(days=2), "overall_satisfaction": 5},
        {**base, "response_id": 1, "ingested_at": t0 + dt.timedelta(days=2), "overall_satisfaction": 5},
        {**base, "response_id": 2, "ingested_at": t0, "overall_satisfaction": 1, "submitted_at": None},
    ]
    return responses(spark, rows)


def test_streams_survive_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="sparkstats-stream-")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    for _ in range(2):
        streams.run_dedup_to_sink(streams.response_stream(spark, sf001), sink, ckpt).awaitTermination()
    src = spark.read.parquet(os.path.join(sf001, "responses.parquet"))
    out = spark.read.parquet(sink)
    assert out.count() == src.select("response_id", "ingested_at").distinct().count()
    assert out.exceptAll(src).count() == 0
    table, ckpt2 = os.path.join(work, "counts"), os.path.join(work, "ckpt2")
    for _ in range(2):
        streams.run_daily_counts(streams.response_stream(spark, sf001), table, ckpt2).awaitTermination()
    counts = streams.read_daily_counts(spark, table)
    assert counts.groupBy().sum("n_rows").first()[0] == src.count()
