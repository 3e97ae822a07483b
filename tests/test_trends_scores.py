"""Term changes, the regression band and live scores, against plain computations on made-up rows or the data set."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from frames import assert_same, duckdb_frame
from helpers import BASE_TIME, responses

from sparkstats.operators.chartdata import regression_band
from sparkstats.operators.trends import SUBJECT_TERM_MEANS_SQL, current_ratings, ratings_set_aside, subject_term_changes
from sparkstats.sources.tables import read_table
from sparkstats.streaming.responses import response_stream
from sparkstats.streaming.scores import LIVE_SCORES_SQL, _replace, read_live_scores, run_live_scores


def test_term_means_and_differences(spark, sf001):
    changes = subject_term_changes(current_ratings(read_table(spark, sf001, "responses")), read_table(spark, sf001, "surveys"))
    assert_same(changes.drop("lower", "upper", "p_value"), duckdb_frame(SUBJECT_TERM_MEANS_SQL, sf001))


def test_a_change_skips_terms_without_ratings(spark):
    rows = [{"survey_id": 1, "workload": v} for v in (1, 2, 3, 4)] + [{"survey_id": 2, "workload": v} for v in (9, 0)] + [{"survey_id": 3, "workload": v} for v in (3, 4, 5, 5, 6)]
    data = responses(spark, [{**r, "response_id": i} for i, r in enumerate(rows)])
    surveys = spark.createDataFrame([(1, "stat1", "2023-fall"), (2, "STAT2", "2024-spring"), (3, "Stat3", "2024-fall")], "survey_id long, course_code string, term string")
    current = current_ratings(data.unionByName(data))  # repeated deliveries change nothing
    first, last = subject_term_changes(current, surveys).orderBy("term").collect()
    assert (first.subject, first.n, first.mean, first.previous_term, first.diff, first.p_value) == ("STAT", 4, 2.5, None, None, None)
    assert (last.term, last.n, last.mean, last.previous_term, last.diff) == ("2024-fall", 4, 4.25, "2023-fall", 1.75)
    # se² = 5/12 + 11/48; 5.55 degrees of freedom; tabulated by hand
    assert last.upper - last.diff == pytest.approx(last.diff - last.lower)
    assert last.p_value == pytest.approx(0.0767, abs=2e-3) and last.lower < 0 < last.upper
    assert sorted((r.response_id, r.column_name, r.value) for r in ratings_set_aside(current).collect()) == [(4, "workload", 9), (5, "workload", 0), (10, "workload", 6)]


def test_band_follows_the_formula(spark):
    x, y = np.array([1.0, 2, 4, 7, 7]), np.array([2.0, 3, 3, 8, 6])
    rows = [{"pre_score": a, "post_score": b} for a, b in zip(x.tolist(), y.tolist())] + [{"pre_score": float("nan"), "post_score": 1.0}, {"pre_score": 3.0}]
    data = responses(spark, rows).unionByName(responses(spark, [{"pre_score": 1.0, "post_score": 2.0}] * 4, survey_id=2))
    band = regression_band(data).orderBy("point_no").toPandas()
    assert band["survey_id"].unique().tolist() == [1] and band["point_no"].tolist() == list(range(100))
    slope, intercept = np.polyfit(x, y, 1)
    at, rest = np.linspace(1, 7, 100), y - intercept - slope * x
    half = 3.182446305284263 * np.sqrt((rest**2).sum() / 3 * (1 / 5 + (at - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum()))
    np.testing.assert_allclose(band[["x", "fit", "lower", "upper"]], np.stack([at, intercept + slope * at, intercept + slope * at - half, intercept + slope * at + half], 1), rtol=1e-9)


def test_live_scores_do_not_depend_on_order_splits_or_restarts(spark, tmp_path):
    def version(response, day, satisfaction, passed, survey=1):
        return {"response_id": response, "survey_id": survey, "ingested_at": BASE_TIME + dt.timedelta(days=day), "overall_satisfaction": satisfaction, "passed": passed}

    versions = [
        version(1, 5, 4, "pass"), version(1, 1, 1, "fail"), version(1, 5, 4, "pass"),  # the newest comes first, then again
        version(2, 1, 5, "及格"), version(2, 2, 9, None),  # an edit takes the valid answers away
        version(3, 3, 3, "N/A"), version(4, 1, None, "不及格", survey=2), version(5, 1, 2, "fail", survey=3), version(5, 2, 2, "fail"),  # the last one moves to survey 1
    ]
    expected = None
    for split, order in enumerate(([*range(9)], [*reversed(range(9))], [4, 8, 0, 2, 6, 1, 7, 3, 5])):
        source, out = str(tmp_path / f"in{split}"), str(tmp_path / f"out{split}")
        size = (9, 2, 4)[split]
        for at in range(0, 9, size):  # each delivery is followed by a restart
            responses(spark, [versions[i] for i in order[at : at + size]]).coalesce(1).write.mode("append").parquet(source)
            run_live_scores(response_stream(spark, source, "*.parquet"), f"{out}/scores", f"{out}/checkpoint").awaitTermination()
        found = sorted(map(tuple, read_live_scores(spark, f"{out}/scores").collect()))
        expected = expected or found
        assert found == expected
    assert expected == [(1, 4, 3, 3, 3.0, 2, 0.5), (2, 1, 0, 0, None, 1, 0.0)]


def test_live_scores_of_the_whole_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    run_live_scores(response_stream(spark, folder), str(tmp_path / "scores"), str(tmp_path / "checkpoint")).awaitTermination()
    assert_same(read_live_scores(spark, str(tmp_path / "scores")), duckdb_frame(LIVE_SCORES_SQL, folder))


def test_one_state_serves_many_responses():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def deliver(*rows):
        columns = ["response_id", "version", "survey_id", "sat_n", "sat_sum", "pass_n", "passed"]
        (changes,) = _replace((0,), iter([pd.DataFrame(rows, columns=columns)]), state)
        return changes.to_numpy().tolist()

    state = State()
    assert deliver((1, 5, 7, 1, 4, 1, 1), (2, 5, 7, 1, 2, 1, 0), (3, 5, 8, 0, 0, 0, 0)) == [[7, 2, 0, 2, 6, 2, 1], [8, 1, 0, 0, 0, 0, 0]]
    assert deliver((2, 6, 8, 1, 5, 0, 0), (1, 5, 7, 1, 4, 1, 1)) == [[7, -1, 0, -1, -2, -1, 0], [8, 1, 1, 1, 5, 0, 0]]
    assert deliver((2, 6, 8, 1, 5, 0, 0)) == []
