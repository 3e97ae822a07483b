"""Cited numbers, data drift and satisfaction drivers, against plain computations; small tables are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from frames import assert_same, duckdb_frame
from helpers import BASE_TIME, responses

from sparkstats.operators.audit import citation_check
from sparkstats.operators.drift import RUN_DATA_COUNTS_SQL, run_data_drift
from sparkstats.operators.drivers import CAUSES, satisfaction_drivers
from sparkstats.sources.tables import read_table


def test_cited_numbers_are_looked_up_in_saved_results(spark):
    saved = [
        ("r", "anova", 5.6731, 0.00421, None), ("r", "anova", 5.6731, 0.00421, None), ("r", "t", -2.1, 0.03, None), ("r", "half", 0.125, 0.5, None),
        ("r", "failed", 9.9, 0.9, "n < 3"), ("r", "odd", float("nan"), 7.0, None), ("r", "none", None, None, None),
    ]
    cases = {
        "F=5.67, p=0.004": ("supported", ["anova"]), "p<0.05 and t = -2.1": ("supported", ["t"]), "t=2.1, p=0.03": ("wrong statistic", []), "t=-2.1, p=0.5": ("mixed", []),
        "z=0.12, p≤.5": ("supported", ["half"]), "z=0.13, p=0.5": ("supported", ["half"]), "z=0.13, p<0.5": ("mixed", []), "F=5.67, p=0.77": ("wrong p", []),
        "F=9.9, p=0.9": ("invented", []), "F=1, p=7": ("invented", []), "F=5.67": ("uncited", []), "p=0.004": ("uncited", []), "": ("uncited", []), None: ("uncited", []),
    }
    findings = spark.createDataFrame([("r", i, e) for i, e in enumerate(cases)] + [("r", 0, next(iter(cases))), ("empty", 1, "t=1, p=0.1")], "run_id string, finding_no int, evidence string")
    results = spark.createDataFrame(saved, "run_id string, test string, statistic double, p_value double, error string")
    out = {(r["run_id"], r["finding_no"]): (r["status"], r["tests"]) for r in citation_check(findings, results).collect()}
    assert out == {("r", i): x for i, x in enumerate(cases.values())} | {("empty", 1): ("invented", [])}


def test_run_data_counts(spark, sf001):
    drift = run_data_drift(read_table(spark, sf001, "analysis_runs"), read_table(spark, sf001, "responses"))
    assert_same(drift.drop("outdated"), duckdb_frame(RUN_DATA_COUNTS_SQL, sf001))


def test_a_run_is_outdated_once_the_mean_leaves_its_interval(spark):
    day = lambda d: BASE_TIME + dt.timedelta(days=d)
    rows = [{"response_id": i, "ingested_at": day(1), "workload": w} for i, w in enumerate((2, 3, 3, 2))] + [{"response_id": 0, "ingested_at": day(2), "workload": 9}]
    rows += [{"response_id": 10 + i, "ingested_at": day(3), "workload": 5} for i in range(4)]
    data = responses(spark, rows)
    runs = spark.createDataFrame([("early", 1, day(0)), ("edge", 1, day(1)), ("late", 1, day(9)), ("never", 1, None), ("other", 2, day(1))], "run_id string, survey_id long, started_at timestamp_ntz")
    out = {r["run_id"]: tuple(r)[2:] for r in run_data_drift(runs, data.unionByName(data)).where("column_name = 'workload'").collect()}
    now = (7, 28 / 7)
    assert out == {
        "early": (8, 0, 0, None, *now, None), "edge": (4, 1, 4, 2.5, *now, True), "late": (0, 0, 7, 4.0, *now, False),
        "never": (8, 0, 0, None, *now, None), "other": (0, 0, 0, None, 0, None, None),
    }


def test_drivers_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(1, 6, (60, 5))
    y = np.clip(np.round(0.6 * x[:, 0] + 0.3 * x[:, 1] + rng.normal(0.5, 0.7, 60)), 1, 5).astype(int)
    names = ["overall_satisfaction", *CAUSES]
    table = lambda x, y: [dict(zip(names, map(int, (b, *a)))) for a, b in zip(x, y)]
    surveys = {1: [*table(x, y), dict(zip(names, (9, 1, 1, 1, 1, 1))), {"workload": 3}], 2: table(x[:6], y[:6]), 3: table(x, x[:, 2]), 4: table(x, y * 0 + 3), 5: table(x[:, [0, 1, 2, 3, 3]], y)}
    data = responses(spark, [{**r, "survey_id": s, "response_id": 1000 * s + i} for s, rows in surveys.items() for i, r in enumerate(rows)])
    out = satisfaction_drivers(data).toPandas().set_index(["survey_id", "column_name"])
    assert out["error"].xs("workload", level=1).where(lambda e: e.notna(), None).to_dict() == {1: None, 2: "too few rows", 3: "perfect fit", 4: "not identifiable", 5: "not identifiable"}
    rest = lambda columns: np.linalg.lstsq(m := np.column_stack([np.ones(60), *columns]), y, rcond=None)[0] @ m.T - y
    full, total = (rest(x.T) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    m = np.column_stack([np.ones(60), x])
    slope, se = np.linalg.lstsq(m, y, rcond=None)[0], np.sqrt(np.diag(np.linalg.inv(m.T @ m)) * full / 54)
    for k, c in enumerate(CAUSES):
        row = out.loc[1, c]
        assert row["n"] == 60 and row["coefficient"] == pytest.approx(slope[k + 1])
        assert (row["upper"] - row["lower"]) / 2 == pytest.approx(2.0048792882 * se[k + 1])
        assert row["unique_share"] == pytest.approx(((rest([x[:, j] for j in range(5) if j != k]) ** 2).sum() - full) / total)
        assert (row["p_value"] < 0.05) == (row["lower"] > 0 or row["upper"] < 0)
