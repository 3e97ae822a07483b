import math

import numpy as np
import pytest

from helpers import column, responses
from sparkstats.operators import chartdata, estimate, profile


def _one(df, **filters):
    rows = df.collect()
    for k, v in filters.items():
        rows = [r for r in rows if r[k] == v]
    assert len(rows) == 1
    return rows[0]


def test_point_estimates_known_answer(spark):
    df = column(spark, "pre_score", [1.0, 2.0, 3.0, 4.0, 10.0])
    r = _one(estimate.point_estimates(df), column_name="pre_score")
    assert r["mean"] == pytest.approx(4.0)
    assert r["variance"] == pytest.approx(12.5)
    assert r["iqr"] == pytest.approx(2.0)
    assert r["skewness"] == pytest.approx(1.138420, abs=1e-6)
    assert r["kurtosis_excess"] == pytest.approx(-0.212, abs=1e-3)
    assert r["se"] == pytest.approx(math.sqrt(12.5 / 5))
    o = _one(profile.iqr_outliers(df), column_name="pre_score")
    assert o["outliers"] == 1


def test_nan_null_and_small_groups(spark):
    # made-up odd rows: NaN, nulls, a single value, a constant column
    df = responses(spark, [{"pre_score": float("nan"), "post_score": 5.0, "workload": 3}, {"pre_score": None, "post_score": 5.0, "workload": 3}, {"pre_score": 7.0, "post_score": 5.0, "workload": 3}])
    s = {r["column_name"]: r for r in profile.numeric_summary(df).collect()}
    assert s["pre_score"]["n"] == 1 and s["pre_score"]["error"] == "n < 2" and s["pre_score"]["mean"] is None
    assert s["post_score"]["std"] == 0 and s["post_score"]["skewness"] is None
    assert s["attended"]["n"] == 0
    ci = {r["column_name"]: r for r in estimate.mean_ci(df).collect()}
    assert ci["post_score"]["lower"] == pytest.approx(5.0) and ci["post_score"]["upper"] == pytest.approx(5.0)
    assert ci["pre_score"]["error"] == "n < 3"


def test_median_ci_one_to_twenty(spark):
    df = column(spark, "study_hours", [float(v) for v in range(1, 21)])
    r = _one(estimate.median_ci(df), column_name="study_hours")
    assert (r["k"], r["lower"], r["upper"], r["median"]) == (6, 6.0, 15.0, 10.5)


def test_proportion_ci_only_for_zero_one(spark):
    df = responses(spark, [{"attended": a, "workload": w} for a, w in [(0, 1), (1, 2), (1, 1), (1, 2)]])
    rows = {r["column_name"]: r for r in estimate.proportion_ci(df).collect()}
    assert set(rows) == {"attended"}
    p, n = 0.75, 4
    half = 1.959963984540054 * math.sqrt(p * (1 - p) / n)
    assert rows["attended"]["lower"] == pytest.approx(max(0, p - half))
    assert rows["attended"]["upper"] == pytest.approx(min(1, p + half))


def test_variance_interval_brackets_variance(spark):
    vals = [float(v) for v in np.random.default_rng(3).normal(10, 2, 40)]
    r = _one(estimate.variance_std_ci(column(spark, "pre_score", vals)), column_name="pre_score")
    assert r["var_lower"] < r["variance"] < r["var_upper"]
    assert r["std_lower"] == pytest.approx(math.sqrt(r["var_lower"]))


def test_percentiles_match_numpy_and_rise(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    rows = sorted(profile.percentiles(column(spark, "pre_score", vals)).where("column_name = 'pre_score'").collect(), key=lambda r: r["pct"])
    assert [r["value"] for r in rows] == pytest.approx([np.quantile(vals, r["pct"] / 100) for r in rows])


def test_top_frequencies_and_mode_ties(spark):
    # made-up answers with padding and a token, which all count as values
    majors = ["b", "a", "a", "b", " a", "N/A", None, "c"]
    df = responses(spark, [{"major": m} for m in majors])
    top = [r for r in profile.top_frequencies(df).collect() if r["column_name"] == "major"]
    assert [(r["rank"], r["value"], r["count"]) for r in sorted(top, key=lambda r: r["rank"])][:2] == [(1, "a", 2), (2, "b", 2)]
    mode = _one(profile.mode_summary(df), column_name="major")
    assert (mode["mode"], mode["mode_count"], mode["n_missing"], mode["n_distinct"]) == ("a", 2, 1, 5)


def test_normalize_nulls_is_idempotent(spark):
    # made-up text answers: exact tokens, padded tokens and a lookalike
    df = responses(spark, [{"major": t, "pre_score": float("nan")} for t in ["N/A", " N/A", "n/A", "#DIV/0!", "<NA>", "无"]])
    once = profile.normalize_nulls(df)
    twice = profile.normalize_nulls(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert sorted(r["major"] for r in once.collect() if r["major"] is not None) == [" N/A", "n/A", "无"]
    assert all(r["pre_score"] is None for r in once.collect())


def test_classify_rules(spark):
    rows = [{"workload": i % 3, "pre_score": float(i), "major": "m" * 60 + str(i), "passed": "pass" if i % 2 else "fail"} for i in range(60)]
    t = {r["column_name"]: r for r in profile.classify_columns(responses(spark, rows)).collect()}
    assert t["pre_score"]["semantic_type"] == "numeric_continuous"
    assert t["workload"]["semantic_type"] == "numeric_discrete"
    assert t["major"]["semantic_type"] == "text"
    assert t["passed"]["battery_binary"] and t["passed"]["battery_categorical"]
    assert t["attended"]["semantic_type"] == "unknown"
    assert t["submitted_at"]["semantic_type"] == "datetime"


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from sparkstats.sources.tables import read_table

    r = read_table(spark, sf001, "responses")
    a = sorted(map(tuple, profile.numeric_summary(r).select("survey_id", "column_name", "median", "iqr").collect()))
    b = sorted(map(tuple, profile.numeric_summary(r.repartition(13)).select("survey_id", "column_name", "median", "iqr").collect()))
    assert a == b


def test_scatter_sample_is_exact_in_size_and_cuts_large_segments_first(spark):
    rows = spark.range(3000).selectExpr("id AS response_id", "IF(id < 2900, 1L, 2L) AS survey_id", "CAST(id AS double) AS pre_score", "2.0D * id AS post_score", "'yes' AS passed")
    sample = chartdata.scatter_points_sample(rows, cap=500)
    out = sample.toPandas()
    assert out.groupby("survey_id")["response_id"].nunique().to_dict() == {1: 500, 2: 100} and len(out) == 600
    assert out["r"].tolist() == pytest.approx([1.0] * 600)
    windows = [line for line in sample._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert len(windows) == 2 and "_part" in windows[1]
