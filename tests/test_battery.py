"""Screening, suggesting and running hypotheses, and the battery's column choices, on made-up surveys."""

import numpy as np
import pytest

from helpers import responses
from sparkstats.operators import battery, estimate, inference

HYP_SCHEMA = "run_id string, task_id long, question string, variables array<string>, method string, value string"
RUN_SCHEMA = (
    "run_id string, survey_id long, file_id long, mode string, status string, started_at timestamp, finished_at timestamp, "
    "alpha double, requirement string, total_missing_pct double, charts array<string>"
)


def _survey(spark):
    rows = []
    for i in range(40):
        rows.append(
            {
                "overall_satisfaction": 1 + i % 5,
                "workload": 1 + (i * 3) % 5,
                "pre_score": 40.0 + i,
                "post_score": 45.0 + i + (i % 3),
                "passed": "pass" if i % 2 else "fail",
                "major": ["a", "b", "c", "d"][i % 4],
                "campus": ["n", "s", "o"][i % 3],
            }
        )
    return responses(spark, rows)


def test_screening_reasons_in_order(spark):
    df = _survey(spark)
    runs = spark.createDataFrame([("r1", 1, None, "directed", "completed", None, None, 0.05, "why", None, [])], RUN_SCHEMA)
    hyps = [
        (1, ["overall_satisfaction", "passed"], "t检验"),
        (2, ["overall_satisfaction", "major"], "ANOVA"),
        (3, ["major", "campus"], "卡方检验"),
        (4, ["pre_score", "post_score"], "相关性分析"),
        (5, ["pre_score"], "分布检验"),
        (6, ["pre_score", "post_score"], "配对t检验"),
        (7, ["gpa", "major"], "ANOVA"),
        (8, ["pre_score", "major"], "回归分析"),
        (9, ["pre_score", "major"], " ANOVA"),
        (10, ["pre_score"], "correlation"),
        (11, ["major", "pre_score"], "anova"),
        (12, ["overall_satisfaction", "campus"], "ttest"),
        (12, ["overall_satisfaction", "campus"], "ttest"),
    ]
    h = spark.createDataFrame([("r1", t, "q", v, m, "x") for t, v, m in hyps], HYP_SCHEMA)
    got = {r["task_id"]: (r["method_code"], r["valid"], r["reason"]) for r in battery.screen_hypotheses(h, runs, df).collect()}
    assert len(got) == 12
    for t in range(1, 7):
        assert got[t][1], got[t]
    assert got[7] == ("anova", False, "missing column")
    assert got[8] == (None, False, "unknown method")
    assert got[9] == (None, False, "unknown method")
    assert got[10] == ("correlation", False, "wrong arity")
    assert got[11] == ("anova", False, "wrong type")
    assert got[12] == ("ttest", False, "wrong type")


def test_suggestions_follow_types(spark):
    got = {(r["method"], r["variable1"], r["variable2"]) for r in battery.suggest_hypotheses(_survey(spark)).collect()}
    assert ("anova", "overall_satisfaction", "major") in got
    assert ("ttest", "pre_score", "passed") in got
    assert ("chi_square", "major", "campus") in got and ("chi_square", "campus", "major") not in got
    assert ("normality", "workload", None) in got
    assert not any(m == "anova" and v2 == "passed" for m, _, v2 in got)


def test_run_hypotheses_runs_valid_and_reports_invalid(spark):
    df = _survey(spark)
    runs = spark.createDataFrame([("r1", 1, None, "directed", "completed", None, None, 0.05, None, None, [])], RUN_SCHEMA)
    h = spark.createDataFrame(
        [("r1", 1, "q", ["overall_satisfaction", "major"], "ANOVA", "x"), ("r1", 2, "q", ["gpa"], "分布检验", "x"), ("r1", 3, "q", ["pre_score", "post_score"], "配对t检验", "x")],
        HYP_SCHEMA,
    )
    rows = battery.run_hypotheses(h, runs, df).collect()
    tests = {r["test"] for r in rows if r["task_id"] is not None}
    assert {"one_way_anova", "paired_ttest"} <= tests
    assert any(r["family"] == "screening" and r["error"] == "missing column" for r in rows)
    assert {r["variables"][0] for r in rows if r["family"] == "point_estimation"} == {"overall_satisfaction", "pre_score", "post_score"}


def test_battery_picks_columns_per_survey(spark):
    rows = battery.auto_analyze(_survey(spark)).collect()
    by_test = {}
    for r in rows:
        by_test.setdefault(r["test"], []).append(r)
    # attended and teaching_quality hold no value, so the numeric columns in table order
    # start with overall_satisfaction and workload
    pair = by_test["welch_ttest"][0]["variables"]
    assert pair == ["overall_satisfaction", "workload"]
    assert by_test["grouped_ttest"][0]["variables"] == ["overall_satisfaction", "passed"]
    assert {tuple(r["variables"]) for r in by_test["one_way_anova"]} == {("overall_satisfaction", "major"), ("workload", "major")}
    assert {tuple(r["variables"]) for r in by_test["two_way_anova"]} == {("overall_satisfaction", "major", "campus")}
    assert {tuple(r["variables"]) for r in by_test["chi_square_gof"]} == {("major",), ("campus",), ("passed",)}
    assert all(r["error"] is not None or 0 <= r["p_value"] <= 1 for r in by_test["one_sample_ttest"])
    assert {r["family"] for r in rows} >= {"point_estimation", "interval_estimation", "hypothesis_test", "anova", "goodness_of_fit", "normality"}


def test_battery_table_equals_the_single_operators(spark):
    rng = np.random.default_rng(5)
    rows = [
        {"overall_satisfaction": int(rng.integers(1, 6)), "pre_score": float(rng.normal(60, 9)), "post_score": float(rng.normal(70, 9)) if i % 7 else None,
         "major": "abc"[i % 3], "campus": "xy"[i % 2], "cohort_year": ["2021", "2022", "2023"][i % 5 % 3]}
        for i in range(60)
    ]
    df = responses(spark, rows).unionByName(responses(spark, [{"pre_score": 1.0}, {"pre_score": 2.0}], survey_id=2))
    got = {(r["survey_id"], r["test"], r["variables"], r["term"]): r for r in battery.battery_table(df).collect()}

    def value(test, variables, term=None, survey=1):
        return got.pop((survey, test, variables, term))

    first, second = "overall_satisfaction", "pre_score"
    pair = f"{first} × {second}"
    one = df.where("survey_id = 1")
    for test, frame, variables in (
        ("welch_ttest", inference.welch_ttest(one, col1=first, col2=second), pair),
        ("paired_ttest", inference.paired_ttest(one, col1=first, col2=second), pair),
        ("mann_whitney_u", inference.mann_whitney_u(one, col1=first, col2=second), pair),
        ("grouped_ttest", inference.grouped_ttest(one, factor="campus", level1=["x"], level2=["y"]), f"{first} × campus"),
        ("one_way_anova", inference.one_way_anova(one), f"{first} × major"),
        ("one_way_anova", inference.one_way_anova(one, measure=second), f"{second} × major"),
        ("wilcoxon_signed_rank", inference.wilcoxon_signed_rank(one, measures=["post_score"]), "post_score"),
        ("dagostino_pearson", inference.dagostino_pearson(one, measures=["post_score"]), "post_score"),
        ("shapiro_wilk", inference.shapiro_wilk(one, measures=["post_score"]), "post_score"),
        ("one_sample_ttest", inference.one_sample_ttest(one, measures=["post_score"]), "post_score"),
        ("chi_square_gof", inference.chi_square_gof(one, columns=["major"]), "major"),
    ):
        expected, row = frame.first(), value(test, variables)
        assert (row["statistic"], row["p_value"]) == pytest.approx((expected["statistic"], expected["p_value"]), rel=1e-9)
        assert row["significant"] == (expected["p_value"] < 0.05) and row["error"] is None
    both = {r["term"]: r["statistic"] for r in inference.two_way_anova(one).collect()}
    for factor in ("major", "cohort_year"):
        assert value("two_way_anova", f"{first} × major × cohort_year", factor)["statistic"] == pytest.approx(both[factor])
    interval = estimate.median_ci(one, measures=[second]).first()
    for term in ("median", "lower", "upper"):
        assert value("median_ci", second, term)["statistic"] == pytest.approx(interval[term])
    assert not [k for k in got if k[1] == "chi_square_binned" and k[0] == 1]  # three categories succeeded

    # two values and no category: estimates that need more say so, and nothing needs a second column
    assert value("point_estimates", "pre_score", "mean", 2)["statistic"] == 1.5
    assert value("mean_ci", "pre_score", "lower", 2)["error"] == "n < 3"
    assert value("chi_square_binned", "pre_score", None, 2)["error"] == "too few data"
    assert not [k for k in got if k[0] == 2 and " × " in k[2]]


def test_battery_table_of_no_rows_is_empty(spark):
    assert battery.battery_table(responses(spark, [{"major": "a"}]).limit(0)).count() == 0


def test_free_text_levels_share_their_comparisons(spark):
    rows = [{"overall_satisfaction": 1 + i % 5, "comment": f"answer {i % 5 * 20 + i // 5 % 20}"} for i in range(400)]
    df = responses(spark, rows)
    runs = spark.createDataFrame([("r1", 1, None, "directed", "completed", None, None, 0.05, None, None, [])], RUN_SCHEMA)
    h = spark.createDataFrame([("r1", 1, "q", ["overall_satisfaction", "comment"], "anova", "x")], HYP_SCHEMA)
    df = df.unionByName(responses(spark, [{"response_id": 1, "overall_satisfaction": 3, "comment": "answer 0"}]))  # its level differs from all others
    found = battery.run_hypotheses(h, runs, df).collect()
    stands = {f"answer {i}": f"answer {i}" for i in range(100)} | dict(r["term"].split(" as ") for r in found if r["test"] == "tukey_hsd_alike")
    compared = {frozenset(r["term"].split(" vs ")): r for r in found if r["test"] == "tukey_hsd"}
    assert len(compared) == 15  # six kinds of levels
    for r in inference.tukey_hsd(df, factor="comment").collect():
        pair = frozenset((stands[r["group1"]], stands[r["group2"]]))
        if len(pair) == 1:
            assert (r["meandiff"], r["p_adj"]) == (0, 1)
        else:
            assert (abs(compared[pair]["statistic"]), compared[pair]["p_value"]) == pytest.approx((abs(r["meandiff"]), r["p_adj"]))
