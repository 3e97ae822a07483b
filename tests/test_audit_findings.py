"""Audits and findings over small made-up run artifacts."""

import pytest

from sparkstats.operators import audit, findings

RESULT_SCHEMA = (
    "run_id string, family string, test string, variables array<string>, term string, n long, statistic double, "
    "df1 double, df2 double, p_value double, significant boolean, error string"
)
RUN_SCHEMA = (
    "run_id string, survey_id long, file_id long, mode string, status string, started_at timestamp, finished_at timestamp, "
    "alpha double, requirement string, total_missing_pct double, charts array<string>"
)


def _runs(spark, rows):
    return spark.createDataFrame([(r, 1, None, "auto", "completed", None, None, a, None, m, c) for r, a, m, c in rows], RUN_SCHEMA)


def _results(spark, rows):
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def test_evidence_citations(spark):
    ev = ["F=5.67, p=0.004", "F=1.2, p=0.31", "t=-2.1, p=0.03", "r = 0.41, p<0.001", "p=0.01 then t=2", "P=0.01", "", "χ²=16.1，p=0.05", "t=3.7，p≤.05"]
    df = spark.createDataFrame([("r1", i + 1, "c", e, "m", 3) for i, e in enumerate(ev)], "run_id string, finding_no int, conclusion string, evidence string, method string, importance int")
    got = {r["finding_no"]: r for r in audit.evidence_audit(df).collect()}
    assert got[1]["has_evidence"] and got[1]["significant_ok"] and got[1]["p_cited"] == pytest.approx(0.004)
    assert got[2]["has_evidence"] and not got[2]["significant_ok"]
    assert got[3]["has_evidence"] and got[3]["significant_ok"]
    assert got[4]["has_evidence"] and got[4]["p_comparator"] == "<"
    assert not got[5]["has_evidence"] and got[5]["p_cited"] == pytest.approx(0.01)
    assert got[6]["p_cited"] is None and got[6]["significant_ok"]
    assert not got[7]["has_evidence"] and got[7]["significant_ok"]
    assert got[8]["has_evidence"] and not got[8]["significant_ok"]
    assert got[9]["has_evidence"] and got[9]["significant_ok"]


def test_wording_grounding_specificity(spark):
    f = spark.createDataFrame(
        [("r1", 1, "课程可能导致满意度下降", "F=1, p=0.01", "m", 1), ("r1", 2, "满意度差异显著", "", "m", 1)],
        "run_id string, finding_no int, conclusion string, evidence string, method string, importance int",
    )
    w = {r["finding_no"]: r for r in audit.wording_audit(f).collect()}
    assert (w[1]["causal_term"], w[1]["vague_term"], w[1]["clean"]) == ("导致", "可能", False)
    assert w[2]["clean"]
    s = spark.createDataFrame(
        [("r1", 1, "加强实验课的练习安排与反馈", "满意度差异显著", "d"), ("r1", 2, "add one more weekly lab session for the course", "满意度差异显", "d"), ("r2", 1, "短", "满意度差异显著", "d")],
        "run_id string, suggestion_no int, suggestion string, evidence string, direction string",
    )
    g = {(r["run_id"], r["suggestion_no"]): r["grounded"] for r in audit.suggestion_grounding(s, f).collect()}
    assert g == {("r1", 1): True, ("r1", 2): False, ("r2", 1): False}
    sp = {(r["run_id"], r["suggestion_no"]): r for r in audit.suggestion_specificity(s).collect()}
    assert sp[("r1", 1)]["vague"] and sp[("r1", 1)]["generic_verb"] == "加强"
    assert not sp[("r1", 2)]["vague"] and sp[("r1", 2)]["n_tokens"] == 9
    assert sp[("r2", 1)]["vague"]


def test_findings_use_run_alpha_and_skip_dirty_p(spark):
    runs = _runs(spark, [("r1", 0.05, 1.0, ["a", "b", "c"]), ("r2", 0.01, None, [])])
    res = _results(
        spark,
        [
            ("r1", "anova", "one_way_anova", ["x", "g"], None, 30, 5.0, 2.0, 27.0, 0.004, True, None),
            ("r1", "anova", "one_way_anova", ["x", "g"], None, 30, 5.0, 2.0, 27.0, 0.004, True, None),
            ("r1", "hypothesis_test", "welch_ttest", ["x", "y"], None, 30, 1.0, 20.0, None, 0.03, False, None),
            ("r1", "hypothesis_test", "paired_ttest", ["x", "y"], None, 30, 1.0, 20.0, None, float("nan"), None, None),
            ("r1", "hypothesis_test", "paired_ttest", ["x", "y"], None, 30, 1.0, 20.0, None, 1.7, True, None),
            ("r2", "normality", "shapiro_wilk", ["x"], None, 30, 0.9, None, None, 0.03, True, None),
            ("r2", "point_estimation", "point_estimates", ["x"], None, 2, 1.0, None, None, None, None, None),
        ],
    )
    found = findings.significant_findings(res, runs).collect()
    assert sorted((r["run_id"], r["test"], r["label"]) for r in found) == [("r1", "one_way_anova", "strong"), ("r1", "welch_ttest", "significant")]
    summary = {r["run_id"]: r for r in findings.significance_summary(res, runs).collect()}
    assert (summary["r1"]["tests_checked"], summary["r1"]["n_significant"]) == (2, 2)
    assert (summary["r2"]["tests_checked"], summary["r2"]["n_significant"]) == (1, 0)
    rate = {r["test"]: r for r in findings.significance_rate_by_test(res, runs).collect()}
    assert rate["welch_ttest"]["mismatched"] == 1 and rate["shapiro_wilk"]["mismatched"] == 1
    validity = {r["run_id"]: r for r in audit.validity_audit(runs, res).collect()}
    assert validity["r1"]["bad_p"] == 2 and validity["r1"]["missing_sections"] == ["point_estimation", "interval_estimation"]
    assert validity["r2"]["small_n"] == 1 and not validity["r2"]["valid"]
    q = findings.follow_up_questions(res, runs).collect()
    assert {r["template"] for r in q} == {"post_hoc", "effect_size"}


def test_scorecard_bounds(spark, sf001):
    from sparkstats.sources.tables import read_table

    t = {n: read_table(spark, sf001, n) for n in ("analysis_runs", "test_results", "findings", "suggestions")}
    card = audit.audit_scorecard(t["analysis_runs"], t["test_results"], t["findings"], t["suggestions"]).collect()
    assert len(card) == t["analysis_runs"].count()
    for r in card:
        assert 0 <= r["total"] <= 100
        assert r["passed"] == (r["total"] >= 60)
        assert (len(r["hints"]) == 0) == (r["total"] == 100)
