import itertools
import math

import numpy as np
import pytest

from helpers import column, responses
from sparkstats.operators import inference


def _only(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_paired_uses_complete_pairs_only(spark):
    pre, post = [1.0, None, 3.0, 4.0, 6.0], [2.0, 5.0, None, 6.0, 9.0]
    r = _only(inference.paired_ttest(responses(spark, [{"pre_score": a, "post_score": b} for a, b in zip(pre, post)])))
    assert r["n"] == 3
    assert r["statistic"] == pytest.approx(3.464102, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.074180, abs=1e-6)


def test_one_way_anova_known_answer_and_small_groups(spark):
    rows = [{"major": g, "overall_satisfaction": v} for g, vals in (("x", (1, 2, 3)), ("y", (2, 3, 4)), ("z", (5, 6, 7)), ("tiny", (9, 9))) for v in vals]
    r = _only(inference.one_way_anova(responses(spark, rows)))
    assert (r["k"], r["n"]) == (3, 9)
    assert r["statistic"] == pytest.approx(13.0)
    assert r["p_value"] == pytest.approx(0.006592, abs=1e-6)


def test_chi_square_gof_and_binned(spark):
    rows = [{"campus": c} for c, n in (("a", 10), ("b", 20), ("c", 30)) for _ in range(n)]
    gof = [r for r in inference.chi_square_gof(responses(spark, rows)).collect() if r["column_name"] == "campus"][0]
    assert (gof["statistic"], gof["df"]) == (pytest.approx(10.0), 2.0)
    assert gof["p_value"] == pytest.approx(0.006738, abs=1e-6)
    hours = column(spark, "study_hours", [1.0] * 12 + [2.0] * 4 + [3.0] * 4)
    bins = sorted(inference.quartile_bins(hours).collect(), key=lambda r: r["bin_no"])
    assert [(r["lower"], r["upper"], r["count"]) for r in bins] == [(1.0, 2.0, 16), (2.0, 3.0, 4)]
    binned = _only(inference.chi_square_binned(hours))
    assert (binned["statistic"], binned["df"]) == (pytest.approx(7.2), 1.0)


def test_independence_with_yates_and_zero_cells(spark):
    cells = {("m1", "pass"): 10, ("m1", "fail"): 20, ("m2", "pass"): 20, ("m2", "fail"): 10}
    rows = [{"major": m, "passed": p} for (m, p), n in cells.items() for _ in range(n)]
    r = _only(inference.chi_square_independence(responses(spark, rows)))
    assert r["statistic"] == pytest.approx(5.4)
    assert r["p_value"] == pytest.approx(0.020137, abs=1e-6)
    sparse = responses(spark, [{"major": "m1", "passed": "pass"}, {"major": "m2", "passed": "fail"}])
    table = inference.contingency_table(sparse).collect()
    assert len(table) == 4 and sum(x["count"] for x in table) == 2


def test_mann_whitney_known_u_and_law(spark):
    a, b = [1.0, 2.0, 2.0, 4.0], [2.0, 3.0, 5.0, 6.0]
    r = _only(inference.mann_whitney_u(responses(spark, [{"post_score": x, "pre_score": y} for x, y in zip(a, b)])))
    assert r["statistic"] == pytest.approx(3.0)
    assert 0 < r["p_value"] <= 1


def test_wilcoxon_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    vals = [float(v) for v in np.round(rng.normal(50, 10, 30), 1)]
    r = [x for x in inference.wilcoxon_signed_rank(column(spark, "pre_score", vals)).collect() if x["column_name"] == "pre_score"][0]
    dlt = np.array(vals) - np.median(vals)
    dlt = dlt[dlt != 0]
    absd = np.abs(dlt)
    ranks = np.array([np.sum(absd < v) + (np.sum(absd == v) + 1) / 2 for v in absd])
    w_plus, w_minus = ranks[dlt > 0].sum(), ranks[dlt < 0].sum()
    assert r["statistic"] == pytest.approx(min(w_plus, w_minus))
    assert r["n_nonzero"] == len(dlt)


def test_exact_mann_whitney_by_enumeration(spark):
    a, b = [1.5, 7.0, 3.2], [2.0, 9.1, 8.8, 4.4]
    r = _only(inference.mann_whitney_u(responses(spark, [{"post_score": x, "pre_score": y} for x, y in itertools.zip_longest(a, b)])))
    pooled = a + b
    u_obs = sum(1 for x in a for y in b if x > y)
    us = []
    for idx in itertools.combinations(range(7), 3):
        xs = [pooled[i] for i in idx]
        ys = [pooled[i] for i in range(7) if i not in idx]
        us.append(sum(1 for x in xs for y in ys if x > y))
    u_max = max(u_obs, 12 - u_obs)
    expected = min(1.0, 2 * sum(1 for u in us if u >= u_max) / len(us))
    assert r["statistic"] == pytest.approx(u_obs)
    assert r["p_value"] == pytest.approx(expected)


def test_pearson_and_zero_variance(spark):
    x = [1.0, 2.0, 3.0, 4.0, 5.0]
    y = [2.0, 1.0, 4.0, 3.0, 5.0]
    r = _only(inference.pearson_test(responses(spark, [{"pre_score": a, "post_score": b} for a, b in zip(x, y)])))
    assert r["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    flat = _only(inference.pearson_test(responses(spark, [{"pre_score": a, "post_score": 1.0} for a in x])))
    assert flat["error"] == "zero variance" and flat["r"] is None


def test_shapiro_segments_and_range(spark):
    df = column(spark, "pre_score", [1.0, 2.0, 4.0])
    r = [x for x in inference.shapiro_wilk(df).collect() if x["column_name"] == "pre_score"][0]
    assert r["statistic"] == pytest.approx(0.964286, abs=1e-6)
    assert [x for x in inference.shapiro_wilk(df).collect() if x["column_name"] == "post_score"][0]["error"] == "n out of range"


def test_grouped_ttest_ignores_other_labels(spark):
    rows = [{"passed": p, "overall_satisfaction": v} for p, v in [("pass", 5), ("及格", 4), ("pass", 3), ("fail", 1), ("不及格", 2), ("fail", 2), ("N/A", 5), (" pass", 1)]]
    r = _only(inference.grouped_ttest(responses(spark, rows)))
    assert (r["n1"], r["n2"]) == (3, 3)
    a, b = [5, 4, 3], [1, 2, 2]
    t = (np.mean(a) - np.mean(b)) / math.sqrt(np.var(a, ddof=1) / 3 + np.var(b, ddof=1) / 3)
    assert r["statistic"] == pytest.approx(t)


def test_two_way_anova_balanced_matches_textbook(spark):
    # balanced 2x2 design: Type II equals the sequential sums of squares
    data = {("a1", "b1"): [3, 4], ("a1", "b2"): [5, 6], ("a2", "b1"): [6, 7], ("a2", "b2"): [9, 8]}
    rows = [{"major": a, "cohort_year": b, "overall_satisfaction": v} for (a, b), vals in data.items() for v in vals]
    res = {r["term"]: r for r in inference.two_way_anova(responses(spark, rows)).collect()}
    y = np.array([v for vals in data.values() for v in vals], float)
    grand = y.mean()
    ss_a = 4 * ((np.mean([3, 4, 5, 6]) - grand) ** 2 + (np.mean([6, 7, 9, 8]) - grand) ** 2)
    ss_b = 4 * ((np.mean([3, 4, 6, 7]) - grand) ** 2 + (np.mean([5, 6, 9, 8]) - grand) ** 2)
    assert res["major"]["ss"] == pytest.approx(ss_a)
    assert res["cohort_year"]["ss"] == pytest.approx(ss_b)
    assert res["Residual"]["df"] == 5.0


def test_correlation_matrix_matches_pairwise_complete(spark):
    from sparkstats.operators import chartdata

    rng = np.random.default_rng(5)
    rows = []
    for i in range(40):
        rows.append(
            {
                "pre_score": None if i % 7 == 0 else float(rng.normal(60, 10)),
                "post_score": float("nan") if i % 5 == 0 else float(rng.normal(70, 10)),
                "workload": int(rng.integers(1, 6)),
                "attended": 1,
            }
        )
    df = responses(spark, rows)
    got = {(r["column1"], r["column2"]): r for r in chartdata.correlation_matrix(df, measures=("attended", "workload", "pre_score", "post_score")).collect()}
    pdf = df.select("attended", "workload", "pre_score", "post_score").toPandas().astype(float)
    expected = pdf.corr(min_periods=2)
    assert got[("pre_score", "workload")]["r"] == pytest.approx(expected.loc["pre_score", "workload"])
    assert got[("post_score", "pre_score")]["r"] == pytest.approx(expected.loc["post_score", "pre_score"])
    assert got[("post_score", "pre_score")]["n"] == int(pdf[["pre_score", "post_score"]].dropna().shape[0])
    assert got[("workload", "attended")]["r"] is None
    assert got[("pre_score", "pre_score")]["r"] == 1.0
    assert len(got) == 10
