"""Hypothesis tests per segment.

Each test reduces the data to small sufficient statistics with native
aggregations (moments, group moments, value counts, ranks), then evaluates the
tail probability on those aggregate rows. Rank tests use the distributed
cumulative counts of :mod:`sparkstats.operators.ranks`, never a sort of a
whole segment in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.functions import udfs
from sparkstats.functions.distributions import f_sf
from sparkstats.operators.estimate import ALPHA, two_sample_moments, welch_parts
from sparkstats.operators.long_format import stack_measures
from sparkstats.operators.profile import BY, numeric_moments
from sparkstats.operators.ranks import cumulative_counts, quantiles_from_ranked, value_counts
from sparkstats.sources.tables import CATEGORICAL_ANSWERS, MEASURES

PASS_LEVELS = ("pass", "及格")
FAIL_LEVELS = ("fail", "不及格")


def _present(c: str):
    col = F.col(c).cast("double")
    return F.when(F.col(c).isNotNull() & ~F.isnan(col), col)


# ---------------------------------------------------------------- t-tests


def one_sample_from(m: DataFrame, keys: Sequence[str], mu: float = 0.0, alpha: float = ALPHA) -> DataFrame:
    """One-sample t-test from per-group moments."""
    error = F.when(F.col("n") < 3, "n < 3").when(F.col("std") == 0, "zero variance")
    ok = error.isNull()
    t = (F.col("mean") - F.lit(mu)) / (F.col("std") / F.sqrt("n"))
    dof = (F.col("n") - 1).cast("double")
    out = m.select(*keys, "n", "mean", F.when(ok, t).alias("statistic"), F.when(ok, dof).alias("df"), error.alias("error"))
    out = out.withColumn("p_value", udfs.t_two_sided_p("statistic", "df"))
    return out.select(*keys, "n", F.when(F.col("n") >= 1, F.col("mean")).alias("mean"), "statistic", "df", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


def one_sample_ttest(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, mu: float = 0.0, alpha: float = ALPHA) -> DataFrame:
    keys = [*by, "column_name"]
    m = numeric_moments(stack_measures(df, by, measures, drop_missing=False), keys)
    return one_sample_from(m, keys, mu, alpha)


def welch_ttest(df: DataFrame, by: Sequence[str] = BY, col1: str = "post_score", col2: str = "pre_score", alpha: float = ALPHA) -> DataFrame:
    """Welch's t-test of two columns as independent samples (missing dropped per column)."""
    m = two_sample_moments(df, by, col1, col2)
    return _welch_from_moments(m, by, alpha, "n < 3")


def _welch_from_moments(m: DataFrame, by: Sequence[str], alpha: float, small_error: str) -> DataFrame:
    error = F.when((F.col("n1") < 3) | (F.col("n2") < 3), small_error).when((F.col("var1") == 0) & (F.col("var2") == 0), "zero variance")
    ok = error.isNull()
    se, dof = welch_parts()
    out = m.select(
        *by,
        "n1",
        "n2",
        "mean1",
        "mean2",
        F.when(ok, (F.col("mean1") - F.col("mean2")) / se).alias("statistic"),
        F.when(ok, dof).alias("df"),
        error.alias("error"),
    )
    out = out.withColumn("p_value", udfs.t_two_sided_p("statistic", "df"))
    return out.select(*by, "n1", "n2", "mean1", "mean2", "statistic", "df", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


def paired_ttest(df: DataFrame, by: Sequence[str] = BY, col1: str = "post_score", col2: str = "pre_score", alpha: float = ALPHA) -> DataFrame:
    """t-test of col1 - col2 over rows where both are present (never re-paired)."""
    d = (_present(col1) - _present(col2)).alias("d")
    m = df.select(*by, d).groupBy(*by).agg(F.count("d").alias("n"), F.avg("d").alias("mean_diff"), F.stddev_samp("d").alias("sd"))
    return paired_from(m, by, alpha)


def paired_from(m: DataFrame, by: Sequence[str], alpha: float) -> DataFrame:
    error = F.when(F.col("n") < 3, "n < 3").when(F.col("sd") == 0, "zero variance")
    ok = error.isNull()
    out = m.select(
        *by,
        "n",
        "mean_diff",
        F.when(ok, F.col("mean_diff") / (F.col("sd") / F.sqrt("n"))).alias("statistic"),
        F.when(ok, (F.col("n") - 1).cast("double")).alias("df"),
        error.alias("error"),
    )
    out = out.withColumn("p_value", udfs.t_two_sided_p("statistic", "df"))
    return out.select(*by, "n", "mean_diff", "statistic", "df", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


def grouped_ttest(
    df: DataFrame,
    by: Sequence[str] = BY,
    measure: str = "overall_satisfaction",
    factor: str = "passed",
    level1: Sequence[str] = PASS_LEVELS,
    level2: Sequence[str] = FAIL_LEVELS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Welch test of a measure between two factor levels (each a set of exact labels)."""
    y = _present(measure)
    g1 = F.when(F.col(factor).isin(list(level1)), y)
    g2 = F.when(F.col(factor).isin(list(level2)), y)
    m = df.groupBy(*by).agg(
        F.count(g1).alias("n1"),
        F.avg(g1).alias("mean1"),
        F.var_samp(g1).alias("var1"),
        F.count(g2).alias("n2"),
        F.avg(g2).alias("mean2"),
        F.var_samp(g2).alias("var2"),
    )
    return _welch_from_moments(m, by, alpha, "n < 3")


# ---------------------------------------------------------------- ANOVA family


def group_moments(df: DataFrame, by: Sequence[str], measure: str, factor: str) -> DataFrame:
    """Per segment and factor level: n, mean and sample variance of the measure (complete rows)."""
    y = _present(measure)
    rows = df.select(*by, F.col(factor).alias("level"), y.alias("y")).where(F.col("level").isNotNull() & F.col("y").isNotNull())
    return rows.groupBy(*by, "level").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_samp("y").alias("var"))


def anova_from_group_moments(g: DataFrame, by: Sequence[str], min_group: int = 3, min_groups: int = 3, alpha: float = ALPHA) -> DataFrame:
    kept = g.where(F.col("n") >= min_group)
    w = Window.partitionBy(*by)
    big_n = F.sum("n").over(w)
    grand = F.sum(F.col("n") * F.col("mean")).over(w) / big_n
    per = kept.withColumn("_N", big_n).withColumn("_grand_mean", grand)
    agg = per.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k"),
        F.first("_N").alias("n"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand_mean")) ** 2).alias("ssb"),
        F.sum((F.col("n") - 1) * F.coalesce(F.col("var"), F.lit(0.0))).alias("ssw"),
    )
    segments = g.select(*by).distinct()
    agg = segments.join(agg, list(by), "left").fillna(0, subset=["k", "n"])
    error = F.when(F.col("k") < min_groups, "fewer than 3 groups" if min_groups == 3 else f"fewer than {min_groups} groups").when(F.col("ssw") == 0, "zero variance")
    ok = error.isNull()
    df1 = (F.col("k") - 1).cast("double")
    df2 = (F.col("n") - F.col("k")).cast("double")
    out = agg.select(
        *by,
        F.col("k").cast("long").alias("k"),
        F.col("n").cast("long").alias("n"),
        F.when(ok, (F.col("ssb") / df1) / (F.col("ssw") / df2)).alias("statistic"),
        F.when(ok, df1).alias("df1"),
        F.when(ok, df2).alias("df2"),
        error.alias("error"),
    )
    out = out.withColumn("p_value", udfs.f_upper_p("statistic", "df1", "df2"))
    return out.select(*by, "k", "n", "statistic", "df1", "df2", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


def one_way_anova(
    df: DataFrame, by: Sequence[str] = BY, measure: str = "overall_satisfaction", factor: str = "major", min_group: int = 3, alpha: float = ALPHA
) -> DataFrame:
    """One-way ANOVA; levels with fewer than min_group rows are dropped first."""
    return anova_from_group_moments(group_moments(df, by, measure, factor), by, min_group, 3, alpha)


def tukey_hsd(
    df: DataFrame, by: Sequence[str] = BY, measure: str = "overall_satisfaction", factor: str = "major", alpha: float = ALPHA, only_significant: bool = True
) -> DataFrame:
    """Tukey-Kramer comparisons of every level pair, for segments with a significant ANOVA."""
    return tukey_from_group_moments(group_moments(df, by, measure, factor), by, alpha, only_significant)


def with_alike_levels(g: DataFrame, by: Sequence[str], levels: int = 50) -> DataFrame:
    """Adds ``alike``, the level that stands for each level in Tukey comparisons.

    A comparison depends only on n and mean of its two levels. A factor of free
    text has thousands of levels, whose pairs grow with their square but repeat
    the same few comparisons. With more than ``levels`` of them, those with equal
    n and mean share the first one's comparisons; otherwise each stands for itself.
    """
    many = F.count(F.lit(1)).over(Window.partitionBy(*by)) > levels
    first = F.min("level").over(Window.partitionBy(*by, "n", "mean"))
    return g.withColumn("alike", F.when(many, first).otherwise(F.col("level")))


def tukey_from_group_moments(g: DataFrame, by: Sequence[str], alpha: float = ALPHA, only_significant: bool = True) -> DataFrame:
    if only_significant:
        sig = anova_from_group_moments(g, by, 3, 3, alpha).where(F.col("p_value") < alpha).select(*by)
        g = g.join(sig, list(by), "left_semi")
    w = Window.partitionBy(*by)
    g = (
        g.withColumn("_k", F.count(F.lit(1)).over(w))
        .withColumn("_N", F.sum("n").over(w))
        .withColumn("_ssw", F.sum((F.col("n") - 1) * F.coalesce(F.col("var"), F.lit(0.0))).over(w))
    )
    if "alike" in g.columns:
        g = g.where(F.col("level") == F.col("alike"))
    a = g.select(*by, F.col("level").alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("m1"), "_k", "_N", "_ssw")
    b = g.select(*by, F.col("level").alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    pairs = a.join(b, list(by)).where(F.col("group1") < F.col("group2"))
    dof = (F.col("_N") - F.col("_k")).cast("double")
    msw = F.col("_ssw") / dof
    pairs = pairs.select(
        *by,
        "group1",
        "group2",
        (F.col("m2") - F.col("m1")).alias("meandiff"),
        F.sqrt(msw / 2 * (1 / F.col("n1") + 1 / F.col("n2"))).alias("_se"),
        F.col("_k").cast("double").alias("_k"),
        dof.alias("_df"),
    )
    pairs = pairs.withColumn("p_adj", udfs.tukey_upper_p(F.abs("meandiff") / F.col("_se"), F.col("_k"), F.col("_df"))).withColumn(
        "_q", udfs.tukey_quantile(F.lit(1 - alpha), F.col("_k"), F.col("_df"))
    )
    return pairs.select(
        *by,
        "group1",
        "group2",
        "meandiff",
        "p_adj",
        (F.col("meandiff") - F.col("_q") * F.col("_se")).alias("lower"),
        (F.col("meandiff") + F.col("_q") * F.col("_se")).alias("upper"),
        (F.col("p_adj") < alpha).alias("reject"),
    )


def _two_way_cells(pdf: pd.DataFrame, by: Sequence[str]) -> pd.DataFrame:
    """Type II sums of squares of an additive two-factor model from its cell table."""
    key = {k: pdf[k].iloc[0] for k in by}
    terms = ("a", "b", "Residual")

    def rows(values):
        return pd.DataFrame([{**key, "term": t, **v} for t, v in zip(terms, values)])

    a_levels = sorted(pdf["a"].unique())
    b_levels = sorted(pdf["b"].unique())
    n = pdf["n"].to_numpy(float)
    big_n = n.sum()
    within = float(pdf["ssw"].sum())
    if len(a_levels) < 2 or len(b_levels) < 2:
        err = {"ss": None, "df": None, "statistic": None, "p_value": None, "error": "factor with one level"}
        return rows([err, err, err])
    ai = pdf["a"].map({v: i for i, v in enumerate(a_levels)}).to_numpy()
    bi = pdf["b"].map({v: i for i, v in enumerate(b_levels)}).to_numpy()
    ones = np.ones((len(pdf), 1))
    da = np.eye(len(a_levels))[ai][:, 1:]
    db = np.eye(len(b_levels))[bi][:, 1:]
    ybar = pdf["mean"].to_numpy(float)
    sw = np.sqrt(n)

    def rss(x):
        xw = x * sw[:, None]
        coef, *_ = np.linalg.lstsq(xw, ybar * sw, rcond=None)
        resid = (ybar - x @ coef) * sw
        return within + float(resid @ resid), int(np.linalg.matrix_rank(xw))

    rss_ab, rank_ab = rss(np.hstack([ones, da, db]))
    rss_a, rank_a = rss(np.hstack([ones, da]))
    rss_b, rank_b = rss(np.hstack([ones, db]))
    res_df = big_n - rank_ab
    if res_df <= 0:
        err = {"ss": None, "df": None, "statistic": None, "p_value": None, "error": "residual df <= 0"}
        return rows([err, err, err])
    res_ms = rss_ab / res_df
    out = []
    for ss, dof in ((rss_b - rss_ab, rank_ab - rank_b), (rss_a - rss_ab, rank_ab - rank_a)):
        ss = max(ss, 0.0)
        f = (ss / dof) / res_ms if dof > 0 and res_ms > 0 else None
        out.append({"ss": ss, "df": float(dof), "statistic": f, "p_value": None if f is None else f_sf(f, dof, res_df), "error": None})
    out.append({"ss": rss_ab, "df": float(res_df), "statistic": None, "p_value": None, "error": None})
    return rows(out)


def two_way_anova(
    df: DataFrame, by: Sequence[str] = BY, measure: str = "overall_satisfaction", factor_a: str = "major", factor_b: str = "cohort_year"
) -> DataFrame:
    """Additive two-way ANOVA with Type II sums of squares.

    Rows reduce natively to one row per (segment, level a, level b) cell with
    count, mean and within-cell sum of squares; the small least-squares
    problem on that cell table is solved per segment with NumPy.
    """
    y = _present(measure)
    cells = (
        df.select(*by, F.col(factor_a).alias("a"), F.col(factor_b).alias("b"), y.alias("y"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & F.col("y").isNotNull())
        .groupBy(*by, "a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), (F.var_pop("y") * F.count(F.lit(1))).alias("ssw"))
    )
    return two_way_from_cells(cells, by, factor_a, factor_b)


def two_way_from_cells(cells: DataFrame, by: Sequence[str], factor_a: str, factor_b: str) -> DataFrame:
    """Two-way ANOVA from n, mean and within-cell sum of squares of every pair of levels a, b."""
    key_types = ", ".join(f"{k} {cells.schema[k].dataType.simpleString()}" for k in by)
    schema = f"{key_types}, term string, ss double, df double, statistic double, p_value double, error string"
    res = cells.groupBy(*by).applyInPandas(lambda pdf: _two_way_cells(pdf, by), schema)
    term = F.when(F.col("term") == "a", F.lit(factor_a)).when(F.col("term") == "b", F.lit(factor_b)).otherwise(F.col("term"))
    return res.withColumn("term", term)


# ---------------------------------------------------------------- chi-square family


def _chi_square_vs_uniform(counts: DataFrame, keys: Sequence[str], min_n: int, min_k: int, alpha: float) -> DataFrame:
    tot = counts.groupBy(*keys).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("k"))
    e = F.col("n") / F.col("k")
    chi = counts.join(tot, list(keys)).groupBy(*keys).agg(F.sum((F.col("count") - e) ** 2 / e).alias("_chi"))
    out = tot.join(chi, list(keys), "left")
    error = F.when((F.col("k") < min_k) | (F.col("n") < min_n), "too few data")
    ok = error.isNull()
    out = out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.col("k").cast("long").alias("k"),
        F.when(ok, F.col("_chi")).alias("statistic"),
        F.when(ok, (F.col("k") - 1).cast("double")).alias("df"),
        error.alias("error"),
    )
    out = out.withColumn("p_value", udfs.chi2_upper_p("statistic", "df"))
    return out.select(*keys, "n", "k", "statistic", "df", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


def chi_square_gof(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = CATEGORICAL_ANSWERS, alpha: float = ALPHA) -> DataFrame:
    """Observed categories against equal shares, per segment and column; a column without values has n = 0."""
    cells = df.select(*by, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("_c"))
    cells = cells.select(*by, "_c.*").where(F.col("v").isNotNull())
    counts = cells.groupBy(*by, "column_name", "v").agg(F.count(F.lit(1)).alias("count"))
    tested = _chi_square_vs_uniform(counts, [*by, "column_name"], 10, 2, alpha)
    every = df.select(*by).distinct().select(*by, F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    found = every.join(tested, [*by, "column_name"], "left")
    return found.withColumn("error", F.when(F.col("n").isNull(), F.lit("too few data")).otherwise(F.col("error"))).fillna(0, subset=["n", "k"]).select(*tested.columns)


def quartile_bins(df: DataFrame, by: Sequence[str] = BY, measure: str = "study_hours") -> DataFrame:
    """Right-closed bins at the distinct exact quartiles; the lowest bin includes the minimum."""
    long = df.select(*by, _present(measure).alias("value")).where(F.col("value").isNotNull())
    vc = value_counts(long, by)
    return bins_from_ranked(cumulative_counts(vc, by), by)


def bins_from_ranked(vc: DataFrame, by: Sequence[str]) -> DataFrame:
    """quartile_bins() from ranked value counts."""
    q = quantiles_from_ranked(vc, by, {"e0": 0.0, "e1": 0.25, "e2": 0.5, "e3": 0.75, "e4": 1.0})
    edges = q.select(*by, F.array_distinct(F.array("e0", "e1", "e2", "e3", "e4")).alias("edges"))
    binned = vc.join(edges, list(by)).select(
        *by, F.greatest(F.lit(1), F.size(F.filter("edges", lambda e: e < F.col("value")))).alias("bin_no"), "cnt"
    )
    counts = binned.groupBy(*by, "bin_no").agg(F.sum("cnt").alias("count"))
    m = F.size("edges") - 1
    grid = edges.select(*by, "edges", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), m))).alias("bin_no"))
    single = m == 0
    return grid.join(counts, [*by, "bin_no"], "left").select(
        *by,
        F.col("bin_no").cast("int").alias("bin_no"),
        F.when(single, F.element_at("edges", 1)).otherwise(F.element_at("edges", F.col("bin_no"))).alias("lower"),
        F.when(single, F.element_at("edges", 1)).otherwise(F.element_at("edges", F.col("bin_no") + 1)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def chi_square_binned(df: DataFrame, by: Sequence[str] = BY, measure: str = "study_hours", alpha: float = ALPHA) -> DataFrame:
    bins = quartile_bins(df, by, measure)
    return _chi_square_vs_uniform(bins.select(*by, "count"), by, 20, 2, alpha)


def contingency_table(df: DataFrame, by: Sequence[str] = BY, row: str = "major", col: str = "passed") -> DataFrame:
    """Long cross-tabulation over all level pairs of each segment, zero cells included."""
    both = df.select(*by, F.col(row).alias("_r"), F.col(col).alias("_c")).where(F.col("_r").isNotNull() & F.col("_c").isNotNull())
    return _with_zero_cells(both.groupBy(*by, "_r", "_c").agg(F.count(F.lit(1)).alias("count")), by).withColumnsRenamed({"_r": row, "_c": col})


def _with_zero_cells(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Counts of level pairs ``_r``, ``_c``, with a zero for every pair that doesn't occur."""
    rows = counts.select(*by, "_r").distinct()
    cols = counts.select(*by, "_c").distinct()
    grid = rows.join(cols, list(by))
    return grid.join(counts, [*by, "_r", "_c"], "left").select(*by, "_r", "_c", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def chi_square_independence(df: DataFrame, by: Sequence[str] = BY, row: str = "major", col: str = "passed", alpha: float = ALPHA) -> DataFrame:
    """Chi-square test of independence; Yates correction when df = 1."""
    return independence_from_cells(contingency_table(df, by, row, col).withColumnsRenamed({row: "_r", col: "_c"}), by, alpha)


def independence_from_cells(cells: DataFrame, by: Sequence[str], alpha: float = ALPHA) -> DataFrame:
    """chi_square_independence() from the full table of counts of level pairs ``_r``, ``_c``."""
    rt = cells.groupBy(*by, "_r").agg(F.sum("count").alias("_rt"))
    ct = cells.groupBy(*by, "_c").agg(F.sum("count").alias("_ct"))
    tot = cells.groupBy(*by).agg(F.sum("count").alias("n"), F.count_distinct("_r").alias("rows"), F.count_distinct("_c").alias("cols"))
    full = cells.join(rt, [*by, "_r"]).join(ct, [*by, "_c"]).join(tot, list(by))
    e = F.col("_rt") * F.col("_ct") / F.col("n")
    dof = (F.col("rows") - 1) * (F.col("cols") - 1)
    diff = F.abs(F.col("count") - e)
    yates = F.when(dof == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    chi = full.groupBy(*by, "n", "rows", "cols").agg(F.sum((diff - yates) ** 2 / e).alias("_chi"))
    error = F.when((F.col("rows") < 2) | (F.col("cols") < 2), "too few levels")
    ok = error.isNull()
    out = chi.select(
        *by,
        "rows",
        "cols",
        "n",
        F.when(ok, F.col("_chi")).alias("statistic"),
        F.when(ok, ((F.col("rows") - 1) * (F.col("cols") - 1)).cast("double")).alias("df"),
        error.alias("error"),
    )
    out = out.withColumn("p_value", udfs.chi2_upper_p("statistic", "df"))
    return out.select(*by, "rows", "cols", "n", "statistic", "df", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


# ---------------------------------------------------------------- correlation


def pearson_test(df: DataFrame, by: Sequence[str] = BY, x: str = "pre_score", y: str = "post_score", alpha: float = ALPHA) -> DataFrame:
    pairs = df.select(*by, _present(x).alias("x"), _present(y).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    m = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("_sxy"), F.regr_sxx("y", "x").alias("_vx"), F.regr_syy("y", "x").alias("_vy")
    )
    return pearson_from(m, by, alpha)


def pearson_from(m: DataFrame, by: Sequence[str], alpha: float = ALPHA) -> DataFrame:
    """The correlation test from ``n`` complete pairs and their sums of squares and products ``_vx``, ``_vy``, ``_sxy``."""
    error = F.when(F.col("n") < 3, "n < 3").when((F.col("_vx") == 0) | (F.col("_vy") == 0), "zero variance")
    ok = error.isNull()
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sxy") / F.sqrt(F.col("_vx") * F.col("_vy"))))
    t = r * F.sqrt((F.col("n") - 2) / (1 - r * r))
    out = m.select(
        *by,
        "n",
        F.when(ok, r).alias("r"),
        F.when(ok & (F.abs(r) < 1), t).alias("statistic"),
        F.when(ok, (F.col("n") - 2).cast("double")).alias("df"),
        error.alias("error"),
    )
    p = F.when(F.abs("r") == 1, F.lit(0.0)).otherwise(udfs.t_two_sided_p("statistic", "df"))
    out = out.withColumn("p_value", F.when(F.col("r").isNotNull(), p))
    return out.select(*by, "n", "r", "statistic", "df", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


# ---------------------------------------------------------------- rank tests


def wilcoxon_signed_rank(
    df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, mu: float | None = None, alpha: float = ALPHA, exact_max: int = 50,
) -> DataFrame:
    """Signed-rank test of symmetry around the sample median (or around ``mu`` when given)."""
    keys = [*by, "column_name"]
    long = stack_measures(df, by, measures, drop_missing=False)
    counts = long.groupBy(*keys).agg(F.count("value").alias("n"))
    present = long.where(F.col("value").isNotNull())
    vc = value_counts(present, keys)
    if mu is None:
        centre = quantiles_from_ranked(cumulative_counts(vc, keys), keys, {"centre": 0.5}).drop("n")
    else:
        centre = counts.select(*keys, F.lit(float(mu)).alias("centre"))
    return signed_rank_from(vc, counts, centre, keys, alpha, exact_max)


def signed_rank_from(vc: DataFrame, counts: DataFrame, centre: DataFrame, keys: Sequence[str], alpha: float = ALPHA, exact_max: int = 50) -> DataFrame:
    """The signed-rank test from value counts, each group's ``n`` and its ``centre``."""
    keys = list(keys)
    d = vc.join(centre, keys).select(*keys, (F.col("value") - F.col("centre")).alias("d"), "cnt")
    nz = d.where(F.col("d") != 0)
    by_abs = nz.groupBy(*keys, F.abs("d").alias("value")).agg(F.sum(F.when(F.col("d") > 0, F.col("cnt")).otherwise(0)).alias("pos"), F.sum("cnt").alias("cnt"))
    ranked = cumulative_counts(by_abs, keys)
    mid = F.col("before") + (F.col("cnt") + 1) / 2.0
    sums = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos") * mid).alias("w_plus"),
        F.sum((F.col("cnt") - F.col("pos")) * mid).alias("w_minus"),
        F.sum(F.col("cnt").cast("double") ** 3 - F.col("cnt")).alias("ties"),
        F.max("cnt").alias("max_tie"),
        F.first("n").alias("nr"),
    )
    out = counts.join(sums, keys, "left").withColumn("nr", F.coalesce("nr", F.lit(0)))
    error = F.when(F.col("n") < 10, "n < 10").when(F.col("nr") == 0, "no non-zero differences")
    ok = error.isNull()
    nr = F.col("nr").cast("double")
    stat = F.least("w_plus", "w_minus")
    mean = nr * (nr + 1) / 4
    sd = F.sqrt((nr * (nr + 1) * (2 * nr + 1) - F.col("ties") / 2) / 24)
    exact = (F.col("nr") <= exact_max) & (F.col("max_tie") == 1) & (F.col("nr") == F.col("n"))
    out = out.select(*keys, "n", F.col("nr").cast("long").alias("n_nonzero"), F.when(ok, stat).alias("statistic"), exact.alias("_exact"), mean.alias("_mean"), sd.alias("_sd"), error.alias("error"))
    exact_rows = F.col("_exact") & F.col("statistic").isNotNull()
    p_normal = F.least(F.lit(1.0), 2 * udfs.normal_upper_p(F.when(~exact_rows, F.abs(F.col("statistic") - F.col("_mean")) / F.col("_sd"))))
    p_exact = udfs.wilcoxon_exact_p(F.when(exact_rows, F.col("n_nonzero").cast("double")), F.col("statistic"))
    out = out.withColumn("p_value", F.when(F.col("error").isNull(), F.when(F.col("_exact"), p_exact).otherwise(p_normal)))
    return out.select(*keys, "n", "n_nonzero", "statistic", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


def mann_whitney_u(
    df: DataFrame, by: Sequence[str] = BY, col1: str = "post_score", col2: str = "pre_score", alpha: float = ALPHA, exact_max: int = 8,
) -> DataFrame:
    """Mann-Whitney U of two columns as independent samples, mid-ranks over ties."""
    pooled = df.select(
        *by, F.explode(F.array(F.struct(F.lit(1).alias("s"), _present(col1).alias("value")), F.struct(F.lit(2).alias("s"), _present(col2).alias("value")))).alias("_p")
    ).select(*by, "_p.*")
    pooled = pooled.where(F.col("value").isNotNull())
    vc = pooled.groupBy(*by, "value").agg(F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("s") == 1).alias("c1"))
    return rank_sum_from(vc, df.select(*by).distinct(), by, alpha, exact_max)


def rank_sum_from(vc: DataFrame, segments: DataFrame, by: Sequence[str], alpha: float = ALPHA, exact_max: int = 8) -> DataFrame:
    """The rank-sum test from pooled value counts: ``cnt`` in both samples, ``c1`` of them in the first."""
    ranked = cumulative_counts(vc, by)
    mid = F.col("before") + (F.col("cnt") + 1) / 2.0
    sums = ranked.groupBy(*by).agg(
        F.sum(F.col("c1") * mid).alias("r1"),
        F.sum("c1").alias("n1"),
        F.sum(F.col("cnt") - F.col("c1")).alias("n2"),
        F.sum(F.col("cnt").cast("double") ** 3 - F.col("cnt")).alias("ties"),
        F.max("cnt").alias("max_tie"),
    )
    out = segments.join(sums, list(by), "left").fillna(0, subset=["n1", "n2"])
    error = F.when((F.col("n1") < 3) | (F.col("n2") < 3), "n < 3")
    ok = error.isNull()
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    sigma = F.sqrt(n1 * n2 / 12 * (big_n + 1 - F.col("ties") / (big_n * (big_n - 1))))
    out = out.select(*by, "n1", "n2", F.when(ok, u1).alias("statistic"), error.alias("error"), sigma.alias("_sigma"), ((F.least("n1", "n2") <= exact_max) & (F.col("max_tie") == 1)).alias("_exact"))
    u_max = F.greatest(F.col("statistic"), F.col("n1") * F.col("n2") - F.col("statistic"))
    z = (u_max - F.col("n1") * F.col("n2") / 2.0 - 0.5) / F.col("_sigma")
    exact_rows = F.col("_exact") & F.col("statistic").isNotNull()
    p_normal = F.least(F.lit(1.0), 2 * udfs.normal_upper_p(F.when(~exact_rows, z)))
    p_exact = udfs.mann_whitney_exact_p(F.when(exact_rows, F.col("n1").cast("double")), F.col("n2").cast("double"), F.col("statistic"))
    out = out.withColumn("p_value", F.when(F.col("error").isNull(), F.when(F.col("_exact"), p_exact).otherwise(p_normal)))
    return out.select(*by, F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"), "statistic", "p_value", (F.col("p_value") < alpha).alias("significant"), "error")


# ---------------------------------------------------------------- normality


def dagostino_from(m: DataFrame, keys: Sequence[str], alpha: float = ALPHA) -> DataFrame:
    """Omnibus K-squared test from per-group moments (n, variance, skewness, excess kurtosis)."""
    error = F.when(F.col("n") < 8, "n < 8").when((F.col("variance") == 0) | F.col("variance").isNull(), "zero variance")
    ok = error.isNull()
    res = m.select(*keys, "n", error.alias("error"), udfs.dagostino_pearson(F.when(ok, F.col("n").cast("double")), "skewness", "kurtosis").alias("_k"))
    return res.select(*keys, "n", F.col("_k.statistic").alias("statistic"), F.col("_k.p_value").alias("p_value"), (F.col("_k.p_value") >= alpha).alias("is_normal"), "error")


def dagostino_pearson(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA) -> DataFrame:
    """Omnibus K-squared test from sample skewness and kurtosis."""
    keys = [*by, "column_name"]
    m = numeric_moments(stack_measures(df, by, measures, drop_missing=False), keys)
    return dagostino_from(m, keys, alpha)


def shapiro_wilk(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA, max_n: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p for every segment and measure with 3..max_n values.

    Only groups proven to hold at most ``max_n`` values are gathered (a
    semi-join against the counts), so each task sorts a bounded sample.
    """
    keys = [*by, "column_name"]
    long = stack_measures(df, by, measures, drop_missing=False)
    counts = long.groupBy(*keys).agg(F.count("value").alias("n"))
    return shapiro_wilk_from(value_counts(long.where(F.col("value").isNotNull()), keys), counts, keys, alpha, max_n)


def shapiro_wilk_from(vc: DataFrame, counts: DataFrame, keys: Sequence[str], alpha: float = ALPHA, max_n: int = 5000) -> DataFrame:
    """shapiro_wilk() from value counts and each group's ``n``."""
    keys = list(keys)
    eligible = counts.where((F.col("n") >= 3) & (F.col("n") <= max_n)).select(*keys)
    repeats = F.array_sort(F.collect_list(F.struct("value", "cnt")))
    ordered = F.flatten(F.transform(repeats, lambda r: F.array_repeat(r["value"], r["cnt"].cast("int"))))
    values = vc.join(eligible, keys, "left_semi").groupBy(*keys).agg(ordered.alias("_x"))
    tested = values.select(*keys, udfs.shapiro_wilk("_x").alias("_w")).select(*keys, "_w.*").withColumn("error", F.when(F.col("statistic").isNull(), F.lit("zero variance")))
    out = counts.join(tested, keys, "left")
    error = F.when((F.col("n") < 3) | (F.col("n") > max_n), "n out of range").otherwise(F.col("error"))
    return out.select(*keys, "n", "statistic", "p_value", (F.col("p_value") >= alpha).alias("is_normal"), error.alias("error"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

CONTINGENCY_TABLE_SQL = """
WITH c AS (SELECT survey_id, major, passed, count(*) AS count FROM responses WHERE major IS NOT NULL AND passed IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT survey_id, major FROM c), k AS (SELECT DISTINCT survey_id, passed FROM c)
SELECT r.survey_id, r.major, k.passed, coalesce(c.count, 0) AS count
FROM r JOIN k USING (survey_id) LEFT JOIN c ON c.survey_id = r.survey_id AND c.major = r.major AND c.passed = k.passed
"""
