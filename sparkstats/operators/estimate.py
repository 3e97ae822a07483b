"""Point and interval estimates per segment and measure.

Sufficient statistics come from one native aggregation; the t, chi-square and
binomial quantiles are evaluated on the resulting aggregate rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.functions import udfs
from sparkstats.operators.long_format import stack_measures
from sparkstats.operators.profile import BY, numeric_moments
from sparkstats.operators.ranks import cumulative_counts, order_statistics, quantiles_from_ranked, value_counts
from sparkstats.sources.tables import MEASURES

ALPHA = 0.05


def _long_with_moments(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    keys = [*by, "column_name"]
    long_all = stack_measures(df, by, measures, drop_missing=False)
    return long_all, numeric_moments(long_all, keys)


def measure_quartiles(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Exact q1, median and q3 per segment and measure."""
    keys = [*by, "column_name"]
    present = stack_measures(df, by, measures)
    ranked = cumulative_counts(value_counts(present, keys), keys)
    return quantiles_from_ranked(ranked, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")


def point_estimates_from(moments: DataFrame, quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    ok = F.col("n") >= 2
    return moments.join(quartiles, list(keys), "left").select(
        *keys,
        "n",
        F.when(ok, F.col("mean")).alias("mean"),
        F.when(ok, F.col("median")).alias("median"),
        F.when(ok, F.col("variance")).alias("variance"),
        F.when(ok, F.col("std")).alias("std"),
        F.when(ok, F.col("std") / F.sqrt(F.col("n"))).alias("se"),
        F.when(ok, F.col("q3") - F.col("q1")).alias("iqr"),
        F.when(ok, F.col("max") - F.col("min")).alias("range"),
        F.when(ok, F.col("skewness")).alias("skewness"),
        F.when(ok, F.col("kurtosis")).alias("kurtosis_excess"),
        F.when(ok & (F.col("mean") != 0), F.col("std") * 100.0 / F.col("mean")).alias("cv_pct"),
        F.when(~ok, F.lit("n < 2")).alias("error"),
    )


def point_estimates(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES) -> DataFrame:
    keys = [*by, "column_name"]
    _, moments = _long_with_moments(df, by, measures)
    return point_estimates_from(moments, measure_quartiles(df, by, measures), keys)


def t_interval_from(m: DataFrame, keys: Sequence[str], alpha: float, widen: bool) -> DataFrame:
    """m ± t*·s/√n (or ·s·√(1 + 1/n) for one new observation) from per-group moments."""
    ok = F.col("n") >= 3
    tq = udfs.t_quantile(F.lit(1 - alpha / 2), F.when(ok, (F.col("n") - 1).cast("double")))
    if widen:
        half = F.col("_t") * F.col("std") * F.sqrt(1 + 1 / F.col("n"))
    else:
        half = F.col("_t") * F.col("std") / F.sqrt(F.col("n"))
    with_t = m.withColumn("_t", tq)
    return with_t.select(
        *keys,
        "n",
        F.when(ok, F.col("mean")).alias("mean"),
        F.when(ok, F.col("mean") - half).alias("lower"),
        F.when(ok, F.col("mean") + half).alias("upper"),
        F.when(~ok, F.lit("n < 3")).alias("error"),
    )


def mean_ci(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA) -> DataFrame:
    """Two-sided t interval for the mean: m ± t*·s/√n."""
    _, m = _long_with_moments(df, by, measures)
    return t_interval_from(m, [*by, "column_name"], alpha, widen=False)


def prediction_interval(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA) -> DataFrame:
    """t interval for one new observation: m ± t*·s·√(1 + 1/n)."""
    _, m = _long_with_moments(df, by, measures)
    return t_interval_from(m, [*by, "column_name"], alpha, widen=True)


def variance_ci_from(m: DataFrame, keys: Sequence[str], alpha: float) -> DataFrame:
    ok = F.col("n") >= 3
    dof = (F.col("n") - 1).cast("double")
    with_q = m.withColumn("_hi", udfs.chi2_quantile(F.lit(1 - alpha / 2), F.when(ok, dof))).withColumn(
        "_lo", udfs.chi2_quantile(F.lit(alpha / 2), F.when(ok, dof))
    )
    var_lower = dof * F.col("variance") / F.col("_hi")
    var_upper = dof * F.col("variance") / F.col("_lo")
    return with_q.select(
        *keys,
        "n",
        F.when(ok, F.col("variance")).alias("variance"),
        F.when(ok, var_lower).alias("var_lower"),
        F.when(ok, var_upper).alias("var_upper"),
        F.when(ok, F.sqrt(var_lower)).alias("std_lower"),
        F.when(ok, F.sqrt(var_upper)).alias("std_upper"),
        F.when(~ok, F.lit("n < 3")).alias("error"),
    )


def variance_std_ci(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA) -> DataFrame:
    _, m = _long_with_moments(df, by, measures)
    return variance_ci_from(m, [*by, "column_name"], alpha)


def with_interval_rank(groups: DataFrame, alpha: float) -> DataFrame:
    """Add k: the median's interval runs from the k-th to the (n - k + 1)-th value."""
    return groups.withColumn("k", F.when(F.col("n") >= 3, udfs.median_ci_rank(F.col("n").cast("double"), F.lit(alpha))).cast("long"))


def median_ci(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA) -> DataFrame:
    """Distribution-free median interval from the k-th and (n-k+1)-th order statistics."""
    keys = [*by, "column_name"]
    long_all = stack_measures(df, by, measures, drop_missing=False)
    groups = with_interval_rank(long_all.groupBy(*keys).agg(F.count("value").alias("n")), alpha)
    present = long_all.where(F.col("value").isNotNull())
    return median_ci_from(groups, cumulative_counts(value_counts(present, keys), keys), keys)


def median_ci_from(groups: DataFrame, ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The median and its interval from ranked value counts; ``groups`` has n and the rank k of every group."""
    med = quantiles_from_ranked(ranked, keys, {"median": 0.5}).drop("n")
    with_k = ranked.join(groups.where(F.col("k").isNotNull()).select(*keys, "k"), keys)
    targets = F.array(
        F.struct(F.lit(0).alias("tid"), (F.col("k") - 1).alias("idx")),
        F.struct(F.lit(1).alias("tid"), (F.col("n") - F.col("k")).alias("idx")),
    )
    bounds = (
        order_statistics(with_k, keys, targets)
        .groupBy(*keys)
        .agg(F.max(F.when(F.col("tid") == 0, F.col("value"))).alias("lower"), F.max(F.when(F.col("tid") == 1, F.col("value"))).alias("upper"))
    )
    ok = F.col("n") >= 3
    return (
        groups.join(med, keys, "left")
        .join(bounds, keys, "left")
        .select(
            *keys,
            "n",
            F.when(ok, F.col("k")).alias("k"),
            F.when(ok, F.col("median")).alias("median"),
            F.when(ok, F.col("lower")).alias("lower"),
            F.when(ok, F.col("upper")).alias("upper"),
            F.when(~ok, F.lit("n < 3")).alias("error"),
        )
    )


def proportion_ci(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA) -> DataFrame:
    """Wald interval for the share of ones in 0/1 measures, clipped to [0, 1]."""
    keys = [*by, "column_name"]
    return proportion_ci_from(value_counts(stack_measures(df, by, measures), keys), keys, alpha)


def proportion_ci_from(counts: DataFrame, keys: Sequence[str], alpha: float) -> DataFrame:
    v, cnt = F.col("value"), F.col("cnt")
    agg = counts.groupBy(*keys).agg(
        F.sum(cnt).alias("n"),
        F.sum(F.when(v == 0, cnt).otherwise(0)).alias("_zeros"),
        F.sum(F.when(v == 1, cnt).otherwise(0)).alias("_ones"),
    )
    z = udfs.normal_quantile(1 - alpha / 2)
    eligible = agg.where((F.col("_zeros") > 0) & (F.col("_ones") > 0) & (F.col("_zeros") + F.col("_ones") == F.col("n")) & (F.col("n") >= 3))
    p = F.col("_ones") / F.col("n")
    half = F.lit(z) * F.sqrt(p * (1 - p) / F.col("n"))
    return eligible.select(*keys, "n", p.alias("p"), F.greatest(F.lit(0.0), p - half).alias("lower"), F.least(F.lit(1.0), p + half).alias("upper"))


def two_sample_moments(df: DataFrame, by: Sequence[str], col1: str, col2: str) -> DataFrame:
    """Per segment: n, mean and sample variance of two columns, each with its own missing values dropped."""

    def present(c):
        return F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))

    return df.groupBy(*by).agg(
        F.count(present(col1)).alias("n1"),
        F.avg(present(col1)).alias("mean1"),
        F.var_samp(present(col1)).alias("var1"),
        F.count(present(col2)).alias("n2"),
        F.avg(present(col2)).alias("mean2"),
        F.var_samp(present(col2)).alias("var2"),
    )


def welch_parts():
    """Columns a, b, se and Satterthwaite df over the n1/var1/n2/var2 columns."""
    a = F.col("var1") / F.col("n1")
    b = F.col("var2") / F.col("n2")
    se = F.sqrt(a + b)
    denom = a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1)
    dof = F.when(denom != 0, (a + b) * (a + b) / denom).otherwise((F.col("n1") + F.col("n2") - 2).cast("double"))
    return se, dof


def mean_diff_ci(
    df: DataFrame, by: Sequence[str] = BY, col1: str = "post_score", col2: str = "pre_score", alpha: float = ALPHA
) -> DataFrame:
    """Welch interval for mean(col1) - mean(col2), missing values dropped per column."""
    return mean_diff_from(two_sample_moments(df, by, col1, col2), by, alpha)


def mean_diff_from(m: DataFrame, by: Sequence[str], alpha: float) -> DataFrame:
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    se, dof = welch_parts()
    m = m.withColumn("_se", F.when(ok, se)).withColumn("_df", F.when(ok, dof))
    m = m.withColumn("_t", F.when(ok, udfs.t_quantile(F.lit(1 - alpha / 2), F.col("_df"))))
    diff = F.col("mean1") - F.col("mean2")
    lower = diff - F.col("_t") * F.col("_se")
    upper = diff + F.col("_t") * F.col("_se")
    return m.select(
        *by,
        "n1",
        "n2",
        F.when(ok, diff).alias("diff"),
        F.col("_se").alias("se"),
        F.col("_df").alias("df"),
        F.when(ok, lower).alias("lower"),
        F.when(ok, upper).alias("upper"),
        F.when(ok, lower * upper > 0).alias("excludes_zero"),
        F.when(~ok, F.lit("n < 2")).alias("error"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

PROPORTION_CI_SQL = """
WITH l AS (UNPIVOT (SELECT survey_id, attended::DOUBLE AS attended, overall_satisfaction::DOUBLE AS overall_satisfaction,
                  teaching_quality::DOUBLE AS teaching_quality, materials_quality::DOUBLE AS materials_quality, workload::DOUBLE AS workload,
                  module2_difficulty::DOUBLE AS module2_difficulty, module3_difficulty::DOUBLE AS module3_difficulty,
                  pre_score, post_score, study_hours FROM responses)
  ON COLUMNS(* EXCLUDE survey_id) INTO NAME column_name VALUE value),
g AS (SELECT survey_id, column_name, count(*) AS n, avg(value) AS p FROM l WHERE NOT isnan(value) GROUP BY ALL
      HAVING count(*) FILTER (WHERE value = 0) > 0 AND count(*) FILTER (WHERE value = 1) > 0
         AND count(*) FILTER (WHERE value NOT IN (0, 1)) = 0 AND count(*) >= 3)
SELECT survey_id, column_name, n, p, greatest(0, p - 1.959963984540054 * sqrt(p * (1 - p) / n)) AS lower,
       least(1, p + 1.959963984540054 * sqrt(p * (1 - p) / n)) AS upper FROM g
"""
