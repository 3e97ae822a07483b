"""The tables behind the charts: bars, boxes, scatter points, lines and heat maps.

Nothing is drawn; each operator returns the exact data a chart would show,
per segment. Top-k selections use ``row_number() <= k``, which Spark plans as a
partial per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.operators.estimate import ALPHA, welch_parts
from sparkstats.operators.long_format import measure_order, stack_measures
from sparkstats.operators.profile import BY, numeric_moments
from sparkstats.operators.ranks import cumulative_counts, quantiles_from_ranked, value_counts
from sparkstats.functions import udfs
from sparkstats.sources.tables import MEASURES, RATING_MEASURES

TOP_K = 20
SCATTER_SAMPLE = 2000
SCATTER_PARTS = 64


def _present(c: str):
    col = F.col(c).cast("double")
    return F.when(F.col(c).isNotNull() & ~F.isnan(col), col)


def category_counts(df: DataFrame, by: Sequence[str] = BY, column: str = "major", k: int = TOP_K) -> DataFrame:
    """The k most frequent values of a column per segment (ties by value, code-point order)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*by).orderBy(F.desc("count"), F.asc(column))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*by, F.col("rank").cast("int").alias("rank"), column, "count")


def group_means_topk(df: DataFrame, by: Sequence[str] = BY, factor: str = "major", measure: str = "overall_satisfaction", k: int = TOP_K) -> DataFrame:
    """Mean of a measure per factor level, the k highest per segment."""
    rows = df.select(*by, factor, _present(measure).alias("y")).where(F.col(factor).isNotNull() & F.col("y").isNotNull())
    means = rows.groupBy(*by, factor).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"))
    w = Window.partitionBy(*by).orderBy(F.desc("mean"), F.asc(factor))
    return means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*by, F.col("rank").cast("int").alias("rank"), factor, "n", "mean")


def _box_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranked = cumulative_counts(value_counts(long, keys), keys)
    q = quantiles_from_ranked(ranked, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    spread = F.col("q3") - F.col("q1")
    fences = q.select(*keys, (F.col("q1") - 1.5 * spread).alias("_lo"), (F.col("q3") + 1.5 * spread).alias("_hi"))
    v = F.col("value")
    whiskers = (
        ranked.select(*keys, "value", "cnt")
        .join(fences, list(keys))
        .groupBy(*keys)
        .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"), F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
             F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("cnt")).otherwise(0)).alias("n_outliers"))
    )
    return q.join(whiskers, list(keys)).withColumn("n_outliers", F.col("n_outliers").cast("long"))


def box_stats_grouped(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = RATING_MEASURES, factor: str = "campus") -> DataFrame:
    """Quartiles, whiskers and outlier counts per measure and factor level; levels ordered by median."""
    long = stack_measures(df.where(F.col(factor).isNotNull()), [*by, factor], measures, name_col="measure")
    keys = [*by, "measure", factor]
    stats = _box_stats(long, keys)
    w = Window.partitionBy(*by, "measure").orderBy("median", factor)
    return stats.select(
        *by, "measure", factor, F.row_number().over(w).cast("int").alias("position"), "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def box_stats_melted(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = RATING_MEASURES) -> DataFrame:
    """Box-plot statistics of several measures side by side, without a factor."""
    long = stack_measures(df, by, measures, name_col="measure")
    keys = [*by, "measure"]
    return _box_stats(long, keys).select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def _pair_r(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    both = df.select(*by, _present(x).alias("_x"), _present(y).alias("_y")).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    agg = both.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.regr_sxx("_y", "_x").alias("_sxx"), F.regr_syy("_y", "_x").alias("_syy"), F.regr_sxy("_y", "_x").alias("_sxy"))
    ok = (F.col("_n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))))
    return agg.select(*by, F.when(ok, r).alias("r"))


def scatter_points(df: DataFrame, by: Sequence[str] = BY, x: str = "pre_score", y: str = "post_score", hue: str = "passed", id_col: str = "response_id") -> DataFrame:
    """Every complete (x, y, hue) row, with r over all rows where both scores are present."""
    complete = df.where(_present(x).isNotNull() & _present(y).isNotNull() & F.col(hue).isNotNull())
    return complete.select(id_col, *by, x, y, hue).join(_pair_r(df, by, x, y), list(by), "left").select(id_col, *by, x, y, hue, "r")


def scatter_points_sample(
    df: DataFrame, by: Sequence[str] = BY, x: str = "pre_score", y: str = "post_score", hue: str = "passed", id_col: str = "response_id", cap: int = SCATTER_SAMPLE, seed: int | None = None
) -> DataFrame:
    """A uniform sample without replacement of min(c, cap) complete rows per segment.

    Each row draws a random key; the cap smallest keys per segment are kept.
    They are among the cap smallest of each of SCATTER_PARTS parts of the
    segment, so no task sorts a whole large segment. r still comes from all rows.
    """
    complete = df.where(_present(x).isNotNull() & _present(y).isNotNull() & F.col(hue).isNotNull()).select(id_col, *by, x, y, hue)
    keyed = complete.withColumn("_key", F.rand(seed) if seed is not None else F.rand())
    sample = keyed.withColumn("_part", F.pmod(F.hash("_key"), F.lit(SCATTER_PARTS)))
    for keys in ([*by, "_part"], by):
        sample = sample.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy("_key"))).where(F.col("_rn") <= cap).drop("_rn")
    sample = sample.drop("_part", "_key")
    return sample.join(_pair_r(df, by, x, y), list(by), "left").select(id_col, *by, x, y, hue, "r")


def regression_line(df: DataFrame, by: Sequence[str] = BY, x: str = "pre_score", y: str = "post_score") -> DataFrame:
    """Least-squares line of y on x over complete pairs."""
    both = df.select(*by, _present(x).alias("_x"), _present(y).alias("_y")).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    agg = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("_y", "_x").alias("_sxx"),
        F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_sxy("_y", "_x").alias("_sxy"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
    )
    fit = (F.col("n") >= 2) & (F.col("_sxx") != 0)
    slope = F.col("_sxy") / F.col("_sxx")
    return agg.select(
        *by,
        "n",
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fit & (F.col("_syy") != 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


def regression_band(df: DataFrame, by: Sequence[str] = BY, x: str = "pre_score", y: str = "post_score", points: int = 100, alpha: float = 0.05) -> DataFrame:
    """The least-squares line of y on x with the confidence band of its mean response, at evenly spaced x values.

    Segments with fewer than three complete pairs or a constant x have no band.
    """
    both = df.select(*by, _present(x).alias("_x"), _present(y).alias("_y")).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    fit = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"), F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"),
        F.regr_sxx("_y", "_x").alias("_sxx"), F.regr_syy("_y", "_x").alias("_syy"), F.regr_sxy("_y", "_x").alias("_sxy"),
    ).where((F.col("_n") >= 3) & (F.col("_low") < F.col("_high")))
    rest = F.greatest(F.lit(0.0), F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"))
    fit = fit.withColumns({"_slope": F.col("_sxy") / F.col("_sxx"), "_s": F.sqrt(rest / (F.col("_n") - 2)), "_t": udfs.t_quantile(F.lit(1 - alpha / 2), (F.col("_n") - 2).cast("double"))})
    grid = fit.withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    grid = grid.withColumn("x", F.col("_low") + F.col("point_no") * (F.col("_high") - F.col("_low")) / (points - 1))
    off = F.col("x") - F.col("_mx")
    grid = grid.withColumns({"fit": F.col("_my") + F.col("_slope") * off, "_half": F.col("_t") * F.col("_s") * F.sqrt(1 / F.col("_n") + off * off / F.col("_sxx"))})
    return grid.select(*by, "point_no", "x", "fit", (F.col("fit") - F.col("_half")).alias("lower"), (F.col("fit") + F.col("_half")).alias("upper"))


def correlation_matrix(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pairwise-complete Pearson r for the lower triangle with diagonal.

    Each row is exploded into its measure pairs, and one grouped aggregation
    of centred co-moments covers every pair and segment.
    """
    pairs = []
    for i, c1 in enumerate(measures):
        for c2 in measures[: i + 1]:
            pairs.append(F.struct(F.lit(c1).alias("column1"), F.lit(c2).alias("column2"), _present(c1).alias("x"), _present(c2).alias("y")))
    rows = df.select(*by, F.inline(F.array(*pairs))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = rows.groupBy(*by, "column1", "column2").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("_sxx"), F.regr_syy("y", "x").alias("_syy"), F.regr_sxy("y", "x").alias("_sxy")
    )
    # every pair appears for every segment, with n = 0 where no row has both
    grid = df.select(*by).distinct().select(
        *by, F.inline(F.array(*[F.struct(F.lit(c1).alias("column1"), F.lit(c2).alias("column2")) for i, c1 in enumerate(measures) for c2 in measures[: i + 1]]))
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.when(F.col("column1") == F.col("column2"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))))
    )
    return grid.join(agg, [*by, "column1", "column2"], "left").select(*by, "column1", "column2", F.coalesce("n", F.lit(0)).alias("n"), F.when(ok, r).alias("r"))


def notable_pairs(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, alpha: float = ALPHA, r_threshold: float = 0.5) -> DataFrame:
    """Measure pairs whose Welch interval excludes zero, or whose |r| exceeds the threshold."""
    keys = [*by, "column_name"]
    m = numeric_moments(stack_measures(df, by, measures, drop_missing=False), keys).withColumn("_pos", measure_order(measures))
    a = m.select(*by, F.col("column_name").alias("column1"), F.col("_pos").alias("_p1"), F.col("n").alias("n1"), F.col("mean").alias("mean1"), F.col("variance").alias("var1"))
    b = m.select(*by, F.col("column_name").alias("column2"), F.col("_pos").alias("_p2"), F.col("n").alias("n2"), F.col("mean").alias("mean2"), F.col("variance").alias("var2"))
    pairs = a.join(b, list(by)).where((F.col("_p1") < F.col("_p2")) & (F.col("n1") >= 2) & (F.col("n2") >= 2))
    se, dof = welch_parts()
    pairs = pairs.withColumn("_se", se).withColumn("_t", udfs.t_quantile(F.lit(1 - alpha / 2), dof))
    diff = F.col("mean1") - F.col("mean2")
    lower = diff - F.col("_t") * F.col("_se")
    upper = diff + F.col("_t") * F.col("_se")
    mean_rule = pairs.select(*by, "column1", "column2", F.lit("mean_difference").alias("rule"), diff.alias("value"), lower.alias("lower"), upper.alias("upper")).where(
        F.col("lower") * F.col("upper") > 0
    )
    corr = correlation_matrix(df, by, measures).where(F.col("column1") != F.col("column2"))
    # the matrix stores (later, earlier); report (earlier, later)
    corr_rule = corr.where(F.abs("r") > r_threshold).select(
        *by,
        F.col("column2").alias("column1"),
        F.col("column1").alias("column2"),
        F.lit("correlation").alias("rule"),
        F.col("r").alias("value"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    return mean_rule.unionByName(corr_rule)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

CATEGORY_COUNTS_SQL = """
SELECT survey_id, rank, major, count FROM (
  SELECT survey_id, major, count, CAST(row_number() OVER (PARTITION BY survey_id ORDER BY count DESC, major ASC) AS INT) AS rank
  FROM (SELECT survey_id, major, count(*) AS count FROM responses WHERE major IS NOT NULL GROUP BY survey_id, major))
WHERE rank <= 20
"""

GROUP_MEANS_TOPK_SQL = """
SELECT survey_id, rank, major, n, mean FROM (
  SELECT survey_id, major, n, mean, CAST(row_number() OVER (PARTITION BY survey_id ORDER BY mean DESC, major ASC) AS INT) AS rank
  FROM (SELECT survey_id, major, count(*) AS n, avg(overall_satisfaction) AS mean FROM responses
        WHERE major IS NOT NULL AND overall_satisfaction IS NOT NULL GROUP BY survey_id, major))
WHERE rank <= 20
"""

REGRESSION_LINE_SQL = """
SELECT survey_id, count(*) AS n,
  CASE WHEN count(*) >= 2 AND regr_sxx(post_score, pre_score) <> 0 THEN regr_sxy(post_score, pre_score) / regr_sxx(post_score, pre_score) END AS slope,
  CASE WHEN count(*) >= 2 AND regr_sxx(post_score, pre_score) <> 0
       THEN avg(post_score) - regr_sxy(post_score, pre_score) / regr_sxx(post_score, pre_score) * avg(pre_score) END AS intercept,
  CASE WHEN count(*) >= 2 AND regr_sxx(post_score, pre_score) <> 0 AND regr_syy(post_score, pre_score) <> 0
       THEN power(regr_sxy(post_score, pre_score), 2) / (regr_sxx(post_score, pre_score) * regr_syy(post_score, pre_score)) END AS r2
FROM responses WHERE pre_score IS NOT NULL AND NOT isnan(pre_score) AND post_score IS NOT NULL AND NOT isnan(post_score)
GROUP BY survey_id
"""
