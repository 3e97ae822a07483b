"""Profiling: null normalisation, table and column summaries, semantic types, frequencies.

All operators take the raw responses DataFrame and a tuple of segment keys
(``by``), and compute every column and every segment in one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.functions.missing import nan_to_null, null_tokens, token_to_null
from sparkstats.operators.long_format import stack_measures
from sparkstats.operators.ranks import cumulative_counts, quantiles_from_ranked, value_counts
from sparkstats.sources.tables import ANSWER_COLUMNS, MEASURES

BY = ("survey_id",)
PERCENTILE_LEVELS = (0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100)
TOP_K = 20
CATEGORICAL_CARDINALITY = 50
TEXT_MIN_LENGTH = 50
BATTERY_MAX_LEVELS = 15


def _dtype_of(df: DataFrame, col: str) -> str:
    """The column's type name; zone-less and zoned timestamps both read as 'timestamp'."""
    name = df.schema[col].dataType.simpleString()
    return "timestamp" if name.startswith("timestamp") else name


def normalize_nulls(
    df: DataFrame,
    text_columns: Sequence[str] = ("major", "cohort_year", "campus", "passed", "comment"),
    float_columns: Sequence[str] = ("pre_score", "post_score", "study_hours"),
    tokens: Iterable[str] | None = None,
) -> DataFrame:
    """Whole-cell null tokens in text columns and NaN in float columns become null.

    ``tokens`` replaces the project's sixteen tokens; the fixed defaults always
    apply. Idempotent.
    """
    all_tokens = null_tokens(tokens)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in text_columns:
            out.append(token_to_null(c, all_tokens).alias(f.name))
        elif f.name in float_columns:
            out.append(nan_to_null(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def _cells(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Answer cells in long form: keys, column_name, data_type, text value, numeric sort key, present flag.

    A cell is missing when null, or NaN in a floating column. The text value is
    exact (no trimming); numbers keep a numeric key for ordering.
    """
    parts = []
    for c in columns:
        dtype = _dtype_of(df, c)
        col = F.col(c)
        present = col.isNotNull() & (~F.isnan(col) if dtype in ("double", "float") else F.lit(True))
        numeric = dtype in ("int", "bigint", "double", "float", "smallint", "tinyint") or dtype.startswith("decimal")
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.when(present, col.cast("string")).alias("value"),
                (F.when(present, col.cast("double")) if numeric else F.lit(None).cast("double")).alias("num"),
                present.alias("present"),
            )
        )
    return df.select(*by, F.explode(F.array(*parts)).alias("_c")).select(*by, "_c.*")


def cell_statistics(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """Per segment and column: type, rows, missing, exact distinct values and mean text length."""
    cells = _cells(df, by, columns)
    return cells.groupBy(*by, "column_name", "data_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("present")).alias("missing"),
        F.count_distinct("value").alias("distinct"),
        F.avg(F.when(F.col("data_type") == "string", F.length("value"))).alias("mean_length"),
    )


def column_profile(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    stats = cell_statistics(df, by, columns)
    return stats.select(
        *by,
        "column_name",
        "data_type",
        "n_rows",
        "missing",
        (F.col("missing") * 100.0 / F.col("n_rows")).alias("missing_pct"),
        "distinct",
    )


def semantic_type(dtype: Column, distinct: Column, mean_length: Column, cardinality: int = CATEGORICAL_CARDINALITY) -> Column:
    numeric = dtype.isin("int", "bigint", "double", "float", "smallint", "tinyint") | dtype.startswith("decimal")
    return (
        F.when(distinct == 0, "unknown")
        .when(dtype.startswith("timestamp") | (dtype == "date"), "datetime")
        .when(numeric & (distinct <= 2), "categorical")
        .when(numeric & (distinct <= cardinality), "numeric_discrete")
        .when(numeric, "numeric_continuous")
        .when((dtype == "string") & (distinct > cardinality) & (mean_length > TEXT_MIN_LENGTH), "text")
        .when(dtype == "string", "categorical")
        .otherwise("unknown")
    )


def classify_columns(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """Semantic type and the battery's numeric / categorical / binary role flags."""
    return classify_statistics(cell_statistics(df, by, columns), by)


def classify_statistics(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """classify_columns() from each column's type, distinct values and mean text length."""
    dtype, u = F.col("data_type"), F.col("distinct")
    numeric = dtype.isin("int", "bigint", "double", "float", "smallint", "tinyint") | dtype.startswith("decimal")
    return stats.select(
        *by,
        "column_name",
        "distinct",
        "mean_length",
        semantic_type(dtype, u, F.col("mean_length")).alias("semantic_type"),
        (numeric & (u >= 2)).alias("battery_numeric"),
        (~numeric & (u >= 2) & (u <= BATTERY_MAX_LEVELS)).alias("battery_categorical"),
        (~numeric & (u == 2)).alias("battery_binary"),
    )


def table_summary(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    missing = []
    for c in columns:
        dtype = _dtype_of(df, c)
        m = F.col(c).isNull() | (F.isnan(c) if dtype in ("double", "float") else F.lit(False))
        missing.append(m.cast("long"))
    cells = sum(missing[1:], missing[0])
    width = len(columns)
    return (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(cells).alias("missing_cells"))
        .select(
            *by,
            "n_rows",
            F.lit(width).alias("n_columns"),
            "missing_cells",
            (F.col("missing_cells") * 100.0 / (F.col("n_rows") * width)).alias("missing_pct"),
        )
    )


def duplicate_rows(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows beyond the first copy; grouping compares nulls and NaN as equal."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*by)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("duplicate_rows", F.col("n_rows") - F.col("distinct_rows"))
    )


def numeric_moments(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, mean, sample variance and std, extremes and population shape per group."""
    v = F.col("value")
    return long.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.var_samp(v).alias("variance"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("skewness"),
        F.kurtosis(v).alias("kurtosis"),
    )


def _measure_summary(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    keys = [*by, "column_name"]
    long_all = stack_measures(df, by, measures, drop_missing=False)
    moments = numeric_moments(long_all, keys)
    present = long_all.where(F.col("value").isNotNull())
    ranked = cumulative_counts(value_counts(present, keys), keys)
    q = quantiles_from_ranked(ranked, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    ok = F.col("n") >= 2
    return moments.join(q, keys, "left").select(
        *keys,
        "n",
        *[F.when(ok, F.col(c)).alias(c) for c in ("mean", "median", "std", "variance", "min", "max")],
        F.when(ok, F.col("max") - F.col("min")).alias("range"),
        F.when(ok, F.col("q3") - F.col("q1")).alias("iqr"),
        F.when(ok, F.col("skewness")).alias("skewness"),
        F.when(ok, F.col("kurtosis")).alias("kurtosis"),
        F.when(ok & (F.col("mean") != 0), F.col("std") * 100.0 / F.col("mean")).alias("cv_pct"),
        F.when(~ok, F.lit("n < 2")).alias("error"),
    )


def numeric_summary(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES) -> DataFrame:
    s = _measure_summary(df, by, measures)
    return s.select(
        *by, "column_name", "n", "mean", "median", "std", "variance", "min", "max", "range", "iqr", "skewness", "kurtosis", "cv_pct", "error"
    )


def segment_profile(df: DataFrame, segment: str = "campus") -> DataFrame:
    """numeric_summary() per survey and a text column; rows without a value in it are a segment of their own."""
    keyed = df.withColumn(segment, F.coalesce(F.concat(F.lit("="), segment), F.lit("")))  # null keys would not join
    return numeric_summary(keyed, (*BY, segment)).withColumn(segment, F.when(F.col(segment) != "", F.substring(segment, 2, 1 << 30)))


def percentiles(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, levels=PERCENTILE_LEVELS) -> DataFrame:
    keys = [*by, "column_name"]
    long = stack_measures(df, by, measures)
    ranked = cumulative_counts(value_counts(long, keys), keys)
    q = quantiles_from_ranked(ranked, keys, {f"p{p}": p / 100.0 for p in levels})
    q = q.where(F.col("n") >= 2)
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("pct"), F.col(f"p{p}").alias("value")) for p in levels]))
    return q.select(*keys, rows.alias("_r")).select(*keys, "_r.pct", "_r.value")


def iqr_outliers(df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES) -> DataFrame:
    keys = [*by, "column_name"]
    long = stack_measures(df, by, measures)
    ranked = cumulative_counts(value_counts(long, keys), keys)
    q = quantiles_from_ranked(ranked, keys, {"q1": 0.25, "q3": 0.75}).where(F.col("n") >= 2)
    spread = F.col("q3") - F.col("q1")
    fences = q.select(*keys, "n", "q1", "q3", (F.col("q1") - 1.5 * spread).alias("lower_fence"), (F.col("q3") + 1.5 * spread).alias("upper_fence"))
    outside = (
        ranked.select(*keys, "value", "cnt")
        .join(fences.select(*keys, "lower_fence", "upper_fence"), keys)
        .groupBy(*keys)
        .agg(F.sum(F.when((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")), F.col("cnt")).otherwise(0)).alias("_out"))
    )
    return fences.join(outside, keys, "left").select(
        *keys, "n", "q1", "q3", "lower_fence", "upper_fence", F.when(F.col("q3") == F.col("q1"), 0).otherwise(F.coalesce("_out", F.lit(0))).cast("long").alias("outliers")
    )


def datetime_summary(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ("submitted_at", "ingested_at")) -> DataFrame:
    long = df.select(*by, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("timestamp").alias("ts")) for c in columns])).alias("_c")).select(*by, "_c.*")
    agg = long.groupBy(*by, "column_name").agg(F.count("ts").alias("n"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    micros = F.unix_micros("max_ts") - F.unix_micros("min_ts")
    return agg.select(*by, "column_name", "n", "min_ts", "max_ts", F.floor(micros / F.lit(86_400_000_000)).cast("long").alias("range_days"))


def _non_continuous_values(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Value counts of the categorical, discrete and text columns per segment, and per-column totals.

    One pass over the exploded cells gives the value counts; the semantic type
    of each column comes from those counts (distinct values are their rows,
    the mean text length is count-weighted), so no separate profiling pass runs.
    """
    keys = [*by, "column_name"]
    cells = _cells(df, by, columns)
    totals = cells.groupBy(*keys, "data_type").agg(F.count(F.lit(1)).alias("n_total"), F.count_if(~F.col("present")).alias("n_missing"))
    vc_all = cells.where("present").groupBy(*keys, "data_type", "value", "num").agg(F.count(F.lit(1)).alias("count"))
    stats = vc_all.groupBy(*keys, "data_type").agg(
        F.count(F.lit(1)).alias("_distinct"),
        (F.sum(F.when(F.col("data_type") == "string", F.length("value") * F.col("count"))) / F.sum("count")).alias("_mean_length"),
    )
    types = stats.where(semantic_type(F.col("data_type"), F.col("_distinct"), F.col("_mean_length")).isin("categorical", "numeric_discrete", "text")).select(*keys)
    vc = vc_all.join(types, keys, "left_semi").drop("data_type")
    return vc, totals.join(types, keys, "left_semi").drop("data_type")


def top_frequencies(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS, k: int = TOP_K) -> DataFrame:
    """Top-k values per segment and column; a partial top-k runs before the shuffle."""
    keys = [*by, "column_name"]
    vc, totals = _non_continuous_values(df, by, columns)
    w = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc("num"), F.asc("value"))
    top = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    sizes = vc.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct"), F.sum("count").alias("_present"))
    top_sum = top.groupBy(*keys).agg(F.sum("count").alias("_top"), F.count(F.lit(1)).alias("_ntop"))
    meta = sizes.join(top_sum, keys).join(totals, keys)
    return top.join(meta, keys).select(
        *keys,
        F.col("rank").cast("int").alias("rank"),
        "value",
        "count",
        (F.col("count") * 100.0 / F.col("n_total")).alias("pct"),
        (F.col("_distinct") - F.col("_ntop")).alias("others_categories"),
        (F.col("_present") - F.col("_top")).alias("others_rows"),
    )


def mode_summary(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    keys = [*by, "column_name"]
    vc, totals = _non_continuous_values(df, by, columns)
    modes = vc.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct("value", "count"), F.struct(-F.col("count"), F.col("num"), F.col("value"))).alias("_m"),
    )
    out = totals.join(modes, keys, "left")
    return out.select(
        *keys,
        "n_total",
        "n_missing",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.col("_m.value").alias("mode"),
        F.coalesce(F.col("_m.count"), F.lit(0)).alias("mode_count"),
        (F.coalesce(F.col("_m.count"), F.lit(0)) * 100.0 / F.col("n_total")).alias("mode_pct"),
    )


def approx_percentiles(
    df: DataFrame, by: Sequence[str] = BY, measures: Sequence[str] = MEASURES, levels=(25, 50, 75, 90), accuracy: int = 10000
) -> DataFrame:
    """Sketch-based percentiles (rank error about n/accuracy), cheap for very large segments."""
    keys = [*by, "column_name"]
    long = stack_measures(df, by, measures)
    agg = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [p / 100.0 for p in levels], accuracy).alias("_q"))
    rows = F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in levels]).alias("pct"), F.col("_q").alias("value")))
    return agg.select(*keys, "n", rows.alias("_r")).select(*keys, F.col("_r.pct").alias("pct"), "n", F.col("_r.value").alias("value"))


def approx_distinct_counts(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per segment and column (relative error about rsd)."""
    cells = _cells(df, by, columns)
    return cells.groupBy(*by, "column_name").agg(
        F.count("value").alias("n"), F.approx_count_distinct("value", rsd).alias("est_distinct")
    )


# Valid ranges of the measures: Likert ratings 1..5, attendance 0/1, scores 0..100, hours in a week 0..168.
VALID_RANGES = {
    "attended": (0.0, 1.0),
    "overall_satisfaction": (1.0, 5.0),
    "teaching_quality": (1.0, 5.0),
    "materials_quality": (1.0, 5.0),
    "workload": (1.0, 5.0),
    "module2_difficulty": (1.0, 5.0),
    "module3_difficulty": (1.0, 5.0),
    "pre_score": (0.0, 100.0),
    "post_score": (0.0, 100.0),
    "study_hours": (0.0, 168.0),
}


def out_of_scale_codes(df: DataFrame, by: Sequence[str] = BY, ranges: dict[str, tuple[float, float]] = VALID_RANGES) -> DataFrame:
    """Per segment and measure: present values outside the measure's valid range (codes such as 9 or 999)."""
    keys = [*by, "column_name"]
    long = stack_measures(df, by, list(ranges))
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for c, (a, b) in ranges.items():
        lo = F.when(F.col("column_name") == c, F.lit(a)).otherwise(lo)
        hi = F.when(F.col("column_name") == c, F.lit(b)).otherwise(hi)
    outside = (F.col("value") < lo) | (F.col("value") > hi)
    agg = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(outside).alias("out_of_scale"),
        F.min(F.when(outside, F.col("value"))).alias("min_out"),
        F.max(F.when(outside, F.col("value"))).alias("max_out"),
    )
    return agg.select(*keys, "n", "out_of_scale", (F.col("out_of_scale") * 100.0 / F.col("n")).alias("pct_out"), "min_out", "max_out")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_MISSING_CELLS = " + ".join(
    [f"({c} IS NULL)::INT" for c in ("major", "cohort_year", "campus", "passed", "attended", "overall_satisfaction", "teaching_quality",
                                       "materials_quality", "workload", "module2_difficulty", "module3_difficulty", "submitted_at", "comment")]
    + [f"({c} IS NULL OR isnan({c}))::INT" for c in ("pre_score", "post_score", "study_hours")]
)

TABLE_SUMMARY_SQL = f"""
SELECT survey_id, count(*) AS n_rows, 16 AS n_columns, sum({_MISSING_CELLS}) AS missing_cells,
       100.0 * sum({_MISSING_CELLS}) / (count(*) * 16) AS missing_pct
FROM responses GROUP BY survey_id
"""

DUPLICATE_ROWS_SQL = """
SELECT survey_id, sum(copies) AS n_rows, count(*) AS distinct_rows, sum(copies) - count(*) AS duplicate_rows
FROM (SELECT *, count(*) AS copies FROM responses GROUP BY ALL) GROUP BY survey_id
"""

DATETIME_SUMMARY_SQL = """
SELECT survey_id, 'submitted_at' AS column_name, count(submitted_at) AS n, min(submitted_at) AS min_ts, max(submitted_at) AS max_ts,
       CAST(floor((epoch_us(max(submitted_at)) - epoch_us(min(submitted_at))) / 86400000000) AS BIGINT) AS range_days
FROM responses GROUP BY survey_id
UNION ALL
SELECT survey_id, 'ingested_at', count(ingested_at), min(ingested_at), max(ingested_at),
       CAST(floor((epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 86400000000) AS BIGINT)
FROM responses GROUP BY survey_id
"""

_MEASURES_LONG = """
measures AS (
  UNPIVOT (SELECT survey_id, attended::DOUBLE AS attended, overall_satisfaction::DOUBLE AS overall_satisfaction,
                  teaching_quality::DOUBLE AS teaching_quality, materials_quality::DOUBLE AS materials_quality, workload::DOUBLE AS workload,
                  module2_difficulty::DOUBLE AS module2_difficulty, module3_difficulty::DOUBLE AS module3_difficulty,
                  pre_score, post_score, study_hours FROM responses)
  ON attended, overall_satisfaction, teaching_quality, materials_quality, workload, module2_difficulty, module3_difficulty,
     pre_score, post_score, study_hours
  INTO NAME column_name VALUE value),
present AS (SELECT * FROM measures WHERE NOT isnan(value))
"""

PERCENTILES_SQL = f"""
WITH {_MEASURES_LONG},
q AS (SELECT survey_id, column_name, quantile_cont(value, [0, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1]) AS qs
      FROM present GROUP BY ALL HAVING count(*) >= 2)
SELECT survey_id, column_name, unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS pct, unnest(qs) AS value FROM q
"""

IQR_OUTLIERS_SQL = f"""
WITH {_MEASURES_LONG},
q AS (SELECT survey_id, column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM present GROUP BY ALL HAVING count(*) >= 2)
SELECT q.survey_id, q.column_name, any_value(n) AS n, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(q1 - 1.5 * (q3 - q1)) AS lower_fence, any_value(q3 + 1.5 * (q3 - q1)) AS upper_fence,
       CASE WHEN any_value(q3) = any_value(q1) THEN 0
            ELSE count(*) FILTER (WHERE p.value < q1 - 1.5 * (q3 - q1) OR p.value > q3 + 1.5 * (q3 - q1)) END AS outliers
FROM q JOIN present p USING (survey_id, column_name) GROUP BY q.survey_id, q.column_name
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {_MEASURES_LONG},
grid AS (SELECT DISTINCT survey_id, column_name FROM measures UNION SELECT DISTINCT survey_id, 'attended' FROM responses),
all_cols AS (SELECT s.survey_id, c.column_name FROM (SELECT DISTINCT survey_id FROM responses) s,
             (SELECT unnest(['attended', 'overall_satisfaction', 'teaching_quality', 'materials_quality', 'workload', 'module2_difficulty',
                             'module3_difficulty', 'pre_score', 'post_score', 'study_hours']) AS column_name) c),
m AS (SELECT survey_id, column_name, count(*) AS n, avg(value) AS mean FROM present GROUP BY ALL),
c AS (SELECT p.survey_id, p.column_name, any_value(m.n) AS n, any_value(m.mean) AS mean,
             quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, var_samp(value) AS variance, min(value) AS min, max(value) AS max,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
             avg(power(value - m.mean, 2)) AS m2, avg(power(value - m.mean, 3)) AS m3, avg(power(value - m.mean, 4)) AS m4
      FROM present p JOIN m USING (survey_id, column_name) GROUP BY ALL)
SELECT a.survey_id, a.column_name, coalesce(c.n, 0) AS n,
       CASE WHEN c.n >= 2 THEN c.mean END AS mean, CASE WHEN c.n >= 2 THEN c.median END AS median,
       CASE WHEN c.n >= 2 THEN c.std END AS std, CASE WHEN c.n >= 2 THEN c.variance END AS variance,
       CASE WHEN c.n >= 2 THEN c.min END AS min, CASE WHEN c.n >= 2 THEN c.max END AS max,
       CASE WHEN c.n >= 2 THEN c.max - c.min END AS range, CASE WHEN c.n >= 2 THEN c.iqr END AS iqr,
       CASE WHEN c.n >= 2 AND c.m2 > 0 THEN c.m3 / power(c.m2, 1.5) END AS skewness,
       CASE WHEN c.n >= 2 AND c.m2 > 0 THEN c.m4 / (c.m2 * c.m2) - 3 END AS kurtosis,
       CASE WHEN c.n >= 2 AND c.mean <> 0 THEN 100 * c.std / c.mean END AS cv_pct,
       CASE WHEN coalesce(c.n, 0) < 2 THEN 'n < 2' END AS error
FROM all_cols a LEFT JOIN c USING (survey_id, column_name)
"""

NORMALIZE_NULLS_SQL = """
SELECT response_id, survey_id, respondent_id, submitted_at, ingested_at,
  CASE WHEN major IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'none', '#N/A', '#VALUE!', '#REF!', '#DIV/0!', '#NUM!', '#NAME?', 'NaN', 'nan',
                      '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>') THEN NULL ELSE major END AS major,
  CASE WHEN cohort_year IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'none', '#N/A', '#VALUE!', '#REF!', '#DIV/0!', '#NUM!', '#NAME?', 'NaN', 'nan',
                      '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>') THEN NULL ELSE cohort_year END AS cohort_year,
  CASE WHEN campus IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'none', '#N/A', '#VALUE!', '#REF!', '#DIV/0!', '#NUM!', '#NAME?', 'NaN', 'nan',
                      '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>') THEN NULL ELSE campus END AS campus,
  CASE WHEN passed IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'none', '#N/A', '#VALUE!', '#REF!', '#DIV/0!', '#NUM!', '#NAME?', 'NaN', 'nan',
                      '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>') THEN NULL ELSE passed END AS passed,
  attended, overall_satisfaction, teaching_quality, materials_quality, workload, module2_difficulty, module3_difficulty,
  CASE WHEN isnan(pre_score) THEN NULL ELSE pre_score END AS pre_score,
  CASE WHEN isnan(post_score) THEN NULL ELSE post_score END AS post_score,
  CASE WHEN isnan(study_hours) THEN NULL ELSE study_hours END AS study_hours,
  CASE WHEN comment IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'none', '#N/A', '#VALUE!', '#REF!', '#DIV/0!', '#NUM!', '#NAME?', 'NaN', 'nan',
                      '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>') THEN NULL ELSE comment END AS comment
FROM responses
"""


OUT_OF_SCALE_CODES_SQL = f"""
WITH {_MEASURES_LONG},
r AS (SELECT * FROM (VALUES ('attended', 0.0, 1.0), ('overall_satisfaction', 1.0, 5.0), ('teaching_quality', 1.0, 5.0),
        ('materials_quality', 1.0, 5.0), ('workload', 1.0, 5.0), ('module2_difficulty', 1.0, 5.0), ('module3_difficulty', 1.0, 5.0),
        ('pre_score', 0.0, 100.0), ('post_score', 0.0, 100.0), ('study_hours', 0.0, 168.0)) AS t(column_name, lo, hi))
SELECT survey_id, column_name, count(*) AS n, count(*) FILTER (WHERE value < lo OR value > hi) AS out_of_scale,
       100.0 * count(*) FILTER (WHERE value < lo OR value > hi) / count(*) AS pct_out,
       min(value) FILTER (WHERE value < lo OR value > hi) AS min_out, max(value) FILTER (WHERE value < lo OR value > hi) AS max_out
FROM present JOIN r USING (column_name) GROUP BY survey_id, column_name
"""
