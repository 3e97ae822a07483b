"""Findings from saved test results: significant rows, rates and follow-up questions.

Saved results are dirty (repeated runs, impossible p-values, flags that
disagree with p), so every operator first takes distinct rows and keeps only
usable p-values, and judges significance against the run's own alpha.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Result families whose p-values become findings.
FINDING_FAMILIES = ("hypothesis_test", "anova", "goodness_of_fit", "normality", "chi_square", "correlation")

# Follow-up question template per test.
FOLLOW_UP_TEMPLATES = {
    "one_sample_ttest": "effect_size",
    "welch_ttest": "effect_size",
    "paired_ttest": "effect_size",
    "grouped_ttest": "effect_size",
    "one_way_anova": "post_hoc",
    "tukey_hsd": "post_hoc",
    "two_way_anova": "post_hoc",
    "wilcoxon_signed_rank": "distribution_shape",
    "mann_whitney_u": "distribution_shape",
    "chi_square_gof": "category_deviation",
    "chi_square_binned": "category_deviation",
    "chi_square_independence": "category_deviation",
    "dagostino_pearson": "non_normal",
    "shapiro_wilk": "non_normal",
}

QUESTION_WORDING = {
    "effect_size": "How large is the difference in %s, and is it large enough to matter in practice?",
    "post_hoc": "Which groups drive the differences in %s, and do they persist after controlling for other factors?",
    "distribution_shape": "What shifts the distribution of %s, and is the difference in location or in spread?",
    "category_deviation": "Why do the categories of %s depart from the expected counts, and which categories deviate most?",
    "non_normal": "What makes %s depart from a normal shape, and should a robust or rank-based method be used instead?",
}


def distinct_results(test_results: DataFrame) -> DataFrame:
    """Exact repeats removed; arrays compare element-wise, nulls and NaN compare equal."""
    return test_results.distinct()


def usable_p() -> Column:
    p = F.col("p_value")
    return F.col("error").isNull() & p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1)


def with_run_alpha(test_results: DataFrame, analysis_runs: DataFrame) -> DataFrame:
    return distinct_results(test_results).join(analysis_runs.select("run_id", "alpha"), "run_id")


def variables_text(c: str = "variables") -> Column:
    return F.array_join(F.col(c), " × ")


def significant_findings(test_results: DataFrame, analysis_runs: DataFrame) -> DataFrame:
    """Usable results below the run's alpha in the finding families, strongest first within a run."""
    rows = with_run_alpha(test_results, analysis_runs)
    kept = rows.where(F.col("family").isin(*FINDING_FAMILIES) & usable_p() & (F.col("p_value") < F.col("alpha")))
    return kept.select(
        "run_id",
        "family",
        "test",
        variables_text().alias("variables"),
        "term",
        "statistic",
        "p_value",
        F.when(F.col("p_value") < 0.01, "strong").otherwise("significant").alias("label"),
    )


def adjusted_significance(test_results: DataFrame, analysis_runs: DataFrame) -> DataFrame:
    """Per run, p-values corrected for the number of tests made: Holm's and Benjamini-Hochberg's.

    Tukey comparisons are left out, as they are corrected already. Equal
    p-values get equal corrections.
    """
    rows = with_run_alpha(test_results, analysis_runs).where(F.col("family").isin(*FINDING_FAMILIES) & usable_p() & (F.col("test") != "tukey_hsd"))
    run = Window.partitionBy("run_id")
    ordered = run.orderBy("p_value")
    up_to = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = ordered.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    p, m = F.col("p_value"), F.col("m")
    rows = rows.withColumn("m", F.count("*").over(run)).withColumn("_holm", (m - F.rank().over(ordered) + 1) * p).withColumn("_fdr", m * p / F.count("*").over(up_to))
    rows = rows.withColumn("p_holm", F.least(F.lit(1.0), F.max("_holm").over(up_to))).withColumn("p_fdr", F.least(F.lit(1.0), F.min("_fdr").over(onwards)))
    below = {"significant": "p_value", "holm_significant": "p_holm", "fdr_significant": "p_fdr"}
    return rows.select(
        "run_id", "family", "test", variables_text().alias("variables"), "term", "p_value", "m", "p_holm", "p_fdr",
        *[(F.col(c) < F.col("alpha")).alias(name) for name, c in below.items()],
    )


def significance_summary(test_results: DataFrame, analysis_runs: DataFrame) -> DataFrame:
    rows = with_run_alpha(test_results, analysis_runs).where(F.col("family").isin(*FINDING_FAMILIES) & usable_p())
    per_run = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("tests_checked"), F.count_if(F.col("p_value") < F.col("alpha")).alias("n_significant"))
    out = analysis_runs.select("run_id", "alpha").join(per_run, "run_id", "left").fillna(0, subset=["tests_checked", "n_significant"])
    return out.select(
        "run_id",
        "alpha",
        "tests_checked",
        "n_significant",
        F.when(F.col("tests_checked") > 0, F.col("n_significant") * 100.0 / F.col("tests_checked")).alias("pct_significant"),
    )


def follow_up_questions(test_results: DataFrame, analysis_runs: DataFrame) -> DataFrame:
    """One templated research question per significant result, chosen by test."""
    found = significant_findings(test_results, analysis_runs)
    template = F.element_at(F.create_map(*[F.lit(x) for kv in FOLLOW_UP_TEMPLATES.items() for x in kv]), F.col("test"))
    with_t = found.withColumn("template", template).where(F.col("template").isNotNull())
    wording = F.lit(None).cast("string")
    for name, text in QUESTION_WORDING.items():
        wording = F.when(F.col("template") == name, F.format_string(text, F.col("variables"))).otherwise(wording)
    return with_t.select("run_id", "test", "variables", "term", "template", wording.alias("question"))


def significance_rate_by_test(test_results: DataFrame, analysis_runs: DataFrame) -> DataFrame:
    """How often each test is significant across all runs, and how often its stored flag disagrees."""
    rows = with_run_alpha(test_results, analysis_runs).where(usable_p())
    sig = F.col("p_value") < F.col("alpha")
    agg = rows.groupBy("test").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(sig).alias("n_significant"),
        F.count_if(F.col("significant").isNotNull() & (F.col("significant") != sig)).alias("mismatched"),
    )
    return agg.select("test", "n_runs", "n_checked", "n_significant", (F.col("n_significant") / F.col("n_checked")).alias("share"), "mismatched")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_USABLE = "error IS NULL AND p_value IS NOT NULL AND NOT isnan(p_value) AND p_value BETWEEN 0 AND 1"
_FAMILIES = "family IN ('hypothesis_test', 'anova', 'goodness_of_fit', 'normality', 'chi_square', 'correlation')"

SIGNIFICANT_FINDINGS_SQL = f"""
SELECT t.run_id, family, test, array_to_string(variables, ' × ') AS variables, term, statistic, p_value,
       CASE WHEN p_value < 0.01 THEN 'strong' ELSE 'significant' END AS label
FROM (SELECT DISTINCT * FROM test_results) t JOIN analysis_runs a USING (run_id)
WHERE {_FAMILIES} AND {_USABLE} AND p_value < a.alpha
"""

SIGNIFICANCE_SUMMARY_SQL = f"""
WITH c AS (SELECT t.run_id, count(*) AS tests_checked, count(*) FILTER (WHERE p_value < a.alpha) AS n_significant
           FROM (SELECT DISTINCT * FROM test_results) t JOIN analysis_runs a USING (run_id) WHERE {_FAMILIES} AND {_USABLE} GROUP BY t.run_id)
SELECT a.run_id, a.alpha, coalesce(tests_checked, 0) AS tests_checked, coalesce(n_significant, 0) AS n_significant,
       CASE WHEN tests_checked > 0 THEN 100.0 * n_significant / tests_checked END AS pct_significant
FROM analysis_runs a LEFT JOIN c USING (run_id)
"""

SIGNIFICANCE_RATE_BY_TEST_SQL = f"""
SELECT test, count(DISTINCT t.run_id) AS n_runs, count(*) AS n_checked, count(*) FILTER (WHERE p_value < a.alpha) AS n_significant,
       count(*) FILTER (WHERE p_value < a.alpha) / count(*) AS share,
       count(*) FILTER (WHERE significant IS NOT NULL AND significant <> (p_value < a.alpha)) AS mismatched
FROM (SELECT DISTINCT * FROM test_results) t JOIN analysis_runs a USING (run_id) WHERE {_USABLE} GROUP BY test
"""
