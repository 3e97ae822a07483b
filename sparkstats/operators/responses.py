"""Response-level operators: lateness, repeat respondents, and a per-survey report card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.functions import udfs
from sparkstats.operators.estimate import ALPHA
from sparkstats.operators.inference import FAIL_LEVELS, PASS_LEVELS, one_way_anova

MICROS_PER_DAY = 86_400_000_000


def late_responses(responses: DataFrame, surveys: DataFrame, late_days: int = 7) -> DataFrame:
    """Per survey: rows submitted after closing, and rows ingested more than late_days after submission."""
    delay = F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("submitted_at").cast("timestamp"))
    closed = F.col("closed_at").cast("timestamp")
    rows = responses.select("survey_id", "submitted_at", "ingested_at").join(surveys.select("survey_id", "closed_at"), "survey_id", "left")
    return rows.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("submitted_at").isNull()).alias("no_submit_time"),
        F.count_if(F.coalesce(F.col("submitted_at").cast("timestamp") > closed, F.lit(False))).alias("late_submitted"),
        F.count_if(F.coalesce(delay > late_days * MICROS_PER_DAY, F.lit(False))).alias("late_ingested"),
        (F.max(delay) / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"),
    )


def repeat_submissions(responses: DataFrame) -> DataFrame:
    """Respondents with more than one distinct response id in the same survey."""
    per = responses.groupBy("survey_id", "respondent_id").agg(
        F.count_distinct("response_id").alias("n_responses"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    return per.where(F.col("n_responses") >= 2)


def survey_report_card(responses: DataFrame, surveys: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """One dashboard row per survey: counts, satisfaction with interval, pass rate with interval, ANOVA p."""
    sat = F.col("overall_satisfaction").cast("double")
    is_pass = F.col("passed").isin(*PASS_LEVELS)
    decided = F.col("passed").isin(*PASS_LEVELS, *FAIL_LEVELS)
    agg = responses.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("response_id").alias("n_responses"),
        F.count(sat).alias("sat_n"),
        F.avg(sat).alias("sat_mean"),
        F.stddev_samp(sat).alias("_sat_sd"),
        F.count_if(decided).alias("pass_n"),
        F.count_if(is_pass).alias("_passes"),
    )
    t = udfs.t_quantile(F.lit(1 - alpha / 2), F.when(F.col("sat_n") >= 3, (F.col("sat_n") - 1).cast("double")))
    agg = agg.withColumn("_t", t)
    z = udfs.normal_quantile(1 - alpha / 2)
    half_sat = F.col("_t") * F.col("_sat_sd") / F.sqrt("sat_n")
    rate = F.when(F.col("pass_n") > 0, F.col("_passes") / F.col("pass_n"))
    half_pass = F.lit(z) * F.sqrt(rate * (1 - rate) / F.col("pass_n"))
    ok_pass = F.col("pass_n") >= 3
    anova = one_way_anova(responses, ("survey_id",), "overall_satisfaction", "major", alpha=alpha).select("survey_id", F.col("p_value").alias("anova_p"))
    card = agg.select(
        "survey_id",
        "n_rows",
        "n_responses",
        "sat_n",
        "sat_mean",
        F.when(F.col("sat_n") >= 3, F.col("sat_mean") - half_sat).alias("sat_lower"),
        F.when(F.col("sat_n") >= 3, F.col("sat_mean") + half_sat).alias("sat_upper"),
        "pass_n",
        rate.alias("pass_rate"),
        F.when(ok_pass, F.greatest(F.lit(0.0), rate - half_pass)).alias("pass_lower"),
        F.when(ok_pass, F.least(F.lit(1.0), rate + half_pass)).alias("pass_upper"),
    )
    return (
        card.join(surveys.select("survey_id", "course_code", "term"), "survey_id", "left")
        .join(anova, "survey_id", "left")
        .select(
            "survey_id", "course_code", "term", "n_rows", "n_responses", "sat_n", "sat_mean", "sat_lower", "sat_upper", "pass_n", "pass_rate", "pass_lower", "pass_upper", "anova_p"
        )
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

LATE_RESPONSES_SQL = """
SELECT r.survey_id, count(*) AS n_rows, count(*) FILTER (WHERE r.submitted_at IS NULL) AS no_submit_time,
       count(*) FILTER (WHERE r.submitted_at > s.closed_at) AS late_submitted,
       count(*) FILTER (WHERE epoch_us(r.ingested_at) - epoch_us(r.submitted_at) > 7 * 86400000000) AS late_ingested,
       max(epoch_us(r.ingested_at) - epoch_us(r.submitted_at)) / 86400000000.0 AS max_delay_days
FROM responses r LEFT JOIN surveys s USING (survey_id) GROUP BY r.survey_id
"""

REPEAT_SUBMISSIONS_SQL = """
SELECT survey_id, respondent_id, count(DISTINCT response_id) AS n_responses, min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM responses GROUP BY ALL HAVING count(DISTINCT response_id) >= 2
"""
