"""How the ratings of a subject change from term to term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.functions import udfs
from sparkstats.operators.estimate import welch_parts
from sparkstats.plans.stores import latest_versions

RATINGS = ("overall_satisfaction", "teaching_quality", "materials_quality", "workload", "module2_difficulty", "module3_difficulty")
ALPHA = 0.05


def in_scale(rating: Column) -> Column:
    return rating.between(1, 5)


def current_ratings(responses: DataFrame) -> DataFrame:
    """The latest version of each response, with its ratings only."""
    return latest_versions(responses.select("response_id", "survey_id", "ingested_at", *RATINGS))


def ratings_set_aside(current: DataFrame) -> DataFrame:
    """Every rating of current_ratings() outside 1 to 5: response_id, column_name and value."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in RATINGS))
    return current.select("response_id", F.inline(F.filter(cells, lambda x: x["value"].isNotNull() & ~in_scale(x["value"]))))


def subject_term_changes(current: DataFrame, surveys: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Per subject, rating and term: the mean of ratings from 1 to 5, and its change from the subject's latest earlier term with any.

    A subject is the letters that a course code starts with. The change has a
    Welch interval and test, null where a term has fewer than three ratings or
    neither term varies. All ratings of a term are reduced to counts, means and
    variances in one aggregation, before terms are compared.
    """
    courses = surveys.select("survey_id", "term", F.upper(F.regexp_extract("course_code", "^[A-Za-z]*", 0)).alias("subject"))
    valid = {c: F.when(in_scale(F.col(c)), F.col(c)) for c in RATINGS}
    moments = [F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var")).alias(c) for c, v in valid.items()]
    per_term = current.join(courses, "survey_id").groupBy("subject", "term").agg(*moments)
    long = per_term.select("subject", "term", F.inline(F.array(*RATINGS))).where("n > 0")

    order = F.struct(F.split("term", "-")[0].cast("int"), F.when(F.split("term", "-")[1] == "spring", 0).otherwise(1))
    before = Window.partitionBy("subject", "column_name").orderBy(order)
    pairs = long.select(
        "subject", "column_name", "term", "n", "mean", F.col("n").alias("n1"), F.col("var").alias("var1"),
        *(F.lag(c).over(before).alias(name) for c, name in (("term", "previous_term"), ("mean", "mean2"), ("n", "n2"), ("var", "var2"))),
    )
    se, dof = welch_parts()
    ok = (F.col("n1") >= 3) & (F.col("n2") >= 3) & ((F.col("var1") > 0) | (F.col("var2") > 0))
    diff = F.col("mean") - F.col("mean2")
    tested = pairs.withColumns({"diff": diff, "_se": F.when(ok, se), "_df": F.when(ok, dof)})
    half = udfs.t_quantile(F.lit(1 - alpha / 2), F.col("_df")) * F.col("_se")
    tested = tested.withColumns({"_half": half, "_t": F.col("diff") / F.col("_se")})
    return tested.select(
        "subject", "column_name", "term", "n", "mean", "previous_term", "diff",
        (F.col("diff") - F.col("_half")).alias("lower"), (F.col("diff") + F.col("_half")).alias("upper"), udfs.t_two_sided_p("_t", "_df").alias("p_value"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

SUBJECT_TERM_MEANS_SQL = """
WITH r AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY ingested_at DESC) = 1),
l AS (UNPIVOT (SELECT upper(regexp_extract(course_code, '^[A-Za-z]*')) AS subject, term, overall_satisfaction, teaching_quality, materials_quality,
                      workload, module2_difficulty, module3_difficulty FROM r JOIN surveys USING (survey_id))
      ON COLUMNS(* EXCLUDE (subject, term)) INTO NAME column_name VALUE value),
g AS (SELECT subject, column_name, term, count(*) AS n, avg(value) AS mean FROM l WHERE value BETWEEN 1 AND 5 GROUP BY ALL)
SELECT *, lag(term) OVER w AS previous_term, mean - lag(mean) OVER w AS diff FROM g
WINDOW w AS (PARTITION BY subject, column_name ORDER BY CAST(split_part(term, '-', 1) AS INT), split_part(term, '-', 2) <> 'spring')
"""
