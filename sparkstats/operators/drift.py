"""Whether the ratings an analysis run saw when it started still say the same as those stored now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.functions import udfs
from sparkstats.operators.trends import ALPHA, RATINGS, in_scale


def rating_changes(responses: DataFrame) -> DataFrame:
    """What each version of a response changes in its survey's sums, added up per survey and ingestion time.

    first and last count versions that are a response's first and latest;
    per rating, _n, _sum and _squares are the changes in the count, sum and
    sum of squares of values from 1 to 5. Sums of these rows up to a moment give
    the survey's state at that moment.
    """
    versions = responses.select("survey_id", "response_id", "ingested_at", *RATINGS).dropDuplicates(["survey_id", "response_id", "ingested_at"])
    own = Window.partitionBy("survey_id", "response_id").orderBy("ingested_at")
    changes = {"first": F.lag("ingested_at").over(own).isNull().cast("long"), "last": F.lead("ingested_at").over(own).isNull().cast("long")}
    for c in RATINGS:
        value = F.when(in_scale(F.col(c)), F.col(c).cast("long"))
        before = F.lag(value).over(own)
        changes[f"{c}_n"] = value.isNotNull().cast("long") - before.isNotNull().cast("long")
        changes[f"{c}_sum"] = F.coalesce(value, F.lit(0)) - F.coalesce(before, F.lit(0))
        changes[f"{c}_squares"] = F.coalesce(value * value, F.lit(0)) - F.coalesce(before * before, F.lit(0))
    rows = versions.select("survey_id", F.col("ingested_at").alias("at"), *(x.alias(name) for name, x in changes.items()))
    return rows.groupBy("survey_id", "at").agg(*(F.sum(name).alias(name) for name in changes))


def run_data_drift(analysis_runs: DataFrame, responses: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Per run and rating: the responses it did not see or saw in an older version, count and mean of the ratings then and now, and outdated.

    A run sees what was ingested up to its start. outdated says that today's
    mean lies outside the t interval of the ratings seen; it is null with fewer
    than three of those, or none now. Runs and responses are never paired: the
    state at each start is a running total, carried from day to day, so that a
    large survey is spread over its days.
    """
    changes = rating_changes(responses)
    names = changes.columns[2:]
    starts = analysis_runs.where("started_at is not null").select("survey_id", F.col("started_at").alias("at")).distinct()
    line = changes.withColumn("start", F.lit(False)).unionByName(starts.withColumn("start", F.lit(True)), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    days = line.groupBy("survey_id", "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names))
    earlier = Window.partitionBy("survey_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("survey_id", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in names))
    so_far = Window.partitionBy("survey_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = line.select("survey_id", "day", "at", "start", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names)).where("start")
    seen = within.join(carried, ["survey_id", "day"]).select("survey_id", F.col("at").alias("started_at"), *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in names))

    now = changes.groupBy("survey_id").agg(*(F.sum(c).alias(f"{c}_now") for c in names))
    both = analysis_runs.select("run_id", "survey_id", "started_at").join(seen, ["survey_id", "started_at"], "left").join(now, "survey_id", "left").fillna(0, [*names, *(f"{c}_now" for c in names)])
    cells = [F.struct(F.lit(c).alias("column_name"), *(F.col(f"{c}_{x}").alias(y) for x, y in (("n", "n_seen"), ("sum", "sum"), ("squares", "squares"), ("n_now", "n_now"), ("sum_now", "sum_now")))) for c in RATINGS]
    long = both.select("run_id", (F.col("first_now") - F.col("first")).alias("n_new"), (F.col("first") - F.col("last")).alias("n_edited"), F.inline(F.array(*cells)))
    n = F.col("n_seen")
    testable = (n >= 3) & (F.col("n_now") > 0)
    long = long.withColumns({
        "mean_seen": F.when(n > 0, F.col("sum") / n), "mean_now": F.when(F.col("n_now") > 0, F.col("sum_now") / F.col("n_now")),
        "_se": F.when(testable, F.sqrt((n * F.col("squares") - F.col("sum") * F.col("sum")) / (n * (n - 1))) / F.sqrt(n)),
        "_t": udfs.t_quantile(F.lit(1 - alpha / 2), F.when(testable, (n - 1).cast("double"))),
    })
    outdated = F.when(testable, F.abs(F.col("mean_now") - F.col("mean_seen")) > F.col("_t") * F.col("_se"))
    return long.select("run_id", "column_name", "n_new", "n_edited", "n_seen", "mean_seen", "n_now", "mean_now", outdated.alias("outdated"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

RUN_DATA_COUNTS_SQL = """
WITH seen AS (SELECT run_id, r.* FROM analysis_runs a JOIN responses r ON r.survey_id = a.survey_id AND r.ingested_at <= a.started_at
              QUALIFY row_number() OVER (PARTITION BY run_id, response_id ORDER BY ingested_at DESC) = 1),
now AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY survey_id, response_id ORDER BY ingested_at DESC) = 1),
pairs AS (SELECT a.run_id, n, s FROM analysis_runs a LEFT JOIN now n ON n.survey_id = a.survey_id LEFT JOIN seen s ON s.run_id = a.run_id AND s.response_id = n.response_id)
""" + " UNION ALL ".join(
    f"""SELECT run_id, '{c}' AS column_name, count(*) FILTER (n.response_id IS NOT NULL AND s.response_id IS NULL) AS n_new, count(*) FILTER (s.ingested_at < n.ingested_at) AS n_edited,
count(*) FILTER (s.{c} BETWEEN 1 AND 5) AS n_seen, avg(s.{c}) FILTER (s.{c} BETWEEN 1 AND 5) AS mean_seen,
count(*) FILTER (n.{c} BETWEEN 1 AND 5) AS n_now, avg(n.{c}) FILTER (n.{c} BETWEEN 1 AND 5) AS mean_now FROM pairs GROUP BY run_id"""
    for c in RATINGS
)
