"""Whole jobs: the automatic analysis, the directed analysis, and the audit of saved runs.

Each job writes its artifacts as tables under ``out_dir`` and reads them back
before the next stage, so later stages start from stored data rather than a
long lineage, and a stage can be re-run on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators import audit, battery, chartdata, findings, profile
from sparkstats.operators.estimate import ALPHA
from sparkstats.plans import stores

CHART_TABLES = ("category_counts", "group_means_topk", "box_stats_grouped", "scatter_points", "correlation_matrix")


def _save(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def auto_analysis_run(spark: SparkSession, responses: DataFrame, surveys: DataFrame, out_dir: str, alpha: float = ALPHA, run_prefix: str = "auto") -> DataFrame:
    """Clean, profile, test, build chart data and findings for every survey; one run per survey.

    Artifacts: ``profile``, ``test_results`` (partitioned by run), one folder
    per chart table, ``findings`` and ``analysis_runs``. Returns the runs table.
    """
    clean = profile.normalize_nulls(responses)
    run_id = F.concat(F.lit(f"{run_prefix}_"), F.col("survey_id").cast("string"))
    prof = profile.column_profile(clean).withColumn("run_id", run_id)
    prof = _save(prof, os.path.join(out_dir, "profile"))
    missing = profile.table_summary(clean).select("survey_id", F.col("missing_pct").alias("total_missing_pct"))
    results = battery.auto_analyze(clean, alpha=alpha).withColumn("run_id", run_id).drop("survey_id")
    stores.persist_results(results, os.path.join(out_dir, "test_results"))
    charts = {
        "category_counts": chartdata.category_counts(clean),
        "group_means_topk": chartdata.group_means_topk(clean),
        "box_stats_grouped": chartdata.box_stats_grouped(clean),
        "scatter_points": chartdata.scatter_points(clean),
        "correlation_matrix": chartdata.correlation_matrix(clean),
    }
    made = None
    for name, table in charts.items():
        saved = _save(table, os.path.join(out_dir, "charts", name))
        has = saved.select("survey_id").distinct().withColumn(f"_{name}", F.lit(name))
        made = has if made is None else made.join(has, "survey_id", "full")
    chart_list = F.array_compact(F.array(*[F.col(f"_{n}") for n in charts]))
    runs = (
        clean.select("survey_id").distinct()
        .join(missing, "survey_id")
        .join(made, "survey_id", "left")
        .select(
            run_id.alias("run_id"), "survey_id", F.lit(None).cast("long").alias("file_id"), F.lit("auto").alias("mode"), F.lit("completed").alias("status"),
            F.current_timestamp().alias("started_at"), F.current_timestamp().alias("finished_at"), F.lit(alpha).alias("alpha"),
            F.lit(None).cast("string").alias("requirement"), "total_missing_pct", F.coalesce(chart_list, F.array().cast("array<string>")).alias("charts"),
        )
    )
    runs = _save(runs, os.path.join(out_dir, "analysis_runs"))
    stored = stores.read_results(spark, os.path.join(out_dir, "test_results"))
    _save(findings.significant_findings(stored, runs), os.path.join(out_dir, "findings"))
    return runs


def directed_analysis_run(spark: SparkSession, hypotheses: DataFrame, analysis_runs: DataFrame, responses: DataFrame, out_dir: str) -> DataFrame:
    """Screen each directed run's proposals, run the valid ones with estimates, save results and findings.

    Returns per run: proposals, valid ones, result rows and significant findings.
    """
    clean = profile.normalize_nulls(responses)
    directed = analysis_runs.where(F.col("mode") == "directed")
    screened = _save(battery.screen_hypotheses(hypotheses, directed, clean), os.path.join(out_dir, "screened"))
    results = battery.run_hypotheses(hypotheses, directed, clean, screened=screened).drop("task_id")
    stores.persist_results(results, os.path.join(out_dir, "test_results"))
    stored = stores.read_results(spark, os.path.join(out_dir, "test_results"))
    found = _save(findings.significant_findings(stored, directed), os.path.join(out_dir, "findings"))
    per_screen = screened.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_proposed"), F.count_if("valid").alias("n_valid"))
    per_result = stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_results"))
    per_found = found.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_significant"))
    out = directed.select("run_id", "survey_id")
    for part in (per_screen, per_result, per_found):
        out = out.join(part, "run_id", "left")
    return out.fillna(0, subset=["n_proposed", "n_valid", "n_results", "n_significant"])


def audit_runs(analysis_runs: DataFrame, test_results: DataFrame, findings_df: DataFrame, suggestions: DataFrame, out_dir: str) -> DataFrame:
    """Run the five check groups over all saved runs, write every check table and the scorecards."""
    checks = {
        "coverage": audit.coverage_audit(analysis_runs, test_results),
        "validity": audit.validity_audit(analysis_runs, test_results),
        "evidence": audit.evidence_audit(findings_df),
        "wording": audit.wording_audit(findings_df),
        "grounding": audit.suggestion_grounding(suggestions, findings_df),
        "specificity": audit.suggestion_specificity(suggestions),
        "completeness": audit.completeness_audit(analysis_runs, findings_df, suggestions),
    }
    for name, table in checks.items():
        _save(table, os.path.join(out_dir, "checks", name))
    return _save(audit.audit_scorecard(analysis_runs, test_results, findings_df, suggestions), os.path.join(out_dir, "scorecards"))
