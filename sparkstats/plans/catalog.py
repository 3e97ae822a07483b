"""One function per named query: read the project's tables from a folder, run the operator.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds the
Parquet tables (``responses.parquet``, ``surveys.parquet``, ...), and returns
a DataFrame over the whole tables. Jobs that write (stores, streams) keep
their output under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkstats.operators import audit, battery, chartdata, drift, drivers, estimate, filecleaning, findings, inference, profile, responses, trends
from sparkstats.plans import analysis, exports, ingest, stores
from sparkstats.sources import uploads
from sparkstats.session import checkpoint_dir, stored
from sparkstats.sources.tables import TEST_RESULT_COLUMNS, read_table
from sparkstats.streaming import responses as streams
from sparkstats.streaming import scores


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "sparkstats", job, uuid.uuid4().hex)


# ---------------------------------------------------------------- profiling


def normalize_nulls(spark, base_dir):
    return profile.normalize_nulls(_t(spark, base_dir, "responses"))


def table_summary(spark, base_dir):
    return profile.table_summary(_t(spark, base_dir, "responses"))


def duplicate_rows(spark, base_dir):
    return profile.duplicate_rows(_t(spark, base_dir, "responses"))


def column_profile(spark, base_dir):
    return profile.column_profile(_t(spark, base_dir, "responses"))


def classify_columns(spark, base_dir):
    return profile.classify_columns(_t(spark, base_dir, "responses"))


def numeric_summary(spark, base_dir):
    return profile.numeric_summary(_t(spark, base_dir, "responses"))


def segment_profile(spark, base_dir):
    return profile.segment_profile(_t(spark, base_dir, "responses"))


def percentiles(spark, base_dir):
    return profile.percentiles(_t(spark, base_dir, "responses"))


def iqr_outliers(spark, base_dir):
    return profile.iqr_outliers(_t(spark, base_dir, "responses"))


def datetime_summary(spark, base_dir):
    return profile.datetime_summary(_t(spark, base_dir, "responses"))


def top_frequencies(spark, base_dir):
    return profile.top_frequencies(_t(spark, base_dir, "responses"))


def mode_summary(spark, base_dir):
    return profile.mode_summary(_t(spark, base_dir, "responses"))


def out_of_scale_codes(spark, base_dir):
    return profile.out_of_scale_codes(_t(spark, base_dir, "responses"))


def approx_percentiles(spark, base_dir):
    return profile.approx_percentiles(_t(spark, base_dir, "responses"))


def approx_distinct_counts(spark, base_dir):
    return profile.approx_distinct_counts(_t(spark, base_dir, "responses"))


# ---------------------------------------------------------------- estimates


def point_estimates(spark, base_dir):
    return estimate.point_estimates(_t(spark, base_dir, "responses"))


def mean_ci(spark, base_dir):
    return estimate.mean_ci(_t(spark, base_dir, "responses"))


def variance_std_ci(spark, base_dir):
    return estimate.variance_std_ci(_t(spark, base_dir, "responses"))


def median_ci(spark, base_dir):
    return estimate.median_ci(_t(spark, base_dir, "responses"))


def prediction_interval(spark, base_dir):
    return estimate.prediction_interval(_t(spark, base_dir, "responses"))


def proportion_ci(spark, base_dir):
    return estimate.proportion_ci(_t(spark, base_dir, "responses"))


def mean_diff_ci(spark, base_dir):
    return estimate.mean_diff_ci(_t(spark, base_dir, "responses"))


# ---------------------------------------------------------------- tests


def one_sample_ttest(spark, base_dir):
    return inference.one_sample_ttest(_t(spark, base_dir, "responses"))


def welch_ttest(spark, base_dir):
    return inference.welch_ttest(_t(spark, base_dir, "responses"))


def paired_ttest(spark, base_dir):
    return inference.paired_ttest(_t(spark, base_dir, "responses"))


def grouped_ttest(spark, base_dir):
    return inference.grouped_ttest(_t(spark, base_dir, "responses"))


def one_way_anova(spark, base_dir):
    return inference.one_way_anova(_t(spark, base_dir, "responses"))


def tukey_hsd(spark, base_dir):
    return inference.tukey_hsd(_t(spark, base_dir, "responses"))


def two_way_anova(spark, base_dir):
    return inference.two_way_anova(_t(spark, base_dir, "responses"))


def chi_square_gof(spark, base_dir):
    return inference.chi_square_gof(_t(spark, base_dir, "responses"))


def quartile_bins(spark, base_dir):
    return inference.quartile_bins(_t(spark, base_dir, "responses"))


def chi_square_binned(spark, base_dir):
    return inference.chi_square_binned(_t(spark, base_dir, "responses"))


def contingency_table(spark, base_dir):
    return inference.contingency_table(_t(spark, base_dir, "responses"))


def chi_square_independence(spark, base_dir):
    return inference.chi_square_independence(_t(spark, base_dir, "responses"))


def pearson_test(spark, base_dir):
    return inference.pearson_test(_t(spark, base_dir, "responses"))


def wilcoxon_signed_rank(spark, base_dir):
    return inference.wilcoxon_signed_rank(_t(spark, base_dir, "responses"))


def mann_whitney_u(spark, base_dir):
    return inference.mann_whitney_u(_t(spark, base_dir, "responses"))


def dagostino_pearson(spark, base_dir):
    return inference.dagostino_pearson(_t(spark, base_dir, "responses"))


def shapiro_wilk(spark, base_dir):
    return inference.shapiro_wilk(_t(spark, base_dir, "responses"))


# ---------------------------------------------------------------- chart data


def category_counts(spark, base_dir):
    return chartdata.category_counts(_t(spark, base_dir, "responses"))


def group_means_topk(spark, base_dir):
    return chartdata.group_means_topk(_t(spark, base_dir, "responses"))


def box_stats_grouped(spark, base_dir):
    return chartdata.box_stats_grouped(_t(spark, base_dir, "responses"))


def box_stats_melted(spark, base_dir):
    return chartdata.box_stats_melted(_t(spark, base_dir, "responses"))


def scatter_points(spark, base_dir):
    return chartdata.scatter_points(_t(spark, base_dir, "responses"))


def scatter_points_sample(spark, base_dir):
    return chartdata.scatter_points_sample(_t(spark, base_dir, "responses"))


def regression_line(spark, base_dir):
    return chartdata.regression_line(_t(spark, base_dir, "responses"))


def correlation_matrix(spark, base_dir):
    return chartdata.correlation_matrix(_t(spark, base_dir, "responses"))


def notable_pairs(spark, base_dir):
    return chartdata.notable_pairs(_t(spark, base_dir, "responses"))


# ---------------------------------------------------------------- responses


def late_responses(spark, base_dir):
    return responses.late_responses(_t(spark, base_dir, "responses"), _t(spark, base_dir, "surveys"))


def repeat_submissions(spark, base_dir):
    return responses.repeat_submissions(_t(spark, base_dir, "responses"))


def survey_report_card(spark, base_dir):
    return responses.survey_report_card(_t(spark, base_dir, "responses"), _t(spark, base_dir, "surveys"))


# ---------------------------------------------------------------- findings and audits


def significant_findings(spark, base_dir):
    return findings.significant_findings(_t(spark, base_dir, "test_results"), _t(spark, base_dir, "analysis_runs"))


def adjusted_significance(spark, base_dir):
    return findings.adjusted_significance(_t(spark, base_dir, "test_results"), _t(spark, base_dir, "analysis_runs"))


def significance_summary(spark, base_dir):
    return findings.significance_summary(_t(spark, base_dir, "test_results"), _t(spark, base_dir, "analysis_runs"))


def follow_up_questions(spark, base_dir):
    return findings.follow_up_questions(_t(spark, base_dir, "test_results"), _t(spark, base_dir, "analysis_runs"))


def significance_rate_by_test(spark, base_dir):
    return findings.significance_rate_by_test(_t(spark, base_dir, "test_results"), _t(spark, base_dir, "analysis_runs"))


def coverage_audit(spark, base_dir):
    return audit.coverage_audit(_t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "test_results"))


def validity_audit(spark, base_dir):
    return audit.validity_audit(_t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "test_results"))


def evidence_audit(spark, base_dir):
    return audit.evidence_audit(_t(spark, base_dir, "findings"))


def citation_check(spark, base_dir):
    return audit.citation_check(_t(spark, base_dir, "findings"), _t(spark, base_dir, "test_results"))


def wording_audit(spark, base_dir):
    return audit.wording_audit(_t(spark, base_dir, "findings"))


def suggestion_grounding(spark, base_dir):
    return audit.suggestion_grounding(_t(spark, base_dir, "suggestions"), _t(spark, base_dir, "findings"))


def suggestion_specificity(spark, base_dir):
    return audit.suggestion_specificity(_t(spark, base_dir, "suggestions"))


def completeness_audit(spark, base_dir):
    return audit.completeness_audit(_t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "findings"), _t(spark, base_dir, "suggestions"))


def audit_scorecard(spark, base_dir):
    return audit.audit_scorecard(
        _t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "test_results"), _t(spark, base_dir, "findings"), _t(spark, base_dir, "suggestions")
    )


def run_artifact_counts(spark, base_dir):
    return stores.run_artifact_counts(
        _t(spark, base_dir, "analysis_runs"),
        _t(spark, base_dir, "test_results"),
        _t(spark, base_dir, "findings"),
        _t(spark, base_dir, "suggestions"),
        _t(spark, base_dir, "hypotheses"),
    )


# ---------------------------------------------------------------- stores and streams


def upsert_responses(spark, base_dir):
    """Merge all responses into a fresh current-state table, merge them again, and read it back."""
    table = _work_dir(spark, "upsert_responses")
    rows = _t(spark, base_dir, "responses")
    stores.upsert_latest(spark, rows, table)
    return stores.upsert_latest(spark, rows, table)


def persist_run_results(spark, base_dir):
    """Write the results store, rewrite every run once more (a re-run), and read the store back."""
    store = _work_dir(spark, "persist_run_results")
    results = _t(spark, base_dir, "test_results")
    stores.persist_results(results, store)
    stores.persist_results(results, store)
    return stores.read_results(spark, store, list(TEST_RESULT_COLUMNS))


def stream_responses_dedup(spark, base_dir):
    """Stream the responses into an exactly-once sink, restart from the checkpoint, and read the sink."""
    streams.use_rocksdb_state(spark)
    work = _work_dir(spark, "stream_responses_dedup")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    for _ in range(2):
        q = streams.run_dedup_to_sink(streams.response_stream(spark, base_dir), sink, ckpt)
        q.awaitTermination()
    return spark.read.parquet(sink)


def stream_daily_response_counts(spark, base_dir):
    """Run the live daily counts to the end of the input, restart once, and read the table."""
    streams.use_rocksdb_state(spark)
    work = _work_dir(spark, "stream_daily_response_counts")
    table, ckpt = os.path.join(work, "counts"), os.path.join(work, "checkpoint")
    for _ in range(2):
        q = streams.run_daily_counts(streams.response_stream(spark, base_dir), table, ckpt)
        q.awaitTermination()
    return streams.read_daily_counts(spark, table)


# ---------------------------------------------------------------- uploaded files


def _decoded(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decoded upload cells and per-file column counts; decoding runs once (its result is written)."""
    decoded = stored(uploads.decode_uploads(_t(spark, base_dir, "upload_files")))
    return uploads.file_cells(decoded), uploads.file_columns(decoded)


def upload_load_report(spark, base_dir):
    return uploads.load_report(_t(spark, base_dir, "upload_files"))


def csv_auto_scan(spark, base_dir):
    return uploads.csv_cells(uploads.decode_uploads(_t(spark, base_dir, "upload_files")))


def xlsx_scan(spark, base_dir):
    return uploads.xlsx_cells(_t(spark, base_dir, "upload_files"))


def clean_headers(spark, base_dir):
    cells, cols = _decoded(spark, base_dir)
    return filecleaning.clean_headers(filecleaning.header_cells(cells, cols))


def promote_header(spark, base_dir):
    return filecleaning.promote_header(*_decoded(spark, base_dir))


def drop_empty_columns(spark, base_dir):
    return filecleaning.drop_empty_columns(*_decoded(spark, base_dir))


def drop_sparse_rows(spark, base_dir):
    return filecleaning.drop_sparse_rows(*_decoded(spark, base_dir))


def drop_blank_rows(spark, base_dir):
    return filecleaning.drop_blank_rows(*_decoded(spark, base_dir))


def drop_duplicate_columns(spark, base_dir):
    return filecleaning.drop_duplicate_columns(*_decoded(spark, base_dir))


def infer_numeric(spark, base_dir):
    return filecleaning.infer_numeric(*_decoded(spark, base_dir))


def infer_datetime(spark, base_dir):
    return filecleaning.infer_datetime(*_decoded(spark, base_dir))


def clean_table(spark, base_dir):
    return filecleaning.clean_table(*_decoded(spark, base_dir))


def ingest_upload_files(spark, base_dir):
    return ingest.ingest_upload_files(spark, _t(spark, base_dir, "upload_files"), _work_dir(spark, "ingest_upload_files"))


def typed_upload_tables(spark, base_dir):
    """Typed tables of all uploads, in which 'n.a.' and '无' read as missing too."""
    return ingest.typed_upload_tables(spark, _t(spark, base_dir, "upload_files"), _work_dir(spark, "typed_upload_tables"), ("n.a.", "无"))


def fixed_dialect_scan(spark, base_dir):
    """All uploads read as UTF-8 with semicolons."""
    return ingest.fixed_dialect_scan(spark, _t(spark, base_dir, "upload_files"), _work_dir(spark, "fixed_dialect_scan"))


def reconcile_response_exports(spark, base_dir):
    return exports.reconcile_response_exports(
        spark, _t(spark, base_dir, "response_exports"), _t(spark, base_dir, "responses"), _work_dir(spark, "reconcile_response_exports")
    )


def subject_term_changes(spark, base_dir):
    """The trend table; ratings outside 1 to 5 are written beside it."""
    out_dir = _work_dir(spark, "subject_term_changes")
    trends.current_ratings(_t(spark, base_dir, "responses")).write.parquet(f"{out_dir}/current")
    current = spark.read.parquet(f"{out_dir}/current")
    trends.ratings_set_aside(current).write.parquet(f"{out_dir}/set_aside")
    trends.subject_term_changes(current, _t(spark, base_dir, "surveys")).write.parquet(f"{out_dir}/trend")
    return spark.read.parquet(f"{out_dir}/trend")


def run_data_drift(spark, base_dir):
    return drift.run_data_drift(_t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "responses"))


def satisfaction_drivers(spark, base_dir):
    return drivers.satisfaction_drivers(trends.current_ratings(_t(spark, base_dir, "responses")))


def regression_band(spark, base_dir):
    return chartdata.regression_band(_t(spark, base_dir, "responses"))


def stream_live_scores(spark, base_dir):
    streams.use_rocksdb_state(spark)
    out_dir = _work_dir(spark, "stream_live_scores")
    scores.run_live_scores(streams.response_stream(spark, base_dir), f"{out_dir}/scores", f"{out_dir}/checkpoint").awaitTermination()
    return scores.read_live_scores(spark, f"{out_dir}/scores")


# ---------------------------------------------------------------- batteries


def auto_analyze(spark, base_dir):
    checkpoint_dir(spark)
    return battery.auto_analyze(_t(spark, base_dir, "responses"))


def auto_analyze_fixed(spark, base_dir):
    checkpoint_dir(spark)
    return battery.battery_table(_t(spark, base_dir, "responses"))


def screen_hypotheses(spark, base_dir):
    return battery.screen_hypotheses(_t(spark, base_dir, "hypotheses"), _t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "responses"))


def suggest_hypotheses(spark, base_dir):
    return battery.suggest_hypotheses(_t(spark, base_dir, "responses"))


def run_hypotheses(spark, base_dir):
    checkpoint_dir(spark)
    return battery.run_hypotheses(_t(spark, base_dir, "hypotheses"), _t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "responses"))


# ---------------------------------------------------------------- whole jobs


def auto_analysis_run(spark, base_dir):
    checkpoint_dir(spark)
    return analysis.auto_analysis_run(spark, _t(spark, base_dir, "responses"), _t(spark, base_dir, "surveys"), _work_dir(spark, "auto_analysis_run"))


def directed_analysis_run(spark, base_dir):
    return analysis.directed_analysis_run(
        spark, _t(spark, base_dir, "hypotheses"), _t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "responses"), _work_dir(spark, "directed_analysis_run")
    )


def audit_runs(spark, base_dir):
    return analysis.audit_runs(
        _t(spark, base_dir, "analysis_runs"), _t(spark, base_dir, "test_results"), _t(spark, base_dir, "findings"), _t(spark, base_dir, "suggestions"),
        _work_dir(spark, "audit_runs"),
    )
