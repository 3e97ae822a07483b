"""Builders for small response tables with chosen values; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

RESPONSE_SCHEMA = (
    "response_id long, survey_id long, respondent_id long, submitted_at timestamp_ntz, ingested_at timestamp_ntz, "
    "major string, cohort_year string, campus string, passed string, attended int, overall_satisfaction int, "
    "teaching_quality int, materials_quality int, workload int, module2_difficulty int, module3_difficulty int, "
    "pre_score double, post_score double, study_hours double, comment string"
)
FIELDS = [f.split(" ")[0] for f in RESPONSE_SCHEMA.split(", ")]
BASE_TIME = dt.datetime(2024, 3, 1, 9, 0, 0)


def responses(spark, rows: list[dict], survey_id: int = 1):
    out = []
    for i, r in enumerate(rows):
        rec = {f: None for f in FIELDS}
        rec.update(response_id=1000 + i, survey_id=survey_id, respondent_id=500 + i, ingested_at=BASE_TIME + dt.timedelta(days=1), submitted_at=BASE_TIME)
        rec.update(r)
        out.append(tuple(rec[f] for f in FIELDS))
    return spark.createDataFrame(out, RESPONSE_SCHEMA)


def column(spark, name: str, values, survey_id: int = 1):
    return responses(spark, [{name: v} for v in values], survey_id)
