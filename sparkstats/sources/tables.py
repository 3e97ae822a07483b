"""Reading the project's Parquet tables and the fixed column vocabularies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The ten numeric measures of a questionnaire response, in table order.
MEASURES = (
    "attended",
    "overall_satisfaction",
    "teaching_quality",
    "materials_quality",
    "workload",
    "module2_difficulty",
    "module3_difficulty",
    "pre_score",
    "post_score",
    "study_hours",
)

# The four text answers used as categorical factors.
CATEGORICAL_ANSWERS = ("major", "cohort_year", "campus", "passed")

# The sixteen answer columns of a response, in table order.
ANSWER_COLUMNS = (
    "major",
    "cohort_year",
    "campus",
    "passed",
    "attended",
    "overall_satisfaction",
    "teaching_quality",
    "materials_quality",
    "workload",
    "module2_difficulty",
    "module3_difficulty",
    "pre_score",
    "post_score",
    "study_hours",
    "submitted_at",
    "comment",
)

STRING_ANSWERS = ("major", "cohort_year", "campus", "passed", "comment")
DOUBLE_ANSWERS = ("pre_score", "post_score", "study_hours")
INT_ANSWERS = (
    "attended",
    "overall_satisfaction",
    "teaching_quality",
    "materials_quality",
    "workload",
    "module2_difficulty",
    "module3_difficulty",
)

RESPONSE_COLUMNS = (
    "response_id",
    "survey_id",
    "respondent_id",
    "submitted_at",
    "ingested_at",
    *ANSWER_COLUMNS[:4],
    *INT_ANSWERS,
    *DOUBLE_ANSWERS,
    "comment",
)

# Four rating measures shown side by side in box plots.
RATING_MEASURES = ("overall_satisfaction", "teaching_quality", "materials_quality", "workload")

TEST_RESULT_COLUMNS = (
    "run_id",
    "family",
    "test",
    "variables",
    "term",
    "n",
    "statistic",
    "df1",
    "df2",
    "p_value",
    "significant",
    "error",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder, as a lazily scanned Parquet DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))
