"""The per-survey dashboard row, on a made-up survey."""

import math

import pytest

from helpers import responses
from sparkstats.operators import responses as resp

SURVEY_SCHEMA = (
    "survey_id long, course_code string, course_title string, term string, language string, instructor_code string, "
    "opened_at timestamp, closed_at timestamp, question_count int"
)


def test_report_card_counts_intervals_and_anova(spark):
    rows = [{"overall_satisfaction": s, "passed": p, "major": m, "response_id": rid}
            for rid, (s, p, m) in enumerate([(4, "pass", "a"), (5, "及格", "a"), (3, "fail", "b"), (2, "不及格", "b"), (4, " pass", "a"), (None, "N/A", None)])]
    rows.append(dict(rows[0]))  # a repeated delivery of the first response
    df = responses(spark, rows)
    surveys = spark.createDataFrame([(1, "STAT101", "Intro", "2024-fall", "en", "i1", None, None, 10)], SURVEY_SCHEMA)
    r = resp.survey_report_card(df, surveys).collect()[0]
    assert (r["course_code"], r["term"], r["n_rows"], r["n_responses"]) == ("STAT101", "2024-fall", 7, 6)
    sats = [4, 5, 3, 2, 4, 4]
    assert r["sat_n"] == 6 and r["sat_mean"] == pytest.approx(sum(sats) / 6)
    assert r["sat_lower"] < r["sat_mean"] < r["sat_upper"]
    # decided rows: pass, 及格, fail, 不及格 and the repeated pass; " pass" and "N/A" are not decided
    assert r["pass_n"] == 5 and r["pass_rate"] == pytest.approx(3 / 5)
    half = 1.959963984540054 * math.sqrt(0.6 * 0.4 / 5)
    assert r["pass_lower"] == pytest.approx(max(0.0, 0.6 - half)) and r["pass_upper"] == pytest.approx(min(1.0, 0.6 + half))
    assert r["anova_p"] is None  # only two majors remain
