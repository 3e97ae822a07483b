"""Exports compared with stored responses; all rows are made up for the tests."""

import datetime as dt

from helpers import BASE_TIME, responses

from sparkstats.plans.exports import reconcile_response_exports

SCHEMA = "export_id long, survey_id long, file_name string, exported_at timestamp, first_response_id long, last_response_id long, content binary"


def test_every_kind_of_departure(spark, tmp_path):
    stored = responses(
        spark,
        [
            {"major": "Physics", "pre_score": 50.0, "workload": 3},
            {"major": "N/A", "pre_score": float("nan"), "workload": None},
            {"major": "Old", "response_id": 1002},
            {"major": "New", "response_id": 1002, "ingested_at": BASE_TIME + dt.timedelta(days=9)},
            {"major": "Math", "pre_score": 1.5, "response_id": 1003},
            {"major": "Law", "response_id": 1004},
            {"major": "Far", "response_id": 90000},
            {"major": "Art", "response_id": 1005, "survey_id": 2},
        ],
    )
    good = "response_id;major;pre_score;workload\n1000;Physics;50.0;3\n1001;;;\n1002;Old;;\n1003;Math;1.5;\n1003;Math;1.50;\n1005;Art;;\nx;Law;;\n"
    files = [(7, 1, "a", BASE_TIME, 1000, 1004, bytearray(good.encode())), (8, 1, "b", BASE_TIME, 90000, 90000, bytearray(b"major,workload\nLaw,1\n")), (9, 1, "c", BASE_TIME, 5, 1, bytearray(b""))]
    out = str(tmp_path / "out")
    found = reconcile_response_exports(spark, spark.createDataFrame(files, SCHEMA), stored, out)
    assert {(r.export_id, r.response_id): (r.status, r.file_rows, r.differing) for r in found.collect()} == {
        (7, 1000): ("equal", 1, []),
        (7, 1001): ("equal", 1, []),  # missing values in every spelling are equal
        (7, 1002): ("different", 1, ["major"]),  # an older version was exported
        (7, 1003): ("repeated", 2, []),
        (7, 1004): ("missing", 0, []),
        (7, 1005): ("unexpected", 1, []),
        (8, 90000): ("missing", 0, []),
    }
    assert {r.export_id for r in spark.read.parquet(f"{out}/unreadable").collect()} == {8, 9}
