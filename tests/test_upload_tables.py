"""Typed tables per upload and scans with a fixed dialect; all files are made up for the tests."""

import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from sparkstats.plans.ingest import fixed_dialect_scan, ingest_upload_files, typed_upload_tables

SCHEMA = "file_id long, survey_id long, file_name string, uploaded_at timestamp, content binary"


def uploads(spark, *contents: bytes):
    return spark.createDataFrame([(i, 1, f"{i}.csv", dt.datetime(2024, 1, 1), bytearray(c)) for i, c in enumerate(contents, 1)], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("uploads"))
    files = uploads(
        spark,
        "student id,score,day,gone,copy,note\n123456789012345678,1,2024-03-01,n.a.,1,a\n123456789012345679,1.0,2024-03-02,无,1.0,无\n123456789012345679,n.a.,2024-03-02,,n.a.,b\n".encode(),
        b"0,1\nname,grade\nAnn,4\nBob,5\n",  # the real header is in the first row
        b"a,b\n",  # no rows
        b"",
    )
    contents = typed_upload_tables(spark, files, out, ("n.a.", "无")).collect()
    return out, {(r.file_id, r.column_name): r for r in contents}


def test_columns_are_typed_and_null_tokens_hold_in_every_step(tables):
    _, found = tables
    assert {k: (r.position, r.type, r.n_rows, r.n_values, r.n_distinct) for k, r in found.items()} == {
        (1, "student_id"): (0, "number", 3, 3, 2),
        (1, "score"): (1, "number", 3, 2, 1),  # 1 equals 1.0
        (1, "day"): (2, "timestamp", 3, 3, 2),
        (1, "note"): (3, "text", 3, 2, 2),  # "gone" was empty, "copy" repeated "score"
        (2, "name"): (0, "text", 2, 2, 2),
        (2, "grade"): (1, "number", 2, 2, 2),
        (3, "a"): (0, "text", 0, 0, 0),
        (3, "b"): (1, "text", 0, 0, 0),
    }
    assert found[1, "score"].total == 2.0 and found[1, "note"].total is None
    assert found[1, "day"].earliest == dt.datetime(2024, 3, 1) and found[1, "day"].latest == dt.datetime(2024, 3, 2)


def test_each_file_has_its_own_table_with_exact_numbers(tables):
    out, _ = tables
    first = pq.read_table(f"{out}/tables/file_id=1.parquet").to_pydict()
    assert first["student_id"] == [123456789012345678, 123456789012345679, 123456789012345679]
    assert first["score"] == [1, 1, None] and first["note"] == ["a", None, "b"]
    assert first["day"][0] == dt.datetime(2024, 3, 1)
    assert pq.read_table(f"{out}/tables/file_id=3.parquet").to_pydict() == {"a": [], "b": []}
    assert sorted(os.listdir(f"{out}/tables"))[-3:] == [f"file_id={i}.parquet" for i in (1, 2, 3)]


def test_unreadable_files_are_reported(spark, tables):
    out, _ = tables
    report = {r.file_id: r.format for r in spark.read.parquet(f"{out}/load_report").collect()}
    assert report == {1: "csv", 2: "csv", 3: "csv", 4: "unreadable"}


def test_fixed_dialect_statuses(spark, tmp_path):
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        z.writestr("xl/workbook.xml", "<workbook/>")
    files = uploads(
        spark, book.getvalue(), "课程;分\n".encode("gbk"), b"\r\n\n", b"a;b\n1\n", b'\xef\xbb\xbfa;b\r\n\r\n"x"y;2"3\n"p;q";"r\ns"\n', b"a,b\n1,2\n", b""
    )
    found = {r.file_id: (r.status, r.n_columns, r.n_rows) for r in fixed_dialect_scan(spark, files, str(tmp_path / "out")).collect()}
    assert found == {
        1: ("workbook", None, None), 2: ("wrong encoding", None, None), 3: ("empty", None, None), 4: ("ragged", None, None),
        5: ("read", 2, 2), 6: ("read", 1, 1), 7: ("empty", None, None),
    }
    cells = spark.read.parquet(str(tmp_path / "out" / "scan")).where("is_cell and file_id = 5").orderBy("row_no", "col_no")
    assert [r.value for r in cells.collect()] == ["a", "b", "xy", '2"3', "p;q", "r\ns"]


def test_every_file_has_its_cells_in_one_part(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as on tables too large to be put together again
    try:
        ingest_upload_files(spark, uploads(spark, b"a,b,c,d,e,f\n1,x,2,y,3,z\n4,u,5,v,6,w\n", b"k,l\n7,8\n9,m\n"), str(tmp_path))
    finally:
        spark.conf.set(setting, before)
    folders = list((tmp_path / "cells").glob("file_id=*"))
    assert folders and all(len(list(folder.glob("*.parquet"))) == 1 for folder in folders)
