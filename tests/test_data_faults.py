"""Inputs that once lost rows; all are made up for the tests."""

import datetime as dt
import io
import zipfile

from helpers import responses
from sparkstats.operators import findings, inference, profile
from sparkstats.sources import uploads
from sparkstats.streaming import responses as streams


def workbook(strings: str, sheet: str) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns}><sheets><sheet name="S"/></sheets></workbook>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{strings}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
    return out.getvalue()


def test_long_field_and_lone_return_stay_in_their_record():
    assert uploads.split_records("a,b\r\n1," + "x" * 200_000 + "\r\n2,y\rz\r\n", ",") == [["a", "b"], ["1", "x" * 200_000], ["2", "y\rz"]]


def test_workbook_without_phonetic_guides_and_with_damage():
    good = workbook("<si><t>東京</t><rPh><t>トウキョウ</t></rPh></si>", '<row r="1"><c r="A1" t="s"><v>0</v></c></row>')
    assert uploads.read_workbook(good) == (["S"], [(1, 0, "東京")])
    assert uploads.read_workbook(workbook("", '<row r="1"><c r="A1" t="s"><v>x</v></c></row>')) is None
    for at in range(60, len(good) - 400, 7):
        uploads.read_workbook(good[:at] + bytes([good[at] ^ 255]) + good[at + 1 :])  # must not raise


def test_second_delivery_replaces_null_days(spark, tmp_path):
    source = tmp_path / "in" / "responses.parquet"
    for day in (None, dt.datetime(2024, 5, 1)):
        responses(spark, [{"submitted_at": None}, {"submitted_at": day}]).coalesce(1).write.mode("append").parquet(str(source))
        streams.run_daily_counts(streams.response_stream(spark, str(tmp_path / "in")), str(tmp_path / "t"), str(tmp_path / "c")).awaitTermination()
    rows = {str(r["day"]): r["n_rows"] for r in streams.read_daily_counts(spark, str(tmp_path / "t")).collect()}
    assert rows == {"None": 3, "2024-05-01": 1}


def test_column_without_values_has_a_row(spark):
    rows = inference.chi_square_gof(responses(spark, [{"major": "x"}, {"major": "y"}])).collect()
    assert {(r["column_name"], r["n"], r["error"]) for r in rows} == {("major", 2, "too few data"), *((c, 0, "too few data") for c in ("cohort_year", "campus", "passed"))}


def test_corrections_by_hand(spark):
    schema = "run_id string, family string, test string, variables array<string>, term string, statistic double, p_value double, error string"
    rows = [("r", "anova", "one_way_anova", [str(i)], None, 1.0, p, None) for i, p in enumerate((0.01, 0.02, 0.02, 0.5))]
    out = findings.adjusted_significance(spark.createDataFrame(rows, schema), spark.createDataFrame([("r", 0.05)], "run_id string, alpha double"))
    got = {r["variables"]: (r["m"], round(r["p_holm"], 6), round(r["p_fdr"], 6)) for r in out.collect()}
    assert got == {"0": (4, 0.04, 0.026667), "1": (4, 0.06, 0.026667), "2": (4, 0.06, 0.026667), "3": (4, 0.5, 0.5)}


def test_null_campus_is_a_segment(spark):
    out = profile.segment_profile(responses(spark, [{"campus": c, "workload": w} for c, w in ((None, 1), (None, 3), ("A", 5))]))
    assert {(r["campus"], r["n"], r["mean"]) for r in out.where("column_name = 'workload'").collect()} == {(None, 2, 2.0), ("A", 1, None)}
