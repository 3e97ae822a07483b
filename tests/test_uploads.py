"""Upload decoding and the cleaning chain, on small files made up for the tests."""

import datetime as dt
import io
import zipfile

import pytest
from sparkstats.sources import uploads

TABLE = [["id", "专业", "score"], ["1", "统计学", "3.5"], ["2", "数学", "4"], ["3", "经济学, 金融", "5"]]


def _csv(rows, sep, encoding, crlf=False):
    def field(v):
        return f'"{v}"' if (sep in v or '"' in v or "\n" in v) else v

    text = ("\r\n" if crlf else "\n").join(sep.join(field(v) for v in r) for r in rows) + "\n"
    data = text.encode(encoding.replace("-sig", ""))
    return (b"\xef\xbb\xbf" + data) if encoding == "utf-8-sig" else data


def _xlsx(sheets):
    """A minimal workbook: sheets is a list of (name, {(row, col_letter): value})."""
    buf = io.BytesIO()
    shared = []
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        wb = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{wb}</sheets></workbook>",
        )
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (_, cells) in enumerate(sheets):
            rows = {}
            for (r, c), v in cells.items():
                rows.setdefault(r, []).append((c, v))
            body = []
            for r in sorted(rows):
                cs = []
                for c, v in sorted(rows[r]):
                    if isinstance(v, str):
                        shared.append(v)
                        cs.append(f'<c r="{c}{r}" t="s"><v>{len(shared) - 1}</v></c>')
                    elif isinstance(v, bool):
                        cs.append(f'<c r="{c}{r}" t="b"><v>{int(v)}</v></c>')
                    else:
                        cs.append(f'<c r="{c}{r}"><v>{v}</v></c>')
                body.append(f'<row r="{r}">{"".join(cs)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{"".join(body)}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>')
    return buf.getvalue()


def _files(spark, contents):
    rows = [(i + 1, 1, f"f{i + 1}.csv", dt.datetime(2024, 1, 1), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, survey_id long, file_name string, uploaded_at timestamp, content binary")


def _decoded(spark, contents):
    d = uploads.decode_uploads(_files(spark, contents)).cache()
    return uploads.file_cells(d), uploads.file_columns(d), d


def test_dialects_give_the_same_cells(spark):
    variants = [(enc, sep) for enc in ("utf-8", "utf-8-sig", "gbk", "gb18030") for sep in (",", ";", "\t", "|")]
    contents = [_csv(TABLE, sep, enc, crlf=(i % 2 == 0)) for i, (enc, sep) in enumerate(variants)]
    cells, _, d = _decoded(spark, contents)
    report = {r["file_id"]: r for r in uploads.load_report(_files(spark, contents), d).collect()}
    for i, (enc, sep) in enumerate(variants):
        r = report[i + 1]
        assert (r["format"], r["separator"], r["n_columns"], r["n_rows"]) == ("csv", sep, 3, 3)
        assert r["encoding"] == ("utf-8-sig" if enc == "utf-8-sig" else ("utf-8" if enc == "utf-8" else r["encoding"]))
    grid = {}
    for c in cells.collect():
        grid.setdefault(c["file_id"], {})[(c["row_no"], c["col_no"])] = c["value"]
    for fid, g in grid.items():
        assert g[(3, 1)] == "经济学, 金融"
        assert [g[(0, k)] for k in range(3)] == ["id", "专业", "score"]


def test_unreadable_files_are_reported(spark):
    # made-up junk: empty, binary noise, a single column, a truncated archive
    contents = [b"", bytes(range(256)) * 3, b"only\none\ncolumn\n", b"PK\x03\x04truncated"]
    rep = {r["file_id"]: r["format"] for r in uploads.load_report(_files(spark, contents)).collect()}
    assert rep == {1: "unreadable", 2: "unreadable", 3: "unreadable", 4: "unreadable"}


def test_workbook_first_sheet_gaps_and_types(spark):
    book = _xlsx([("问卷", {(1, "A"): "name", (1, "C"): "when", (2, "A"): "x", (2, "B"): 1.5, (2, "C"): True, (4, "A"): "y"}), ("other", {(1, "A"): "z"})])
    files = _files(spark, [book])
    cells = {(r["row_no"], r["col_no"]): r for r in uploads.xlsx_cells(files).collect()}
    assert cells[(1, 0)]["sheet_name"] == "问卷" and cells[(1, 0)]["sheet_count"] == 2
    assert cells[(2, 1)]["value"] == "1.5" and cells[(2, 2)]["value"] == "TRUE"
    assert (1, 1) not in cells and (4, 0) in cells
    rep = uploads.load_report(files).collect()[0]
    assert (rep["format"], rep["n_columns"], rep["n_rows"], rep["sheet_names"]) == ("xlsx", 3, 2, ["问卷", "other"])


def test_fixed_encoding_and_separator(spark):
    files = _files(spark, [_csv([["é;x"], ["ü;y"]], ",", "latin-1"), _csv([["a"], ["b"]], ",", "utf-8")])
    decoded = uploads.decode_uploads(files, encoding="latin-1", separator=",").where("kind = 'cell'").collect()
    assert sorted(r["value"] for r in decoded) == ["a", "b", "é;x", "ü;y"]
    assert {r["format"] for r in uploads.decode_uploads(files, encoding="ascii", separator=";").where("file_id = 0 or value is null").collect()} >= {"unreadable"}
