"""Decoding uploaded questionnaire exports: delimited text of unknown dialect, and workbooks.

A file is one input row (``file_id``, ``file_name``, ``content`` bytes).
:func:`decode_uploads` runs one ``mapInArrow`` pass over the files, so files
decode in parallel across tasks, and emits long records:

* one ``kind = 'file'`` record per file: detected format, encoding,
  separator, sheet names, column and row counts;
* one ``kind = 'cell'`` record per cell: ``row_no`` (0 is the header),
  ``col_no`` and the raw text.

Workbook rows are renumbered densely over the rows that hold a value, the
first of them becoming row 0, so both formats share one cell layout. Files
that cannot be read get a report record and no cells; they never fail the job.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTF8_BOM = b"\xef\xbb\xbf"
# Encodings tried in order after the byte-order-mark check.
ENCODINGS = ("utf-8", "gbk", "gb18030", "gb2312", "latin-1")
# Separators tried in order.
SEPARATORS = (",", ";", "\t", "|")

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_LONE_RETURN = re.compile(r"\r(?!\n)")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

DECODED_SCHEMA = (
    "file_id long, kind string, format string, encoding string, separator string, "
    "sheet_names array<string>, sheet_count int, n_columns long, n_rows long, "
    "row_no long, col_no int, value string"
)


# ---------------------------------------------------------------- delimited text


def decode_text(content: bytes, encodings: tuple[str, ...] = ENCODINGS) -> tuple[str, str] | None:
    """(encoding, text) for the first encoding that decodes every byte."""
    if content.startswith(UTF8_BOM):
        try:
            return "utf-8-sig", content.decode("utf-8-sig")
        except UnicodeDecodeError:
            pass
    for enc in encodings:
        try:
            return enc, content.decode(enc)
        except (UnicodeDecodeError, LookupError):
            continue
    return None


def split_records(text: str, sep: str, strict: bool = True) -> list[list[str]] | None:
    """Non-blank records under RFC 4180 quoting, or None if the text does not parse.

    Unless ``strict``, every text parses: text after a closing quote belongs to the field.
    """
    csv.field_size_limit(2**31 - 1)  # comments may be longer than the reader's default limit
    stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text) if _LONE_RETURN.search(text) else ""
    if stand_in:  # a carriage return alone is part of a field; the reader would end the record there
        text = _LONE_RETURN.sub(stand_in, text)
    try:
        rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True, strict=strict))
    except csv.Error:
        return None
    return [[v.replace(stand_in, "\r") for v in r] if stand_in else r for r in rows if r]


def sniff_separator(text: str, separator: str | None = None) -> tuple[str, list[list[str]]] | None:
    """The first separator giving the same field count (above 1) on every non-blank record.

    A given ``separator`` is the only one tried, and may leave a single column.
    """
    for sep in (separator,) if separator else SEPARATORS:
        rows = split_records(text, sep)
        if rows and (separator or len(rows[0]) > 1) and all(len(r) == len(rows[0]) for r in rows):
            return sep, rows
    return None


# ---------------------------------------------------------------- workbooks


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    """The text of a string item: its own and its runs' text, without phonetic guides."""
    own = lambda x: [t.text or "" for t in x.findall(f"{_NS}t")]
    return "".join(t for x in [node, *node.findall(f"{_NS}r")] for t in own(x))


def is_workbook(content: bytes) -> bool:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return "xl/workbook.xml" in z.namelist()
    except (zipfile.BadZipFile, ValueError, OSError):
        return False


def read_workbook(content: bytes) -> tuple[list[str], list[tuple[int, int, str]]] | None:
    """Sheet names and the first sheet's (sheet row, column index, text) cells that hold a value; None if the file is damaged."""
    try:
        return _workbook_cells(content)
    except (zipfile.BadZipFile, zlib.error, KeyError, ElementTree.ParseError, ValueError, OSError, EOFError, NotImplementedError, RuntimeError):
        return None


def _workbook_cells(content: bytes) -> tuple[list[str], list[tuple[int, int, str]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(f"{_REL_NS}id")) for s in book.iter(f"{_NS}sheet")]
        if not sheets:
            return [], []
        target = None
        if "xl/_rels/workbook.xml.rels" in names:
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
                if rel.get("Id") == sheets[0][1]:
                    target = rel.get("Target")
        if target is None:
            target = "worksheets/sheet1.xml"
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_NS}si")]
        sheet = ElementTree.fromstring(z.read(path))
    cells = []
    for r_pos, row in enumerate(sheet.iter(f"{_NS}row"), start=1):
        row_no = int(row.get("r") or r_pos)
        for c_pos, c in enumerate(row.iter(f"{_NS}c")):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _col_index(m.group(1)) if m else c_pos
            kind = c.get("t")
            v = c.find(f"{_NS}v")
            if kind == "inlineStr":
                node = c.find(f"{_NS}is")
                if node is None:
                    continue
                text = _text_of(node)
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                idx = int(v.text)
                text = shared[idx] if 0 <= idx < len(shared) else ""
            elif kind == "b":
                text = "TRUE" if v.text.strip() == "1" else "FALSE"
            else:
                text = v.text
            cells.append((row_no, col, text))
    return [s[0] for s in sheets], cells


# ---------------------------------------------------------------- one file


def decode_file(content: bytes | None, encoding: str | None = None, separator: str | None = None) -> tuple[dict, list[tuple[int, int, str]]]:
    """What one uploaded file is, and its (row, column, text) cells."""
    unreadable = {"format": "unreadable"}
    if not content:
        return unreadable, []
    if is_workbook(content):
        parsed = read_workbook(content)
        if parsed is None:
            # an archive that names a workbook but whose sheets cannot be read
            return {"format": "xlsx"}, []
        sheet_names, cells = parsed
        rows = sorted({r for r, _, _ in cells})
        dense = {r: i for i, r in enumerate(rows)}
        n_cols = (max(c for _, c, _ in cells) + 1) if cells else 0
        report = {"format": "xlsx", "sheet_names": sheet_names, "sheet_count": len(sheet_names), "n_columns": n_cols, "n_rows": max(len(rows) - 1, 0)}
        return report, [(dense[r], c, text) for r, c, text in cells]
    decoded = decode_text(content, (encoding,) if encoding else ENCODINGS)
    if decoded is None:
        return unreadable, []
    encoding, text = decoded
    sniffed = sniff_separator(text, separator)
    if sniffed is None:
        return unreadable, []
    sep, records = sniffed
    report = {"format": "csv", "encoding": encoding, "separator": sep, "n_columns": len(records[0]), "n_rows": len(records) - 1}
    return report, [(r, c, value) for r, rec in enumerate(records) for c, value in enumerate(rec)]


def _decode_batches(batches: Iterator[pa.RecordBatch], encoding: str | None, separator: str | None) -> Iterator[pa.RecordBatch]:
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split(" ") for c in DECODED_SCHEMA.split(", "))])
    for batch in batches:
        for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
            report, cells = decode_file(content.as_py(), encoding, separator)
            yield pa.RecordBatch.from_pylist([{"file_id": file_id, "kind": "file", **report}], schema)
            if cells:
                same = {"file_id": file_id, "kind": "cell", **{k: report.get(k) for k in ("format", "encoding", "separator")}}
                own = dict(zip(("row_no", "col_no", "value"), zip(*cells)))
                yield pa.RecordBatch.from_arrays([pa.array(own[f.name], f.type) if f.name in own else pa.repeat(pa.scalar(same.get(f.name), f.type), len(cells)) for f in schema], schema=schema)


FIXED_SCHEMA = "file_id long, status string, n_columns long, n_rows long, row_no long, col_no int, value string"


def scan_fixed_dialect(upload_files: DataFrame, encoding: str = "utf-8", separator: str = ";") -> DataFrame:
    """Reads every file with one encoding and separator; nothing is detected.

    One record per file with its status ('workbook', 'wrong encoding', 'empty',
    'ragged' or 'read') and, for files that were read, their shape; then one
    record per cell of those files, with a null status.
    """

    def scan(content: bytes) -> tuple[str, list[list[str]]]:
        if is_workbook(content):
            return "workbook", []
        try:
            text = content.decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            return "wrong encoding", []
        records = split_records(text, separator, strict=False)
        if not records:
            return "empty", []
        return ("ragged", []) if len({len(r) for r in records}) > 1 else ("read", records)

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split(" ")[0] for c in FIXED_SCHEMA.split(", ")]
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                status, records = scan(bytes(content or b""))
                shape = (len(records[0]), len(records) - 1) if records else (None, None)
                cells = [(file_id, None, None, None, r, c, value) for r, record in enumerate(records) for c, value in enumerate(record)]
                yield pd.DataFrame([(file_id, status, *shape, None, None, None), *cells], columns=names).astype({n: "Int64" for n in ("n_columns", "n_rows", "row_no", "col_no")})

    return _spread(upload_files).mapInPandas(files, FIXED_SCHEMA)


def _spread(upload_files: DataFrame) -> DataFrame:
    """Files dealt out over all cores: a few large files in one partition would decode one after the other."""
    spark = upload_files.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return upload_files.select("file_id", "content").repartition(tasks, "file_id")


def decode_uploads(upload_files: DataFrame, encoding: str | None = None, separator: str | None = None) -> DataFrame:
    """Report and cell records for every uploaded file (one file per task batch row).

    Text files are read with the given ``encoding`` and ``separator``; where one
    is not given, each file's own is detected.
    """
    return _spread(upload_files).mapInArrow(lambda batches: _decode_batches(batches, encoding, separator), DECODED_SCHEMA)


def load_report(upload_files: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    decoded = decode_uploads(upload_files) if decoded is None else decoded
    rep = decoded.where(F.col("kind") == "file").select("file_id", "format", "encoding", "separator", "sheet_names", "n_columns", "n_rows")
    return upload_files.select("file_id", "file_name").join(rep, "file_id").select(
        "file_id", "file_name", "format", "encoding", "separator", "sheet_names", "n_columns", "n_rows"
    )


def csv_cells(decoded: DataFrame) -> DataFrame:
    return decoded.where((F.col("kind") == "cell") & (F.col("format") == "csv")).select("file_id", "row_no", "col_no", "value")


def xlsx_cells(upload_files: DataFrame) -> DataFrame:
    """First-sheet cells of every workbook with their sheet row numbers (from 1)."""
    return _spread(upload_files).mapInPandas(
        _xlsx_batches, "file_id long, sheet_name string, sheet_count int, row_no long, col_no int, value string"
    )


def _xlsx_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "sheet_name", "sheet_count", "row_no", "col_no", "value"]
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            if content is None or not is_workbook(bytes(content)):
                continue
            parsed = read_workbook(bytes(content))
            if parsed is None or not parsed[0]:
                continue
            names, cells = parsed
            recs = [(int(file_id), names[0], len(names), r, c, v) for r, c, v in cells]
            yield pd.DataFrame.from_records(recs, columns=cols)


def file_cells(decoded: DataFrame) -> DataFrame:
    """Cells of every readable file in the shared layout (row 0 is the header)."""
    return decoded.where(F.col("kind") == "cell").select("file_id", "row_no", "col_no", "value")


def file_columns(decoded: DataFrame) -> DataFrame:
    """Per readable file: format and column count."""
    return decoded.where((F.col("kind") == "file") & F.col("format").isin("csv", "xlsx")).select("file_id", "format", "n_columns", "n_rows")
