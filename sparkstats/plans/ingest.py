"""Whole load jobs for uploaded exports: decode, clean, and write typed tables.

Output folders of :func:`ingest_upload_files` under ``out_dir``:

* ``load_report``: one row per file (format, encoding, separator, sheets, shape);
* ``columns``: per file and final column, its clean name and type;
* ``cells``: the typed cells, partitioned by ``file_id`` so each file's table
  is its own folder and re-reading one file prunes all others;
* ``tables``: one Parquet table per file, ``file_id=<id>.parquet``, with the
  file's own column names and types.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions.missing import PROJECT_NULL_TOKENS
from sparkstats.operators.filecleaning import clean_files, column_contents
from sparkstats.session import stored
from sparkstats.sources.uploads import decode_uploads, file_cells, file_columns, load_report, scan_fixed_dialect


def ingest_upload_files(spark: SparkSession, upload_files: DataFrame, out_dir: str) -> DataFrame:
    """Run the load job and return the per-file load metadata with the cleaned shape."""
    decoded_path = os.path.join(out_dir, "decoded")
    # decoding is the only Python pass; write it once and read it back to cut the lineage
    decode_uploads(upload_files).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    report = load_report(upload_files, decoded)
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "load_report"))
    typed, columns = clean_files(file_cells(decoded), file_columns(decoded))
    # one task holds all cells of a file: otherwise every task would add a small file to every table
    typed.repartition("file_id").write.mode("overwrite").partitionBy("file_id").parquet(os.path.join(out_dir, "cells"))
    cells = spark.read.parquet(os.path.join(out_dir, "cells"))
    write_file_tables(cells, columns, os.path.join(out_dir, "tables"))
    cols = cells.groupBy("file_id", "col_no", "column_name", "kind").agg(F.count("value").alias("non_null"))
    cols.write.mode("overwrite").parquet(os.path.join(out_dir, "columns"))
    shape = cells.groupBy("file_id").agg(
        F.count_distinct("row_no").alias("clean_rows"),
        F.count_distinct("col_no").alias("clean_columns"),
        F.count_distinct(F.when(F.col("kind") == "numeric", F.col("col_no"))).alias("numeric_columns"),
        F.count_distinct(F.when(F.col("kind") == "datetime", F.col("col_no"))).alias("datetime_columns"),
    )
    rep = spark.read.parquet(os.path.join(out_dir, "load_report"))
    return rep.join(shape, "file_id", "left").fillna(0, subset=["clean_rows", "clean_columns", "numeric_columns", "datetime_columns"])


def file_table(spark: SparkSession, out_dir: str, file_id: int) -> DataFrame:
    """One ingested file as it was typed: whole numbers exact, others as double, dates as timestamp."""
    return spark.read.parquet(os.path.join(out_dir, "tables", f"file_id={file_id}.parquet"))


def _numbers(texts: Iterable[str | None]) -> pa.Array:
    """Numbers of one column: 64-bit integers or decimals while that keeps every digit, else doubles."""
    exact = [None if t is None else Decimal(t.strip()) for t in texts]
    present = [x for x in exact if x is not None]
    if all(x == x.to_integral_value() and abs(x) < 1 << 63 for x in present if x.adjusted() < 20) and all(x.adjusted() < 20 for x in present):
        return pa.array([None if x is None else int(x) for x in exact], pa.int64())
    scale = max(0, *(-x.as_tuple().exponent for x in present))
    digits = scale + max(x.adjusted() + 1 for x in present)
    if 15 < digits <= 38 and scale < 38:
        return pa.array(exact, pa.decimal128(38, scale))
    return pa.array([None if x is None else float(x) for x in exact], pa.float64())


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that may be a URI, and the path inside it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_file_tables(typed: DataFrame, columns: DataFrame, out_dir: str) -> DataFrame:
    """Writes one Parquet table per file from the results of clean_files(); returns file_id and path of each.

    Files differ in names and types, so each is written by the task that holds
    its cells; an upload is one row of its table, which bounds their size. A
    table appears under its name only when it is complete.
    """

    def write(key: tuple, cells: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        rows, place = np.unique(cells["row_no"].to_numpy(), return_inverse=True)
        by_column = cells.groupby("col_no").indices
        value = cells["value"].astype(object).where(cells["value"].notna(), None).to_numpy()
        number = cells["num"].notna().to_numpy()
        arrays = []
        for col_no, kind in names.sort_values("col_no")[["col_no", "kind"]].itertuples(index=False):
            own = by_column.get(col_no, np.array([], int))
            if kind == "datetime":
                arrays.append(pa.array(pd.Series(cells["ts"].to_numpy()[own], place[own]).reindex(range(len(rows))), pa.timestamp("us"), from_pandas=True))
                continue
            if kind == "numeric":
                own = own[number[own]]
            text = np.full(len(rows), None, object)
            text[place[own]] = value[own]
            arrays.append(_numbers(text) if kind == "numeric" else pa.array(text, pa.string()))
        system, folder = _open_folder(out_dir)
        system.create_dir(folder, recursive=True)
        path, partial = f"{folder}/file_id={key[0]}.parquet", f"{folder}/_{key[0]}-{uuid.uuid4().hex}"
        pq.write_table(pa.table(arrays, names.sort_values("col_no")["column_name"].tolist()), partial, filesystem=system)
        system.move(partial, path)
        return pd.DataFrame({"file_id": [key[0]], "path": [path]})

    cells = typed.select("file_id", "row_no", "col_no", "value", "num", F.col("ts").cast("timestamp_ntz").alias("ts"))
    written = cells.groupBy("file_id").cogroup(columns.groupBy("file_id")).applyInPandas(write, "file_id long, path string")
    written.write.mode("overwrite").parquet(os.path.join(out_dir, "_written"))
    return typed.sparkSession.read.parquet(os.path.join(out_dir, "_written"))


def typed_upload_tables(spark: SparkSession, upload_files: DataFrame, out_dir: str, extra_tokens: Iterable[str] = ()) -> DataFrame:
    """Writes one typed table per readable upload, and returns what each of its columns holds.

    ``extra_tokens`` read as missing in every step, besides the usual ones.
    Files that can't be read are listed in ``load_report``.
    """
    decode_uploads(upload_files).write.parquet(os.path.join(out_dir, "decoded"))
    decoded = spark.read.parquet(os.path.join(out_dir, "decoded"))
    load_report(upload_files, decoded).write.parquet(os.path.join(out_dir, "load_report"))
    typed, columns = clean_files(file_cells(decoded), file_columns(decoded), (*PROJECT_NULL_TOKENS, *extra_tokens))
    typed = stored(typed)
    write_file_tables(typed, columns, os.path.join(out_dir, "tables"))
    return column_contents(typed, columns)


def fixed_dialect_scan(spark: SparkSession, upload_files: DataFrame, out_dir: str, encoding: str = "utf-8", separator: str = ";") -> DataFrame:
    """Reads all uploads with one encoding and separator, writes their cells, and returns which files fit."""
    scan_fixed_dialect(upload_files, encoding, separator).withColumn("is_cell", F.col("status").isNull()).write.partitionBy("is_cell").parquet(os.path.join(out_dir, "scan"))
    return spark.read.parquet(os.path.join(out_dir, "scan")).where(~F.col("is_cell")).select("file_id", "status", "n_columns", "n_rows")
