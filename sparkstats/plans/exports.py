"""Checking delimited exports of stored responses against the rows they should hold."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions.missing import null_tokens
from sparkstats.operators.filecleaning import DECIMAL_LITERAL
from sparkstats.plans.stores import latest_versions
from sparkstats.sources.tables import RESPONSE_COLUMNS
from sparkstats.sources.uploads import decode_text, sniff_separator

#: Response ids per bucket: exports and responses meet in the buckets that an export's range touches.
BUCKET_IDS = 8192


def export_rows(exports: DataFrame) -> DataFrame:
    """The rows of every export: export_id, response_id (text) and cells, the text of each response column.

    A cell is null if the export has no such column. Each export also gives one
    row without response_id, whose ``readable`` says whether it could be read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for export_id, content in zip(batch["export_id"], batch["content"]):
                decoded = decode_text(bytes(content or b""))
                found = decoded and sniff_separator(decoded[1])
                header, *rows = found[1] if found else [[]]
                readable = "response_id" in header
                place = [header.index(c) if c in header else None for c in RESPONSE_COLUMNS]
                cells = [[None if p is None else row[p] for p in place] for row in rows] if readable else []
                yield pd.DataFrame({"export_id": export_id, "readable": readable, "response_id": [None, *(c[0] for c in cells)], "cells": [None, *cells]})

    spread = exports.select("export_id", "content").repartition("export_id")
    return spread.mapInPandas(read, "export_id long, readable boolean, response_id string, cells array<string>")


def _same(cell: Column, stored: Column, kind: str) -> Column:
    """Whether an exported cell shows the stored value: missing equals missing, numbers by value, text exactly."""
    missing, tokens = cell.isin(list(null_tokens())), list(null_tokens())
    if kind == "string":
        absent, equal = stored.isNull() | stored.isin(tokens), cell == stored
    elif kind.startswith("timestamp"):
        absent, equal = stored.isNull(), cell.try_cast(kind) == stored
    else:
        exact = "double" if kind in ("double", "float") else "decimal(38,9)"
        absent = stored.isNull() | F.isnan(stored.cast("double"))
        equal = F.trim(cell).rlike(DECIMAL_LITERAL) & (cell.try_cast(exact) == stored.cast(exact))
    return F.when(missing | absent, missing & absent).otherwise(F.coalesce(equal, F.lit(False)))


def expected_responses(exports: DataFrame, current: DataFrame) -> DataFrame:
    """Every (export_id, response_id) that an export was asked for: its survey's current responses within its range of ids.

    Ranges are spread over buckets of ids, so a large survey with many exports isn't compared row by row.
    """
    bucket = lambda c: F.floor(F.col(c) / BUCKET_IDS)
    asked = exports.where("first_response_id <= last_response_id").select(
        "export_id", "survey_id", "first_response_id", "last_response_id", F.explode(F.sequence(bucket("first_response_id"), bucket("last_response_id"))).alias("bucket")
    )
    stored = current.select("response_id", "survey_id", bucket("response_id").alias("bucket"))
    return asked.join(stored, ["survey_id", "bucket"]).where("response_id between first_response_id and last_response_id").select("export_id", "response_id")


def reconcile_response_exports(spark: SparkSession, exports: DataFrame, responses: DataFrame, out_dir: str) -> DataFrame:
    """Compares every export with the stored responses and writes the comparison, one row per export and response.

    ``status`` is 'missing', 'unexpected', 'different', 'repeated' or 'equal';
    ``differing`` lists the columns in which any of the response's rows departs
    from its latest stored version. ``out_dir`` receives the decoded rows, the
    comparison, and ``unreadable``, the exports that could not be read.
    """
    rows_path, result_path = os.path.join(out_dir, "rows"), os.path.join(out_dir, "comparison")
    export_rows(exports).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    rows.where("response_id is null and not readable").select("export_id").write.parquet(os.path.join(out_dir, "unreadable"))
    current = latest_versions(responses)
    kinds = dict(responses.dtypes)

    number = F.when(F.trim("response_id").rlike(DECIMAL_LITERAL), F.col("response_id").try_cast("decimal(38,9)"))
    held = rows.where("cells is not null").withColumn("id", number).where("id = floor(id)").select("export_id", F.col("id").cast("long").alias("response_id"), "cells")
    asked = exports.select("export_id", F.col("survey_id").alias("asked_survey"), "first_response_id", "last_response_id")
    compared = held.join(asked, "export_id").join(current, "response_id", "left")
    departs = [F.when(F.col("cells")[i].isNotNull() & ~_same(F.col("cells")[i], F.col(c), kinds[c]), 1 << i).otherwise(0) for i, c in enumerate(RESPONSE_COLUMNS) if c != "response_id"]
    due = F.coalesce((F.col("survey_id") == F.col("asked_survey")) & F.col("response_id").between(F.col("first_response_id"), F.col("last_response_id")), F.lit(False))
    mask = departs[0]
    for bit in departs[1:]:
        mask = mask.bitwiseOR(bit)
    found = compared.select("export_id", "response_id", due.cast("int").alias("due"), F.lit(1).alias("in_file"), mask.cast("long").alias("mask"))
    wanted = expected_responses(exports, current).select("export_id", "response_id", F.lit(1).alias("due"), F.lit(0).alias("in_file"), F.lit(0).cast("long").alias("mask"))
    both = found.unionByName(wanted).groupBy("export_id", "response_id").agg(F.max("due").alias("due"), F.sum("in_file").alias("file_rows"), F.bit_or("mask").alias("mask"))
    status = F.when(F.col("file_rows") == 0, "missing").when(F.col("due") == 0, "unexpected").when(F.col("mask") != 0, "different").when(F.col("file_rows") > 1, "repeated").otherwise("equal")
    names = F.array_compact(F.array(*(F.when(F.col("mask").bitwiseAND(1 << i) != 0, c) for i, c in enumerate(RESPONSE_COLUMNS))))
    differing = F.when(F.col("due") == 1, names).otherwise(F.array().cast("array<string>"))
    both.select("export_id", "response_id", status.alias("status"), "file_rows", differing.alias("differing")).write.parquet(result_path)
    return spark.read.parquet(result_path)
