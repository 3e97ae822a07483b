"""Wide-to-long reshaping so one aggregation covers many columns at once.

Stacking the measures as (keys..., column_name, value) rows lets a single
``groupBy(keys, column_name)`` compute a statistic for every measure and every
segment in one pass, with map-side partial aggregation absorbing hot segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    name_col: str = "column_name",
    value_col: str = "value",
    drop_missing: bool = True,
) -> DataFrame:
    """Measures as double rows, NaN read as null; missing rows dropped unless asked otherwise."""
    cast = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    long = cast.unpivot(list(keys), list(measures), name_col, value_col)
    long = long.withColumn(value_col, F.when(~F.isnan(value_col), F.col(value_col)))
    if drop_missing:
        long = long.where(F.col(value_col).isNotNull())
    return long


def measure_order(measures: Sequence[str], name_col: str = "column_name"):
    """A column giving each measure's position, for stable output ordering."""
    expr = F.lit(None).cast("int")
    for i, m in enumerate(measures):
        expr = F.when(F.col(name_col) == m, F.lit(i)).otherwise(expr)
    return expr
