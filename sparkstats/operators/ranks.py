"""Exact ranks and order statistics per group, without a per-group sort in one task.

The pattern (used by medians, quartiles, percentiles, median intervals, box
plots, quantile bins and the rank tests) is the same for groups of every size:

1. Reduce the values to counts per (group, value). Partial aggregation runs
   map-side, so repeated values, and hot groups, collapse before the shuffle.
2. Per group, take approximate quantiles of its distinct values as range edges
   (a mergeable sketch, so still partial-aggregated). Every distinct value gets
   the range it falls in.
3. Total the counts per (group, range) and run a cumulative sum over the few
   ranges of each group: that is each range's offset.
4. Inside each (group, range) run the cumulative sum over values and add the
   offset. Each window partition holds about 1/buckets of a group's distinct
   values, so a group holding a third of all rows is still spread over many
   tasks.

The result gives each distinct value ``before`` (rows in its group with a
smaller value) and ``n`` (rows in its group): the value occupies 0-based ranks
``before .. before + cnt - 1``. The edges only balance the work; the ranks
are exact whatever the edges are. The edges are checkpointed, as a sketch merged
in another order, after a lost executor, could put a value in another range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.session import checkpoint_dir

DEFAULT_BUCKETS = 32
_EDGE_ACCURACY = 500


def value_counts(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """One row per (keys, value) with its row count ``cnt``."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))


def cumulative_counts(vc: DataFrame, keys: Sequence[str], value: str = "value", cnt: str = "cnt", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``n`` (group rows) and ``before`` (group rows with a smaller value)."""
    keys = list(keys)
    checkpoint_dir(vc.sparkSession)
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    edges = vc.groupBy(*keys).agg(F.array_distinct(F.percentile_approx(value, probs, _EDGE_ACCURACY)).alias("_edges")).checkpoint()
    x = vc.join(edges, keys).withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    totals = x.groupBy(*keys, "_range").agg(F.sum(cnt).alias("_sum"))
    w = Window.partitionBy(*keys)
    earlier = w.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", F.sum("_sum").over(w).alias("n"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("before", F.coalesce(F.sum(cnt).over(smaller), F.lit(0)))
    return x.join(offsets, [*keys, "_range"]).withColumn("before", (F.col("_offset") + F.col("before")).cast("long")).drop("_range", "_offset")


def order_statistics(ranked: DataFrame, keys: Sequence[str], targets: Column, value: str = "value", cnt: str = "cnt") -> DataFrame:
    """Values at target ranks.

    ``targets`` is an array<struct<tid, idx>> computed per row from ``n``
    (0-based ranks). Each target falls in exactly one distinct value's rank
    range, so the result has one row (keys, n, tid, value) per target.
    """
    hits = ranked.select(
        *keys,
        "n",
        value,
        F.explode(
            F.filter(targets, lambda t: (t["idx"] >= F.col("before")) & (t["idx"] < F.col("before") + F.col(cnt)))
        ).alias("_t"),
    )
    return hits.select(*keys, "n", F.col("_t.tid").alias("tid"), value)


def _lerp(lo: Column, hi: Column, frac: Column) -> Column:
    # same rounding as NumPy's linear interpolation
    diff = hi - lo
    return F.when(frac >= 0.5, hi - diff * (1 - frac)).otherwise(lo + diff * frac)


def quantiles_from_ranked(
    ranked: DataFrame, keys: Sequence[str], probs: Mapping[str, float], value: str = "value", cnt: str = "cnt"
) -> DataFrame:
    """Exact linear-interpolation quantiles (position (n - 1)·p) per group: keys, n, one column per name."""
    items = list(probs.items())
    targets = []
    for i, (_, p) in enumerate(items):
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        targets.append(F.struct(F.lit(2 * i).alias("tid"), F.floor(h).cast("long").alias("idx")))
        targets.append(F.struct(F.lit(2 * i + 1).alias("tid"), F.ceil(h).cast("long").alias("idx")))
    hits = order_statistics(ranked, keys, F.array(*targets), value, cnt)
    picked = hits.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("tid") == j, F.col(value))).alias(f"_x{j}") for j in range(2 * len(items))]
    )
    cols = []
    for i, (name, p) in enumerate(items):
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        cols.append(_lerp(F.col(f"_x{2 * i}"), F.col(f"_x{2 * i + 1}"), h - F.floor(h)).alias(name))
    return picked.select(*keys, "n", *cols)


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probs: Mapping[str, float],
    value: str = "value",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles of ``value`` per group (rows with a null value must be removed first)."""
    ranked = cumulative_counts(value_counts(df, keys, value), keys, value, "cnt", buckets)
    return quantiles_from_ranked(ranked, keys, probs, value)
