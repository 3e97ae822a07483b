import numpy as np
import pytest

from sparkstats.operators.ranks import cumulative_counts, quantiles, value_counts


@pytest.mark.parametrize("buckets", [1, 4, 32, 64])
def test_quantiles_match_numpy_with_ties(spark, buckets):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(5):
        n = [1, 2, 7, 150, 999][g]
        vals = rng.integers(0, 12 if g % 2 else 10_000, n).astype(float)
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g int, value double").repartition(7)
    probs = {"p0": 0.0, "p10": 0.1, "q1": 0.25, "med": 0.5, "q3": 0.75, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in quantiles(df, ["g"], probs, buckets=buckets).collect()}
    for g in range(5):
        vals = np.array([v for gg, v in rows if gg == g])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)
        assert got[g]["n"] == len(vals)


def test_before_counts_are_exact(spark):
    rows = [(1, 5.0)] * 3 + [(1, 2.0)] * 2 + [(1, 9.0)] + [(2, 1.0)]
    df = spark.createDataFrame(rows, "g int, value double")
    ranked = {(r["g"], r["value"]): (r["before"], r["cnt"], r["n"]) for r in cumulative_counts(value_counts(df, ["g"]), ["g"], buckets=3).collect()}
    assert ranked[(1, 2.0)] == (0, 2, 6)
    assert ranked[(1, 5.0)] == (2, 3, 6)
    assert ranked[(1, 9.0)] == (5, 1, 6)
    assert ranked[(2, 1.0)] == (0, 1, 1)
