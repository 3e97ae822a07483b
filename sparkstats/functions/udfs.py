"""Pandas UDFs over the distribution kernels.

They are applied to aggregate rows only (one row per group), after the heavy
lifting has been done by native Spark aggregations, so the Arrow hop carries a
handful of rows per group. The package is pickled by value (see ``sparkstats/__init__``), so
executors need no installed copy of it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkstats.functions.distributions import (
    chi2_ppf,
    chi2_sf,
    f_sf,
    mann_whitney_exact_p as _mwu_exact,
    median_ci_rank as _median_rank,
    norm_ppf,
    norm_sf,
    qtukey,
    t_ppf,
    t_sf_two_sided,
    tukey_sf_of_all,
    wilcoxon_exact_p as _wilcoxon_exact,
)
from sparkstats.functions.distributions import dagostino_pearson as _dagostino
from sparkstats.functions.distributions import shapiro_wilk as _shapiro


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for args in zip(*series):
        if any(a is None or (isinstance(a, float) and math.isnan(a)) for a in args):
            out.append(None)
            continue
        try:
            out.append(fn(*args))
        except (ValueError, OverflowError, ZeroDivisionError, TypeError):
            out.append(None)
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t tail probability."""
    return _apply(t_sf_two_sided, t, df)


@F.pandas_udf(T.DoubleType())
def t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    """Student t quantile."""
    return _apply(t_ppf, p, df)


@F.pandas_udf(T.DoubleType())
def f_upper_p(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Upper tail of the F distribution."""
    return _apply(f_sf, f, d1, d2)


@F.pandas_udf(T.DoubleType())
def chi2_upper_p(x: pd.Series, df: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution."""
    return _apply(chi2_sf, x, df)


@F.pandas_udf(T.DoubleType())
def chi2_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    """Chi-square quantile."""
    return _apply(chi2_ppf, p, df)


@F.pandas_udf(T.DoubleType())
def normal_upper_p(z: pd.Series) -> pd.Series:
    """Upper tail of the standard normal."""
    return _apply(norm_sf, z)


@F.pandas_udf(T.DoubleType())
def median_ci_rank(n: pd.Series, alpha: pd.Series) -> pd.Series:
    """Order-statistic rank k of the distribution-free median interval."""
    return _apply(lambda a, b: _median_rank(int(a), float(b)), n, alpha)


@F.pandas_udf(T.DoubleType())
def tukey_upper_p(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Upper tail of the studentized range."""
    return pd.Series(tukey_sf_of_all(*(x.to_numpy(float, na_value=float("nan")) for x in (q, k, df))))


@F.pandas_udf(T.DoubleType())
def tukey_quantile(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Studentized range quantile."""
    return _apply(lambda a, b, c: qtukey(float(a), float(b), float(c)), p, k, df)


@F.pandas_udf(T.DoubleType())
def wilcoxon_exact_p(n: pd.Series, stat: pd.Series) -> pd.Series:
    """Exact two-sided signed-rank p for untied, zero-free samples."""
    return _apply(lambda a, b: _wilcoxon_exact(int(a), float(b)), n, stat)


@F.pandas_udf(T.DoubleType())
def mann_whitney_exact_p(n1: pd.Series, n2: pd.Series, u1: pd.Series) -> pd.Series:
    """Exact two-sided Mann-Whitney p for untied samples."""
    return _apply(lambda a, b, c: _mwu_exact(int(a), int(b), float(c)), n1, n2, u1)


@F.pandas_udf(T.StructType([T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType())]))
def dagostino_pearson(n: pd.Series, g1: pd.Series, g2: pd.Series) -> pd.DataFrame:
    """D'Agostino-Pearson K-squared and p from n, skewness and excess kurtosis."""
    stats, ps = [], []
    for a, b, c in zip(n, g1, g2):
        res = None
        if not any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (a, b, c)):
            try:
                res = _dagostino(float(a), float(b), float(c))
            except (ValueError, ZeroDivisionError, OverflowError):
                res = None
        stats.append(None if res is None else res[0])
        ps.append(None if res is None else res[1])
    return pd.DataFrame({"statistic": pd.Series(stats, dtype="float64"), "p_value": pd.Series(ps, dtype="float64")})


@F.pandas_udf(T.StructType([T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType())]))
def shapiro_wilk(x: pd.Series) -> pd.DataFrame:
    """Shapiro-Wilk W and p of sorted values; null where they are all equal."""
    found = [_shapiro(values) or (None, None) for values in x]
    return pd.DataFrame(found, columns=["statistic", "p_value"], dtype="float64")


def normal_quantile(p: float) -> float:
    """Standard normal quantile, for constants computed once on the driver."""
    return norm_ppf(p)
