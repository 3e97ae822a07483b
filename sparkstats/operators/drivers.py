"""How much each rating counts for overall satisfaction when all are considered together."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.functions import udfs
from sparkstats.operators.trends import ALPHA, RATINGS, in_scale

OUTCOME, *CAUSES = RATINGS


def gram_determinant(products: list[list[int]], columns: list[int]) -> int:
    """The determinant of the products of ``columns`` with each other, in whole numbers; 0 if the columns are dependent."""
    m, last = [[products[i][j] for j in columns] for i in columns], 1
    for k in range(len(m)):
        if m[k][k] == 0:
            return 0
        for i in range(k + 1, len(m)):
            m[i] = [(m[i][j] * m[k][k] - m[i][k] * m[k][j]) // last for j in range(len(m))]
        last = m[k][k]
    return last


def _slopes(products: list[list[int]]) -> dict:
    """Slopes, standard errors and unique shares from the products of (1, causes, outcome), or why there are none.

    Ratings are whole numbers, so dependence and a perfect fit are found exactly.
    """
    n, y = products[0][0], len(products) - 1
    model = list(range(y))
    if n <= len(model):
        return {"error": "too few rows"}
    spread, whole = gram_determinant(products, [0, y]), gram_determinant(products, model)
    if not spread or not whole:
        return {"error": "not identifiable"}
    left = gram_determinant(products, [*model, y])
    if not left:
        return {"error": "perfect fit"}
    others = {j: [i for i in model if i != j] for j in model[1:]}
    without = {j: gram_determinant(products, columns) for j, columns in others.items()}
    rest, total = Fraction(left, whole), Fraction(spread, n)
    g = np.array(products, float)
    return {
        "coefficient": np.linalg.solve(g[:y, :y], g[:y, y])[1:].tolist(),
        "se": [float(rest / (n - len(model)) * Fraction(without[j], whole)) ** 0.5 for j in others],
        "unique_share": [float((Fraction(gram_determinant(products, [*columns, y]), without[j]) - rest) / total) for j, columns in others.items()],
    }


def satisfaction_drivers(current: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Per survey and rating: its slope in the least-squares model of overall satisfaction on all five, with interval, test and unique share.

    ``current`` holds one row per response (trends.current_ratings). Only rows
    with all six ratings from 1 to 5 count. The unique share is what R² loses
    without the rating. The responses are read once, into sums of products;
    each survey's small model is solved from those.
    """
    columns = [F.lit(1), *(F.col(c) for c in (*CAUSES, OUTCOME))]
    size = len(columns)
    complete = F.lit(True)
    for c in RATINGS:
        complete = complete & F.coalesce(in_scale(F.col(c)), F.lit(False))
    places = [(i, j) for i in range(size) for j in range(i, size)]
    sums = current.groupBy("survey_id").agg(*(F.coalesce(F.sum(F.when(complete, (columns[i] * columns[j]).cast("long"))), F.lit(0)).alias(f"p{i}{j}") for i, j in places))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                products = [[int(row[f"p{min(i, j)}{max(i, j)}"]) for j in range(size)] for i in range(size)]
                found = _slopes(products)
                value = lambda name, k: found[name][k] if name in found else None
                rows += [(row["survey_id"], c, products[0][0], value("coefficient", k), value("se", k), value("unique_share", k), found.get("error")) for k, c in enumerate(CAUSES)]
            yield pd.DataFrame(rows, columns=["survey_id", "column_name", "n", "coefficient", "se", "unique_share", "error"])

    slopes = sums.mapInPandas(solve, "survey_id long, column_name string, n long, coefficient double, se double, unique_share double, error string")
    dof = F.when(F.col("error").isNull(), (F.col("n") - len(RATINGS)).cast("double"))
    slopes = slopes.withColumns({"_half": udfs.t_quantile(F.lit(1 - alpha / 2), dof) * F.col("se"), "_t": F.col("coefficient") / F.col("se"), "_df": dof})
    b = F.col("coefficient")
    return slopes.select("survey_id", "column_name", "n", "coefficient", (b - F.col("_half")).alias("lower"), (b + F.col("_half")).alias("upper"), udfs.t_two_sided_p("_t", "_df").alias("p_value"), "unique_share", "error")
