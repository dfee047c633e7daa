"""Ordinary least squares from distributed sufficient statistics.

The Gram matrix X'X, the vector X'y and the row count are summed by one
grouped aggregation (a partial aggregate, so each task ships one small row
per group).  Each group's normal equations are then solved inside a task by
``applyInPandas``: a group is one row of sums of fixed size, so the solve
never sees the data itself.  Predictions are a plain column expression over
the coefficients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _terms(features: list[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f).cast("double") for f in features]


def gram_stats(df: DataFrame, features: list[str], target: str, group: list[str] | None = None) -> DataFrame:
    """Per group: n, the upper triangle of X'X (with intercept) and X'y over complete rows."""
    group = group or []
    complete = F.col(target).isNotNull()
    for f in features:
        complete = complete & F.col(f).isNotNull()
    rows = df.where(complete)
    x = _terms(features)
    y = F.col(target).cast("double")
    k = len(x)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(x[i] * y).alias(f"xy_{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    if group:
        return rows.groupBy(*group).agg(*aggs)
    return rows.agg(*aggs)


def _solve(k: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"]) if pd.notna(row["n"]) else 0
            coef = [np.nan] * k
            if n > 0:
                xtx = np.zeros((k, k))
                xty = np.zeros(k)
                for i in range(k):
                    xty[i] = row[f"xy_{i}"]
                    for j in range(i, k):
                        xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
                scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
                scaled = xtx / np.outer(scale, scale)
                sol, *_ = np.linalg.lstsq(scaled, xty / scale, rcond=None)
                coef = list(sol / scale)
            rec = {c: row[c] for c in pdf.columns if not (c.startswith("xx_") or c.startswith("xy_") or c == "yy")}
            rec.update({f"b_{i}": float(coef[i]) for i in range(k)})
            rec["n"] = n
            out.append(rec)
        return pd.DataFrame(out)
    return solve


def fit_ols(df: DataFrame, features: list[str], target: str, group: list[str] | None = None) -> DataFrame:
    """Least-squares coefficients per group: ``b_0`` (intercept) and ``b_1..b_k``.

    Returns one row per group (or one row) with ``n`` and the coefficients.
    """
    group = group or []
    return solve_stats(gram_stats(df, features, target, group), len(features), group)


def sum_stats(stats: DataFrame, k: int, group: list[str]) -> DataFrame:
    """Add up sufficient statistics (for example of several seasons) per group."""
    cols = ["n"] + [f"xx_{i}_{j}" for i in range(k + 1) for j in range(i, k + 1)] + \
        [f"xy_{i}" for i in range(k + 1)] + ["yy"]
    return stats.groupBy(*group).agg(*[F.sum(c).alias(c) for c in cols])


def solve_stats(stats: DataFrame, n_features: int, group: list[str] | None = None) -> DataFrame:
    """Solve the normal equations of each row of sufficient statistics."""
    group = group or []
    k = n_features + 1
    key_fields = [f"{g} {stats.schema[g].dataType.simpleString()}" for g in group]
    schema = ", ".join(key_fields + ["n bigint"] + [f"b_{i} double" for i in range(k)])
    if not group:
        stats = stats.withColumn("_g", F.lit(0))
        return stats.groupBy("_g").applyInPandas(_solve(k), schema + ", _g int").drop("_g")
    return stats.groupBy(*group).applyInPandas(_solve(k), schema)


def predict_expr(features: list[str], coef_prefix: str = "b_") -> Column:
    """b_0 + Σ b_i × feature_i; NULL when any feature is NULL."""
    total = F.col(coef_prefix + "0")
    for i, f in enumerate(features, start=1):
        total = total + F.col(coef_prefix + str(i)) * F.col(f).cast("double")
    return total
