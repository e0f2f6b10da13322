"""Per-group statistics: correlation, straight-line trend, multiple regression.

All heavy lifting is aggregation (partial aggregates before the shuffle).
Only the regression's final solve touches Python: one row of centred
cross-products per group, solved with numpy inside ``applyInPandas``, so the
Python side sees a handful of numbers per group, never the group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def correlation(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per group, with the row count ``n``.

    NULL when n < 2 or either column is constant.  Constancy is told by the
    extremes: merging partial moments can leave a constant column with a tiny
    deviation above 0.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
        (F.min(x) < F.max(x)).alias("_vx"),
        (F.min(y) < F.max(y)).alias("_vy"),
    ).select(
        *keys, "n",
        F.when((F.col("n") >= 2) & F.col("_vx") & F.col("_vy") & (F.col("_sx") > 0) & (F.col("_sy") > 0),
               F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("correlation"),
    )


def linear_trend(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares slope of ``y`` on ``x`` per group, and the group means.

    Returns keys, ``n``, ``slope``, ``mean_x``, ``mean_y``; evaluating the
    line at a point as ``mean_y + slope * (x0 - mean_x)`` avoids the large
    cancellation of an intercept at x = 0.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
    )


def _solve_group(regressors: list[str], key_names: list[str], min_rows: int):
    k = len(regressors)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["_n"])
            coefs: list[float | None] = [None] * (k + 1)
            if n >= min_rows:
                sxx = np.array([[row[f"_c_{i}_{j}"] for j in range(k)] for i in range(k)], dtype=float)
                sxy = np.array([row[f"_c_{i}_y"] for i in range(k)], dtype=float)
                scale = np.sqrt(np.diag(sxx))
                if np.all(scale > 0):
                    corr = sxx / np.outer(scale, scale)
                    if np.linalg.matrix_rank(corr, tol=1e-9) == k:
                        beta = np.linalg.solve(sxx, sxy)
                        means = np.array([row[f"_m_{i}"] for i in range(k)], dtype=float)
                        intercept = float(row["_m_y"] - means @ beta)
                        coefs = [intercept, *[float(b) for b in beta]]
            for term, coef in zip(["intercept", *regressors], coefs):
                out.append({**{c: row[c] for c in key_names}, "term": term, "n": n, "coefficient": coef})
        return pd.DataFrame(out, columns=[*key_names, "term", "n", "coefficient"])

    return solve


def least_squares(df: DataFrame, keys: Sequence[str], y: str, regressors: Sequence[str],
                  min_rows: int | None = None) -> DataFrame:
    """Ordinary least squares of ``y`` on ``regressors`` with an intercept, per group.

    One row per (group, term) with term 'intercept' or a regressor name:
    ``n`` and ``coefficient``; the coefficient is NULL when the group has
    fewer than ``min_rows`` rows (default: number of terms + 1) or the
    regressors are linearly dependent (a constant regressor included).

    Two aggregation passes: group means, then centred cross-products, which
    keeps the normal equations well conditioned for large raw values.
    """
    keys, regressors = list(keys), list(regressors)
    k = len(regressors)
    min_rows = min_rows if min_rows is not None else k + 2
    data = df.select(*keys, F.col(y).cast("double").alias("_y"),
                     *[F.col(r).cast("double").alias(f"_x{i}") for i, r in enumerate(regressors)])
    means = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_m_y"),
        *[F.avg(f"_x{i}").alias(f"_m_{i}") for i in range(k)],
    )
    centred = data.join(means, keys).select(
        *keys, "_n", "_m_y", *[f"_m_{i}" for i in range(k)],
        (F.col("_y") - F.col("_m_y")).alias("_dy"),
        *[(F.col(f"_x{i}") - F.col(f"_m_{i}")).alias(f"_dx{i}") for i in range(k)],
    )
    sums = centred.groupBy(*keys, "_n", "_m_y", *[f"_m_{i}" for i in range(k)]).agg(
        *[F.sum(F.col(f"_dx{i}") * F.col(f"_dx{j}")).alias(f"_c_{i}_{j}") for i in range(k) for j in range(k)],
        *[F.sum(F.col(f"_dx{i}") * F.col("_dy")).alias(f"_c_{i}_y") for i in range(k)],
    )
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([*[T.StructField(f.name, f.dataType, True) for f in key_fields],
                           T.StructField("term", T.StringType(), False),
                           T.StructField("n", T.LongType(), False),
                           T.StructField("coefficient", T.DoubleType(), True)])
    return sums.groupBy(*keys).applyInPandas(_solve_group(regressors, keys, min_rows), schema)


def within_effects(df: DataFrame, key: str, unit: str, period: str, y: str, regressors: Sequence[str]) -> DataFrame:
    """Least squares of ``y`` on ``regressors`` with an intercept for each ``unit``
    and each ``period``, per value of ``key``.

    One row per (key, term): ``n`` rows, ``units`` and the ``coefficient``, which
    is NULL for all terms unless the rows determine every one.  A group has a row
    for each unit and period, and is solved in one task: use it where that number
    doesn't grow with the data.
    """
    names = list(regressors)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        columns = pd.concat([rows[[*names, y]].astype(float), pd.get_dummies(rows[period], dtype=float)], axis=1)
        # What units have in common with their own mean goes first, then what periods explain.
        inner = (columns - columns.groupby(rows[unit]).transform("mean")).to_numpy()
        moves, periods = inner[:, :len(names) + 1], inner[:, len(names) + 1:]
        left = moves - periods @ np.linalg.lstsq(periods, moves, rcond=1e-10)[0]
        x, before = left[:, :-1], np.linalg.norm(moves[:, :-1], axis=0)
        size = np.linalg.norm(x, axis=0)
        coefficients: Sequence[float | None] = [None] * len(names)
        if (size > 1e-9 * before).all() and np.linalg.matrix_rank(x / size, tol=1e-7) == len(names):
            coefficients = np.linalg.lstsq(x / size, left[:, -1], rcond=None)[0] / size
        return pd.DataFrame({key: rows[key].iloc[0], "term": names, "n": len(rows), "units": rows[unit].nunique(),
                             "coefficient": pd.array(coefficients, dtype="Float64")})

    schema = T.StructType([df.schema[key], *T.StructType.fromDDL("term string, n long, units long, coefficient double")])
    return df.select(key, unit, period, y, *names).groupBy(key).applyInPandas(solve, schema)
