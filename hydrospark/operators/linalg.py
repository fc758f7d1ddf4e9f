"""Distributed Gram aggregates for small dense models.

Least squares, ridge and principal components over p features need only the
p x p cross-product matrix, the feature sums and the feature-target
products. One aggregation pass computes them on the executors (map-side
partial sums, one small row per partition); only the p x p result reaches
the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram(df: DataFrame, features: Sequence[str], target: str | None = None) -> dict:
    """n, feature sums, X'X, and (with a target) X'y, sum y and y'y as NumPy arrays."""
    p = len(features)
    aggs = [F.count("*").alias("n")]
    aggs += [F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(features)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"g{i}_{j}")
             for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    if target:
        aggs += [F.sum(F.col(c) * F.col(target)).alias(f"t{i}") for i, c in enumerate(features)]
        aggs += [F.sum(target).alias("sy"), F.sum(F.col(target) * F.col(target)).alias("yy")]
    r = df.agg(*aggs).first().asDict()
    n = int(r["n"])
    s = np.array([r[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = r[f"g{i}_{j}"] or 0.0
    out = {"n": n, "sum": s, "xtx": g}
    if target:
        out["xty"] = np.array([r[f"t{i}"] or 0.0 for i in range(p)], dtype=float)
        out["sy"] = float(r["sy"] or 0.0)
        out["yy"] = float(r["yy"] or 0.0)
    return out


def covariance(g: dict) -> np.ndarray:
    """Population covariance of the features from a Gram aggregate."""
    n = g["n"]
    mu = g["sum"] / n
    return g["xtx"] / n - np.outer(mu, mu)


def least_squares(g: dict, ridge: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and slopes minimizing SSE + ridge * |slopes|^2 (intercept free).

    Works on centred cross products; with ``ridge`` = 0 and a singular system
    the minimum-norm solution is returned (pseudo-inverse).
    """
    n = g["n"]
    mu = g["sum"] / n
    my = g["sy"] / n
    sxx = g["xtx"] - n * np.outer(mu, mu)
    sxy = g["xty"] - n * mu * my
    a = sxx + ridge * np.eye(len(mu))
    b = np.linalg.pinv(a) @ sxy if ridge == 0 else np.linalg.solve(a, sxy)
    return float(my - mu @ b), b


def linear_expr(cols: Sequence[str], coefs: Sequence[float], intercept: float = 0.0):
    """Native expression intercept + sum coef_i * col_i."""
    e = F.lit(float(intercept))
    for c, b in zip(cols, coefs):
        e = e + F.lit(float(b)) * F.col(c)
    return e


def centred_gram(df: DataFrame, features: Sequence[str], targets: Sequence[str]) -> dict:
    """n, means and centred cross products of features and targets, computed
    in the JVM: MLlib's correlation (a tree aggregate of the Gramian) and
    column summaries, two passes for any number of columns. Constant columns
    have zero cross products."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    cols = list(features) + list(targets)
    v = VectorAssembler(inputCols=cols, outputCol="_v").transform(df.select(*cols)).select("_v")
    st = v.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("_v")).alias("s")).first()["s"]
    n = int(st["count"])
    if n < 2:
        raise ValueError("too few rows to fit")
    mean = st["mean"].toArray()
    sd = np.sqrt(np.maximum(st["variance"].toArray(), 0.0))
    corr = Correlation.corr(v, "_v").first()[0].toArray()
    corr = np.nan_to_num(corr, nan=0.0)
    cov = corr * np.outer(sd, sd)
    p = len(features)
    return {"n": n, "mean": mean, "sxx": (n - 1) * cov[:p, :p], "sxy": (n - 1) * cov[:p, p:]}


def solve_ridge(g: dict, p: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and slopes minimizing SSE / (2n) + ridge / 2 * |slopes|^2 per target."""
    n = g["n"]
    b = np.linalg.solve(g["sxx"] + ridge * n * np.eye(p), g["sxy"])
    return g["mean"][p:] - g["mean"][:p] @ b, b


def multi_least_squares(df: DataFrame, features: Sequence[str], targets: Sequence[str],
                        ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts (t,) and slopes (p, t) of one ridge fit per target from one centred Gram."""
    return solve_ridge(centred_gram(df, features, targets), len(features), ridge)
