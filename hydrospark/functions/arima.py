"""Seasonal ARIMA by Hannan-Rissanen regression, for one short series.

Fitting is two least-squares stages (a long autoregression gives innovation
estimates, then y is regressed on its own lags and lagged innovations), so no
iterative optimizer is needed. Moving-average coefficients are close to, not
equal to, maximum-likelihood ones. Multiplicative seasonal terms enter as
their expanded lags (1..p, s..Ps and the cross lags), each with a free
coefficient.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def _lags(order: int, seasonal: int, period: int) -> list[int]:
    base = list(range(0, order + 1))
    seas = [period * j for j in range(0, seasonal + 1)]
    return sorted({a + b for a in base for b in seas} - {0})


@dataclass
class ArimaFit:
    order: tuple[int, int, int]
    seasonal: tuple[int, int, int, int]
    ar_lags: list[int]
    ma_lags: list[int]
    const: float
    ar: np.ndarray
    ma: np.ndarray
    sigma2: float
    nobs: int
    aic: float
    z: np.ndarray        # the differenced series
    resid: np.ndarray    # innovations on the differenced series
    x: np.ndarray        # the original series


def difference(x: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    z = np.asarray(x, dtype=float)
    for _ in range(D):
        z = z[s:] - z[:-s]
    for _ in range(d):
        z = np.diff(z)
    return z


def fit(x, order=(1, 0, 0), seasonal=(0, 0, 0, 0), first: int = 0) -> ArimaFit:
    """Fit (p, d, q) x (P, D, Q, s) to ``x``; raises ValueError when too short.

    Values before position ``first`` only serve as history, so that several
    orders can be fitted to, and scored on, the same values.
    """
    p, d, q = order
    P, D, Q, s = seasonal
    s = s or 1
    x = np.asarray(x, dtype=float)
    z = difference(x, d, D, s)
    ar_lags = _lags(p, P, s)
    ma_lags = _lags(q, Q, s)
    n = len(z)
    long_ar = min(max(ar_lags + ma_lags + [1]) + 4, max(1, n // 4))
    need = max(ar_lags + ma_lags + [0]) + long_ar + len(ar_lags) + len(ma_lags) + 3
    if n < need:
        raise ValueError("series too short for this order")
    e = np.zeros(n)
    if ma_lags:
        X = np.column_stack([np.ones(n - long_ar)] + [z[long_ar - k: n - k] for k in range(1, long_ar + 1)])
        beta, *_ = np.linalg.lstsq(X, z[long_ar:], rcond=None)
        e[long_ar:] = z[long_ar:] - X @ beta
    start = max(max(ar_lags + ma_lags + [0]) + (long_ar if ma_lags else 0), first - (len(x) - n))
    if n - start <= len(ar_lags) + len(ma_lags) + 1:
        raise ValueError("series too short for this order")
    cols = [np.ones(n - start)]
    cols += [z[start - k: n - k] for k in ar_lags]
    cols += [e[start - k: n - k] for k in ma_lags]
    X = np.column_stack(cols)
    y = z[start:]
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = np.zeros(n)
    resid[start:] = y - X @ beta
    m = len(y)
    sigma2 = float(resid[start:] @ resid[start:] / m)
    k = X.shape[1] + 1
    aic = m * math.log(sigma2) + 2 * k if sigma2 > 0 else float("-inf")
    return ArimaFit(order, (P, D, Q, s), ar_lags, ma_lags, float(beta[0]), beta[1:1 + len(ar_lags)],
                    beta[1 + len(ar_lags):], sigma2, m, aic, z, resid, x)


def forecast(f: ArimaFit, steps: int) -> np.ndarray:
    """Point forecasts of the original series ``steps`` ahead (future shocks 0)."""
    z = list(f.z)
    e = list(f.resid)
    for _ in range(steps):
        v = f.const
        v += sum(c * z[-k] for c, k in zip(f.ar, f.ar_lags))
        v += sum(c * e[-k] for c, k in zip(f.ma, f.ma_lags))
        z.append(v)
        e.append(0.0)
    zf = np.array(z[len(f.z):])
    _, d, _ = f.order
    _, D, _, s = f.seasonal
    return integrate(f.x, zf, d, D, s)


def integrate(x: np.ndarray, zf: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    """Undo ``d`` plain and ``D`` seasonal differences of future values ``zf``."""
    # Histories of each differencing level, innermost (seasonal) first.
    levels = [np.asarray(x, dtype=float)]
    for _ in range(D):
        levels.append(levels[-1][s:] - levels[-1][:-s])
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    fut = np.asarray(zf, dtype=float)
    for i in range(d):
        hist = levels[-2 - i]
        fut = hist[-1] + np.cumsum(fut)
    for j in range(D):
        hist = list(levels[D - 1 - j])
        out = []
        for v in fut:
            val = v + hist[-s]
            hist.append(val)
            out.append(val)
        fut = np.array(out)
    return fut
