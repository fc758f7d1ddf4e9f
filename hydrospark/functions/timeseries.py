"""Per-series numeric routines run inside ``applyInPandas`` tasks.

Each function takes one short series (a basin's monthly flow: one value per
month of record, a few hundred values) as a NumPy array. Spark groups the
series and spreads them over tasks; nothing here sees more than one series.
"""

from __future__ import annotations

import math

import numpy as np

from hydrospark.functions.distributions import normal_sf


def yule_walker_pacf(acf: np.ndarray, nlags: int) -> np.ndarray:
    """Partial autocorrelations 0..nlags from autocorrelations by Levinson-Durbin."""
    out = np.zeros(nlags + 1)
    out[0] = 1.0
    phi = np.zeros(0)
    v = 1.0
    for k in range(1, nlags + 1):
        num = acf[k] - (phi @ acf[1:k][::-1] if k > 1 else 0.0)
        a = num / v if v != 0 else np.nan
        phi = np.concatenate([phi - a * phi[::-1], [a]])
        v = v * (1 - a * a)
        out[k] = a
    return out


def periodogram(x: np.ndarray) -> np.ndarray:
    """Magnitudes |X_k| of the discrete Fourier transform for k = 0..n//2 - 1."""
    n = len(x)
    return np.abs(np.fft.fft(x))[: n // 2]


# MacKinnon (1994) response surface for the p-value of the Dickey-Fuller tau
# statistic with a constant and one series: tau limits, the switch point, and
# polynomial coefficients (lowest power first) below and above it.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
# MacKinnon (2010) critical values with a constant: b0 + b1/T + b2/T^2 + b3/T^3 for 1, 5 and 10 percent.
ADF_CRITICAL = {"1%": [-3.43035, -6.5393, -16.786, -79.433], "5%": [-2.86154, -2.8903, -4.234, -40.040],
                "10%": [-2.56677, -1.5384, -2.809, 0.0]}


def _normal_cdf(z: float) -> float:
    return 1.0 - normal_sf(z)


def adf_pvalue(tau: float) -> float:
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if tau <= ADF_TAU_STAR else ADF_LARGE_P
    return _normal_cdf(sum(c * tau ** i for i, c in enumerate(coefs)))


def adf_critical(nobs: int) -> dict[str, float]:
    return {k: b[0] + b[1] / nobs + b[2] / nobs ** 2 + b[3] / nobs ** 3 for k, b in ADF_CRITICAL.items()}


def _ols(y: np.ndarray, X: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    ssr = float(resid @ resid)
    return beta, ssr, n, k


def adf_test(x: np.ndarray, maxlag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant; the lag is chosen by AIC
    over 0..maxlag on a common sample, then refitted on all usable rows."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if maxlag is None:
        maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = max(0, min(maxlag, n // 2 - 2))
    dx = np.diff(x)

    def design(p: int, start: int):
        """Rows t >= start of: diff, [level before, 1, p lagged diffs]."""
        y = dx[start:]
        cols = [x[start: n - 1], np.ones(len(y))]
        cols += [dx[start - i: n - 1 - i] for i in range(1, p + 1)]
        return y, np.column_stack(cols)

    best = None
    for p in range(maxlag + 1):
        y, X = design(p, maxlag)
        if len(y) <= X.shape[1] + 1:
            continue
        _, ssr, m, k = _ols(y, X)
        if ssr <= 0:
            continue
        aic = m * math.log(ssr / m) + 2 * k
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return {"lags": None, "nobs": None, "adf_stat": None, "p_value": None, "crit_5pct": None}
    p = best[1]
    y, X = design(p, p)
    beta, ssr, m, k = _ols(y, X)
    sigma2 = ssr / (m - k)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else float("nan")
    tau = beta[0] / se if se and not math.isnan(se) else float("nan")
    pv = adf_pvalue(tau) if not math.isnan(tau) else None
    return {"lags": p, "nobs": m, "adf_stat": tau, "p_value": pv, "crit_5pct": adf_critical(m)["5%"]}


def _inv_normal(p: np.ndarray) -> np.ndarray:
    # Acklam's rational approximation refined by one Halley step against erfc.
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
         -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
         -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
         4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    p = np.asarray(p, dtype=float)
    out = np.empty_like(p)
    lo, hi = p < 0.02425, p > 1 - 0.02425
    mid = ~(lo | hi)
    q = p[mid] - 0.5
    r = q * q
    out[mid] = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
               (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    for mask, sign, pp in ((lo, 1.0, p[lo]), (hi, -1.0, 1 - p[hi])):
        q = np.sqrt(-2 * np.log(pp))
        out[mask] = sign * (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    erfc = np.vectorize(math.erfc)
    e = 0.5 * erfc(-out / math.sqrt(2)) - p
    u = e * math.sqrt(2 * math.pi) * np.exp(out * out / 2)
    return out - u / (1 + out * u / 2)


def shapiro_wilk(x: np.ndarray) -> tuple[float | None, float | None]:
    """Shapiro-Wilk W and p-value by Royston's (1995) approximations, 3 <= n."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    if n < 3 or x[-1] - x[0] == 0:
        return None, None
    i = np.arange(1, n + 1)
    m = _inv_normal((i - 0.375) / (n + 0.25))
    mm = float(m @ m)
    c = m / math.sqrt(mm)
    u = 1.0 / math.sqrt(n)
    a = np.zeros(n)
    if n == 3:
        a[0], a[2] = -math.sqrt(0.5), math.sqrt(0.5)
    else:
        an = c[-1] + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
        if n > 5:
            an1 = (c[-2] + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4
                   - 3.582633 * u ** 5)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a[2:-2] = m[2:-2] / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a[1:-1] = m[1:-1] / math.sqrt(phi)
            a[-1], a[0] = an, -an
    w = float((a @ x) ** 2 / ((x - x.mean()) @ (x - x.mean())))
    w = min(w, 1.0)
    if n == 3:
        p = 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(p, 0.0)
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = -0.0006714 * n ** 3 + 0.025054 * n ** 2 - 0.39978 * n + 0.5440
        sigma = math.exp(-0.0020322 * n ** 3 + 0.062767 * n ** 2 - 0.77857 * n + 1.3822)
        arg = gamma - math.log(1 - w)
        z = (-math.log(arg) - mu) / sigma if arg > 0 else float("inf")
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln ** 3 - 0.083751 * ln ** 2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln ** 2 - 0.082676 * ln - 0.4803)
        z = (math.log(1 - w) - mu) / sigma
    return w, normal_sf(z)


def _loess(y: np.ndarray, span: int, weights: np.ndarray | None = None, degree: int = 1, beyond: int = 0) -> np.ndarray:
    """Local linear LOESS with tricube weights over ``span`` nearest points, also at ``beyond`` places before and after."""
    n = len(y)
    t = np.arange(n, dtype=float)
    span = max(min(span, n), degree + 2)
    out = np.empty(n + 2 * beyond)
    w_rob = np.ones(n) if weights is None else weights
    for i in range(-beyond, n + beyond):
        d = np.abs(t - i)
        h = np.partition(d, span - 1)[span - 1]
        h = max(h, 1e-12) * (1.0 if span < n else (span / n))
        w = np.clip(1 - (d / (h * 1.000001)) ** 3, 0, None) ** 3 * w_rob
        if w.sum() <= 0:
            out[i + beyond] = y[min(max(i, 0), n - 1)]
            continue
        X = np.column_stack([np.ones(n), t - i])
        W = w[:, None]
        beta = np.linalg.lstsq(X * np.sqrt(W), y * np.sqrt(w), rcond=None)[0]
        out[i + beyond] = beta[0]
    return out


def _odd(v: int) -> int:
    return v if v % 2 else v + 1


def stl(x: np.ndarray, period: int = 12, seasonal: int = 7, inner: int = 2, outer: int = 0):
    """Seasonal-trend decomposition by LOESS (Cleveland et al., 1990).

    Returns (trend, seasonal, residual). Spans follow the paper's defaults:
    low-pass ``_odd(period)``, trend ``_odd(ceil(1.5 period / (1 - 1.5 / seasonal)))``.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    n_s = _odd(seasonal)
    n_l = _odd(period)
    n_t = _odd(int(math.ceil(1.5 * period / (1 - 1.5 / n_s))))
    trend = np.zeros(n)
    season = np.zeros(n)
    rob = np.ones(n)
    for _ in range(outer + 1):
        for _ in range(inner):
            detr = x - trend
            # Each cycle is smoothed and extended by one period at both ends, so that the averages below need no padding.
            cycle = np.zeros(n + 2 * period)
            for p in range(min(period, n)):
                part, w = detr[p::period], rob[p::period]
                cycle[p::period][:len(part) + 2] = (_loess(part, n_s, w, beyond=1) if len(part) > 2
                                                    else np.concatenate([part[:1], part, part[-1:]]))
            # Low-pass filter of the cycle: moving averages of period, period and 3, then LOESS.
            lp = cycle
            for width in (period, period, 3):
                lp = np.convolve(lp, np.ones(width) / width, mode="valid")
            season = cycle[period:period + n] - _loess(lp, n_l)
            trend = _loess(x - season, n_t, rob)
        resid = x - trend - season
        h = 6 * np.median(np.abs(resid))
        rob = np.clip(1 - (np.abs(resid) / h) ** 2, 0, None) ** 2 if h > 0 else np.ones(n)
    return trend, season, x - trend - season
