"""Time-series statistics of each basin's monthly flow (and its daily
variables): autocorrelation, partial autocorrelation, classical and LOESS
decompositions, periodogram, unit-root and normality tests.

Autocorrelation and the classical decomposition are plain window and
aggregate plans. The rest need a whole series at once (Fourier transform,
regressions, sorting for the normality test), so Spark groups one series per
call of an ``applyInPandas`` function; a series is one basin's record (a few
hundred months, or its days for the normality test), bounded by record length
however many basins there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions import timeseries as ts
from hydrospark.plans.basins import basin_days
from hydrospark.plans.drought import monthly_basin_flow

MAX_LAG = 40


def _positions(m: DataFrame) -> DataFrame:
    w = Window.partitionBy("basin_id").orderBy("month")
    return m.withColumn("pos", F.row_number().over(w) - 1).withColumn(
        "n", F.count("*").over(Window.partitionBy("basin_id")))


def acf(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """acf_k = c_k / c_0 with c_k = sum (x_t - m)(x_{t+k} - m) / n, lags 0..min(40, n-1)."""
    m = _positions(monthly_basin_flow(spark, data_dir))
    m = m.withColumn("d", F.col("monthly_flow") - F.avg("monthly_flow").over(Window.partitionBy("basin_id")))
    w = Window.partitionBy("basin_id").orderBy("pos")
    x = m.select("basin_id", "n", "d", *[F.lead("d", k).over(w).alias(f"_l{k}") for k in range(max_lag + 1)])
    x = x.select("basin_id", "n", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), (F.col("d") * F.col(f"_l{k}")).alias("p")) for k in range(max_lag + 1)]))
        .alias("e")).select("basin_id", "n", "e.lag", "e.p")
    c = x.groupBy("basin_id", "lag").agg(F.sum("p").alias("c"), F.first("n").alias("n"))
    c0 = c.filter(F.col("lag") == 0).select("basin_id", F.col("c").alias("c0"))
    c = c.join(c0, "basin_id").filter((F.col("c0") != 0) & (F.col("lag") <= F.col("n") - 1))
    return c.select("basin_id", F.col("lag").cast("int"), (F.col("c") / F.col("c0")).alias("acf"))


def _series_frames(spark, data_dir) -> DataFrame:
    return monthly_basin_flow(spark, data_dir).select("basin_id", "month", "monthly_flow")


def _pacf_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf.sort_values("month")["monthly_flow"].to_numpy(dtype=float)
    n = len(x)
    d = x - x.mean()
    c0 = d @ d / n
    nl = min(MAX_LAG, n // 2 - 1)
    if c0 == 0 or nl < 0:
        return pd.DataFrame({"basin_id": [], "lag": [], "pacf": []})
    r = np.array([d[: n - k] @ d[k:] / n / c0 for k in range(nl + 1)])
    p = ts.yule_walker_pacf(r, nl)
    return pd.DataFrame({"basin_id": pdf["basin_id"].iloc[0], "lag": np.arange(nl + 1, dtype="int32"), "pacf": p})


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation by Yule-Walker (Levinson-Durbin) on the biased
    autocovariance, lags 0..min(40, n // 2 - 1)."""
    return _series_frames(spark, data_dir).groupBy("basin_id").applyInPandas(
        _pacf_fn, "basin_id string, lag int, pacf double")


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 12) -> DataFrame:
    """Additive decomposition: centred 2x12 moving-average trend, phase-mean
    seasonal (centred to mean zero) and residual; basins with >= 24 months."""
    m = _positions(monthly_basin_flow(spark, data_dir)).filter(F.col("n") >= 2 * period)
    half = period // 2
    w = Window.partitionBy("basin_id").orderBy("pos")
    fr = w.rowsBetween(-half, half)
    x = F.col("monthly_flow")
    trend = (F.sum(x).over(fr) - 0.5 * F.first(x).over(fr) - 0.5 * F.last(x).over(fr)) / period
    full = (F.col("pos") >= half) & (F.col("pos") <= F.col("n") - 1 - half)
    m = m.withColumn("trend", F.when(full, trend)).withColumn("phase", F.col("pos") % period)
    ph = (m.groupBy("basin_id", "phase").agg(F.avg(x - F.col("trend")).alias("pm")))
    ph = ph.withColumn("seasonal", F.col("pm") - F.avg("pm").over(Window.partitionBy("basin_id")))
    j = m.join(ph.select("basin_id", "phase", "seasonal"), ["basin_id", "phase"])
    return j.select("basin_id", "month", x.alias("observed"), "trend", "seasonal",
                    (x - F.col("trend") - F.col("seasonal")).alias("residual"))


def _stl_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month")
    x = pdf["monthly_flow"].to_numpy(dtype=float)
    if len(x) < 24:
        return pdf.iloc[0:0].assign(trend=[], seasonal=[], residual=[]).rename(
            columns={"monthly_flow": "observed"})
    t, s, r = ts.stl(x, 12)
    return pd.DataFrame({"basin_id": pdf["basin_id"].to_numpy(), "month": pdf["month"].to_numpy(),
                         "observed": x, "trend": t, "seasonal": s, "residual": r})


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS seasonal-trend decomposition (period 12, seasonal span 7) of each
    basin's monthly flow with at least 24 months."""
    return _series_frames(spark, data_dir).groupBy("basin_id").applyInPandas(
        _stl_fn, "basin_id string, month date, observed double, trend double, seasonal double, residual double")


def _periodogram_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf.sort_values("month")["monthly_flow"].to_numpy(dtype=float)
    n = len(x)
    if n < 4:
        return pd.DataFrame(columns=["basin_id", "k", "frequency", "period_months", "magnitude", "is_dominant"])
    mag = ts.periodogram(x)
    k = np.arange(len(mag))
    dom = 1 + int(np.argmax(mag[1:])) if len(mag) > 1 else -1
    with np.errstate(divide="ignore"):
        period = np.where(k > 0, n / np.maximum(k, 1), np.nan)
    return pd.DataFrame({"basin_id": pdf["basin_id"].iloc[0], "k": k.astype("int32"), "frequency": k / n,
                         "period_months": period, "magnitude": mag, "is_dominant": k == dom})


def periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """|DFT| of monthly flow for k = 0..n//2 - 1 and the dominant bin (k >= 1)."""
    return _series_frames(spark, data_dir).groupBy("basin_id").applyInPandas(
        _periodogram_fn, "basin_id string, k int, frequency double, period_months double, magnitude double, "
                         "is_dominant boolean")


def _adf_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf.sort_values("month")["monthly_flow"].to_numpy(dtype=float)
    r = ts.adf_test(x) if len(x) >= 8 else {"lags": None, "nobs": None, "adf_stat": None, "p_value": None,
                                           "crit_5pct": None}
    stat = r["p_value"] is not None and r["p_value"] < 0.05
    return pd.DataFrame({"basin_id": [pdf["basin_id"].iloc[0]], "n": [len(x)], "lags": [r["lags"]],
                         "nobs": [r["nobs"]], "adf_stat": [r["adf_stat"]], "p_value": [r["p_value"]],
                         "crit_5pct": [r["crit_5pct"]], "stationary": [bool(stat)]})


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test with a constant on each basin's monthly flow, AIC lag choice up
    to 12 (n/100)^(1/4), MacKinnon p-value; stationary when p < 0.05."""
    return _series_frames(spark, data_dir).groupBy("basin_id").applyInPandas(
        _adf_fn, "basin_id string, n long, lags int, nobs int, adf_stat double, p_value double, "
                 "crit_5pct double, stationary boolean")


NORMALITY_VARIABLES = ["prcp_mm", "tmax_c", "tmin_c", "streamflow_cfs"]


def _sw_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["x"].dropna().to_numpy(dtype=float)
    x = x[~np.isnan(x)]
    w, p = ts.shapiro_wilk(x)
    return pd.DataFrame({"basin_id": [pdf["basin_id"].iloc[0]], "variable": [pdf["variable"].iloc[0]],
                         "n": [len(x)], "w": [w], "p_value": [p],
                         "normal_5pct": [None if p is None else bool(p >= 0.05)]})


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W and p-value per basin and daily variable (Royston's
    approximation); normal_5pct when p >= 0.05."""
    b = basin_days(spark, data_dir)
    long = b.select("basin_id", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("x")) for v in NORMALITY_VARIABLES])).alias("v"))
    long = long.select("basin_id", "v.variable", "v.x").filter(F.col("x").isNotNull())
    return long.groupBy("basin_id", "variable").applyInPandas(
        _sw_fn, "basin_id string, variable string, n long, w double, p_value double, normal_5pct boolean")


# Reference SQL (DuckDB) for the plain plans, used by the test suite.

_MONTHLY = """
b AS (
  SELECT DISTINCT basin_id, date, CASE WHEN streamflow_cfs IS NULL OR isnan(streamflow_cfs)
                                          OR streamflow_cfs < 0 THEN NULL ELSE streamflow_cfs END AS q
  FROM basin_daily
),
m AS (
  SELECT basin_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(q) AS x
  FROM b WHERE q IS NOT NULL GROUP BY ALL
),
p AS (
  SELECT *, row_number() OVER (PARTITION BY basin_id ORDER BY month) - 1 AS pos,
         count(*) OVER (PARTITION BY basin_id) AS n, x - avg(x) OVER (PARTITION BY basin_id) AS d
  FROM m
)"""

ACF_SQL = f"""WITH {_MONTHLY.strip()},
lg AS (SELECT unnest(range(0, 41)) AS lag),
c AS (
  SELECT a.basin_id, lg.lag, sum(a.d * b.d) AS c, any_value(a.n) AS n
  FROM p a CROSS JOIN lg JOIN p b ON b.basin_id = a.basin_id AND b.pos = a.pos + lg.lag
  GROUP BY 1, 2
),
c0 AS (SELECT basin_id, c AS c0 FROM c WHERE lag = 0)
SELECT c.basin_id, CAST(c.lag AS INTEGER) AS lag, c.c / c0.c0 AS acf
FROM c JOIN c0 USING (basin_id) WHERE c0.c0 <> 0 AND c.lag <= c.n - 1"""

SEASONAL_DECOMPOSE_SQL = f"""WITH {_MONTHLY.strip()},
t AS (
  SELECT *, CASE WHEN pos >= 6 AND pos <= n - 7 THEN
           (sum(x) OVER w - 0.5 * first(x) OVER w - 0.5 * last(x) OVER w) / 12 END AS trend,
         pos % 12 AS phase
  FROM p WHERE n >= 24
  WINDOW w AS (PARTITION BY basin_id ORDER BY pos ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
ph AS (SELECT basin_id, phase, avg(x - trend) AS pm FROM t GROUP BY 1, 2),
s AS (SELECT basin_id, phase, pm - avg(pm) OVER (PARTITION BY basin_id) AS seasonal FROM ph)
SELECT t.basin_id, t.month, t.x AS observed, t.trend, s.seasonal, t.x - t.trend - s.seasonal AS residual
FROM t JOIN s USING (basin_id, phase)"""

PERIODOGRAM_SQL = f"""WITH {_MONTHLY.strip()},
k AS (SELECT basin_id, unnest(range(0, CAST(any_value(n) // 2 AS BIGINT))) AS k, any_value(n) AS n
      FROM p GROUP BY 1),
f AS (
  SELECT k.basin_id, k.k, k.n, sqrt(pow(sum(p.x * cos(2 * pi() * k.k * p.pos / k.n)), 2)
                               + pow(sum(p.x * sin(2 * pi() * k.k * p.pos / k.n)), 2)) AS magnitude
  FROM k JOIN p USING (basin_id) WHERE k.n >= 4 GROUP BY 1, 2, 3
),
d AS (SELECT basin_id, arg_max(k, magnitude) AS dk FROM f WHERE k >= 1 GROUP BY 1)
SELECT f.basin_id, CAST(f.k AS INTEGER) AS k, f.k / f.n AS frequency,
       CASE WHEN f.k > 0 THEN f.n / f.k END AS period_months, f.magnitude, f.k = d.dk AS is_dominant
FROM f LEFT JOIN d USING (basin_id)"""
