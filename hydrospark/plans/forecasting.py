"""Per-basin series forecasts: ARIMA, seasonal ARIMA, order selection, trend
plus Fourier seasonality, a random forest on lagged values and a
walk-forward backtest.

Series models fit one basin's series per ``applyInPandas`` call (a few
hundred months, or a record of days), so the work spreads over basins. The
random forest is one MLlib model trained on every basin's lag windows at
once; its 30-step recursion runs as 30 small distributed predictions.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions import arima
from hydrospark.plans.basins import basin_days
from hydrospark.plans.drought import monthly_basin_flow

HORIZON = 30
FORECAST_SCHEMA = "basin_id string, model string, step int, month date, forecast double"


def _monthly(spark, data_dir) -> DataFrame:
    return monthly_basin_flow(spark, data_dir).select("basin_id", "month", "monthly_flow")


def _future_months(last, steps: int) -> list:
    return list(pd.date_range(pd.Timestamp(last) + pd.offsets.MonthBegin(1), periods=steps, freq="MS").date)


def _forecast_frame(basin, model, last, values) -> pd.DataFrame:
    return pd.DataFrame({"basin_id": basin, "model": model, "step": np.arange(1, len(values) + 1, dtype="int32"),
                         "month": _future_months(last, len(values)), "forecast": values})


def _arima_fn(order, seasonal, name, steps):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        x = pdf["monthly_flow"].to_numpy(dtype=float)
        try:
            f = arima.fit(x, order, seasonal)
            vals = arima.forecast(f, steps)
        except (ValueError, np.linalg.LinAlgError):
            return pd.DataFrame(columns=["basin_id", "model", "step", "month", "forecast"])
        return _forecast_frame(pdf["basin_id"].iloc[0], name, pdf["month"].iloc[-1], vals)
    return fn


def arima_forecast(spark: SparkSession, data_dir: str, order=(1, 1, 1), steps: int = HORIZON) -> DataFrame:
    """ARIMA(1,1,1) of each basin's monthly flow, forecast ``steps`` months ahead."""
    return _monthly(spark, data_dir).groupBy("basin_id").applyInPandas(
        _arima_fn(order, (0, 0, 0, 0), f"arima{order}", steps), FORECAST_SCHEMA)


SARIMA_CONFIGS = [
    # (series, order, seasonal order)
    ("daily", (1, 0, 1), (2, 0, 2, 7)),
    ("monthly", (1, 1, 1), (1, 1, 1, 12)),
]


def _sarima_daily_fn(order, seasonal, steps):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = pdf["streamflow_cfs"].to_numpy(dtype=float)
        cols = ["basin_id", "series", "order", "step", "date", "forecast"]
        try:
            f = arima.fit(x, order, seasonal)
            vals = arima.forecast(f, steps)
        except (ValueError, np.linalg.LinAlgError):
            return pd.DataFrame(columns=cols)
        last = pd.Timestamp(pdf["date"].iloc[-1])
        return pd.DataFrame({"basin_id": pdf["basin_id"].iloc[0], "series": "daily", "order": f"{order}x{seasonal}",
                             "step": np.arange(1, steps + 1, dtype="int32"),
                             "date": list(pd.date_range(last + pd.Timedelta(days=1), periods=steps).date),
                             "forecast": vals})
    return fn


def sarima_forecast(spark: SparkSession, data_dir: str, steps: int = HORIZON) -> DataFrame:
    """Seasonal ARIMA forecasts: (1,0,1)x(2,0,2,7) on daily flow (valid days
    in date order) and (1,1,1)x(1,1,1,12) on monthly flow."""
    schema = "basin_id string, series string, order string, step int, date date, forecast double"
    (_, o1, s1), (_, o2, s2) = SARIMA_CONFIGS
    daily = basin_days(spark, data_dir).filter(F.col("streamflow_cfs").isNotNull()).select(
        "basin_id", "date", "streamflow_cfs")
    d = daily.groupBy("basin_id").applyInPandas(_sarima_daily_fn(o1, s1, steps), schema)
    m = _monthly(spark, data_dir).groupBy("basin_id").applyInPandas(
        _arima_fn(o2, s2, f"{o2}x{s2}", steps), FORECAST_SCHEMA)
    m = m.select("basin_id", F.lit("monthly").alias("series"), F.col("model").alias("order"), "step",
                 F.col("month").alias("date"), "forecast")
    return d.unionByName(m)


ORDER_GRID = list(itertools.product([0, 1, 2], [0, 1], [0, 1, 2]))
# First value that every order of the grid can be scored on: one difference, two lags and six for the shocks.
FIRST_SCORED = 9


def _select_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf.sort_values("month")["monthly_flow"].to_numpy(dtype=float)
    rows = []
    for p, d, q in ORDER_GRID:
        try:
            f = arima.fit(x, (p, d, q), first=FIRST_SCORED)
            if not np.isfinite(f.aic):
                continue
            rows.append((p, d, q, f.aic, f.nobs))
        except (ValueError, np.linalg.LinAlgError):
            continue
    out = pd.DataFrame(rows, columns=["p", "d", "q", "aic", "nobs"])
    out.insert(0, "basin_id", pdf["basin_id"].iloc[0])
    out["best"] = False
    if len(out):
        out.loc[out["aic"].idxmin(), "best"] = True
    return out.astype({"p": "int32", "d": "int32", "q": "int32"})


def select_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """AIC of ARIMA(p, d, q) for p, q in 0..2 and d in 0..1 per basin's monthly
    flow, all on the same months, failed fits skipped, and the lowest-AIC order flagged."""
    return _monthly(spark, data_dir).groupBy("basin_id").applyInPandas(
        _select_fn, "basin_id string, p int, d int, q int, aic double, nobs long, best boolean")


def _trend_design(t: np.ndarray, changepoints: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in changepoints]
    for k in range(1, order + 1):
        cols += [np.sin(2 * np.pi * k * t / period), np.cos(2 * np.pi * k * t / period)]
    return np.column_stack(cols)


def _trend_fn(steps, n_changepoints=10, order=3, ridge=1.0):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        x = pdf["monthly_flow"].to_numpy(dtype=float)
        n = len(x)
        if n < 2 * order + 4:
            return pd.DataFrame(columns=["basin_id", "model", "step", "month", "forecast"])
        t = np.arange(n, dtype=float)
        cps = np.linspace(0, 0.8 * n, n_changepoints + 2)[1:-1]
        X = _trend_design(t, cps, 12.0, order)
        pen = np.eye(X.shape[1]) * ridge
        pen[0, 0] = pen[1, 1] = 0.0
        beta = np.linalg.solve(X.T @ X + pen, X.T @ x)
        tf = np.arange(n, n + steps, dtype=float)
        return _forecast_frame(pdf["basin_id"].iloc[0], "trend_fourier", pdf["month"].iloc[-1],
                               _trend_design(tf, cps, 12.0, order) @ beta)
    return fn


def trend_seasonal_forecast(spark: SparkSession, data_dir: str, steps: int = HORIZON) -> DataFrame:
    """Piecewise-linear trend (10 changepoints over the first 80 percent, ridge
    on the rate changes) plus 3 Fourier pairs of the 12-month cycle, fitted per
    basin's monthly flow and extended ``steps`` months."""
    return _monthly(spark, data_dir).groupBy("basin_id").applyInPandas(_trend_fn(steps), FORECAST_SCHEMA)


def lag_windows(monthly: DataFrame, lags: int) -> DataFrame:
    """Rows with ``lag_1..lag_n`` (previous values) and the current value as label."""
    w = Window.partitionBy("basin_id").orderBy("month")
    cols = [F.lag("monthly_flow", k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)]
    d = monthly.select("basin_id", "month", "monthly_flow", *cols)
    return d.dropna(subset=[f"lag_{k}" for k in range(1, lags + 1)])


def forest_forecast(spark: SparkSession, data_dir: str, lags: int = 30, steps: int = HORIZON,
                    trees: int = 100) -> DataFrame:
    """Random forest on 30 lagged monthly values of every basin, forecasting
    ``steps`` months by feeding each prediction back as the newest lag."""
    m = _monthly(spark, data_dir)
    feats = [f"lag_{k}" for k in range(1, lags + 1)]
    train = VectorAssembler(inputCols=feats, outputCol="features").transform(lag_windows(m, lags))
    if train.limit(2).count() < 2:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    model = RandomForestRegressor(featuresCol="features", labelCol="monthly_flow", numTrees=trees,
                                  seed=42).fit(train)
    w = Window.partitionBy("basin_id").orderBy(F.desc("month"))
    last = (m.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= lags)
            .groupBy("basin_id").agg(F.max("month").alias("last_month"), F.count("*").alias("n"),
                                     F.array_sort(F.collect_list(F.struct("month", "monthly_flow"))).alias("h")))
    state = last.filter(F.col("n") == lags).select(
        "basin_id", "last_month", F.col("h.monthly_flow").alias("hist"), F.array().cast("array<double>").alias("preds"))
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    for step in range(1, steps + 1):
        x = state.select("*", *[F.element_at("hist", -k).alias(f"lag_{k}") for k in range(1, lags + 1)])
        p = model.transform(assembler.transform(x))
        state = p.select("basin_id", "last_month", F.concat(F.slice("hist", 2, lags - 1), F.array("prediction"))
                         .alias("hist"), F.concat("preds", F.array("prediction")).alias("preds"))
        if step % 5 == 0:
            # Each step adds a prediction to the plan; a written copy keeps the lineage short.
            state = state.checkpoint()
    out = state.select("basin_id", "last_month", F.posexplode("preds").alias("i", "forecast"))
    return out.select("basin_id", F.lit("random_forest").alias("model"), (F.col("i") + 1).cast("int").alias("step"),
                      F.add_months("last_month", F.col("i") + 1).alias("month"), "forecast")


BACKTEST_MODES = ["fixed", "expanding", "sliding"]


def _backtest_fn(order, horizon, every, window):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        x = pdf["monthly_flow"].to_numpy(dtype=float)
        months = pdf["month"].to_numpy()
        n = len(x)
        rows = []
        first = max(window, n // 2)
        fixed = None
        for origin in range(first, n - 1, every):
            for mode in BACKTEST_MODES:
                try:
                    if mode == "fixed":
                        if fixed is None:
                            fixed = arima.fit(x[:first], order)
                        f = arima.fit(x[:origin], order)
                        f.const, f.ar, f.ma = fixed.const, fixed.ar, fixed.ma
                    elif mode == "expanding":
                        f = arima.fit(x[:origin], order)
                    else:
                        f = arima.fit(x[origin - window:origin], order)
                    fc = arima.forecast(f, horizon)
                except (ValueError, np.linalg.LinAlgError):
                    continue
                for h in range(1, horizon + 1):
                    if origin + h - 1 < n:
                        rows.append((mode, months[origin - 1], h, months[origin + h - 1], fc[h - 1],
                                     x[origin + h - 1]))
        out = pd.DataFrame(rows, columns=["mode", "origin", "step", "month", "forecast", "actual"])
        out.insert(0, "basin_id", pdf["basin_id"].iloc[0])
        out["error"] = out["forecast"] - out["actual"]
        return out.astype({"step": "int32"})
    return fn


def walk_forward_backtest(spark: SparkSession, data_dir: str, order=(2, 0, 0), horizon: int = 12,
                          every: int = 12, window: int = 60) -> DataFrame:
    """Walk-forward backtest of an ARIMA forecaster on monthly flow: origins
    every 12 months over the second half of the record, 12-month forecasts
    with parameters fitted once ('fixed'), refitted on all history
    ('expanding') or on the last 60 months ('sliding'), with errors."""
    return _monthly(spark, data_dir).groupBy("basin_id").applyInPandas(
        _backtest_fn(order, horizon, every, window),
        "basin_id string, mode string, origin date, step int, month date, forecast double, actual double, "
        "error double")
