"""Hourly stage forecasters trained on every site's windows: a window-in,
next-hours-out linear model, rolling issues every 18 hours with truth, flood
event skill, a seeded hyperparameter search and permutation importance.

Training windows come from the complete hourly grid (one row per site and
hour) through row lags and leads, so a site's window partition is bounded by
the hours of its record. The windows are written once per job to the
checkpoint folder. All leads (and all ridge strengths of a search) are solved
from one centred Gram of the training rows, computed in the JVM in two passes;
only the p x p result reaches the driver, so training cost grows linearly
with the windows. Splits are
chronological per site: the first 70 percent of a site's hours train, the
rest validate or receive forecasts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import epoch_micros
from hydrospark.operators import flood as flood_ops
from hydrospark.operators.linalg import centred_gram, linear_expr, solve_ridge
from hydrospark.operators.observations import stage_series
from hydrospark.plans.gridfill import hourly_stage_flow
from hydrospark.sources.tables import Tables

SEED = 42
FEATURES = ["stage", "flow"]


def feature_names(lookback: int) -> list[str]:
    return [f"{f}_l{k}" for f in FEATURES for k in range(lookback)]


def target_names(horizon: int) -> list[str]:
    return [f"stage_h{h}" for h in range(1, horizon + 1)]


def lagged_windows(spark: SparkSession, data_dir: str, lookback: int, horizon: int) -> DataFrame:
    """Per site and hour t: stage and flow at t-k (k < lookback), stage at t+h
    (h <= horizon, NULL past the record), and ``frac``, the position of t in
    the site's span (0 first hour, 1 last)."""
    h = hourly_stage_flow(spark, data_dir)
    w = Window.partitionBy("site_id").orderBy("hour")
    cols = [F.lag(f, k).over(w).alias(f"{f}_l{k}") for f in FEATURES for k in range(lookback)]
    cols += [F.lead("stage", k).over(w).alias(f"stage_h{k}") for k in range(1, horizon + 1)]
    span = Window.partitionBy("site_id")
    t = epoch_micros("hour")
    frac = (t - F.min(t).over(span)) / F.greatest(F.max(t).over(span) - F.min(t).over(span), F.lit(1))
    return h.select("site_id", "hour", *cols, frac.alias("frac"),
                    ((t - F.min(t).over(span)) / F.lit(3_600_000_000)).cast("long").alias("hour_index"))


def _complete(cols: list[str]):
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return ok


def training_gram(windows: DataFrame, lookback: int, horizon: int) -> dict:
    """Centred Gram of the complete windows whose targets, too, lie in the first 70 percent of each site's hours."""
    feats, targs = feature_names(lookback), target_names(horizon)
    # frac is hour_index over the site's span, so the last target's place is frac * (hour_index + horizon) / hour_index.
    last = F.col("frac") * (F.col("hour_index") + horizon)
    train = windows.filter((last <= 0.7 * F.col("hour_index")) & _complete(feats + targs))
    return centred_gram(train, feats, targs)


def fit_window_model(windows: DataFrame, lookback: int, horizon: int, ridge: float = 1e-6):
    """Intercepts (horizon,) and slopes (features, horizon): a ridge least-squares fit per lead,
    all leads solved from one Gram of the training windows."""
    return solve_ridge(training_gram(windows, lookback, horizon), 2 * lookback, ridge)


def _predictions(df: DataFrame, lookback: int, intercepts, slopes) -> list:
    feats = feature_names(lookback)
    return [linear_expr(feats, slopes[:, j], intercepts[j]) for j in range(slopes.shape[1])]


def window_stage_forecaster(spark: SparkSession, data_dir: str, lookback: int = 12, horizon: int = 4) -> DataFrame:
    """Next ``horizon`` hourly stages for each site from its latest complete
    window, with each lead's mean absolute error on the validation hours."""
    w = lagged_windows(spark, data_dir, lookback, horizon).checkpoint()
    try:
        b0, b = fit_window_model(w, lookback, horizon)
    except (ValueError, np.linalg.LinAlgError):
        return spark.createDataFrame([], "site_id string, issue_time timestamp, lead int, valid_time timestamp, "
                                         "forecast double, validation_mae double")
    preds = _predictions(w, lookback, b0, b)
    feats, targs = feature_names(lookback), target_names(horizon)
    val = w.filter((F.col("frac") > 0.7) & _complete(feats + targs))
    mae = val.agg(*[F.avg(F.abs(p - F.col(t))).alias(t) for p, t in zip(preds, targs)]).first()
    ready = w.filter(_complete(feats))
    last = ready.groupBy("site_id").agg(F.max("hour").alias("hour"))
    issue = ready.join(last, ["site_id", "hour"])
    x = issue.select("site_id", F.col("hour").alias("issue_time"), F.explode(F.array(*[
        F.struct(F.lit(j + 1).alias("lead"), p.alias("forecast"), F.lit(mae[t]).cast("double").alias("validation_mae"))
        for j, (p, t) in enumerate(zip(preds, targs))])).alias("f"))
    return x.select("site_id", "issue_time", F.col("f.lead").cast("int").alias("lead"),
                    (F.col("issue_time") + F.make_dt_interval(hours=F.col("f.lead"))).alias("valid_time"),
                    "f.forecast", "f.validation_mae")


def rolling_forecasts(spark: SparkSession, data_dir: str, every: int = 18, lookback: int = 12,
                      horizon: int = 18) -> DataFrame:
    """Forecasts of the next ``horizon`` hours issued every ``every`` hours
    after each site's training span, from the window ending at the issue
    hour, with the observed stage at each valid hour (NULL when missing)."""
    w = lagged_windows(spark, data_dir, lookback, horizon).checkpoint()
    b0, b = fit_window_model(w, lookback, horizon)
    preds = _predictions(w, lookback, b0, b)
    feats = feature_names(lookback)
    issues = w.filter((F.col("frac") > 0.7) & (F.col("hour_index") % every == 0) & _complete(feats))
    x = issues.select("site_id", F.col("hour").alias("issue_time"), F.explode(F.array(*[
        F.struct(F.lit(j + 1).alias("lead"), p.alias("forecast"), F.col(f"stage_h{j + 1}").alias("observed"))
        for j, p in enumerate(preds)])).alias("f"))
    return x.select("site_id", "issue_time", F.col("f.lead").cast("int").alias("lead"),
                    (F.col("issue_time") + F.make_dt_interval(hours=F.col("f.lead"))).alias("valid_time"),
                    "f.forecast", "f.observed")


def event_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flood event (site, level, start): the highest rolling forecast valid
    inside the event and its time, the observed peak, the peak error, and
    MAE, RMSE and count of forecasts with an observed stage inside the event.

    Forecasts meet events through (site, UTC day) buckets of the event span,
    then an exact time filter, so no forecast is compared with events of
    other days.
    """
    t = Tables(spark, data_dir)
    ev = flood_ops.flood_events(stage_series(t.readings), t.gauge_sites)
    fc = rolling_forecasts(spark, data_dir)
    days = ev.select("site_id", "level", "start_time", "end_time", "peak_ft", F.explode(
        F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    j = days.join(fc.withColumn("day", F.to_date("valid_time")), ["site_id", "day"])
    j = j.filter((F.col("valid_time") >= F.col("start_time")) & (F.col("valid_time") < F.col("end_time")))
    e = F.col("forecast") - F.col("observed")
    a = j.groupBy("site_id", "level", "start_time", "end_time", "peak_ft").agg(
        F.max_by(F.struct("forecast", "valid_time"), "forecast").alias("pk"),
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), F.count(e).alias("matched"))
    return a.select("site_id", "level", "start_time", "end_time", F.col("pk.forecast").alias("predicted_peak_ft"),
                    F.col("pk.valid_time").alias("predicted_peak_time"), F.col("peak_ft").alias("observed_peak_ft"),
                    (F.col("pk.forecast") - F.col("peak_ft")).alias("peak_error_ft"), "mae", "rmse", "matched")


def hyperparameter_search(spark: SparkSession, data_dir: str, trials: int = 8, seed: int = SEED,
                          horizon: int = 4) -> DataFrame:
    """Seeded random search over lookback (6, 12 or 24 hours) and ridge
    strength (log-uniform 1e-6 to 1): each trial trains on the first 70
    percent of every site's hours and is scored by mean squared error over
    all leads on the next 15 percent; the lowest loss is flagged best.

    One Gram per distinct lookback serves all its trials, and every trial's
    validation loss comes from a single aggregation pass.
    """
    rng = np.random.default_rng(seed)
    settings = [(int(rng.choice([6, 12, 24])), float(10 ** rng.uniform(-6, 0))) for _ in range(trials)]
    widest = max(s[0] for s in settings)
    w = lagged_windows(spark, data_dir, widest, horizon).checkpoint()
    targs = target_names(horizon)
    grams = {}
    for lookback in sorted({s[0] for s in settings}):
        try:
            grams[lookback] = training_gram(w, lookback, horizon)
        except ValueError:
            grams[lookback] = None
    losses = []
    for i, (lookback, ridge) in enumerate(settings, 1):
        g = grams[lookback]
        if g is None:
            continue
        b0, b = solve_ridge(g, 2 * lookback, ridge)
        se = [(p - F.col(t)) ** 2 for p, t in zip(_predictions(w, lookback, b0, b), targs)]
        losses.append(F.avg(F.when(_complete(feature_names(lookback)), sum(se[1:], se[0]) / len(se)))
                      .alias(f"t{i}"))
    val = w.filter((F.col("frac") > 0.7) & (F.col("frac") <= 0.85) & _complete(targs))
    got = val.agg(*losses).first().asDict() if losses else {}
    rows = [(i, lb, r, got.get(f"t{i}")) for i, (lb, r) in enumerate(settings, 1)]
    out = spark.createDataFrame(rows, "trial int, lookback int, ridge double, val_loss double")
    best = min((r for r in rows if r[3] is not None), key=lambda r: r[3], default=None)
    return out.withColumn("best", F.col("trial") == F.lit(best[0] if best else -1))


def _permutation_fn(features, intercept, slopes, repeats, seed):
    lookback = len(features) // len(FEATURES)
    groups = [("all", f, None) for f in FEATURES] + [("lag", f, k) for f in FEATURES for k in range(lookback)]
    columns = ["feature", "lag", "kind", "repeat", "abs_err", "n"]

    def fn(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames)
        X = pdf[features].to_numpy(dtype=float)
        y = pdf["stage_h1"].to_numpy(dtype=float)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        rows = [("baseline", None, "baseline", 0, float(np.abs(intercept + X @ slopes - y).sum()), len(y))]
        for r in range(repeats):
            rng = np.random.default_rng([seed, r, part])
            for kind, f, k in groups:
                cols = [i for i, c in enumerate(features)
                        if (c.startswith(f + "_l") if k is None else c == f"{f}_l{k}")]
                Xp = X.copy()
                Xp[:, cols] = X[rng.permutation(len(y))][:, cols]
                rows.append((f, k, kind, r, float(np.abs(intercept + Xp @ slopes - y).sum()), len(y)))
        yield pd.DataFrame(rows, columns=columns)
    return fn


def permutation_importance(spark: SparkSession, data_dir: str, lookback: int = 12, repeats: int = 5,
                           seed: int = SEED, partitions: int | None = None) -> DataFrame:
    """Increase in validation MAE of the one-hour-ahead window model when a
    feature (all its lags) or one feature at one lag is shuffled, averaged
    over ``repeats`` shuffles. Validation rows are spread over partitions at
    random and shuffled within each, so no partition holds the whole set."""
    w = lagged_windows(spark, data_dir, lookback, 1).checkpoint()
    b0, b = fit_window_model(w, lookback, 1)
    feats = feature_names(lookback)
    val = w.filter((F.col("frac") > 0.7) & _complete(feats + ["stage_h1"])).select(*feats, "stage_h1")
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    val = val.repartition(partitions, F.rand(seed))
    sums = val.mapInPandas(_permutation_fn(feats, float(b0[0]), b[:, 0], repeats, seed),
                           "feature string, lag int, kind string, repeat int, abs_err double, n long")
    a = sums.groupBy("feature", "lag", "kind", "repeat").agg((F.sum("abs_err") / F.sum("n")).alias("mae"))
    a = a.checkpoint()
    base = a.filter(F.col("feature") == "baseline").first()
    base_mae = F.lit(base["mae"] if base else None).cast("double")
    imp = a.filter(F.col("feature") != "baseline")
    return imp.groupBy("feature", "lag", "kind").agg(
        F.first(base_mae).alias("baseline_mae"), F.avg("mae").alias("shuffled_mae"),
        F.avg(F.col("mae") - base_mae).alias("mae_increase"), F.stddev_pop("mae").alias("mae_std"))


def flood_warnings(spark: SparkSession, data_dir: str, lookback: int = 12, horizon: int = 4) -> DataFrame:
    """From each site's latest window forecast, the highest flood level any
    lead reaches, the first lead reaching it and the peak forecast stage;
    sites whose forecasts stay below action stage get no row."""
    from hydrospark.operators.flood import THRESHOLD_COLUMNS, stage_category

    t = Tables(spark, data_dir)
    f = window_stage_forecaster(spark, data_dir, lookback, horizon)
    f = f.join(t.gauge_sites.select("site_id", *THRESHOLD_COLUMNS), "site_id")
    rank = F.array_position(F.array(*[F.lit(x) for x in ["Action", "Minor Flood", "Moderate Flood",
                                                          "Major Flood"]]), stage_category(F.col("forecast")))
    f = f.withColumn("_r", rank).filter(F.col("_r") > 0)
    a = f.groupBy("site_id", "issue_time").agg(
        F.max("_r").cast("int").alias("_top"), F.max("forecast").alias("peak_forecast_ft"),
        F.min_by("lead", F.struct(-F.col("_r"), F.col("lead"))).alias("first_lead"))
    names = F.array(*[F.lit(x) for x in ["Action", "Minor Flood", "Moderate Flood", "Major Flood"]])
    return a.select("site_id", "issue_time", F.element_at(names, F.col("_top")).alias("warning_level"),
                    F.col("first_lead").cast("int"),
                    (F.col("issue_time") + F.make_dt_interval(hours=F.col("first_lead"))).alias("first_valid_time"),
                    "peak_forecast_ft")
