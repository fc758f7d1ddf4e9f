"""Regular-grid jobs: 15-minute gap filling, nearest and linear interpolation,
supervised training windows and persistence forecasts.

Series are put on a UTC grid first, so each series holds at most one row per
slot; the ordered scans then run through the chunked helpers of
:mod:`hydrospark.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import DISCHARGE, STAGE, epoch_micros, floor_time, on_grid
from hydrospark.operators.grid import time_grid
from hydrospark.operators.observations import latest_values
from hydrospark.operators.sequence import with_last_known
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables

SLOT = 900  # 15 minutes
KEYS = ["site_id", "parameter_code"]


def _on_grid_slots(spark, data_dir, params=None, step=SLOT) -> DataFrame:
    """Grid slots from each series' first to last on-grid kept time, with the kept value.

    The grid is stored, since the searches for known neighbours read it several times.
    """
    r = Tables(spark, data_dir).readings
    if params:
        r = r.filter(F.col("parameter_code").isin(*params))
    k = latest_values(r).filter(on_grid("datetime", step)).select(*KEYS, "datetime", "clean")
    bounds = k.groupBy(*KEYS).agg(F.min("datetime").alias("t0"), F.max("datetime").alias("t1"))
    grid = time_grid(bounds, KEYS, "t0", "t1", step)
    slots = grid.join(k, [*KEYS, "datetime"], "left").withColumnRenamed("clean", "value")
    return publish(slots, product_folder(spark, None), "grid")


def _neighbours(slots: DataFrame) -> DataFrame:
    s = with_last_known(slots, KEYS, "datetime", "value", forward=True, prefix="b_")
    return with_last_known(s, KEYS, "datetime", "value", forward=False, prefix="a_")


def time_filled(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """15-minute grid of discharge and stage with the first ``limit`` slots of
    each interior gap filled linearly in time. Adds ``was_gap``."""
    s = _neighbours(_on_grid_slots(spark, data_dir, [DISCHARGE, STAGE]))
    gap = F.col("value").isNull()
    interior = F.col("b_ts").isNotNull() & F.col("a_ts").isNotNull()
    idx = (epoch_micros("datetime") - epoch_micros("b_ts")) / F.lit(SLOT * 1_000_000)
    frac = (epoch_micros("datetime") - epoch_micros("b_ts")) / (epoch_micros("a_ts") - epoch_micros("b_ts"))
    interp = F.col("b_value") + (F.col("a_value") - F.col("b_value")) * frac
    fill = gap & interior & (idx <= limit)
    return s.select(*KEYS, "datetime", F.when(fill, interp).otherwise(F.col("value")).alias("value"),
                    fill.alias("filled"), gap.alias("was_gap"))


def gap_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge and stage on the 15-minute grid with short interior gaps filled."""
    return time_filled(spark, data_dir).drop("was_gap")


def fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill report of discharge and stage."""
    return summarize_fill(time_filled(spark, data_dir))


def summarize_fill(filled: DataFrame) -> DataFrame:
    """Grid slots, gap slots, filled and still-missing slots per site and parameter."""
    a = filled.groupBy(*KEYS).agg(F.count("*").alias("grid_slots"), F.count_if("was_gap").alias("missing_before"),
                             F.count_if("filled").alias("filled"))
    after = F.col("missing_before") - F.col("filled")
    return a.select(*KEYS, "grid_slots", "missing_before", "filled", after.alias("missing_after"),
                    (F.lit(100.0) * after / F.col("grid_slots")).alias("pct_missing_after"))


def write_gap_fill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the filled grid partitioned by parameter, then its fill report; returns the written grid."""
    folder = product_folder(spark, out_dir)
    filled = publish(time_filled(spark, data_dir), folder, "filled", ["parameter_code"])
    publish(summarize_fill(filled), folder, "fill_report")
    return filled.drop("was_gap")


def interpolate_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each empty 15-minute slot takes the value of the nearest slot holding one
    (the earlier on ties)."""
    s = _neighbours(_on_grid_slots(spark, data_dir))
    d_before = epoch_micros("datetime") - epoch_micros("b_ts")
    d_after = epoch_micros("a_ts") - epoch_micros("datetime")
    take_before = F.col("a_ts").isNull() | (F.col("b_ts").isNotNull() & (d_before <= d_after))
    near = F.when(take_before, F.col("b_value")).otherwise(F.col("a_value"))
    gap = F.col("value").isNull()
    val = F.when(gap, near).otherwise(F.col("value"))
    return s.select(*KEYS, "datetime", val.alias("value"), (gap & val.isNotNull()).alias("filled"))


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means with interior gaps interpolated by position, trailing gaps
    carrying the last value and leading gaps left empty.

    The searches for known neighbours run over the hours that hold readings, at most one row per hour of record;
    each of these rows then yields the empty hours up to the next one, so no grid is built or joined.
    """
    k = latest_values(Tables(spark, data_dir).readings)
    h = k.groupBy(*KEYS, floor_time("datetime", 3600).alias("hour")).agg(F.avg("clean").alias("value"))
    known = F.when(F.col("value").isNotNull(), F.struct("hour", "value"))
    ahead, back = Window.partitionBy(*KEYS).orderBy("hour"), Window.partitionBy(*KEYS).orderBy(F.desc("hour"))
    h = h.select(*KEYS, F.col("hour").alias("held"), "value", F.lead("hour").over(ahead).alias("next"),
                 F.last(known, ignorenulls=True).over(ahead.rowsBetween(Window.unboundedPreceding, 0)).alias("b"),
                 F.last(known, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("a"))
    last = F.coalesce(F.col("next") - F.expr("INTERVAL 1 HOUR"), "held")
    s = h.select("*", F.explode(F.sequence("held", last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    frac = (epoch_micros("hour") - epoch_micros("b.hour")) / (epoch_micros("a.hour") - epoch_micros("b.hour"))
    gap = (F.col("hour") > F.col("held")) | F.col("value").isNull()
    val = (F.when(~gap, F.col("value"))
           .when(F.col("a").isNotNull(), F.col("b.value") + (F.col("a.value") - F.col("b.value")) * frac)
           .otherwise(F.col("b.value")))
    return s.select(*KEYS, "hour", val.alias("value"), (gap & val.isNotNull()).alias("filled"))


def hourly_stage_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and hour (complete hourly grid): max stage and max flow."""
    r = Tables(spark, data_dir).readings.filter(F.col("parameter_code").isin(STAGE, DISCHARGE))
    k = latest_values(r).withColumn("hour", floor_time("datetime", 3600))
    hourly = (k.groupBy("site_id", "hour")
              .agg(F.max(F.when(F.col("parameter_code") == STAGE, F.col("clean"))).alias("stage"),
                   F.max(F.when(F.col("parameter_code") == DISCHARGE, F.col("clean"))).alias("flow")))
    bounds = hourly.groupBy("site_id").agg(F.min("hour").alias("h0"), F.max("hour").alias("h1"))
    grid = time_grid(bounds, ["site_id"], "h0", "h1", 3600, "hour")
    return grid.join(hourly, ["site_id", "hour"], "left")


def supervised_windows(spark: SparkSession, data_dir: str, lookback: int = 24, horizon: int = 4) -> DataFrame:
    """Training samples: ``lookback`` hours of [stage, flow] ending at each hour,
    the next ``horizon`` stages as targets, only where all hours are complete.

    The hourly grid has one row per hour, so a site's window partition is
    bounded by the hours in its record, however dense the raw feed is.
    """
    h = hourly_stage_flow(spark, data_dir)
    w = Window.partitionBy("site_id").orderBy("hour")
    complete = (F.col("stage").isNotNull() & F.col("flow").isNotNull()).cast("int")
    feats = F.collect_list(F.array("stage", "flow")).over(w.rowsBetween(1 - lookback, 0))
    targets = F.collect_list("stage").over(w.rowsBetween(1, horizon))
    ok = F.sum(complete).over(w.rowsBetween(1 - lookback, horizon))
    s = h.select("site_id", F.col("hour").alias("end_hour"), feats.alias("features"),
                 targets.alias("targets"), F.col("stage").alias("last_stage"), ok.alias("_ok"))
    return s.filter(F.col("_ok") == lookback + horizon).drop("_ok")


def persistence_forecast(spark: SparkSession, data_dir: str, horizon: int = 18) -> DataFrame:
    """Repeat each site's last observed hourly stage for the next ``horizon`` hours."""
    r = Tables(spark, data_dir).readings.filter(F.col("parameter_code") == STAGE)
    k = latest_values(r).filter(~F.col("missing"))
    hourly = k.groupBy("site_id", floor_time("datetime", 3600).alias("hour")).agg(F.avg("clean").alias("v"))
    last = hourly.groupBy("site_id").agg(F.max_by("v", "hour").alias("forecast"),
                                         F.max("hour").alias("issue_time"))
    leads = last.select("site_id", "issue_time", "forecast",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lead"))
    return leads.select("site_id", F.col("lead").cast("int"), "issue_time",
                        (F.col("issue_time") + F.make_dt_interval(hours=F.col("lead"))).alias("valid_time"),
                        "forecast")


# Reference SQL (DuckDB) for the grid jobs, used by the test suite.

def _grid_sql() -> str:
    from hydrospark.plans.common_sql import KEPT_READINGS
    return f"""{KEPT_READINGS.strip()},
k AS (
  SELECT site_id, parameter_code, datetime, value FROM kept_clean
  WHERE parameter_code IN ('00060', '00065') AND epoch_us(datetime) % 900000000 = 0
),
b AS (SELECT site_id, parameter_code, min(datetime) AS t0, max(datetime) AS t1 FROM k GROUP BY 1, 2),
g AS (SELECT site_id, parameter_code, unnest(generate_series(t0, t1, INTERVAL 15 MINUTE)) AS datetime FROM b),
s AS (SELECT g.site_id, g.parameter_code, g.datetime, k.value FROM g LEFT JOIN k USING (site_id, parameter_code, datetime)),
n AS (
  SELECT *, last_value(CASE WHEN value IS NOT NULL THEN datetime END IGNORE NULLS) OVER w AS bt,
         last_value(value IGNORE NULLS) OVER w AS bv,
         first_value(CASE WHEN value IS NOT NULL THEN datetime END IGNORE NULLS) OVER v AS nt,
         first_value(value IGNORE NULLS) OVER v AS av
  FROM s
  WINDOW w AS (PARTITION BY site_id, parameter_code ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         v AS (PARTITION BY site_id, parameter_code ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""


GAP_FILL_JOB_SQL = f"""WITH {_grid_sql()},
f AS (
  SELECT *, value IS NULL AND bt IS NOT NULL AND nt IS NOT NULL
            AND epoch_us(datetime) - epoch_us(bt) <= 2 * 900000000 AS fill
  FROM n
)
SELECT site_id, parameter_code, datetime,
       CASE WHEN fill THEN bv + (av - bv) * (epoch_us(datetime) - epoch_us(bt)) / (epoch_us(nt) - epoch_us(bt))
            ELSE value END AS value, fill AS filled
FROM f"""

FILL_REPORT_SQL = f"""WITH {_grid_sql()},
f AS (
  SELECT *, value IS NULL AND bt IS NOT NULL AND nt IS NOT NULL
            AND epoch_us(datetime) - epoch_us(bt) <= 2 * 900000000 AS fill
  FROM n
)
SELECT site_id, parameter_code, count(*) AS grid_slots, count(*) FILTER (WHERE value IS NULL) AS missing_before,
       count(*) FILTER (WHERE fill) AS filled,
       count(*) FILTER (WHERE value IS NULL) - count(*) FILTER (WHERE fill) AS missing_after,
       100.0 * (count(*) FILTER (WHERE value IS NULL) - count(*) FILTER (WHERE fill)) / count(*) AS pct_missing_after
FROM f GROUP BY 1, 2"""

INTERPOLATE_NEAREST_SQL = f"""WITH {_grid_sql().replace("WHERE parameter_code IN ('00060', '00065') AND", "WHERE")}
SELECT site_id, parameter_code, datetime,
       CASE WHEN value IS NOT NULL THEN value
            WHEN bt IS NULL THEN av WHEN nt IS NULL THEN bv
            WHEN epoch_us(datetime) - epoch_us(bt) <= epoch_us(nt) - epoch_us(datetime) THEN bv ELSE av END AS value,
       value IS NULL AND (bt IS NOT NULL OR nt IS NOT NULL) AS filled
FROM n"""


def _hourly_sql() -> str:
    from hydrospark.plans.common_sql import KEPT_READINGS
    return f"""{KEPT_READINGS.strip()},
h AS (SELECT site_id, parameter_code, date_trunc('hour', datetime) AS hour, avg(value) AS value
      FROM kept_clean GROUP BY 1, 2, 3),
b AS (SELECT site_id, parameter_code, min(hour) AS h0, max(hour) AS h1 FROM h GROUP BY 1, 2),
g AS (SELECT site_id, parameter_code, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM b),
s AS (SELECT g.site_id, g.parameter_code, g.hour, h.value FROM g LEFT JOIN h USING (site_id, parameter_code, hour)),
n AS (
  SELECT *, last_value(CASE WHEN value IS NOT NULL THEN hour END IGNORE NULLS) OVER w AS bt,
         last_value(value IGNORE NULLS) OVER w AS bv,
         first_value(CASE WHEN value IS NOT NULL THEN hour END IGNORE NULLS) OVER v AS nt,
         first_value(value IGNORE NULLS) OVER v AS av
  FROM s
  WINDOW w AS (PARTITION BY site_id, parameter_code ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         v AS (PARTITION BY site_id, parameter_code ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)"""


INTERPOLATE_LINEAR_SQL = f"""WITH {_hourly_sql()}
SELECT site_id, parameter_code, hour,
       CASE WHEN value IS NOT NULL THEN value
            WHEN bt IS NOT NULL AND nt IS NOT NULL
              THEN bv + (av - bv) * (epoch_us(hour) - epoch_us(bt)) / (epoch_us(nt) - epoch_us(bt))
            WHEN bt IS NOT NULL THEN bv END AS value,
       value IS NULL AND bt IS NOT NULL AS filled
FROM n"""

PERSISTENCE_FORECAST_SQL = """
WITH k AS (
  SELECT site_id, datetime, arg_max_null(value, arrival_id) AS v FROM readings
  WHERE parameter_code = '00065' GROUP BY 1, 2
),
h AS (SELECT site_id, date_trunc('hour', datetime) AS hour, avg(v) AS v FROM k
      WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -999999 GROUP BY 1, 2),
l AS (SELECT site_id, max(hour) AS issue_time, arg_max(v, hour) AS forecast FROM h GROUP BY 1)
SELECT site_id, CAST(lead AS INTEGER) AS lead, issue_time, issue_time + lead * INTERVAL 1 HOUR AS valid_time, forecast
FROM l, (SELECT unnest(range(1, 19)) AS lead)"""

SUPERVISED_WINDOWS_SQL = """
WITH k AS (
  SELECT site_id, datetime, parameter_code, arg_max_null(value, arrival_id) AS v FROM readings
  WHERE parameter_code IN ('00060', '00065') GROUP BY 1, 2, 3
),
c AS (SELECT *, CASE WHEN v IS NULL OR isnan(v) OR v = -999999 THEN NULL ELSE v END AS x FROM k),
h AS (
  SELECT site_id, date_trunc('hour', datetime) AS hour, max(x) FILTER (WHERE parameter_code = '00065') AS stage,
         max(x) FILTER (WHERE parameter_code = '00060') AS flow
  FROM c GROUP BY 1, 2
),
b AS (SELECT site_id, min(hour) AS h0, max(hour) AS h1 FROM h GROUP BY 1),
g AS (SELECT site_id, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM b),
s AS (SELECT g.site_id, g.hour, h.stage, h.flow FROM g LEFT JOIN h USING (site_id, hour)),
w AS (
  SELECT site_id, hour AS end_hour, list([stage, flow]) OVER p AS features, list(stage) OVER f AS targets,
         stage AS last_stage,
         sum(CASE WHEN stage IS NOT NULL AND flow IS NOT NULL THEN 1 ELSE 0 END) OVER a AS ok
  FROM s
  WINDOW p AS (PARTITION BY site_id ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
         f AS (PARTITION BY site_id ORDER BY hour ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING),
         a AS (PARTITION BY site_id ORDER BY hour ROWS BETWEEN 23 PRECEDING AND 4 FOLLOWING)
)
SELECT site_id, end_hour, features, targets, last_stage FROM w WHERE ok = 28"""
