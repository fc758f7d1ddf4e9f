"""Flood jobs: events above flood levels, duration statistics, stage labels,
prediction request windows and flood-wave peaks along a gauge network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import DISCHARGE, STAGE, hours_between
from hydrospark.operators import flood as flood_ops
from hydrospark.operators.observations import latest_values, stage_series
from hydrospark.plans.common_sql import FLOOD_EVENTS as _FLOOD_EVENTS_CTE
from hydrospark.plans.common_sql import KEPT_READINGS
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables


def flood_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood events per site and level (action, minor, moderate, major) from
    deduplicated stage readings: runs at or above the threshold, split by a
    lower reading or a step over 30 minutes."""
    t = Tables(spark, data_dir)
    return flood_ops.flood_events(stage_series(t.readings), t.gauge_sites)


def write_flood_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flood events partitioned by level and return the written table."""
    return publish(flood_events(spark, data_dir), product_folder(spark, out_dir), "flood_events", ["level"])


def flood_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and level with a threshold: event count and total, mean,
    median and longest duration in hours (no events: 0, 0 and NULLs)."""
    t = Tables(spark, data_dir)
    ev = flood_ops.flood_events(stage_series(t.readings), t.gauge_sites)
    return flood_ops.flood_duration_summary(ev, t.gauge_sites)


def classify_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each deduplicated stage reading with the highest flood level it reaches."""
    t = Tables(spark, data_dir)
    kept = latest_values(t.readings.filter(F.col("parameter_code") == STAGE))
    sites = t.gauge_sites.select("site_id", *flood_ops.THRESHOLD_COLUMNS)
    j = kept.join(sites, "site_id", "left")
    return j.select("site_id", "datetime", F.col("clean").alias("stage_ft"),
                    flood_ops.stage_category(F.col("clean")).alias("category"))


def major_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return flood_ops.flood_events(stage_series(t.readings), t.gauge_sites, levels=["major"])


def prediction_requests(spark: SparkSession, data_dir: str, before_days: int = 3,
                        after_days: int = 3) -> DataFrame:
    """Padded request windows around each major flood event: start - 3 days
    floored to UTC midnight, end + 3 days raised to the next UTC midnight."""
    ev = major_events(spark, data_dir)
    start = F.date_trunc("day", F.col("start_time") - F.make_dt_interval(F.lit(before_days)))
    end_pad = F.col("end_time") + F.make_dt_interval(F.lit(after_days))
    end_floor = F.date_trunc("day", end_pad)
    end = F.when(end_floor == end_pad, end_pad).otherwise(end_floor + F.expr("INTERVAL 1 DAY"))
    return ev.select("site_id", F.col("start_time").alias("event_start"),
                     F.col("end_time").alias("event_end"), start.alias("request_start"),
                     end.alias("request_end"))


def flood_wave_propagation(spark: SparkSession, data_dir: str, target: str | None = None,
                           network: list[str] | None = None, k: int = 1,
                           before_days: int = 3, after_days: int = 3) -> DataFrame:
    """Peaks of flow and stage at each network gauge within the padded window of
    the target's k-th longest major flood, and their lag to the target's peak.

    Without arguments the target is the site with the most major-flood hours
    (ties by site_id) and the network is every site, in site_id order.
    """
    t = Tables(spark, data_dir)
    readings = t.readings
    sites = t.gauge_sites
    ev = flood_ops.flood_events(stage_series(readings), sites, levels=["major"])
    if target is None:
        target_df = (ev.groupBy("site_id").agg(F.sum("duration_hours").alias("h"))
                     .orderBy(F.desc("h"), "site_id").limit(1).select("site_id"))
    else:
        target_df = spark.createDataFrame([(target,)], "site_id string")
    if network is None:
        # Positions number the site table (one row per gauge), a dimension-sized ordered window.
        net = sites.select("site_id", (F.row_number().over(Window.orderBy("site_id")))
                           .cast("int").alias("position"))
    else:
        net = spark.createDataFrame([(s, i + 1) for i, s in enumerate(network)],
                                    "site_id string, position int")
    ranked = (ev.join(target_df, "site_id")
              .withColumn("rk", F.row_number().over(
                  Window.partitionBy("site_id").orderBy(F.desc("duration_hours"), "start_time"))))
    chosen = ranked.filter(F.col("rk") == k).select(
        "site_id", F.unix_micros(F.col("start_time") - F.make_dt_interval(F.lit(before_days))).alias("w0"),
        F.unix_micros(F.col("end_time") + F.make_dt_interval(F.lit(after_days))).alias("w1")).first()
    # One flood at most: as constants, its window reaches the scan before anything is deduplicated.
    target_id, w0, w1 = chosen or (None, None, None)
    inside = F.col("datetime").between(*(F.timestamp_micros(F.lit(w).cast("long")) for w in (w0, w1)))
    kept = latest_values(readings.filter(F.col("parameter_code").isin(DISCHARGE, STAGE) & inside))
    win = kept.filter(~F.col("missing")).join(net, "site_id").withColumn("target_id", F.lit(target_id).cast("string"))
    peaks = (win.groupBy("target_id", "site_id", "position", "parameter_code")
             .agg(F.min(F.struct((-F.col("clean")).alias("nv"), F.col("datetime").alias("t"))).alias("pk")))
    peaks = peaks.select("target_id", "site_id", "position", "parameter_code",
                         (-F.col("pk.nv")).alias("peak_value"), F.col("pk.t").alias("peak_time"))
    tgt = peaks.filter(F.col("site_id") == F.col("target_id")).select(
        "parameter_code", F.col("peak_time").alias("target_peak"))
    out = peaks.join(tgt, "parameter_code", "left")
    return out.select("site_id", "parameter_code", "position", "peak_value", "peak_time",
                      hours_between(F.col("target_peak"), F.col("peak_time")).alias("lag_hours"))


# Reference SQL (DuckDB) for the flood jobs, used by the test suite.

FLOOD_EVENTS_SQL = f"WITH {_FLOOD_EVENTS_CTE.strip()}\nSELECT * FROM events"

FLOOD_DURATION_SUMMARY_SQL = f"""WITH {_FLOOD_EVENTS_CTE.strip()},
agg AS (
  SELECT site_id, level, count(*) AS events, sum(duration_hours) AS total_hours,
         avg(duration_hours) AS mean_hours, median(duration_hours) AS median_hours,
         max(duration_hours) AS max_hours
  FROM events GROUP BY site_id, level
)
SELECT lv.site_id, lv.level, lv.thr AS threshold_ft, coalesce(a.events, 0) AS events,
       coalesce(a.total_hours, 0.0) AS total_hours, a.mean_hours, a.median_hours, a.max_hours
FROM lv LEFT JOIN agg a ON lv.site_id = a.site_id AND lv.level = a.level"""

CLASSIFY_STAGE_SQL = """WITH {kept}
SELECT k.site_id, k.datetime, k.value AS stage_ft,
       CASE WHEN k.value IS NULL THEN NULL
            WHEN k.value >= g.major_flood_stage_ft THEN 'Major Flood'
            WHEN k.value >= g.moderate_flood_stage_ft THEN 'Moderate Flood'
            WHEN k.value >= g.minor_flood_stage_ft THEN 'Minor Flood'
            WHEN k.value >= g.action_stage_ft THEN 'Action'
            ELSE 'Below Action Stage' END AS category
FROM kept_clean k LEFT JOIN gauge_sites g ON k.site_id = g.site_id
WHERE k.parameter_code = '00065'""".replace("{kept}", KEPT_READINGS.strip())

PREDICTION_REQUESTS_SQL = f"""WITH {_FLOOD_EVENTS_CTE.strip()}
SELECT site_id, start_time AS event_start, end_time AS event_end,
       date_trunc('day', start_time - INTERVAL 3 DAY) AS request_start,
       CASE WHEN date_trunc('day', end_time + INTERVAL 3 DAY) = end_time + INTERVAL 3 DAY
            THEN end_time + INTERVAL 3 DAY
            ELSE date_trunc('day', end_time + INTERVAL 3 DAY) + INTERVAL 1 DAY END AS request_end
FROM events WHERE level = 'major'"""


def longest_flood_events(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` longest flood events per site and level (earlier first on
    ties) with their rank, for picking events to study or forecast."""
    from hydrospark.operators.frames import rank_events

    t = Tables(spark, data_dir)
    ev = flood_ops.flood_events(stage_series(t.readings), t.gauge_sites)
    return rank_events(ev, k).select("site_id", "level", "rank", "start_time", "end_time", "duration_hours",
                                     "peak_ft")

LONGEST_FLOOD_EVENTS_SQL = f"""WITH {_FLOOD_EVENTS_CTE.strip()},
r AS (SELECT *, row_number() OVER (PARTITION BY site_id, level ORDER BY duration_hours DESC, start_time) AS rank
      FROM events)
SELECT site_id, level, CAST(rank AS INTEGER) AS rank, start_time, end_time, duration_hours, peak_ft
FROM r WHERE rank <= 3"""

FLOOD_WAVE_PROPAGATION_SQL = f"""WITH {_FLOOD_EVENTS_CTE.strip()},
maj AS (SELECT * FROM events WHERE level = 'major'),
tg AS (SELECT site_id FROM maj GROUP BY 1 ORDER BY sum(duration_hours) DESC, site_id LIMIT 1),
ch AS (
  SELECT m.site_id AS target_id, m.start_time - INTERVAL 3 DAY AS w0, m.end_time + INTERVAL 3 DAY AS w1
  FROM maj m JOIN tg USING (site_id) ORDER BY m.duration_hours DESC, m.start_time LIMIT 1
),
net AS (SELECT site_id, CAST(row_number() OVER (ORDER BY site_id) AS INTEGER) AS position FROM gauge_sites),
v AS (
  SELECT k.site_id, k.parameter_code, k.datetime, k.value, n.position, ch.target_id
  FROM kept_clean k JOIN net n USING (site_id), ch
  WHERE NOT k.missing AND k.parameter_code IN ('00060', '00065') AND k.datetime BETWEEN ch.w0 AND ch.w1
),
pk AS (
  SELECT site_id, parameter_code, any_value(position) AS position, any_value(target_id) AS target_id,
         max(value) AS peak_value, arg_min(datetime, (-value, datetime)) AS peak_time
  FROM v GROUP BY 1, 2
),
tp AS (SELECT parameter_code, peak_time AS target_peak FROM pk WHERE site_id = target_id)
SELECT pk.site_id, pk.parameter_code, pk.position, pk.peak_value, pk.peak_time,
       epoch(tp.target_peak - pk.peak_time) / 3600.0 AS lag_hours
FROM pk LEFT JOIN tp USING (parameter_code)"""
