"""Weather jobs: hour-ending weather aligned with gauge stage, non-numeric
rain tokens, and dry spells.

Hourly weather is keyed by (station, hour), so aggregation spreads over hours,
not stations. Dry spells use the chunked sequence scans, so a station with a
long record is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import STAGE, TRACE_RAIN_IN, ceil_hour, epoch_micros, parse_precip, precip_parses
from hydrospark.operators.observations import valid_series
from hydrospark.operators.sequence import with_previous, with_running_sum
from hydrospark.sources.tables import Tables

WEATHER_MEANS = ["dry_bulb_f", "wet_bulb_f", "rel_humidity", "wind_speed_mph", "station_pressure_in"]
HOUR_MICROS = 3_600_000_000


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Hour-ending weather per station: rain summed (all NULL gives 0), other
    columns averaged; repeated rows count once."""
    w = weather.distinct().select("station_id", ceil_hour("obs_time").alias("hour"),
                                  parse_precip("precip_raw").alias("p"), *WEATHER_MEANS)
    return w.groupBy("station_id", "hour").agg(
        F.coalesce(F.sum("p"), F.lit(0.0)).alias("precip_in"), *[F.avg(c).alias(c) for c in WEATHER_MEANS])


def hourly_weather_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-ending weather joined with the linked gauge's hour-ending mean stage,
    over the hours both series hold."""
    t = Tables(spark, data_dir)
    link = t.gauge_sites.filter(F.col("weather_station_id").isNotNull()).select(
        "site_id", F.col("weather_station_id").alias("station_id"))
    stage = (valid_series(t.readings, STAGE).join(link, "site_id")
             .groupBy("station_id", "site_id", ceil_hour("datetime").alias("hour"))
             .agg(F.avg("value").alias("gage_height_ft")))
    wx = hourly_weather(t.weather_hourly)
    return wx.join(stage, ["station_id", "hour"]).select(
        "station_id", "site_id", "hour", "precip_in", *WEATHER_MEANS, "gage_height_ft")


def coerce_weather_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trimmed rain value that is not a number (optionally with a trailing
    's'), with its row count and how it is read (0.005 for 'T', else NULL)."""
    w = Tables(spark, data_dir).weather_hourly
    tok = F.trim("precip_raw")
    bad = w.filter(~precip_parses("precip_raw")).select("station_id", tok.alias("token"))
    return bad.groupBy("station_id", "token").agg(F.count("*").alias("rows")).select(
        "station_id", "token", "rows",
        F.when(F.col("token") == "T", F.lit(TRACE_RAIN_IN)).otherwise(F.lit(None).cast("double")).alias("reads_as"))


def dry_spells(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Maximal runs of consecutive hours with exactly zero rain (a missing or
    NULL hour breaks a run) lasting more than ``min_hours`` hours."""
    w = Tables(spark, data_dir).weather_hourly.distinct().select(
        "station_id", ceil_hour("obs_time").alias("hour"), parse_precip("precip_raw").alias("p"))
    h = w.groupBy("station_id", "hour").agg(F.sum("p").alias("rain"))
    zero = h.filter(F.col("rain") == 0).select("station_id", "hour")
    z = with_previous(zero, ["station_id"], "hour", [], chunk_seconds=7 * 86_400)
    starts = F.col("prev_hour").isNull() | (epoch_micros("hour") - epoch_micros("prev_hour") > HOUR_MICROS)
    z = with_running_sum(z.select("station_id", "hour", starts.alias("_start")), ["station_id"], "hour",
                         {"spell": F.col("_start")}, chunk_seconds=7 * 86_400)
    s = z.groupBy("station_id", "spell").agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                                             F.count("*").alias("hours"))
    return s.filter(F.col("hours") > min_hours).select("station_id", "start_hour", "end_hour", "hours")


# Reference SQL (DuckDB) for the weather jobs, used by the test suite.

_PRECIP = r"""
CASE WHEN trim(precip_raw) = 'T' THEN 0.005
     WHEN regexp_matches(trim(precip_raw), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)s?$')
       THEN CAST(regexp_extract(trim(precip_raw), '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))s?$', 1) AS DOUBLE)
END"""

_CEIL = "CASE WHEN date_trunc('hour', {t}) = {t} THEN {t} ELSE date_trunc('hour', {t}) + INTERVAL 1 HOUR END"

_HOURLY_WX = f"""
wd AS (SELECT DISTINCT * FROM weather_hourly),
wx AS (
  SELECT station_id, {_CEIL.format(t="obs_time")} AS hour, coalesce(sum({_PRECIP.strip()}), 0.0) AS precip_in,
         avg(dry_bulb_f) AS dry_bulb_f, avg(wet_bulb_f) AS wet_bulb_f, avg(rel_humidity) AS rel_humidity,
         avg(wind_speed_mph) AS wind_speed_mph, avg(station_pressure_in) AS station_pressure_in,
         sum({_PRECIP.strip()}) AS rain
  FROM wd GROUP BY 1, 2
)"""

COERCE_WEATHER_TOKENS_SQL = r"""
SELECT station_id, trim(precip_raw) AS token, count(*) AS rows,
       CASE WHEN trim(precip_raw) = 'T' THEN 0.005 END AS reads_as
FROM weather_hourly
WHERE NOT coalesce(regexp_matches(trim(precip_raw), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)s?$'), false)
GROUP BY 1, 2"""

DRY_SPELLS_SQL = f"""WITH {_HOURLY_WX.strip()},
z AS (SELECT station_id, hour FROM wx WHERE rain = 0),
g AS (SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY station_id ORDER BY hour) AS grp FROM z)
SELECT station_id, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours
FROM g GROUP BY station_id, grp HAVING count(*) > 24"""


def _hourly_weather_gauge_sql() -> str:
    from hydrospark.plans.common_sql import KEPT_READINGS
    return f"""WITH {KEPT_READINGS.strip()}, {_HOURLY_WX.strip()},
st AS (
  SELECT g.weather_station_id AS station_id, k.site_id, {_CEIL.format(t="k.datetime")} AS hour,
         avg(k.value) AS gage_height_ft
  FROM kept_clean k JOIN gauge_sites g ON g.site_id = k.site_id
  WHERE k.parameter_code = '00065' AND NOT k.missing AND g.weather_station_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT wx.station_id, st.site_id, wx.hour, precip_in, dry_bulb_f, wet_bulb_f, rel_humidity, wind_speed_mph,
       station_pressure_in, gage_height_ft
FROM wx JOIN st ON st.station_id = wx.station_id AND st.hour = wx.hour"""


HOURLY_WEATHER_GAUGE_SQL = _hourly_weather_gauge_sql()
