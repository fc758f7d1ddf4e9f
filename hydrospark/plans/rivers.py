"""Jobs along the real river network: gauge order and the travel times of flood waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import FLOOD_LEVELS, hours_between
from hydrospark.operators import flood as flood_ops
from hydrospark.operators.network import distance_to_end, river_order
from hydrospark.operators.observations import stage_series
from hydrospark.operators.peaks import window_peaks
from hydrospark.plans.common_sql import FLOOD_EVENTS as _FLOOD_EVENTS_CTE
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables

#: How long before and after a flood its wave is looked for at both gauges.
MARGIN = "INTERVAL '72' HOUR"


def site_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauges of every river from upstream to downstream, so that floods can be followed along it.

    A river is named after its last gauge and takes in all tributaries. position counts from the gauge with the most
    links down to the end; links_to_end and miles_to_end give the way left. Gauges whose links run in a loop stay,
    with nulls.
    """
    placed = river_order(distance_to_end(Tables(spark, data_dir).river_links))
    return placed.select("site_id", "river_id", "position", "links_to_end", "miles_to_end")


def travel_times(stage: DataFrame, sites: DataFrame, links: DataFrame) -> DataFrame:
    """Per link and flood level, the floods at the lower gauge that the upper one saw too, and their lags in hours.

    A lag is the time from the upper gauge's peak to the lower one's, both taken from 3 days before to 3 days after
    the flood. ``stage`` is read several times, so hand over a stored table.
    """
    links = links.where("next_site_id is not null").select("site_id", "next_site_id")
    floods = flood_ops.flood_events(stage.join(links.select(F.col("next_site_id").alias("site_id")), "site_id", "left_semi"), sites)
    floods = floods.select(F.col("site_id").alias("next_site_id"), "level", "event_no", (F.col("start_time") - F.expr(MARGIN)).alias("from_time"),
                           (F.col("end_time") + F.expr(MARGIN)).alias("to_time"))
    keys = ["site_id", "next_site_id", "level", "event_no"]
    # The lower gauge's own peak is looked up once for each flood, not once for each tributary.
    windows = floods.withColumn("site_id", F.col("next_site_id")).unionByName(floods.join(links, "next_site_id").where("site_id <> next_site_id"))
    peaks = window_peaks(stage, windows, keys).select(*keys, "peak_time")
    lower = peaks.where("site_id = next_site_id").select(*keys[1:], F.col("peak_time").alias("lower_time"))
    own = links.where("site_id = next_site_id")  # a gauge that names itself
    upper = peaks.where("site_id <> next_site_id").unionByName(peaks.join(own, ["site_id", "next_site_id"], "left_semi"))
    lag = hours_between(F.col("lower_time"), F.col("peak_time"))
    lags = (upper.join(lower, keys[1:]).groupBy("site_id", "next_site_id", "level")
            .agg(F.count("*").alias("floods"), F.median(lag).alias("median_lag_hours"), F.min(lag).alias("min_lag_hours"),
                 F.max(lag).alias("max_lag_hours")))
    levels = F.explode(F.array(*(F.lit(name) for name, _, _ in FLOOD_LEVELS))).alias("level")
    return (links.select("site_id", "next_site_id", levels).join(lags, ["site_id", "next_site_id", "level"], "left")
            .withColumn("floods", F.coalesce("floods", F.lit(0)).cast("bigint")))


def flood_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long flood waves take from each gauge to the next one downstream, by flood level, over the whole record."""
    t = Tables(spark, data_dir)
    ends = t.river_links.where("next_site_id is not null").select(F.explode(F.array("site_id", "next_site_id")).alias("site_id"))
    stage = stage_series(t.readings.join(ends.distinct(), "site_id", "left_semi"))
    return travel_times(publish(stage, product_folder(spark, None), "stage"), t.gauge_sites, t.river_links)


# --- reference SQL ----------------------------------------------------------------------------

SITE_NETWORK_SQL = """
WITH RECURSIVE l AS (
  SELECT site_id, CASE WHEN next_site_id IN (SELECT site_id FROM river_links) THEN next_site_id END AS next_site_id,
         CASE WHEN NOT isnan(channel_miles) THEN channel_miles END AS miles FROM river_links
),
down AS (
  SELECT site_id, site_id AS river_id, 0 AS links_to_end, CAST(0 AS DOUBLE) AS miles_to_end FROM l WHERE next_site_id IS NULL
  UNION ALL
  SELECT l.site_id, d.river_id, d.links_to_end + 1, d.miles_to_end + l.miles FROM l JOIN down d ON l.next_site_id = d.site_id
)
SELECT l.site_id, d.river_id,
       CASE WHEN d.river_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY d.river_id ORDER BY d.links_to_end DESC, l.site_id) END AS position,
       d.links_to_end, d.miles_to_end
FROM l LEFT JOIN down d ON l.site_id = d.site_id"""

FLOOD_TRAVEL_TIMES_SQL = f"""
WITH {_FLOOD_EVENTS_CTE.strip()},
links AS (SELECT site_id, next_site_id FROM river_links WHERE next_site_id IS NOT NULL),
w AS (SELECT site_id AS next_site_id, level, event_no, start_time - INTERVAL 3 DAY AS t0, end_time + INTERVAL 3 DAY AS t1 FROM events),
low AS (
  SELECT w.next_site_id, w.level, w.event_no, arg_max(s.datetime, (s.value, -epoch_us(s.datetime))) AS peak
  FROM w JOIN stage s ON s.site_id = w.next_site_id AND s.datetime BETWEEN w.t0 AND w.t1 GROUP BY ALL
),
high AS (
  SELECT l.site_id, w.next_site_id, w.level, w.event_no, arg_max(s.datetime, (s.value, -epoch_us(s.datetime))) AS peak
  FROM links l JOIN w ON w.next_site_id = l.next_site_id
  JOIN stage s ON s.site_id = l.site_id AND s.datetime BETWEEN w.t0 AND w.t1 GROUP BY ALL
),
lags AS (
  SELECT h.site_id, h.next_site_id, h.level, epoch(low.peak - h.peak) / 3600.0 AS lag
  FROM high h JOIN low USING (next_site_id, level, event_no)
)
SELECT l.site_id, l.next_site_id, v.level, count(g.lag) AS floods, median(g.lag) AS median_lag_hours,
       min(g.lag) AS min_lag_hours, max(g.lag) AS max_lag_hours
FROM links l CROSS JOIN (VALUES ('action'), ('minor'), ('moderate'), ('major')) v(level)
LEFT JOIN lags g ON g.site_id = l.site_id AND g.next_site_id = l.next_site_id AND g.level = v.level
GROUP BY l.site_id, l.next_site_id, v.level"""
