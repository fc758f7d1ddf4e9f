"""Samples and forecasts for stage models: hours of a gauge and its upstream neighbour, and networks trained elsewhere."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hydrospark.functions.columns import STAGE
from hydrospark.operators.observations import hourly_mean
from hydrospark.plans.common_sql import KEPT_READINGS
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables

PAST, NEXT = 24, 4


def hourly_stage(readings: DataFrame) -> DataFrame:
    """The highest stage per site and UTC hour: site_id, hour (hours since 1970) and stage."""
    found = hourly_mean(readings, STAGE, "max")
    return found.select("site_id", F.expr("unix_micros(hour) div 3600000000").alias("hour"), F.col("value").alias("stage"))


def _run(keys: list[str], first: int, last: int) -> Column:
    """The stages from ``first`` to ``last`` hours after each row, oldest first; null unless all are known."""
    hours = F.collect_list("stage").over(Window.partitionBy(*keys).orderBy("hour").rangeBetween(first, last))
    return F.when(F.size(hours) == last - first + 1, hours)


def fill_short_gaps(stage: DataFrame, keys: list[str], limit: int = 2) -> DataFrame:
    """Add the first ``limit`` hours of every gap between known hours, on the line between its ends."""
    after = Window.partitionBy(*keys).orderBy("hour")
    ends = stage.withColumn("next_hour", F.lead("hour").over(after)).withColumn("next_value", F.lead("stage").over(after))
    gap = F.col("next_hour") - F.col("hour")
    steps = F.when(gap > 1, F.sequence(F.lit(0), F.least(F.lit(limit), gap - 1).cast("int"))).otherwise(F.array(F.lit(0)))
    value = F.when(F.col("k") == 0, F.col("stage")).otherwise(F.col("stage") + (F.col("next_value") - F.col("stage")) * F.col("k") / gap)
    return (ends.withColumn("k", F.explode(steps))
            .select(*keys, (F.col("hour") + F.col("k")).alias("hour"), value.alias("stage")))


def flood_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples to train a stage forecaster: 24 hours of a gauge and its upstream neighbour, and the gauge's next 4 hours.

    The time both gauges cover is cut at 70 and 85 percent into training, validation and test. Samples whose next hours
    cross a cut are dropped, so no target is seen in two of them. site_id is the upstream gauge.
    """
    t = Tables(spark, data_dir)
    stage = publish(hourly_stage(t.readings), product_folder(spark, None), "hourly_stage")
    bounds = stage.groupBy("site_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    links = t.river_links.where("next_site_id is not null").select("site_id", "next_site_id")
    periods = (links.join(bounds, "site_id").join(bounds.toDF("next_site_id", "next_first", "next_last"), "next_site_id")
               .select("site_id", "next_site_id", F.greatest("first", "next_first").alias("start"), F.least("last", "next_last").alias("end"))
               .where("start <= end"))

    def side(gauge: str) -> DataFrame:
        known = stage.withColumnRenamed("site_id", "gauge").join(periods.withColumn("gauge", F.col(gauge)), "gauge")
        return fill_short_gaps(known.where(F.col("hour").between(F.col("start"), F.col("end"))).select("site_id", "hour", "stage"), ["site_id"])

    donor = side("site_id").select("site_id", "hour", _run(["site_id"], 1 - PAST, 0).alias("donor_stage"))
    target = side("next_site_id").select("site_id", "hour", _run(["site_id"], 1 - PAST, 0).alias("target_stage"), _run(["site_id"], 1, NEXT).alias("next_stage"))
    both = (target.where("target_stage is not null and next_stage is not null").join(donor.where("donor_stage is not null"), ["site_id", "hour"])
            .join(periods, "site_id"))
    first = F.col("hour") + 1 - F.col("start")
    hours = F.col("end") - F.col("start") + 1
    cuts = [F.floor(7 * hours / 10), F.floor(17 * hours / 20)]
    split = (F.when(first + NEXT <= cuts[0], "train").when((first >= cuts[0]) & (first + NEXT <= cuts[1]), "validation").when(first >= cuts[1], "test"))
    return (both.withColumn("split", split).where("split is not null")
            .select("site_id", "next_site_id", F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("start_hour"), "split", "donor_stage", "target_stage", "next_stage"))


def forecast_stage(stage: DataFrame, load_network: Callable[[], Callable[[np.ndarray], np.ndarray]], batch_size: int = 4096) -> DataFrame:
    """Forecast the next 4 hours at every hour that ends 24 known ones, with a network trained elsewhere.

    ``load_network`` returns a function from an array of n x 24 stages (feet, oldest first) to one of n x 4. It runs once
    in each Python worker, which keeps the network for all its batches. ``stage`` has site_id, hour and stage as from
    :func:`hourly_stage`. Returns a row for each site, issue_time and lead_hours, beside the stage seen then.
    """
    network = predict_batch_udf(load_network, return_type=ArrayType(DoubleType()), batch_size=batch_size, input_tensor_shapes=[[PAST]])
    order = Window.partitionBy("site_id").orderBy("hour")
    seen = F.array(*(F.max("stage").over(order.rangeBetween(k, k)) for k in range(1, NEXT + 1)))
    runs = stage.select("site_id", "hour", _run(["site_id"], 1 - PAST, 0).alias("past"), seen.alias("seen")).where("past is not null")
    leads = F.posexplode(F.arrays_zip(network("past").alias("forecast"), F.col("seen").alias("seen"))).alias("k", "lead")
    rows = runs.select("site_id", "hour", leads)
    lead = F.col("k") + 1
    return rows.select("site_id", F.timestamp_seconds(F.col("hour") * 3600).alias("issue_time"), lead.cast("int").alias("lead_hours"),
                       F.timestamp_seconds((F.col("hour") + lead) * 3600).alias("valid_time"), F.col("lead")["forecast"].alias("forecast_ft"),
                       F.col("lead")["seen"].alias("observed_ft"))


# --- reference SQL ----------------------------------------------------------------------------

HOURLY_STAGE_SQL = f"""{KEPT_READINGS.strip()},
st AS (SELECT site_id, epoch_us(datetime) // 3600000000 AS h, max(value) AS v FROM kept_clean
       WHERE parameter_code = '00065' AND NOT missing GROUP BY ALL)"""

FLOOD_TRAINING_SET_SQL = f"""
WITH {HOURLY_STAGE_SQL},
b AS (SELECT site_id, min(h) AS a, max(h) AS z FROM st GROUP BY site_id),
l AS (
  SELECT r.site_id, r.next_site_id, greatest(b.a, c.a) AS a, least(b.z, c.z) AS z
  FROM river_links r JOIN b USING (site_id) JOIN b c ON c.site_id = r.next_site_id WHERE greatest(b.a, c.a) <= least(b.z, c.z)
),
k AS (
  SELECT l.site_id, side, h, v, lead(h) OVER w AS nh, lead(v) OVER w AS nv
  FROM l CROSS JOIN (VALUES ('d'), ('t')) s(side) JOIN st ON st.site_id = CASE side WHEN 'd' THEN l.site_id ELSE l.next_site_id END AND h BETWEEN a AND z
  WINDOW w AS (PARTITION BY l.site_id, side ORDER BY h)
),
f AS (
  SELECT site_id, side, h, v FROM k UNION ALL
  SELECT site_id, side, h + i, v + (nv - v) * i / (nh - h) FROM k CROSS JOIN (VALUES (1), (2)) g(i) WHERE i < nh - h
),
x AS (
  SELECT site_id, side, h, list(v) OVER p AS past, list(v) OVER n AS next FROM f
  WINDOW p AS (PARTITION BY site_id, side ORDER BY h RANGE BETWEEN 23 PRECEDING AND CURRENT ROW),
         n AS (PARTITION BY site_id, side ORDER BY h RANGE BETWEEN 1 FOLLOWING AND 4 FOLLOWING)
),
s AS (
  SELECT l.site_id, l.next_site_id, t.h + 1 AS h, t.h + 1 - l.a AS i, 7 * (z - a + 1) // 10 AS c1, 17 * (z - a + 1) // 20 AS c2,
         d.past AS donor_stage, t.past AS target_stage, t.next AS next_stage
  FROM l JOIN x t ON t.site_id = l.site_id AND t.side = 't' JOIN x d ON d.site_id = l.site_id AND d.side = 'd' AND d.h = t.h
  WHERE len(d.past) = 24 AND len(t.past) = 24 AND len(t.next) = 4
)
SELECT site_id, next_site_id, make_timestamp(h * 3600000000) AS start_hour,
       CASE WHEN i + 3 < c1 THEN 'train' WHEN i >= c1 AND i + 3 < c2 THEN 'validation' ELSE 'test' END AS split,
       donor_stage, target_stage, next_stage
FROM s WHERE i + 3 < c1 OR (i >= c1 AND i + 3 < c2) OR i >= c2"""
