"""Catchment timing from basin attributes: Kirpich time of concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.sources.tables import Tables

SQKM_PER_SQMI = 2.589988110336
FEET_PER_MILE = 5280.0
# Hack's law, main-channel length in miles from drainage area in square miles: L = 1.4 A^0.6.
HACK_COEFFICIENT = 1.4
HACK_EXPONENT = 0.6


def time_of_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kirpich time of concentration per basin, Tc = 0.0078 L^0.77 S^-0.385
    minutes, L the main channel's length in feet and S its slope.

    Where the channel isn't surveyed, L comes from the drainage area by Hack's
    law and S is the basin's mean slope (m/km) divided by 1000. Basins without
    a positive length or slope get NULL times. ``sequence_days`` is Tc rounded
    up to whole days, the input window a daily model needs to see a storm
    travel through the basin.
    """
    t = Tables(spark, data_dir)
    area_sqmi = F.col("area_gages2") / SQKM_PER_SQMI
    estimate = F.when(area_sqmi > 0, HACK_COEFFICIENT * F.pow(area_sqmi, HACK_EXPONENT) * FEET_PER_MILE)

    def positive(name: str):
        return F.when((F.col(name) > 0) & ~F.isnan(name), F.col(name))

    length_ft = F.coalesce(positive("channel_length_ft"), estimate)
    slope = F.coalesce(positive("channel_slope"), positive("slope_mean") / 1000.0)
    tc = 0.0078 * F.pow(length_ft, 0.77) * F.pow(slope, -0.385)
    x = t.basin_attributes.join(t.basin_channels, "basin_id", "left").select(
        "basin_id", length_ft.alias("length_ft"), slope.alias("slope_ft_per_ft"), tc.alias("tc_minutes"))
    return x.select("*", (F.col("tc_minutes") / 60).alias("tc_hours"), (F.col("tc_minutes") / 1440).alias("tc_days"),
                    F.ceil(F.col("tc_minutes") / 1440).cast("int").alias("sequence_days"))


TIME_OF_CONCENTRATION_SQL = """
WITH x AS (
  SELECT basin_id,
         coalesce(CASE WHEN channel_length_ft > 0 AND NOT isnan(channel_length_ft) THEN channel_length_ft END,
                  CASE WHEN area_gages2 > 0 THEN 1.4 * pow(area_gages2 / 2.589988110336, 0.6) * 5280.0 END) AS length_ft,
         coalesce(CASE WHEN channel_slope > 0 AND NOT isnan(channel_slope) THEN channel_slope END,
                  CASE WHEN slope_mean > 0 AND NOT isnan(slope_mean) THEN slope_mean / 1000.0 END) AS slope_ft_per_ft
  FROM basin_attributes LEFT JOIN basin_channels USING (basin_id)
),
y AS (SELECT *, 0.0078 * pow(length_ft, 0.77) * pow(slope_ft_per_ft, -0.385) AS tc_minutes FROM x)
SELECT *, tc_minutes / 60 AS tc_hours, tc_minutes / 1440 AS tc_days,
       CAST(ceil(tc_minutes / 1440) AS INTEGER) AS sequence_days
FROM y"""
