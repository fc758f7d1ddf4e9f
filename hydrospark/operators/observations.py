"""Reading-feed cleaning: deduplication, missing values and derived series.

The feed holds exact repeats (same ``arrival_id``) and corrections (same site,
time and parameter delivered again with a larger ``arrival_id``). One hash
aggregate with ``max_by`` keeps the latest delivery per cell. Few readings
repeat, so they are dealt out first, to more tasks the more there are, and the
key (site, time, parameter) has no hot values even when one site dominates the feed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.columns import (DISCHARGE, STAGE, clean_value, floor_time,
                                          is_missing)

READING_KEYS = ["site_id", "datetime", "parameter_code"]
#: Readings that one task compares, which bounds its memory.
TASK_ROWS = 1_000_000


def dealt_out(readings: DataFrame, keys=READING_KEYS) -> DataFrame:
    """``readings`` in tasks of about ``TASK_ROWS`` rows, with all deliveries of a key in the same one."""
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / TASK_ROWS))
    return readings.repartition(tasks, *keys)


def latest_readings(readings: DataFrame, keys=READING_KEYS, order: str = "arrival_id") -> DataFrame:
    """One row per key: the delivery with the largest ``order`` value.

    Adds ``missing`` (value null, NaN or -999999) and ``clean`` (the value with
    missing turned into NULL). Columns are picked one by one, so those that a query doesn't
    use drop out, and without text columns the rows are hashed instead of sorted.
    """
    rest = [c for c in readings.columns if c not in keys]
    kept = (dealt_out(readings, keys).groupBy(*keys)
            .agg(*[(F.max(c) if c == order else F.max_by(c, order)).alias(c) for c in rest]))
    return kept.withColumn("missing", is_missing("value")).withColumn("clean", clean_value("value"))


def latest_values(readings: DataFrame) -> DataFrame:
    """:func:`latest_readings` over only the key, value and arrival columns, so
    the scan reads nothing else."""
    return latest_readings(readings.select(*READING_KEYS, "value", "arrival_id"))


def valid_series(readings: DataFrame, parameter: str) -> DataFrame:
    """Deduplicated, non-missing readings of one parameter: (site_id, datetime, value)."""
    # Only the columns the result needs go into the dedupe, so the scan reads just those.
    r = readings.filter(F.col("parameter_code") == parameter).select(*READING_KEYS, "value", "arrival_id")
    kept = latest_readings(r)
    return kept.filter(~F.col("missing")).select("site_id", "datetime", F.col("clean").alias("value"))


def hourly_mean(readings: DataFrame, parameter: str, agg: str = "avg") -> DataFrame:
    """Per site and UTC hour floor, the mean (or ``agg``) of valid readings of one parameter."""
    s = valid_series(readings, parameter)
    fn = getattr(F, agg)
    return (s.groupBy("site_id", floor_time("datetime", 3600).alias("hour"))
            .agg(fn("value").alias("value")))


def daily_means(readings: DataFrame, parameter: str = DISCHARGE) -> DataFrame:
    """Per site and UTC date: count ``n`` and mean of valid readings (dates with none absent)."""
    s = valid_series(readings, parameter)
    return (s.groupBy("site_id", F.to_date("datetime").alias("date"))
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean")))


def daily_grid_means(readings: DataFrame, completeness: float = 0.8, expected: int = 96,
                     parameter: str = DISCHARGE) -> DataFrame:
    """Daily means on every date from each site's first to last date with a value.

    A mean counts only when at least ``ceil(completeness * expected)`` readings
    fall on the date; other dates (including ones with no reading) get NULL.
    Columns: site_id, date, n, daily_mean, complete.
    """
    import math

    need = math.ceil(round(completeness * expected, 9))
    d = daily_means(readings, parameter)
    bounds = d.groupBy("site_id").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    grid = bounds.select("site_id", F.explode(F.sequence("d0", "d1")).alias("date"))
    out = grid.join(d, ["site_id", "date"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("site_id", "date", n.alias("n"),
                      F.when(n >= need, F.col("mean")).alias("daily_mean"),
                      (n >= need).alias("complete"))


def complete_daily_flow(readings: DataFrame, completeness: float = 0.8, expected: int = 96) -> DataFrame:
    """(site_id, date, daily_mean) for dates whose mean meets the completeness rule."""
    return (daily_grid_means(readings, completeness, expected)
            .filter(F.col("daily_mean").isNotNull()).select("site_id", "date", "daily_mean"))


def stage_series(readings: DataFrame) -> DataFrame:
    """Deduplicated non-missing stage readings (site_id, datetime, value)."""
    return valid_series(readings, STAGE)
