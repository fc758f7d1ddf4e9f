"""Regular time grids per series.

Grids are built in two steps, days and then slots within a day, so no array
ever holds a whole record: each exploded array is at most one day long (or
the number of days in the record for the day step).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.columns import floor_time


def time_grid(bounds: DataFrame, keys: Sequence[str], start: str, end: str, step_seconds: int,
              out: str = "datetime") -> DataFrame:
    """Every multiple of ``step_seconds`` (UTC) from ``start`` to ``end`` inclusive, per key.

    ``start`` and ``end`` must already lie on the grid. Steps up to one day.
    """
    keys = list(keys)
    day = 86_400
    if day % step_seconds:
        raise ValueError("step must divide a day")
    per_day = day // step_seconds
    b = bounds.select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e"))
    days = b.select(*keys, "_s", "_e", F.explode(F.sequence(
        floor_time("_s", day), floor_time("_e", day), F.expr("INTERVAL 1 DAY"))).alias("_d"))
    slots = days.select(*keys, "_s", "_e", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("_i"),
                        "_d")
    t = F.timestamp_micros(F.unix_micros("_d") + F.col("_i").cast("long") * (step_seconds * 1_000_000))
    return slots.select(*keys, t.alias(out), "_s", "_e").filter(
        F.col(out).between(F.col("_s"), F.col("_e"))).drop("_s", "_e")


def month_grid(bounds: DataFrame, keys: Sequence[str], start: str, end: str,
               out: str = "month") -> DataFrame:
    """First instants of every calendar month from ``start`` to ``end`` (both month starts)."""
    keys = list(keys)
    return bounds.select(*keys, F.explode(F.sequence(F.col(start), F.col(end),
                                                     F.expr("INTERVAL 1 MONTH"))).alias(out))
