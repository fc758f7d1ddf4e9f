"""Highest readings within many, possibly overlapping, time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOUR = 3_600_000_000


def _span(first: Column, last: Column, unit: int) -> Column:
    """Blocks first, ..., last - 1 of ``unit`` hours; none if there are no such blocks."""
    blocks = F.transform(F.sequence(first, F.greatest(last - 1, first)), lambda at: F.struct(F.lit(unit).alias("unit"), at.alias("at")))
    return F.when(first < last, blocks).otherwise(F.slice(blocks, 1, 0))


def window_peaks(series: DataFrame, windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The highest value of a gauge within each window, and the first time it was reached.

    ``series`` has site_id, datetime and value; ``windows`` has site_id, from_time and to_time, both inclusive, and
    is identified by ``keys`` (site_id among them). Returns the keys, peak_value and peak_time. Windows without a
    reading have no row.

    The series is summed up once in its highest value of every hour and day. A window reads whole days, whole hours
    at its ends, and single readings only in the two hours it cuts. So readings aren't copied once per window.
    """
    peak = F.max(F.struct("value", (-F.unix_micros("datetime")).alias("before"))).alias("peak")
    hour = F.expr(f"unix_micros(datetime) div {_HOUR}")
    hours = series.groupBy("site_id", hour.alias("at")).agg(peak)
    days = hours.groupBy("site_id", F.expr("at div 24").alias("at")).agg(F.max("peak").alias("peak"))
    blocks = hours.withColumn("unit", F.lit(1)).unionByName(days.withColumn("unit", F.lit(24)))

    cut = windows.select(*keys, F.unix_micros("from_time").alias("low"), F.unix_micros("to_time").alias("high"))
    cut = cut.withColumn("h0", F.expr(f"(low + {_HOUR - 1}) div {_HOUR}")).withColumn("h1", F.expr(f"(high + 1) div {_HOUR}"))
    cut = cut.withColumn("d0", F.expr("(h0 + 23) div 24")).withColumn("d1", F.expr("h1 div 24"))
    whole = F.when(F.col("d0") < F.col("d1"), F.concat(_span(F.col("h0"), F.col("d0") * 24, 1), _span(F.col("d0"), F.col("d1"), 24),
                                                       _span(F.col("d1") * 24, F.col("h1"), 1))).otherwise(_span(F.col("h0"), F.col("h1"), 1))
    from_blocks = (cut.select(*keys, F.explode(whole).alias("block")).select(*keys, "block.*")
                   .join(blocks, ["site_id", "unit", "at"]).select(*keys, "peak"))
    ends = F.array_distinct(F.array(F.expr(f"low div {_HOUR}"), F.expr(f"high div {_HOUR}")))
    single = series.select("site_id", "datetime", "value", hour.alias("at"))
    from_ends = (cut.select(*keys, "low", "high", F.explode(ends).alias("at")).join(single, ["site_id", "at"])
                 .where(F.unix_micros("datetime").between(F.col("low"), F.col("high")))
                 .select(*keys, F.struct("value", (-F.unix_micros("datetime")).alias("before")).alias("peak")))
    best = from_blocks.unionByName(from_ends).groupBy(*keys).agg(F.max("peak").alias("peak"))
    return best.select(*keys, F.col("peak.value").alias("peak_value"), F.timestamp_micros(-F.col("peak.before")).alias("peak_time"))
