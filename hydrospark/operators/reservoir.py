"""Reservoir day cleaning, capacity, percent full and operating-zone bands.

The zone table has a handful of rows per reservoir. Jobs attach it with an
equi-join on ``reservoir_id`` (a per-reservoir array of bands, so each day row
meets exactly one row), never with a range join over all days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.columns import col_, pct_full

# Percent-full breaks of the fixed five-zone rule curve: [0,50), [50,65), [65,80), [80,90), [90,100].
RULE_CURVE_BREAKS = [50.0, 65.0, 80.0, 90.0]
# Drought levels of the daily index, counted cumulatively (a day at or below each).
DROUGHT_LEVELS = [-0.5, -1.0, -1.5, -2.0]
# Right-closed bin edges of the index and of percent full for release factors.
INDEX_EDGES = [-1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5]
STORAGE_EDGES = [0.0, 40.0, 50.0, 65.0, 80.0, 90.0, 100.0]


def capacity(zones: DataFrame) -> DataFrame:
    """(reservoir_id, capacity_af): one capacity per reservoir."""
    return zones.groupBy("reservoir_id").agg(F.max("capacity_af").alias("capacity_af"))


def distinct_days(daily: DataFrame) -> DataFrame:
    """One row per reservoir and date (repeated days are exact copies)."""
    return daily.dropDuplicates(["reservoir_id", "date"])


def valid_days(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct days with inflow, storage and release present and non-negative,
    with ``capacity_af`` and ``pct_full`` attached."""
    d = distinct_days(daily)
    ok = F.lit(True)
    for c in ("inflow_cfs", "storage_af", "release_cfs"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0)
    d = d.filter(ok).join(capacity(zones), "reservoir_id")
    return d.withColumn("pct_full", pct_full("storage_af", "capacity_af"))


def rule_curve_zone(pct, breaks: Sequence[float] = RULE_CURVE_BREAKS) -> Column:
    """Zone 1..len(breaks)+1 of a percent-full value; the top zone is closed and
    takes everything above it."""
    p = col_(pct)
    out = None
    for i, b in enumerate(breaks):
        out = F.when(p < b, i + 1) if out is None else out.when(p < b, i + 1)
    return F.when(p.isNull(), F.lit(None).cast("int")).otherwise(out.otherwise(len(breaks) + 1))


def _range_numbers(text: Column) -> tuple[Column, Column]:
    t = F.regexp_replace(text, r"[\s%,]", "")
    lo = F.regexp_extract(t, r"^(-?[0-9.]+)-", 1)
    hi = F.regexp_extract(t, r"-(-?[0-9.]+)$", 1)
    return (F.when(lo != "", lo.cast("double")), F.when(hi != "", hi.cast("double")))


def zone_bands(zones: DataFrame) -> DataFrame:
    """(reservoir_id, bands): the zones' percent bands as an array sorted by zone."""
    lo, hi = _range_numbers(F.col("storage_range_percent"))
    z = zones.dropDuplicates(["reservoir_id", "zone"]).select(
        "reservoir_id", F.struct(F.col("zone"), lo.alias("lower"), hi.alias("upper"),
                                 F.col("typical_release_cfs")).alias("b"))
    return z.groupBy("reservoir_id").agg(F.array_sort(F.collect_list("b")).alias("bands"))


def band_of(pct, bands) -> Column:
    """The lowest-numbered band with lower <= pct <= upper, or NULL."""
    p = col_(pct)
    hit = F.filter(col_(bands), lambda b: (b["lower"] <= p) & (p <= b["upper"]))
    return F.when(p.isNotNull(), hit[0])


def right_closed_bins(x, edges: Sequence[float], open_ends: bool) -> Column:
    """Struct (bin_low, bin_high) of the right-closed bin holding ``x``.

    With ``open_ends`` the bins below the first and above the last edge are
    included with a NULL open edge; otherwise values outside (first, last] get NULL.
    """
    v = col_(x)
    pairs = list(zip(edges[:-1], edges[1:]))
    out = None

    def mk(lo, hi):
        return F.struct(F.lit(lo).cast("double").alias("bin_low"), F.lit(hi).cast("double").alias("bin_high"))

    conds = []
    if open_ends:
        conds.append((v <= edges[0], mk(None, edges[0])))
    conds += [((v > lo) & (v <= hi), mk(lo, hi)) for lo, hi in pairs]
    if open_ends:
        conds.append((v > edges[-1], mk(edges[-1], None)))
    for c, s in conds:
        out = F.when(c, s) if out is None else out.when(c, s)
    return out
