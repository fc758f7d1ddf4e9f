"""Reservoir operation jobs: storage, stress, zones, special conditions,
release drivers and factors, drought frequency and skill, thresholds,
adaptive releases and the nested operations summary.

Every statistic is per reservoir (or per reservoir and a small class such as
a zone, month or bin). A reservoir's record is one contiguous run of days, so
exact percentiles and windows per reservoir are bounded by record length, not
by the number of reservoirs; reservoirs spread over tasks by hash.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import round_half_away
from hydrospark.operators.drought import index_class, interpolate, monthly_means, standardized_index
from hydrospark.operators.reservoir import (DROUGHT_LEVELS, INDEX_EDGES, STORAGE_EDGES, band_of, capacity,
                                            distinct_days, right_closed_bins, rule_curve_zone, valid_days,
                                            zone_bands)
from hydrospark.sources.tables import Tables

KEY = "reservoir_id"


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return valid_days(t.reservoir_daily, t.reservoir_zones)


def daily_index(days: DataFrame) -> DataFrame:
    """Valid days with ``ssi``: the scale-1 index of their month's mean inflow."""
    m = monthly_means(days, [KEY], "date", "inflow_cfs")
    s = standardized_index(m, [KEY], [1]).select(KEY, "month", "ssi")
    return days.withColumn("month", F.trunc("date", "month")).join(s, [KEY, "month"], "left")


# --- storage ---------------------------------------------------------------------------------

def monthly_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean storage and percent full (2 decimals) per reservoir and month end."""
    t = Tables(spark, data_dir)
    d = distinct_days(t.reservoir_daily).filter(F.col("storage_af").isNotNull())
    m = d.groupBy(KEY, F.last_day("date").alias("month_end")).agg(F.avg("storage_af").alias("mean_storage_af"))
    m = m.join(capacity(t.reservoir_zones), KEY, "left")
    return m.select(KEY, "month_end", "mean_storage_af",
                    round_half_away(F.lit(100.0) * F.col("mean_storage_af") / F.col("capacity_af"), 2)
                    .alias("pct_full"))


STRESS_CONDITIONS = ["below_50", "below_40", "below_35", "rapid_decline"]


def stress_flags(days: DataFrame, decline_points: float = 10.0, decline_rows: int = 30) -> DataFrame:
    """Days with one boolean column per stress condition."""
    w = Window.partitionBy(KEY).orderBy("date")
    back = F.lag("pct_full", decline_rows).over(w)
    return days.select("*", (F.col("pct_full") < 50).alias("below_50"), (F.col("pct_full") < 40).alias("below_40"),
                       (F.col("pct_full") < 35).alias("below_35"),
                       F.coalesce(back - F.col("pct_full") > decline_points, F.lit(False)).alias("rapid_decline"))


def _per_condition(flagged: DataFrame, conditions, aggs) -> DataFrame:
    """One row per reservoir and condition over the days meeting it (0 days kept)."""
    arr = F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("hit")) for c in conditions])
    x = flagged.select("*", F.explode(arr).alias("_c")).select("*", "_c.condition", "_c.hit")
    hit = F.col("hit")
    return x.groupBy(KEY, "condition").agg(F.count_if(hit).alias("days"), *[a(hit) for a in aggs])


def storage_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days under each stress condition with mean inflow, storage and release."""
    f = stress_flags(_days(spark, data_dir))
    aggs = [lambda h, c=c, n=n: F.avg(F.when(h, F.col(c))).alias(n)
            for c, n in [("inflow_cfs", "mean_inflow_cfs"), ("storage_af", "mean_storage_af"),
                         ("release_cfs", "mean_release_cfs")]]
    return _per_condition(f, STRESS_CONDITIONS, aggs)


# --- zones -----------------------------------------------------------------------------------

def rule_curve_zones(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """Release statistics per fixed percent-full zone with more than ``min_days``
    days, classed low / medium / high against the span of the zone medians."""
    d = _days(spark, data_dir).withColumn("zone", rule_curve_zone("pct_full"))
    z = d.groupBy(KEY, "zone").agg(
        F.count("*").alias("days"), F.avg("release_cfs").alias("mean_release"),
        F.percentile("release_cfs", [0.5, 0.25, 0.75]).alias("q"),
        F.min("release_cfs").alias("min_release"), F.max("release_cfs").alias("max_release"))
    z = z.filter(F.col("days") > min_days).select(
        KEY, F.col("zone").cast("int"), "days", "mean_release", F.col("q")[0].alias("median_release"),
        F.col("q")[1].alias("p25_release"), F.col("q")[2].alias("p75_release"), "min_release", "max_release")
    w = Window.partitionBy(KEY)
    lo, hi = F.min("median_release").over(w), F.max("median_release").over(w)
    cls = (F.when(F.col("median_release") < lo + 0.3 * (hi - lo), "low")
           .when(F.col("median_release") < lo + 0.7 * (hi - lo), "medium").otherwise("high"))
    return z.withColumn("release_class", cls)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reservoir day (repeats kept) with its percent full, the first zone
    whose band holds it, and that zone's typical release."""
    t = Tables(spark, data_dir)
    z = t.reservoir_zones
    d = (t.reservoir_daily.join(capacity(z), KEY, "left").join(zone_bands(z), KEY, "left")
         .withColumn("pct_full", F.lit(100.0) * F.col("storage_af") / F.col("capacity_af")))
    b = band_of(F.col("pct_full"), F.col("bands"))
    return d.select(KEY, "date", "pct_full", b["zone"].alias("zone"), b["typical_release_cfs"].alias(
        "typical_release_cfs"))


# --- special conditions and drivers ----------------------------------------------------------

SPECIAL_CONDITIONS = ["conservation", "refill", "spillway", "drought"]


def special_flags(days: DataFrame) -> DataFrame:
    """Days with the four special-condition flags from per-reservoir percentiles."""
    p = days.groupBy(KEY).agg(F.percentile("inflow_cfs", [0.1, 0.25, 0.75]).alias("iq"),
                              F.percentile("pct_full", 0.25).alias("s25"))
    d = days.join(p, KEY)
    inflow, pct = F.col("inflow_cfs"), F.col("pct_full")
    return d.select("*", ((inflow <= F.col("iq")[1]) & (pct >= 50) & (pct < 80)).alias("conservation"),
                    ((inflow >= F.col("iq")[2]) & (pct <= F.col("s25"))).alias("refill"),
                    (pct >= 95).alias("spillway"), (inflow <= F.col("iq")[0]).alias("drought"))


def special_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release statistics under conservation, refill, spillway and drought conditions."""
    f = special_flags(_days(spark, data_dir))

    def rel(h):
        return F.when(h, F.col("release_cfs"))

    aggs = [lambda h: F.avg(rel(h)).alias("mean_release"),
            lambda h: F.percentile(rel(h), [0.25, 0.5, 0.75]).alias("_q")]
    out = _per_condition(f, SPECIAL_CONDITIONS, aggs)
    return out.select(KEY, "condition", "days", "mean_release", F.col("_q")[0].alias("p25_release"),
                      F.col("_q")[1].alias("median_release"), F.col("_q")[2].alias("p75_release"))


def _corr(x: str, y: str) -> Column:
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(den > 0, F.covar_pop(x, y) / den)


def strength_class(r) -> Column:
    a = F.abs(r)
    return (F.when(a >= 0.7, "strong").when(a >= 0.5, "moderate").when(a >= 0.3, "weak")
            .when(a.isNotNull(), "negligible"))


def release_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of release with inflow and with storage, strength, weight and rank."""
    d = _days(spark, data_dir)
    a = d.groupBy(KEY).agg(_corr("release_cfs", "inflow_cfs").alias("ri"),
                           _corr("release_cfs", "storage_af").alias("rs"))
    tot = F.abs("ri") + F.abs("rs")
    x = a.select(KEY, tot.alias("tot"), F.explode(F.array(
        F.struct(F.lit("inflow").alias("driver"), F.col("ri").alias("r"), F.lit(0).alias("o"),
                 (F.coalesce(F.abs("ri"), F.lit(-1.0)) >= F.coalesce(F.abs("rs"), F.lit(-1.0))).alias("first")),
        F.struct(F.lit("storage").alias("driver"), F.col("rs").alias("r"), F.lit(1).alias("o"),
                 (F.coalesce(F.abs("rs"), F.lit(-1.0)) > F.coalesce(F.abs("ri"), F.lit(-1.0))).alias("first"))))
        .alias("d")).select(KEY, "tot", "d.*")
    weight = F.when(F.col("tot") > 0, F.abs("r") / F.col("tot"))
    return x.select(KEY, "driver", "r", (F.col("r") * F.col("r")).alias("r2"), strength_class(F.col("r"))
                    .alias("strength"), weight.alias("weight"),
                    F.when(F.col("first"), 1).otherwise(2).cast("int").alias("rank"))


# --- index-based jobs ------------------------------------------------------------------------

def drought_frequency(spark: SparkSession, data_dir: str, levels=tuple(DROUGHT_LEVELS)) -> DataFrame:
    """Days at or below each drought level of the daily index, their share and means."""
    d = daily_index(_days(spark, data_dir))
    lv = F.explode(F.array(*[F.lit(float(v)) for v in levels])).alias("level")
    x = d.select(KEY, "ssi", "storage_af", "release_cfs", lv)
    hit = F.coalesce(F.col("ssi") <= F.col("level"), F.lit(False))
    tot = d.groupBy(KEY).agg(F.count("*").alias("all_days"))
    a = x.groupBy(KEY, "level").agg(
        F.count_if(hit).alias("days"), F.avg(F.when(hit, F.col("ssi"))).alias("mean_index"),
        F.avg(F.when(hit, F.col("storage_af"))).alias("mean_storage_af"),
        F.avg(F.when(hit, F.col("release_cfs"))).alias("mean_release_cfs"))
    a = a.join(tot, KEY)
    return a.select(KEY, "level", "days", (F.lit(100.0) * F.col("days") / F.col("all_days")).alias("share_pct"),
                    "mean_index", "mean_storage_af", "mean_release_cfs")


def factor_table(days: DataFrame, min_count: int = 3) -> DataFrame:
    """Release factors per index bin and storage bin, with each bin's mean
    index or percent full (``center``) for interpolation."""
    d = daily_index(days)
    d = d.join(d.groupBy(KEY).agg(F.avg("release_cfs").alias("mean_all")), KEY)
    out = []
    for kind, x, edges, open_ends in [("index", "ssi", INDEX_EDGES, True),
                                      ("storage", "pct_full", STORAGE_EDGES, False)]:
        b = right_closed_bins(F.col(x), edges, open_ends)
        y = d.select(KEY, "release_cfs", "mean_all", F.col(x).alias("x"), b.alias("b")).filter(
            F.col("b").isNotNull())
        a = y.groupBy(KEY, "b.bin_low", "b.bin_high").agg(
            F.count("*").alias("days"), F.avg("release_cfs").alias("m"), F.first("mean_all").alias("mean_all"),
            F.avg("x").alias("center"))
        out.append(a.filter(F.col("days") >= min_count).select(
            KEY, F.lit(kind).alias("kind"), "bin_low", "bin_high", "days",
            F.when(F.col("mean_all") != 0, F.col("m") / F.col("mean_all")).alias("factor"), "center"))
    return out[0].unionByName(out[1])


def empirical_factors(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Mean release per index bin and storage bin over the reservoir's mean release."""
    return factor_table(_days(spark, data_dir), min_count).drop("center")


def binned_release_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean release per 5-percent storage band and inflow decile."""
    d = _days(spark, data_dir)
    e = d.groupBy(KEY).agg(F.percentile("inflow_cfs", [i / 10 for i in range(10)]).alias("edges"))
    d = d.join(e, KEY)
    decile = F.aggregate(F.col("edges"), F.lit(0), lambda acc, v: acc + F.when(F.col("inflow_cfs") >= v, 1)
                         .otherwise(0))
    x = d.select(KEY, F.floor(F.col("pct_full") / 5).cast("int").alias("storage_band"),
                 decile.cast("int").alias("decile"), "release_cfs")
    return x.groupBy(KEY, "storage_band", "decile").agg(F.count("*").alias("days"),
                                                        F.avg("release_cfs").alias("mean_release"))


def _valid_release(spark, data_dir) -> DataFrame:
    d = distinct_days(Tables(spark, data_dir).reservoir_daily)
    return d.filter(F.col("release_cfs").isNotNull() & ~F.isnan("release_cfs") & (F.col("release_cfs") >= 0))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of daily release per calendar month."""
    d = _valid_release(spark, data_dir).withColumn("month", F.month("date"))
    q = d.groupBy(KEY, "month").agg(F.percentile("release_cfs", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select(KEY, "month", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    j = d.join(q, [KEY, "month"])
    lo_f, hi_f = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("release_cfs")
    a = j.groupBy(KEY, "month", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(x >= lo_f, x)).alias("lower_whisker"), F.max(F.when(x <= hi_f, x)).alias("upper_whisker"))
    j2 = j.join(a.select(KEY, "month", "lower_whisker", "upper_whisker"), [KEY, "month"])
    o = j2.groupBy(KEY, "month").agg(F.count_if((x < F.col("lower_whisker")) | (x > F.col("upper_whisker")))
                                     .alias("outliers"))
    return a.join(o, [KEY, "month"]).select(KEY, F.col("month").cast("int"), "q1", "median", "q3", "iqr",
                                            "lower_whisker", "upper_whisker", "outliers")


def seasonal_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and coefficient of variation of release, with high-CV and
    high/low-mean flags against the reservoir's monthly values."""
    d = _valid_release(spark, data_dir)
    m = d.groupBy(KEY, F.month("date").cast("int").alias("month")).agg(
        F.avg("release_cfs").alias("mean_release"), F.stddev_samp("release_cfs").alias("sd"))
    m = m.withColumn("cv", F.when(F.col("mean_release") != 0, F.col("sd") / F.col("mean_release")))
    s = m.groupBy(KEY).agg(F.median("cv").alias("cv_med"),
                           F.percentile("mean_release", [0.25, 0.75]).alias("mq"))
    j = m.join(s, KEY)
    return j.select(KEY, "month", "mean_release", "cv", (F.col("cv") > F.col("cv_med")).alias("high_cv"),
                    (F.col("mean_release") > F.col("mq")[1]).alias("above_p75"),
                    (F.col("mean_release") < F.col("mq")[0]).alias("below_p25"))


def drought_skill(spark: SparkSession, data_dir: str, levels=tuple(DROUGHT_LEVELS)) -> DataFrame:
    """Agreement of index drought months with storage-stress months, per
    reservoir, drought level and stress condition: overlap, precision (share of
    drought months under stress) and recall (share of stress months flagged).

    A month is under stress if any of its valid days meets the condition.
    """
    d = stress_flags(daily_index(_days(spark, data_dir)))
    m = d.groupBy(KEY, "month").agg(F.max("ssi").alias("ssi"), *[F.max(c).alias(c) for c in STRESS_CONDITIONS])
    lv = F.explode(F.array(*[F.lit(float(v)) for v in levels])).alias("level")
    st = F.explode(F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("stress"))
                             for c in STRESS_CONDITIONS])).alias("s")
    x = m.select(KEY, "ssi", st).select(KEY, "ssi", "s.condition", "s.stress").select("*", lv)
    dry = F.coalesce(F.col("ssi") <= F.col("level"), F.lit(False))
    a = x.groupBy(KEY, "level", "condition").agg(
        F.count_if(dry).alias("drought_months"), F.count_if(F.col("stress")).alias("stress_months"),
        F.count_if(dry & F.col("stress")).alias("overlap_months"))
    overlap = F.col("overlap_months")
    return a.select(KEY, "level", "condition", "drought_months", "stress_months", "overlap_months",
                    F.when(F.col("drought_months") > 0, overlap / F.col("drought_months")).alias("precision"),
                    F.when(F.col("stress_months") > 0, overlap / F.col("stress_months")).alias("recall"))


# Operating thresholds: (name, variable, percentile, special condition whose release answers it).
OPERATING_THRESHOLDS = [
    ("low_inflow", "inflow_cfs", 0.25, "drought"),
    ("high_inflow", "inflow_cfs", 0.75, "refill"),
    ("critical_inflow", "inflow_cfs", 0.10, "drought"),
    ("low_storage", "pct_full", 0.25, "conservation"),
    ("high_storage", "pct_full", 0.75, "spillway"),
]


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five inflow and storage percentile thresholds per reservoir, each with the
    days and mean release of the special condition it maps to (NULL without such days)."""
    values = [F.percentile(var, q).alias(name) for name, var, q, _ in OPERATING_THRESHOLDS]
    answers = [F.struct(F.count_if(c).alias("days"), F.avg(F.when(F.col(c), F.col("release_cfs"))).alias("mean_release"))
               .alias(f"in_{c}") for c in SPECIAL_CONDITIONS]
    a = special_flags(_days(spark, data_dir)).groupBy(KEY).agg(*values, *answers)
    rows = [F.struct(F.lit(name).alias("threshold"), F.lit(var).alias("variable"), F.lit(q * 100).alias("percentile"),
                     F.col(name).alias("value"), F.lit(c).alias("condition"), F.col(f"in_{c}.days").alias("days"),
                     F.col(f"in_{c}.mean_release").alias("mean_release")) for name, var, q, c in OPERATING_THRESHOLDS]
    return a.select(KEY, F.explode(F.array(*rows)).alias("t")).select(KEY, "t.*")


# --- adaptive release and summary ------------------------------------------------------------

def _clip(c: Column, lo: float, hi: float) -> Column:
    # greatest and least skip NULLs, so a NULL input must stay NULL explicitly.
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def _knots(factors: DataFrame, kind: str, prefix: str) -> DataFrame:
    f = factors.filter((F.col("kind") == kind) & F.col("factor").isNotNull() & F.col("center").isNotNull())
    k = f.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("center", "factor"))).alias("k"))
    return k.select(KEY, F.col("k.center").alias(prefix + "_x"), F.col("k.factor").alias(prefix + "_y"))


def adaptive_release(spark: SparkSession, data_dir: str, min_count: int = 3, min_months: int = 24) -> DataFrame:
    """Monthly release recommendation per reservoir.

    Base release: the typical release of the zone whose band holds the month's
    mean percent full. Index factor: piecewise-linear on the index bins' mean
    index, where knots at or below zero take _clip(1.5 - 0.45 |z|, 0.6, 1.5),
    clipped to [0.5, 1.5]; with fewer than two knots, _clip(1 + 0.05 z, 0.7, 1.3).
    Storage factor: piecewise-linear on the storage bins' mean percent full,
    clipped to [0.6, 1.4]; with fewer than two knots, _clip(0.85 + 0.003 p, 0.7, 1.3).
    Reservoirs with fewer than ``min_months`` months of record take the rules for missing knots.
    The two combine with the release-driver weights (0.5 each when undefined).
    """
    t = Tables(spark, data_dir)
    days = valid_days(t.reservoir_daily, t.reservoir_zones)
    fac = factor_table(days, min_count).withColumn(
        "factor", F.when((F.col("kind") == "index") & (F.col("center") <= 0),
                         F.least(F.greatest(1.5 - 0.45 * F.abs("center"), F.lit(0.6)), F.lit(1.5)))
        .otherwise(F.col("factor")))
    m = daily_index(days).groupBy(KEY, "month").agg(F.avg("pct_full").alias("pct_full"),
                                                    F.avg("storage_af").alias("storage_af"),
                                                    F.first("ssi").alias("ssi"))
    enough = m.groupBy(KEY).agg(F.count("*").alias("months")).filter(F.col("months") >= min_months)
    fac = fac.join(enough, KEY, "left_semi")
    dr = release_drivers(spark, data_dir).groupBy(KEY).agg(
        F.first(F.when(F.col("driver") == "inflow", F.col("weight")), ignorenulls=True).alias("w_in"),
        F.first(F.when(F.col("driver") == "storage", F.col("weight")), ignorenulls=True).alias("w_st"))
    j = (m.join(zone_bands(t.reservoir_zones), KEY, "left").join(_knots(fac, "index", "ix"), KEY, "left")
         .join(_knots(fac, "storage", "sx"), KEY, "left").join(dr, KEY, "left"))
    z, p = F.col("ssi"), F.col("pct_full")
    ix_f = F.when(F.coalesce(F.size("ix_x"), F.lit(0)) >= 2, _clip(interpolate(z, "ix_x", "ix_y"), 0.5, 1.5)) \
        .otherwise(_clip(1.0 + 0.05 * z, 0.7, 1.3))
    st_f = F.when(F.coalesce(F.size("sx_x"), F.lit(0)) >= 2, _clip(interpolate(p, "sx_x", "sx_y"), 0.6, 1.4)) \
        .otherwise(_clip(0.85 + 0.003 * p, 0.7, 1.3))
    band = band_of(p, F.col("bands"))
    w_in = F.coalesce(F.col("w_in"), F.lit(0.5))
    w_st = F.coalesce(F.col("w_st"), F.lit(0.5))
    x = j.select(KEY, "month", "pct_full", "storage_af", "ssi", index_class(z).alias("category"),
                 band["zone"].alias("zone"), band["typical_release_cfs"].alias("base_release_cfs"),
                 ix_f.alias("index_factor"), st_f.alias("storage_factor"), w_in.alias("w_in"), w_st.alias("w_st"))
    comb = F.col("w_in") * F.col("index_factor") + F.col("w_st") * F.col("storage_factor")
    return x.select(KEY, "month", "pct_full", "storage_af", "ssi", "category", "zone", "base_release_cfs",
                    "index_factor", "storage_factor", comb.alias("combined_factor"),
                    (F.col("base_release_cfs") * comb).alias("adaptive_release_cfs"))


def summarize_releases(releases: DataFrame) -> DataFrame:
    """Per reservoir: months, mean and range of the recommended release, mean
    percent full, share of dry months, and the months spent in each zone."""
    r = F.col("adaptive_release_cfs")
    whole = releases.groupBy(KEY).agg(
        F.count("*").alias("months"), F.avg(r).alias("mean_release_cfs"), F.min(r).alias("min_release_cfs"),
        F.max(r).alias("max_release_cfs"), F.avg("pct_full").alias("mean_pct_full"),
        F.avg(F.coalesce(F.lower("category").contains("dry"), F.lit(False)).cast("int")).alias("dry_share"))
    zones = releases.groupBy(KEY, "zone").agg(F.count("*").alias("months"))
    zones = zones.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("zone", "months"))).alias("zone_months"))
    return whole.join(zones, KEY)


def release_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the recommended monthly releases of every reservoir."""
    return summarize_releases(adaptive_release(spark, data_dir))


def reservoir_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reservoir: a JSON document nesting its rule-curve zones,
    operating thresholds, release drivers, special conditions and seasonal
    variability."""
    parts = {
        "zones": rule_curve_zones(spark, data_dir),
        "thresholds": operating_thresholds(spark, data_dir),
        "drivers": release_drivers(spark, data_dir),
        "special_conditions": special_conditions(spark, data_dir),
        "seasonal": seasonal_variability(spark, data_dir),
    }
    base = Tables(spark, data_dir).reservoir_zones.select(KEY).distinct()
    for name, df in parts.items():
        cols = [c for c in df.columns if c != KEY]
        n = df.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))
        base = base.join(n, KEY, "left")
    doc = F.to_json(F.struct(F.col(KEY), *[F.col(n) for n in parts]))
    return base.select(KEY, doc.alias("summary_json"))


def write_operations_summary(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write one JSON document per reservoir (text lines); returns the count."""
    path = os.path.join(out_dir, "reservoir_operations_summary")
    reservoir_operations_summary(spark, data_dir).select("summary_json").write.text(path)
    return spark.read.text(path).count()


def splice_simulated(spark: SparkSession, data_dir: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Observed reservoir inflow before the first simulated date, then the
    mapped basin's valid streamflow as simulated inflow.

    Without ``mapping`` the i-th reservoir (by id) is paired with the i-th basin (by id).
    """
    t = Tables(spark, data_dir)
    obs = distinct_days(t.reservoir_daily).select(KEY, "date", "inflow_cfs")
    basins = t.basin_daily.dropDuplicates(["basin_id", "date"])
    if mapping is None:
        # Both sides are distinct ids (one row per reservoir or basin), so the ordered windows are small.
        r = obs.select(KEY).distinct().withColumn("i", F.row_number().over(Window.orderBy(KEY)))
        b = basins.select("basin_id").distinct().withColumn("i", F.row_number().over(Window.orderBy("basin_id")))
        m = r.join(b, "i").select(KEY, "basin_id")
    else:
        m = spark.createDataFrame(list(mapping.items()), f"{KEY} string, basin_id string")
    q = F.col("streamflow_cfs")
    sim = (basins.filter(q.isNotNull() & ~F.isnan(q) & (q >= 0)).join(m, "basin_id")
           .select(KEY, "date", q.alias("inflow_cfs")))
    first = sim.groupBy(KEY).agg(F.min("date").alias("first_sim"))
    o = (obs.join(m.select(KEY), KEY).join(first, KEY, "left")
         .filter(F.col("first_sim").isNull() | (F.col("date") < F.col("first_sim"))))
    return (o.select(KEY, "date", "inflow_cfs", F.lit("observed").alias("source"))
            .unionByName(sim.withColumn("source", F.lit("simulated"))))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

_VALID = """
cap AS (SELECT reservoir_id, max(capacity_af) AS capacity_af FROM reservoir_zones GROUP BY 1),
dd AS (SELECT DISTINCT * FROM reservoir_daily),
rv AS (
  SELECT d.*, c.capacity_af, 100.0 * d.storage_af / c.capacity_af AS pct_full
  FROM dd d JOIN cap c USING (reservoir_id)
  WHERE inflow_cfs IS NOT NULL AND NOT isnan(inflow_cfs) AND inflow_cfs >= 0
    AND storage_af IS NOT NULL AND NOT isnan(storage_af) AND storage_af >= 0
    AND release_cfs IS NOT NULL AND NOT isnan(release_cfs) AND release_cfs >= 0
)"""

MONTHLY_STORAGE_SQL = f"""WITH {_VALID.strip()}
SELECT d.reservoir_id, last_day(d.date) AS month_end, avg(d.storage_af) AS mean_storage_af,
       round(100.0 * avg(d.storage_af) / any_value(c.capacity_af), 2) AS pct_full
FROM dd d LEFT JOIN cap c USING (reservoir_id) WHERE d.storage_af IS NOT NULL GROUP BY 1, 2"""

STORAGE_STRESS_SQL = f"""WITH {_VALID.strip()},
f AS (
  SELECT *, pct_full < 50 AS below_50, pct_full < 40 AS below_40, pct_full < 35 AS below_35,
         coalesce(lag(pct_full, 30) OVER (PARTITION BY reservoir_id ORDER BY date) - pct_full > 10, false)
           AS rapid_decline
  FROM rv
),
l AS (
  SELECT reservoir_id, inflow_cfs, storage_af, release_cfs, 'below_50' AS condition, below_50 AS hit FROM f
  UNION ALL SELECT reservoir_id, inflow_cfs, storage_af, release_cfs, 'below_40', below_40 FROM f
  UNION ALL SELECT reservoir_id, inflow_cfs, storage_af, release_cfs, 'below_35', below_35 FROM f
  UNION ALL SELECT reservoir_id, inflow_cfs, storage_af, release_cfs, 'rapid_decline', rapid_decline FROM f
)
SELECT reservoir_id, condition, count(*) FILTER (WHERE hit) AS days,
       avg(inflow_cfs) FILTER (WHERE hit) AS mean_inflow_cfs, avg(storage_af) FILTER (WHERE hit) AS mean_storage_af,
       avg(release_cfs) FILTER (WHERE hit) AS mean_release_cfs
FROM l GROUP BY 1, 2"""

RULE_CURVE_ZONES_SQL = f"""WITH {_VALID.strip()},
z AS (
  SELECT reservoir_id, CAST(CASE WHEN pct_full < 50 THEN 1 WHEN pct_full < 65 THEN 2 WHEN pct_full < 80 THEN 3
                       WHEN pct_full < 90 THEN 4 ELSE 5 END AS INTEGER) AS zone,
         count(*) AS days, avg(release_cfs) AS mean_release, quantile_cont(release_cfs, 0.5) AS median_release,
         quantile_cont(release_cfs, 0.25) AS p25_release, quantile_cont(release_cfs, 0.75) AS p75_release,
         min(release_cfs) AS min_release, max(release_cfs) AS max_release
  FROM rv GROUP BY 1, 2 HAVING count(*) > 10
),
s AS (SELECT reservoir_id, min(median_release) AS lo, max(median_release) AS hi FROM z GROUP BY 1)
SELECT z.*, CASE WHEN median_release < lo + 0.3 * (hi - lo) THEN 'low'
                 WHEN median_release < lo + 0.7 * (hi - lo) THEN 'medium' ELSE 'high' END AS release_class
FROM z JOIN s USING (reservoir_id)"""

ZONE_LOOKUP_SQL = """
WITH cap AS (SELECT reservoir_id, max(capacity_af) AS capacity_af FROM reservoir_zones GROUP BY 1),
b AS (
  SELECT DISTINCT reservoir_id, zone, typical_release_cfs,
         CAST(split_part(regexp_replace(storage_range_percent, '[\\s%,]', '', 'g'), '-', 1) AS DOUBLE) AS lower,
         CAST(split_part(regexp_replace(storage_range_percent, '[\\s%,]', '', 'g'), '-', 2) AS DOUBLE) AS upper
  FROM reservoir_zones
),
d AS (
  SELECT r.reservoir_id, r.date, 100.0 * r.storage_af / c.capacity_af AS pct_full,
         row_number() OVER () AS rid
  FROM reservoir_daily r LEFT JOIN cap c USING (reservoir_id)
)
SELECT d.reservoir_id, d.date, d.pct_full, arg_min(b.zone, b.zone) AS zone,
       arg_min(b.typical_release_cfs, b.zone) AS typical_release_cfs
FROM d LEFT JOIN b ON b.reservoir_id = d.reservoir_id AND d.pct_full BETWEEN b.lower AND b.upper
GROUP BY d.rid, d.reservoir_id, d.date, d.pct_full"""

SPECIAL_CONDITIONS_SQL = f"""WITH {_VALID.strip()},
p AS (
  SELECT reservoir_id, quantile_cont(inflow_cfs, 0.1) AS i10, quantile_cont(inflow_cfs, 0.25) AS i25,
         quantile_cont(inflow_cfs, 0.75) AS i75, quantile_cont(pct_full, 0.25) AS s25
  FROM rv GROUP BY 1
),
f AS (
  SELECT rv.reservoir_id, release_cfs,
         inflow_cfs <= i25 AND pct_full >= 50 AND pct_full < 80 AS conservation,
         inflow_cfs >= i75 AND pct_full <= s25 AS refill, pct_full >= 95 AS spillway, inflow_cfs <= i10 AS drought
  FROM rv JOIN p USING (reservoir_id)
),
l AS (
  SELECT reservoir_id, release_cfs, 'conservation' AS condition, conservation AS hit FROM f
  UNION ALL SELECT reservoir_id, release_cfs, 'refill', refill FROM f
  UNION ALL SELECT reservoir_id, release_cfs, 'spillway', spillway FROM f
  UNION ALL SELECT reservoir_id, release_cfs, 'drought', drought FROM f
)
SELECT reservoir_id, condition, count(*) FILTER (WHERE hit) AS days,
       avg(release_cfs) FILTER (WHERE hit) AS mean_release,
       quantile_cont(release_cfs, 0.25) FILTER (WHERE hit) AS p25_release,
       quantile_cont(release_cfs, 0.5) FILTER (WHERE hit) AS median_release,
       quantile_cont(release_cfs, 0.75) FILTER (WHERE hit) AS p75_release
FROM l GROUP BY 1, 2"""

RELEASE_DRIVERS_SQL = f"""WITH {_VALID.strip()},
a AS (
  SELECT reservoir_id,
         CASE WHEN var_pop(release_cfs) > 0 AND var_pop(inflow_cfs) > 0 THEN corr(release_cfs, inflow_cfs) END AS ri,
         CASE WHEN var_pop(release_cfs) > 0 AND var_pop(storage_af) > 0 THEN corr(release_cfs, storage_af) END AS rs
  FROM rv GROUP BY 1
),
l AS (
  SELECT reservoir_id, 'inflow' AS driver, ri AS r, abs(ri) + abs(rs) AS tot,
         coalesce(abs(ri), -1) >= coalesce(abs(rs), -1) AS first FROM a
  UNION ALL
  SELECT reservoir_id, 'storage', rs, abs(ri) + abs(rs), coalesce(abs(rs), -1) > coalesce(abs(ri), -1) FROM a
)
SELECT reservoir_id, driver, r, r * r AS r2,
       CASE WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.5 THEN 'moderate' WHEN abs(r) >= 0.3 THEN 'weak'
            WHEN r IS NOT NULL THEN 'negligible' END AS strength,
       CASE WHEN tot > 0 THEN abs(r) / tot END AS weight, CAST(CASE WHEN first THEN 1 ELSE 2 END AS INTEGER) AS rank
FROM l"""

BINNED_RELEASE_GRID_SQL = f"""WITH {_VALID.strip()},
e AS (
  SELECT reservoir_id, quantile_cont(inflow_cfs, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
  FROM rv GROUP BY 1
)
SELECT rv.reservoir_id, CAST(floor(pct_full / 5) AS INTEGER) AS storage_band,
       CAST(len(list_filter(edges, lambda v: inflow_cfs >= v)) AS INTEGER) AS decile,
       count(*) AS days, avg(release_cfs) AS mean_release
FROM rv JOIN e USING (reservoir_id) GROUP BY 1, 2, 3"""

_RELEASE = """
dd AS (SELECT DISTINCT * FROM reservoir_daily),
r AS (SELECT reservoir_id, date, release_cfs FROM dd
      WHERE release_cfs IS NOT NULL AND NOT isnan(release_cfs) AND release_cfs >= 0)"""

BOX_STATS_SQL = f"""WITH {_RELEASE.strip()},
q AS (
  SELECT reservoir_id, month(date) AS month, quantile_cont(release_cfs, 0.25) AS q1,
         quantile_cont(release_cfs, 0.5) AS median, quantile_cont(release_cfs, 0.75) AS q3
  FROM r GROUP BY 1, 2
),
j AS (SELECT r.release_cfs, q.*, q.q3 - q.q1 AS iqr FROM r JOIN q ON q.reservoir_id = r.reservoir_id
      AND q.month = month(r.date)),
w AS (
  SELECT reservoir_id, month, q1, median, q3, iqr,
         min(release_cfs) FILTER (WHERE release_cfs >= q1 - 1.5 * iqr) AS lower_whisker,
         max(release_cfs) FILTER (WHERE release_cfs <= q3 + 1.5 * iqr) AS upper_whisker
  FROM j GROUP BY ALL
)
SELECT w.reservoir_id, CAST(w.month AS INTEGER) AS month, w.q1, w.median, w.q3, w.iqr, w.lower_whisker,
       w.upper_whisker,
       (SELECT count(*) FROM j WHERE j.reservoir_id = w.reservoir_id AND j.month = w.month
          AND (j.release_cfs < w.lower_whisker OR j.release_cfs > w.upper_whisker)) AS outliers
FROM w"""

SEASONAL_VARIABILITY_SQL = f"""WITH {_RELEASE.strip()},
m AS (
  SELECT reservoir_id, CAST(month(date) AS INTEGER) AS month, avg(release_cfs) AS mean_release,
         CASE WHEN avg(release_cfs) <> 0 THEN stddev_samp(release_cfs) / avg(release_cfs) END AS cv
  FROM r GROUP BY 1, 2
),
s AS (SELECT reservoir_id, median(cv) AS cm, quantile_cont(mean_release, 0.25) AS p25,
             quantile_cont(mean_release, 0.75) AS p75 FROM m GROUP BY 1)
SELECT m.reservoir_id, m.month, m.mean_release, m.cv, m.cv > s.cm AS high_cv, m.mean_release > s.p75 AS above_p75,
       m.mean_release < s.p25 AS below_p25
FROM m JOIN s USING (reservoir_id)"""


def storage_index_match(spark: SparkSession, data_dir: str, tolerance_days: int = 15) -> DataFrame:
    """Each month-end storage of a reservoir matched to the nearest monthly
    inflow-index month (its first day) within ``tolerance_days``, as the
    adaptive release rules pair storage with the index."""
    from hydrospark.operators.frames import nearest_join

    t = Tables(spark, data_dir)
    days = valid_days(t.reservoir_daily, t.reservoir_zones)
    idx = standardized_index(monthly_means(days, [KEY], "date", "inflow_cfs"), [KEY], [1])
    idx = idx.select(KEY, F.col("month").cast("timestamp").alias("t"), "ssi")
    ms = monthly_storage(spark, data_dir).select(KEY, F.col("month_end").cast("timestamp").alias("t"),
                                                 "mean_storage_af", "pct_full")
    m = nearest_join(ms, idx, [KEY], "t", tolerance_days * 86_400, ["ssi"])
    return m.select(KEY, F.to_date("t").alias("month_end"), "mean_storage_af", "pct_full",
                    F.to_date("matched_time").alias("index_month"), "ssi", index_class("ssi").alias("category"))


def _index_sql() -> str:
    from hydrospark.plans.common_sql import inverse_normal_sql
    return f"""{_VALID.strip()},
mi AS (SELECT reservoir_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(inflow_cfs) AS mf FROM rv GROUP BY 1, 2),
mr AS (
  SELECT *, count(*) OVER (PARTITION BY reservoir_id, month(month) ORDER BY mf
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1.0
            / (count(*) OVER (PARTITION BY reservoir_id, month(month)) + 1) AS prob
  FROM mi
),
ix AS (SELECT reservoir_id, month, {inverse_normal_sql("prob")} AS ssi FROM mr),
dx AS (SELECT rv.*, ix.ssi FROM rv LEFT JOIN ix ON ix.reservoir_id = rv.reservoir_id
       AND ix.month = CAST(date_trunc('month', rv.date) AS DATE))"""


DROUGHT_FREQUENCY_SQL = f"""WITH {_index_sql()},
lv AS (SELECT unnest([-0.5, -1.0, -1.5, -2.0]) AS level),
t AS (SELECT reservoir_id, count(*) AS all_days FROM dx GROUP BY 1)
SELECT dx.reservoir_id, lv.level, count(*) FILTER (WHERE ssi <= level) AS days,
       100.0 * count(*) FILTER (WHERE ssi <= level) / any_value(t.all_days) AS share_pct,
       avg(ssi) FILTER (WHERE ssi <= level) AS mean_index,
       avg(storage_af) FILTER (WHERE ssi <= level) AS mean_storage_af,
       avg(release_cfs) FILTER (WHERE ssi <= level) AS mean_release_cfs
FROM dx CROSS JOIN lv JOIN t USING (reservoir_id) GROUP BY 1, 2"""

EMPIRICAL_FACTORS_SQL = f"""WITH {_index_sql()},
ma AS (SELECT reservoir_id, avg(release_cfs) AS mean_all FROM dx GROUP BY 1),
b AS (
  SELECT reservoir_id, release_cfs, 'index' AS kind,
         CASE WHEN ssi <= -1.5 THEN NULL WHEN ssi <= -1.0 THEN -1.5 WHEN ssi <= -0.5 THEN -1.0 WHEN ssi <= 0 THEN -0.5
              WHEN ssi <= 0.5 THEN 0.0 WHEN ssi <= 1.0 THEN 0.5 WHEN ssi <= 1.5 THEN 1.0 ELSE 1.5 END AS bin_low,
         CASE WHEN ssi <= -1.5 THEN -1.5 WHEN ssi <= -1.0 THEN -1.0 WHEN ssi <= -0.5 THEN -0.5 WHEN ssi <= 0 THEN 0.0
              WHEN ssi <= 0.5 THEN 0.5 WHEN ssi <= 1.0 THEN 1.0 WHEN ssi <= 1.5 THEN 1.5 ELSE NULL END AS bin_high
  FROM dx WHERE ssi IS NOT NULL
  UNION ALL
  SELECT reservoir_id, release_cfs, 'storage',
         CASE WHEN pct_full <= 40 THEN 0.0 WHEN pct_full <= 50 THEN 40.0 WHEN pct_full <= 65 THEN 50.0
              WHEN pct_full <= 80 THEN 65.0 WHEN pct_full <= 90 THEN 80.0 ELSE 90.0 END,
         CASE WHEN pct_full <= 40 THEN 40.0 WHEN pct_full <= 50 THEN 50.0 WHEN pct_full <= 65 THEN 65.0
              WHEN pct_full <= 80 THEN 80.0 WHEN pct_full <= 90 THEN 90.0 ELSE 100.0 END
  FROM dx WHERE pct_full > 0 AND pct_full <= 100
)
SELECT b.reservoir_id, kind, bin_low, bin_high, count(*) AS days,
       CASE WHEN any_value(ma.mean_all) <> 0 THEN avg(release_cfs) / any_value(ma.mean_all) END AS factor
FROM b JOIN ma USING (reservoir_id) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3"""

SPLICE_SIMULATED_SQL = """
WITH r AS (SELECT reservoir_id, row_number() OVER (ORDER BY reservoir_id) AS i
           FROM (SELECT DISTINCT reservoir_id FROM reservoir_daily)),
b AS (SELECT basin_id, row_number() OVER (ORDER BY basin_id) AS i FROM (SELECT DISTINCT basin_id FROM basin_daily)),
mp AS (SELECT reservoir_id, basin_id FROM r JOIN b USING (i)),
sim AS (
  SELECT DISTINCT mp.reservoir_id, d.date, d.streamflow_cfs AS inflow_cfs FROM basin_daily d JOIN mp USING (basin_id)
  WHERE d.streamflow_cfs IS NOT NULL AND NOT isnan(d.streamflow_cfs) AND d.streamflow_cfs >= 0
),
f AS (SELECT reservoir_id, min(date) AS first_sim FROM sim GROUP BY 1),
obs AS (SELECT DISTINCT reservoir_id, date, inflow_cfs FROM reservoir_daily)
SELECT o.reservoir_id, o.date, o.inflow_cfs, 'observed' AS source
FROM obs o JOIN mp USING (reservoir_id) LEFT JOIN f USING (reservoir_id)
WHERE f.first_sim IS NULL OR o.date < f.first_sim
UNION ALL
SELECT reservoir_id, date, inflow_cfs, 'simulated' FROM sim"""

STORAGE_INDEX_MATCH_SQL = f"""WITH {_index_sql()},
ms AS (
  SELECT d.reservoir_id, last_day(d.date) AS month_end, avg(d.storage_af) AS mean_storage_af,
         round(100.0 * avg(d.storage_af) / any_value(c.capacity_af), 2) AS pct_full
  FROM dd d LEFT JOIN cap c USING (reservoir_id) WHERE d.storage_af IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT ms.*, ix.month AS index_month, ix.ssi,
         row_number() OVER (PARTITION BY ms.reservoir_id, ms.month_end
                            ORDER BY abs(epoch(CAST(ix.month AS TIMESTAMP)) - epoch(CAST(ms.month_end AS TIMESTAMP))),
                                     ix.month) AS rk
  FROM ms LEFT JOIN ix ON ix.reservoir_id = ms.reservoir_id
   AND abs(epoch(CAST(ix.month AS TIMESTAMP)) - epoch(CAST(ms.month_end AS TIMESTAMP))) <= 15 * 86400
)
SELECT reservoir_id, month_end, mean_storage_af, pct_full, index_month, ssi,
       CASE WHEN ssi IS NULL THEN NULL WHEN ssi >= 1.5 THEN 'Very Wet' WHEN ssi >= 1.0 THEN 'Moderately Wet'
            WHEN ssi >= 0.5 THEN 'Mildly Wet' WHEN ssi >= -0.49 THEN 'Normal'
            WHEN ssi >= -0.99 THEN 'Mildly Dry' WHEN ssi >= -1.49 THEN 'Moderately Dry'
            WHEN ssi >= -1.99 THEN 'Severely Dry' ELSE 'Extremely Dry' END AS category
FROM c WHERE rk = 1"""
