"""Rating curves: choose each site's curve and turn discharge into stage.

The lookup is a neighbour scan rather than a per-row search: curve knots and
the distinct query flows of a site are ordered together by discharge; each
query takes the nearest knot at or below and at or above it and interpolates
linearly. Flows are deduplicated per site before the scan and the scan runs
over (site, discharge bin) chunks, so neither a long curve nor a reach with
many rows lands in one task; the result joins back on (site, flow).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.operators.sequence import with_last_known
from hydrospark.sources.rdb import rating_knots


def latest_curves(files: DataFrame, rating_type: str = "exsa") -> DataFrame:
    """Knots of each site's newest file of one type (latest retrieved_at, then
    largest file_id) as rows (site_id, file_id, stage, discharge)."""
    f = files.filter(F.col("rating_type") == rating_type)
    best = (f.groupBy("site_id")
            .agg(F.max_by("file_id", F.struct("retrieved_at", "file_id")).alias("file_id")))
    chosen = f.join(best, ["site_id", "file_id"], "left_semi")
    return rating_knots(chosen, ("site_id",))


def knot_table(curves: DataFrame):
    """One knot per (site, discharge), the highest stage winning a repeated
    discharge, and per-site curve ends with ``usable`` (two or more discharges)."""
    k = (curves.select("site_id", F.col("discharge").alias("q"), "stage")
         .groupBy("site_id", "q").agg(F.max("stage").alias("stage")))
    ends = k.groupBy("site_id").agg(
        F.min("q").alias("q_min"), F.max("q").alias("q_max"),
        F.min_by("stage", "q").alias("stage_at_min"), F.max_by("stage", "q").alias("stage_at_max"),
        (F.count("*") >= 2).alias("usable"))
    return k, ends


def _bin(x: str) -> F.Column:
    # Discharge bins on a log scale: about 64 bins per tenfold change.
    return F.floor(F.log10(F.col(x) + F.lit(1.0)) * 64).cast("long")


def rate_flows(flows: DataFrame, curves: DataFrame, flow_col: str = "flow_cfs") -> DataFrame:
    """Stage for each distinct (site_id, flow) with a usable curve.

    Returns site_id, flow, stage (NULL outside the curve), stage_clipped,
    range ('below', 'within', 'above').
    """
    knots, ends = knot_table(curves)
    q = flows.select("site_id", F.col(flow_col).alias("x")).filter(F.col("x").isNotNull()).distinct()
    q = q.join(ends.filter("usable").select("site_id"), "site_id", "left_semi")
    rows = (knots.select("site_id", F.col("q").alias("x"), "stage", F.lit(0).alias("is_query"))
            .unionByName(q.select("site_id", "x", F.lit(None).cast("double").alias("stage"),
                                  F.lit(1).alias("is_query"))))
    s = with_last_known(rows, ["site_id"], "x", "stage", forward=True, prefix="b_",
                        chunk=_bin("x"), tiebreak="is_query")
    s = with_last_known(s, ["site_id"], "x", "stage", forward=False, prefix="a_",
                        chunk=_bin("x"), tiebreak="is_query")
    s = s.filter(F.col("is_query") == 1).join(ends, "site_id")
    frac = (F.col("x") - F.col("b_ts")) / (F.col("a_ts") - F.col("b_ts"))
    inside = F.col("b_ts").isNotNull() & F.col("a_ts").isNotNull()
    stage = (F.when(inside & (F.col("a_ts") == F.col("b_ts")), F.col("b_value"))
             .when(inside, F.col("b_value") + (F.col("a_value") - F.col("b_value")) * frac))
    rng = F.when(F.col("x") < F.col("q_min"), "below").when(F.col("x") > F.col("q_max"), "above") \
        .otherwise("within")
    clipped = (F.when(F.col("x") < F.col("q_min"), F.col("stage_at_min"))
               .when(F.col("x") > F.col("q_max"), F.col("stage_at_max")).otherwise(stage))
    return s.select("site_id", F.col("x").alias(flow_col), stage.alias("stage"),
                    clipped.alias("stage_clipped"), rng.alias("range"))


def curve_segments(curves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Segments between consecutive knots of each usable curve, keyed by every
    discharge bin they cover, and the per-site curve ends.

    A flow then finds its segment with an equi-join on (site_id, bin) and one
    range test, which works for streams as a stream-static join. A segment is
    half-open [q0, q1), except the last, which also holds the top discharge.
    """
    knots, ends = knot_table(curves)
    usable = ends.filter("usable")
    w = Window.partitionBy("site_id").orderBy("q")
    seg = knots.join(usable.select("site_id", "q_max"), "site_id").select(
        "site_id", "q_max", F.col("q").alias("q0"), F.col("stage").alias("s0"),
        F.lead("q").over(w).alias("q1"), F.lead("stage").over(w).alias("s1"))
    seg = seg.filter(F.col("q1").isNotNull())
    seg = seg.select("*", F.explode(F.sequence(_bin("q0"), _bin("q1"))).alias("bin"))
    return seg, usable.select("site_id", "q_min", "q_max", "stage_at_min", "stage_at_max")


def rate_by_segments(flows: DataFrame, segments: DataFrame, ends: DataFrame, flow_col: str = "flow_cfs") -> DataFrame:
    """Adds ``stage`` (NULL outside the curve) and ``stage_clipped`` (held at the
    curve ends) for rows whose site has a usable curve; no window or
    aggregation, so it also runs on streams. Segments are many more than rating files
    make them look, so they are merged in, never broadcast."""
    x = F.col(flow_col)
    j = flows.join(ends, "site_id")
    j = j.withColumn("_xc", F.least(F.greatest(x, F.col("q_min")), F.col("q_max")))
    s = segments.select("site_id", "bin", "q0", "q1", "s0", "s1", F.col("q_max").alias("_top"))
    j = j.withColumn("bin", F.floor(F.log10(F.col("_xc") + F.lit(1.0)) * 64).cast("long")).join(s.hint("merge"), ["site_id", "bin"])
    inside = (F.col("_xc") >= F.col("q0")) & ((F.col("_xc") < F.col("q1")) | (F.col("q1") == F.col("_top")))
    j = j.filter(inside)
    st = F.col("s0") + (F.col("s1") - F.col("s0")) * (F.col("_xc") - F.col("q0")) / (F.col("q1") - F.col("q0"))
    within = (x >= F.col("q_min")) & (x <= F.col("q_max"))
    return j.select(*flows.columns, F.when(within, st).alias("stage"), st.alias("stage_clipped"))
