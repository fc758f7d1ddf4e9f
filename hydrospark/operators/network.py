"""River networks: where every gauge stands on its river, from links to the next gauge downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrospark.functions.columns import nan_to_null
from hydrospark.session import checkpoint_dir

#: Steps from the river's end that one task numbers at a time.
STEPS = 1024


def distance_to_end(links: DataFrame) -> DataFrame:
    """For each gauge, its river's last gauge (``river_id``), the links down to it and their added miles.

    Every gauge first points to the next one downstream. In each round it then takes over the pointer, links and
    miles of the gauge it points to, so the distance covered doubles and a river of n gauges takes about log2(n)
    rounds. Gauges whose links run in a loop never get there: once a round brings nobody home, all that are still
    under way are such gauges, and their columns are null.
    """
    checkpoint_dir(links.sparkSession)
    known = links.select(F.col("site_id").alias("next_site_id"), F.lit(True).alias("known"))
    ends = F.col("known").isNull()
    state = links.join(known, "next_site_id", "left").select(
        "site_id", F.when(ends, F.col("site_id")).otherwise(F.col("next_site_id")).alias("at"),
        F.when(ends, 0).otherwise(1).cast("bigint").alias("links"),
        F.when(ends, 0.0).otherwise(nan_to_null("channel_miles")).alias("miles"), ends.alias("home")).checkpoint()
    away, before = state.where("not home").count(), None
    while away and away != before:
        reached = state.select(F.col("site_id").alias("at"), F.col("at").alias("to"), F.col("links").alias("more"),
                               F.col("miles").alias("more_miles"), F.col("home").alias("there"))
        moved = state.where("not home").join(reached, "at").select(
            "site_id", F.col("to").alias("at"), (F.col("links") + F.col("more")).alias("links"),
            (F.col("miles") + F.col("more_miles")).alias("miles"), F.col("there").alias("home"))
        state = state.where("home").unionByName(moved).checkpoint()
        away, before = state.where("not home").count(), away
    return state.select("site_id", *(F.when(F.col("home"), F.col(c)).alias(name) for c, name in
                                     (("at", "river_id"), ("links", "links_to_end"), ("miles", "miles_to_end"))))


def river_order(distances: DataFrame) -> DataFrame:
    """Number each river's gauges from upstream to downstream in ``position``, ties by site_id.

    Gauges are numbered within stretches of ``STEPS`` links; a small table of stretch sizes says how many gauges
    stand further up.
    """
    placed = distances.where("river_id is not null").withColumn("stretch", F.floor(F.col("links_to_end") / STEPS))
    above = Window.partitionBy("river_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy("river_id", "stretch").agg(F.count("*").alias("n"))
             .withColumn("skip", F.coalesce(F.sum("n").over(above), F.lit(0))).drop("n"))
    inside = Window.partitionBy("river_id", "stretch").orderBy(F.desc("links_to_end"), "site_id")
    numbered = (placed.withColumn("in_stretch", F.row_number().over(inside)).join(sizes, ["river_id", "stretch"])
                .withColumn("position", F.col("skip") + F.col("in_stretch")))
    return (numbered.select(*distances.columns, "position")
            .unionByName(distances.where("river_id is null").withColumn("position", F.lit(None).cast("bigint"))))
