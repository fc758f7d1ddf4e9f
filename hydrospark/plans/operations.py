"""How reservoirs have been run: releases by storage, inflow and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import nan_to_null, pct_full
from hydrospark.sources.tables import Tables

#: Lower edges of the storage bands in percent of capacity. The last one ends at 100, which belongs to it.
STORAGE_BANDS = [37, 50, 65, 80, 95]
INFLOW_CUTS = [0.10, 0.25, 0.75, 0.90]


def release_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, releases and inflow of each reservoir by storage band, inflow class (1 to 5) and calendar month."""
    t = Tables(spark, data_dir)
    log = t.reservoir_daily.groupBy("reservoir_id", "date").agg(*(F.max(nan_to_null(c)).alias(c) for c in ("inflow_cfs", "storage_af", "release_cfs")))
    log = log.where("storage_af is not null").select(
        "reservoir_id", "date", "storage_af", F.greatest("inflow_cfs", F.when(F.col("inflow_cfs").isNotNull(), 0.0)).alias("inflow"),
        F.when(F.col("release_cfs") >= 0, F.col("release_cfs")).alias("release"))
    capacity = t.reservoir_zones.groupBy("reservoir_id").agg(F.max("capacity_af").alias("capacity"))
    cuts = log.groupBy("reservoir_id").agg(F.percentile("inflow", INFLOW_CUTS).alias("cuts"))
    log = log.join(capacity, "reservoir_id", "left").join(cuts, "reservoir_id")

    full = pct_full("storage_af", "capacity")
    band = F.when((full >= STORAGE_BANDS[0]) & (full <= 100), F.array_max(F.filter(F.array(*map(F.lit, STORAGE_BANDS)), lambda edge: edge <= full)))
    inflow = F.when(F.col("inflow").isNotNull(), 1 + F.size(F.filter("cuts", lambda cut: cut < F.col("inflow"))))
    classes = F.array(*(F.struct(F.lit(name).alias("grouping"), value.cast("int").alias("class"))
                        for name, value in (("storage", band), ("inflow", inflow), ("month", F.month("date")))))
    return (log.select("reservoir_id", "release", "inflow", F.explode(classes).alias("c")).where("c.class is not null")
            .groupBy("reservoir_id", "c.grouping", "c.class")
            .agg(F.count("*").alias("days"), F.avg("release").alias("mean_release_cfs"), F.median("release").alias("median_release_cfs"),
                 F.avg("inflow").alias("mean_inflow_cfs")))


# --- reference SQL ----------------------------------------------------------------------------

RELEASE_PATTERNS_SQL = """
WITH d AS (
  SELECT DISTINCT reservoir_id, date, storage_af, CASE WHEN NOT isnan(inflow_cfs) THEN greatest(inflow_cfs, 0) END AS i,
         CASE WHEN NOT isnan(release_cfs) AND release_cfs >= 0 THEN release_cfs END AS r
  FROM reservoir_daily WHERE NOT isnan(storage_af)
),
q AS (SELECT reservoir_id, quantile_cont(i, [0.1, 0.25, 0.75, 0.9]) AS c FROM d GROUP BY reservoir_id),
p AS (
  SELECT d.*, c, 100 * storage_af / (SELECT max(capacity_af) FROM reservoir_zones z WHERE z.reservoir_id = d.reservoir_id) AS f
  FROM d JOIN q USING (reservoir_id)
),
g AS (
  SELECT *, 'storage' AS grouping, CASE WHEN f < 37 OR f > 100 THEN NULL WHEN f < 50 THEN 37 WHEN f < 65 THEN 50 WHEN f < 80 THEN 65
                                        WHEN f < 95 THEN 80 WHEN f <= 100 THEN 95 END AS class FROM p
  UNION ALL SELECT *, 'inflow', CASE WHEN i IS NULL THEN NULL WHEN i <= c[1] THEN 1 WHEN i <= c[2] THEN 2 WHEN i <= c[3] THEN 3 WHEN i <= c[4] THEN 4 ELSE 5 END FROM p
  UNION ALL SELECT *, 'month', month(date) FROM p
)
SELECT reservoir_id, grouping, class, count(*) AS days, avg(r) AS mean_release_cfs, median(r) AS median_release_cfs, avg(i) AS mean_inflow_cfs
FROM g WHERE class IS NOT NULL GROUP BY reservoir_id, grouping, class"""
