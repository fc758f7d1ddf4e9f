"""Which gauges the station lists hold, and the model archive of the wanted ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import CFS_PER_CMS, floor_time, is_truthy, normalize_site_id
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables

#: Buckets of the stored archive; a reach lies in one of them.
ARCHIVE_BUCKETS = 64


def station_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gauge id found in any list, with what each list holds of it."""
    t = Tables(spark, data_dir)
    site = F.col("site_id")
    counts = {
        "config_rows": t.gauge_config.select(normalize_site_id("raw_site_id").alias("site_id")).where("site_id is not null").groupBy(site).agg(F.count("*")),
        "in_registry": t.gauge_sites.groupBy(site).agg(F.count("*")),
        "readings": t.readings.groupBy(site).agg(F.count_distinct("arrival_id")),
        "rating_files": t.rating_files.groupBy(site).agg(F.count("*")),
        "in_links": t.river_links.groupBy(site).agg(F.count("*")),
    }
    lists = None
    for name, found in counts.items():
        found = found.toDF("site_id", name)
        lists = found if lists is None else lists.unionByName(found, allowMissingColumns=True)
    total = {name: F.coalesce(F.sum(name), F.lit(0)) for name in counts}
    return lists.groupBy("site_id").agg(*((total[n] > 0 if n.startswith("in_") else total[n]).alias(n) for n in counts))


def store_archive(model: DataFrame) -> DataFrame:
    """Write the archive's analysis flows as a table in buckets of reaches, and return it.

    Joins on feature_id then read each bucket where it lies; only the list of wanted reaches is shuffled. The table
    stays in the session's catalog for further extractions.
    """
    spark, name = model.sparkSession, f"model_archive_{uuid.uuid4().hex}"
    flows = model.where("lead_time_hours = 0 and streamflow_cms is not null and not isnan(streamflow_cms)")
    (flows.select("feature_id", floor_time("valid_time", 3600).alias("hour"), "init_time", "streamflow_cms")
     .repartition(ARCHIVE_BUCKETS, "feature_id").write.bucketBy(ARCHIVE_BUCKETS, "feature_id").sortBy("feature_id", "hour")
     .option("path", f"{product_folder(spark, None)}/{name}").saveAsTable(name))
    return spark.table(name)


def extract_history(archive: DataFrame, gauges: DataFrame) -> DataFrame:
    """Hourly flow of each gauge's reach within its period. ``gauges`` has site_id, feature_id, first_hour and last_hour."""
    latest = F.max_by("streamflow_cms", "init_time").alias("flow_cms")
    found = (archive.join(gauges.where("feature_id is not null"), "feature_id")
             .where(F.col("hour").between(F.col("first_hour"), F.col("last_hour"))).groupBy("feature_id", "site_id", "hour").agg(latest))
    return found.select("site_id", "feature_id", "hour", "flow_cms", (F.col("flow_cms") * CFS_PER_CMS).alias("flow_cfs"))


def reach_flow_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modelled flow history of every wanted gauge for the time it has readings.

    Writes it as ``reach_flow``, and as ``gauges_without_flow`` the wanted gauges that have no reach, no readings or no
    flow, with the reason.
    """
    t, folder = Tables(spark, data_dir), product_folder(spark, out_dir)
    wanted = (t.gauge_config.where(is_truthy("include")).select(normalize_site_id("raw_site_id").alias("site_id"))
              .where("site_id is not null").distinct())
    periods = t.readings.groupBy("site_id").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    gauges = (wanted.join(t.gauge_sites.select("site_id", F.col("reach_id").alias("feature_id")), "site_id", "left").join(periods, "site_id", "left")
              .select("site_id", "feature_id", floor_time("first", 3600).alias("first_hour"), floor_time("last", 3600).alias("last_hour")))
    history = publish(extract_history(store_archive(t.model_flow), gauges), folder, "reach_flow")
    reason = F.when(F.col("feature_id").isNull(), "no reach").when(F.col("first_hour").isNull(), "no readings").otherwise("no flow")
    publish(gauges.join(history.select("site_id"), "site_id", "left_anti").select("site_id", reason.alias("reason")), folder, "gauges_without_flow")
    return history


# --- reference SQL ----------------------------------------------------------------------------

_IDS = r"""
ids AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(raw_site_id, '^\s+|\s+$', '', 'g'), '^USGS-', '', 'i'), '\.0$', '') AS s,
         lower(trim(include)) IN ('true', '1', 'yes', 'y') AS wanted FROM gauge_config
),
cfg AS (SELECT CASE WHEN length(s) < 8 THEN lpad(s, 8, '0') ELSE s END AS site_id, wanted FROM ids WHERE regexp_full_match(s, '[0-9]+'))"""

STATION_RECONCILIATION_SQL = f"""
WITH {_IDS.strip()},
u AS (SELECT site_id FROM cfg UNION SELECT site_id FROM gauge_sites UNION SELECT site_id FROM readings
      UNION SELECT site_id FROM rating_files UNION SELECT site_id FROM river_links)
SELECT site_id, (SELECT count(*) FROM cfg WHERE cfg.site_id = u.site_id) AS config_rows,
       site_id IN (SELECT site_id FROM gauge_sites) AS in_registry,
       (SELECT count(DISTINCT arrival_id) FROM readings r WHERE r.site_id = u.site_id) AS readings,
       (SELECT count(*) FROM rating_files f WHERE f.site_id = u.site_id) AS rating_files,
       site_id IN (SELECT site_id FROM river_links) AS in_links
FROM u"""

REACH_FLOW_HISTORY_SQL = f"""
WITH {_IDS.strip()},
g AS (
  SELECT site_id, any_value(s.reach_id) AS feature_id, date_trunc('hour', min(datetime)) AS a, date_trunc('hour', max(datetime)) AS b
  FROM gauge_sites s JOIN readings r USING (site_id) WHERE site_id IN (SELECT site_id FROM cfg WHERE wanted) GROUP BY site_id
)
SELECT g.site_id, m.feature_id, date_trunc('hour', m.valid_time) AS hour, arg_max(m.streamflow_cms, m.init_time) AS flow_cms,
       arg_max(m.streamflow_cms, m.init_time) * 35.3146667215 AS flow_cfs
FROM model_flow m JOIN g USING (feature_id)
WHERE m.lead_time_hours = 0 AND NOT isnan(m.streamflow_cms) AND date_trunc('hour', m.valid_time) BETWEEN a AND b GROUP BY ALL"""
