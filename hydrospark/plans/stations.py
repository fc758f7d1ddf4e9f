"""Station jobs: normalise the hand-kept gauge list and build the master station
table with categories, threshold checks and model-reach flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import is_truthy, normalize_site_id
from hydrospark.operators.flood import THRESHOLD_COLUMNS, thresholds_valid
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables


def normalized_config(config: DataFrame) -> DataFrame:
    """Every gauge-list row with its canonical ``site_id`` (NULL when not digits) and ``valid``."""
    sid = normalize_site_id("raw_site_id")
    return config.select("raw_site_id", "include", sid.alias("site_id"),
                         sid.isNotNull().alias("valid"))


def normalize_site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gauge-list row: raw id, include flag, canonical id and validity."""
    return normalized_config(Tables(spark, data_dir).gauge_config)


def included_ids(config: DataFrame) -> DataFrame:
    """Canonical ids with at least one truthy include flag."""
    n = normalized_config(config).filter(F.col("valid"))
    return (n.groupBy("site_id").agg(F.max(is_truthy("include")).alias("inc"))
            .filter(F.col("inc")).select("site_id"))


def site_category(type_col: str = "site_type", name_col: str = "site_name"):
    name = F.upper(F.col(name_col))
    res = ((F.col(type_col) == "LK") | name.contains("LAKE") | name.contains("RESERVOIR"))
    return F.when(F.coalesce(res, F.lit(False)), F.lit("Reservoir")).otherwise(F.lit("Stream"))


def _all_present(cols):
    expr = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        expr = expr & F.col(c).isNotNull()
    return expr


def station_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master station table: configured and included sites with category,
    reach flag, complete-threshold flag and threshold-order check."""
    t = Tables(spark, data_dir)
    sites = t.gauge_sites.join(included_ids(t.gauge_config), "site_id", "left_semi")
    return sites.select(
        "site_id", "site_name", "site_type", site_category().alias("site_category"), "reach_id",
        *THRESHOLD_COLUMNS, "gauge_status",
        F.col("reach_id").isNotNull().alias("has_reach_id"),
        _all_present(THRESHOLD_COLUMNS).alias("has_flood_categories"),
        thresholds_valid().alias("flood_thresholds_valid"))


def unmatched_config_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured, valid canonical ids with no row in the station dimension."""
    t = Tables(spark, data_dir)
    ids = normalized_config(t.gauge_config).filter(F.col("valid")).select("site_id").distinct()
    return ids.join(t.gauge_sites.select("site_id"), "site_id", "left_anti")


def rejected_config_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge-list rows whose id is not all digits after normalisation."""
    return normalized_config(Tables(spark, data_dir).gauge_config).filter(~F.col("valid"))


def write_station_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station table and reports of unmatched and rejected ids; returns the written stations."""
    folder = product_folder(spark, out_dir)
    publish(unmatched_config_ids(spark, data_dir), folder, "unmatched_ids")
    publish(rejected_config_ids(spark, data_dir), folder, "rejected_ids")
    return publish(station_catalog_build(spark, data_dir), folder, "stations")


NORMALIZE_SITE_IDS_SQL = r"""
WITH n AS (
  SELECT raw_site_id, include,
         regexp_replace(regexp_replace(trim(raw_site_id), '^[Uu][Ss][Gg][Ss]-', ''), '\.0$', '') AS s
  FROM gauge_config
)
SELECT raw_site_id, include,
       CASE WHEN regexp_full_match(s, '[0-9]+') THEN (CASE WHEN length(s) < 8 THEN lpad(s, 8, '0') ELSE s END) END AS site_id,
       coalesce(regexp_full_match(s, '[0-9]+'), false) AS valid
FROM n"""

STATION_CATALOG_BUILD_SQL = f"""
WITH norm AS ({NORMALIZE_SITE_IDS_SQL}),
inc AS (
  SELECT site_id FROM norm WHERE valid
  GROUP BY site_id HAVING bool_or(coalesce(lower(trim(include)) IN ('true', '1', 'yes', 'y'), false))
),
th AS (
  SELECT g.*, list_filter([action_stage_ft, minor_flood_stage_ft, moderate_flood_stage_ft,
                            major_flood_stage_ft], lambda x: x IS NOT NULL) AS nn
  FROM gauge_sites g WHERE site_id IN (SELECT site_id FROM inc)
)
SELECT site_id, site_name, site_type,
       CASE WHEN coalesce(site_type = 'LK' OR upper(site_name) LIKE '%LAKE%'
                          OR upper(site_name) LIKE '%RESERVOIR%', false) THEN 'Reservoir' ELSE 'Stream' END
         AS site_category,
       reach_id, action_stage_ft, minor_flood_stage_ft, moderate_flood_stage_ft, major_flood_stage_ft,
       gauge_status, reach_id IS NOT NULL AS has_reach_id,
       (action_stage_ft IS NOT NULL AND minor_flood_stage_ft IS NOT NULL
        AND moderate_flood_stage_ft IS NOT NULL AND major_flood_stage_ft IS NOT NULL) AS has_flood_categories,
       CASE WHEN len(nn) < 2 THEN NULL ELSE nn = list_sort(nn) END AS flood_thresholds_valid
FROM th"""
