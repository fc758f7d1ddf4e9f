"""Basin drought jobs: the standardized streamflow index of monthly flow and
its wet/dry classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.operators.drought import INDEX_SCALES, index_class, monthly_means, standardized_index
from hydrospark.plans.basins import basin_days
from hydrospark.plans.common_sql import inverse_normal_sql
from hydrospark.sources.products import product_folder, publish


def monthly_basin_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """(basin_id, month, monthly_flow): mean valid daily flow per calendar month."""
    return monthly_means(basin_days(spark, data_dir), ["basin_id"], "date", "streamflow_cfs")


def standardized_streamflow_index(spark: SparkSession, data_dir: str,
                                  scales=tuple(INDEX_SCALES)) -> DataFrame:
    """Index per basin, month and scale (1, 3, 6, 12 monthly rows accumulated)."""
    return standardized_index(monthly_basin_flow(spark, data_dir), ["basin_id"], scales)


def write_streamflow_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly index table partitioned by scale and return the written table."""
    return publish(standardized_streamflow_index(spark, data_dir), product_folder(spark, out_dir), "streamflow_index", ["scale"])


def drought_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale-1 index per basin and month with its wet or dry class."""
    s = standardized_index(monthly_basin_flow(spark, data_dir), ["basin_id"], [1])
    return s.select("basin_id", "month", "ssi", index_class("ssi").alias("category"))


# Reference SQL (DuckDB) for the drought jobs, used by the test suite.

_MONTHLY = """
b AS (
  SELECT DISTINCT basin_id, date, CASE WHEN streamflow_cfs IS NULL OR isnan(streamflow_cfs)
                                          OR streamflow_cfs < 0 THEN NULL ELSE streamflow_cfs END AS q
  FROM basin_daily
),
m AS (
  SELECT basin_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(q) AS monthly_flow
  FROM b WHERE q IS NOT NULL GROUP BY ALL
)"""

STANDARDIZED_STREAMFLOW_INDEX_SQL = f"""WITH {_MONTHLY.strip()},
r AS (SELECT *, row_number() OVER (PARTITION BY basin_id ORDER BY month) AS rn FROM m),
sc AS (SELECT unnest([1, 3, 6, 12]) AS scale),
a AS (
  SELECT r.basin_id, r.month, sc.scale, r.monthly_flow,
         CASE WHEN count(*) = sc.scale THEN sum(p.monthly_flow) END AS acc
  FROM r CROSS JOIN sc JOIN r p ON p.basin_id = r.basin_id AND p.rn BETWEEN r.rn - sc.scale + 1 AND r.rn
  GROUP BY r.basin_id, r.month, sc.scale, r.monthly_flow
),
k AS (
  SELECT *, count(*) OVER (PARTITION BY basin_id, scale, month(month) ORDER BY acc
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1.0
            / (count(*) OVER (PARTITION BY basin_id, scale, month(month)) + 1) AS prob
  FROM a WHERE acc IS NOT NULL
)
SELECT basin_id, month, CAST(scale AS INTEGER) AS scale, monthly_flow, acc,
       {inverse_normal_sql("prob")} AS ssi
FROM k"""

DROUGHT_CATEGORY_SQL = f"""WITH s AS ({STANDARDIZED_STREAMFLOW_INDEX_SQL})
SELECT basin_id, month, ssi,
       CASE WHEN ssi >= 1.5 THEN 'Very Wet' WHEN ssi >= 1.0 THEN 'Moderately Wet'
            WHEN ssi >= 0.5 THEN 'Mildly Wet' WHEN ssi >= -0.49 THEN 'Normal'
            WHEN ssi >= -0.99 THEN 'Mildly Dry' WHEN ssi >= -1.49 THEN 'Moderately Dry'
            WHEN ssi >= -1.99 THEN 'Severely Dry' ELSE 'Extremely Dry' END AS category
FROM s WHERE scale = 1"""
