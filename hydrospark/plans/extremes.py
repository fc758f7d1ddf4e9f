"""Floods to expect: flood peaks by return period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import clean_flow, inverse_normal
from hydrospark.plans.common_sql import inverse_normal_sql
from hydrospark.sources.tables import Tables

RETURN_YEARS = [2, 5, 10, 25, 50, 100]


def annual_peaks(daily: DataFrame, completeness: float = 0.8) -> DataFrame:
    """The highest daily flow of each basin and water year (October to September) with enough days: basin_id, year, peak."""
    days = daily.groupBy("basin_id", "date").agg(F.max(clean_flow("streamflow_cfs")).alias("flow"))
    year = F.year("date") + (F.month("date") >= 10).cast("int")
    length = F.datediff(F.make_date("year", F.lit(10), F.lit(1)), F.make_date(F.col("year") - 1, F.lit(10), F.lit(1)))
    return (days.where("flow is not null").groupBy("basin_id", year.alias("year")).agg(F.count("*").alias("days"), F.max("flow").alias("peak"))
            .where((F.col("days") >= completeness * length) & (F.col("peak") > 0)).select("basin_id", "year", "peak"))


def flood_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak flow to expect once in 2 to 100 years per basin, by a log-Pearson III fit to its annual peaks.

    The skew is that of the logarithms, corrected for the number of years; basins with under 3 years are left out.
    """
    y, n = F.log10("peak"), F.count("*")
    fits = annual_peaks(Tables(spark, data_dir).basin_daily).groupBy("basin_id").agg(
        n.alias("years"), F.avg(y).alias("m"), F.stddev_samp(y).alias("s"),
        F.when(F.min("peak") < F.max("peak"), F.skewness(y) * F.sqrt(n * (n - 1)) / (n - 2)).otherwise(0.0).alias("g")).where("years >= 3")
    fits = fits.select("*", F.explode(F.array(*map(F.lit, RETURN_YEARS))).alias("return_years"))
    g, z = F.col("g"), inverse_normal(1 - 1 / F.col("return_years"))
    k = F.when(g == 0, z).otherwise(2 / g * (F.pow(1 + g * z / 6 - g * g / 36, 3) - 1))
    return fits.select("basin_id", "return_years", "years", F.pow(F.lit(10.0), F.col("m") + k * F.col("s")).alias("peak_cfs"))


# --- reference SQL ----------------------------------------------------------------------------

FLOOD_FREQUENCY_SQL = f"""
WITH d AS (
  SELECT DISTINCT basin_id, date, streamflow_cfs AS q, year(date) + (month(date) >= 10)::int AS y FROM basin_daily
  WHERE NOT isnan(streamflow_cfs) AND streamflow_cfs >= 0
),
p AS (
  SELECT basin_id, y, log10(max(q)) AS l FROM d GROUP BY basin_id, y
  HAVING max(q) > 0 AND count(*) >= 0.8 * date_diff('day', make_date(y - 1, 10, 1), make_date(y, 10, 1))
),
f AS (SELECT basin_id, count(*) AS n, avg(l) AS m, stddev_samp(l) AS s, min(l) = max(l) AS flat FROM p GROUP BY basin_id HAVING n >= 3),
g AS (
  SELECT f.basin_id, n, m, s, CASE WHEN any_value(flat) THEN 0 ELSE n * sum(power(l - m, 3)) / ((n - 1) * (n - 2) * power(s, 3)) END AS g
  FROM f JOIN p USING (basin_id) GROUP BY f.basin_id, n, m, s
),
t AS (SELECT r AS return_years, {inverse_normal_sql("(1 - 1.0::DOUBLE / r)")} AS z FROM (VALUES (2), (5), (10), (25), (50), (100)) v(r))
SELECT basin_id, return_years, n AS years,
       power(10, m + s * CASE WHEN g = 0 THEN z ELSE 2 / g * (power(1 + g * z / 6 - g * g / 36, 3) - 1) END) AS peak_cfs
FROM g CROSS JOIN t"""
