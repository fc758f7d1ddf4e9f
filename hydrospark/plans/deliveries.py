"""Merging deliveries of readings into a stored wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.functions.columns import DISCHARGE, STAGE, TURBIDITY, clean_value
from hydrospark.sources.products import product_folder, publish
from hydrospark.sources.tables import Tables
from hydrospark.sources.versions import VersionedTable

CELLS = {"flow_cfs": DISCHARGE, "stage_ft": STAGE, "turbidity_fnu": TURBIDITY}
WIDE_SCHEMA = "site_id string, datetime timestamp, flow_cfs double, stage_ft double, turbidity_fnu double, origin string"


def wide_readings(readings: DataFrame) -> DataFrame:
    """One row per site and time with a column for each of ``CELLS``: the value with the largest arrival_id, null if missing."""
    cells = [clean_value(F.max_by("value", F.when(F.col("parameter_code") == code, F.col("arrival_id")))).alias(name) for name, code in CELLS.items()]
    return readings.where(F.col("parameter_code").isin(*CELLS.values())).groupBy("site_id", "datetime").agg(*cells)


def wide_table(spark: SparkSession, folder: str) -> VersionedTable:
    """The stored wide table in ``folder``, in parts of one month."""
    return VersionedTable(spark, folder, WIDE_SCHEMA, F.date_format("datetime", "yyyy-MM"))


def merge_delivery(table: VersionedTable, delivery: DataFrame) -> int:
    """Merge wide rows into ``table`` and return the new version.

    A cell takes the delivery's value, or keeps the stored one where the delivery has none, so merging a delivery
    again changes no value. Only months that the delivery touches are read and written. origin says which side had a
    row when its month was last merged: stored, new or both. ``delivery`` is read twice, so hand over a stored table.
    """
    months = {r.month for r in delivery.select(table.part.alias("month")).distinct().collect()}  # a row for each month
    held = table.read(only=months).select("site_id", "datetime", *(F.col(c).alias(f"held_{c}") for c in CELLS), F.lit(True).alias("held"))
    both = held.join(delivery.select("site_id", "datetime", *CELLS, F.lit(True).alias("came")), ["site_id", "datetime"], "full")
    origin = F.when(F.col("came").isNull(), "stored").when(F.col("held").isNull(), "new").otherwise("both")
    return table.replace(both.select("site_id", "datetime", *(F.coalesce(c, f"held_{c}").alias(c) for c in CELLS), origin.alias("origin")))


def merge_deliveries(spark: SparkSession, data_dir: str, cut_off: str = "2023-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Store the readings received before ``cut_off`` (UTC) as a wide table, merge the later ones, and return the table."""
    readings, folder = Tables(spark, data_dir).readings, product_folder(spark, out_dir)
    early = F.col("received_at") < F.lit(cut_off).cast("timestamp")
    table = wide_table(spark, f"{folder}/wide_readings")
    table.replace(wide_readings(readings.where(early)).withColumn("origin", F.lit("stored")))
    merge_delivery(table, publish(wide_readings(readings.where(~early)), folder, "delivery"))
    return table.read()


# --- reference SQL ----------------------------------------------------------------------------

_WIDE = """SELECT site_id, datetime, {cells} FROM readings
  WHERE parameter_code IN ('00060', '00065', '63680') AND received_at {side} TIMESTAMP '2023-01-01' GROUP BY site_id, datetime"""
_CELLS = ", ".join(f"arg_max_null(CASE WHEN isnan(value) OR value = -999999 THEN NULL ELSE value END, arrival_id) "
                   f"FILTER (parameter_code = '{code}') AS {name}" for name, code in CELLS.items())
_MERGED = ", ".join(f"coalesce(n.{c}, s.{c}) AS {c}" for c in CELLS)

MERGE_DELIVERIES_SQL = f"""
WITH s AS ({_WIDE.format(cells=_CELLS, side="<")}), n AS ({_WIDE.format(cells=_CELLS, side=">=")})
SELECT site_id, datetime, {_MERGED},
       CASE WHEN n.site_id IS NULL THEN 'stored' WHEN s.site_id IS NULL THEN 'new' ELSE 'both' END AS origin
FROM s FULL JOIN n USING (site_id, datetime)"""
