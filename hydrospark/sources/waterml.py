"""Flatten nested time-series payloads (WaterML-style JSON) into long rows.

A payload holds one series: source info with site name and a list of site
codes, a variable with a list of variable codes and a unit, and blocks of
value entries (value text, ISO-8601 dateTime with offset, qualifier list).
Parsing is a ``from_json`` with a declared schema and two explodes, all
inside the JVM; each payload row is flattened by the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = """
value struct<timeSeries: array<struct<
  sourceInfo: struct<siteName: string, siteCode: array<struct<value: string>>>,
  variable: struct<variableCode: array<struct<value: string>>, unit: struct<unitCode: string>>,
  values: array<struct<value: array<struct<value: string, dateTime: string, qualifiers: array<string>>>>>
>>>
"""

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def flatten_payloads(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """One row per value entry: site_id, parameter_code, datetime (UTC), value,
    unit and qualifiers joined with ','. Entries whose time or value does not
    parse are dropped; an empty qualifier list gives NULL."""
    doc = F.from_json(F.col(column), " ".join(PAYLOAD_SCHEMA.split()))
    ts = payloads.select(F.explode(doc["value"]["timeSeries"]).alias("ts"))
    ts = ts.select(F.col("ts.sourceInfo.siteCode")[0]["value"].alias("site_id"),
                   F.col("ts.variable.variableCode")[0]["value"].alias("parameter_code"),
                   F.col("ts.variable.unit.unitCode").alias("unit"),
                   F.explode("ts.values").alias("blk"))
    e = ts.select("site_id", "parameter_code", "unit", F.explode("blk.value").alias("v"))
    raw = F.trim(F.col("v.value"))
    value = F.when(raw.rlike(_NUMBER), raw.cast("double"))
    when = F.try_to_timestamp(F.col("v.dateTime"), F.lit(ISO_PATTERN))
    q = F.col("v.qualifiers")
    quals = F.when(F.size(q) > 0, F.array_join(q, ","))
    out = e.select("site_id", "parameter_code", when.alias("datetime"), value.alias("value"), "unit",
                   quals.alias("qualifiers"))
    return out.filter(F.col("datetime").isNotNull() & F.col("value").isNotNull())
