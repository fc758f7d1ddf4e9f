"""Landed delimited files: one daily file per basin, and a size and checksum
audit of landed files against a manifest.

Both read through Spark's file sources: the CSV reader splits the files over
tasks and the binary-file source hashes each file inside its own task, so no
file content passes through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATION_FILE_SUFFIX = "_daily.csv"
STATION_COLUMNS = ["prcp_mm", "tmax_c", "tmin_c", "streamflow_cfs"]


def read_station_files(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    """Rows of every ``<basin_id>_daily.csv`` in ``folder`` whose date lies in
    [start, end]; the basin id comes from the file name (leading zeros kept)."""
    schema = "date string, " + ", ".join(f"{c} string" for c in STATION_COLUMNS)
    df = (spark.read.option("header", "true").option("mode", "PERMISSIVE").schema(schema)
          .csv(os.path.join(folder, "*" + STATION_FILE_SUFFIX)))
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)" + STATION_FILE_SUFFIX.replace(".", r"\.") + "$", 1)
    d = F.to_date("date", "yyyy-MM-dd")
    out = df.select(name.alias("basin_id"), d.alias("date"),
                    *[F.when(F.trim(c) != "", F.trim(c).cast("double")).alias(c) for c in STATION_COLUMNS])
    return out.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def file_digests(spark: SparkSession, pattern: str) -> DataFrame:
    """(file_name, size_bytes, sha256) of every file matching ``pattern``."""
    b = spark.read.format("binaryFile").load(pattern)
    return b.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                    F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("sha256"))


def audit_files(spark: SparkSession, pattern: str, manifest: DataFrame) -> DataFrame:
    """Compare landed files with a manifest (file_name, size_bytes, sha256).

    status: 'ok', 'size_mismatch', 'checksum_mismatch', 'missing' (listed but
    not landed) or 'unlisted' (landed but not in the manifest).
    """
    got = file_digests(spark, pattern)
    m = manifest.select("file_name", F.col("size_bytes").alias("expected_size"),
                        F.col("sha256").alias("expected_sha256"))
    j = m.join(got, "file_name", "full")
    status = (F.when(F.col("size_bytes").isNull(), "missing").when(F.col("expected_size").isNull(), "unlisted")
              .when(F.col("size_bytes") != F.col("expected_size"), "size_mismatch")
              .when(F.col("sha256") != F.col("expected_sha256"), "checksum_mismatch").otherwise("ok"))
    return j.select("file_name", "expected_size", "size_bytes", "expected_sha256", "sha256", status.alias("status"))
