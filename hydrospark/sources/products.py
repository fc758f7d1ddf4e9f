"""Tables that jobs leave behind for others to read."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hydrospark.session import scratch_path


def product_folder(spark: SparkSession, out_dir: str | None) -> str:
    """``out_dir``, or a new folder in the cluster's shared one."""
    return out_dir or scratch_path(spark, f"products-{uuid.uuid4().hex}")


def publish(df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` and return the written table.

    A table that already exists is never replaced; that is an error.
    """
    path = os.path.join(folder, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
