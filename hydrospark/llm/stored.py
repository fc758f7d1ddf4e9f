"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hydrospark.session import scratch_path


def stored(df: DataFrame, name: str, narrow: bool = False) -> DataFrame:
    """Write ``df`` once and return a scan of it.

    This cuts the lineage, so that later steps neither recompute the input nor depend
    on the executors that made it. The files lie in the folder of ``spark.checkpoint.dir``.
    ``narrow`` marks tables of a few numbers a row: three files for each core are then enough, and many tiny
    files would take longer to open than to read.
    """
    if narrow:
        df = df.coalesce(3 * df.sparkSession.sparkContext.defaultParallelism)
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
