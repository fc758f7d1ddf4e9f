"""Session settings the library relies on.

All times are UTC: calendar dates, hours and years are taken in UTC, so every
job pins ``spark.sql.session.timeZone`` to UTC before it builds a plan.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and hours are UTC calendar units)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str = "local[*]", app: str = "hydrospark",
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so shuffle partitions coalesce at runtime, small dimension sides
    become broadcast joins only after their measured size is known, and skewed
    join partitions are split.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return use_utc(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage, or an error is raised. Only a
    local session without the setting, as in tests, gets a fresh local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="hydrospark-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a job's intermediate table."""
    return os.path.join(checkpoint_dir(spark), name)
