"""Shared fixtures: one local Spark session, the test-data folders and DuckDB
views over the same Parquet tables for reference SQL."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from hydrospark.session import build_session

TABLES = ["readings", "gauge_sites", "gauge_config", "rating_files", "model_flow",
          "weather_hourly", "basin_daily", "basin_attributes", "reservoir_daily",
          "reservoir_zones", "parameter_codes", "river_links", "basin_channels"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="hydrospark-tests", shuffle_partitions=8)
    if not s.sparkContext.getConf().get("spark.checkpoint.dir"):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hydrospark-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck01(sf01):
    return duck_for(sf01)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
