"""Declared schemas of the landed tables and a typed loader.

Ids stay strings (leading zeros matter) and every column is cast to its
declared type, so a drifting file cannot change a job's types. Column pruning
and filter pushdown still reach the Parquet scan because the cast is a plain
projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.session import use_utc

SCHEMAS: dict[str, str] = {
    "readings": "arrival_id bigint, site_id string, datetime timestamp, parameter_code string, "
                "value double, unit string, qualifiers string, received_at timestamp",
    "gauge_sites": "site_id string, site_name string, site_type string, state string, huc string, "
                   "latitude double, longitude double, altitude_ft double, drainage_area_sqmi double, "
                   "time_zone string, reach_id bigint, action_stage_ft double, "
                   "minor_flood_stage_ft double, moderate_flood_stage_ft double, "
                   "major_flood_stage_ft double, gauge_status string, weather_station_id string",
    "gauge_config": "raw_site_id string, include string, notes string",
    "rating_files": "file_id bigint, site_id string, rating_type string, retrieved_at timestamp, "
                    "body string",
    "model_flow": "feature_id bigint, init_time timestamp, lead_time_hours int, valid_time timestamp, "
                  "streamflow_cms double, data_type string, source_path string",
    "weather_hourly": "station_id string, obs_time timestamp, precip_raw string, dry_bulb_f double, "
                      "wet_bulb_f double, rel_humidity double, wind_speed_mph double, "
                      "station_pressure_in double, report_type string",
    "basin_daily": "basin_id string, date date, prcp_mm double, tmax_c double, tmin_c double, "
                   "streamflow_cfs double",
    "basin_attributes": "basin_id string, huc_02 string, gauge_name string, p_mean double, "
                        "pet_mean double, aridity double, frac_snow double, high_prec_freq double, "
                        "elev_mean double, slope_mean double, area_gages2 double, frac_forest double, "
                        "soil_depth_m double, geol_permeability double, dom_land_cover string",
    "reservoir_daily": "reservoir_id string, date date, inflow_cfs double, storage_af double, "
                       "elevation_ft double, release_cfs double",
    "reservoir_zones": "reservoir_id string, zone int, storage_range_percent string, "
                       "storage_range_af string, typical_release_cfs double, release_range_cfs string, "
                       "days_operated int, current_practice string, capacity_af double",
    "river_links": "site_id string, next_site_id string, channel_miles double",
    "basin_channels": "basin_id string, channel_length_ft double, channel_slope double",
    "parameter_codes": "parameter_code string, parameter_name string, unit string, statistic string",
}

# Numeric basin attributes, in table order.
BASIN_ATTRIBUTE_COLUMNS = ["p_mean", "pet_mean", "aridity", "frac_snow", "high_prec_freq",
                           "elev_mean", "slope_mean", "area_gages2", "frac_forest",
                           "soil_depth_m", "geol_permeability"]


def _fields(ddl: str) -> list[tuple[str, str]]:
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared column types."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    ddl = SCHEMAS.get(name)
    if ddl is None:
        return df
    missing = [n for n, _ in _fields(ddl) if n not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return df.select([F.col(n).cast(t).alias(n) for n, t in _fields(ddl)])


class Tables:
    """Lazy accessor for the landed tables of one folder: ``Tables(spark, d).readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = use_utc(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.data_dir, name)
