"""Gap filling on small made-up series."""

from __future__ import annotations

import datetime as dt
import os

from hydrospark.operators.sequence import with_last_known
from hydrospark.plans import gridfill
from hydrospark.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1)


def _hours(*values):
    """Made-up readings of one gauge, each with its hour."""
    return [(i, "s1", T0 + dt.timedelta(hours=h), "00065", v, "ft", "A", T0) for i, (h, v) in enumerate(values)]


def test_linear_interpolation_needs_no_table_on_the_driver(spark, tmp_path):
    rows = _hours((0, None), (2, 1.0), (3, None), (6, 5.0), (7, -999999.0), (9, None))
    spark.createDataFrame(rows, SCHEMAS["readings"]).write.parquet(os.path.join(tmp_path, "readings.parquet"))
    out = gridfill.interpolate_linear(spark, str(tmp_path))
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
    got = [(r.value, r.filled) for r in sorted(out.collect(), key=lambda r: r.hour)]
    assert got == [(None, False), (None, False), (1.0, False), (2.0, True), (3.0, True), (4.0, True), (5.0, False),
                   (5.0, True), (5.0, True), (5.0, True)]


def test_known_neighbours_are_merged_in(spark):
    df = spark.createDataFrame([("s1", T0, 1.0), ("s1", T0 + dt.timedelta(days=3), None)], "site_id string, datetime timestamp, value double")
    out = with_last_known(df, ["site_id"], "datetime", "value")
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.known_before_value for r in out.collect()) == [1.0, 1.0]
