"""Streaming jobs on small made-up feeds landed as files in order: results
after a stop and a resume (and a replayed batch) equal the batch answers."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from hydrospark.operators.rating import curve_segments, rate_by_segments

T0 = dt.datetime(2024, 3, 1)


def _row(arrival, site, minutes, code, value, received_minutes, quals="A"):
    return (arrival, site, T0 + dt.timedelta(minutes=minutes), code, value, "ft", quals,
            T0 + dt.timedelta(minutes=received_minutes))


def _land(spark, rows, folder, name, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pdf = pd.DataFrame(rows, columns=["arrival_id", "site_id", "datetime", "parameter_code", "value", "unit",
                                      "qualifiers", "received_at"])
    for c in ("datetime", "received_at"):
        pdf[c] = pd.to_datetime(pdf[c]).dt.tz_localize("UTC")  # instants, read back as timestamps
    pdf.astype({"arrival_id": "int64", "value": "float64"}).to_parquet(path, coerce_timestamps="us")
    os.utime(path, (mtime, mtime))


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_curve_segments_are_not_broadcast(spark):
    curves = spark.createDataFrame([("s1", 1.0, 0.0), ("s1", 5.0, 100.0)], "site_id string, stage double, discharge double")
    flows = spark.createDataFrame([("s1", 50.0)], "site_id string, flow_cfs double")
    out = rate_by_segments(flows, *curve_segments(curves))
    assert "SortMergeJoin" in out._jdf.queryExecution().executedPlan().toString()
    assert [r.stage for r in out.collect()] == [3.0]
