"""The latest delivery of each reading, in tasks of bounded size."""

from __future__ import annotations

import re

from hydrospark.operators import observations


def test_more_readings_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(observations, "TASK_ROWS", 10)
    df = spark.range(200).selectExpr("concat('s', id % 100) AS site_id", "timestamp_seconds(id % 100) AS datetime", "string(id % 100) AS parameter_code",
                                     "double(id) AS value", "id AS arrival_id")
    out = observations.latest_readings(df)
    assert out.rdd.getNumPartitions() == 20
    assert sorted(r.value for r in out.collect()) == [float(i) for i in range(100, 200)]
