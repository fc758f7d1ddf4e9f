"""River order and flood travel times against reference SQL and on small made-up rivers."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hydrospark.operators.network import distance_to_end, river_order
from hydrospark.operators.peaks import window_peaks
from hydrospark.plans import rivers
from tests.compare import assert_same_rows

LINK = "site_id string, next_site_id string, channel_miles double"
JOBS = [(rivers.site_network, rivers.SITE_NETWORK_SQL), (rivers.flood_travel_times, rivers.FLOOD_TRAVEL_TIMES_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=["network", "travel"])
def test_jobs_match_sql(spark, sf01, duck01, odd_dir, duck_odd, job, sql):
    assert assert_same_rows(job(spark, sf01), duck01, sql) > 0
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_branches_loops_and_open_ends(spark):
    links = spark.createDataFrame([
        ("a", "c", 1.0), ("b", "c", 2.0), ("c", "d", None), ("d", "gone", 9.0),  # two branches; d's next gauge has no row
        ("e", "f", 1.5), ("f", None, 3.0), ("x", "y", 1.0), ("y", "x", 1.0), ("z", "x", 1.0), ("self", "self", 1.0)], LINK)
    got = {r.site_id: (r.river_id, r.position, r.links_to_end, r.miles_to_end) for r in river_order(distance_to_end(links)).collect()}
    assert got == {"a": ("d", 1, 2, None), "b": ("d", 2, 2, None), "c": ("d", 3, 1, None), "d": ("d", 4, 0, 0.0), "e": ("f", 1, 1, 1.5),
                   "f": ("f", 2, 0, 0.0)} | {k: (None,) * 4 for k in ("x", "y", "z", "self")}
    assert river_order(distance_to_end(links.limit(0))).count() == 0


def test_river_of_a_hundred_thousand_gauges(spark):
    n = 100_000
    links = spark.range(n).select(F.format_string("%06d", "id").alias("site_id"), F.lit(0.5).alias("channel_miles"),
                                  F.when(F.col("id") < n - 1, F.format_string("%06d", F.col("id") + 1)).alias("next_site_id"))
    wrong = (river_order(distance_to_end(links)).withColumn("id", F.col("site_id").cast("int"))
             .where(f"position <> id + 1 or links_to_end <> {n} - 1 - id or miles_to_end <> 0.5 * ({n} - 1 - id) or river_id <> '099999'"))
    assert wrong.count() == 0


def test_window_peaks_equal_reading_every_window(spark):
    rng, start = random.Random(1), datetime(2023, 12, 30)
    series = [("a", start + timedelta(seconds=rng.randrange(20 * 86_400)), float(rng.randrange(30))) for _ in range(1500)]
    windows = []
    for k in range(300):
        low = start + timedelta(seconds=rng.choice([rng.randrange(20 * 86_400), 3600 * rng.randrange(480), 86_400 * rng.randrange(20)]))
        windows.append((k, "a", low, low + timedelta(seconds=rng.choice([0, 60, 3599, 3600, 86_400, rng.randrange(9 * 86_400)]))))
    want = {}
    for k, _, low, high in windows:
        inside = [(-v, t) for _, t, v in series if low <= t <= high]
        if inside:
            value, time = min(inside)
            want[k] = (-value, time)
    got = window_peaks(spark.createDataFrame(series, "site_id string, datetime timestamp, value double"),
                       spark.createDataFrame(windows, "k int, site_id string, from_time timestamp, to_time timestamp"), ["k", "site_id"])
    rows = got.withColumn("peak_time", F.date_format("peak_time", "yyyy-MM-dd HH:mm:ss")).collect()
    base = spark.createDataFrame([(start,)], "t timestamp").select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).first()[0]
    shift = datetime.fromisoformat(base) - start  # the machine's zone may differ from the session's
    assert {r.k: (r.peak_value, datetime.fromisoformat(r.peak_time) - shift) for r in rows} == want
