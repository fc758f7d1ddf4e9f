"""General operators on small frames built here, with ties, NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hydrospark.operators import frames as fr

T0 = dt.datetime(2024, 1, 1)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_read_observations_requires_columns(spark, tmp_path):
    p = tmp_path / "obs.csv"
    p.write_text("site_id,datetime,value\n08210000,2024-01-01 00:00:00,1.5\n08210000,2024-01-01 00:15:00,\n")
    df = fr.read_observations(spark, str(p), "site_id string, datetime timestamp, value double", required=["site_id"])
    rows = df.orderBy("datetime").collect()
    assert rows[0].site_id == "08210000" and rows[1].value is None
    with pytest.raises(ValueError):
        fr.read_observations(spark, str(p), "site_id string", required=["unit"])


def test_read_attribute_tables_full_join(spark, tmp_path):
    (tmp_path / "a.txt").write_text("gauge_id;p_mean\n01013500;3.1\n01022500;\n")
    (tmp_path / "b.txt").write_text("gauge_id;area\n01013500;2252.7\n09999999;5.0\n")
    df = fr.read_attribute_tables(spark, [str(tmp_path / "a.txt"), str(tmp_path / "b.txt")])
    got = {r.gauge_id: (r.p_mean, r.area) for r in df.collect()}
    assert got == {"01013500": (3.1, 2252.7), "09999999": (None, 5.0)}


def test_flatten_site_geojson(spark):
    # A made-up site feature collection.
    doc = {"features": [{"geometry": {"coordinates": [-97.6, 29.7]},
                         "properties": {"monitoringLocationNumber": "08210000", "monitoringLocationName": "X R",
                                        "siteTypeCode": "ST", "drainageArea": 12.5}}]}
    df = spark.createDataFrame([(json.dumps(doc),)], "payload string")
    r = fr.flatten_site_geojson(df).first()
    assert (r.site_id, r.latitude, r.longitude, r.drainage_area_sqmi) == ("08210000", 29.7, -97.6, 12.5)


def test_select_rating_asset_prefers_exsa(spark):
    items = spark.createDataFrame([("s1", 0, "base", "u0"), ("s1", 1, "exsa", "u1"), ("s1", 2, "exsa", "u2"),
                                   ("s2", 0, None, "u3"), ("s2", 1, "base", None), ("s2", 2, "base", "u5")],
                                  "site_id string, position int, rating_type string, url string")
    got = {r.site_id: r.url for r in fr.select_rating_asset(items).collect()}
    assert got == {"s1": "u1", "s2": "u5"}


def test_extract_reaches_date_only_end(spark):
    m = spark.createDataFrame([(1, ts(0)), (1, ts(60 * 23)), (1, ts(60 * 24)), (2, ts(0))],
                              "feature_id bigint, valid_time timestamp")
    r = spark.createDataFrame([(1,)], "feature_id bigint")
    got = fr.extract_reaches(m, r, "2024-01-01", "2024-01-01").count()
    assert got == 2


def test_select_stations_and_series(spark):
    s = spark.createDataFrame([("a", "Y", "Active "), ("b", "no", "active"), ("c", "1", None)],
                              "site_id string, include string, gauge_status string")
    assert [r.site_id for r in fr.select_stations(s).collect()] == ["a"]
    r = spark.createDataFrame([("a", ts(0), "00060", 1.0), ("a", ts(30), "00060", 2.0), ("a", ts(0), "00065", 3.0)],
                              "site_id string, datetime timestamp, parameter_code string, value double")
    got = fr.select_series(r, "00060", end="2024-01-01 00:15:00", rename="flow").collect()
    assert len(got) == 1 and got[0].flow == 1.0


def test_conform_and_coerce(spark):
    df = spark.createDataFrame([("1", "T"), ("2", "0.2"), ("3", "M")], "Site_No string, Precip_Inches string")
    c = fr.conform_columns(df, {"site_id": ["site_no"], "precip": ["precip"]})
    assert c.columns == ["site_id", "precip"]
    got = [r.precip for r in fr.coerce_numeric(c, ["precip"]).orderBy("site_id").collect()]
    assert got == [0.005, 0.2, None]


def test_coalesce_clean_dedupe(spark):
    df = spark.createDataFrame([(None, 2.0, "a", "b"), (float("nan"), None, "c", None), (1.0, 5.0, None, "d")],
                               "s1 double, s2 double, f1 string, f2 string")
    got = [(r.value, r.value_flag) for r in fr.coalesce_sensors(df, ["s1", "s2"], flags=["f1", "f2"]).collect()]
    assert got == [(2.0, "a"), (None, "c"), (1.0, "d")]
    v = spark.createDataFrame([(1, -1.0), (2, 3.0), (3, None)], "k int, x double")
    assert [r.x for r in fr.clean_range(v, ["x"], mode="clamp").orderBy("k").collect()] == [0.0, 3.0, None]
    assert fr.clean_range(v, ["x"], mode="drop").count() == 2
    d = spark.createDataFrame([("a", 1, 10, 1.0), ("a", 1, 11, 2.0), ("a", 2, 12, 3.0)],
                              "site_id string, t int, arrival_id int, value double")
    last = {r.t: r.value for r in fr.dedupe_observations(d, ["site_id", "t"]).collect()}
    first = {r.t: r.value for r in fr.dedupe_observations(d, ["site_id", "t"], keep="first").collect()}
    mean = {r.t: r.value for r in fr.dedupe_observations(d, ["site_id", "t"], keep="mean").collect()}
    assert last == {1: 2.0, 2: 3.0} and first == {1: 1.0, 2: 3.0} and mean == {1: 1.5, 2: 3.0}


def test_pivot_unpivot_round_trip(spark):
    d = spark.createDataFrame([("a", 1, "00060", 5.0, 1), ("a", 1, "00065", 2.0, 2), ("a", 1, "00060", 7.0, 3),
                               ("a", 2, "00065", None, 4)],
                              "site_id string, t int, parameter_code string, value double, arrival_id int")
    names = {"00060": "flow", "00065": "stage"}
    w = fr.pivot_parameters(d, ["site_id", "t"], names, agg="last")
    got = {r.t: (r.flow, r.stage) for r in w.collect()}
    assert got == {1: (7.0, 2.0), 2: (None, None)}
    long = fr.unpivot_parameters(w, ["site_id", "t"], {"flow": "00060", "stage": "00065"})
    assert long.count() == 4
    mean = {r.t: r.flow for r in fr.pivot_parameters(d, ["site_id", "t"], names).collect()}
    assert mean[1] == 6.0


def test_reconcile_attach_subset_missing(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2)], "site_id string, x int")
    right = spark.createDataFrame([("b", 3), ("c", 4)], "site_id string, y int")
    got = {r.site_id: r.origin for r in fr.reconcile_stations(left, right).collect()}
    assert got == {"a": "left", "b": "both", "c": "right"}
    with pytest.raises(ValueError):
        fr.reconcile_stations(left.unionByName(left), right)
    assert fr.attach_metadata(left, right).count() == 2
    assert [r.site_id for r in fr.subset_basins(left, right, "site_id").collect()] == ["b"]
    assert [r.site_id for r in fr.missing_stations(right, left).collect()] == ["c"]


def test_align_series_trims_to_common_span(spark):
    a = spark.createDataFrame([("s", i, float(i)) for i in range(0, 10)], "k string, t int, a double")
    b = spark.createDataFrame([("s", i, float(i)) for i in range(5, 15)], "k string, t int, b double")
    got = sorted(r.t for r in fr.align_series(a, b, ["k"], "t").collect())
    assert got == list(range(5, 10))


def test_nearest_join_within_tolerance(spark):
    left = spark.createDataFrame([("r", ts(0)), ("r", ts(60)), ("r", ts(600))], "k string, t timestamp")
    right = spark.createDataFrame([("r", ts(-10), 1.0), ("r", ts(10), 2.0), ("r", ts(70), 3.0)],
                                  "k string, t timestamp, v double")
    got = {r.t: r.v for r in fr.nearest_join(left, right, ["k"], "t", 15 * 60, ["v"]).collect()}
    assert got == {ts(0): 1.0, ts(60): 3.0, ts(600): None}


def test_union_overlay_units(spark):
    a = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 2.0)], "k string, t int, v double")
    b = spark.createDataFrame([("s", 2, 20.0), ("s", 3, 30.0)], "k string, t int, v double")
    got = {r.t: r.v for r in fr.overlay_series(a, b, ["k"], "t").collect()}
    assert got == {1: 1.0, 2: 20.0, 3: 30.0}
    empty = spark.createDataFrame([("s", 2, None)], "k string, t int, v double")
    assert {r.t: r.v for r in fr.overlay_series(a, empty, ["k"], "t").collect()} == {1: 1.0, 2: 2.0}
    times = spark.createDataFrame([("2024-01-02T12:00:00+01:00",), ("2024-01-02 12:00:00",), ("soon",)], "t string")
    utc = [r.t for r in fr.to_utc(times, "t", "America/Denver").collect()]
    assert utc == [dt.datetime(2024, 1, 2, 11), dt.datetime(2024, 1, 2, 19), None]
    assert fr.union_sources([a, b], ["obs", "sim"]).filter("source = 'sim'").count() == 2
    r = spark.range(1).select(fr.convert_units(F.lit(1.0), "flow", "m3/s", "ft3/s").alias("x"),
                              fr.convert_units(F.lit(212.0), "temperature", "F", "C").alias("c")).first()
    assert abs(r.x - 35.3146667215) < 1e-6 and abs(r.c - 100.0) < 1e-12


def test_scaler_round_trip_and_splits(spark):
    d = spark.createDataFrame([("b", i, float(i * i)) for i in range(20)], "k string, t int, x double")
    st = fr.fit_scaler(d, ["k"], ["x"])
    back = fr.apply_scaler(fr.apply_scaler(d, st, ["k"], ["x"]), st, ["k"], ["x"], inverse=True)
    assert [round(r.x, 9) for r in back.orderBy("t").collect()] == [float(i * i) for i in range(20)]
    sp = {r.t: r.split for r in fr.purged_split(d, ["k"], "t", gap=1).collect()}
    assert sp[0] == "train" and sp[13] == "purged" and sp[14] == "validation" and sp[19] == "test"
    codes = {r.lc: r.lc_code for r in fr.encode_labels(spark.createDataFrame([(" b",), ("a",), ("b",)], "lc string"),
                                                      "lc").collect()}
    assert codes == {" b": 1, "a": 0, "b": 1}


def test_rank_bins_fill_regularize(spark):
    ev = spark.createDataFrame([("s", "major", ts(0), 5.0), ("s", "major", ts(100), 5.0), ("s", "major", ts(200), 1.0)],
                               "site_id string, level string, start_time timestamp, duration_hours double")
    assert [r.start_time for r in fr.rank_events(ev, 2).orderBy("rank").collect()] == [ts(0), ts(100)]
    d = spark.createDataFrame([("r", 40.0, 1.0), ("r", 45.0, 3.0), ("r", 50.0, 5.0), ("r", 0.0, 9.0)],
                              "k string, x double, y double")
    got = {(r.bin_low, r.bin_high): (r.n, r.mean) for r in fr.binned_stats(d, ["k"], "x", "y", [0, 40, 50]).collect()}
    assert got == {(0.0, 40.0): (1, 1.0), (40.0, 50.0): (2, 4.0)}
    g = spark.createDataFrame([("s", ts(0), 1.0), ("s", ts(15), None), ("s", ts(30), 3.0)],
                              "k string, t timestamp, v double")
    assert [r.v for r in fr.fill_simple(g, ["k"], "t", "v").orderBy("t").collect()] == [1.0, 1.0, 3.0]
    irregular = spark.createDataFrame([("s", ts(0), 1.0), ("s", ts(15) + dt.timedelta(seconds=20), 9.0), ("s", ts(45), 2.0)],
                                      "k string, t timestamp, v double")
    reg = fr.regularize(irregular, ["k"], "t").orderBy("t").collect()
    assert [r.t for r in reg] == [ts(0), ts(15), ts(30), ts(45)] and [r.v for r in reg] == [1.0, None, None, 2.0]


def test_random_split_depends_on_values_only(spark):
    df = spark.range(5000).withColumn("x", F.col("id") % 7)
    one, two = (sorted(map(tuple, fr.random_split(df.repartition(n), 0.2).collect())) for n in (1, 9))
    assert one == two and 850 < sum(split == "test" for *_, split in one) < 1150
    assert one != sorted(map(tuple, fr.random_split(df, 0.2, seed=1).collect()))
