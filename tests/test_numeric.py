"""Numeric operators against brute-force versions and exact round trips on
small frames built here (including odd rows: ties, nulls, constant series)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hydrospark.functions import arima
from hydrospark.functions import timeseries as ts
from hydrospark.functions.columns import inverse_normal
from hydrospark.operators.drought import index_class, interpolate, standardized_index
from hydrospark.operators.linalg import gram, least_squares


def test_index_of_three_januaries(spark):
    m = spark.createDataFrame([("b", f"{y}-01-01", float(v)) for y, v in [(2000, 1), (2001, 2), (2002, 3)]],
                              "basin_id string, month string, monthly_flow double")
    m = m.withColumn("month", F.to_date("month"))
    got = standardized_index(m, ["basin_id"], [1]).orderBy("month").collect()
    assert [round(r.ssi, 5) for r in got] == [-0.67449, 0.0, 0.67449]


def test_index_ties_take_top_rank(spark):
    m = spark.createDataFrame([("b", f"{y}-03-01", v) for y, v in [(2000, 5.0), (2001, 5.0), (2002, 1.0)]],
                              "basin_id string, month string, monthly_flow double")
    got = standardized_index(m.withColumn("month", F.to_date("month")), ["basin_id"], [1]).collect()
    probs = sorted(round(r.ssi, 6) for r in got)
    assert probs[1] == probs[2]  # tied values share the highest rank, 3 / 4


def test_inverse_normal_matches_known_quantiles(spark):
    ps = [0.001, 0.025, 0.5, 0.9, 0.999999]
    got = spark.createDataFrame([(p,) for p in ps], "p double").select(inverse_normal("p").alias("z")).collect()
    want = [-3.090232306167813, -1.959963984540054, 0.0, 1.2815515655446004, 4.753424308822899]
    assert np.allclose([r.z for r in got], want, atol=1e-9)


def test_index_class_cutoffs(spark):
    vals = [1.5, 1.0, 0.5, -0.49, -0.495, -0.99, -1.49, -1.99, -2.5, None]
    got = [r.c for r in spark.createDataFrame([(v,) for v in vals], "z double")
           .select(index_class("z").alias("c")).collect()]
    assert got == ["Very Wet", "Moderately Wet", "Mildly Wet", "Normal", "Mildly Dry", "Mildly Dry",
                   "Moderately Dry", "Severely Dry", "Extremely Dry", None]


def test_interpolate_matches_numpy(spark):
    xs, ys = [0.0, 1.0, 3.0], [10.0, 20.0, 0.0]
    pts = [-1.0, 0.0, 0.5, 2.0, 3.0, 9.0]
    df = spark.createDataFrame([(p, xs, ys) for p in pts], "x double, xs array<double>, ys array<double>")
    got = [r.v for r in df.select(interpolate("x", "xs", "ys").alias("v")).collect()]
    assert np.allclose(got, np.interp(pts, xs, ys))


def test_gram_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(50, 3))
    y = X @ np.array([1.5, -2.0, 0.5]) + 3.0 + rng.normal(scale=0.1, size=50)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)],
                               "a double, b double, c double, y double")
    b0, b = least_squares(gram(df, ["a", "b", "c"], "y"))
    ref = np.linalg.lstsq(np.column_stack([np.ones(50), X]), y, rcond=None)[0]
    assert np.allclose([b0, *b], ref, atol=1e-8)


def test_arima_integrate_round_trip():
    rng = np.random.default_rng(7)
    x = np.cumsum(rng.normal(size=80)) + 10 * np.sin(np.arange(80) * 2 * np.pi / 12)
    future = np.cumsum(rng.normal(size=10)) + x[-1]
    full = np.concatenate([x, future])
    z = arima.difference(full, 1, 1, 12)
    back = arima.integrate(x, z[-10:], 1, 1, 12)
    assert np.allclose(back, future)


def test_arima_recovers_ar_coefficient():
    rng = np.random.default_rng(11)
    e = rng.normal(size=3000)
    x = np.zeros(3000)
    for t in range(1, 3000):
        x[t] = 0.6 * x[t - 1] + e[t]
    f = arima.fit(x, (1, 0, 0))
    assert abs(f.ar[0] - 0.6) < 0.05


def test_pacf_of_ar1_cuts_off():
    r = np.array([0.8 ** k for k in range(6)])
    p = ts.yule_walker_pacf(r, 5)
    assert math.isclose(p[1], 0.8) and np.allclose(p[2:], 0, atol=1e-12)


@pytest.mark.parametrize("n", [3, 8, 50, 400])
def test_shapiro_wilk_normal_and_skewed(n):
    rng = np.random.default_rng(n)
    w_norm, p_norm = ts.shapiro_wilk(rng.normal(size=n))
    w_skew, p_skew = ts.shapiro_wilk(rng.exponential(size=n) ** 3)
    assert 0 < w_skew <= 1 and 0 < w_norm <= 1
    if n >= 50:
        assert p_norm > 0.01 and p_skew < 1e-3


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(2)
    e = rng.normal(size=300)
    assert ts.adf_test(e)["p_value"] < 0.01
    assert ts.adf_test(np.cumsum(e))["p_value"] > 0.05


def test_centred_gram_fit_matches_numpy(spark):
    from hydrospark.operators.linalg import multi_least_squares
    rng = np.random.default_rng(4)
    X = rng.normal(size=(80, 4))
    X[:, 3] = 2.0  # a constant column has no cross products
    Y = np.column_stack([X[:, :3] @ [1.0, -1.0, 0.5] + 2, X[:, :3] @ [0.2, 0.0, 3.0] - 1])
    rows = [tuple(map(float, r)) + tuple(map(float, t)) for r, t in zip(X, Y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, y1 double, y2 double")
    b0, b = multi_least_squares(df, ["a", "b", "c", "k"], ["y1", "y2"], ridge=0.0 + 1e-12)
    for j in range(2):
        ref = np.linalg.lstsq(np.column_stack([np.ones(80), X[:, :3]]), Y[:, j], rcond=None)[0]
        assert np.allclose([b0[j], *b[:3, j]], ref, atol=1e-6) and abs(b[3, j]) < 1e-6


def test_segment_rating_matches_numpy(spark):
    curve = [("s1", 1.0, 0.0), ("s1", 2.0, 10.0), ("s1", 2.5, 10.0), ("s1", 4.0, 100.0), ("s1", 6.0, 1000.0),
             ("s2", 1.0, 5.0)]  # s2 has a single discharge: no usable curve
    from hydrospark.operators.rating import curve_segments, rate_by_segments
    c = spark.createDataFrame(curve, "site_id string, stage double, discharge double")
    seg, ends = curve_segments(c)
    flows = [-1.0, 0.0, 5.0, 10.0, 55.0, 100.0, 999.0, 1000.0, 5000.0]
    f = spark.createDataFrame([("s1", q) for q in flows] + [("s2", 5.0)], "site_id string, flow_cfs double")
    got = {r.flow_cfs: (r.stage, r.stage_clipped) for r in rate_by_segments(f, seg, ends).collect()}
    qs, ss = [0.0, 10.0, 100.0, 1000.0], [1.0, 2.5, 4.0, 6.0]  # highest stage kept for discharge 10
    assert set(got) == set(flows)
    for q in flows:
        want = float(np.interp(q, qs, ss))
        assert math.isclose(got[q][1], want, rel_tol=1e-12)
        assert (got[q][0] is None) == (q < 0 or q > 1000)


def test_adf_p_value_is_continuous_where_its_two_curves_meet():
    low, high = ts.adf_pvalue(ts.ADF_TAU_STAR - 1e-6), ts.adf_pvalue(ts.ADF_TAU_STAR + 1e-6)
    assert abs(low - 0.478) < 1e-3 and abs(high - low) < 0.01


def test_stl_recovers_a_sine_up_to_both_ends():
    t = np.arange(120)
    wave = 10 * np.sin(2 * np.pi * t / 12)
    trend, season, rest = ts.stl(1000 + wave, 12)
    assert np.abs(season - wave).max() < 0.5 and np.abs(trend - 1000).max() < 0.5


def test_site_ids_lose_all_kinds_of_white_space(spark):
    from pyspark.sql import functions as F

    from hydrospark.functions.columns import normalize_site_id
    ids = spark.createDataFrame([("\t8210000\n",), ("USGS-08210000 ",), ("82100x",)], "raw string")
    assert [r[0] for r in ids.select(normalize_site_id(F.col("raw"))).collect()] == ["08210000", "08210000", None]


def test_chosen_order_does_not_depend_on_units():
    from hydrospark.plans.forecasting import _select_fn
    rng = np.random.default_rng(6)
    x = np.zeros(240)
    for k in range(1, 240):
        x[k] = 0.7 * x[k - 1] + rng.normal()
    months = pd.date_range("2000-01-01", periods=240, freq="MS")
    best = []
    for scale in (0.001, 1.0, 1000.0):
        found = _select_fn(pd.DataFrame({"basin_id": "b", "month": months, "monthly_flow": x * scale}))
        assert found["nobs"].nunique() == 1
        best.append(tuple(found.loc[found["best"], ["p", "d", "q"]].iloc[0]))
    assert len(set(best)) == 1
