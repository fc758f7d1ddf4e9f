"""Reservoir jobs on small records built here, against hand-made answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from hydrospark.plans import reservoirs


@pytest.fixture(scope="module")
def short_record(spark, sf001, tmp_path_factory):
    """Two years of one made-up reservoir with a seasonal inflow, and the first 20 months of it as a second one."""
    folder = str(tmp_path_factory.mktemp("reservoirs"))
    zones = spark.read.parquet(f"{sf001}/reservoir_zones.parquet")
    known = zones.select("reservoir_id").first()[0]
    size = zones.where(zones.reservoir_id == known).agg({"capacity_af": "max"}).first()[0]
    start, rows = dt.date(2001, 1, 1), []
    for k in range(1096):
        day = start + dt.timedelta(k)
        inflow = 100.0 + 50 * np.sin(k / 58) + k % 7
        share = 0.6 + 0.35 * np.sin(k / 150)
        for name, days in (("long", 1096), ("short", 600)):
            if k < days:
                rows.append((name, day, float(inflow), float(share * size), float(80 + 40 * share)))
    daily = spark.read.parquet(f"{sf001}/reservoir_daily.parquet")
    made = spark.createDataFrame(rows, "reservoir_id string, date date, inflow_cfs double, storage_af double, release_cfs double")
    daily.limit(0).unionByName(made, allowMissingColumns=True).write.parquet(f"{folder}/reservoir_daily.parquet")
    one = zones.where(zones.reservoir_id == known).toPandas()
    both = [one.assign(reservoir_id=name) for name in ("long", "short")]
    spark.createDataFrame([tuple(r) for x in both for r in x.itertuples(index=False)], zones.schema).write.parquet(
        f"{folder}/reservoir_zones.parquet")
    return folder


def test_short_records_take_the_simple_factors(spark, short_record):
    got = reservoirs.adaptive_release(spark, short_record).toPandas().dropna(subset=["ssi"])
    simple = np.clip(1 + 0.05 * got["ssi"], 0.7, 1.3)
    short = got["reservoir_id"] == "short"
    assert short.any() and np.allclose(got["index_factor"][short], simple[short])
    assert not np.allclose(got["index_factor"][~short], simple[~short])
    summary = {r.reservoir_id: r for r in reservoirs.release_summary(spark, short_record).collect()}
    whole = reservoirs.adaptive_release(spark, short_record).toPandas()
    for name, rows in whole.groupby("reservoir_id"):
        r = summary[name]
        assert r.months == len(rows) == sum(z.months for z in r.zone_months)
        assert np.isclose(r.mean_release_cfs, rows["adaptive_release_cfs"].mean())
        assert np.isclose(r.dry_share, rows["category"].str.lower().str.contains("dry").fillna(False).mean())


def test_thresholds_carry_the_release_of_their_condition(spark, short_record):
    conditions = {(r.reservoir_id, r.condition): r for r in reservoirs.special_conditions(spark, short_record).collect()}
    got = reservoirs.operating_thresholds(spark, short_record).collect()
    assert len(got) == 10
    for r in got:
        want = conditions[r.reservoir_id, r.condition]
        assert r.days == want.days and (r.mean_release == want.mean_release or np.isclose(r.mean_release, want.mean_release))


def test_drought_skill_counts_months(spark, short_record):
    got = [r for r in reservoirs.drought_skill(spark, short_record).collect() if r.reservoir_id == "long"]
    days = reservoirs.stress_flags(reservoirs.daily_index(reservoirs._days(spark, short_record))).toPandas()
    days = days[days["reservoir_id"] == "long"]
    assert got
    for r in got:
        months = days.groupby("month").agg(ssi=("ssi", "first"), stress=(r.condition, "max"))
        dry = months["ssi"] <= r.level
        assert (r.drought_months, r.stress_months, r.overlap_months) == (
            dry.sum(), months["stress"].sum(), (dry & months["stress"].astype(bool)).sum())
