"""Versioned tables and merged deliveries, also after runs that broke off."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hydrospark.plans import deliveries
from hydrospark.plans.deliveries import CELLS, merge_deliveries, merge_delivery, wide_table
from hydrospark.sources.versions import VersionedTable
from tests.compare import assert_same_rows


def test_merged_table_matches_sql(spark, sf01, duck01, odd_dir, duck_odd):
    assert assert_same_rows(merge_deliveries(spark, sf01), duck01, deliveries.MERGE_DELIVERIES_SQL) > 0
    assert_same_rows(merge_deliveries(spark, odd_dir), duck_odd, deliveries.MERGE_DELIVERIES_SQL)


def wide(spark, rows):
    return spark.createDataFrame([(s, datetime(2023, m, 1, 12), *v) for s, m, *v in rows],
                                 "site_id string, datetime timestamp, flow_cfs double, stage_ft double, turbidity_fnu double")


def values(table):
    return {(r.site_id, r.datetime.month): tuple(r[c] for c in CELLS) for r in table.read().collect()}


def test_missing_values_never_erase_and_repeats_change_nothing(spark, tmp_path):
    table = wide_table(spark, str(tmp_path / "t"))
    assert table.version() == 0 and table.read().count() == 0
    merge_delivery(table, wide(spark, [("a", 1, 1.0, 2.0, None), ("a", 2, 5.0, None, None)]))
    untouched = table.parts()["2023-02"]
    delivery = wide(spark, [("a", 1, None, 3.0, None), ("b", 1, None, None, None)])
    for _ in range(2):
        merge_delivery(table, delivery)
        assert values(table) == {("a", 1): (1.0, 3.0, None), ("a", 2): (5.0, None, None), ("b", 1): (None, None, None)}
    assert table.version() == 3 and table.parts()["2023-02"] == untouched
    assert table.read(only={"2023-02"}).count() == 1 and table.read(version=1).count() == 2


def test_two_writers_of_one_version_conflict(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "x int", F.lit("all"))
    table.replace(spark.createDataFrame([(1,)], "x int"))
    with pytest.raises(RuntimeError, match="another writer"):
        table._commit(1, {})
