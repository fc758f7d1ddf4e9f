"""Gauges from nested documents with missing, null, unknown and wrongly typed fields; all documents are made up."""

import json
import os

from hydrospark.plans.catalogs import import_gauges


def test_import_of_varying_documents(spark, tmp_path):
    stations = [
        {"features": [{"properties": {"site_id": "0001", "site_name": " A ", "altitude_ft": 12, "new": [1]}, "geometry": {"coordinates": [-99.5, 30]}},
                      {"properties": {"site_id": "0002", "altitude_ft": "NaN", "state": None}, "geometry": None}]},
        {"features": [{"properties": {"site_id": "0003", "drainage_area_sqmi": "Infinity"}}, {"properties": {}}, {"id": 4}]},
        {"features": None}, {"other": 1}]
    item = {"links": [{"href": "x"}]}
    catalogues = [
        {"items": [item | {"id": 1, "properties": {"site_id": "0001", "rating_type": "BASE", "retrieved_at": "2024-01-01 00:00:00"}},
                   item | {"id": 2, "properties": {"site_id": "0001", "rating_type": "Exsa", "retrieved_at": "2020-01-01 00:00:00"}},
                   item | {"id": 3, "properties": {"site_id": "0001", "rating_type": "exsa", "retrieved_at": "2020-01-01 00:00:00"}},
                   {"id": 9, "properties": {"site_id": "0001", "rating_type": "exsa", "retrieved_at": "2025-01-01 00:00:00"}}]},  # no link
        {"items": [item | {"id": 5, "properties": {"site_id": "0002", "rating_type": "corr"}}, item | {"id": 6, "properties": {"site_id": "0002"}},
                   item | {"id": 7, "properties": {"site_id": "0003", "rating_type": "base"}}, item | {"id": 8, "properties": {"site_id": "gone", "rating_type": "base"}}]}]

    def table(documents):
        return spark.createDataFrame([(json.dumps(d),) for d in documents] + [("no json",), (None,)], "document string")

    got = {r.site_id: r.asDict() for r in import_gauges(table(stations), table(catalogues), str(tmp_path)).collect()}
    assert {k: (v["rating_type"], v["rating_file_id"]) for k, v in got.items()} == {"0001": ("exsa", 3), "0002": (None, None), "0003": ("base", 7)}
    assert (got["0001"]["site_name"], got["0001"]["altitude_ft"], got["0001"]["latitude"], got["0001"]["longitude"]) == (" A ", 12.0, 30.0, -99.5)
    assert got["0002"]["altitude_ft"] is None and got["0003"]["drainage_area_sqmi"] is None
    left = spark.read.parquet(os.path.join(tmp_path, "gauges_without_rating")).collect()
    assert [r.site_id for r in left] == ["0002"]
