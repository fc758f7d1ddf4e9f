"""Importing gauges and their rating files from nested documents whose layout varies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.functions.columns import nan_to_null
from hydrospark.sources.products import publish

#: Fields of a station's properties that the gauge table takes, with their types.
GAUGE_FIELDS = {"site_id": "string", "site_name": "string", "site_type": "string", "state": "string", "huc": "string",
                "altitude_ft": "double", "drainage_area_sqmi": "double", "time_zone": "string"}


def _entries(documents: DataFrame, path: str) -> DataFrame:
    """The entries of the list at ``path`` of every JSON text in the column document. Texts that aren't JSON have none."""
    return documents.select(F.explode(F.try_variant_get(F.try_parse_json("document"), path, "array<variant>")).alias("entry"))


def _field(path: str, kind: str = "string") -> Column:
    """A field of an entry; null if it is absent, null or of another type. Numbers that aren't finite are null too."""
    found = F.try_variant_get("entry", f"$.{path}", kind)
    return F.when(F.abs(found) < float("inf"), nan_to_null(found)) if kind == "double" else found


def station_features(documents: DataFrame) -> DataFrame:
    """One row per gauge in station documents: its properties, and its position, given as [longitude, latitude].

    Fields the table doesn't know are ignored. A gauge that comes more than once gives one row.
    """
    found = _entries(documents, "$.features").select(
        *(_field(f"properties.{name}", kind).alias(name) for name, kind in GAUGE_FIELDS.items()),
        _field("geometry.coordinates[1]", "double").alias("latitude"), _field("geometry.coordinates[0]", "double").alias("longitude"))
    rest = [c for c in found.columns if c != "site_id"]
    return (found.where("site_id is not null").groupBy("site_id").agg(F.max(F.struct(*rest)).alias("row")).select("site_id", "row.*"))


def chosen_ratings(documents: DataFrame) -> DataFrame:
    """The rating file to fetch for each gauge in catalogue documents: site_id, rating_type and rating_file_id.

    A file of type exsa goes before one of type base; others are never taken. Of several the latest wins, then the one
    with the largest id. Items without a type or a link are no files.
    """
    items = _entries(documents, "$.items").select(
        _field("id", "bigint").alias("id"), _field("properties.site_id").alias("site_id"), F.lower(_field("properties.rating_type")).alias("type"),
        _field("properties.retrieved_at").cast("timestamp").alias("at"), _field("links[0].href").alias("href"))
    best = F.max_by(F.struct("type", "id"), F.struct(F.col("type") == "exsa", "at", "id")).alias("best")
    return (items.where(F.col("type").isin("exsa", "base") & F.col("href").isNotNull() & F.col("site_id").isNotNull()).groupBy("site_id").agg(best)
            .select("site_id", F.col("best.type").alias("rating_type"), F.col("best.id").alias("rating_file_id")))


def import_gauges(stations: DataFrame, catalogues: DataFrame, folder: str) -> DataFrame:
    """Write the gauges of ``stations`` with their rating files as the table ``gauges`` in ``folder``, and return it.

    Gauges without a rating stay in it, with nulls, and are listed in ``gauges_without_rating``.
    """
    columns = ["site_id", "site_name", "latitude", "longitude", "site_type", "state", "huc", "altitude_ft", "drainage_area_sqmi", "time_zone",
               "rating_type", "rating_file_id"]
    gauges = publish(station_features(stations).join(chosen_ratings(catalogues), "site_id", "left").select(columns), folder, "gauges")
    publish(gauges.where("rating_file_id is null").select("site_id", "site_name"), folder, "gauges_without_rating")
    return gauges
