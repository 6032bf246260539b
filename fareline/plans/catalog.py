"""Catalog registration job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans.common import raw
from fareline.plans.imports import import_feed
from fareline.session import new_work_dir
from fareline.sources.catalog import declared_columns, register_tables
from fareline.sources.tables import table_path


def register_trip_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the three feeds into a trips table, register feeds and trips in
    the catalog, and list the declared columns."""
    trips_root = new_work_dir(spark, "trips")
    daily_root = new_work_dir(spark, "daily")
    for feed in ("yellow", "green", "fhv"):
        import_feed(spark, feed, raw(spark, root, feed), trips_root, daily_root)
    feeds = {f: (table_path(root, f"{f}_trips_raw"), "parquet") for f in ("yellow", "green", "fhv")}
    tables = register_tables(spark, feeds, trips_root)
    return declared_columns(spark, tables)
