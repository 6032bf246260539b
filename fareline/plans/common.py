"""Loading the inputs every job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import bases, normalize, rollups
from fareline.session import use_utc
from fareline.sources.tables import read_raw_feed, read_table


def raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    use_utc(spark)
    return read_raw_feed(spark, root, feed)


def canonical(spark: SparkSession, root: str) -> DataFrame:
    """Canonical trips of all three feeds, read from the landed raw tables."""
    return normalize.canonical_trips(raw(spark, root, "yellow"), raw(spark, root, "green"),
                                     raw(spark, root, "fhv"))


def zones(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "taxi_zones")


def fhv_with_base(spark: SparkSession, root: str) -> DataFrame:
    return bases.fhv_trips_with_base(raw(spark, root, "fhv"),
                                     read_table(spark, root, "fhv_bases"))


def daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_pickups_taxi(canonical(spark, root))


def dwl(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_with_locations(daily(spark, root), fhv_with_base(spark, root))
