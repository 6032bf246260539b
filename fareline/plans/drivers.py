"""Jobs that show drivers where and when to work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import earnings
from fareline.plans.geo import driver_supply_by_zone, fill_trip_zones
from fareline.plans.live import trip_events


def taxi_earnings_by_zone_hour(spark: SparkSession, root: str) -> DataFrame:
    """Typical taxi pay per trip and per hour driven, by pickup zone and hour of the day."""
    return earnings.earnings_by_zone_hour(fill_trip_zones(spark, root))


def zone_drive_times(spark: SparkSession, root: str, minutes: float = 10) -> DataFrame:
    """Typical drive time between zones, and which zones lie within ``minutes`` of each other."""
    return earnings.drive_times(fill_trip_zones(spark, root), minutes)


def zone_supply_demand(spark: SparkSession, root: str) -> DataFrame:
    """Live pickups and available drivers per zone and ten-minute slot, as a basis for pricing."""
    supply = driver_supply_by_zone(spark, root).dropna(subset=["locationid"]).select(
        "locationid", F.col("slot_start").alias("slot"), F.col("drivers").alias("available_drivers"))
    return earnings.supply_and_demand(trip_events(spark, root), supply)
