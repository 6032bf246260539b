"""What drivers earn, how long they drive between zones, and where they are wanted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.medians import with_medians


def _taxi_trips(zoned: DataFrame) -> DataFrame:
    drive = F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")
    return zoned.filter(F.col("cab_type").isin("yellow", "green")).withColumn("drive_us", drive)


def earnings_by_zone_hour(zoned: DataFrame) -> DataFrame:
    """Median pay (fare and tip) and pay per hour driven, by pickup zone and hour of the day.

    Medians, because the feeds hold absurd fares and durations that would ruin a mean.
    """
    pay = F.col("fare_amount") + F.coalesce("tip_amount", F.lit(0.0))
    paid = (_taxi_trips(zoned).filter(F.col("pickup_location_id").isNotNull() & F.col("fare_amount").isNotNull())
            .select("pickup_location_id", F.hour("tpep_pickup_datetime").alias("hour_of_day"), pay.alias("pay"),
                    (pay / (F.col("drive_us") / 3_600_000_000)).alias("hourly_pay")))
    return with_medians(paid, ["pickup_location_id", "hour_of_day"],
                        {"median_pay": "pay", "median_hourly_pay": "hourly_pay"})


def drive_times(zoned: DataFrame, minutes: float = 10) -> DataFrame:
    """Median drive time in minutes from zone to zone, and whether it is at most ``minutes``.

    Direction counts; pairs of zones without trips have no row.
    """
    ends = ["pickup_location_id", "dropoff_location_id"]
    driven = _taxi_trips(zoned).dropna(subset=ends).select(*ends, (F.col("drive_us") / 60_000_000).alias("minutes"))
    return with_medians(driven, ends, {"median_minutes": "minutes"}).withColumn(
        "within_reach", F.col("median_minutes") <= minutes)


def supply_and_demand(events: DataFrame, supply: DataFrame, minutes: int = 10) -> DataFrame:
    """Live pickups beside available drivers per zone and time slot; a missing side counts 0.

    ``supply`` has columns locationid, slot and available_drivers.
    """
    start = F.floor(F.unix_seconds("tpep_pickup_datetime") / (minutes * 60)) * (minutes * 60)
    demand = (events.dropna(subset=["pickup_location_id", "tpep_pickup_datetime"])
              .groupBy(F.col("pickup_location_id").alias("locationid"), F.timestamp_seconds(start).alias("slot"))
              .agg(F.count("*").alias("pickups")))
    both = demand.join(supply, ["locationid", "slot"], "full").fillna(0, ["pickups", "available_drivers"])
    return both.select("locationid", "slot", "pickups", "available_drivers", F.when(
        F.col("available_drivers") > 0, F.col("pickups") / F.col("available_drivers")).alias("pickups_per_driver"))
