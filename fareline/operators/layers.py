"""Batch trips and live counts side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_trips_by_layer(daily: DataFrame, minute_counts: DataFrame, cutoff: Column) -> DataFrame:
    """Daily trips from the batch rollup before ``cutoff`` and from live counts from then on.

    No day is counted from both.  Without a cutoff (NULL) every day is batch.
    """
    key = [F.lower("cab_type").alias("cab_type"), "date", "pickup_location_id"]
    batch = daily.filter(F.col("date").isNotNull() & F.coalesce(F.col("date") < cutoff, F.lit(True)))
    live = minute_counts.withColumn("date", F.to_date("tpep_pickup_datetime")).filter(F.col("date") >= cutoff)
    return (batch.select(*key, "trips", F.lit("batch").alias("layer"))
            .unionByName(live.select(*key, "trips", F.lit("live").alias("layer")))
            .groupBy("cab_type", "date", "pickup_location_id", "layer").agg(F.sum("trips").alias("trips"))
            .select("cab_type", "date", "pickup_location_id", "trips", "layer"))


def reconcile_layers(trips: DataFrame, minute_counts: DataFrame, start: Column, end: Column) -> DataFrame:
    """Batch trips, live trips and their difference per cab type and hour in ``[start, end)``.

    A negative difference means lost events, a positive one that the batch lacks trips.
    """
    def hourly(df: DataFrame, n: Column, name: str, other: str) -> DataFrame:
        date = F.to_date("tpep_pickup_datetime")
        return (df.filter((date >= start) & (date < end))
                .groupBy(F.lower("cab_type").alias("cab_type"),
                         F.date_trunc("hour", "tpep_pickup_datetime").alias("pickup_hour"))
                .agg(n.alias(name)).withColumn(other, F.lit(0).cast("long")))

    batch = hourly(trips, F.count("*"), "batch_trips", "live_trips")
    live = hourly(minute_counts, F.sum("trips"), "live_trips", "batch_trips")
    sums = batch.unionByName(live).groupBy("cab_type", "pickup_hour").agg(
        F.sum("batch_trips").alias("batch_trips"), F.sum("live_trips").alias("live_trips"))
    return sums.withColumn("difference", F.col("live_trips") - F.col("batch_trips"))
