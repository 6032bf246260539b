"""FHV trips and the base registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.parse import parse_time, parse_whole, source_month, strip
from fareline.operators.dims import broadcast_if_small


def fhv_trips(fhv_raw: DataFrame) -> DataFrame:
    """Raw FHV rows with parsed time and zone; the base number is kept as given."""
    return fhv_raw.select(
        "dispatching_base_num",
        parse_time(F.col("pickup_date")).alias("pickup_datetime"),
        parse_whole(F.col("locationid"), "int").alias("pickup_location_id"),
        source_month(F.col("source_file")).alias("source_month"))


def fhv_trips_with_base(fhv_raw: DataFrame, bases: DataFrame) -> DataFrame:
    """Each FHV trip joined to its base's registry entry by exact base number.

    The registry is broadcast after a size check, so the trip side is never
    shuffled and a base that dispatches a large share of all trips causes no
    skew.  NULL or unknown base numbers drop out (inner join).
    """
    reg = broadcast_if_small(bases.select(
        F.col("base_number").alias("dispatching_base_num"),
        "base_name", "dba", "dba_category"))
    return fhv_trips(fhv_raw).join(reg, "dispatching_base_num", "inner")


def unknown_fhv_bases(fhv_raw: DataFrame, bases: DataFrame) -> DataFrame:
    """Base numbers on trips that match no registry entry, with trip counts.

    Trips are first reduced to one row per distinct base number (map-side
    partial aggregation), so the registry comparison runs on the small result.
    ``fixable`` tells whether trimming and upper-casing would make it match.
    """
    per_value = (fhv_raw.groupBy("dispatching_base_num")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.min(parse_time(F.col("pickup_date"))).alias("first_pickup"),
                      F.max(parse_time(F.col("pickup_date"))).alias("last_pickup")))
    known = broadcast_if_small(bases.select(F.col("base_number").alias("dispatching_base_num")))
    unknown = per_value.join(known, "dispatching_base_num", "left_anti")
    fixed = broadcast_if_small(bases.select(F.col("base_number").alias("fixed_number"),
                                            F.lit(True).alias("fixable")))
    return (unknown.join(fixed, F.upper(strip(F.col("dispatching_base_num")))
                         == F.col("fixed_number"), "left")
            .select("dispatching_base_num", "trips", "first_pickup", "last_pickup",
                    F.coalesce(F.col("fixable"), F.lit(False)).alias("fixable")))
