"""Demand rollups: trips per cab type, day or hour, and pickup zone.

All are single ``groupBy`` aggregations; Spark computes partial counts on the
map side before the shuffle, so a hot zone or day costs one partial row per
task, not one shuffled row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.dims import AIRPORT_ZONES, OUTER_BOROUGHS, broadcast_if_small


def daily_pickups_taxi(trips: DataFrame) -> DataFrame:
    """Trips per cab type, pickup calendar date and pickup zone (NULLs are groups)."""
    return (trips.groupBy("cab_type",
                          F.to_date("tpep_pickup_datetime").alias("date"),
                          "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def hourly_pickups_taxi(trips: DataFrame) -> DataFrame:
    """Trips per cab type, pickup hour and pickup zone, over all zones."""
    return (trips.groupBy("cab_type",
                          F.date_trunc("hour", "tpep_pickup_datetime").alias("pickup_hour"),
                          "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def daily_rollup_by_load(trips: DataFrame) -> DataFrame:
    """Daily pickups per zone kept apart per feed load (cab type, source month)."""
    return (trips.groupBy("cab_type", "source_month",
                          F.to_date("tpep_pickup_datetime").alias("date"),
                          "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def daily_with_locations(daily: DataFrame, fhv_with_base: DataFrame) -> DataFrame:
    """Daily trips per car type and zone; FHV trips split by company category.

    Taxi rows come from the daily rollup with ``car_type = cab_type``; FHV rows
    are counted from trips matched to the base registry, keyed by the base's
    ``dba_category`` (``uber``, ``lyft``, ...).
    """
    taxis = (daily.filter(F.col("cab_type").isin("yellow", "green"))
             .select(F.col("cab_type").alias("car_type"), "date",
                     "pickup_location_id", "trips"))
    fhv = (fhv_with_base.groupBy(F.col("dba_category").alias("car_type"),
                                 F.to_date("pickup_datetime").alias("date"),
                                 "pickup_location_id")
           .agg(F.count(F.lit(1)).alias("trips")))
    return taxis.unionByName(fhv)


def _daily_geo(rows: DataFrame, geo: str) -> DataFrame:
    return (rows.groupBy("car_type", "date")
            .agg(F.sum("trips").alias("trips"))
            .withColumn("geo", F.lit(geo)))


def _in_zones(dwl: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Rows whose zone is in a zone-id set; repeated ids never multiply rows."""
    ids = broadcast_if_small(zone_ids.select(F.col("locationid").alias("pickup_location_id")))
    return dwl.join(ids, "pickup_location_id", "left_semi")


def daily_trips_total(dwl: DataFrame) -> DataFrame:
    """Daily trips per car type over every zone, unknown zones included."""
    return _daily_geo(dwl, "total")


def daily_manhattan(dwl: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily trips per car type for pickups in Manhattan zones."""
    return _daily_geo(_in_zones(dwl, zones.filter(F.col("borough") == "Manhattan")),
                      "manhattan")


def daily_manhattan_hub(dwl: DataFrame, hub_zones: DataFrame) -> DataFrame:
    """Daily trips per car type for pickups in a supplied hub-zone set."""
    return _daily_geo(_in_zones(dwl, hub_zones), "manhattan_hub")


def daily_airports(dwl: DataFrame, airports: list[int] = AIRPORT_ZONES) -> DataFrame:
    """Daily trips per car type for pickups at the airport zones."""
    return _daily_geo(dwl.filter(F.col("pickup_location_id").isin(*airports)), "airports")


def daily_outer_boroughs_ex_airports(dwl: DataFrame, zones: DataFrame,
                                     airports: list[int] = AIRPORT_ZONES) -> DataFrame:
    """Daily trips per car type in the outer boroughs, airports left out."""
    outer = zones.filter(F.col("borough").isin(*OUTER_BOROUGHS)
                         & ~F.col("locationid").isin(*airports))
    return _daily_geo(_in_zones(dwl, outer), "outer_boroughs_ex_airports")


def daily_geo_series(dwl: DataFrame, zones: DataFrame, hub_zones: DataFrame) -> DataFrame:
    """The five daily geography series in one table, one row per (geo, car type, date)."""
    parts = [daily_trips_total(dwl), daily_manhattan(dwl, zones),
             daily_manhattan_hub(dwl, hub_zones), daily_airports(dwl),
             daily_outer_boroughs_ex_airports(dwl, zones)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_geo_series_one_pass(dwl: DataFrame, zones: DataFrame,
                              hub_zones: DataFrame,
                              airports: list[int] = AIRPORT_ZONES) -> DataFrame:
    """The five geography series from a single scan and a single shuffle.

    Each row of ``dwl`` is tagged with its zone's memberships by broadcast
    lookups (no shuffle of the large side); one aggregation per (car type,
    date) then carries a sum and a row count per geography, and the result is
    unpivoted.  A geography appears for a (car type, date) only when it had a
    selected row, matching the per-geography queries row for row.
    """
    c = F.col
    flags = broadcast_if_small(zones.select(
        c("locationid").alias("pickup_location_id"),
        (c("borough") == "Manhattan").alias("is_manhattan"),
        (c("borough").isin(*OUTER_BOROUGHS)
         & ~c("locationid").isin(*airports)).alias("is_outer")))
    hubs = broadcast_if_small(hub_zones.select(
        c("locationid").alias("pickup_location_id")).distinct()
        .withColumn("is_hub", F.lit(True)))
    tagged = (dwl.join(flags, "pickup_location_id", "left")
              .join(hubs, "pickup_location_id", "left")
              .withColumn("is_airport", c("pickup_location_id").isin(*airports)))
    geos = [("total", F.lit(True)), ("manhattan", c("is_manhattan")),
            ("manhattan_hub", c("is_hub")), ("airports", c("is_airport")),
            ("outer_boroughs_ex_airports", c("is_outer"))]
    aggs = []
    for name, sel in geos:
        picked = F.coalesce(sel, F.lit(False))
        aggs.append(F.sum(F.when(picked, c("trips"))).alias(f"t_{name}"))
        aggs.append(F.count_if(picked).alias(f"n_{name}"))
    wide = tagged.groupBy("car_type", "date").agg(*aggs)
    long = wide.select("car_type", "date", F.explode(F.array(*[
        F.struct(F.lit(name).alias("geo"), c(f"t_{name}").alias("trips"),
                 c(f"n_{name}").alias("n")) for name, _ in geos])).alias("g"))
    return (long.filter(c("g.n") > 0)
            .select("car_type", "date", c("g.trips").alias("trips"), c("g.geo").alias("geo")))


def daily_trips_by_borough(dwl: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily trips per car type and pickup borough.

    Zone ids map to boroughs through a broadcast lookup; NULL or unknown zone
    ids form a NULL-borough group, so the boroughs of a day sum to its total.
    """
    z = broadcast_if_small(zones.select(F.col("locationid").alias("pickup_location_id"),
                                        "borough"))
    return (dwl.join(z, "pickup_location_id", "left")
            .groupBy("car_type", "date", "borough")
            .agg(F.sum("trips").alias("trips")))
