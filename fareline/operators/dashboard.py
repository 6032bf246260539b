"""Data behind the analyst and operator dashboards.

Each function reads a rollup (never the trip table) and returns chart-ready
rows: date-range trends, borough totals and per-cab-type series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.dims import (BOROUGH_COLUMNS, BOROUGHS, broadcast_if_small,
                                     cab_labels)


def in_date_range(df: DataFrame, start: str | None = None, end: str | None = None,
                  col: str = "date") -> DataFrame:
    """Half-open ``[start, end)``; a missing bound is open, any bound drops NULLs."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end).cast("date"))
    return df.filter(cond)


def recent(df: DataFrame, minutes: int, now: Column, col: str) -> DataFrame:
    """Rows at or after ``now - minutes``; no upper bound."""
    return df.filter(F.col(col) >= now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes)))


def daily_trend(daily: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Trips per cab type and date over an optional half-open range."""
    return (in_date_range(daily, start, end).groupBy("cab_type", "date")
            .agg(F.sum("trips").alias("trips")))


def daily_by_location(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per cab type, date and pickup zone in ``[start, end)``."""
    return (in_date_range(daily, start, end)
            .groupBy("cab_type", "date", "pickup_location_id")
            .agg(F.sum("trips").alias("trips")))


def borough_totals(by_location: DataFrame, zones: DataFrame) -> DataFrame:
    """Zero-filled 3 x 6 matrix: dashboard cab types by the six boroughs.

    Zone ids are mapped to boroughs by a broadcast join; Unknown, NULL and
    unknown zones and other cab types count nowhere.
    """
    spark = by_location.sparkSession
    z = broadcast_if_small(zones.filter(F.col("borough").isin(*BOROUGHS))
                           .select(F.col("locationid").alias("pickup_location_id"), "borough"))
    sums = (by_location.join(z, "pickup_location_id", "inner")
            .groupBy("cab_type")
            .agg(*[F.sum(F.when(F.col("borough") == b, F.col("trips"))).alias(name)
                   for b, name in zip(BOROUGHS, BOROUGH_COLUMNS)]))
    labels = cab_labels(spark)
    return (labels.join(sums, "cab_type", "left")
            .select("cab_type", "label",
                    *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                      for n in BOROUGH_COLUMNS]))


def _series(points: DataFrame, time_col: str, key: str = "cab_type") -> DataFrame:
    """One ascending ``[(epoch_ms, trips)]`` list per dashboard cab type.

    A series holds one element per date or minute of the chart, so its length
    is bounded by the time range shown, not by the number of trips.
    """
    spark = points.sparkSession
    per = (points.filter(F.col(time_col).isNotNull())
           .groupBy(key)
           .agg(F.sort_array(F.collect_list(F.struct(
               F.unix_millis(F.col(time_col).cast("timestamp")).alias("epoch_ms"),
               F.col("trips").cast("long").alias("trips")))).alias("series")))
    empty = F.array().cast("array<struct<epoch_ms:bigint,trips:bigint>>")
    return (cab_labels(spark).join(per, "cab_type", "left")
            .select("cab_type", "label", F.coalesce(F.col("series"), empty).alias("series")))


def trend_series(trend: DataFrame) -> DataFrame:
    """Per cab type, the daily trend as time-ordered (epoch ms, trips) pairs."""
    return _series(trend, "date")


def realtime_trend(minute_counts: DataFrame, minutes: int = 10, now: Column | None = None,
                   literal: bool = False) -> DataFrame:
    """Trips per cab type and minute over the last ``minutes`` of live counts.

    ``now`` defaults to the latest minute present.  ``literal=True`` keeps the
    per-count grouping of the original dashboard query (one row per distinct
    count within a minute), for comparison only.
    """
    if now is None:
        now = minute_counts.select(F.max("tpep_pickup_datetime")).scalar()
    rows = recent(minute_counts, minutes, now, "tpep_pickup_datetime")
    keys = ["cab_type", F.col("tpep_pickup_datetime").alias("minute")]
    if literal:
        keys.append(F.col("trips").alias("count_value"))
    out = rows.groupBy(*keys).agg(F.sum("trips").alias("trips"))
    return out.drop("count_value") if literal else out


def minute_series(trend: DataFrame) -> DataFrame:
    """Per cab type, the real-time trend as (epoch ms, trips) pairs."""
    return _series(trend, "minute")


def analyst_view(series: DataFrame, totals: DataFrame) -> DataFrame:
    """Trend series and borough totals side by side, one row per cab type."""
    return series.join(totals.drop("label"), "cab_type", "inner").select(
        "cab_type", "label", "series", *BOROUGH_COLUMNS)

