"""Feed validation counts per feed and source month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.normalize import COORDINATES, FEED_COLUMNS, is_valid_trip

COUNTERS = ["rows_read", "repeated_rows", "bad_time_rows", "zero_coordinate_rows",
            "not_after_rows", "kept_rows", "other_month_rows", "missing_zone_rows"]


def _flags(feed: str) -> dict[str, Column]:
    """Checks over the parsed (canonical) columns of one distinct raw row."""
    c = F.col
    pick, drop = c("tpep_pickup_datetime"), c("tpep_dropoff_datetime")
    other = pick.isNotNull() & (F.date_format(pick, "yyyy-MM")
                                != F.coalesce(c("source_month"), F.lit("")))
    if feed == "fhv":
        return {"bad_time_rows": pick.isNull(), "zero_coordinate_rows": F.lit(False),
                "not_after_rows": F.lit(False), "kept_rows": F.lit(True),
                "other_month_rows": other,
                "missing_zone_rows": c("pickup_location_id").isNull()}
    zero = F.lit(False)
    for name in COORDINATES:
        zero = zero | F.coalesce(c(name) == 0, F.lit(False))
    return {"bad_time_rows": pick.isNull() | drop.isNull(),
            "zero_coordinate_rows": zero,
            "not_after_rows": pick.isNotNull() & drop.isNotNull() & (drop <= pick),
            "kept_rows": is_valid_trip(), "other_month_rows": other,
            "missing_zone_rows": F.lit(False)}


def feed_quality(raw: DataFrame, feed: str) -> DataFrame:
    """Counts for one raw feed.

    Raw rows are first reduced to distinct rows with their multiplicity (a
    partial aggregation that collapses repeated rows map-side); every check
    is then evaluated once per distinct row and weighted by its count.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    parsed = distinct.select("_n", *[col.alias(name) for name, col in FEED_COLUMNS[feed]().items()])
    flagged = parsed.select("_n", "source_month",
                            *[f.cast("int").alias(k) for k, f in _flags(feed).items()])
    n = F.col("_n")
    counted = [F.sum(n).alias("rows_read"), (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows")]
    counted += [F.sum(n * F.col(k)).alias(k) for k in COUNTERS[2:]]
    return (flagged.groupBy("source_month").agg(*counted)
            .select(F.lit(feed).alias("feed"), "source_month",
                    *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in COUNTERS]))


def feed_quality_report(yellow_raw: DataFrame, green_raw: DataFrame,
                        fhv_raw: DataFrame) -> DataFrame:
    """Validation counts of all three feeds, one row per feed and source month."""
    return (feed_quality(yellow_raw, "yellow").unionByName(feed_quality(green_raw, "green"))
            .unionByName(feed_quality(fhv_raw, "fhv")))
