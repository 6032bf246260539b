"""Normalising the three raw feeds into the canonical trip table.

Each feed keeps its own column names and types; ``normalize_*`` maps one feed
to the 26 canonical columns in a single projection (so Catalyst folds the
constant columns and prunes unused raw columns at the scan), and the validity
rule for taxi rows is a plain column predicate that stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions.parse import (parse_number, parse_time, parse_whole,
                                      source_month)

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude",
               "dropoff_latitude"]


def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast: ``[(source, target, type)]``.

    Unlisted columns go; a value that does not cast becomes NULL.
    """
    return df.select(*[F.col(src).try_cast(t).alias(dst) for src, dst, t in mapping])


def resolve_choice(df: DataFrame, choices: dict[str, list[str]]) -> DataFrame:
    """Turn mixed-type columns into a struct with one member per candidate type.

    ``{column: [type, ...]}``: each value fills the first type it casts to and
    leaves the others NULL; ``string`` should come last and always takes the
    value.  A column already cast to one type resolves to a struct with a
    single populated member.
    """
    out = df
    for name, types in choices.items():
        members, taken = [], F.lit(False)
        for t in types:
            v = F.col(name).try_cast(t)
            members.append(F.when(~taken & v.isNotNull(), v).alias(t))
            taken = taken | v.isNotNull()
        out = out.withColumn(name, F.struct(*members))
    return out


def with_constants(df: DataFrame, constants: dict[str, tuple[object, str]]) -> DataFrame:
    """Add literal columns ``{name: (value, type)}``; ``None`` gives a typed NULL."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in constants.items()})


def _canonical(cols: dict[str, Column]) -> list[Column]:
    out = []
    for field in schemas.CANONICAL_TRIPS.fields:
        c = cols.get(field.name, F.lit(None))
        out.append(c.cast(field.dataType).alias(field.name))
    return out


def yellow_columns() -> dict[str, Column]:
    c = F.col
    return {
        "cab_type": F.lit("yellow"),
        "vendor_id": c("vendorid").try_cast("tinyint"),
        "tpep_pickup_datetime": parse_time(c("tpep_pickup_datetime")),
        "tpep_dropoff_datetime": parse_time(c("tpep_dropoff_datetime")),
        "passenger_count": c("passenger_count").try_cast("int"),
        "trip_distance": c("trip_distance"),
        "pickup_longitude": c("pickup_longitude"),
        "pickup_latitude": c("pickup_latitude"),
        "dropoff_longitude": c("dropoff_longitude"),
        "dropoff_latitude": c("dropoff_latitude"),
        "rate_code_id": c("ratecodeid").try_cast("tinyint"),
        "store_and_fwd_flag": c("store_and_fwd_flag"),
        "payment_type": c("payment_type").try_cast("tinyint"),
        "fare_amount": c("fare_amount"),
        "extra": c("extra"),
        "mta_tax": c("mta_tax"),
        "tip_amount": c("tip_amount"),
        "tolls_amount": c("tolls_amount"),
        "improvement_surcharge": c("improvement_surcharge"),
        "total_amount": c("total_amount"),
        "source_month": source_month(c("source_file")),
    }


def green_columns() -> dict[str, Column]:
    c = F.col
    cols = {
        "cab_type": F.lit("green"),
        "vendor_id": parse_whole(c("vendor_id"), "tinyint"),
        "tpep_pickup_datetime": parse_time(c("lpep_pickup_datetime")),
        "tpep_dropoff_datetime": parse_time(c("lpep_dropoff_datetime")),
        "passenger_count": parse_whole(c("passenger_count"), "int"),
        "rate_code_id": parse_whole(c("rate_code_id"), "tinyint"),
        "store_and_fwd_flag": c("store_and_fwd_flag"),
        "payment_type": parse_whole(c("payment_type"), "tinyint"),
        "trip_type": parse_whole(c("trip_type"), "tinyint"),
        "source_month": source_month(c("source_file")),
    }
    for name in COORDINATES + ["trip_distance", "fare_amount", "extra", "mta_tax",
                               "tip_amount", "tolls_amount", "ehail_fee",
                               "total_amount"]:
        cols[name] = parse_number(c(name))
    return cols


def fhv_columns() -> dict[str, Column]:
    c = F.col
    return {
        "cab_type": F.lit("fhv"),
        "vendor_id": F.lit(0),
        "tpep_pickup_datetime": parse_time(c("pickup_date")),
        "passenger_count": F.lit(1),
        "pickup_latitude": F.lit(0.0),
        "store_and_fwd_flag": F.lit("Y"),
        "mta_tax": F.lit(0.0),
        "total_amount": F.lit(0.0),
        "pickup_location_id": parse_whole(c("locationid"), "int"),
        "dispatching_base_num": c("dispatching_base_num"),
        "source_month": source_month(c("source_file")),
    }


FEED_COLUMNS = {"yellow": yellow_columns, "green": green_columns, "fhv": fhv_columns}


def is_valid_trip() -> Column:
    """Validity of a canonical taxi row.

    Both times present, dropoff strictly after pickup, and no coordinate equal
    to 0.  A NULL coordinate passes (null-safe comparison).
    """
    c = F.col
    ok = (c("tpep_pickup_datetime").isNotNull()
          & c("tpep_dropoff_datetime").isNotNull()
          & (c("tpep_dropoff_datetime") > c("tpep_pickup_datetime")))
    for name in COORDINATES:
        ok = ok & ~F.coalesce(c(name) == 0, F.lit(False))
    return ok


def valid_trips(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_trip())


def normalize_feed(raw: DataFrame, feed: str, validate: bool | None = None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """One raw feed as canonical trips.

    Taxi feeds (yellow, green) drop rows failing validity; FHV rows carry no
    coordinates or dropoff time and are kept as they are.  Columns named in
    ``carry`` are passed through after the canonical ones.
    """
    out = raw.select(*_canonical(FEED_COLUMNS[feed]()), *carry)
    if validate is None:
        validate = feed != "fhv"
    return valid_trips(out) if validate else out


def normalize_yellow(raw: DataFrame) -> DataFrame:
    return normalize_feed(raw, "yellow")


def normalize_green(raw: DataFrame) -> DataFrame:
    return normalize_feed(raw, "green")


def normalize_fhv(raw: DataFrame) -> DataFrame:
    return normalize_feed(raw, "fhv")


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Stack canonical frames (implicit UNION ALL of feeds under one table)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def canonical_trips(yellow_raw: DataFrame, green_raw: DataFrame,
                    fhv_raw: DataFrame) -> DataFrame:
    """All three feeds as one canonical trip table, invalid taxi rows dropped."""
    return union_feeds(normalize_yellow(yellow_raw), normalize_green(green_raw),
                       normalize_fhv(fhv_raw))


QUARANTINE_REASON_ORDER = ("bad_time", "zero_coordinate", "not_after")


def quarantine_reason() -> Column:
    """First failing validity test of a canonical taxi row, NULL if valid."""
    c = F.col
    zero = F.lit(False)
    for name in COORDINATES:
        zero = zero | F.coalesce(c(name) == 0, F.lit(False))
    return (F.when(c("tpep_pickup_datetime").isNull()
                   | c("tpep_dropoff_datetime").isNull(), "bad_time")
            .when(zero, "zero_coordinate")
            .when(~(c("tpep_dropoff_datetime") > c("tpep_pickup_datetime")), "not_after"))


def invalid_trip_quarantine(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """The taxi rows the validity rule drops, with the raw time texts and a reason."""
    def one(raw: DataFrame, feed: str, pick: str, drop: str) -> DataFrame:
        cols = FEED_COLUMNS[feed]()
        return (raw.select(
            F.lit(feed).alias("cab_type"),
            cols["source_month"].alias("source_month"),
            F.col(pick).alias("pickup_text"),
            F.col(drop).alias("dropoff_text"),
            cols["tpep_pickup_datetime"].alias("tpep_pickup_datetime"),
            cols["tpep_dropoff_datetime"].alias("tpep_dropoff_datetime"),
            *[cols[n].cast("double").alias(n) for n in COORDINATES])
            .withColumn("reason", quarantine_reason())
            .filter(F.col("reason").isNotNull()))

    return one(yellow_raw, "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime") \
        .unionByName(one(green_raw, "green", "lpep_pickup_datetime", "lpep_dropoff_datetime"))
