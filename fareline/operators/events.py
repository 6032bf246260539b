"""Live trip events: typing the JSON payloads, minute counts and stagger windows.

A stagger window is opened by the first arrival of a key (cab type, pickup
minute, pickup zone) and covers one minute of *arrival* time; the next arrival
at or after the close opens the next window.  Late events therefore never get
dropped: they open another window for the same key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions.parse import is_json_object, parse_time

# Python workers receive this module's functions by value, so executors need
# no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_SECONDS = 60
KEY = ["cab_type", "tpep_pickup_datetime", "pickup_location_id"]

_INT, _DOUBLE, _STRING, _TIME = "int", "double", "string", "time"


def _field_kind(name: str, dtype) -> str:
    if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        return _TIME
    t = dtype.simpleString()
    return {"int": _INT, "double": _DOUBLE}.get(t, _STRING)


def _typed_schema() -> str:
    """The event as ``from_json`` reads it: numbers typed, text fields as
    VARIANT so that their JSON type can be checked."""
    parts = []
    for f in schemas.TRIP_EVENT.fields:
        kind = _field_kind(f.name, f.dataType)
        parts.append(f"{f.name}: {'variant' if kind in (_STRING, _TIME) else kind}")
    return "struct<" + ", ".join(parts) + ">"


# Numbers must be JSON numbers: quoted "NaN" or "Infinity" are text, not numbers.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


def _text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def typed_events(records: DataFrame) -> DataFrame:
    """Stream records with their payload typed into the 21 trip fields, plus
    ``is_object`` telling whether the payload was a JSON object at all.

    One typed parse reads every field: an int field takes only JSON integers
    that fit, a double field only JSON numbers, and any other JSON type gives
    NULL for that field alone.  Text fields are read as VARIANT and kept only
    when they hold a JSON string, so a number is never taken for text.  A
    strict parse decides whether the payload is a JSON object.
    """
    j = F.from_json(F.col("payload"), _typed_schema(), _JSON_OPTIONS)
    fields = []
    for f in schemas.TRIP_EVENT.fields:
        kind = _field_kind(f.name, f.dataType)
        c = j[f.name]
        if kind == _STRING:
            c = _text(c)
        elif kind == _TIME:
            c = parse_time(_text(c), trim=False)
        fields.append(c.alias(f.name))
    return records.select("sequence_number", "shard_id", "arrival_ts", "payload",
                          is_json_object(F.col("payload")).alias("is_object"),
                          *fields)


def split_events(records: DataFrame) -> DataFrame:
    """Every distinct stream record once, typed; ``payload`` stays only where it is no JSON object.

    Redelivered copies of a record (same shard and sequence number) collapse
    first; the de-duplication is a partial aggregation, so a record delivered
    many times costs one row per task before the shuffle.
    """
    typed = typed_events(records.dropDuplicates(["shard_id", "sequence_number"]))
    return typed.withColumn("payload", F.when(~F.col("is_object"), F.col("payload")))


def parse_trip_events(records: DataFrame) -> DataFrame:
    """One typed row per distinct stream record whose payload is a JSON object."""
    return split_events(records).filter("is_object").drop("is_object", "payload")


def quarantined_events(records: DataFrame) -> DataFrame:
    """Distinct stream records that typing drops (``not_object``) or damages (``bad_fields``).

    A field is bad when the payload has a value for it that typing turned into NULL;
    ``bad_fields`` names them in ascending order.  Missing, null and extra fields are no fault.
    """
    typed = typed_events(records.dropDuplicates(["shard_id", "sequence_number"]))
    v = F.try_parse_json("payload")

    def lost(name: str) -> Column:
        sent = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
        return F.when(F.col(name).isNull() & sent.isNotNull() & (sent != "VOID"), F.lit(name))

    bad = F.array_compact(F.array(*[lost(name) for name in sorted(schemas.TRIP_EVENT.names)]))
    found = typed.select("shard_id", "sequence_number", "arrival_ts", "payload", "is_object", F.when(
        F.col("is_object"), bad).otherwise(F.array().cast("array<string>")).alias("bad_fields"))
    return found.filter(~F.col("is_object") | (F.size("bad_fields") > 0)).select(
        "shard_id", "sequence_number", "arrival_ts", "payload",
        F.when(F.col("is_object"), "bad_fields").otherwise("not_object").alias("reason"), "bad_fields")


def minute_counts(events: DataFrame) -> DataFrame:
    """Trips per cab type, pickup minute and pickup zone; late events count in
    their pickup minute however late they arrive."""
    return (events.filter(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy("cab_type",
                     F.date_trunc("minute", "tpep_pickup_datetime").alias("tpep_pickup_datetime"),
                     "pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips")))


STAGGER_SCHEMA = ("cab_type string, minute_us long, pickup_location_id int, "
                  "window_open_us long, trips long")


def _key_changes(pdf: pd.DataFrame) -> np.ndarray:
    """Boolean mask: row starts a new key compared with the previous row."""
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
    for col, fill in (("cab_type", "\u0000"), ("minute_us", -1), ("pickup_location_id", -1)):
        s = pdf[col].astype(object).where(pdf[col].notna(), fill).to_numpy()
        change[1:] |= s[1:] != s[:-1]
    return change


def _fold_stagger(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Greedy stagger windows over rows sorted by key, then arrival.

    Only the open window of the current key is carried between Arrow batches,
    so memory stays bounded however many rows a key has.  Within a key, each
    window is found with one binary search over the sorted arrivals.
    """
    width = WINDOW_SECONDS * 1_000_000
    carry = None  # (key tuple, open_us, count)
    for pdf in batches:
        if pdf.empty:
            continue
        out = []
        starts = np.flatnonzero(_key_changes(pdf))
        bounds = list(starts) + [len(pdf)]
        arrivals = pdf["arrival_us"].to_numpy(dtype=np.int64)
        cabs = pdf["cab_type"].to_numpy(dtype=object)
        minutes = pdf["minute_us"].to_numpy(dtype=np.int64)
        zones = pdf["pickup_location_id"].to_numpy(dtype=object)
        for s, e in zip(bounds[:-1], bounds[1:]):
            key = (cabs[s], int(minutes[s]), zones[s])
            a = arrivals[s:e]
            i = 0
            if carry is not None:
                same = _same_key(carry[0], key)
                if same:
                    j = int(np.searchsorted(a, carry[1] + width, "left"))
                    if j == len(a):
                        carry = (carry[0], carry[1], carry[2] + j)
                        continue
                    out.append((*carry[0], carry[1], carry[2] + j))
                    i = j
                else:
                    out.append((*carry[0], carry[1], carry[2]))
                carry = None
            while i < len(a):
                j = int(np.searchsorted(a, a[i] + width, "left"))
                if j == len(a):
                    carry = (key, int(a[i]), j - i)
                    break
                out.append((*key, int(a[i]), j - i))
                i = j
        if out:
            yield pd.DataFrame(out, columns=["cab_type", "minute_us", "pickup_location_id",
                                             "window_open_us", "trips"])
    if carry is not None:
        yield pd.DataFrame([(*carry[0], carry[1], carry[2])],
                           columns=["cab_type", "minute_us", "pickup_location_id",
                                    "window_open_us", "trips"])


def _same_key(k1: tuple, k2: tuple) -> bool:
    for x, y in zip(k1, k2):
        xn, yn = pd.isna(x), pd.isna(y)
        if xn or yn:
            if not (xn and yn):
                return False
        elif x != y:
            return False
    return True


def stagger_counts(events: DataFrame) -> DataFrame:
    """Stagger-window counts per (cab type, pickup minute, zone).

    Rows are hash-partitioned by key and sorted by (key, arrival, sequence
    number) with Spark's external sort; a vectorised fold then walks each
    partition once.  Windows depend on the arrival order within a key, which
    is inherently sequential, but the fold keeps only one open window in
    memory, so a key of any size streams through a task without being
    collected.
    """
    rows = (events.filter(F.col("tpep_pickup_datetime").isNotNull())
            .select("cab_type",
                    F.unix_micros(F.date_trunc("minute", "tpep_pickup_datetime")).alias("minute_us"),
                    "pickup_location_id",
                    F.unix_micros("arrival_ts").alias("arrival_us"),
                    "sequence_number"))
    ordered = (rows.repartition("cab_type", "minute_us", "pickup_location_id")
               .sortWithinPartitions("cab_type", "minute_us", "pickup_location_id",
                                     "arrival_us", "sequence_number"))
    folded = ordered.select("cab_type", "minute_us", "pickup_location_id", "arrival_us") \
        .mapInPandas(_fold_stagger, STAGGER_SCHEMA)
    return folded.select(
        "cab_type", F.timestamp_micros("minute_us").alias("tpep_pickup_datetime"),
        "pickup_location_id", F.timestamp_micros("window_open_us").alias("window_open"),
        "trips")


def stagger_counts_by_arrival_hour(windows: DataFrame) -> DataFrame:
    """Stagger windows, their trips and repeated windows per cab type and the hour they opened.

    A repeated window is any but the first of its key: an extra count that lateness causes.
    """
    first = F.min("window_open").over(Window.partitionBy(*KEY))
    return (windows.withColumn("repeated", F.col("window_open") > first)
            .groupBy("cab_type", F.date_trunc("hour", "window_open").alias("arrival_hour"))
            .agg(F.count("*").alias("windows"), F.sum("trips").alias("trips"),
                 F.count_if("repeated").alias("repeat_windows")))


def lateness_report(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Per cab type: event count, worst lateness, late events, keys, windows and
    keys split over several stagger windows."""
    c = F.col
    ev = events.filter(c("tpep_pickup_datetime").isNotNull())
    minute = F.date_trunc("minute", "tpep_pickup_datetime")
    late_us = F.unix_micros("arrival_ts") - F.unix_micros("tpep_pickup_datetime")
    per_cab = ev.groupBy("cab_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.floor(F.max(late_us) / F.lit(1_000_000)).cast("long").alias("max_lateness_s"),
        F.count_if(F.unix_micros("arrival_ts")
                   >= F.unix_micros(minute) + 2 * WINDOW_SECONDS * 1_000_000).alias("late_events"))
    per_key = windows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("w"))
    per_cab_keys = per_key.groupBy("cab_type").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("w").alias("windows"),
        F.count_if(c("w") > 1).alias("split_keys")).withColumnRenamed("cab_type", "k_cab")
    joined = per_cab.join(per_cab_keys, per_cab["cab_type"].eqNullSafe(per_cab_keys["k_cab"]), "left")
    return joined.select("cab_type", "events", "max_lateness_s", "late_events",
                         F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
                         F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                         F.coalesce("split_keys", F.lit(0)).cast("long").alias("split_keys"))
