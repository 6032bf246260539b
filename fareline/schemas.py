"""Fixed layouts of the raw feeds, the canonical trip table and the live event.

Raw monthly files change layout over time, so each feed's layout is data: a
new layout is a new schema here, not new code.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, ByteType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_TYPES = {"STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(),
          "TINYINT": ByteType(), "DOUBLE": DoubleType(), "TIMESTAMP": TimestampType(),
          "DATE": DateType(), "BOOLEAN": BooleanType()}


def columns(spec: str) -> StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."`` (importable without a session)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)

# Yellow cab CSV, 19 positional columns; numbers typed, times as text.
YELLOW_CSV = columns(
    "vendorid BIGINT, tpep_pickup_datetime STRING, tpep_dropoff_datetime STRING, "
    "passenger_count BIGINT, trip_distance DOUBLE, pickup_longitude DOUBLE, "
    "pickup_latitude DOUBLE, ratecodeid BIGINT, store_and_fwd_flag STRING, "
    "dropoff_longitude DOUBLE, dropoff_latitude DOUBLE, payment_type BIGINT, "
    "fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, "
    "tolls_amount DOUBLE, improvement_surcharge DOUBLE, total_amount DOUBLE")

# Green (boro taxi) CSV, 22 text columns, the last two junk.
GREEN_CSV = columns(
    "vendor_id STRING, lpep_pickup_datetime STRING, lpep_dropoff_datetime STRING, "
    "store_and_fwd_flag STRING, rate_code_id STRING, pickup_longitude STRING, "
    "pickup_latitude STRING, dropoff_longitude STRING, dropoff_latitude STRING, "
    "passenger_count STRING, trip_distance STRING, fare_amount STRING, extra STRING, "
    "mta_tax STRING, tip_amount STRING, tolls_amount STRING, ehail_fee STRING, "
    "total_amount STRING, payment_type STRING, trip_type STRING, junk1 STRING, "
    "junk2 STRING")

# For-hire-vehicle dispatch CSV, 3 text columns.
FHV_CSV = columns(
    "dispatching_base_num STRING, pickup_date STRING, locationid STRING")

FEED_LAYOUTS = {"yellow": YELLOW_CSV, "green": GREEN_CSV, "fhv": FHV_CSV}


def with_source_file(layout: StructType) -> StructType:
    """A feed layout as stored after landing: the rows plus their file name."""
    return StructType(layout.fields + columns("source_file STRING").fields)


# Canonical trip table: every feed normalised to these 26 columns.
CANONICAL_TRIPS = columns(
    "cab_type STRING, vendor_id TINYINT, tpep_pickup_datetime TIMESTAMP, "
    "tpep_dropoff_datetime TIMESTAMP, passenger_count INT, trip_distance DOUBLE, "
    "pickup_longitude DOUBLE, pickup_latitude DOUBLE, dropoff_longitude DOUBLE, "
    "dropoff_latitude DOUBLE, rate_code_id TINYINT, store_and_fwd_flag STRING, "
    "payment_type TINYINT, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "ehail_fee DOUBLE, total_amount DOUBLE, trip_type TINYINT, "
    "pickup_location_id INT, dropoff_location_id INT, dispatching_base_num STRING, "
    "source_month STRING")

CANONICAL_COLUMNS = [f.name for f in CANONICAL_TRIPS.fields]

# Partition columns of the written trips table, in directory order.
TRIP_PARTITIONS = ["cab_type", "source_month"]

# The 21 typed fields of one live trip event.
TRIP_EVENT = columns(
    "tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, "
    "passenger_count INT, trip_distance DOUBLE, pickup_longitude DOUBLE, "
    "pickup_latitude DOUBLE, dropoff_longitude DOUBLE, dropoff_latitude DOUBLE, "
    "store_and_fwd_flag STRING, ratecodeid INT, payment_type INT, fare_amount DOUBLE, "
    "tip_amount DOUBLE, extra DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, cab_type STRING, "
    "trip_type INT, pickup_location_id INT, dropoff_location_id INT")

# A stream record as read from its shards.
STREAM_RECORD = columns(
    "sequence_number BIGINT, shard_id STRING, arrival_ts TIMESTAMP, payload STRING")

# A delivered batch of records.
RECORD_BATCH = columns(
    "batch_id BIGINT, received_ts TIMESTAMP, body STRING")

# Positions reported by the driver app.
DRIVER_PING = columns(
    "driver_id BIGINT, ping_ts TIMESTAMP, longitude DOUBLE, latitude DOUBLE, status STRING")
