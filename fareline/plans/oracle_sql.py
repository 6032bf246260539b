"""Building blocks of the DuckDB reference SQL that checks the Spark jobs.

The Spark jobs never run this SQL; tests run it in DuckDB over the same
Parquet tables (registered as views under their names) and compare rows.
"""

from __future__ import annotations


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def time(x: str, trim: bool = True) -> str:
    t = strip(x) if trim else x
    return (f"CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")


def number(x: str) -> str:
    t = strip(x)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def whole(x: str, t: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_matches({s}, '^[+-]?\\d+$') THEN TRY_CAST({s} AS {t}) END"


def month(x: str) -> str:
    return f"NULLIF(regexp_extract({x}, '(\\d{{4}}-\\d{{2}})', 1), '')"


COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]


def not_zero(cols=COORDS) -> str:
    return " AND ".join(f"NOT coalesce({c} = 0, false)" for c in cols)


CANONICAL_COLUMNS = (
    "cab_type, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
    "trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, "
    "rate_code_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, ehail_fee, total_amount, trip_type, "
    "pickup_location_id, dropoff_location_id, dispatching_base_num, source_month")

YELLOW_PARSED = f"""
SELECT 'yellow' AS cab_type, TRY_CAST(vendorid AS TINYINT) AS vendor_id,
  {time('tpep_pickup_datetime')} AS tpep_pickup_datetime,
  {time('tpep_dropoff_datetime')} AS tpep_dropoff_datetime,
  TRY_CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  TRY_CAST(ratecodeid AS TINYINT) AS rate_code_id, store_and_fwd_flag,
  TRY_CAST(payment_type AS TINYINT) AS payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, CAST(NULL AS DOUBLE) AS ehail_fee,
  total_amount, CAST(NULL AS TINYINT) AS trip_type, CAST(NULL AS INTEGER) AS pickup_location_id,
  CAST(NULL AS INTEGER) AS dropoff_location_id, CAST(NULL AS VARCHAR) AS dispatching_base_num,
  {month('source_file')} AS source_month,
  tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text
FROM yellow_trips_raw"""

GREEN_PARSED = f"""
SELECT 'green' AS cab_type, {whole('vendor_id', 'TINYINT')} AS vendor_id,
  {time('lpep_pickup_datetime')} AS tpep_pickup_datetime,
  {time('lpep_dropoff_datetime')} AS tpep_dropoff_datetime,
  {whole('passenger_count', 'INTEGER')} AS passenger_count, {number('trip_distance')} AS trip_distance,
  {number('pickup_longitude')} AS pickup_longitude, {number('pickup_latitude')} AS pickup_latitude,
  {number('dropoff_longitude')} AS dropoff_longitude, {number('dropoff_latitude')} AS dropoff_latitude,
  {whole('rate_code_id', 'TINYINT')} AS rate_code_id, store_and_fwd_flag,
  {whole('payment_type', 'TINYINT')} AS payment_type, {number('fare_amount')} AS fare_amount,
  {number('extra')} AS extra, {number('mta_tax')} AS mta_tax, {number('tip_amount')} AS tip_amount,
  {number('tolls_amount')} AS tolls_amount, CAST(NULL AS DOUBLE) AS improvement_surcharge,
  {number('ehail_fee')} AS ehail_fee, {number('total_amount')} AS total_amount,
  {whole('trip_type', 'TINYINT')} AS trip_type, CAST(NULL AS INTEGER) AS pickup_location_id,
  CAST(NULL AS INTEGER) AS dropoff_location_id, CAST(NULL AS VARCHAR) AS dispatching_base_num,
  {month('source_file')} AS source_month,
  lpep_pickup_datetime AS pickup_text, lpep_dropoff_datetime AS dropoff_text
FROM green_trips_raw"""

FHV_CANONICAL = f"""
SELECT 'fhv' AS cab_type, CAST(0 AS TINYINT) AS vendor_id,
  {time('pickup_date')} AS tpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS tpep_dropoff_datetime,
  1 AS passenger_count, CAST(NULL AS DOUBLE) AS trip_distance,
  CAST(NULL AS DOUBLE) AS pickup_longitude, 0.0::DOUBLE AS pickup_latitude,
  CAST(NULL AS DOUBLE) AS dropoff_longitude, CAST(NULL AS DOUBLE) AS dropoff_latitude,
  CAST(NULL AS TINYINT) AS rate_code_id, 'Y' AS store_and_fwd_flag,
  CAST(NULL AS TINYINT) AS payment_type, CAST(NULL AS DOUBLE) AS fare_amount,
  CAST(NULL AS DOUBLE) AS extra, 0.0::DOUBLE AS mta_tax, CAST(NULL AS DOUBLE) AS tip_amount,
  CAST(NULL AS DOUBLE) AS tolls_amount, CAST(NULL AS DOUBLE) AS improvement_surcharge,
  CAST(NULL AS DOUBLE) AS ehail_fee, 0.0::DOUBLE AS total_amount, CAST(NULL AS TINYINT) AS trip_type,
  {whole('locationid', 'INTEGER')} AS pickup_location_id, CAST(NULL AS INTEGER) AS dropoff_location_id,
  dispatching_base_num, {month('source_file')} AS source_month
FROM fhv_trips_raw"""

VALID = ("tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
         "AND tpep_dropoff_datetime > tpep_pickup_datetime AND " + not_zero())

CANONICAL_TRIPS = f"""
SELECT {CANONICAL_COLUMNS} FROM ({YELLOW_PARSED}) WHERE {VALID}
UNION ALL SELECT {CANONICAL_COLUMNS} FROM ({GREEN_PARSED}) WHERE {VALID}
UNION ALL SELECT {CANONICAL_COLUMNS} FROM ({FHV_CANONICAL})"""


def with_canonical(body: str) -> str:
    return f"WITH canonical_trips AS ({CANONICAL_TRIPS})\n{body}"


FHV_TRIPS_WITH_BASE = f"""
SELECT f.dispatching_base_num, {time('f.pickup_date')} AS pickup_datetime,
  {whole('f.locationid', 'INTEGER')} AS pickup_location_id, {month('f.source_file')} AS source_month,
  b.base_name, b.dba, b.dba_category
FROM fhv_trips_raw f JOIN fhv_bases b ON f.dispatching_base_num = b.base_number"""

DAILY_PICKUPS = """
SELECT cab_type, CAST(tpep_pickup_datetime AS DATE) AS date, pickup_location_id,
  COUNT(*)::BIGINT AS trips
FROM canonical_trips GROUP BY ALL"""

DAILY_WITH_LOCATIONS = f"""
SELECT cab_type AS car_type, date, pickup_location_id, trips
FROM ({DAILY_PICKUPS}) WHERE cab_type IN ('yellow', 'green')
UNION ALL
SELECT dba_category AS car_type, CAST(pickup_datetime AS DATE) AS date, pickup_location_id,
  COUNT(*)::BIGINT AS trips
FROM ({FHV_TRIPS_WITH_BASE}) GROUP BY ALL"""


def with_dwl(body: str) -> str:
    return with_canonical(f", dwl AS ({DAILY_WITH_LOCATIONS})\n{body}")
