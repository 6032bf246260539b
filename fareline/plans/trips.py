"""Trip table jobs: normalisation, quarantine and the trip rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import normalize, rollups
from fareline.plans import oracle_sql as q
from fareline.plans.common import canonical, raw


def canonical_trips(spark: SparkSession, root: str) -> DataFrame:
    """The yellow, green and FHV feeds as one 26-column canonical trip table."""
    return canonical(spark, root)


CANONICAL_TRIPS_SQL = q.with_canonical("SELECT * FROM canonical_trips")


def daily_pickups_taxi(spark: SparkSession, root: str) -> DataFrame:
    """Trips per cab type, pickup date and pickup zone."""
    return rollups.daily_pickups_taxi(canonical(spark, root))


DAILY_PICKUPS_TAXI_SQL = q.with_canonical(q.DAILY_PICKUPS)


def hourly_pickups_taxi(spark: SparkSession, root: str) -> DataFrame:
    """Trips per cab type, pickup hour and pickup zone."""
    return rollups.hourly_pickups_taxi(canonical(spark, root))


HOURLY_PICKUPS_TAXI_SQL = q.with_canonical("""
SELECT cab_type, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, pickup_location_id,
  COUNT(*)::BIGINT AS trips
FROM canonical_trips GROUP BY ALL""")


def daily_rollup_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily pickups per zone, separately for each feed load (source month)."""
    return rollups.daily_rollup_by_load(canonical(spark, root))


DAILY_ROLLUP_BY_LOAD_SQL = q.with_canonical("""
SELECT cab_type, source_month, CAST(tpep_pickup_datetime AS DATE) AS date, pickup_location_id,
  COUNT(*)::BIGINT AS trips
FROM canonical_trips GROUP BY ALL""")


def invalid_trip_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Taxi rows dropped by the validity rule, with the reason and raw time text."""
    return normalize.invalid_trip_quarantine(raw(spark, root, "yellow"), raw(spark, root, "green"))


def _reason_sql() -> str:
    zero = " OR ".join(f"coalesce({c} = 0, false)" for c in q.COORDS)
    return ("CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'bad_time' "
            f"WHEN {zero} THEN 'zero_coordinate' "
            "WHEN NOT (tpep_dropoff_datetime > tpep_pickup_datetime) THEN 'not_after' END")


INVALID_TRIP_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT cab_type, source_month, pickup_text, dropoff_text, tpep_pickup_datetime,
    tpep_dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
    dropoff_latitude, {_reason_sql()} AS reason
  FROM ({q.YELLOW_PARSED} UNION ALL {q.GREEN_PARSED})
) WHERE reason IS NOT NULL"""
