"""Jobs that join the batch trips with the counts of the live stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import events, layers
from fareline.plans import live
from fareline.plans import oracle_sql as q
from fareline.plans.common import canonical, daily


def _arrival_date(records: DataFrame, bound: Column) -> Column:
    return records.select(F.to_date(bound)).scalar()


def daily_trips_batch_and_live(spark: SparkSession, root: str, cutoff: date | None = None) -> DataFrame:
    """One daily trips table: batch counts up to ``cutoff``, live counts from then on.

    ``cutoff`` is the first day that the batch has not reached; by default the day of the
    stream's first arrival.
    """
    records = live.stream_records(spark, root)
    first = _arrival_date(records, F.min("arrival_ts")) if cutoff is None else F.lit(cutoff)
    counts = events.minute_counts(events.parse_trip_events(records))
    return layers.daily_trips_by_layer(daily(spark, root), counts, first)


_FIRST_DAY = "(SELECT CAST(CAST(min(arrival_ts) AS TIMESTAMP) AS DATE) FROM trip_event_stream)"
_LAST_DAY = "(SELECT CAST(CAST(max(arrival_ts) AS TIMESTAMP) AS DATE) FROM trip_event_stream)"

DAILY_TRIPS_BATCH_AND_LIVE_SQL = q.with_canonical(f""", d AS ({q.DAILY_PICKUPS}),
m AS ({live.MINUTE_COUNTS_SQL})
SELECT cab_type, date, pickup_location_id, trips, 'batch' AS layer FROM d WHERE date < {_FIRST_DAY}
UNION ALL
SELECT lower(cab_type), CAST(tpep_pickup_datetime AS DATE), pickup_location_id, SUM(trips)::BIGINT, 'live'
FROM m WHERE CAST(tpep_pickup_datetime AS DATE) >= {_FIRST_DAY} GROUP BY ALL""")


def live_batch_reconciliation(spark: SparkSession, root: str, start: date | None = None,
                              end: date | None = None) -> DataFrame:
    """Live counts against batch trips per cab type and hour, to find lost or doubled events.

    The range ``[start, end)`` is by default the days on which the stream has arrivals.
    """
    records = live.stream_records(spark, root)
    first = _arrival_date(records, F.min("arrival_ts")) if start is None else F.lit(start)
    last = F.date_add(_arrival_date(records, F.max("arrival_ts")), 1) if end is None else F.lit(end)
    counts = events.minute_counts(events.parse_trip_events(records))
    return layers.reconcile_layers(canonical(spark, root), counts, first, last)


LIVE_BATCH_RECONCILIATION_SQL = q.with_canonical(f""", m AS ({live.MINUTE_COUNTS_SQL}),
both_layers AS (
  SELECT cab_type, tpep_pickup_datetime AS t, 1 AS batch, 0 AS live FROM canonical_trips
  UNION ALL SELECT lower(cab_type), tpep_pickup_datetime, 0, trips FROM m)
SELECT cab_type, date_trunc('hour', t) AS pickup_hour, SUM(batch)::BIGINT AS batch_trips,
  SUM(live)::BIGINT AS live_trips, (SUM(live) - SUM(batch))::BIGINT AS difference
FROM both_layers WHERE CAST(t AS DATE) BETWEEN {_FIRST_DAY} AND {_LAST_DAY} GROUP BY ALL""")
