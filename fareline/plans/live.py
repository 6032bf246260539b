"""Live stream jobs in batch form: typed events, minute counts, stagger windows,
the real-time trend and the operator dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schemas
from fareline.operators import dashboard, events
from fareline.session import accept_repeated_names, new_work_dir, use_utc
from fareline.sources.tables import read_table, spread


def stream_records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    accept_repeated_names(spark)
    return spread(read_table(spark, root, "trip_event_stream", schemas.STREAM_RECORD))


def trip_events(spark: SparkSession, root: str) -> DataFrame:
    return events.parse_trip_events(stream_records(spark, root))


def parse_trip_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each distinct stream record's payload typed into the 21 trip fields.

    One parse writes two partitions under ``folder`` (default: a new one in the shared
    folder): ``is_object=true`` holds the typed events, which are returned, and
    ``is_object=false`` the quarantined payloads with their stream position.
    """
    folder = folder or new_work_dir(spark, "trip_events")
    typed = events.split_events(stream_records(spark, root))
    typed.write.mode("errorifexists").partitionBy("is_object").parquet(folder)
    return spark.read.schema(typed.schema).parquet(folder).filter("is_object").drop("is_object", "payload")


def _int(f: str) -> str:
    return (f"CASE WHEN json_type(payload, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(payload, '$.{f}') AS INTEGER) END")


def _double(f: str) -> str:
    return (f"CASE WHEN json_type(payload, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') "
            f"THEN TRY_CAST(json_extract(payload, '$.{f}') AS DOUBLE) END")


def _string(f: str) -> str:
    return f"CASE WHEN json_type(payload, '$.{f}') = 'VARCHAR' THEN json_extract_string(payload, '$.{f}') END"


def _time(f: str) -> str:
    s = _string(f)
    return (f"CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
            f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END")


def _field_sql(name: str, dtype) -> str:
    if name.endswith("_datetime"):
        return _time(name)
    t = dtype.simpleString()
    return {"int": _int, "double": _double}.get(t, _string)(name)


PARSED_EVENTS_BODY = """
SELECT sequence_number, shard_id, arrival_ts, {fields}
FROM (SELECT DISTINCT ON (shard_id, sequence_number) * FROM trip_event_stream)
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'""".format(fields=",\n  ".join(
    f"CASE WHEN json_valid(payload) THEN {_field_sql(f.name, f.dataType)} END AS {f.name}"
    for f in schemas.TRIP_EVENT.fields))

PARSE_TRIP_EVENTS_SQL = PARSED_EVENTS_BODY


def trip_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Live events that typing drops or damages, with the fields at fault, to mend and replay."""
    return events.quarantined_events(stream_records(spark, root))


def minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per cab type, pickup minute and zone from the live stream."""
    return events.minute_counts(trip_events(spark, root))


MINUTE_COUNTS_SQL = f"""
SELECT cab_type, date_trunc('minute', tpep_pickup_datetime) AS tpep_pickup_datetime,
  pickup_location_id, COUNT(*)::BIGINT AS trips
FROM ({PARSED_EVENTS_BODY}) WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL"""


def stagger_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stagger-window counts per cab type, pickup minute and zone."""
    return events.stagger_counts(trip_events(spark, root))


_SAME_KEY = ("{a}.cab_type IS NOT DISTINCT FROM {b}.cab_type AND {a}.m = {b}.m "
             "AND {a}.z IS NOT DISTINCT FROM {b}.z")

STAGGER_BODY = f"""
ev AS (SELECT cab_type, date_trunc('minute', tpep_pickup_datetime) AS m, pickup_location_id AS z,
         arrival_ts AS a FROM ({PARSED_EVENTS_BODY}) WHERE tpep_pickup_datetime IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY cab_type, m, z ORDER BY a) AS rn
      FROM (SELECT DISTINCT cab_type, m, z, a FROM ev)),
nx AS (SELECT r1.cab_type, r1.m, r1.z, r1.rn, r1.a, MIN(r2.rn) AS nrn
       FROM r r1 LEFT JOIN r r2 ON {_SAME_KEY.format(a='r2', b='r1')}
         AND r2.a >= r1.a + INTERVAL 60 SECOND
       GROUP BY r1.cab_type, r1.m, r1.z, r1.rn, r1.a),
chain AS (SELECT cab_type, m, z, rn, a, nrn FROM nx WHERE rn = 1
          UNION ALL
          SELECT n.cab_type, n.m, n.z, n.rn, n.a, n.nrn FROM chain c
          JOIN nx n ON {_SAME_KEY.format(a='n', b='c')} AND n.rn = c.nrn),
windows AS (
  SELECT c.cab_type, c.m AS tpep_pickup_datetime, c.z AS pickup_location_id, c.a AS window_open,
    (SELECT COUNT(*) FROM ev e WHERE {_SAME_KEY.format(a='e', b='c')}
       AND e.a >= c.a AND e.a < c.a + INTERVAL 60 SECOND)::BIGINT AS trips
  FROM chain c)"""

STAGGER_COUNTS_SQL = f"WITH RECURSIVE {STAGGER_BODY}\nSELECT * FROM windows"


def stagger_counts_by_arrival_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stagger windows per cab type and arrival hour: how lateness splits counts through the day."""
    return events.stagger_counts_by_arrival_hour(stagger_counts(spark, root))


STAGGER_COUNTS_BY_ARRIVAL_HOUR_SQL = f"""WITH RECURSIVE {STAGGER_BODY},
placed AS (SELECT *, window_open > min(window_open) OVER (
    PARTITION BY cab_type, tpep_pickup_datetime, pickup_location_id) AS repeated FROM windows)
SELECT cab_type, date_trunc('hour', CAST(window_open AS TIMESTAMP)) AS arrival_hour, COUNT(*)::BIGINT AS windows,
  SUM(trips)::BIGINT AS trips, COUNT(*) FILTER (WHERE repeated)::BIGINT AS repeat_windows
FROM placed GROUP BY ALL"""


def realtime_trend(spark: SparkSession, root: str, minutes: int = 10,
                   now: datetime | None = None) -> DataFrame:
    """Trips per cab type and minute over the last minutes before ``now`` (default: the latest arrival)."""
    recs = stream_records(spark, root)
    now = recs.select(F.max("arrival_ts")).scalar() if now is None else F.lit(now)
    return dashboard.realtime_trend(events.stagger_counts(events.parse_trip_events(recs)),
                                    minutes, now)


REALTIME_TREND_SQL = f"""WITH RECURSIVE {STAGGER_BODY}
SELECT cab_type, tpep_pickup_datetime AS minute, SUM(trips)::BIGINT AS trips FROM windows
WHERE tpep_pickup_datetime >= (SELECT CAST(max(arrival_ts) AS TIMESTAMP) FROM trip_event_stream)
  - INTERVAL 10 MINUTE
GROUP BY ALL"""


def operator_dashboard_view(spark: SparkSession, root: str, minutes: int = 10,
                            now: datetime | None = None) -> DataFrame:
    """The operator chart: per dashboard cab type, trips per minute lately."""
    return dashboard.minute_series(realtime_trend(spark, root, minutes, now))


def stream_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cab type: how late events arrive and how often a key splits over windows."""
    ev = trip_events(spark, root)
    return events.lateness_report(ev, events.stagger_counts(ev))


STREAM_LATENESS_REPORT_SQL = f"""WITH RECURSIVE {STAGGER_BODY},
e2 AS (SELECT * FROM ({PARSED_EVENTS_BODY}) WHERE tpep_pickup_datetime IS NOT NULL),
per_cab AS (SELECT cab_type, COUNT(*)::BIGINT AS events,
    floor(max(epoch_us(CAST(arrival_ts AS TIMESTAMP)) - epoch_us(tpep_pickup_datetime)) / 1000000)::BIGINT
      AS max_lateness_s,
    COUNT(*) FILTER (WHERE CAST(arrival_ts AS TIMESTAMP)
      >= date_trunc('minute', tpep_pickup_datetime) + INTERVAL 120 SECOND)::BIGINT AS late_events
  FROM e2 GROUP BY cab_type),
per_key AS (SELECT cab_type, tpep_pickup_datetime, pickup_location_id, COUNT(*) AS w
  FROM windows GROUP BY ALL),
per_cab_keys AS (SELECT cab_type, COUNT(*)::BIGINT AS keys, SUM(w)::BIGINT AS windows,
  COUNT(*) FILTER (WHERE w > 1)::BIGINT AS split_keys FROM per_key GROUP BY cab_type)
SELECT p.cab_type, events, max_lateness_s, late_events, coalesce(keys, 0) AS keys,
  coalesce(windows, 0) AS windows, coalesce(split_keys, 0) AS split_keys
FROM per_cab p LEFT JOIN per_cab_keys k ON p.cab_type IS NOT DISTINCT FROM k.cab_type"""


OPERATOR_DASHBOARD_VIEW_SQL = f"""WITH RECURSIVE {STAGGER_BODY},
trend AS (
  SELECT cab_type, tpep_pickup_datetime AS minute, SUM(trips)::BIGINT AS trips FROM windows
  WHERE tpep_pickup_datetime >= (SELECT CAST(max(arrival_ts) AS TIMESTAMP) FROM trip_event_stream)
    - INTERVAL 10 MINUTE
  GROUP BY ALL)
SELECT l.cab_type, l.label,
  coalesce(list({{'epoch_ms': epoch_ms(t.minute), 'trips': t.trips}} ORDER BY t.minute)
           FILTER (WHERE t.minute IS NOT NULL), []) AS series
FROM (VALUES ('yellow', 'Yellow'), ('green', 'Green'), ('fhv', 'FHV')) AS l(cab_type, label)
LEFT JOIN trend t ON t.cab_type = l.cab_type
GROUP BY l.cab_type, l.label"""
