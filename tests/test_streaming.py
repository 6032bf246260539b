import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fareline.operators import events
from fareline.plans import live, trips
from fareline.plans.common import raw
from fareline.streaming import counting
from tests.compare import spark_rows


def _split(src: str, dst: str, parts: int, order: str) -> list[str]:
    """Copy a table as ``parts`` files in ``order`` (the test's arrival order)."""
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    os.makedirs(dst, exist_ok=True)
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def test_minute_count_stream_restarts_without_loss(spark, sf001, scratch):
    src = os.path.join(sf001, "trip_event_stream.parquet")
    staged = os.path.join(scratch, "staged")
    files = _split(src, staged, 6, "sequence_number")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    for f in files[:3]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    counting.run_minute_count_stream(spark, landing, out, max_files=1, drain=False)
    for f in files[3:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    got = counting.run_minute_count_stream(spark, landing, out, max_files=1, drain=True)
    assert spark_rows(got) == spark_rows(live.stagger_counts(spark, sf001))


def test_minute_count_stream_takes_any_order(spark, tmp_path):
    """Made-up events: shards hours apart, an earlier arrival after a later one, a redelivery, a NULL zone."""
    def event(number, shard, second, zone=1):
        payload = {"tpep_pickup_datetime": "2024-01-01 00:00:10", "cab_type": "fhv", "pickup_location_id": zone}
        return number, shard, second, json.dumps(payload)

    deliveries = [[event(1, "a", 0), event(2, "a", 120), event(9, "a", 5, None)],
                  [event(1, "b", 90), event(2, "a", 120), event(3, "a", 30_000)],
                  [event(4, "a", 60_000), event(10, "a", 60_001, None)],
                  [event(2, "b", 95), event(3, "b", 15_000), event(1, "a", 0), event(5, "a", 60_030)],
                  [event(4, "b", 15_059, None), event(6, "a", 60_060), (7, "a", 3, "no object"), (7, "a", 3, "no object")]]
    landing, out, schema = str(tmp_path / "landing"), str(tmp_path / "out"), "sequence_number long, shard_id string, s long, payload string"
    for rows in deliveries:
        spark.createDataFrame(rows, schema).selectExpr(
            "sequence_number", "shard_id", "timestamp_seconds(1704067200 + s) as arrival_ts", "payload").coalesce(1).write.mode(
            "append").parquet(landing)
        got = counting.run_minute_count_stream(spark, landing, out)
        records = spark.read.parquet(landing)
        assert spark_rows(got) == spark_rows(events.stagger_counts(events.parse_trip_events(records)))
    assert got.groupBy().sum("trips").first()[0] == 12
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_stagger_example(spark):
    # Made-up arrivals for one key at 0, 40, 80, 120 and 140 seconds.
    rows = [(i, "s", f"2024-01-01 00:0{s // 60}:{s % 60:02d}",
             '{"tpep_pickup_datetime":"2024-01-01 00:00:10","cab_type":"yellow","pickup_location_id":1}')
            for i, s in enumerate([0, 40, 80, 120, 140])]
    df = spark.createDataFrame(rows, "sequence_number long, shard_id string, a string, payload string") \
        .selectExpr("sequence_number", "shard_id", "cast(a as timestamp) as arrival_ts", "payload")
    got = events.stagger_counts(events.parse_trip_events(df)).orderBy("window_open").collect()
    assert [(r.window_open.second + 60 * r.window_open.minute, r.trips) for r in got] == [
        (0, 2), (80, 2), (140, 1)]


def test_stagger_fold_across_small_arrow_batches(spark, sf001):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = spark_rows(live.stagger_counts(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == spark_rows(live.stagger_counts(spark, sf001))
    mc = {(r[0], r[1], r[2]): r[3] for r in spark_rows(live.minute_counts(spark, sf001))}
    sums = {}
    for r in got:
        sums[(r[0], r[1], r[2])] = sums.get((r[0], r[1], r[2]), 0) + r[4]
    assert sums == mc


def test_watermarked_counts_never_exceed_minute_counts(spark, sf001, scratch):
    got = counting.run_watermarked_counts(spark, sf001, os.path.join(scratch, "w"),
                                          glob="trip_event_stream.parquet")
    full = {(r[0], r[1], r[2]): r[3] for r in spark_rows(live.minute_counts(spark, sf001))}
    rows = spark_rows(got)
    assert rows
    for r in rows:
        assert r[3] <= full[(r[0], r[1], r[2])]


def test_select_over_csv(spark, scratch):
    from fareline.operators.explore import select_over_csv
    path = os.path.join(scratch, "feed.csv")
    # Made-up feed file for the test.
    with open(path, "w") as f:
        f.write("passenger_count,payment_type,trip_distance,fare_amount\n")
        f.write("1,2,3.5,10\n0,1,1.0,5\n,1,2.0,7\n2,1,0.5,4\n")
    out = os.path.join(scratch, "out")
    select = "SELECT passenger_count, payment_type, trip_distance FROM s3object WHERE fare_amount IN (4, 10)"
    rows = select_over_csv(spark, path, select, out=out).collect()
    assert [tuple(r) for r in rows] == [("1", "2", "3.5"), ("2", "1", "0.5")]
    assert sorted(json.loads(line)["passenger_count"] for part in os.listdir(out)
                  if part.endswith(".json") for line in open(os.path.join(out, part))) == ["1", "2"]


def test_minute_count_stream_runs_continuously(spark, sf001, scratch):
    src = os.path.join(sf001, "trip_event_stream.parquet")
    landing = os.path.join(scratch, "landing")
    _split(src, landing, 3, "sequence_number")
    out = os.path.join(scratch, "out")
    queries = counting.start_minute_count_stream(spark, landing, out, processing_time="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    closed = spark_rows(counting.closed_windows(spark, out))
    full = set(spark_rows(live.stagger_counts(spark, sf001)))
    # windows still open when the stream stops are not written yet
    assert closed and set(closed) <= full
