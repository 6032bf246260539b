"""Rows worked out by hand for cases at the edges of a rule.  All inputs are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions.labels import percent_label
from fareline.functions.parse import json_key
from fareline.operators import market
from fareline.plans import imports, streams
from fareline.sources.writers import read_trips
from fareline.streaming import counting


def test_percent_labels_just_below_and_at_a_half(spark):
    rows = spark.createDataFrame([(10000, 2000001), (10000, 2000000), (-10000, 2000001), (-10000, 2000000), (1, 0)],
                                 "n long, d long")
    labels = [r[0] for r in rows.select(percent_label(F.col("n"), F.col("d"))).collect()]
    assert labels == ["0%", "1%", "0%", "-1%", None]


def test_equal_json_values_share_a_key(spark):
    groups = [["1", "1.0", "1e0", "10E-1", "0.1e+1"], ["0", "-0.0", "0e7"], ["-12.50", "-1.25e1"], ["0.00125", "1.25E-3"],
              ["100", "1e2", "100.0"], ["1" + "0" * 40, "1e40", "1.0e40"],
              ["12345678901234567890123456789012345678901"], ["12345678901234567890123456789012345678902"],
              ['"1"'], ['"n1e0"'], ['"1e0"'], ["1e400"], ["1e401"], ['"\\" 1.0"', '"\\u0022 1.0"'], ["[1, 2.0]", "[1.0,2]"]]
    texts = [(i, f'{{"b": {t}, "a": null}}') for i, g in enumerate(groups) for t in g]
    texts += [(i, f'{{"a":null,"b":{g[0]}}}') for i, g in enumerate(groups)]
    keys = spark.createDataFrame(texts, "i int, t string").select("i", json_key(F.col("t")).alias("k")).distinct().collect()
    assert len(keys) == len({r.k for r in keys}) == len(groups) and None not in {r.k for r in keys}


def test_month_reloaded_without_valid_rows_is_emptied(spark, sf001, scratch):
    green = imports.raw(spark, sf001, "green")
    first, second = sorted(m for m in imports.loaded_months(green) if m)[:2]
    trips, daily = f"{scratch}/trips", f"{scratch}/daily"
    imports.import_feed(spark, "green", green, trips, daily, [first, second])
    kept = read_trips(spark, trips).filter(F.col("source_month") == second).count()
    assert kept and read_trips(spark, trips).count() > kept
    imports.import_feed(spark, "green", green.withColumn("lpep_pickup_datetime", F.lit("")), trips, daily, [first])
    assert read_trips(spark, trips).count() == kept
    assert {r[0] for r in spark.read.parquet(daily).select("source_month").distinct().collect()} == {second}
    imports.import_feed(spark, "green", green.limit(0), trips, daily, [second])
    assert read_trips(spark, trips).count() == 0 == spark.read.parquet(daily).count()


def _events(spark, path, shard, first, minutes):
    at = dt.datetime(2017, 6, 1, tzinfo=dt.timezone.utc)
    payload = '{"cab_type":"green","tpep_pickup_datetime":"2017-06-01 00:00:00","pickup_location_id":7}'
    rows = [(first + i, shard, at + dt.timedelta(minutes=m), payload) for i, m in enumerate(minutes)]
    spark.createDataFrame(rows, schemas.STREAM_RECORD).coalesce(1).write.mode("append").parquet(path)


def test_late_shards_count_and_drained_windows_do_not_repeat(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _events(spark, source, "a", 1, [0, 0, 30])
    counting.run_minute_count_stream(spark, source, out, max_files=1)
    _events(spark, source, "b", 1, [1, 2])  # this shard lags behind the other
    _events(spark, source, "a", 9, [30, 200])
    got = counting.run_minute_count_stream(spark, source, out, max_files=1)
    assert got.agg(F.sum("trips")).first()[0] == 7
    keys = ["cab_type", "pickup_location_id", "tpep_pickup_datetime", "window_open"]
    assert got.count() == got.select(keys).distinct().count()


def test_streams_read_a_table_of_part_files(spark, sf0001, scratch):
    for name in ("trip_event_stream", "record_batches"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.minute_count_stream, streams.live_pickup_index_stream):
        assert job(spark, scratch).count() == job(spark, sf0001).count() > 0


def test_company_shares_by_hand(spark):
    day = dt.date
    rows = [("uber", day(2016, 5, 1), 7, 30), ("lyft", day(2016, 5, 1), 7, 10), ("uber", day(2016, 5, 2), 7, 20),
            ("lyft", day(2016, 5, 2), 8, 5), ("via_share", day(2016, 5, 1), 7, 99), ("uber", day(2018, 1, 1), 7, 50)]
    df = spark.createDataFrame(rows, "car_type string, date date, pickup_location_id int, trips long")
    got = {r.pickup_location_id: tuple(r)[2:] for r in market.uber_vs_lyft(df).collect()}
    assert got == {7: (50 / 60, 10 / 60, 50, 10, 60, 2), 8: (None, 1.0, None, 5, 5, 1)}
