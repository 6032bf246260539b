import datetime
import json
import statistics

import pytest

from fareline.operators import earnings, events
from fareline.operators.medians import with_medians
from fareline.plans import imports
from fareline.sources.writers import read_trips


def test_medians_are_exact(spark):
    groups = {"crowded": [(i * 7919) % 20011 / 8 for i in range(20000)], "odd": [3.0, 1.0, 9.0], "even": [4.0, 1.0],
              "one": [5.0], "ties": [2.0] * 50 + [3.0] * 50, None: [-1.0, 7.0]}
    rows = spark.createDataFrame([(k or "none", v) for k, vs in groups.items() for v in vs], "k string, v double")
    got = {r.k: (r.trips, r.m) for r in with_medians(rows.repartition(7), ["k"], {"m": "v"}).collect()}
    assert got == {k or "none": (len(vs), statistics.median(vs)) for k, vs in groups.items()}


def _trip(minutes, fare, tip, cab="yellow", pickup=1, dropoff=2):
    start = datetime.datetime(2017, 3, 1, 8, 59)
    return cab, start, start + datetime.timedelta(minutes=minutes), pickup, dropoff, fare, tip


def test_earnings_and_drive_times(spark):
    trips = spark.createDataFrame(
        [_trip(30, 15.0, 5.0), _trip(90, 30.0, None, "green"), _trip(5, None, 1.0), _trip(5, 9.0, 1.0, "fhv"),
         _trip(5, 9.0, 1.0, pickup=None), _trip(8, 1.0, 0.0, pickup=3), _trip(13, 1.0, 0.0, pickup=3)],
        "cab_type string, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, pickup_location_id int, "
        "dropoff_location_id int, fare_amount double, tip_amount double")
    paid = {r.pickup_location_id: r for r in earnings.earnings_by_zone_hour(trips).collect()}
    assert tuple(paid[1]) == (1, 8, 2, 25.0, 30.0)
    times = {tuple(r) for r in earnings.drive_times(trips).collect()}
    assert times == {(1, 2, 3, 30.0, False), (3, 2, 2, 10.5, False)}
    assert {r.within_reach for r in earnings.drive_times(trips, minutes=30).collect()} == {True}


def test_quarantine_names_the_fields_at_fault(spark):
    # Made-up events, some damaged on purpose.
    payloads = ['{"pickup_location_id":"12","trip_type":null,"note":"x"}', '{"trip_type":1}', '{"trip_type":1} tail',
                '{"trip_type":', '{"tpep_pickup_datetime":"2017-02-31 00:00:00","cab_type":5}', None]
    at = datetime.datetime(2017, 3, 1)
    records = spark.createDataFrame([(i, "s", at, p) for i, p in enumerate(payloads)] * 2,
                                    "sequence_number long, shard_id string, arrival_ts timestamp, payload string")
    got = {r.sequence_number: (r.reason, r.bad_fields) for r in events.quarantined_events(records).collect()}
    assert got == {0: ("bad_fields", ["pickup_location_id"]), 2: ("not_object", []), 3: ("not_object", []),
                   4: ("bad_fields", ["cab_type", "tpep_pickup_datetime"]), 5: ("not_object", [])}
    assert events.parse_trip_events(records).count() == len(payloads) - 3


def test_delivered_files_set_malformed_lines_aside(spark, tmp_path):
    for feed in imports.FEEDS:
        (tmp_path / "in" / feed).mkdir(parents=True)
    yellow = "1,2016-01-02 10:00:00,2016-01-02 10:10:00,1,1.5,-73.9,40.7,1,N,-73.8,40.8,1,9,0,0,1,0,0.3,10.3"
    green = ",".join(["2", "2016-01-02 10:00:00", "2016-01-02 10:10:00", *[""] * 19])
    (tmp_path / "in/yellow/yellow_tripdata_2016-01.csv").write_text(f"h\n{yellow}\n{yellow}\n{yellow},9\n1,2\n")
    (tmp_path / "in/green/green_tripdata_2016-01.csv").write_text(f"h\n{green}\n")
    fhv = tmp_path / "in/fhv/fhv_tripdata_2016-02.csv"
    fhv.write_text('h\n" B0""1,",2016-02-01 00:00:00,\nB2\n')
    roots = [str(tmp_path / x) for x in ("in", "trips", "daily", "malformed")]
    for _ in range(2):
        imports.import_delivered_files(spark, *roots)
        trips = read_trips(spark, roots[1]).collect()
        assert sorted(t.cab_type for t in trips) == ["fhv", "green", "yellow", "yellow"]
        assert [t.dispatching_base_num for t in trips if t.cab_type == "fhv"] == [' B0"1,']
        bad = spark.read.parquet(roots[3]).filter("malformed IS NOT NULL")
        assert {(r.source_file, r.malformed) for r in bad.collect()} == {
            ("yellow_tripdata_2016-01.csv", f"{yellow},9"), ("yellow_tripdata_2016-01.csv", "1,2"),
            ("fhv_tripdata_2016-02.csv", "B2")}
    fhv.write_text("h\nB2,2016-02-01 00:00:00,5\n")
    imports.import_delivered_files(spark, *roots)
    assert spark.read.parquet(roots[3]).filter("malformed IS NOT NULL AND cab_type = 'fhv'").count() == 0
    assert json.loads(read_trips(spark, roots[1]).filter("cab_type = 'fhv'").toJSON().first())["pickup_location_id"] == 5
