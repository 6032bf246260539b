"""Small hand-built inputs for the rules that the stored tables may not reach."""

import base64
import datetime as dt
import json

from pyspark.sql import functions as F

from fareline.operators import dashboard, market, normalize

GREEN_COLS = ["vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
              "rate_code_id", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
              "dropoff_latitude", "passenger_count", "trip_distance", "fare_amount", "extra",
              "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "total_amount", "payment_type",
              "trip_type", "junk1", "junk2", "source_file"]


def _green(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(GREEN_COLS, "")
        d["source_file"] = "green_tripdata_2016-01.csv"
        d.update(r)
        full.append(tuple(d[c] for c in GREEN_COLS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in GREEN_COLS))


def test_validity_rules(spark):
    # Made-up green feed rows for the test.
    ok = {"lpep_pickup_datetime": "2016-01-01 10:00:00", "lpep_dropoff_datetime": "2016-01-01 10:05:00",
          "pickup_longitude": "-73.9", "pickup_latitude": "40.7", "dropoff_longitude": "-73.8",
          "dropoff_latitude": "40.6"}
    rows = [
        dict(ok, vendor_id="keep"),
        dict(ok, vendor_id="zero", pickup_longitude=" 0 "),
        dict(ok, vendor_id="zero2", dropoff_latitude="0.0"),
        dict(ok, vendor_id="same", lpep_dropoff_datetime="2016-01-01 10:00:00"),
        dict(ok, vendor_id="notime", lpep_pickup_datetime=""),
        dict(ok, vendor_id="feb31", lpep_pickup_datetime="2016-02-31 10:00:00"),
        dict(ok, vendor_id="nullcoord", pickup_longitude=""),
        dict(ok, vendor_id="padded", lpep_pickup_datetime="  2016-01-01 09:00:00 "),
        dict(ok, vendor_id="tsep", lpep_pickup_datetime="2016-01-01T09:00:00"),
    ]
    raw = _green(spark, rows)
    assert normalize.normalize_green(raw).count() == 3
    q = normalize.invalid_trip_quarantine(
        spark.createDataFrame([], normalize_yellow_schema()), raw).collect()
    reasons = sorted(r.reason for r in q)
    assert reasons == ["bad_time", "bad_time", "bad_time", "not_after", "zero_coordinate",
                       "zero_coordinate"]


def normalize_yellow_schema():
    from fareline import schemas
    return schemas.with_source_file(schemas.YELLOW_CSV)


def test_fhv_zone_parsing(spark):
    # Made-up FHV rows for the test.
    from fareline import schemas
    df = spark.createDataFrame([("B1", "2016-01-01 00:00:00", z, "fhv_tripdata_2016-01.csv")
                                for z in ["132", "265", "", "x", " 7 ", "1.0"]],
                               schemas.with_source_file(schemas.FHV_CSV))
    got = [r.pickup_location_id for r in normalize.normalize_fhv(df).collect()]
    assert got == [132, 265, None, None, 7, None]


def test_carto_labels_and_change(spark):
    # Made-up shares for the test: zone 1 before/after the strike, zone 2
    # without post-strike rows, zone 3 with 286/114 and zone 4 at the threshold.
    rows = [("pre_strike", 1, 240, 60), ("post_strike", 1, 135, 65),
            ("pre_strike", 2, 240, 60), ("pre_strike", 3, 286, 114),
            ("pre_strike", 4, 200, 50), ("pre_strike", 5, 201, 50)]
    shares = spark.createDataFrame(
        [(e, z, u / (u + l), l / (u + l), u, l, u + l, 1) for e, z, u, l in rows],
        "era string, pickup_location_id int, uber_share double, lyft_share double, "
        "uber_trips bigint, lyft_trips bigint, total_trips bigint, days bigint")
    zones = spark.createDataFrame([(i, f"z{i}", "Queens") for i in range(1, 6)],
                                  "locationid int, zone string, borough string")
    got = {r.locationid: r for r in market.uber_vs_lyft_carto_data(shares, zones, 250).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert abs(got[1].lyft_share_change - 0.125) < 1e-12
    assert (got[1].lyft_share_change_pct, got[1].pre_strike_lyft_share_pct,
            got[1].post_strike_lyft_share_pct) == ("13%", "20%", "33%")
    assert abs(got[2].lyft_share_change + 0.2) < 1e-12
    assert got[2].lyft_share_change_pct == "-20%" and got[2].post_strike_lyft_share_pct is None
    assert got[3].pre_strike_lyft_share_pct == "29%"


def test_realtime_literal_mode_and_empty_cab_types(spark):
    # Made-up minute counts for the test.
    mc = spark.createDataFrame([("yellow", dt.datetime(2017, 6, 1, 0, 0), z, n)
                                for z, n in ((1, 2), (2, 2), (3, 5))],
                               "cab_type string, tpep_pickup_datetime timestamp, "
                               "pickup_location_id int, trips bigint")
    now = F.lit(dt.datetime(2017, 6, 1, 0, 5))
    assert [r.trips for r in dashboard.realtime_trend(mc, 10, now).collect()] == [9]
    assert sorted(r.trips for r in dashboard.realtime_trend(mc, 10, now, literal=True).collect()) == [4, 5]
    series = {r.cab_type: r.series for r in dashboard.minute_series(
        dashboard.realtime_trend(mc, 10, now)).collect()}
    assert series["green"] == [] and series["fhv"] == [] and len(series["yellow"]) == 1


def test_resolve_choice_first_type_wins(spark):
    # Made-up mixed values for the test.
    df = spark.createDataFrame([("7",), ("abc",), (None,)], "v string")
    got = [tuple(r.v) for r in normalize.resolve_choice(df, {"v": ["long", "string"]}).collect()]
    assert got == [(7, None), (None, "abc"), (None, None)]


def test_to_wgs84_origin(spark):
    from fareline.operators import zones
    df = spark.createDataFrame([(984250.0, 0.0)], "x double, y double")
    r = zones.to_wgs84(df, "x", "y").collect()[0]
    assert abs(r.lon + 74) < 1e-9 and abs(r.lat - 40.1666667) < 1e-7
