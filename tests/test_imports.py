import os

from pyspark.sql import functions as F

from fareline.plans import catalog, imports, trips
from fareline.plans.common import raw
from fareline.sources.writers import read_trips


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_import_jobs_equal_canonical(spark, sf001):
    canon = trips.canonical_trips(spark, sf001)
    for feed, job in (("yellow", imports.import_yellow_feed), ("green", imports.import_green_feed),
                      ("fhv", imports.import_fhv_feed)):
        got = job(spark, sf001)
        want = canon.filter(F.col("cab_type") == feed)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reload_and_order_do_not_change_table(spark, sf001, scratch):
    feed_raw = raw(spark, sf001, "green")
    months = sorted(m for m in imports.loaded_months(feed_raw) if m)
    a_trips, a_daily = os.path.join(scratch, "a_t"), os.path.join(scratch, "a_d")
    b_trips, b_daily = os.path.join(scratch, "b_t"), os.path.join(scratch, "b_d")
    for m in months:
        imports.import_feed(spark, "green", feed_raw, a_trips, a_daily, [m])
    for m in reversed(months):
        imports.import_feed(spark, "green", feed_raw, b_trips, b_daily, [m])
    imports.import_feed(spark, "green", feed_raw, b_trips, b_daily, [months[0]])
    assert _rows(read_trips(spark, a_trips)) == _rows(read_trips(spark, b_trips))
    assert _rows(spark.read.parquet(a_daily)) == _rows(spark.read.parquet(b_daily))
    # the per-load rollup sums to the daily pickups of the feed
    daily = trips.daily_pickups_taxi(spark, sf001).filter(F.col("cab_type") == "green")
    by_load = spark.read.parquet(a_daily).groupBy("date", "pickup_location_id").agg(
        F.sum("trips").alias("trips"))
    assert _rows(by_load) == _rows(daily.select("date", "pickup_location_id", "trips"))


def test_register_trip_tables(spark, sf001):
    cols = catalog.register_trip_tables(spark, sf001)
    rows = cols.collect()
    by = {}
    for r in rows:
        by.setdefault(r.table_name, []).append(r)
    assert [r.column_name for r in by["yellow_feed"]][:2] == ["vendorid", "tpep_pickup_datetime"]
    assert len(by["yellow_feed"]) == 19 and len(by["green_feed"]) == 22 and len(by["fhv_feed"]) == 3
    t = by["trips"]
    assert [r.column_name for r in t][-2:] == ["cab_type", "source_month"]
    assert [r.is_partition for r in t][-2:] == [True, True] and len(t) == 26
    assert {r.data_type for r in t} <= {"string", "tinyint", "timestamp", "int", "double"}
    assert spark.table("yellow_feed").count() == raw(spark, sf001, "yellow").count()
    assert spark.table("trips").count() == trips.canonical_trips(spark, sf001).count()


def test_delivered_month_with_only_a_header_ends_empty(spark, tmp_path):
    """Made-up FHV file, sent again without a row."""
    args = [str(tmp_path / x) for x in ("landing", "trips", "daily", "malformed")]
    for feed in imports.FEEDS:
        (tmp_path / "landing" / feed).mkdir(parents=True)
    file = tmp_path / "landing" / "fhv" / "fhv_tripdata_2016-01.csv"
    for lines, left in ((["B1,2016-01-05 10:00:00,7"], 1), ([], 0)):
        file.write_text("\n".join(["base,time,zone", *lines]) + "\n")
        imports.import_delivered_files(spark, *args)
        assert read_trips(spark, args[1]).count() == left == (spark.read.parquet(args[2]).agg(F.sum("trips")).first()[0] or 0)
