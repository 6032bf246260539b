import glob
import os


from fareline.plans import analysis, dashboards, report
from tests.compare import spark_rows


def test_offline_report_tables_and_exports(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    carto = report.offline_analysis(spark, sf001, out)
    assert spark_rows(carto) == spark_rows(analysis.uber_vs_lyft_carto_data(spark, sf001))
    for name, job in (("daily_trips_total", analysis.daily_trips_total),
                      ("uber_vs_lyft", analysis.uber_vs_lyft),
                      ("daily_manhattan_hub", analysis.daily_manhattan_hub)):
        stored = spark.read.parquet(os.path.join(out, "tables", name))
        assert spark_rows(stored) == spark_rows(job(spark, sf001)), name
    # exports are headered and ordered
    zones_csv = spark.read.option("header", True).csv(os.path.join(out, "exports", "zones_simple"))
    ids = [int(r.locationid) for r in zones_csv.collect()]
    assert ids == sorted(ids) and len(ids) == 265
    carto_csv = spark.read.option("header", True).csv(os.path.join(out, "exports", "uber_vs_lyft_carto_data"))
    assert [r.locationid for r in carto_csv.collect()] == [str(r.locationid) for r in carto.collect()]
    # a second run replaces, never appends
    report.offline_analysis(spark, sf001, out)
    again = spark.read.parquet(os.path.join(out, "tables", "daily_trips_total"))
    assert again.count() == analysis.daily_trips_total(spark, sf001).count()
    assert glob.glob(os.path.join(out, "exports", "daily_pickups_taxi", "*.csv"))


def test_carto_export_order(spark, sf001):
    # sf0.01 has no zone above the default 250 pre-strike trips; a lower
    # threshold exercises ordering and labels.
    rows = analysis.uber_vs_lyft_carto_data(spark, sf001, min_trips=3).collect()
    keys = [(r.lyft_share_change is not None, -(r.lyft_share_change or 0), r.locationid) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) > 0
    for r in rows:
        for share, label in ((r.pre_strike_lyft_share, r.pre_strike_lyft_share_pct),
                             (r.lyft_share_2016, r.lyft_share_2016_pct)):
            assert (share is None) == (label is None)
            if share is not None:
                assert abs(int(label[:-1]) - share * 100) <= 0.5 + 1e-9


def test_sql_endpoint_binds_parameters(spark, sf001):
    trend = "SELECT cab_type, date, SUM(trips) FROM daily WHERE date >= :start AND date < :end GROUP BY 1, 2"
    got = report.sql_query_endpoint(spark, sf001, trend)
    assert report.sql_query_endpoint(spark, sf001).count() == 7
    want = dashboards.daily_trend(spark, sf001, "2017-01-01", "2017-01-31")
    assert spark_rows(got) == spark_rows(want)
    minute = report.sql_query_endpoint(
        spark, sf001, "SELECT cab_type, SUM(trips) AS trips FROM `10min` WHERE cab_type = :c GROUP BY cab_type",
        {"c": "yellow"}).collect()
    assert len(minute) == 1 and minute[0].trips > 0
