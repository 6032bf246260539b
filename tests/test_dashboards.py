import pytest

from fareline import schemas
from fareline.plans import dashboards as d
from fareline.plans import imports, live, report
from tests.compare import assert_same, duck

CASES = [
    (d.daily_trend, d.DAILY_TREND_SQL),
    (d.daily_by_location, d.DAILY_BY_LOCATION_SQL),
    (d.borough_totals, d.BOROUGH_TOTALS_SQL),
    (d.trend_series, d.TREND_SERIES_SQL),
    (d.analyst_dashboard_view, d.ANALYST_DASHBOARD_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, job.__name__)


@pytest.mark.parametrize("job", [c[0] for c in CASES] + [report.sql_query_endpoint], ids=lambda job: job.__name__)
def test_charts_read_no_raw_feed(spark, sf001, job):
    read = job(spark, sf001).inputFiles()
    assert read and not [f for f in read if "_raw" in f or "stream" in f]


def test_charts_follow_imports_and_changed_tables(spark, tmp_path):
    """Made-up FHV trips: one day, then two in the same table, and an import of the second."""
    for name, layout in schemas.FEED_LAYOUTS.items():
        spark.createDataFrame([], schemas.with_source_file(layout)).write.parquet(f"{tmp_path}/{name}_trips_raw.parquet")
    for day in ("2017-01-03", "2017-01-04"):
        rows = spark.createDataFrame([("B1", f"{day} 10:00:00", "7", "fhv_tripdata_2017-01.csv")],
                                     schemas.with_source_file(schemas.FEED_LAYOUTS["fhv"]))
        rows.write.mode("append").parquet(f"{tmp_path}/fhv_trips_raw.parquet")
        found = [(str(r.date), r.trips) for r in d.daily_trend(spark, str(tmp_path)).orderBy("date").collect()]
        assert found == [("2017-01-03", 1), ("2017-01-04", 1)][:len(found)] and found[-1][0] == day
    imports.import_feed(spark, "fhv", rows, f"{tmp_path}/trips", f"{tmp_path}/daily")
    chart = d.daily_trend(spark, str(tmp_path), "2017-01-04", rollup=f"{tmp_path}/daily")
    assert [(str(r.date), r.trips) for r in chart.collect()] == [("2017-01-04", 1)]
    assert all(f"{tmp_path}/daily/" in f for f in chart.inputFiles())


def test_operator_view_has_three_rows_in_order(spark, sf001):
    rows = live.operator_dashboard_view(spark, sf001).collect()
    assert sorted(r.cab_type for r in rows) == ["fhv", "green", "yellow"]
    for r in rows:
        ms = [p.epoch_ms for p in r.series]
        assert ms == sorted(ms)
    trend = live.realtime_trend(spark, sf001).collect()
    assert sum(len(r.series) for r in rows) == sum(
        1 for t in trend if t.cab_type in ("yellow", "green", "fhv"))
