import pytest

from fareline.plans import live
from tests.compare import assert_same, duck

CASES = [
    (live.parse_trip_events, live.PARSE_TRIP_EVENTS_SQL),
    (live.minute_counts, live.MINUTE_COUNTS_SQL),
    (live.stagger_counts, live.STAGGER_COUNTS_SQL),
    (live.realtime_trend, live.REALTIME_TREND_SQL),
    (live.stream_lateness_report, live.STREAM_LATENESS_REPORT_SQL),
    (live.operator_dashboard_view, live.OPERATOR_DASHBOARD_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, job.__name__)


def test_one_parse_writes_events_and_quarantine(spark, odd, scratch):
    events = live.parse_trip_events(spark, odd, f"{scratch}/events")
    both = spark.read.parquet(f"{scratch}/events")
    records = live.stream_records(spark, odd).select("shard_id", "sequence_number").distinct()
    assert events.count() + both.filter("NOT is_object").count() == records.count()
    assert both.filter("is_object AND payload IS NOT NULL").count() == 0
