import pytest

from fareline.plans import trips
from tests.compare import assert_same, duck

CASES = [
    (trips.canonical_trips, trips.CANONICAL_TRIPS_SQL),
    (trips.daily_pickups_taxi, trips.DAILY_PICKUPS_TAXI_SQL),
    (trips.hourly_pickups_taxi, trips.HOURLY_PICKUPS_TAXI_SQL),
    (trips.daily_rollup_by_load, trips.DAILY_ROLLUP_BY_LOAD_SQL),
    (trips.invalid_trip_quarantine, trips.INVALID_TRIP_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, job.__name__)
