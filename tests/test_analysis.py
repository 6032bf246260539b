import pytest

from fareline.plans import analysis as a
from tests.compare import assert_same, duck

CASES = [
    (a.daily_with_locations, a.DAILY_WITH_LOCATIONS_SQL),
    (a.daily_trips_total, a.DAILY_TRIPS_TOTAL_SQL),
    (a.daily_manhattan, a.DAILY_MANHATTAN_SQL),
    (a.daily_manhattan_hub, a.DAILY_MANHATTAN_HUB_SQL),
    (a.daily_airports, a.DAILY_AIRPORTS_SQL),
    (a.daily_outer_boroughs_ex_airports, a.DAILY_OUTER_BOROUGHS_EX_AIRPORTS_SQL),
    (a.daily_geo_series, a.DAILY_GEO_SERIES_SQL),
    (a.fhv_trips_with_base, a.FHV_TRIPS_WITH_BASE_SQL),
    (a.unknown_fhv_bases, a.UNKNOWN_FHV_BASES_SQL),
    (a.fhv_company_share_monthly, a.FHV_COMPANY_SHARE_MONTHLY_SQL),
    (a.jfk_hourly_pickups_fhv, a.JFK_HOURLY_PICKUPS_FHV_SQL),
    (a.zones_simple, a.ZONES_SIMPLE_SQL),
    (a.daily_trips_by_borough, a.DAILY_TRIPS_BY_BOROUGH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, job.__name__)
