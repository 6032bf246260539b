import pytest

from fareline.functions.geo import to_state_plane_py
from fareline.plans import geo
from tests.compare import assert_same, duck
from tests.geometry import brute_zone

CASES = [
    (geo.zone_shapes_wgs84, geo.ZONE_SHAPES_WGS84_SQL),
    (geo.zone_centres, geo.ZONE_CENTRES_SQL),
    (geo.zones_with_centres, geo.ZONES_WITH_CENTRES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, job.__name__)


def test_projection_origin_and_round_trip(spark):
    from pyspark.sql import functions as F
    from fareline.functions.geo import from_state_plane
    x, y = to_state_plane_py(-73.966, 40.78)
    df = spark.createDataFrame([(984250.0, 0.0), (x, y)], "x double, y double")
    lon, lat = from_state_plane(F.col("x"), F.col("y"))
    rows = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    assert abs(rows[0].lon + 74) < 1e-9 and abs(rows[0].lat - (40 + 10 / 60)) < 1e-9
    assert abs(rows[1].lon + 73.966) < 1e-8 and abs(rows[1].lat - 40.78) < 1e-8


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_assign_zones_equals_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    shapes = [(r.locationid, r.geometry) for r in geo.shapes(spark, root).collect()]
    got = geo.assign_zones(spark, root).collect()
    pings = duck(root).execute("SELECT count(*) FROM driver_pings").fetchall()[0][0]
    assert len(got) == pings
    checked = 0
    for r in got:
        if r.longitude is None or r.latitude is None:
            assert r.locationid is None
            continue
        x, y = to_state_plane_py(r.longitude, r.latitude)
        want, near = brute_zone(shapes, x, y)
        if near < 0.01:
            continue
        assert r.locationid == want, (r, want)
        checked += 1
    assert checked > 0


def test_edge_hole_and_parts(spark):
    from pyspark.sql import functions as F
    from fareline.functions.geo import from_state_plane
    from fareline.operators import zones
    # Made-up shapes for the test: a square with a square hole, and a
    # two-part zone.
    sq = "[[0,0],[0,100],[100,100],[100,0],[0,0]]"
    hole = "[[40,40],[60,40],[60,60],[40,60],[40,40]]"
    far = "[[1000,1000],[1000,1100],[1100,1100],[1100,1000],[1000,1000]]"
    shapes = spark.createDataFrame([
        (1, f'{{"type":"Polygon","coordinates":[{sq},{hole}]}}'),
        (2, f'{{"type":"MultiPolygon","coordinates":[[{far}],[[[200,0],[200,50],[250,50],[250,0],[200,0]]]]}}'),
    ], "locationid int, geometry string")
    base_x, base_y = 984250.0, 200000.0
    pts = [(10, 10, 1), (50, 50, None), (0, 50, None), (150, 50, None), (1050, 1050, 2),
           (220, 20, 2), (100, 100, None)]
    rows = []
    for px, py, want in pts:
        rows.append((base_x + px, base_y + py, want))
    df = spark.createDataFrame(rows, "x double, y double, want int")
    lon, lat = from_state_plane(F.col("x"), F.col("y"))
    df = df.select(lon.alias("longitude"), lat.alias("latitude"), "want", "x", "y")
    # shift the made-up shapes to the chosen base point
    import json
    shifted = []
    for r in shapes.collect():
        g = json.loads(r.geometry)
        polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
        polys = [[[[base_x + v[0], base_y + v[1]] for v in ring] for ring in p] for p in polys]
        shifted.append((r.locationid, json.dumps({"type": "MultiPolygon", "coordinates": polys})))
    sh = spark.createDataFrame(shifted, "locationid int, geometry string")
    out = zones.assign_zones(df, sh, out="locationid").collect()
    for r in out:
        assert r.locationid == r.want, r


def test_read_zone_shapes_drops_bookkeeping(spark, sf001):
    from fareline.sources.tables import read_zone_shapes, table_path
    df = read_zone_shapes(spark, table_path(sf001, "zone_shapes"))
    assert df.columns == ["zone", "locationid", "borough", "polygons"]
    assert df.filter("polygons IS NULL").count() == 0


def test_fill_trip_zones_equals_brute_force(spark, sf0001):
    from pyspark.sql import functions as F
    from fareline.operators import zones as zops
    from fareline.plans.common import canonical
    shapes = [(r.locationid, r.geometry) for r in geo.shapes(spark, sf0001).collect()]
    trips = canonical(spark, sf0001)
    filled = zops.fill_trip_zones(trips, geo.shapes(spark, sf0001))
    assert filled.count() == trips.count()
    fhv_before = trips.filter("cab_type = 'fhv'").select("pickup_location_id").collect()
    fhv_after = filled.filter("cab_type = 'fhv'").select("pickup_location_id").collect()
    assert sorted(r[0] or -1 for r in fhv_before) == sorted(r[0] or -1 for r in fhv_after)
    checked = 0
    for r in filled.filter(F.col("cab_type") != "fhv").collect():
        for lon, lat, got in ((r.pickup_longitude, r.pickup_latitude, r.pickup_location_id),
                              (r.dropoff_longitude, r.dropoff_latitude, r.dropoff_location_id)):
            if lon is None or lat is None or lon == 0 or lat == 0:
                assert got is None
                continue
            want, near = brute_zone(shapes, *to_state_plane_py(lon, lat))
            if near >= 0.01:
                assert got == want, (r, want)
                checked += 1
    assert checked > 0


def test_hourly_demand_by_borough_sums_to_trips(spark, sf0001):
    from fareline.plans.common import canonical
    total = geo.hourly_demand_by_borough(spark, sf0001).groupBy().sum("trips").first()[0]
    assert total == canonical(spark, sf0001).count()


def test_zone_pair_flows_law(spark, sf0001):
    from pyspark.sql import functions as F
    from fareline.operators import zones as zops
    from fareline.plans.common import canonical
    filled = zops.fill_trip_zones(canonical(spark, sf0001), geo.shapes(spark, sf0001))
    want = filled.filter(F.col("pickup_location_id").isNotNull()
                         & F.col("dropoff_location_id").isNotNull()
                         & F.col("tpep_pickup_datetime").isNotNull()).count()
    flows = geo.zone_pair_flows(spark, sf0001)
    assert flows.groupBy().sum("trips").first()[0] == want
    assert flows.filter("trips <= 0").count() == 0


def test_driver_supply_equals_brute_force(spark, sf001):
    import datetime as dt
    placed = geo.assign_zones(spark, sf001).filter("status = 'available'").collect()
    want = {}
    for r in placed:
        ts = r.ping_ts.replace(tzinfo=None)
        slot = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        want.setdefault((r.locationid, slot), set()).add(r.driver_id)
    got = {(r.locationid, r.slot_start.replace(tzinfo=None)): r.drivers
           for r in geo.driver_supply_by_zone(spark, sf001).collect()}
    assert got == {k: len(v) for k, v in want.items()}
    assert isinstance(next(iter(got))[1], dt.datetime)
