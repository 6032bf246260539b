"""Zone geometry: reprojection, centres and point-in-zone assignment.

Shapes arrive as GeoJSON text in New York state-plane feet.  They are parsed
into ``array<polygon<ring<vertex[x, y]>>>`` columns and processed with
higher-order functions, so every step stays a JVM-side expression.

Point-in-zone is a spatial join.  Spark has no spatial predicate, so polygon
parts are indexed by a square grid in feet: each part is listed under every
cell its bounding box touches, and the cells are grouped into one row per cell
holding that cell's candidate parts.  A point then finds its candidates by an
equi-join on its own cell (a left join, so points outside every shape stay)
and tests them exactly with an even-odd ray cast over all rings of a part,
which handles holes; points on an edge are excluded.  Cells that no edge
crosses are classified once when the index is built, so most points are
placed by the lookup alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.geo import from_state_plane, to_state_plane
from fareline.operators.dims import broadcast_if_small
from fareline.session import durable

POLYGON = "struct<type: string, coordinates: array<array<array<double>>>>"
MULTIPOLYGON = "struct<type: string, coordinates: array<array<array<array<double>>>>>"
# Grid cell edge (feet) of the shape index.
GRID_FT = 2000.0
# Points closer than this (feet) to an edge count as on the edge.
EDGE_EPS_FT = 1e-6


def polygons(geometry: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text as a list of polygons."""
    kind = F.from_json(geometry, "struct<type: string>")["type"]
    single = F.from_json(geometry, POLYGON)["coordinates"]
    multi = F.from_json(geometry, MULTIPOLYGON)["coordinates"]
    return F.when(kind == "Polygon", F.array(single)).when(kind == "MultiPolygon", multi)


def _map_vertices(polys: Column, fn) -> Column:
    return F.transform(polys, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, fn)))


def shapes_to_wgs84(shapes: DataFrame) -> DataFrame:
    """Every zone shape with its vertices converted from feet to degrees."""
    def to_deg(v: Column) -> Column:
        lon, lat = from_state_plane(v[0], v[1])
        return F.array(lon, lat)

    return shapes.select("objectid", "locationid", "zone", "borough",
                         _map_vertices(polygons(F.col("geometry")), to_deg).alias("polygons"))


def to_wgs84(df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add degree columns ``lon``/``lat`` for state-plane feet columns ``x``/``y``."""
    lon_c, lat_c = from_state_plane(F.col(x), F.col(y))
    return df.withColumn(lon, lon_c).withColumn(lat, lat_c)


def _vertices(polys: Column) -> Column:
    return F.flatten(F.flatten(polys))


def zone_centres(shapes: DataFrame) -> DataFrame:
    """Midpoint of each zone's bounding box in feet (over all its rows and
    parts; holes change nothing), and that point in degrees."""
    verts = _vertices(polygons(F.col("geometry")))
    per_row = shapes.select(
        "locationid",
        F.array_min(F.transform(verts, lambda v: v[0])).alias("minx"),
        F.array_max(F.transform(verts, lambda v: v[0])).alias("maxx"),
        F.array_min(F.transform(verts, lambda v: v[1])).alias("miny"),
        F.array_max(F.transform(verts, lambda v: v[1])).alias("maxy"))
    box = per_row.groupBy("locationid").agg(
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"))
    x = (F.col("minx") + F.col("maxx")) / 2
    y = (F.col("miny") + F.col("maxy")) / 2
    lon, lat = from_state_plane(x, y)
    return box.select("locationid", x.alias("x_ft"), y.alias("y_ft"),
                      lon.alias("centre_lon"), lat.alias("centre_lat"))


def zones_with_centres(zones: DataFrame, centres: DataFrame) -> DataFrame:
    """The zone dimension with each zone's centre; zones without shape get NULL."""
    return (zones.join(centres.select("locationid", "centre_lon", "centre_lat"),
                       "locationid", "left")
            .select("locationid", "borough", "zone", "service_zone", "centre_lon", "centre_lat"))


def _part_edges(rings: Column) -> Column:
    """Every edge of every ring of a part as ``struct<x1, y1, x2, y2>``."""
    return F.flatten(F.transform(rings, lambda ring: F.transform(
        F.sequence(F.lit(0), F.size(ring) - 2),
        lambda i: F.struct(ring[i][0].alias("x1"), ring[i][1].alias("y1"),
                           ring[i + 1][0].alias("x2"), ring[i + 1][1].alias("y2")))))


def shape_parts(shapes: DataFrame) -> DataFrame:
    """One row per polygon part: zone id, its edges and bounding box in feet."""
    parts = shapes.select("locationid", F.explode(polygons(F.col("geometry"))).alias("rings"))
    verts = F.flatten(F.col("rings"))
    return parts.select(
        "locationid", _part_edges(F.col("rings")).alias("edges"),
        F.array_min(F.transform(verts, lambda v: v[0])).alias("minx"),
        F.array_max(F.transform(verts, lambda v: v[0])).alias("maxx"),
        F.array_min(F.transform(verts, lambda v: v[1])).alias("miny"),
        F.array_max(F.transform(verts, lambda v: v[1])).alias("maxy"))


def _cell(v: Column, grid: float) -> Column:
    return F.floor(v / grid).cast("long")


def _touches_box(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Edge ``e`` meets the closed box [x0, x1] x [y0, y1] (separating axes:
    the two box axes and the edge's normal)."""
    overlap = ((F.least(e["x1"], e["x2"]) <= x1) & (F.greatest(e["x1"], e["x2"]) >= x0)
               & (F.least(e["y1"], e["y2"]) <= y1) & (F.greatest(e["y1"], e["y2"]) >= y0))
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]

    def side(px: Column, py: Column) -> Column:
        return dx * (py - e["y1"]) - dy * (px - e["x1"])

    corners = [side(x0, y0), side(x1, y0), side(x0, y1), side(x1, y1)]
    all_pos = corners[0] > 0
    all_neg = corners[0] < 0
    for c in corners[1:]:
        all_pos = all_pos & (c > 0)
        all_neg = all_neg & (c < 0)
    return overlap & ~all_pos & ~all_neg


def shape_index(shapes: DataFrame, grid_ft: float = GRID_FT) -> DataFrame:
    """Grid index: one row per cell touched by any part's bounding box.

    A cell that no edge of a part meets (the closed cell, with a margin of the
    edge tolerance) lies wholly inside or wholly outside that part, which one
    ray cast from the cell centre decides once, here: ``inside_ids`` lists the
    zones whose part covers the cell, so a point in it needs no test at all.
    Parts whose edges cross the cell go to ``cands`` with only the edges whose
    y-range meets the cell's horizontal band: a ray cast from a point in the
    band can cross no other edge and no other edge can pass within the edge
    tolerance of it, so the containment test stays exact with a fraction of
    the edges.
    """
    parts = shape_parts(shapes)
    cells = (parts
             .withColumn("cx", F.explode(F.sequence(_cell(F.col("minx"), grid_ft),
                                                    _cell(F.col("maxx"), grid_ft))))
             .withColumn("cy", F.explode(F.sequence(_cell(F.col("miny"), grid_ft),
                                                    _cell(F.col("maxy"), grid_ft)))))
    margin = 10 * EDGE_EPS_FT
    x0 = F.col("cx") * grid_ft - margin
    x1 = (F.col("cx") + 1) * grid_ft + margin
    y0 = F.col("cy") * grid_ft - margin
    y1 = (F.col("cy") + 1) * grid_ft + margin
    crossed = F.exists("edges", lambda e: _touches_box(e, x0, y0, x1, y1))
    centre_x = (F.col("cx") + 0.5) * grid_ft
    centre_y = (F.col("cy") + 0.5) * grid_ft
    classified = (cells.withColumn("crossed", crossed)
                  .withColumn("covers", ~F.col("crossed") & (F.aggregate(
                      "edges", F.lit(0), lambda n, e: n + F.when(
                          _crosses(e, centre_x, centre_y), 1).otherwise(0)) % 2 == 1))
                  .filter(F.col("crossed") | F.col("covers")))
    banded = classified.withColumn("edges", F.filter(
        "edges", lambda e: (F.least(e["y1"], e["y2"]) <= y1) & (F.greatest(e["y1"], e["y2"]) >= y0)))
    return banded.groupBy("cx", "cy").agg(
        F.collect_list(F.when(F.col("covers"), F.col("locationid"))).alias("inside_ids"),
        F.collect_list(F.when(F.col("crossed"), F.struct(
            "locationid", "minx", "maxx", "miny", "maxy", "edges"))).alias("cands"))


def _crosses(e: Column, px: Column, py: Column) -> Column:
    """The rightward horizontal ray from the point crosses edge ``e``."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    cross_x = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return F.when(straddles, px < cross_x).otherwise(F.lit(False))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    """The point lies on edge ``e`` (within the edge tolerance)."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    cross = dx * (py - e["y1"]) - dy * (px - e["x1"])
    dot = (px - e["x1"]) * dx + (py - e["y1"]) * dy
    return ((F.abs(cross) <= F.lit(EDGE_EPS_FT) * F.sqrt(len2))
            & (dot >= -EDGE_EPS_FT) & (dot <= len2 + EDGE_EPS_FT))


def strictly_contains(edges: Column, px: Column, py: Column) -> Column:
    """True when the point is inside the part: an odd number of ray crossings
    over the edges of all its rings (outer ring and holes, even-odd rule) and
    on none of them.  The edge test runs only for points the crossing count
    puts inside, rarely more than one candidate per point."""
    crossings = F.aggregate(edges, F.lit(0),
                            lambda n, e: n + F.when(_crosses(e, px, py), 1).otherwise(0))
    touches = F.exists(edges, lambda e: _on_edge(e, px, py))
    return F.when(crossings % 2 == 1, ~touches).otherwise(F.lit(False))


def zone_of(inside_ids: Column, cands: Column, px: Column, py: Column) -> Column:
    """Smallest zone id among the parts covering the point's cell and the
    candidate parts strictly containing the point."""
    inside = F.filter(cands, lambda c: (c["minx"] < px) & (px < c["maxx"])
                      & (c["miny"] < py) & (py < c["maxy"])
                      & strictly_contains(c["edges"], px, py))
    hits = F.transform(inside, lambda c: c["locationid"])
    return F.array_min(F.concat(F.coalesce(inside_ids, F.array().cast("array<int>")),
                                F.coalesce(hits, F.array().cast("array<int>"))))


def assign_zone(points: DataFrame, index: DataFrame, lon: str, lat: str, out: str,
                grid_ft: float = GRID_FT) -> DataFrame:
    """Add column ``out``: the zone containing (lon, lat), NULL outside every
    zone, on an edge or without coordinates.  Every input row is kept.

    The cell index is broadcast after a row-count check; the point side is
    never shuffled when it is.
    """
    x, y = to_state_plane(F.col(lon), F.col(lat))
    tag = f"_{out}"
    pts = (points.withColumn(f"{tag}_x", x).withColumn(f"{tag}_y", y)
           .withColumn(f"{tag}_cx", _cell(F.col(f"{tag}_x"), grid_ft))
           .withColumn(f"{tag}_cy", _cell(F.col(f"{tag}_y"), grid_ft)))
    idx = broadcast_if_small(index.select(F.col("cx").alias(f"{tag}_cx"),
                                          F.col("cy").alias(f"{tag}_cy"),
                                          F.col("inside_ids").alias(f"{tag}_ids"),
                                          F.col("cands").alias(f"{tag}_cands")))
    joined = pts.join(idx, [f"{tag}_cx", f"{tag}_cy"], "left")
    zone = F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(),
                  zone_of(F.col(f"{tag}_ids"), F.col(f"{tag}_cands"),
                          F.col(f"{tag}_x"), F.col(f"{tag}_y")))
    return (joined.withColumn(out, zone.cast("int"))
            .drop(f"{tag}_x", f"{tag}_y", f"{tag}_cx", f"{tag}_cy", f"{tag}_ids",
                  f"{tag}_cands"))


def assign_zones(points: DataFrame, shapes: DataFrame, lon: str = "longitude",
                 lat: str = "latitude", out: str = "locationid") -> DataFrame:
    """Each point with the id of the zone whose shape strictly contains it."""
    return assign_zone(points, durable(shape_index(shapes)), lon, lat, out)


def fill_trip_zones(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Taxi trips with pickup and dropoff zone ids filled from coordinates.

    FHV rows keep their reported zone; taxi points with a NULL or zero
    coordinate get NULL.
    """
    index = durable(shape_index(shapes))
    cols = trips.columns
    c = F.col
    usable = {
        "p": c("pickup_longitude").isNotNull() & c("pickup_latitude").isNotNull()
        & (c("pickup_longitude") != 0) & (c("pickup_latitude") != 0),
        "d": c("dropoff_longitude").isNotNull() & c("dropoff_latitude").isNotNull()
        & (c("dropoff_longitude") != 0) & (c("dropoff_latitude") != 0),
    }
    taxi = c("cab_type").isin("yellow", "green")
    out = assign_zone(trips, index, "pickup_longitude", "pickup_latitude", "_pz")
    out = assign_zone(out, index, "dropoff_longitude", "dropoff_latitude", "_dz")
    return out.select(*[
        F.when(taxi, F.when(usable["p"], c("_pz"))).otherwise(c(n)).cast("int").alias(n)
        if n == "pickup_location_id" else
        F.when(taxi, F.when(usable["d"], c("_dz"))).otherwise(c(n)).cast("int").alias(n)
        if n == "dropoff_location_id" else c(n)
        for n in cols])


def zone_pair_flows(filled_trips: DataFrame) -> DataFrame:
    """Trips per pickup month and (pickup zone, dropoff zone) after zones are
    filled, for origin-destination maps.  Rows without both zones and a pickup
    time are left out."""
    return (filled_trips.filter(F.col("pickup_location_id").isNotNull()
                                & F.col("dropoff_location_id").isNotNull()
                                & F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(F.trunc("tpep_pickup_datetime", "month").alias("month"),
                     "pickup_location_id", "dropoff_location_id")
            .agg(F.count(F.lit(1)).alias("trips")))


def driver_supply(placed_pings: DataFrame, minutes: int = 10,
                  status: str = "available") -> DataFrame:
    """Distinct drivers reporting ``status`` per zone and time slot.

    Pings are first reduced to distinct (zone, slot, driver) triples, a
    partial aggregation that collapses repeated pings of a busy driver before
    the shuffle; the second level counts drivers.  Pings outside every zone
    form a NULL-zone group.
    """
    slot = F.window("ping_ts", f"{minutes} minutes")["start"].alias("slot_start")
    triples = (placed_pings.filter(F.col("status") == status)
               .groupBy("locationid", slot, "driver_id").agg(F.count(F.lit(1)).alias("pings")))
    return (triples.groupBy("locationid", "slot_start")
            .agg(F.count(F.lit(1)).alias("drivers"), F.sum("pings").alias("pings")))
