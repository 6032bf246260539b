"""Plain-Python geometry used as a brute-force check of the Spark jobs."""

from __future__ import annotations

import json
import math


def polygons(geometry: str):
    g = json.loads(geometry)
    return [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]


def seg_dist(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / l2))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def part_state(rings, px, py):
    """(inside by even-odd, distance to the nearest edge)."""
    inside = False
    best = math.inf
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                inside = not inside
            best = min(best, seg_dist(px, py, x1, y1, x2, y2))
    return inside, best


def brute_zone(shapes, px, py):
    """(zone id or None, nearest-edge distance over the shapes considered)."""
    hits, near = [], math.inf
    for loc, geometry in shapes:
        for rings in polygons(geometry):
            inside, d = part_state(rings, px, py)
            near = min(near, d)
            if inside and d > 0:
                hits.append(loc)
    return (min(hits) if hits else None), near
