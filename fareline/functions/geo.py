"""Geodesy as column expressions: great-circle distance and the New York
state-plane projection (Lambert conformal conic, Long Island zone)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius (km) of the great-circle distance used by the radius search.
EARTH_RADIUS_KM = 6372.797560856
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def lon_half_width_deg(lat: Column, radius_km: float) -> Column:
    """Half-width in longitude degrees of the box that holds a radius circle.

    NULL when the circle reaches a pole, in which case every longitude counts.
    """
    s = math.sin(radius_km / EARTH_RADIUS_KM) / F.cos(F.radians(lat))
    return F.when(F.abs(s) < 1, F.degrees(F.asin(s)))


# New York Long Island state plane (US survey feet): standard parallels
# 40 deg 40', 41 deg 02', origin 40 deg 10' N 74 deg W, false easting 300,000 m,
# false northing 0, on the GRS80 ellipsoid.
LCC_PARALLEL_1 = 40 + 40 / 60
LCC_PARALLEL_2 = 41 + 2 / 60
LCC_ORIGIN_LAT = 40 + 10 / 60
LCC_ORIGIN_LON = -74.0
LCC_FALSE_EASTING_M = 300000.0
LCC_FALSE_NORTHING_M = 0.0
ELLIPSOID_A = 6378137.0
ELLIPSOID_INV_F = 298.257222101
US_FOOT_M = 1200 / 3937


class _Lcc:
    """Constants of the ellipsoidal Lambert conformal conic (Snyder 1987, ch. 15)."""

    def __init__(self) -> None:
        f = 1 / ELLIPSOID_INV_F
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        p1, p2, p0 = (math.radians(x) for x in (LCC_PARALLEL_1, LCC_PARALLEL_2, LCC_ORIGIN_LAT))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.F = m1 / (self.n * t1 ** self.n)
        self.rho0 = ELLIPSOID_A * self.F * t0 ** self.n
        self.lon0 = math.radians(LCC_ORIGIN_LON)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)


LCC = _Lcc()


def to_state_plane(lon: Column, lat: Column) -> tuple[Column, Column]:
    """(x, y) in US survey feet of a point given in degrees."""
    c = LCC
    phi = F.radians(lat)
    es = F.lit(c.e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), c.e / 2)
    rho = F.lit(ELLIPSOID_A * c.F) * F.pow(t, c.n)
    theta = F.lit(c.n) * (F.radians(lon) - F.lit(c.lon0))
    x_m = F.lit(LCC_FALSE_EASTING_M) + rho * F.sin(theta)
    y_m = F.lit(LCC_FALSE_NORTHING_M + c.rho0) - rho * F.cos(theta)
    return x_m / US_FOOT_M, y_m / US_FOOT_M


def _inverse_series() -> tuple[float, float, float, float]:
    e2 = LCC.e2
    e4, e6, e8 = e2 * e2, e2 ** 3, e2 ** 4
    return (e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
            7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
            7 * e6 / 120 + 81 * e8 / 1120,
            4279 * e8 / 161280)


def from_state_plane(x_ft: Column, y_ft: Column) -> tuple[Column, Column]:
    """(lon, lat) in degrees of a point in US survey feet.

    Closed form: the conformal latitude is inverted with Snyder's series
    (eq. 3-5), so no iteration is needed.
    """
    c = LCC
    dx = x_ft * US_FOOT_M - LCC_FALSE_EASTING_M
    dy = F.lit(c.rho0) - (y_ft * US_FOOT_M - LCC_FALSE_NORTHING_M)
    rho = F.sqrt(dx * dx + dy * dy)
    if c.n < 0:
        rho = -rho
    t = F.pow(rho / (ELLIPSOID_A * c.F), 1 / c.n)
    theta = F.atan2(dx, dy)
    lon = F.degrees(theta / c.n + c.lon0)
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    a2, a4, a6, a8 = _inverse_series()
    phi = (chi + a2 * F.sin(2 * chi) + a4 * F.sin(4 * chi) + a6 * F.sin(6 * chi)
           + a8 * F.sin(8 * chi))
    return lon, F.degrees(phi)


def to_state_plane_py(lon: float, lat: float) -> tuple[float, float]:
    """Plain-Python forward projection, for tests and small checks."""
    c = LCC
    phi = math.radians(lat)
    es = c.e * math.sin(phi)
    t = math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (c.e / 2)
    rho = ELLIPSOID_A * c.F * t ** c.n
    theta = c.n * (math.radians(lon) - c.lon0)
    return ((LCC_FALSE_EASTING_M + rho * math.sin(theta)) / US_FOOT_M,
            (LCC_FALSE_NORTHING_M + c.rho0 - rho * math.cos(theta)) / US_FOOT_M)
