"""Coordinate reference systems: EPSG:4326, EPSG:3857 and WGS 84 / UTM north zones.

Conversions are closed-form Column expressions applied to each vertex, so a
reprojection is one projection over the table.  UTM uses the Krüger series for
the transverse Mercator projection (Karney 2011, "Transverse Mercator with an
accuracy of a few nanometers"), to third order in the third flattening, which
is far below a millimetre inside a zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from vectorlake.functions.geometry import is_finite, map_vertices, point

WEB_MERCATOR_RADIUS = 6378137.0
MAX_MERCATOR_LAT = 85.05112878

# WGS 84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

GEOGRAPHIC = {4326}
PROJECTED = {3857} | {32600 + z for z in range(1, 61)}
SUPPORTED_SRIDS = GEOGRAPHIC | PROJECTED


def _utm_constants():
    n = WGS84_F / (2 - WGS84_F)
    big_a = WGS84_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5,
             61 * n ** 3 / 240)
    beta = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96,
            n ** 2 / 48 + n ** 3 / 15,
            17 * n ** 3 / 480)
    delta = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5,
             56 * n ** 3 / 15)
    return n, big_a, alpha, beta, delta


_N, _A, _ALPHA, _BETA, _DELTA = _utm_constants()


def mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    lon = F.degrees(x / WEB_MERCATOR_RADIUS)
    lat = F.degrees(2 * F.atan(F.exp(y / WEB_MERCATOR_RADIUS)) - math.pi / 2)
    return lon, lat


def lonlat_to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    clamped = F.greatest(F.least(lat, F.lit(MAX_MERCATOR_LAT)), F.lit(-MAX_MERCATOR_LAT))
    x = F.radians(lon) * WEB_MERCATOR_RADIUS
    y = F.log(F.tan(F.lit(math.pi / 4) + F.radians(clamped) / 2)) * WEB_MERCATOR_RADIUS
    return x, y


def utm_to_lonlat(easting: Column, northing: Column, central_lon: Column) -> tuple[Column, Column]:
    """Inverse transverse Mercator for a northern UTM zone with the given central meridian."""
    xi = northing / (UTM_K0 * _A)
    eta = (easting - UTM_FALSE_EASTING) / (UTM_K0 * _A)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + d * F.sin(2 * j * chi)
    lon = central_lon + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    return lon, F.degrees(phi)


def lonlat_to_utm(lon: float, lat: float, zone: int) -> tuple[float, float]:
    """Forward transverse Mercator (plain Python), used to build test inputs."""
    n = _N
    lam = math.radians(lon - (zone * 6 - 183))
    phi = math.radians(lat)
    t = math.sinh(math.atanh(math.sin(phi)) - 2 * math.sqrt(n) / (1 + n) * math.atanh(2 * math.sqrt(n) / (1 + n) * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    e = eta_p
    x = xi_p
    for j, a in enumerate(_ALPHA, start=1):
        e += a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
        x += a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
    return UTM_FALSE_EASTING + UTM_K0 * _A * e, UTM_K0 * _A * x


def _guarded(v: Column, fx: Column, fy: Column) -> Column:
    ok = F.coalesce(is_finite(v["x"]) & is_finite(v["y"]), F.lit(False))
    return point(F.when(ok, fx).otherwise(v["x"]), F.when(ok, fy).otherwise(v["y"]), v["z"])


def to_lonlat(g: Column, srid: Column) -> Column:
    """Bring a geometry from ``srid`` to EPSG:4326.

    4326 and NULL leave coordinates alone; 3857 and the UTM north zones
    (32601 to 32660) are converted; any other srid raises an error.
    Non-finite vertices are kept as they are.
    """
    def merc(v):
        lon, lat = mercator_to_lonlat(v["x"], v["y"])
        return _guarded(v, lon, lat)

    central_lon = ((srid - 32600) * 6 - 183).cast("double")

    def utm(v):
        lon, lat = utm_to_lonlat(v["x"], v["y"], central_lon)
        return _guarded(v, lon, lat)

    return (F.when(srid.isNull() | (srid == 4326) | g.isNull(), g)
            .when(srid == 3857, map_vertices(g, merc))
            .when((srid > 32600) & (srid <= 32660), map_vertices(g, utm))
            .otherwise(_unsupported(srid, g)))


def _unsupported(srid: Column, g: Column) -> Column:
    # raise_error has no geometry type; wrapping it in a condition keeps the
    # CASE branches of one type while still failing the task.
    return F.when(F.raise_error(F.concat(F.lit("unsupported srid EPSG:"), srid.cast("string"))).isNull(), g)


def to_web_mercator(g: Column) -> Column:
    """Project an EPSG:4326 geometry to EPSG:3857, clamping latitude."""
    def fn(v):
        x, y = lonlat_to_mercator(v["x"], v["y"])
        return _guarded(v, x, y)
    return map_vertices(g, fn)


# Coordinate systems of the layer store and whether each is geographic.
STORE_CRS_GEOGRAPHIC = {4326: True, 3857: False, 32610: False}


def srid_is_geographic(srid: Column) -> Column:
    """True for EPSG:4326, false for the projected systems of the store, else NULL."""
    expr = F.when(F.lit(False), F.lit(None).cast("boolean"))
    for code, geographic in STORE_CRS_GEOGRAPHIC.items():
        expr = expr.when(srid == code, F.lit(geographic))
    return expr
