"""Geodesy functions: UTM to longitude/latitude conversion and great-circle distances.

The conversion uses the fourth-order Krüger series (Karney, *Transverse Mercator with an accuracy of a few
nanometers*, 2011), which is accurate to well under a millimetre within a zone.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    cosh,
    least,
    lit,
    radians,
    sin,
    sinh,
    sqrt,
    transform,
)

from kerbside.functions.geometry import map_rings, vertex

EARTH_RADIUS_M = 6_371_000.0

# GRS80 ellipsoid and UTM projection parameters; EPSG:25831 is zone 31 north.
_SEMI_MAJOR_AXIS_M = 6_378_137.0
_FLATTENING = 1 / 298.257222101
_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0

_N = _FLATTENING / (2 - _FLATTENING)
_METRES_PER_RADIAN = (
    _SCALE * _SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
# Series coefficients, keyed by angle multiplier.
_TO_SPHERE_COEFFS = {
    2: _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    4: _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    6: 17 * _N**3 / 480 - 37 * _N**4 / 840,
    8: 4397 * _N**4 / 161280,
}
_TO_LATITUDE_COEFFS = {
    2: 2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    4: 7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    6: 56 * _N**3 / 15 - 136 * _N**4 / 35,
    8: 4279 * _N**4 / 630,
}


def _to_radians(point: Column) -> Column:
    return vertex(
        (point["x"] - _FALSE_EASTING_M) / _METRES_PER_RADIAN,
        point["y"] / _METRES_PER_RADIAN,
    )


def _to_sphere(point: Column) -> Column:
    x, y = point["x"], point["y"]
    return vertex(
        x
        - reduce(
            add, (c * cos(k * y) * sinh(k * x) for k, c in _TO_SPHERE_COEFFS.items())
        ),
        y
        - reduce(
            add, (c * sin(k * y) * cosh(k * x) for k, c in _TO_SPHERE_COEFFS.items())
        ),
    )


def _to_conformal(point: Column) -> Column:
    x, y = point["x"], point["y"]
    return vertex(atan2(sinh(x), cos(y)), asin(sin(y) / cosh(x)))


def utm_to_lon_lat(shape: Column, zone: int = 31) -> Column:
    """Convert every vertex of a shape from a northern UTM zone to longitude and latitude, with no datum shift."""

    def to_degrees(point: Column) -> Column:
        latitude = point["y"] + reduce(
            add, (c * sin(k * point["y"]) for k, c in _TO_LATITUDE_COEFFS.items())
        )
        return vertex(F.degrees(point["x"]) + (6 * zone - 183), F.degrees(latitude))

    # Use one transform per step: in a single expression, each step would be inlined into every term of the next.
    steps = [_to_radians, _to_sphere, _to_conformal, to_degrees]
    return map_rings(shape, lambda ring: reduce(transform, steps, ring))


def is_valid_lon_lat(lon: Column, lat: Column) -> Column:
    """Check whether a longitude and latitude are within range."""
    return lon.between(-180, 180) & lat.between(-90, 90)


def to_cartesian(lon: Column, lat: Column) -> list[Column]:
    """Convert to Earth-centred Cartesian coordinates in metres, which are continuous at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_M * cos(radians(lat))
    z = EARTH_RADIUS_M * sin(radians(lat))
    return [axis_distance * cos(radians(lon)), axis_distance * sin(radians(lon)), z]


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Compute the great-circle distance in metres between two points using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    hav_central_angle = haversine(lat2 - lat1) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * haversine(lon2 - lon1)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(hav_central_angle, lit(1.0))))
