"""Polygon geometries as nested arrays, with WKT and GeoJSON conversion.

A *shape* is an array of polygons, a *polygon* is an array of rings with the exterior ring first, and a *ring* is an
array of ``struct<x, y>`` vertices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    signum,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from kerbside.functions.evaluation import bind_value
from kerbside.functions.numbers import parse_decimal

SHAPE_SCHEMA = "array<array<array<struct<x: double, y: double>>>>"

# Wide enough for any coordinate on Earth in metres or degrees, narrow enough that a cross product stays exact.
_EXACT_DECIMAL_TYPE = "decimal(17, 8)"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:e[+-]?+[0-9]{1,2}+)?+"


def _build_list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers avoid a regex stack overflow on rings with many vertices.
    return rf"\(\s*+{item_pattern}(?:\s*+,\s*+{item_pattern})*+\s*+\)"


_POLYGON_PATTERN = _build_list_pattern(
    _build_list_pattern(rf"{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}")
)
_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON_PATTERN}|MULTIPOLYGON\s*+{_build_list_pattern(_POLYGON_PATTERN)})\s*+\z"


def vertex(x: Column, y: Column) -> Column:
    """Build a ``struct<x, y>`` vertex from two coordinates."""
    return struct(x.alias("x"), y.alias("y"))


def parse_lon_lat(text: Column) -> Column:
    """Parse ``"longitude,latitude"`` into a vertex. Return null unless the input is exactly two decimal numbers."""
    lon, lat = (parse_decimal(substring_index(text, ",", count)) for count in (1, -1))
    return when(
        (regexp_count(text, lit(",")) == 1) & lon.isNotNull() & lat.isNotNull(),
        vertex(lon, lat),
    )


def parse_wkt(text: Column) -> Column:
    """Parse a well-formed, non-empty WKT POLYGON or MULTIPOLYGON into a shape. Return null for any other input."""

    def parse_ring(coordinates: Column) -> Column:
        pairs = transform(split(coordinates, ","), lambda pair: split(pair, " "))
        return transform(
            pairs, lambda pair: vertex(pair[0].cast("double"), pair[1].cast("double"))
        )

    normalized = regexp_replace(
        regexp_replace(text, r"\s*+([(),])\s*+", "$1"), r"\s++", " "
    )
    polygons = regexp_extract_all(normalized, lit(r"\(\(++(.*?)\)\)"), 1)
    shape = transform(
        polygons, lambda polygon: transform(split(polygon, r"\),\("), parse_ring)
    )
    return when(text.rlike(_WKT_PATTERN), shape)


def _format_wkt_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
    return concat(lit("("), array_join(transform(items, format_item), ", "), lit(")"))


def to_wkt(shape: Column) -> Column:
    """Serialize a shape to a WKT POLYGON or MULTIPOLYGON that round-trips exactly. Return null if it is empty."""

    def format_ring(vertices: Column) -> Column:
        return _format_wkt_list(
            vertices,
            lambda v: concat_ws(" ", v["x"].cast("string"), v["y"].cast("string")),
        )

    def format_polygon(rings: Column) -> Column:
        return _format_wkt_list(rings, format_ring)

    return when(
        size(shape) == 1, concat(lit("POLYGON "), format_polygon(get(shape, 0)))
    ).when(
        size(shape) > 1,
        concat(lit("MULTIPOLYGON "), _format_wkt_list(shape, format_polygon)),
    )


def _to_geojson(geometry_type: str, coordinates: Column) -> Column:
    return to_json(
        struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )


def point_to_geojson(lon: Column, lat: Column) -> Column:
    """Serialize a longitude and latitude to a GeoJSON Point string."""
    return _to_geojson("Point", array(lon, lat))


def shape_to_geojson(shape: Column) -> Column:
    """Serialize a shape to a GeoJSON Polygon or MultiPolygon string."""
    polygons = map_rings(
        shape, lambda ring: transform(ring, lambda v: array(v["x"], v["y"]))
    )
    return when(size(shape) == 1, _to_geojson("Polygon", get(polygons, 0))).otherwise(
        _to_geojson("MultiPolygon", polygons)
    )


def map_rings(shape: Column, func: Callable[[Column], Column]) -> Column:
    """Apply a function to every ring of a shape."""
    return transform(shape, lambda polygon: transform(polygon, lambda ring: func(ring)))


def flatten_vertices(shape: Column) -> Column:
    """Flatten all rings into a single array of vertices, including closing vertices."""
    return flatten(flatten(shape))


def shape_counts(shape: Column) -> dict[str, Column]:
    """Count a shape's ``polygons``, ``rings`` and ``vertices``. All counts are 0 for a null shape."""
    parts = {
        "polygons": shape,
        "rings": flatten(shape),
        "vertices": flatten_vertices(shape),
    }
    return {name: zeroifnull(array_size(items)) for name, items in parts.items()}


def lon_lat_bounds(shape: Column) -> dict[str, Column]:
    """Return the bounding box of a shape in degrees."""
    lon = flatten_vertices(shape)["x"]
    lat = flatten_vertices(shape)["y"]
    return {
        "min_lon": array_min(lon),
        "min_lat": array_min(lat),
        "max_lon": array_max(lon),
        "max_lat": array_max(lat),
    }


def is_open(ring: Column) -> Column:
    """Check whether a ring's first and last vertices differ."""
    return element_at(ring, 1) != element_at(ring, -1)


def has_too_few_vertices(ring: Column) -> Column:
    """Check whether a ring has fewer than three distinct vertices."""
    min_max = array(array_min(ring), array_max(ring))
    return bind_value(
        min_max, lambda extremes: forall(ring, lambda v: array_contains(extremes, v))
    )


def is_collinear(ring: Column) -> Column:
    """Check whether all vertices lie on one line. The ring must be normalized by :func:`tidy_ring`."""
    return forall(ring, lambda v: orientation(get(ring, 0), get(ring, 1), v) == 0)


def tidy_ring(ring: Column) -> Column:
    """Normalize a ring by closing it and removing consecutive duplicate vertices."""
    deduplicated = F.filter(ring, lambda v, index: ~v.eqNullSafe(get(ring, index - 1)))
    return when(is_open(ring), array_append(deduplicated, get(ring, 0))).otherwise(
        deduplicated
    )


def clean_shape(shape: Column) -> Column:
    """Normalize all rings and drop those with too few vertices. Dropping an exterior ring also drops its holes."""
    polygons = F.filter(shape, lambda polygon: ~has_too_few_vertices(get(polygon, 0)))
    return transform(
        polygons,
        lambda polygon: transform(
            F.filter(polygon, lambda r: ~has_too_few_vertices(r)), tidy_ring
        ),
    )


def consecutive_pairs(items: Column) -> Column:
    """Pair each element with the next as ``struct<start, end>``. For a closed ring, this returns its edges."""
    count = size(items) - 1
    return zip_with(
        F.slice(items, 1, count),
        F.slice(items, 2, count),
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def cross_product(a: Column, b: Column, c: Column) -> Column:
    """Compute twice the signed area of triangle abc, using decimal arithmetic so collinear points give exactly 0."""
    coordinates = array(*(point[axis] for point in (a, b, c) for axis in "xy"))

    def determinant(values: Column) -> Column:
        ax, ay, bx, by, cx, cy = (get(values, index) for index in range(6))
        return ((bx - ax) * (cy - ay) - (by - ay) * (cx - ax)).cast("double")

    return coalesce(
        bind_value(coordinates.try_cast(f"array<{_EXACT_DECIMAL_TYPE}>"), determinant),
        bind_value(coordinates, determinant),
    )


def orientation(a: Column, b: Column, c: Column) -> Column:
    """Return 1 if ``c`` is left of the line from ``a`` to ``b``, -1 if it is to the right, and 0 if collinear."""
    return signum(cross_product(a, b, c))
