"""Aggregate the points within a radius of each site, without joining every site to every nearby point.

Space is divided into a grid of cubes as wide as the search diameter, so each search overlaps at most eight. Points in
sparse cubes are joined directly; only dense cubes are pre-aggregated and subdivided. A dense cube fully within the
radius contributes one row. The search descends only into cubes that cross its boundary or may hold the nearest point.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from kerbside.functions.earth import great_circle_m, is_valid_lon_lat, to_cartesian
from kerbside.operators.rows import salted_join, salted_lookup, union_by_name
from kerbside.session import materialize

DENSE_CUBE_THRESHOLD = 500

_AXES = "xyz"
_CUBE_KEY = [f"cube_{axis}" for axis in _AXES]
_SUBDIVISION_FACTOR = 4
# Exceeds both rounding error and the difference between chord and arc length over a few kilometres.
_MARGIN_M = 0.01
_MIN_CUBE_WIDTH_M = _MARGIN_M / _SUBDIVISION_FACTOR


def aggregate_within_radius(
    sites: DataFrame,
    points: DataFrame,
    radius_m: float,
    on: Sequence[str],
    by: str,
    totals: Sequence[str],
    dense_threshold: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Partially aggregate the points (``lon``, ``lat``) near each distinct site (``site_lon``, ``site_lat``).

    ``on`` lists the join keys between sites and points. Grouped by site and ``by``, each column in ``totals`` sums
    to the total for the points within the radius, and the minimum ``distance_m`` is the distance to the nearest one.
    """
    site = (col("site_lon"), col("site_lat"))
    point = (col("lon"), col("lat"))
    centre = dict(zip(_AXES, to_cartesian(*site)))
    # Wrap ``by`` in a struct to make joins on it null-safe.
    points = points.filter(is_valid_lon_lat(*point)).withColumns(
        dict(zip(_AXES, to_cartesian(*point)), kind=struct(by))
    )
    search_bounds = {
        axis: (centre[axis] - radius_m, centre[axis] + radius_m) for axis in _AXES
    }
    join_keys, group_keys, width, results = (
        [*on, *_CUBE_KEY],
        [*on, *_CUBE_KEY, "kind"],
        2 * radius_m,
        [],
    )
    searches = _explode_to_cubes(
        sites.filter(is_valid_lon_lat(*site)).withColumn("counted", lit(False)),
        search_bounds,
        width,
    )

    def join_within_radius(indexed_points: DataFrame) -> DataFrame:
        uncounted = (when(~col("counted"), col(name)).alias(name) for name in totals)
        distance = great_circle_m(*site, *point).alias("distance_m")
        pairs = salted_join(indexed_points, searches, join_keys).select(
            *sites.columns, "kind.*", *uncounted, distance
        )
        return pairs.filter(col("distance_m") <= radius_m)

    while width > _MIN_CUBE_WIDTH_M:
        indexed_points = _assign_cubes(points, width)
        dense_cubes = materialize(
            _summarise_cubes(indexed_points, group_keys, totals).filter(
                col("occupants") > dense_threshold
            )
        )
        if dense_cubes.isEmpty():
            break
        tagged_points = materialize(
            salted_lookup(
                indexed_points,
                dense_cubes.select(*group_keys, "occupants"),
                group_keys,
                ["lon", "lat"],
            )
        )
        results.append(join_within_radius(tagged_points.filter(isnull("occupants"))))
        candidates = materialize(
            _prune_and_classify_cubes(
                salted_join(dense_cubes, searches, join_keys),
                sites.columns,
                centre,
                radius_m,
            )
        )
        results.append(
            candidates.filter(col("inside") & ~col("counted")).select(
                *sites.columns, "kind.*", *totals
            )
        )

        points, join_keys, width = (
            tagged_points.filter(isnotnull("occupants")).drop("occupants"),
            group_keys,
            width / _SUBDIVISION_FACTOR,
        )
        point_bounds = {
            axis: (col(f"low_{axis}"), col(f"high_{axis}")) for axis in _AXES
        }
        child_cubes = _explode_to_cubes(
            candidates.filter(~col("inside") | col("may_hold_nearest")),
            point_bounds,
            width,
        )
        searches = child_cubes.select(
            *sites.columns, *_CUBE_KEY, "kind", col("inside").alias("counted")
        )
    return union_by_name([join_within_radius(_assign_cubes(points, width)), *results])


def _assign_cubes(points: DataFrame, width: float) -> DataFrame:
    return points.withColumns(
        {f"cube_{axis}": floor(col(axis) / width) for axis in _AXES}
    )


def _explode_to_cubes(
    searches: DataFrame, bounds: dict[str, tuple[Column, Column]], width: float
) -> DataFrame:
    for axis, (low, high) in bounds.items():
        cube_indices = sequence(floor(low / width), floor(high / width))
        searches = searches.withColumn(f"cube_{axis}", explode(cube_indices))
    return searches


def _summarise_cubes(
    points: DataFrame, keys: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    return points.groupBy(*keys).agg(
        count("*").alias("occupants"),
        *(F.sum(name).alias(name) for name in totals),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _prune_and_classify_cubes(
    candidates: DataFrame,
    site_keys: Sequence[str],
    centre: dict[str, Column],
    radius_m: float,
) -> DataFrame:
    """Drop the cubes outside the radius, and flag those that are fully ``inside`` or ``may_hold_nearest``."""
    axis_offsets = [
        (col(f"low_{axis}") - centre[axis], centre[axis] - col(f"high_{axis}"))
        for axis in _AXES
    ]
    distance_bounds = {
        "nearest": reduce(
            hypot, (greatest(*offsets, lit(0.0)) for offsets in axis_offsets)
        )
        - _MARGIN_M,
        "farthest": reduce(hypot, (least(*offsets) for offsets in axis_offsets))
        + _MARGIN_M,
    }
    nearest_upper_bound = F.min("farthest").over(Window.partitionBy(*site_keys, "kind"))
    is_inside = col("counted") | (col("farthest") <= radius_m)
    return (
        candidates.withColumns(distance_bounds)
        .filter(col("nearest") <= radius_m)
        .withColumns(
            {
                "inside": is_inside,
                "may_hold_nearest": col("nearest") <= nearest_upper_bound,
            }
        )
    )
