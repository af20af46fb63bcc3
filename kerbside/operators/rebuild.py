"""Repair shapes with self-intersecting or overlapping rings by rebuilding them as valid polygons.

A ring's interior is defined by the even-odd rule. A polygon is its outer ring minus its holes, and a shape is the
union of its polygons. Spark splits the edges at every intersection, and the segments that separate interior from
exterior are then assembled into rings. As a result, a bow tie becomes two triangles, spikes are removed, a hole that
crosses the outer ring becomes a concavity, and overlapping parts are merged.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    hypot,
    inline,
    lead,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from kerbside.functions.crossings import bounding_box, find_intersecting_edges
from kerbside.functions.evaluation import evaluate_once, bind_value
from kerbside.functions.geometry import (
    SHAPE_SCHEMA,
    consecutive_pairs,
    cross_product,
    vertex,
)
from kerbside.functions.outlines import build_valid_polygons
from kerbside.session import register_module_by_value

register_module_by_value(__name__)

# Round intersections to this many decimal places, so that three edges through one point get identical coordinates.
_SNAP_DECIMAL_PLACES = 7


def rebuild_shapes(shapes: DataFrame) -> DataFrame:
    """Rebuild each cleaned ``shape`` as valid polygons, setting ``same_rings`` if its rings are unchanged.

    ``shape_id`` must be unique. Shapes that consist only of retraced edges are dropped.
    """

    def extract_polygon_edges(polygon: Column, polygon_index: Column) -> Column:
        def extract_ring_edges(ring: Column, ring_index: Column) -> Column:
            return transform(
                consecutive_pairs(ring),
                lambda edge: edge.withField("ring", array(polygon_index, ring_index)),
            )

        return flatten(transform(polygon, extract_ring_edges))

    outlines = shapes.select(
        "shape_id",
        evaluate_once(flatten(transform("shape", extract_polygon_edges))).alias(
            "edges"
        ),
    )
    endpoints = outlines.select(
        "shape_id", posexplode("edges").alias("number", "edge")
    ).select(
        "shape_id",
        "number",
        "edge.ring",
        "edge.start",
        explode(array("edge.start", "edge.end")).alias("point"),
    )
    intersections = (
        outlines.select(
            "shape_id",
            inline(transform(find_intersecting_edges(col("edges")), _numbered_edges)),
        )
        .withColumn("point", explode(_intersection_points(col("a"), col("b"))))
        .withColumn("edge", explode(array("a", "b")))
        .select("shape_id", "edge.number", "edge.ring", "edge.start", "point")
    )
    distance_from_start = hypot(
        col("point.x") - col("start.x"), col("point.y") - col("start.y")
    )
    edge_window = Window.partitionBy("shape_id", "number").orderBy(
        distance_from_start, "point"
    )
    segments = (
        endpoints.unionByName(intersections)
        .withColumn("next", lead("point").over(edge_window))
        .filter(col("point") != col("next"))
        .groupBy("shape_id", "ring", sort_array(array("point", "next")).alias("piece"))
        .count()
        .filter(col("count") % 2 == 1)
    )
    # Collecting is safe here: each group holds the segments of one shape, which already fit in a single input row.
    return (
        segments.groupBy("shape_id")
        .agg(collect_list(struct("ring", "piece")).alias("pieces"))
        .select(
            "shape_id",
            arrow_udf(_assemble_polygons, f"shape {SHAPE_SCHEMA}, same_rings boolean")(
                "pieces"
            ).alias("assembled"),
        )
        .select("shape_id", "assembled.*")
    )


def _numbered_edges(pair: Column) -> Column:
    return struct(
        *(
            get("edges", pair[name]).withField("number", pair[name]).alias(name)
            for name in "ab"
        )
    )


def _intersection_points(a: Column, b: Column) -> Column:
    def find_touching_endpoints(edge: Column, other: Column) -> Column:
        bbox = bounding_box(other)

        def is_on_segment(point: Column) -> Column:
            in_bbox = point["x"].between(bbox["west"], bbox["east"])
            in_bbox &= point["y"].between(bbox["south"], bbox["north"])
            return in_bbox & (cross_product(other["start"], other["end"], point) == 0)

        return F.filter(array(edge["start"], edge["end"]), is_on_segment)

    start_cross, end_cross = (
        cross_product(b["start"], b["end"], a[endpoint])
        for endpoint in ("start", "end")
    )

    def interpolate(fraction: Column) -> Column:
        return vertex(
            *(
                F.round(
                    a["start"][c] + fraction * (a["end"][c] - a["start"][c]),
                    _SNAP_DECIMAL_PLACES,
                )
                for c in "xy"
            )
        )

    touching_points = concat(
        find_touching_endpoints(a, b), find_touching_endpoints(b, a)
    )
    intersection = bind_value(
        try_divide(start_cross, start_cross - end_cross), interpolate
    )
    return when(size(touching_points) > 0, touching_points).otherwise(
        array(intersection)
    )


def _assemble_polygons(outlines: pa.Array) -> pa.Array:
    def as_tuples(segment: dict) -> tuple:
        return tuple(segment["ring"]), tuple(
            (point["x"], point["y"]) for point in segment["piece"]
        )

    shapes = [
        build_valid_polygons(list(map(as_tuples, segments.as_py())))
        for segments in outlines
    ]
    shape_type = pa.list_(
        pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
    )
    return pa.array(
        shapes, pa.struct([("shape", shape_type), ("same_rings", pa.bool_())])
    )
