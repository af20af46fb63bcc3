"""Self-intersection detection for polygon boundaries.

Edges are indexed in a binary bounding-box hierarchy, and a pair of nodes is searched only if their boxes overlap. The
cost therefore scales with the number of edges rather than edge pairs, however unevenly they are distributed. The whole
search runs within a single row, so validating geometries needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    concat,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
)

from kerbside.functions.evaluation import bind_value
from kerbside.functions.geometry import consecutive_pairs, is_collinear, orientation

# Maps each side of a bounding box to its axis and the min/max function that computes it.
_BBOX_SIDES = {
    "west": ("x", least),
    "east": ("x", greatest),
    "south": ("y", least),
    "north": ("y", greatest),
}


def find_intersecting_edges(
    edges: Column, gap_filter: Callable[[Column], Column] = lambda gap: gap > 0
) -> Column:
    """Return the indices ``a``, ``b`` of each pair of edges that share a point.

    ``gap_filter`` selects candidate pairs by their index difference. ``edges`` is referenced many times, so pass a
    precomputed value rather than an expression that would be re-evaluated.
    """

    def intersects(pair: Column) -> Column:
        return gap_filter(pair["b"] - pair["a"]) & _edges_straddle(
            get(edges, pair["a"]), get(edges, pair["b"])
        )

    root_pairs = array(_make_pair(lit(0), lit(0)))
    return F.filter(
        aggregate(_build_bbox_hierarchy(edges), root_pairs, _find_overlapping_children),
        intersects,
    )


def is_self_intersecting(ring: Column) -> Column:
    """Check whether any two non-adjacent edges intersect. The ring must be normalized by ``tidy_ring``."""

    def has_intersection(edges: Column) -> Column:
        return (
            size(
                find_intersecting_edges(
                    edges, lambda gap: gap.between(2, size(edges) - 2)
                )
            )
            > 0
        )

    return bind_value(consecutive_pairs(ring), has_intersection)


def is_tangled(ring: Column) -> Column:
    """Check whether a normalized ring crosses, touches or overlaps itself.

    Only a collinear ring can overlap itself without any non-adjacent edges intersecting.
    """
    return is_collinear(ring) | is_self_intersecting(ring)


def bounding_box(edge: Column) -> Column:
    """Return an edge's bounding box as ``struct<west, east, south, north>``."""
    start, end = edge["start"], edge["end"]
    return struct(
        *(
            bound_fn(start[axis], end[axis]).alias(side)
            for side, (axis, bound_fn) in _BBOX_SIDES.items()
        )
    )


def _make_pair(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))


def _build_bbox_hierarchy(edges: Column) -> Column:
    """Build the bounding boxes for each tree level, ordered from the root (all edges) to the leaves (one per edge)."""

    def prepend_parent_level(levels: Column, _: Column) -> Column:
        children = levels[0]

        def merge_boxes(index: Column) -> Column:
            left = get(children, index)
            right = get(children, index + 1)
            return struct(
                *(
                    bound_fn(left[side], right[side]).alias(side)
                    for side, (_, bound_fn) in _BBOX_SIDES.items()
                )
            )

        return concat(
            array(transform(sequence(lit(0), size(children) - 1, lit(2)), merge_boxes)),
            levels,
        )

    merge_steps = array_repeat(lit(0), ceil(log2(size(edges))).cast("int"))
    return aggregate(
        merge_steps, array(transform(edges, bounding_box)), prepend_parent_level
    )


def _find_overlapping_children(pairs: Column, boxes: Column) -> Column:
    def get_child_pairs(pair: Column) -> Column:
        a, b = 2 * pair["a"], 2 * pair["b"]
        return array(
            _make_pair(a, b),
            _make_pair(a, b + 1),
            _make_pair(a + 1, b),
            _make_pair(a + 1, b + 1),
        )

    def boxes_overlap(pair: Column) -> Column:
        box_a = get(boxes, pair["a"])
        box_b = get(boxes, pair["b"])
        overlaps_x = (box_a["west"] <= box_b["east"]) & (box_b["west"] <= box_a["east"])
        return (
            (pair["a"] <= pair["b"])
            & overlaps_x
            & (box_a["south"] <= box_b["north"])
            & (box_b["south"] <= box_a["north"])
        )

    return F.filter(flatten(transform(pairs, get_child_pairs)), boxes_overlap)


def _edges_straddle(edge_a: Column, edge_b: Column) -> Column:
    """Check that neither edge lies strictly on one side of the other. If their boxes also overlap, they intersect."""

    def straddles_line(pair: Column) -> Column:
        edge, line = pair[0], pair[1]
        signs = transform(
            array(edge["start"], edge["end"]),
            lambda point: orientation(line["start"], line["end"], point),
        )
        return aggregate(signs, lit(1.0), lambda product, sign: product * sign) <= 0

    return forall(array(array(edge_a, edge_b), array(edge_b, edge_a)), straddles_line)
