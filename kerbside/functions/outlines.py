"""Polygonization: assemble a shape's boundary segments into rings. Runs on executors, one shape at a time."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

from kerbside.session import register_module_by_value

register_module_by_value(__name__)

Point = tuple[float, float]
Segment = tuple[Point, Point]
Ring = list[Point]
# Identifies a ring of the input shape as (polygon index, ring index). Ring index 0 is the exterior ring.
Origin = tuple[int, int]


def build_valid_polygons(
    labelled_segments: list[tuple[Origin, Segment]],
) -> tuple[list[list[Ring]], bool]:
    """Build valid polygons covering the area inside an exterior ring and outside its holes.

    Return the polygons and whether they match the input. Segments must intersect only at their endpoints, and each
    must list its smaller endpoint first.
    """
    ring_segments = defaultdict(set)
    for origin, segment in labelled_segments:
        ring_segments[origin].add(segment)
    boundary = set()
    for face in _trace_face_rings({segment for _, segment in labelled_segments}):
        enclosing = {
            origin
            for origin, segments in ring_segments.items()
            if _has_interior_on_left(face, segments)
        }
        if {poly_idx for poly_idx, ring_idx in enclosing if ring_idx == 0} - {
            poly_idx for poly_idx, ring_idx in enclosing if ring_idx > 0
        }:
            boundary ^= _get_ring_segments(face)
    polygons = assemble_polygons(boundary)
    input_rings = {
        (frozenset(ring_segments.get((poly_idx, 0), ())), frozenset(segments))
        for (poly_idx, _), segments in ring_segments.items()
    }
    output_rings = {
        (_get_ring_segments(polygon[0]), _get_ring_segments(ring))
        for polygon in polygons
        for ring in polygon
    }
    return polygons, input_rings == output_rings and len(boundary) == len(
        labelled_segments
    )


def _get_ring_segments(ring: Ring) -> frozenset[Segment]:
    return frozenset((min(endpoints), max(endpoints)) for endpoints in pairwise(ring))


def assemble_polygons(segments: set[Segment]) -> list[list[Ring]]:
    """Assemble polygons with anticlockwise exterior rings and clockwise holes.

    The segments must form closed loops and intersect only at their endpoints.
    """
    rings = [
        ring
        for ring in _trace_face_rings(segments)
        if _has_interior_on_left(ring, segments)
    ]
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        test_point = _midpoint(hole[0], hole[1])
        smallest_enclosing = next(
            (
                polygon
                for polygon in polygons
                if _is_enclosed(test_point, pairwise(polygon[0]))
            ),
            None,
        )
        if smallest_enclosing:
            smallest_enclosing.append(hole)
    return polygons[::-1]


def _trace_face_rings(segments: Iterable[Segment]) -> Iterator[Ring]:
    """Yield the simple rings that bound each face, traced by taking the sharpest left turn at every vertex."""
    adjacency = defaultdict(list)
    for a, b in sorted(segments):
        adjacency[a].append(b)
        adjacency[b].append(a)
    next_vertex = {}
    for (x, y), neighbours in adjacency.items():
        neighbours.sort(key=lambda point: math.atan2(point[1] - y, point[0] - x))
        next_vertex.update(
            {
                (source, (x, y)): neighbours[index - 1]
                for index, source in enumerate(neighbours)
            }
        )
    for edge in list(next_vertex):
        path = {edge[0]: None}
        while edge in next_vertex:
            current = edge[1]
            if current in path:
                cycle = [current]
                while current in path:
                    cycle.append(path.popitem()[0])
                yield cycle[::-1]
            path[current] = None
            edge = (current, next_vertex.pop(edge))


def _has_interior_on_left(ring: Ring, segments: set[Segment]) -> bool:
    a, b = max(pairwise(ring), key=lambda segment: abs(segment[1][1] - segment[0][1]))
    test_segment = min(a, b), max(a, b)
    is_west_interior = _is_enclosed(
        _midpoint(a, b), (segment for segment in segments if segment != test_segment)
    )
    return is_west_interior != (test_segment in segments and b[1] < a[1])


def _is_enclosed(point: Point, segments: Iterable[Segment]) -> bool:
    x, y = point
    ray_crossings = (
        (y1 > y) != (y2 > y) and x1 + (y - y1) / (y2 - y1) * (x2 - x1) < x
        for (x1, y1), (x2, y2) in segments
    )
    return sum(ray_crossings) % 2 == 1


def _midpoint(a: Point, b: Point) -> Point:
    return (a[0] + b[0]) / 2, (a[1] + b[1]) / 2


def _signed_area(ring: Ring) -> float:
    base_y = ring[0][1]
    return (
        sum((x1 - x2) * (y1 + y2 - 2 * base_y) for (x1, y1), (x2, y2) in pairwise(ring))
        / 2
    )
