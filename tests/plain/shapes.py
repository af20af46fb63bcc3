"""Brute-force reference implementations of geometry operations, using exact fractions."""

from __future__ import annotations

import cmath
import io
import json
import math
import re
import struct
import zipfile
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise

import numpy as np

SEMI_MAJOR_AXIS = 6378137.0
ECCENTRICITY = math.sqrt((2 - 1 / 298.257222101) / 298.257222101)
NODES, WEIGHTS = np.polynomial.legendre.leggauss(16)


def read_wkt(text, number_type=float):
    match = re.fullmatch(r"\s*(MULTI)?POLYGON\s*(\(.*\))\s*", text or "", re.S)
    try:
        coords = json.loads(
            re.sub(r"([^\s(),]+) ([^\s(),]+)", r'["\1","\2"]', match[2]).translate(
                {40: "[", 41: "]"}
            )
        )
        polygons = coords if match[1] else [coords]
        return [
            [[(number_type(x), number_type(y)) for x, y in ring] for ring in polygon]
            for polygon in polygons
        ]
    except (TypeError, ValueError):
        return None


def write_wkt(shape):
    polygons = (
        ",".join("(" + ",".join(f"{x} {y}" for x, y in ring) + ")" for ring in polygon)
        for polygon in shape
    )
    return "MULTIPOLYGON (" + ",".join(f"({polygon})" for polygon in polygons) + ")"


def vertices(shape):
    return [vertex for polygon in shape for ring in polygon for vertex in ring]


@cache
def to_degrees(x, y):
    """Convert projected coordinates to (longitude, latitude) with the exact inverse transverse Mercator.

    Uses analytic continuation of the meridian arc into the complex plane instead of a series expansion.
    """
    arc = complex(y, x - 500_000) / 0.9996 / (SEMI_MAJOR_AXIS * (1 - ECCENTRICITY**2))
    angle = arc
    for _ in range(8):
        curvature = (1 - (ECCENTRICITY * np.sin(angle * (NODES + 1) / 2)) ** 2) ** -1.5
        angle -= complex(angle / 2 * (WEIGHTS @ curvature)) - arc
    isometric = cmath.atanh(cmath.sin(angle)) - ECCENTRICITY * cmath.atanh(
        ECCENTRICITY * cmath.sin(angle)
    )
    sin_lat = 0.0
    for _ in range(9):
        sin_lat = math.tanh(
            isometric.real + ECCENTRICITY * math.atanh(ECCENTRICITY * sin_lat)
        )
    return 3 + math.degrees(isometric.imag), math.degrees(math.asin(sin_lat))


def shape_to_degrees(shape):
    return [
        [[to_degrees(float(x), float(y)) for x, y in ring] for ring in polygon]
        for polygon in shape
    ]


def bounds(shape):
    lon, lat = zip(*vertices(shape))
    return {
        "min_lon": min(lon),
        "min_lat": min(lat),
        "max_lon": max(lon),
        "max_lat": max(lat),
    }


def counts(shape):
    return {
        "polygons": len(shape),
        "rings": sum(map(len, shape)),
        "vertices": len(vertices(shape)),
    }


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def area(ring):
    return sum(cross_product(ring[0], a, b) for a, b in pairwise(ring)) / 2


def _is_on_segment(point, a, b):
    return cross_product(a, b, point) == 0 and min(a, b) <= point <= max(a, b)


def tidy(ring):
    return [vertex for vertex, _ in groupby([*ring, ring[0]])]


def is_flat(ring):
    return all(cross_product(min(ring), max(ring), vertex) == 0 for vertex in ring)


def is_self_intersecting(ring):
    edges = list(pairwise(ring))
    endpoints = np.array(edges, dtype=float)
    bbox_min = endpoints.min(axis=1)
    bbox_max = endpoints.max(axis=1)
    bbox_overlaps = (
        (bbox_min[:, None] <= bbox_max[None]) & (bbox_min[None] <= bbox_max[:, None])
    ).all(axis=2)
    for i, j in np.argwhere(np.triu(bbox_overlaps, 1)):
        (a, b), (c, d) = edges[i], edges[j]
        shared_points = {p for p in (a, b) if _is_on_segment(p, c, d)} | {
            p for p in (c, d) if _is_on_segment(p, a, b)
        }
        crosses = (
            cross_product(a, b, c) * cross_product(a, b, d) < 0
            and cross_product(c, d, a) * cross_product(c, d, b) < 0
        )
        if crosses or len(shared_points) > (j - i in (1, len(edges) - 1)):
            return True
    return False


def distinct(rows):
    return list({tuple(row.values()): row for row in rows}.values())


def newest(rows):
    latest_date = max(row["ingest_date"] for row in rows)
    return [row for row in rows if row["ingest_date"] == latest_date]


def check_validity(boundaries):
    for row in distinct(boundaries):
        shape = read_wkt(row["geometry_wkt"], Fraction)
        rings = [ring for polygon in shape or [] for ring in polygon]
        candidate_rings = [ring for ring in rings if len(set(ring)) >= 3]
        violations = {
            "open_rings": sum(ring[0] != ring[-1] for ring in rings),
            "short_rings": len(rings) - len(candidate_rings),
            "flat_rings": sum(map(is_flat, candidate_rings)),
            "crossing_rings": sum(
                is_self_intersecting(tidy(ring))
                for ring in candidate_rings
                if not is_flat(ring)
            ),
        }
        yield {
            "ingest_date": row["ingest_date"],
            "codi_ua": row["codi_ua"],
            "readable": bool(shape),
            **{
                name: count if shape else None
                for name, count in {"rings": len(rings), **violations}.items()
            },
            "is_valid": bool(shape) and not any(violations.values()),
        }


def attributes(row):
    return {
        name: None if row[name] in ("None", "nan") else row[name]
        for name in ("codi_ua", "nom", "area", "perimetre")
    }


def districts(boundaries):
    for row in distinct(newest(boundaries)):
        original = read_wkt(row["geometry_wkt"], Fraction) or []
        shape = [
            [tidy(r) for r in polygon if len(set(r)) >= 3]
            for polygon in original
            if len(set(polygon[0])) >= 3
        ]
        if shape and not any(
            is_self_intersecting(ring) for polygon in shape for ring in polygon
        ):
            lon_lat = shape_to_degrees(shape)
            yield attributes(row) | counts(shape) | bounds(lon_lat) | {
                "repaired": shape != original,
                "shape": lon_lat,
            }


def fix_mojibake(name):
    try:
        return name and name.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return name


def ring_contains(ring, x, y):
    """Return a mask of the points inside the ring, using the even-odd rule. Results on an edge are undefined."""
    inside = np.zeros(len(x), dtype=bool)
    for (x1, y1), (x2, y2) in pairwise(ring):
        if y1 != y2:
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            )
    return inside


def filter_within_shape(shape, rows, lon_col, lat_col):
    x, y = (
        np.array([row[name] for row in rows], dtype=float)
        for name in (lon_col, lat_col)
    )
    inside = np.zeros(len(rows), dtype=bool)
    for exterior, *holes in shape:
        inside |= ring_contains(exterior, x, y) & (
            sum(ring_contains(hole, x, y) for hole in holes) == 0
        )
    return [rows[index] for index in np.flatnonzero(inside)]


def read_archive_records(stored_files):
    """Read zipped shapefile records through the .shx index, which the library under test does not use."""
    for file in (file for file in stored_files if file["kind"] == "archive"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["content"] or b""))
            stem = min(name for name in archive.namelist() if name.endswith(".shp"))[
                :-3
            ]
            shp, shx, dbf = (
                archive.read(stem + extension) for extension in ("shp", "shx", "dbf")
            )
        except (zipfile.BadZipFile, ValueError, KeyError):
            continue
        encoding = "utf-8" if f"{stem}cpg" in archive.namelist() else "latin-1"
        header_size = int.from_bytes(dbf[8:10], "little")
        widths = {
            dbf[pos : pos + 11].strip(b"\0").decode().lower(): dbf[pos + 16]
            for pos in range(32, header_size - 1, 32)
        }
        table = io.BytesIO(dbf[header_size:])
        for record_no, (offset, _) in enumerate(
            struct.iter_unpack(">ii", shx[100:]), start=1
        ):
            table.read(1)
            fields = {
                name: table.read(width).decode(encoding).strip(" ") or None
                for name, width in widths.items()
            }
            shape = _parse_polygon_record(shp[2 * offset + 8 :])
            lineage = {
                "address": file["address"],
                "record_no": record_no,
                "ingest_date": file["saved_at"].date(),
            }
            yield lineage | fields | counts(shape) | {"shape": shape or None}


def _parse_polygon_record(record):
    shape = []
    if record[0]:
        num_parts, num_points = struct.unpack("<ii", record[36:44])
        values = struct.unpack_from(f"<{num_parts}i{2 * num_points}d", record, 44)
        points = list(zip(values[num_parts::2], values[num_parts + 1 :: 2]))
        for ring in (
            points[start:stop]
            for start, stop in pairwise([*values[:num_parts], num_points])
        ):
            if area(ring) < 0 or not shape:
                shape.append([])
            shape[-1].append(ring)
    return shape
