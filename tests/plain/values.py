from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal


def parse_decimal(text):
    return (
        float(text)
        if text is not None and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text)
        else None
    )


def parse_integer(text):
    is_integer = text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def parse_iso_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", text or ""
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_timestamp(text):
    try:
        return parse_iso_timestamp(text) or datetime.strptime(
            text or "", "%a, %d %b %Y %H:%M:%S GMT"
        ).replace(tzinfo=UTC)
    except ValueError:
        return None


def round_half_up(value, places):
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def percent_change(current, previous):
    return (
        round_half_up((current - previous) * 100 / previous, 2)
        if previous and current is not None
        else None
    )


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def first(*values):
    return next((value for value in values if value is not None), None)


def document(body, expected_type):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def field(value, *path):
    for key in path:
        try:
            value = value[key]
        except (KeyError, IndexError, TypeError):
            return None
    return value


def filter_by_feed(deliveries, feed):
    return sorted(
        (row for row in deliveries if row["feed"] == feed),
        key=lambda row: row["payload_id"],
    )


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def read_image_header(content):
    """Return ``(format, width, height)`` from a PNG or JPEG header, or None if it cannot be parsed."""
    content = content or b""
    if content.startswith(b"\x89PNG\r\n\x1a\n") and len(content) >= 24:
        return "PNG", int.from_bytes(content[16:20]), int.from_bytes(content[20:24])
    remaining = content[2:] if content.startswith(b"\xff\xd8") else b""
    while len(remaining) >= 9 and remaining[0] == 0xFF:
        if remaining[1] in (0xC0, 0xC1, 0xC2):
            return (
                "JPEG",
                int.from_bytes(remaining[7:9]),
                int.from_bytes(remaining[5:7]),
            )
        remaining = remaining[2 + int.from_bytes(remaining[2:4]) :]
    return None


def find_connected_components(cells):
    """Group cells into 8-connected components, where adjacent cells share an edge or a corner."""
    component_by_cell = {cell: {cell} for cell in cells}
    for x, y in cells:
        for neighbour in ((x + 1, y - 1), (x + 1, y), (x + 1, y + 1), (x, y + 1)):
            smaller, larger = sorted(
                (component_by_cell[x, y], component_by_cell.get(neighbour, set())),
                key=len,
            )
            if smaller is not larger:
                larger |= smaller
                component_by_cell.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_cell.values()}.values()
    )
