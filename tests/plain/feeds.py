from __future__ import annotations

import csv
import json
import re
from collections import Counter
from xml.etree import ElementTree

from kerbside.schemas import HOUR_COLUMNS, INDICATOR_HEADERS
from tests.plain.values import (
    parse_timestamp,
    percent_change,
    parse_decimal,
    document,
    field,
    first,
    group_by,
    round_half_up,
    read_image_header,
    parse_integer,
    parse_iso_timestamp,
    filter_by_feed,
)

COUNT_COLUMNS = ["codigo_estacion", "viajeros_subidos", "viajeros_bajados"]
LABEL_COLUMNS = ["nombre_estacion", "tramo_horario"]
AIR_FIELDS = (
    "data nom_estacio codi_eoi contaminant unitats municipi area_urbana latitud longitud".split()
    + HOUR_COLUMNS
)


def _parse_sheet(body):
    lines = [
        line.removesuffix("\r")
        for line in (body or "").removeprefix("\ufeff").split("\n")
    ]
    header, *rows = [
        next(csv.reader([line], delimiter=";")) for line in lines if line
    ] or [[]]
    return header, rows


def _lineage_columns(delivery):
    return {
        "payload_id": delivery["payload_id"],
        "ingest_date": delivery["received_at"].date(),
    }


def _parse_passenger_file(body):
    header, rows = _parse_sheet(body)
    header = [
        re.sub(r"[\t;{}()=]", "", name.strip().replace(" ", "_")).lower()
        for name in header
    ]
    if any(header.count(name) != 1 for name in COUNT_COLUMNS + LABEL_COLUMNS):
        return header, []
    int_indices = [header.index(name) for name in COUNT_COLUMNS]
    complete_rows = [row for row in rows if len(row) == len(header)]
    return header, [
        row
        for row in complete_rows
        if all(not row[i] or parse_integer(row[i]) is not None for i in int_indices)
    ]


def passenger_rows(deliveries):
    for delivery in filter_by_feed(deliveries, "passenger_csv"):
        header, rows = _parse_passenger_file(delivery["body"])
        for record in (dict(zip(header, row)) for row in rows):
            counts = {name: parse_integer(record[name]) for name in COUNT_COLUMNS}
            yield _lineage_columns(delivery) | counts | {
                name: record[name] or None for name in LABEL_COLUMNS
            }


def timestamp_columns(deliveries):
    for delivery in filter_by_feed(deliveries, "passenger_csv"):
        header, rows = _parse_passenger_file(delivery["body"])
        candidates = [
            (name, [parse_iso_timestamp(row[i]) for row in rows if row[i]])
            for i, name in enumerate(header)
            if re.search("timestamp|fecha|date", name)
        ]
        name, timestamps = next(
            ((name, values) for name, values in candidates if None not in values),
            (None, []),
        )
        if rows:
            yield {
                "payload_id": delivery["payload_id"],
                "candidates": len(candidates),
                "detected_column": name,
                "timed_rows": len(timestamps),
                "first_time": min(timestamps, default=None),
                "last_time": max(timestamps, default=None),
            }


def indicator_rows(deliveries):
    for delivery in filter_by_feed(deliveries, "indicator_csv"):
        header, rows = _parse_sheet(delivery["body"])
        for record in (dict(zip(map(str.strip, header), row)) for row in rows):
            indicators = {
                name: parse_decimal(record.get(raw_name))
                for raw_name, name in INDICATOR_HEADERS.items()
            }
            if indicators["year"] is not None:
                yield _lineage_columns(delivery) | indicators | {
                    "year": int(indicators["year"])
                }


def _parse_feature_members(body):
    try:
        root = ElementTree.fromstring((body or "").encode())
    except ElementTree.ParseError:
        return None
    return (
        root.findall("{*}featureMember")
        if root.tag.endswith("}FeatureCollection")
        else None
    )


def _get_element_text(member, name, default):
    element = member.find(f".//{{*}}{name}")
    return default if element is None else (element.text or "").strip() or None


def incidents(deliveries):
    for delivery in filter_by_feed(deliveries, "incident_gml"):
        for index, member in enumerate(_parse_feature_members(delivery["body"]) or []):
            numeric_fields = {
                "id": parse_integer(_get_element_text(member, "identificador", "0")),
                "type": parse_integer(_get_element_text(member, "tipus", "0")),
                "level": parse_integer(_get_element_text(member, "nivell", "0")),
                "pk_start": parse_decimal(_get_element_text(member, "pk_inici", "0")),
                "pk_end": parse_decimal(_get_element_text(member, "pk_fi", "0")),
            }
            coords = [
                parse_decimal(part)
                for part in (_get_element_text(member, "coordinates", "") or "").split(
                    ","
                )
            ]
            longitude, latitude = (
                coords if len(coords) == 2 and None not in coords else (None, None)
            )
            if None not in numeric_fields.values():
                yield numeric_fields | {
                    "payload_id": delivery["payload_id"],
                    "feature_index": index,
                    "road": _get_element_text(member, "carretera", ""),
                    "cause": _get_element_text(member, "causa", ""),
                    "destination": _get_element_text(member, "cap_a", "Unknown"),
                    "direction": _get_element_text(member, "sentit", ""),
                    "description": _get_element_text(member, "descripcio", ""),
                    "latitude": latitude,
                    "longitude": longitude,
                    "timestamp": parse_timestamp(
                        _get_element_text(member, "data", None)
                    ),
                    "source": _get_element_text(member, "font", ""),
                }


def _iter_json_objects(deliveries, feed):
    for delivery in filter_by_feed(deliveries, feed):
        for index, item in enumerate(document(delivery["body"], list) or []):
            if isinstance(item, dict):
                yield delivery, index, item


def _as_text(value):
    is_text = value is None or isinstance(value, str)
    return (
        value
        if is_text
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def air_readings(deliveries):
    for delivery, index, item in _iter_json_objects(deliveries, "air_json"):
        string_fields = {name: _as_text(item.get(name)) for name in AIR_FIELDS}
        yield {
            "payload_id": delivery["payload_id"],
            "item_index": index,
        } | string_fields


def notice_fields(deliveries):
    for delivery, index, item in _iter_json_objects(deliveries, "rail_notices"):
        received_at = delivery["received_at"]
        for name, value in (
            item | {"timestamp": f"{received_at:%Y-%m-%dT%H:%M:%S}"}
        ).items():
            yield {
                "payload_id": delivery["payload_id"],
                "notice_index": index,
                "field_name": name,
                "field_value": _as_text(value),
                "year_month": f"{received_at:%Y-%m}",
            }


def notice_lifetimes(deliveries):
    notices = [
        delivery | {"link": item["link"], "title": _as_text(item.get("title"))}
        for delivery, _, item in _iter_json_objects(deliveries, "rail_notices")
        if isinstance(item.get("link"), str) and item["link"]
    ]
    for (link,), rows in group_by(notices, "link").items():
        yield {
            "link": link,
            "first_seen": min(row["received_at"] for row in rows),
            "last_seen": max(row["received_at"] for row in rows),
            "polls": len({row["payload_id"] for row in rows}),
            "title_versions": len({row["title"] for row in rows} - {None}),
            "last_title": rows[-1]["title"],
        }


def daily_volumes(deliveries):
    def parse_records(row):
        if row["feed"] == "incident_gml":
            return _parse_feature_members(row["body"])
        items = document(row["body"], list)
        return items and [item for item in items if isinstance(item, dict)]

    for feed in ("incident_gml", "air_json", "rail_notices"):
        previous_count = None
        dated_rows = (
            row | {"day": row["received_at"].date()}
            for row in filter_by_feed(deliveries, feed)
        )
        for (day,), rows in sorted(group_by(dated_rows, "day").items()):
            parsed_payloads = [parse_records(row) for row in rows]
            count = sum(len(items or []) for items in parsed_payloads)
            yield {
                "feed": feed,
                "day": day,
                "messages": len(rows),
                "errors": parsed_payloads.count(None),
                "records_ingested": count,
                "size_bytes": sum(len((row["body"] or "").encode()) for row in rows),
                "previous_record_count": previous_count,
                "change_percentage": percent_change(count, previous_count),
            }
            previous_count = count


def log_history(deliveries):
    previous_counts = {}
    for delivery in filter_by_feed(deliveries, "ingest_log"):
        entry = document(delivery["body"], dict) or {}
        if (dataset := entry.get("dataset")) is None:
            continue
        count = first(entry.get("records_ingested"), entry.get("row_count"))
        size_bytes = entry.get("file_size_bytes")
        yield {
            "payload_id": delivery["payload_id"],
            "dataset": dataset,
            "logged_at": parse_iso_timestamp(entry.get("timestamp")),
            "records": count,
            "size_mb": first(
                entry.get("file_size_MB"),
                round_half_up(size_bytes / 2**20, 2) if size_bytes else None,
            ),
            "seconds": first(
                entry.get("processing_time_sec"),
                entry.get("processing_duration_seconds"),
            ),
            "errors": entry.get("errors"),
            "warning_count": (
                None if entry.get("warnings") is None else len(entry["warnings"])
            ),
            "previous_record_count": previous_counts.get(dataset),
            "change_percentage": percent_change(count, previous_counts.get(dataset)),
        }
        previous_counts[dataset] = count


def compute_route_outcomes(polls, files):
    """Yield ``(poll, outcome, row)`` for each poll. The row is None unless the outcome is "landed"."""
    last_landed = {}
    for poll in sorted(polls, key=lambda poll: poll["poll_id"]):
        response = document(poll["response"], dict)
        content = files.get(poll["map_url"])
        duration_sec = field(response, "routes", 0, "legs", 0, "duration", "value")
        if (
            poll["ruta"] is None
            or field(response, "status") != "OK"
            or not duration_sec
        ):
            yield poll, "failed", None
            continue
        route_name = re.sub("[ /]", "_", poll["ruta"])
        traffic_sec = first(
            field(response, "routes", 0, "legs", 0, "duration_in_traffic", "value"),
            duration_sec,
        )
        level = ["green", "orange", "red"][
            (traffic_sec / duration_sec > 1.1) + (traffic_sec / duration_sec > 1.3)
        ]
        if last_landed.get(route_name) == (level, traffic_sec):
            yield poll, "unchanged", None
        elif read_image_header(content) is None:
            yield poll, "failed", None
        else:
            last_landed[route_name] = level, traffic_sec
            endpoints = [(poll[f"lat{i}"], poll[f"lon{i}"]) for i in (1, 2)]
            origin, destination = (
                None if None in point else "{},{}".format(*point) for point in endpoints
            )
            row = {
                "poll_id": poll["poll_id"],
                "received_at": poll["received_at"],
                "route_name": route_name,
                "file_name": f"{poll['route_index']:02d}_{route_name}_route.png",
                "origin": origin,
                "destination": destination,
                "duration_sec": duration_sec,
                "duration_in_traffic_sec": traffic_sec,
                "congestion_level": level,
                "image_dimensions": "{1}x{2}".format(*read_image_header(content)),
                "file_size_in_kb": round_half_up(len(content) / 1024, 4),
            }
            yield poll, "landed", row


def summarize_route_runs(polls, files):
    classified_polls = [
        poll | {"outcome": outcome}
        for poll, outcome, _ in compute_route_outcomes(polls, files)
    ]
    for (run_at,), rows in group_by(classified_polls, "run_at").items():
        outcomes = Counter(row["outcome"] for row in rows)
        yield {
            "run_at": run_at,
            "polls": len(rows),
            "data_count": outcomes["landed"],
            "unchanged_count": outcomes["unchanged"],
            "fail_count": outcomes["failed"],
            "image_bytes": sum(
                len(files[row["map_url"]]) for row in rows if row["outcome"] == "landed"
            ),
        }


# Reference implementations for jobs whose only input is the polled feed payloads.
REFERENCE_BY_JOB = {
    "passenger_csv_landing": passenger_rows,
    "indicator_sheet_landing": indicator_rows,
    "timestamp_column_detection": timestamp_columns,
    "incident_feed_publish": incidents,
    "air_stream_landing": air_readings,
    "notice_stream_landing": notice_fields,
    "notice_lifetimes": notice_lifetimes,
    "ingest_log_history": log_history,
    "stream_feed_audit": daily_volumes,
}
