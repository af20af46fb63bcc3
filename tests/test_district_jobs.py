"""Check the district geometry jobs against brute-force reference results on the full test tables."""

import json
from collections import defaultdict

import numpy as np
import pytest

from tests.plain import feeds, shapes
from tests.plain.values import parse_decimal, group_by, mean
from tests.support import (
    assert_same_rows,
    collect,
    append_input_file,
    read_rows,
    run_statement,
    drop_columns,
)

JOBS = [
    "trusted_boundaries",
    "boundary_validity",
    "crossing_shape_repair",
    "district_directory",
    "archive_shapes_to_lon_lat",
    "incidents_in_districts",
    "district_risk",
    "raw_feeds_to_district_risk",
    "district_daily_risk",
    "district_mobility_overview",
    "risk_map_features",
    "structured_quality_report",
    "quality_scorecard",
]


@pytest.fixture(scope="module")
def zones(tables):
    return list(shapes.districts(read_rows(tables, "admin_boundaries")))


def compute_expected_risk(zones, input_dir):
    air_days = run_statement(input_dir, "trusted_air_days")
    clusters = run_statement(input_dir, "incident_clusters")
    for zone in zones:
        same_name_shapes = [
            other["shape"]
            for other in zones
            if zone["nom"] is not None and other["nom"] == zone["nom"]
        ]
        days = [
            row
            for shape in same_name_shapes
            for row in shapes.filter_within_shape(
                shape, air_days, "longitud", "latitud"
            )
        ]
        avg_aq = mean(row["average_contaminant"] for row in days)
        count = sum(
            row["incident_count"]
            for shape in same_name_shapes
            for row in shapes.filter_within_shape(shape, clusters, "lon", "lat")
        )
        yield {
            "district_code": zone["codi_ua"],
            "district_name": shapes.fix_mojibake(zone["nom"]),
            "avg_aq": avg_aq,
            "total_incidents": count or None,
            "risk_index": (avg_aq or 0) / 2 + count / 2,
        }


def is_same_shape(shape, other):
    same_layout = [list(map(len, polygon)) for polygon in shape] == [
        list(map(len, polygon)) for polygon in other
    ]
    return same_layout and np.allclose(
        shapes.vertices(shape), shapes.vertices(other), rtol=0, atol=1e-9
    )


def test_trusted_boundaries(spark, tables, zones, lakes, result_of):
    lake = lakes / "trusted_boundaries"
    published = result_of("trusted_boundaries")

    assert_same_rows(
        drop_columns(published, "geometry_wkt"), drop_columns(zones, "shape")
    )
    for row in published:
        shape = shapes.read_wkt(row["geometry_wkt"])
        assert any(
            is_same_shape(shape, zone["shape"])
            for zone in zones
            if zone["codi_ua"] == row["codi_ua"]
        )
    latest_rows = shapes.newest(read_rows(tables, "admin_boundaries"))
    distinct_count = len(shapes.distinct(latest_rows))
    report = {
        "repeated_rows": len(latest_rows) - distinct_count,
        "invalid_rows": distinct_count - len(zones),
    }
    assert collect(spark.read.parquet(f"{lake}/audit/boundary_cleaning")) == [report]
    rejected_df = spark.read.parquet(f"{lake}/quarantine/trusted_boundaries")
    assert rejected_df.filter("error is not null").count() == report["invalid_rows"]


def test_boundary_validity(tables, result_of):
    assert_same_rows(
        result_of("boundary_validity"),
        shapes.check_validity(read_rows(tables, "admin_boundaries")),
    )


def test_shape_repair_adds_valid_shapes_to_trusted_boundaries(zones, result_of):
    by_rebuilt_flag = group_by(result_of("crossing_shape_repair"), "rebuilt")
    assert_same_rows(
        drop_columns(by_rebuilt_flag[(False,)], "geometry_wkt", "rebuilt"),
        drop_columns(zones, "shape"),
    )
    rebuilt = [shapes.read_wkt(row["geometry_wkt"]) for row in by_rebuilt_flag[(True,)]]
    assert rebuilt and not any(
        shapes.is_self_intersecting(ring)
        for shape in rebuilt
        for polygon in shape
        for ring in polygon
    )


def test_district_directory(tables, result_of):
    latest_rows = map(
        shapes.attributes,
        shapes.distinct(shapes.newest(read_rows(tables, "admin_boundaries"))),
    )
    expected = [
        {
            "district_code": row["codi_ua"],
            "district_name": shapes.fix_mojibake(row["nom"]),
            "name_repaired": shapes.fix_mojibake(row["nom"]) != row["nom"],
            "district_area_m2": parse_decimal(row["area"]),
            "district_perimeter_m": parse_decimal(row["perimetre"]),
        }
        for row in latest_rows
    ]
    assert_same_rows(result_of("district_directory"), expected)


def test_archive_shapes_to_lon_lat(tables, result_of):
    records = shapes.read_archive_records(read_rows(tables, "stored_files"))
    expected = {
        (row["address"], row["record_no"]): shapes.shape_to_degrees(row["shape"])
        for row in records
        if row["shape"]
    }

    converted = result_of("archive_shapes_to_lon_lat")

    assert len(converted) == len(expected)
    for row in converted:
        shape = expected[row.pop("address"), row.pop("record_no")]
        lon, lat = zip(*shapes.vertices(shape))
        assert is_same_shape(shapes.read_wkt(row.pop("geometry_wkt")), shape)
        expected_stats = shapes.bounds(shape) | {
            "vertices": len(lon),
            "mean_lon": mean(lon),
            "mean_lat": mean(lat),
        }
        assert_same_rows([row], [expected_stats])


def test_incidents_in_districts(tables, zones, result_of):
    messages = read_rows(tables, "road_incidents")
    expected = shapes.distinct(
        {
            "msg_id": row["msg_id"],
            "district_code": zone["codi_ua"],
            "incident_id": row["id"],
            "road": row["road"],
        }
        for zone in zones
        if zone["codi_ua"] is not None
        for row in shapes.filter_within_shape(
            zone["shape"], messages, "longitude", "latitude"
        )
    )
    assert_same_rows(result_of("incidents_in_districts"), expected)


def test_district_risk(tables, zones, result_of):
    assert_same_rows(result_of("district_risk"), compute_expected_risk(zones, tables))


def test_raw_feeds_to_district_risk(tables, input_dir, zones, result_of):
    payloads = read_rows(tables, "feed_payloads")
    append_input_file(
        input_dir,
        "road_incidents",
        (row | {"msg_id": n} for n, row in enumerate(feeds.incidents(payloads))),
    )
    append_input_file(
        input_dir,
        "air_readings",
        (row | {"reading_id": n} for n, row in enumerate(feeds.air_readings(payloads))),
    )
    assert_same_rows(
        result_of("raw_feeds_to_district_risk"), compute_expected_risk(zones, input_dir)
    )


def test_district_daily_risk(tables, zones, result_of):
    points = run_statement(tables, "trusted_incident_points")
    air_days = [
        row
        for row in run_statement(tables, "trusted_air_days")
        if row["average_contaminant"] is not None
    ]
    incidents = defaultdict(set)
    levels = defaultdict(dict)
    for zone in (zone for zone in zones if zone["codi_ua"] is not None):
        for row in shapes.filter_within_shape(zone["shape"], points, "lon", "lat"):
            incidents[zone["codi_ua"], row["point_time"].date()].add(id(row))
        for row in shapes.filter_within_shape(
            zone["shape"], air_days, "longitud", "latitud"
        ):
            levels[zone["codi_ua"], row["day"]][row["nom_estacio"]] = row[
                "average_contaminant"
            ]
    expected = [
        {
            "district_code": key[0],
            "day": key[1],
            "incident_points": len(incidents[key]),
            "station_days": len(levels[key]),
            "avg_aq": mean(levels[key].values()),
            "risk_index": (mean(levels[key].values()) or 0) / 2
            + len(incidents[key]) / 2,
        }
        for key in {*incidents, *levels}
    ]
    assert_same_rows(result_of("district_daily_risk"), expected)


def test_district_mobility_overview(tables, zones, result_of):
    flows = {
        row["district_code"]: row for row in run_statement(tables, "district_flow")
    }
    expected = []
    for zone, risk in zip(zones, compute_expected_risk(zones, tables)):
        flow = flows.get(zone["codi_ua"], {})
        area = parse_decimal(zone["area"]) or 0
        passengers = flow.get("total_passenger_flow")
        density = (
            passengers / (area / 1e6) if passengers is not None and area > 0 else None
        )
        num_stations = flow.get("num_stations", 0)
        expected.append(
            risk
            | {
                "num_stations": num_stations,
                "total_passenger_flow": passengers,
                "flow_per_km2": density,
            }
        )
    assert_same_rows(result_of("district_mobility_overview"), expected)


def test_risk_map_features(spark, tables, zones, lakes, result_of):
    lake = lakes / "risk_map_features"
    expected = [
        ("district", row["district_name"], None, None, None, row["risk_index"])
        for row in compute_expected_risk(zones, tables)
    ]
    for row in run_statement(tables, "trusted_air_days"):
        point_values = row["longitud"], row["latitud"], row["average_contaminant"]
        if None not in point_values:
            expected.append(
                (
                    "air",
                    f"{row['nom_estacio']} ({row['contaminant'] or ''})",
                    row["day"],
                    *point_values,
                )
            )
    for row in run_statement(tables, "incident_clusters"):
        point_values = row["lon"], row["lat"], float(row["incident_count"])
        expected.append(
            ("incidents", f"{row['road']}: {row['cause']}", None, *point_values)
        )

    features = result_of("risk_map_features")

    columns = ["layer", "label", "day", "lon", "lat", "metric"]
    assert_same_rows(
        drop_columns(features, "feature"), [dict(zip(columns, row)) for row in expected]
    )
    for row in features:
        feature = json.loads(row["feature"])
        geometry_type = feature["geometry"]["type"]
        coordinates = feature["geometry"]["coordinates"]
        assert feature["type"] == "Feature"
        assert all(
            feature["properties"][name] == row[name]
            for name in ("layer", "label", "metric")
        )
        if row["layer"] == "district":
            shape = {"Polygon": [coordinates], "MultiPolygon": coordinates}[
                geometry_type
            ]
            assert any(is_same_shape(shape, zone["shape"]) for zone in zones)
            assert {"avg_aq", "total_incidents"} < set(feature["properties"])
        else:
            assert (geometry_type, coordinates) == ("Point", [row["lon"], row["lat"]])
    exported = spark.read.text(f"{lake}/exploitation/risk_map_geojson").collect()
    assert sorted(exported) == sorted(
        (row["feature"], row["layer"]) for row in features
    )


def test_structured_quality_report_and_scorecard(tables, zones, result_of):
    def is_out_of_range(count):
        return count is not None and not 0 <= count <= 50_000

    counts = run_statement(tables, "trusted_passenger_volume")
    indicators = run_statement(tables, "trusted_indicators")
    rules = [
        (
            "trusted_passenger_volume",
            counts,
            "codigo_estacion",
            "not_null",
            lambda value: value is None,
        ),
        (
            "trusted_passenger_volume",
            counts,
            "viajeros_subidos",
            "between",
            is_out_of_range,
        ),
        (
            "trusted_passenger_volume",
            counts,
            "viajeros_bajados",
            "between",
            is_out_of_range,
        ),
        (
            "trusted_indicators",
            indicators,
            "year",
            "not_null",
            lambda value: value is None,
        ),
        (
            "trusted_indicators",
            indicators,
            "year",
            "between",
            lambda value: not 2000 <= value <= 2030,
        ),
        ("trusted_boundaries", zones, "geometry_wkt", "not_null", lambda _: False),
        ("trusted_boundaries", zones, "geometry_wkt", "of_type", lambda _: False),
        ("trusted_boundaries", zones, "nom", "not_null", lambda value: value is None),
    ]
    results = []
    for dataset, rows, column, rule, violates_rule in rules:
        unexpected_count = sum(violates_rule(row.get(column)) for row in rows)
        outcome = {
            "element_count": len(rows),
            "unexpected_count": unexpected_count,
            "success": unexpected_count == 0,
        }
        results.append(
            {"dataset": dataset, "column_name": column, "rule": rule} | outcome
        )
    assert_same_rows(result_of("structured_quality_report"), results)

    results += run_statement(tables, "incident_quality_report") + run_statement(
        tables, "post_quality_report"
    )
    scores = []
    for (dataset,), rows in (
        group_by(results, "dataset") | {("overall",): results}
    ).items():
        passed = sum(row["success"] for row in rows)
        pass_rate = 100 * passed / len(rows)
        grade = ["Poor", "Acceptable", "Good", "Excellent"][
            (pass_rate >= 50) + (pass_rate >= 75) + (pass_rate >= 90)
        ]
        scores.append(
            {
                "dataset": dataset,
                "rules": len(rows),
                "passed": passed,
                "pass_rate": pass_rate,
                "grade": grade,
            }
        )
    assert_same_rows(result_of("quality_scorecard"), scores)
