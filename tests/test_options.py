"""Tests for non-default job and operator options."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from kerbside.functions.geometry import parse_wkt
from kerbside.operators import air, incidents, risk, rows, timeseries
from kerbside.plans import air_quality, trusted
from kerbside.schemas import HOUR_COLUMNS, INPUT_TABLES
from tests.support import assert_same_rows, append_input_file, run_statement, utc

MESSAGE = {
    "id": 1,
    "cause": "works",
    "latitude": 41.0,
    "longitude": 2.0,
    "timestamp": utc(2025, 3, 1),
}


@pytest.mark.parametrize(("exact", "kept"), [(False, ["A-2", "A-27"]), (True, ["A-2"])])
def test_roads_match_as_substrings_unless_exact(spark, exact, kept):
    messages = [
        MESSAGE | {"msg_id": n, "road": road}
        for n, road in enumerate(["A-2", "A-27", "AP-2", "a-2"])
    ]
    messages_df = spark.createDataFrame(messages, INPUT_TABLES["road_incidents"])
    points_df = incidents.to_points(
        messages_df, col("msg_id"), incidents.is_on_roads(exact=exact)
    )
    assert sorted(row.road for row in points_df.collect()) == kept


def test_incident_points_can_be_loaded_by_month(spark, input_dir, lake_dir):
    messages = [
        {"msg_id": month, "road": "A-2", "timestamp": utc(2025, month, 1)}
        for month in (3, 4)
    ]
    append_input_file(
        input_dir,
        "road_incidents",
        (MESSAGE | row for row in [*messages, {"msg_id": 5}]),
    )
    assert (
        trusted.trusted_incident_points(
            spark, str(input_dir), lake_dir, month="2025-04"
        ).count()
        == 1
    )
    assert trusted.trusted_incident_points(spark, str(input_dir), lake_dir).count() == 2
    quarantined_df = spark.read.parquet(f"{lake_dir}/quarantine/incident_points")
    assert quarantined_df.select("msg_id", "error").collect() == [(5, "Missing road")]


def test_readings_can_be_grouped_by_pollutant_and_skip_missing_hours(spark):
    station = {"data": "2025-03-01", "nom_estacio": "s"}
    readings = [
        station
        | {"reading_id": 1, "contaminant": "NO2"}
        | dict.fromkeys(HOUR_COLUMNS, "10"),
        station | {"reading_id": 2, "contaminant": "O3", "h01": "30", "h02": "n/d"},
    ]
    readings_df = spark.createDataFrame(readings, INPUT_TABLES["air_readings"])
    arrival_order = col("reading_id")
    default_df = air.station_days(air.deduplicate_readings(readings_df, arrival_order))
    skip_missing_df = air.deduplicate_readings(
        readings_df, arrival_order, skip_missing=True
    )
    by_pollutant_df = air.station_days(
        skip_missing_df, [*air.STATION_DAY_KEY, "contaminant"]
    )
    assert default_df.select("contaminant", "average_contaminant").collect() == [
        ("NO2", 10)
    ]
    assert dict(
        by_pollutant_df.select("contaminant", "average_contaminant").collect()
    ) == {"NO2": 10, "O3": 30}


def test_risk_weights_are_configurable(spark):
    square_df = spark.createDataFrame(
        [("01", "Nord", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))")],
        ["codi_ua", "nom", "wkt"],
    )
    air_days_df = spark.createDataFrame(
        [(1.0, 1.0, 20.0), (1.0, 1.0, 40.0)],
        ["longitud", "latitud", "average_contaminant"],
    )
    clusters_df = spark.createDataFrame(
        [(1.0, 1.0, 4), (3.0, 1.0, 99)], ["lon", "lat", "incident_count"]
    )
    districts_df = square_df.withColumn("shape", parse_wkt(col("wkt")))
    assert (
        risk.score_districts(
            districts_df, risk.aggregate_by_position(air_days_df, clusters_df), (1, 10)
        )
        .first()
        .risk_index
        == 70
    )


@pytest.mark.parametrize("rebuild", [False, True])
def test_self_intersecting_polygon_is_rejected_or_repaired(spark, input_dir, rebuild):
    self_intersecting_wkt = (
        "POLYGON ((448000 4580000, 451000 4582500, 451000 4580000, 448000 4581500))"
    )
    append_input_file(
        input_dir,
        "admin_boundaries",
        [{"geometry_wkt": self_intersecting_wkt, "ingest_date": date(2025, 3, 1)}],
    )
    published_df = trusted.trusted_boundaries(
        spark, str(input_dir), rebuild_crossing=rebuild
    )
    assert (
        published_df.select("repaired", "polygons", "vertices").collect()
        == [(True, 2, 8)] * rebuild
    )


def test_time_range_read_supports_any_measurement(spark, small_tables):
    time_range = {"start": utc(2025, 3, 20), "stop": utc(2025, 5, 2)}
    result_df = air_quality.point_range_read(
        spark,
        small_tables,
        None,
        timeseries.EMISSIONS,
        fields=["latitud"],
        **time_range,
    )
    expected = [
        {"nom_estacio": row["nom_estacio"], "latitud": row["latitud"]}
        for row in run_statement(small_tables, "trusted_air_days")
        if time_range["start"].date() <= row["day"] < time_range["stop"].date()
        and row["latitud"] is not None
    ]
    assert expected
    assert_same_rows(result_df.select("nom_estacio", "latitud"), expected)


@pytest.mark.parametrize(("max_keys", "kept"), [(3, 3), (2, 100)])
def test_prefilter_applies_only_when_batch_is_within_max_keys(spark, max_keys, kept):
    assert (
        rows.prefilter_by_keys(
            spark.range(100), spark.range(3), ["id"], max_keys
        ).count()
        == kept
    )
