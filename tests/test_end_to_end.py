"""End-to-end tests for the raw file pipelines and the CLI."""

from datetime import date

import pytest

from kerbside import cli
from kerbside.plans import end_to_end, quality, zones
from kerbside.plans.exports import land_export
from kerbside.schemas import INDICATOR_HEADERS
from tests.plain import feeds, shapes, social
from tests.support import (
    assert_same_rows,
    collect,
    append_input_file,
    read_rows,
    run_statement,
    run_concurrently,
    utc,
    drop_columns,
)


def test_station_usage_from_raw_files(spark, tables, input_dir, lake_dir):
    landed = sorted(
        feeds.passenger_rows(read_rows(tables, "feed_payloads")),
        key=lambda row: row["ingest_date"],
    )
    latest_dates = {
        (row["codigo_estacion"], row["nombre_estacion"]): row["ingest_date"]
        for row in landed
    }
    latest_rows = (
        row
        for row in landed
        if row["ingest_date"]
        == latest_dates[row["codigo_estacion"], row["nombre_estacion"]]
    )
    append_input_file(
        input_dir,
        "passenger_volume",
        (row | {"ingest_date": date(2025, 6, 1)} for row in latest_rows),
    )
    expected = run_statement(input_dir, "station_usage")
    assert len(expected) == sum(None not in station for station in latest_dates)
    assert_same_rows(
        end_to_end.raw_csv_to_station_usage(spark, tables, lake_dir), expected
    )


def test_co2_trends_from_raw_sheets(spark, tables, input_dir, lake_dir):
    landed = feeds.indicator_rows(read_rows(tables, "feed_payloads"))
    operator_rows = (
        row | {"operator_id": row["payload_id"], "ingest_date": date(2025, 6, 1)}
        for row in landed
    )
    append_input_file(input_dir, "environmental_indicators", operator_rows)
    trends_df = end_to_end.raw_sheets_to_co2_trends(spark, tables, lake_dir)
    assert_same_rows(
        trends_df.withColumnRenamed("payload_id", "operator_id"),
        run_statement(input_dir, "co2_trends"),
    )


def test_districts_from_raw_archives(spark, tables, lake_dir):
    expected = []
    for record in shapes.read_archive_records(read_rows(tables, "stored_files")):
        landed = record | {
            "geometry_wkt": shapes.write_wkt(record["shape"] or []),
            "shape": None,
        }
        source_key = {"address": record["address"], "record_no": record["record_no"]}
        expected.extend(
            district | source_key for district in shapes.districts([landed])
        )
    districts_df = end_to_end.raw_archives_to_districts(spark, tables, lake_dir)
    assert_same_rows(districts_df.drop("geometry_wkt"), drop_columns(expected, "shape"))


def test_topics_from_raw_messages(spark, tables, input_dir, lake_dir):
    files = {
        row["address"]: row["content"] for row in read_rows(tables, "stored_files")
    }
    landed, _ = social.landed_posts(read_rows(tables, "social_payloads"), files)
    append_input_file(
        input_dir, "posts", (row | {"row_id": n} for n, row in enumerate(landed))
    )
    append_input_file(input_dir, "term_lists", read_rows(tables, "term_lists"))
    topics_df = end_to_end.raw_messages_to_topic_split(spark, tables, lake_dir)
    expected = [
        {name: row[name] for name in topics_df.columns}
        for row in run_statement(input_dir, "classified_posts")
    ]
    assert_same_rows(topics_df, expected)


def test_trusted_table_health(spark, tables, lake_dir):
    initial_health_df = quality.trusted_table_health(spark, tables, lake_dir)
    assert initial_health_df.drop("dataset").collect() == [(None, None, "missing")] * 6
    futures = run_concurrently(
        lambda job: job(spark, tables, lake_dir), zones.ZONES["trusted"]
    )
    assert not any(future.exception() for future in futures.values())
    health = {
        row.dataset: row
        for row in quality.trusted_table_health(spark, tables, lake_dir).collect()
    }
    boundaries = health.pop("trusted_boundaries")
    assert boundaries.row_count == len(
        list(shapes.districts(read_rows(tables, "admin_boundaries")))
    )
    assert (boundaries.column_count, len(health)) == (13, 5)
    assert all(
        (row.row_count, row.status) == (len(run_statement(tables, name)), "ok")
        for name, row in health.items()
    )


def test_land_export_writes_dated_snapshot(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "Año; GWh total ;Fecha carga\n2019.0;5,5;2025-03-01\nTotal;9;n/d\n", "utf-8"
    )
    sheet_df = spark.read.csv(str(tmp_path / "sheet.csv"), sep=";", header=True)
    land_export(sheet_df, str(tmp_path / "landed"), date(2025, 3, 2), INDICATOR_HEADERS)
    expected = {
        "year": 2019,
        "gwh_total": "5,5",
        "timestamp": utc(2025, 3, 1),
        "ingest_date": date(2025, 3, 2),
    }
    assert collect(spark.read.parquet(str(tmp_path / "landed"))) == [expected]


def test_cli_lists_and_runs_jobs(spark, small_tables, lake_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.discover_jobs())

    path_args = ["--input", small_tables, "--lake", lake_dir]
    cli.main(
        [
            "run",
            "stream_route_changes",
            *path_args,
            "--files-per-batch",
            "1",
            "--save-as",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_statement(small_tables, "stream_route_changes"),
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "top_stations", *path_args, "--model-dir", "unused"])
