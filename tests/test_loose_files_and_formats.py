"""Test drop folder ingestion, other table formats and compaction. Files are synthetic, some deliberately corrupt."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, isnotnull

from kerbside import cli
from kerbside.functions.times import utc_month
from kerbside.plans import compaction, drop_folder, rail
from kerbside.plans.file_loads import FileLanding
from kerbside.sources.lake import INPUT_FORMAT_SETTING, Table
from kerbside.streaming import live
from tests.support import (
    assert_same_rows,
    collect,
    make_jpeg,
    png,
    run_statement,
    settings,
)

HEADER = (
    "codigo_estacion;nombre_estacion;tramo_horario;viajeros_subidos;viajeros_bajados"
)


def drop(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def test_drop_folder_ingests_and_logs_each_file_once(
    spark, input_dir, lake_dir, tmp_path
):
    passenger_csv = f"{HEADER}\n1;Glòries;s;1;1\n2;b;s;x;1"
    drop(
        input_dir,
        {
            "passenger_volume/a.csv": passenger_csv,
            "passenger_volume/empty é.csv": "",
            "images/a.jpg": png(3, 4),
        },
    )
    cli.main(
        [
            "run",
            "drop_folder_landing",
            "--input",
            str(input_dir),
            "--lake",
            lake_dir,
            "--ingest-date",
            "2025-03-01",
        ]
    )
    new_files = {
        "passenger_volume/new/[a] 100%.csv": passenger_csv,
        "environmental_indicators/s.csv": "Año\n2019\nTotal",
    }
    drop(
        input_dir,
        new_files
        | {
            "admin_boundaries/x.zip": b"PK",
            "images/b.jpg": b"",
            "images/c.jpg": png(3, 4),
        },
    )

    drop_folder.drop_folder_landing(spark, str(input_dir), lake_dir, date(2025, 3, 2))
    load_log_df = drop_folder.drop_folder_landing(spark, str(input_dir), lake_dir)

    size = len(passenger_csv.encode())
    assert sorted(load_log_df.collect()) == [
        ("admin_boundaries", "x.zip", 2, 0, None),
        ("environmental_indicators", "s.csv", 15, 1, None),
        ("images", "a.jpg", 33, 1, "3x4"),
        ("images", "b.jpg", 0, 0, None),
        ("images", "c.jpg", 33, 1, "3x4"),
        ("passenger_volume", "a.csv", size, 1, None),
        ("passenger_volume", "empty é.csv", 0, 0, None),
        ("passenger_volume", "new/[a] 100%.csv", size, 1, None),
    ]
    landed_df = spark.read.parquet(
        f"{lake_dir}/landing/dropped/passenger_volume"
    ).select("nombre_estacion", "ingest_date")
    assert sorted(landed_df.collect()) == [
        ("Glòries", date(2025, 3, 1)),
        ("Glòries", date(2025, 3, 2)),
    ]
    assert (
        spark.read.parquet(f"{lake_dir}/quarantine/dropped/passenger_volume").count()
        == 3
    )
    assert spark.read.parquet(
        f"{lake_dir}/landing/dropped/images"
    ).first().image_binary == png(3, 4)


def test_drop_folder_packs_small_files_into_shared_partitions(
    spark, input_dir, lake_dir, monkeypatch
):
    drop(
        input_dir,
        {
            f"images/{width}.jpg": png(width, 1) if width else b""
            for width in range(640)
        },
    )
    original_land = FileLanding.land
    partition_counts = []

    def land_and_count_partitions(landing, lake, files_df, batch_id):
        partition_counts.append(files_df.rdd.getNumPartitions())
        original_land(landing, lake, files_df, batch_id)

    monkeypatch.setattr(FileLanding, "land", land_and_count_partitions)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        load_log_df = drop_folder.drop_folder_landing(spark, str(input_dir), lake_dir)

    expected = [
        ("images", f"{width}.jpg", 33, 1, f"{width}x1") for width in range(1, 640)
    ]
    assert sorted(load_log_df.collect()) == sorted(
        [("images", "0.jpg", 0, 0, None), *expected]
    )
    # One partition for the non-empty files and one for the empty file.
    assert partition_counts == [2]
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_cli_profiles_image_directory(spark, input_dir, lake_dir, tmp_path):
    drop(input_dir, {"a.jpg": make_jpeg(5, 6), "notes.txt": "no image"})
    path_args = [
        "--input",
        str(input_dir),
        "--lake",
        lake_dir,
        "--save-as",
        str(tmp_path / "profiles"),
    ]
    cli.main(["run", "image_profiles", "--pattern", "*.jpg", *path_args])
    assert spark.read.parquet(str(tmp_path / "profiles")).select(
        "image_id", "image_dimensions"
    ).collect() == [("a", "5x6")]


def test_cli_ingests_export_with_arbitrary_schema(spark, input_dir, lake_dir):
    drop(input_dir, {"export.csv": "Line Name;Error (min)\nR2;4\nR3;1;2\n"})
    cli.main(
        [
            "land-export",
            str(input_dir),
            "--name",
            "delays",
            "--lake",
            lake_dir,
            "--ingest-date",
            "2025-03-01",
        ]
    )
    expected = [{"line_name": "R2", "error_min": "4", "ingest_date": date(2025, 3, 1)}]
    assert collect(spark.read.parquet(f"{lake_dir}/landing/exports/delays")) == expected
    assert (
        spark.read.parquet(f"{lake_dir}/quarantine/exports/delays").first().raw
        == "R3;1;2"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (rail.top_stations, "passenger_volume"),
        (live.stream_route_changes, "route_polls"),
    ],
)
def test_jobs_read_orc(spark, small_tables, input_dir, job, table):
    spark.read.parquet(f"{small_tables}/{table}.parquet").write.orc(
        str(input_dir / f"{table}.orc")
    )
    with settings(spark, {INPUT_FORMAT_SETTING: "orc"}):
        assert_same_rows(
            job(spark, str(input_dir)), run_statement(small_tables, job.__name__)
        )


@pytest.fixture
def scattered(spark, small_tables, input_dir):
    incidents_df = spark.read.parquet(f"{small_tables}/road_incidents.parquet").filter(
        isnotnull("timestamp")
    )
    table = Table(
        spark, str(input_dir / "road_incidents.parquet"), split_by=["year_month"]
    )
    return table.replace(
        incidents_df.withColumn("year_month", utc_month(col("timestamp"))).repartition(
            5
        )
    )


def test_compaction_preserves_rows_and_can_be_rerun(
    spark, small_tables, scattered, input_dir, lake_dir
):
    point_counts = Counter(
        f"{row['point_time']:%Y-%m}"
        for row in run_statement(small_tables, "trusted_incident_points")
    )
    for target_bytes in (20_000, compaction.TARGET_FILE_BYTES):
        report_df = compaction.landing_table_compaction(
            spark, str(input_dir), lake_dir, target_file_bytes=target_bytes
        )
        for month in report_df.collect():
            sizes = [
                file.stat().st_size
                for file in input_dir.glob(f"*/year_month={month.year_month}/*.parquet")
            ]
            assert (month.files_before, month.trusted_points) == (
                len(sizes),
                point_counts[month.year_month],
            )
            assert (
                month.files_after == math.ceil(sum(sizes) / target_bytes)
                or month.messages < 30
            )
        assert_same_rows(
            spark.read.orc(f"{lake_dir}/compacted/road_incidents.orc"),
            collect(scattered),
        )


def test_compaction_does_not_sort_rows_within_files(
    spark, input_dir, lake_dir, monkeypatch
):
    landed_df = spark.range(100, numPartitions=4).withColumn(
        "year_month", expr("concat('2025-0', id % 2 + 1)")
    )
    source = Table(spark, str(input_dir), split_by=["year_month"]).replace(landed_df)
    target = Table(spark, lake_dir, split_by=["year_month"], file_format="orc")
    original_write, plans = Table.write, []

    def write_and_capture_plan(table, df):
        original_write(table, df)
        plans.extend(
            spark.sql(
                "EXPLAIN INSERT INTO {new} SELECT * FROM {rows}",
                new=table.read(),
                rows=df,
            ).first()
        )

    monkeypatch.setattr(Table, "write", write_and_capture_plan)
    assert sorted(compaction.compact(source, target).collect()) == [
        ("2025-01", 4, 1),
        ("2025-02", 4, 1),
    ]
    (plan,) = plans
    assert "WriteFiles" in plan
    assert "Sort [" not in plan


def test_compaction_raises_if_rows_change(
    spark, scattered, input_dir, lake_dir, monkeypatch
):
    original_write = Table.write
    monkeypatch.setattr(
        Table, "write", lambda table, df: original_write(table, df.fillna(""))
    )
    with pytest.raises(compaction.CompactionError):
        compaction.landing_table_compaction(spark, str(input_dir), lake_dir)
