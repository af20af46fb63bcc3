"""Incremental runs skip previously processed files, IDs, day partitions and images. All rows here are synthetic."""

import json
import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from kerbside.operators import media
from kerbside.plans import feed_history, file_loads, trusted
from kerbside.sources import files, sheets
from kerbside.sources.lake import Lake, UpsertTable
from kerbside.sources.stored_images import StoredImages
from tests.support import append_input_file, executed_plan, make_jpeg, settings, utc

MESSAGE = {"road": "A-2", "cause": "works", "latitude": 41.0, "longitude": 2.0}


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_late_message_rewrites_only_its_partition_once(spark, input_dir, lake_dir):
    append_input_file(
        input_dir,
        "road_incidents",
        (
            MESSAGE | {"msg_id": n, "id": n, "timestamp": utc(2025, 3, n)}
            for n in (1, 2, 3)
        ),
    )
    trusted.trusted_incident_points(spark, str(input_dir), lake_dir)
    before = list_data_files(f"{lake_dir}/trusted")
    append_input_file(
        input_dir,
        "road_incidents",
        [MESSAGE | {"msg_id": 9, "id": 9, "timestamp": utc(2025, 3, 2, 12)}],
    )

    assert trusted.trusted_incident_points(spark, str(input_dir), lake_dir).count() == 4

    after = list_data_files(f"{lake_dir}/trusted")
    assert before < after and {file.parent.name for file in after - before} == {
        "day=2025-03-02"
    }
    assert spark.read.parquet(*map(str, after - before)).count() == 2


def test_interrupted_upsert_preserves_last_committed_version(
    spark, tmp_path, monkeypatch
):
    schema = "key int, version int, day date"
    march = date(2025, 3, 1)
    april = date(2025, 4, 1)
    table = UpsertTable(spark, str(tmp_path / "points"), schema, ["day"])

    def upsert(*rows):
        table.upsert(spark.createDataFrame(rows, schema), ["key"], "version")
        return sorted(table.read().collect())

    def write_truncated_file(
        session, path, content, original_write=files.write_small_file
    ):
        original_write(session, path, content[:3])

    initial_rows = upsert((1, 1, march), (2, 1, april), (3, 5, april))
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_small_file", write_truncated_file)
        assert upsert((2, 9, april), (7, 1, april)) == initial_rows
    assert upsert((2, 2, april), (3, 4, april)) == [
        (1, 1, march),
        (2, 2, april),
        (3, 5, april),
    ]
    assert upsert((4, 1, april), (1, 2, march)) == [
        (1, 2, march),
        (2, 2, april),
        (3, 5, april),
        (4, 1, april),
    ]


def test_incremental_load_reads_only_new_files_without_shuffling_existing_ids(
    spark, input_dir, lake_dir
):
    lake = Lake(spark, input_dir, lake_dir)

    def run_load():
        batches = lake.new_load("job", lake.source("road_incidents"), "msg_id")
        return [
            ([row.msg_id for row in df.collect()], df.inputFiles(), executed_plan(df))
            for df, _ in batches
        ]

    for msg_id in range(2):
        append_input_file(input_dir, "road_incidents", [{"msg_id": msg_id}])
        ((ids, input_files, plan),) = run_load()
        assert ids == [msg_id] and len(input_files) == 1 and "Exchange" not in plan
    assert run_load() == []

    append_input_file(
        input_dir, "road_incidents", ({"msg_id": msg_id} for msg_id in (-1, 0, 1, 2))
    )
    shutil.copy(
        input_dir / "road_incidents.parquet/part-000.parquet",
        input_dir / "road_incidents.parquet/[copy] *.parquet",
    )
    assert sorted(run_load()[0][0]) == [-1, 2]


def test_images_are_indexed_once_and_filtered_before_shuffle(
    spark, input_dir, lake_dir
):
    images = StoredImages(Lake(spark, input_dir, lake_dir), "job")
    urls_df = spark.sql("select '2b' url, 1 id")
    for day in (1, 2):
        base_row = {"saved_at": utc(2025, 3, day), "content": make_jpeg(day, 9)}
        append_input_file(
            input_dir,
            "stored_files",
            (base_row | {"address": f"{day}{letter}"} for letter in "abc"),
        )
        metadata_df = images.attach_measures(urls_df, "url", ["id"])
    assert dict(
        images.index.read_with_batch_id().groupBy("batch_id").count().collect()
    ) == {0: 3, 1: 3}
    assert "content" not in executed_plan(metadata_df)

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        with_bytes_df = images.attach_bytes(metadata_df, "url", ["id"])
        plan_above_scan, scan = re.split(
            r"FileScan parquet \[[^\]]*content", executed_plan(with_bytes_df)
        )

    assert with_bytes_df.select("image_width", "image_binary").collect() == [
        (2, make_jpeg(2, 9))
    ]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange")[2]
    assert "GreaterThanOrEqual(saved_at" in scan.splitlines()[0]


def test_failure_log_does_not_read_image_headers(spark, input_dir, monkeypatch):
    monkeypatch.setattr(
        media, "image_header", lambda content: pytest.fail("A header was read.")
    )
    append_input_file(
        input_dir, "stored_files", [{"address": "a", "content": make_jpeg(1, 1)}]
    )
    body = json.dumps({"media_urls": ["a", "gone"]})
    append_input_file(
        input_dir,
        "social_payloads",
        [{"payload_id": 1, "feed": "post_message", "body": body}],
    )
    assert feed_history.post_failure_log(spark, str(input_dir)).collect() == [
        (1, 1, None, "Could not download image")
    ]


@pytest.mark.parametrize(
    "parse", [sheets.parse_passenger_files, file_loads.boundary_records]
)
def test_single_day_files_are_parsed_across_all_partitions(spark, parse):
    day = lit(utc(2025, 3, 1))
    columns = {"payload_id": col("id"), "received_at": day, "body": lit("")}
    columns |= {
        "address": col("id").cast("string"),
        "saved_at": day,
        "content": lit(b""),
    }
    parsed_df = parse(spark.range(300, numPartitions=1).withColumns(columns))
    assert parsed_df.select(spark_partition_id()).distinct().count() == 8
