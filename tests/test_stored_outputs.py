"""Check that job outputs in the data lake are readable without this package."""

import json

import pyarrow.parquet as pq

from tests.plain import feeds
from tests.plain.values import parse_iso_timestamp
from tests.support import assert_same_rows, read_rows, run_statement, drop_columns

JOBS = [
    "kpi_summary",
    "point_store_fields",
    "incident_feed_publish",
    "post_topic_split",
    "trusted_posts",
    "empty_column_pruning",
]


def read_json_lines(directory):
    return [
        json.loads(line)
        for part_file in directory.glob("*.json")
        for line in part_file.read_bytes().splitlines()
    ]


def test_kpi_summary_writes_five_tables_and_nested_json(tables, lakes, result_of):
    output_dir = lakes / "kpi_summary/exploitation"
    (summary,) = read_json_lines(output_dir / "kpi_summary")
    assert parse_iso_timestamp(summary.pop("generation_timestamp"))
    assert list(summary) == [
        "passenger_metrics",
        "environmental_metrics",
        "spatial_metrics",
    ]
    assert [
        {name: value for metrics in summary.values() for name, value in metrics.items()}
    ] == result_of("kpi_summary")
    for name in (
        "peak_slots",
        "station_usage",
        "co2_trends",
        "energy_mix",
        "district_flow",
    ):
        assert_same_rows(
            pq.read_table(output_dir / name).to_pylist(), run_statement(tables, name)
        )
    flows = (
        pq.read_table(output_dir / "station_usage")["total_passenger_flow"]
        .drop_null()
        .to_pylist()
    )
    assert flows == sorted(flows, reverse=True)


def test_point_store_is_partitioned_and_stores_tags_as_columns(lakes, result_of):
    may_partition = pq.read_table(
        lakes
        / "point_store_fields/trusted/point_store/measurement=emissions/year_month=2025-05"
    )
    assert 0 < may_partition.num_rows < len(result_of("point_store_fields"))
    assert all(
        row["series"].endswith(f"nom_estacio={row['nom_estacio']}")
        for row in may_partition.to_pylist()
    )


def test_incident_messages_are_plain_json(tables, lakes, result_of):
    values = pq.read_table(lakes / "incident_feed_publish/topics/road_incidents")[
        "value"
    ].to_pylist()
    messages = [
        message | {"timestamp": parse_iso_timestamp(message["timestamp"])}
        for message in map(json.loads, values)
    ]
    expected = drop_columns(
        feeds.incidents(read_rows(tables, "feed_payloads")),
        "payload_id",
        "feature_index",
    )
    assert_same_rows(messages, expected)
    assert len(messages) == len(result_of("incident_feed_publish"))


def test_full_posts_are_partitioned_by_category(lakes, result_of):
    lake = lakes / "post_topic_split"
    categorized_posts = result_of("post_topic_split")
    (report,) = pq.read_table(lake / "audit/post_categories").to_pylist()
    for category in ("Transport", "Other"):
        partition = pq.read_table(lake / f"exploitation/posts/category={category}")
        assert (
            partition.num_rows
            == report[category]
            == sum(row["category"] == category for row in categorized_posts)
        )
        assert {"text", "likes", "image_binary"} < set(partition.column_names)


def test_trusted_post_images_are_stored_but_excluded_from_manifest(
    tables, lakes, result_of
):
    lake = lakes / "trusted_posts"
    images_by_row_id = {
        row["row_id"]: row["image_binary"] for row in read_rows(tables, "posts")
    }
    stored_posts = pq.read_table(lake / "trusted/posts").to_pylist()
    assert all(
        row["image_binary"] == images_by_row_id[row["row_id"]] for row in stored_posts
    )
    manifest = read_json_lines(lake / "audit/manifests/trusted_posts")
    assert_same_rows(manifest, result_of("trusted_posts"), {"image_size_kb": 1e-4})
    funnel = pq.read_table(lake / "audit/post_cleaning").to_pylist()
    assert funnel == run_statement(tables, "post_cleaning_funnel")


def test_pruned_readings_preserve_retained_column_order(tables, lakes, result_of):
    column_stats = sorted(
        result_of("empty_column_pruning"), key=lambda row: row["column_index"]
    )
    stored_readings = pq.read_table(
        lakes / "empty_column_pruning/trusted/air_reading_details"
    )
    assert stored_readings.column_names == [
        row["column_name"] for row in column_stats if row["kept"]
    ]
    assert stored_readings.num_rows == len(read_rows(tables, "air_readings"))
