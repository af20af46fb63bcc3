"""Test that streams lose no data and produce the same rows regardless of file mtimes. All payloads are synthetic."""

import json
import os

import pytest

from kerbside.cli import discover_jobs
from kerbside.sources.lake import Lake
from kerbside.streaming import kafka, landing, live, publishing, relays
from kerbside.streaming.runner import Intake
from tests.plain import feeds, social
from tests.support import (
    assert_same_rows,
    collect,
    append_input_file,
    png,
    read_rows,
    run_statement,
    run_concurrently,
    utc,
)

ORDERED_JOB_INPUTS = {
    "stream_route_changes": "route_polls",
    "post_stream_landing": "social_payloads",
    "stream_post_categories": "posts",
}
SECONDS_PER_YEAR = 365 * 86_400


def backdate(input_dir, table, file_index, seconds):
    path = input_dir / f"{table}.parquet/part-{file_index:03d}.parquet"
    os.utime(path, (path.stat().st_mtime - seconds,) * 2)


def test_backdated_file_is_ingested_after_restart(spark, input_dir, lake_dir):
    for file_index in range(2):
        append_input_file(
            input_dir,
            "road_incidents",
            [{"msg_id": file_index, "timestamp": utc(2025, 3, 1)}],
        )
        backdate(input_dir, "road_incidents", file_index, file_index * SECONDS_PER_YEAR)
        assert (
            landing.incident_stream_landing(spark, str(input_dir), lake_dir).count()
            == file_index + 1
        )


@pytest.fixture(scope="module")
def with_shuffled_dates(spark, small_tables, tmp_path_factory):
    jobs = discover_jobs()
    input_dirs = {
        name: tmp_path_factory.mktemp(name) / "in + é" for name in ORDERED_JOB_INPUTS
    }

    def run_job(name):
        input_dir = input_dirs[name]
        rows = read_rows(small_tables, ORDERED_JOB_INPUTS[name])
        input_dir.mkdir()
        for table in ("stored_files", "term_lists"):
            (input_dir / f"{table}.parquet").symlink_to(
                f"{small_tables}/{table}.parquet"
            )
        for file_index in range(3):
            append_input_file(input_dir, ORDERED_JOB_INPUTS[name], rows[file_index::3])
            backdate(
                input_dir,
                ORDERED_JOB_INPUTS[name],
                file_index,
                file_index * SECONDS_PER_YEAR,
            )
        multi_batch_rows = collect(
            jobs[name](
                spark,
                str(input_dir),
                str(input_dir.parent / "lake"),
                Intake(files_per_batch=1),
            )
        )
        return (
            multi_batch_rows,
            collect(jobs[name](spark, small_tables)),
            len(list(input_dir.parent.glob("lake/control/ranges/*/done-*"))),
        )

    return run_concurrently(run_job, ORDERED_JOB_INPUTS)


@pytest.mark.parametrize("name", ORDERED_JOB_INPUTS)
def test_batches_are_ordered_by_id_regardless_of_file_order(with_shuffled_dates, name):
    multi_batch_rows, single_batch_rows, batch_count = with_shuffled_dates[
        name
    ].result()
    assert_same_rows(multi_batch_rows, single_batch_rows)
    assert batch_count == 3


def test_out_of_order_poll_is_quarantined_without_emitting_event(
    spark, input_dir, lake_dir
):
    def make_poll(poll_id):
        response = {
            "status": "OK",
            "routes": [{"legs": [{"duration": {"value": poll_id}}]}],
        }
        return {"poll_id": poll_id, "ruta": "a", "response": json.dumps(response)}

    for poll_ids in ([5], [3], [4, 6]):
        append_input_file(input_dir, "route_polls", map(make_poll, poll_ids))
        events_df = live.stream_route_changes(spark, str(input_dir), lake_dir)
    assert sorted(events_df.select("poll_id", "previous_traffic_sec").collect()) == [
        (5, None),
        (6, 5),
    ]
    quarantined_df = spark.read.parquet(
        f"{lake_dir}/quarantine/out_of_order/stream_route_changes"
    )
    assert sorted(row.poll_id for row in quarantined_df.collect()) == [3, 4]


def test_running_means_handle_extreme_coordinates(spark, input_dir, lake_dir):
    common_fields = {"road": "A-2", "timestamp": utc(2025, 3, 1), "longitude": 2.0}
    msg_ids = iter(range(99))
    for latitudes in (
        {1: 41.0, 2: 3.4e38, 3: 1e6, 11: 41.0, 12: 1e23},
        {12: 43.0, 3: 2e6},
    ):
        messages = [
            {"msg_id": next(msg_ids), "id": n, "cause": str(n // 10), "latitude": y}
            for n, y in latitudes.items()
        ]
        append_input_file(
            input_dir,
            "road_incidents",
            (common_fields | message for message in messages),
        )
        clusters_df = live.stream_incident_clusters(spark, str(input_dir), lake_dir)
        assert_same_rows(clusters_df, run_statement(input_dir, "incident_clusters"))


def test_late_arriving_details_update_landed_post(spark, input_dir, lake_dir):
    uri = "at://did:a/app.bsky.feed.post/k"
    embed = {"$type": "app.bsky.embed.images", "images": [{}, {"fullsize": "a.png"}]}
    commit = {
        "operation": "create",
        "collection": "app.bsky.feed.post",
        "rkey": "k",
        "record": {"embed": embed},
    }
    event = {
        "feed": "post_event",
        "body": json.dumps({"did": "did:a", "commit": commit}),
    }
    thread = {
        "feed": "post_thread",
        "request": uri,
        "body": json.dumps({"thread": {"post": {"likeCount": 7}}}),
    }
    append_input_file(
        input_dir,
        "term_lists",
        [{"list_name": "account", "term": "did:a", "source": "news"}],
    )
    append_input_file(
        input_dir,
        "stored_files",
        [{"address": "a.png", "saved_at": utc(2025, 3, 1), "content": png(3, 4)}],
    )

    for payload_id, (delivery, likes) in enumerate(
        [(event, None), (thread, 7), (event, 7)]
    ):
        append_input_file(
            input_dir, "social_payloads", [delivery | {"payload_id": payload_id}]
        )
        landed_df = relays.post_feed_relay(spark, str(input_dir), lake_dir)
        assert landed_df.select(
            "payload_id", "media_index", "image_width", "likes"
        ).collect() == [(0, 0, 3, likes)]

    published_df = publishing.post_feed_publish(spark, str(input_dir), lake_dir)
    assert sorted(
        published_df.select("payload_id", "likes", "media_count").collect()
    ) == [(0, 7, 2), (2, 7, 2)]
    quarantined_df = spark.read.parquet(f"{lake_dir}/quarantine/relayed/posts")
    assert quarantined_df.select("payload_id", "error").collect() == [
        (2, "Duplicate post")
    ]
    assert spark.read.parquet(
        f"{lake_dir}/landing/relayed/posts"
    ).first().image_binary == png(3, 4)


def test_relayed_posts_match_published_messages(spark, tables, lake_dir):
    landed_rows = collect(relays.post_feed_relay(spark, tables, lake_dir))
    topic_rows = collect(
        spark.read.parquet(f"{lake_dir}/topics/posts").orderBy("payload_id")
    )
    messages = [
        {"payload_id": row["payload_id"], "feed": "post_message", "body": row["value"]}
        for row in topic_rows
    ]
    files = {
        row["address"]: row["content"] for row in read_rows(tables, "stored_files")
    }
    assert any(row["image_width"] for row in landed_rows)
    assert_same_rows(landed_rows, social.landed_posts(messages, files)[0])


def test_incident_consumer_depends_only_on_topic(spark, tables, input_dir, lake_dir):
    assert relays.incident_feed_relay(
        spark, str(input_dir), lake_dir, side="consumer"
    ).isEmpty()
    assert relays.incident_feed_relay(
        spark, tables, lake_dir, side="producer"
    ).isEmpty()
    malformed_df = spark.createDataFrame(
        [(-1, 0, '{"id": 1')], "payload_id bigint, item_index int, value string"
    )
    publishing.incident_topic(Lake(spark, tables, lake_dir)).append(malformed_df, 1)

    landed_df = relays.incident_feed_relay(
        spark, str(input_dir), lake_dir, side="consumer"
    )

    published = list(feeds.incidents(read_rows(tables, "feed_payloads")))
    expected = [
        row | {"year_month": f"{row['timestamp']:%Y-%m}"}
        for row in published
        if row["timestamp"]
    ]
    assert_same_rows(landed_df, expected)
    errors_df = (
        spark.read.parquet(f"{lake_dir}/quarantine/relayed/road_incidents")
        .groupBy("error")
        .count()
    )
    assert dict(errors_df.collect()) == {
        "Undecodable message": 1,
        "Missing timestamp": len(published) - len(expected),
    }


def test_consumers_accept_kafka_records(spark, input_dir, lake_dir, tmp_path):
    schema = (
        "offset bigint, partition int, timestamp timestamp, key binary, value binary"
    )
    message = json.dumps(
        {"id": 7, "uri": "u", "timestamp": "2025-03-01T00:00:00Z"}
    ).encode()
    spark.createDataFrame(
        [(n, 0, None, None, message) for n in (2, 1)], schema
    ).write.parquet(str(tmp_path / "broker"))
    deliveries_df = kafka.to_deliveries(
        spark.readStream.schema(schema).parquet(str(tmp_path / "broker")),
        "post_message",
    )
    append_input_file(input_dir, "stored_files", [])
    job_args = spark, str(input_dir), lake_dir

    incidents_df = relays.incident_feed_relay(
        *job_args, Intake(source=kafka.to_incident_messages(deliveries_df)), "consumer"
    )
    posts_df = landing.post_stream_landing(*job_args, Intake(source=deliveries_df))

    assert incidents_df.select("id", "year_month").collect() == [(7, "2025-03")] * 2
    assert posts_df.select("payload_id", "uri").collect() == [
        (kafka.MAX_TOPIC_PARTITIONS, "u")
    ]
