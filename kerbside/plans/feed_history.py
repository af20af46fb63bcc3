"""Reports on feed ingestion history and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from kerbside.operators import audit, notices, post_intake
from kerbside.operators.rows import split_rejects, union_tagged
from kerbside.session import cached
from kerbside.sources import feeds, sheets, social
from kerbside.sources.lake import Lake
from kerbside.sources.stored_images import StoredImages

_PARSERS = (
    ("feed_payloads", "passenger_csv", sheets.parse_passenger_files),
    ("feed_payloads", "indicator_csv", sheets.parse_indicator_sheets),
    ("feed_payloads", "incident_gml", feeds.parse_incidents),
    ("feed_payloads", "air_json", feeds.parse_air_readings),
    ("feed_payloads", "rail_notices", feeds.parse_notices),
    ("feed_payloads", "ingest_log", feeds.read_run_logs),
    ("social_payloads", "post_event", social.read_events),
    ("social_payloads", "post_thread", social.read_threads),
    ("social_payloads", "post_message", social.parse_post_messages),
    ("social_payloads", "tweet_search", social.parse_tweets),
    ("social_payloads", "image_search", social.read_image_searches),
)


def ingest_log_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Combine the run logs, handling schema drift, and compare each load with its dataset's previous load."""
    entries = feeds.parse_run_logs(
        Lake(spark, input_dir, lake_dir).deliveries("feed_payloads", "ingest_log")
    )
    return audit.with_record_count_changes(entries)


def notice_lifetimes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate rail notices across polls, returning each with its first-seen and last-seen times."""
    polls = Lake(spark, input_dir, lake_dir).deliveries("feed_payloads", "rail_notices")
    return notices.compute_notice_lifetimes(feeds.parse_notice_listings(polls))


def feed_reject_summary(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count parser rejects by feed and error, with the first and last affected payload IDs."""
    lake = Lake(spark, input_dir, lake_dir)
    parsed = {
        feed: parse(lake.deliveries(table, feed)).select("payload_id", "error")
        for table, feed, parse in _PARSERS
    }
    _, rejected = split_rejects(union_tagged(parsed, "feed"))
    return rejected.groupBy("feed", "error").agg(
        count("*").alias("rejects"),
        count_distinct("payload_id").alias("deliveries"),
        F.min("payload_id").alias("first_payload_id"),
        F.max("payload_id").alias("last_payload_id"),
    )


def post_failure_log(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Log each rejected post message and media item with its failure reason, without transferring image bytes."""
    lake = Lake(spark, input_dir, lake_dir)
    failures = lake.batch_table("audit/post_failures", post_intake.FAILURE_SCHEMA)
    seen_posts = lake.batch_table("control/seen_posts", "uri string")
    source = lake.source("social_payloads", "post_message")
    image_store = StoredImages(lake, "post_failures", sizes_only=True)
    for payloads, batch_id in lake.new_load("post_failures", source, "payload_id"):
        with (
            cached(
                social.parse_post_messages(payloads).select(
                    "payload_id", "uri", "media", "error"
                )
            ) as parsed,
            cached(
                post_intake.reject_duplicates(parsed, seen_posts.before(batch_id))
            ) as messages,
        ):
            seen_posts.append(parsed, batch_id)
            media_with_sizes = image_store.attach_measures(
                post_intake.explode_media_items(messages),
                "image_url",
                ["payload_id", "media_index"],
            )
            failures.append(
                post_intake.get_failures(
                    messages, post_intake.validate_media(media_with_sizes)
                ),
                batch_id,
            )
    return failures.read()
