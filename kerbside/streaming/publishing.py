"""Jobs that publish raw payloads as JSON messages, one per incident or post.

Messages are stored as unkeyed UTF-8 JSON in a topic's ``value`` column, along with the ID of their source payload.
The optional ``forward`` callback can send each stored batch to a broker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, size, struct

from kerbside import schemas
from kerbside.functions.documents import decode_json, encode_json
from kerbside.operators import post_intake
from kerbside.operators.rows import (
    build_partition_filter,
    last_per_key,
    prefilter_by_keys,
    split_rejects,
)
from kerbside.session import cached, materialize
from kerbside.sources import feeds, social
from kerbside.sources.lake import Lake, Topic
from kerbside.streaming.runner import (
    CATCH_UP_OPTIONS,
    Intake,
    read_stream,
    run_in_order,
    run_stream,
    with_cached_batch,
)

Forwarder = Callable[[DataFrame], None]


def incident_topic(lake: Lake) -> Topic:
    """Return the incident topic. Each row includes the incident's index in its source document."""
    return lake.topic(
        "road_incidents", "payload_id bigint, item_index int, value string"
    )


def post_topic(lake: Lake) -> Topic:
    """Return the post topic. For each ``payload_id``, the highest ``revision`` supersedes the others."""
    return lake.topic(
        "posts",
        "payload_id bigint, revision bigint, is_correction boolean, uri string, value string",
    )


def incident_feed_publish(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
    forward: Forwarder | None = None,
) -> DataFrame:
    """Publish one message per incident in the polled GML documents and return the decoded messages."""
    lake = Lake(spark, input_dir, lake_dir)
    topic = incident_topic(lake)
    quarantine = lake.batch_table(
        "quarantine/incident_documents", schemas.REJECT_SCHEMA
    )

    @with_cached_batch
    def publish(batch: DataFrame, batch_id: int) -> None:
        incidents, rejected = split_rejects(batch)
        quarantine.append(rejected, batch_id)
        message = encode_json(struct(*schemas.column_names(schemas.INCIDENT_SCHEMA)))
        _publish_batch(incidents.withColumn("value", message), topic, batch_id, forward)

    documents = read_stream(lake.source("feed_payloads", "incident_gml"), intake)
    run_stream(
        lake, "incident_feed_publish", feeds.parse_incidents(documents), publish, intake
    )
    decoded = inline(array(decode_json(col("value"), schemas.INCIDENT_SCHEMA)))
    return topic.read().select(
        "payload_id", col("item_index").alias("feature_index"), decoded
    )


def post_feed_publish(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
    forward: Forwarder | None = None,
) -> DataFrame:
    """Publish new posts from followed accounts, enriched with author, engagement and media details.

    If details arrive after a post was published, it is republished as a correction. Returns the latest decoded
    message for each post event.
    """
    lake = Lake(spark, input_dir, lake_dir)
    topic = post_topic(lake)
    details_table = lake.batch_table(
        "control/post_details",
        f"payload_id bigint, uri string, {schemas.POST_DETAILS_SCHEMA}",
    )

    def publish(payloads: DataFrame, batch_id: int) -> None:
        events, thread_responses = (
            payloads.filter(col("feed") == feed)
            for feed in ("post_event", "post_thread")
        )
        details = details_table.batch(batch_id).replace(
            social.parse_post_details(thread_responses)
        )
        posts = post_intake.filter_followed_accounts(
            social.parse_post_events(events), lake.input("term_lists")
        )
        posts = posts.drop("did").withColumn("is_correction", lit(False))
        if batch_id > 0:
            posts = posts.unionByName(
                _read_previously_published(topic, batch_id, details).select(
                    posts.columns
                )
            )
        with cached(posts):
            if batch_id > 0:
                previous_details = prefilter_by_keys(
                    details_table.before(batch_id), posts, ["uri"]
                )
                details = last_per_key(
                    details.unionByName(previous_details), ["uri"], "payload_id"
                )
            message_columns = {
                "value": social.encode_post_message(),
                "revision": lit(batch_id),
            }
            enriched_posts = post_intake.attach_details(
                posts, details.drop("payload_id")
            )
            _publish_batch(
                enriched_posts.withColumns(message_columns), topic, batch_id, forward
            )

    source = lake.source("social_payloads", "post_event", "post_thread")
    run_in_order(lake, "post_feed_publish", source, "payload_id", publish, intake)
    messages = social.decode_post_messages(
        last_per_key(topic.read(), ["payload_id"], "revision"), "value"
    )
    return messages.withColumn("media_count", size("media_urls")).drop(
        "media_urls", "error"
    )


def _read_previously_published(
    topic: Topic, batch_id: int, details: DataFrame
) -> DataFrame:
    """Return earlier posts matching ``details``, as corrections. Only batches with a match are fully scanned."""
    published = topic.read_with_batch_id().filter(
        (col("batch_id") < batch_id) & ~col("is_correction")
    )
    partition_filter = build_partition_filter(
        prefilter_by_keys(published.select("uri", "batch_id"), details, ["uri"]),
        ["batch_id"],
    )
    matched = prefilter_by_keys(
        published.filter(partition_filter), details, ["uri"]
    ).join(details, "uri", "left_semi")
    return social.decode_post_messages(materialize(matched), "value").withColumn(
        "is_correction", lit(True)
    )


def _publish_batch(
    messages: DataFrame, topic: Topic, batch_id: int, forward: Forwarder | None
) -> None:
    topic.append(messages, batch_id)
    if forward:
        forward(topic.batch(batch_id).read())
