"""End-to-end feed pipelines: a producer publishes JSON messages to a topic and a consumer ingests them.

The producer and consumer share only the topic and have separate checkpoints, so ``side`` can run either one
independently, at any time and in a separate application. Their tables are stored in ``relayed`` directories.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside import schemas
from kerbside.functions.times import utc_month
from kerbside.operators import post_intake
from kerbside.session import run_concurrently
from kerbside.sources import feeds, social
from kerbside.sources.lake import Lake
from kerbside.streaming import landing, publishing
from kerbside.streaming.runner import (
    CATCH_UP_OPTIONS,
    Intake,
    read_stream,
    run_in_order,
    run_stream,
    with_cached_batch,
)

PRODUCER, CONSUMER = "producer", "consumer"

RELAYED_INCIDENT_SCHEMA = (
    f"payload_id bigint, item_index int, year_month string, {schemas.INCIDENT_SCHEMA}"
)
CORRECTION_SCHEMA = f"payload_id bigint, revision bigint, {schemas.POST_DETAILS_SCHEMA}"


def incident_feed_relay(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
    side: str | None = None,
) -> DataFrame:
    """Publish incidents from the polled documents and ingest the messages, partitioned by event month."""
    lake = Lake(spark, input_dir, lake_dir)
    landing_table = lake.batch_table(
        "landing/relayed/road_incidents", RELAYED_INCIDENT_SCHEMA, ["year_month"]
    )

    def consume(intake: Intake) -> None:
        messages = feeds.decode_incident_messages(
            read_stream(publishing.incident_topic(lake).source(), intake)
        )
        with_month = messages.withColumn("year_month", utc_month(col("timestamp")))
        handler = with_cached_batch(
            landing.make_landing_handler(lake, "relayed/road_incidents", landing_table)
        )
        run_stream(lake, "relayed_incidents", with_month, handler, intake)

    _run_producer_consumer(
        spark,
        partial(publishing.incident_feed_publish, spark, input_dir, lake.root),
        consume,
        intake,
        side,
    )
    return landing_table.read().withColumnRenamed("item_index", "feature_index")


def post_feed_relay(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
    side: str | None = None,
) -> DataFrame:
    """Publish new posts from followed accounts, then deduplicate and ingest them with their images.

    Late-arriving details are appended to a separate ``post_corrections`` table and merged on read, which avoids
    rewriting the image bytes.
    """
    lake = Lake(spark, input_dir, lake_dir)
    posts = landing.PostLanding(lake, "relayed/posts")
    corrections = lake.batch_table(
        "landing/relayed/post_corrections", CORRECTION_SCHEMA
    )

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        payloads = messages.withColumnRenamed("value", "body")
        corrections.append(
            social.decode_post_messages(
                payloads.filter("is_correction"), "body", "revision"
            ),
            batch_id,
        )
        posts.land(payloads.filter(~col("is_correction")), batch_id)

    def consume(intake: Intake) -> None:
        run_in_order(
            lake,
            "relayed_posts",
            publishing.post_topic(lake).source(),
            "revision",
            write_batch,
            intake,
        )

    _run_producer_consumer(
        spark,
        partial(publishing.post_feed_publish, spark, input_dir, lake.root),
        consume,
        intake,
        side,
    )
    return post_intake.apply_corrections(posts.records(), corrections.read())


def _run_producer_consumer(
    spark: SparkSession,
    produce: Callable[[Intake], object],
    consume: Callable[[Intake], None],
    intake: Intake,
    side: str | None,
) -> None:
    """Run the selected side, or both: concurrently if they run indefinitely, otherwise sequentially.

    The ``intake.source`` override applies to the consumer only when it runs alone.
    """
    if side is not None:
        {PRODUCER: produce, CONSUMER: consume}[side](intake)
    elif intake.every:
        run_concurrently(
            spark,
            [partial(produce, intake), partial(consume, replace(intake, source=None))],
        )
    else:
        produce(intake)
        consume(replace(intake, source=None))
