"""Streaming jobs that ingest road incidents, air readings, rail notices and social posts into the landing zone."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    when,
)

from kerbside import schemas
from kerbside.functions.times import utc_month
from kerbside.operators import audit, notices, post_intake
from kerbside.operators.rows import split_rejects, union_by_name
from kerbside.session import cached
from kerbside.sources import feeds, social
from kerbside.sources.lake import BatchTable, Lake, append_concurrently
from kerbside.sources.stored_images import StoredImages
from kerbside.streaming.runner import (
    CATCH_UP_OPTIONS,
    BatchHandler,
    Intake,
    read_stream,
    run_in_order,
    run_stream,
    with_cached_batch,
)

BATCH_LOG_SCHEMA = (
    "dataset string, logged_at timestamp, records_ingested bigint, errors bigint, processing_time_sec double, "
    "previous_record_count bigint, change_percentage double"
)
LANDED_INCIDENT_SCHEMA = f"msg_id bigint, year_month string, {schemas.INCIDENT_SCHEMA}"
LANDED_READING_SCHEMA = (
    f"payload_id bigint, item_index int, {schemas.AIR_READING_SCHEMA}"
)
LANDED_NOTICE_SCHEMA = "payload_id bigint, item_index int, received_at timestamp, notice map<string, string>, year_month string"
POST_RECORD_SCHEMA = (
    f"payload_id bigint, media_index int, {schemas.POST_SCHEMA}, image_url string, image_path string, "
    "image_width int, image_height int, image_size_kb float"
)


def incident_stream_landing(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Ingest incident messages, partitioned by event month. Late messages are never dropped."""
    lake = Lake(spark, input_dir, lake_dir)
    messages = read_stream(lake.source("road_incidents"), intake).withColumns(
        {
            "year_month": utc_month(col("timestamp")),
            "error": when(isnull("timestamp"), "Missing timestamp"),
        }
    )
    landing_table = lake.batch_table(
        "landing/road_incidents", LANDED_INCIDENT_SCHEMA, ["year_month"]
    )
    handler = make_landing_handler(
        lake, "road_incidents", landing_table, schemas.REJECTED_INCIDENT_SCHEMA
    )
    run_stream(lake, "road_incidents", messages, handler, intake)
    return landing_table.read()


def air_stream_landing(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Ingest air quality messages as one row per reading, preserving the raw field values."""
    lake = Lake(spark, input_dir, lake_dir)
    readings = feeds.parse_air_readings(
        read_stream(lake.source("feed_payloads", "air_json"), intake)
    )
    landing_table = lake.batch_table("landing/air_readings", LANDED_READING_SCHEMA)
    run_stream(
        lake,
        "air_readings",
        readings,
        with_cached_batch(make_landing_handler(lake, "air_readings", landing_table)),
        intake,
    )
    return landing_table.read()


def notice_stream_landing(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Ingest schemaless rail notices, partitioned by month received, and return one row per field."""
    lake = Lake(spark, input_dir, lake_dir)
    parsed = feeds.parse_notices(
        read_stream(lake.source("feed_payloads", "rail_notices"), intake)
    )
    with_month = parsed.withColumn("year_month", utc_month(col("received_at")))
    landing_table = lake.batch_table(
        "landing/rail_notices", LANDED_NOTICE_SCHEMA, ["year_month"]
    )
    run_stream(
        lake,
        "rail_notices",
        with_month,
        with_cached_batch(make_landing_handler(lake, "rail_notices", landing_table)),
        intake,
    )
    return notices.unpivot_notice_fields(landing_table.read())


def post_stream_landing(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Ingest deduplicated posts with one row per image, logging duplicates and failed images.

    Each batch is deduplicated against all previously ingested posts, so redeliveries are detected at any delay.
    """
    lake = Lake(spark, input_dir, lake_dir)
    posts = PostLanding(lake, "posts")
    run_in_order(
        lake,
        "posts",
        lake.source("social_payloads", "post_message"),
        "payload_id",
        posts.land,
        intake,
    )
    return posts.records()


class PostLanding:
    """Manages the landing table for posts and their images, along with its manifest and failure log."""

    def __init__(self, lake: Lake, name: str) -> None:
        self._posts = lake.asset_table(name, POST_RECORD_SCHEMA)
        self._failures = lake.batch_table(
            f"quarantine/{name}", post_intake.FAILURE_SCHEMA
        )
        self._images = StoredImages(lake, name)

    def land(self, payloads: DataFrame, batch_id: int) -> None:
        """Parse, deduplicate and write a batch of post messages, quarantining failures."""
        media_keys = ["payload_id", "media_index"]
        with (
            cached(social.parse_post_messages(payloads)) as parsed,
            cached(
                post_intake.reject_duplicates(parsed, self._posts.rows.before(batch_id))
            ) as messages,
            cached(
                self._images.attach_measures(
                    post_intake.explode_media_items(messages), "image_url", media_keys
                )
            ) as with_metadata,
        ):
            media = post_intake.validate_media(with_metadata)
            with_bytes = self._images.attach_bytes(
                media.filter(isnull("error")), "image_url", media_keys
            )
            append_concurrently(
                batch_id,
                (self._failures, post_intake.get_failures(messages, media)),
                (self._posts, post_intake.landed_rows(messages, with_bytes)),
            )

    def records(self) -> DataFrame:
        """Return all ingested rows without the image bytes."""
        return self._posts.records().drop("image_path")


def make_landing_handler(
    lake: Lake,
    dataset: str,
    landing_table: BatchTable,
    reject_schema: str = schemas.REJECT_SCHEMA,
) -> BatchHandler:
    """Build a handler that writes valid rows, quarantines rows with an ``error`` and logs batch metrics."""
    quarantine = lake.batch_table(f"quarantine/{dataset}", reject_schema)
    batch_log = lake.batch_table(f"audit/batches/{dataset}", BATCH_LOG_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        accepted, rejected = split_rejects(batch)
        written_dfs = [
            landing_table.batch(batch_id).replace(accepted),
            quarantine.batch(batch_id).replace(rejected),
        ]
        record_count = count_if(isnull("error")).alias("records_ingested")
        error_count = count("error").alias("errors")
        previous_count = (
            batch_log.batch(batch_id - 1).read().select("records_ingested").scalar()
        )
        audit_columns = {
            "dataset": lit(dataset),
            "logged_at": current_timestamp(),
            "processing_time_sec": lit(time.monotonic() - start_time),
            **audit.build_change_columns(col("records_ingested"), previous_count),
        }
        batch_log.append(
            union_by_name(written_dfs)
            .agg(record_count, error_count)
            .withColumns(audit_columns),
            batch_id,
        )

    return write_batch
