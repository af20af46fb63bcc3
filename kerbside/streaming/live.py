"""Streaming jobs that incrementally update the tables under ``live`` in the lake.

Duplicates and corrections can arrive arbitrarily late, so history is persisted in tables rather than in streaming
state, which a watermark would have to expire.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from kerbside.functions.times import month_key
from kerbside.operators import air, audit, incidents, moving_clusters, posts, routes
from kerbside.operators.rows import build_partition_filter, drop_existing_keys
from kerbside.operators.terms import TermLists
from kerbside.plans.trusted_zone import StationDayStore
from kerbside.schemas import column_names
from kerbside.session import cached
from kerbside.sources import feeds
from kerbside.sources.lake import Lake
from kerbside.streaming.runner import (
    CATCH_UP_OPTIONS,
    Intake,
    read_stream,
    run_in_order,
    run_stream,
)

_MONTH_PARTITION_COLUMNS = ["year_month"]
_VOLUME_SCHEMA = ", ".join(f"{name} bigint" for name in audit.VOLUME_COLUMNS)

ROUTE_CHANGE_SCHEMA = (
    "poll_id bigint, route_name string, received_at timestamp, congestion_level string, "
    "duration_in_traffic_sec bigint, previous_level string, previous_traffic_sec bigint"
)
POST_COUNT_SCHEMA = (
    "day date, source string, category string, post_count bigint, posts_with_image bigint, likes bigint, "
    "year_month string"
)


def stream_incident_clusters(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Maintain the incident count and centroid per road and cause. Redelivered messages have no effect."""
    lake = Lake(spark, input_dir, lake_dir)
    clusters = lake.table("live/incident_clusters", incidents.CLUSTER_SCHEMA)
    positions = lake.batch_table(
        "live/incident_positions",
        moving_clusters.POSITION_DELTA_SCHEMA,
        _MONTH_PARTITION_COLUMNS,
    )

    def update_clusters(batch: DataFrame, batch_id: int) -> None:
        with cached(moving_clusters.get_latest_positions(batch)) as latest:
            history = positions.before(batch_id)
            if batch_id > 0:
                history = history.filter(
                    build_partition_filter(latest, _MONTH_PARTITION_COLUMNS)
                )
            deltas = positions.batch(batch_id).replace(
                moving_clusters.compute_position_deltas(latest, history)
            )

        def update_state(
            name: str,
            schema: str,
            apply_deltas: Callable[[DataFrame, DataFrame], DataFrame],
        ) -> DataFrame:
            previous_state, current_state = (
                lake.state(name, schema, version)
                for version in (batch_id - 1, batch_id)
            )
            return current_state.replace(apply_deltas(previous_state.read(), deltas))

        totals = update_state(
            "incident_clusters",
            moving_clusters.CLUSTER_TOTAL_SCHEMA,
            moving_clusters.add_up,
        )
        outliers = update_state(
            "incident_strays",
            moving_clusters.OUTLIER_SCHEMA,
            moving_clusters.keep_strays,
        )
        clusters.write(moving_clusters.compute_centroids(totals, outliers))

    messages = read_stream(lake.source("road_incidents"), intake)
    run_stream(
        lake,
        "stream_incident_clusters",
        moving_clusters.positions(messages),
        update_clusters,
        intake,
    )
    return clusters.read()


def stream_air_days(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Maintain the daily mean per station, handling incomplete, duplicate, corrected and late readings."""
    lake = Lake(spark, input_dir, lake_dir)
    daily_store = StationDayStore(lake, "live/air_days")
    run_stream(
        lake,
        "stream_air_days",
        read_stream(lake.source("air_readings"), intake),
        daily_store.add,
        intake,
    )
    return daily_store.table.read().select(
        column_names(air.STATION_DAY_WITH_COUNTS_SCHEMA)
    )


def stream_route_changes(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Emit an event whenever a route's congestion level or traffic duration changes."""
    lake = Lake(spark, input_dir, lake_dir)
    events = lake.batch_table("live/route_changes", ROUTE_CHANGE_SCHEMA)

    def emit_changes(polls: DataFrame, batch_id: int) -> None:
        valid_polls = feeds.parse_route_polls(polls).filter(isnull("error"))
        previous_states = lake.state(
            "routes", routes.LAST_STATE_SCHEMA, batch_id - 1
        ).read()
        with cached(
            valid_polls.select(
                "poll_id", "received_at", *column_names(routes.LAST_STATE_SCHEMA)
            )
        ) as states:
            changes = events.batch(batch_id).replace(
                routes.detect_state_changes(states, previous_states)
            )
        lake.state("routes", routes.LAST_STATE_SCHEMA, batch_id).write(
            routes.get_latest_states(changes, previous_states)
        )

    # Skip late polls: one older than its route's latest state would emit a spurious change event.
    run_in_order(
        lake,
        "stream_route_changes",
        lake.source("route_polls"),
        "poll_id",
        emit_changes,
        intake,
        keep_late=False,
    )
    return events.read()


def stream_post_categories(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Maintain daily counts of transport and other posts per account, deduplicating posts across batches."""
    lake = Lake(spark, input_dir, lake_dir)
    terms = TermLists(lake.input("term_lists"))
    seen_uris = lake.batch_table("live/post_categories_seen", "uri string")
    increments = lake.batch_table(
        "live/post_categories_added", POST_COUNT_SCHEMA, _MONTH_PARTITION_COLUMNS
    )
    counts = lake.table(
        "live/post_categories", POST_COUNT_SCHEMA, _MONTH_PARTITION_COLUMNS
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        required_columns = [
            "row_id",
            "received_at",
            "uri",
            "timestamp",
            "text",
            "source",
            "image_url",
            "likes",
        ]
        with (
            cached(posts.clean_posts(batch.select(required_columns))) as cleaned_posts,
            cached(
                drop_existing_keys(cleaned_posts, seen_uris.before(batch_id), "uri")
            ) as new_posts,
        ):
            daily_counts = posts.compute_daily_counts(
                posts.classify(new_posts, terms)
            ).withColumn("year_month", month_key(col("day")))
            batch_increments = increments.batch(batch_id).replace(daily_counts)
            seen_uris.append(new_posts, batch_id)
        affected_rows = increments.before(batch_id + 1).filter(
            build_partition_filter(batch_increments, _MONTH_PARTITION_COLUMNS)
        )
        totals = (
            F.sum(name).alias(name)
            for name in ("post_count", "posts_with_image", "likes")
        )
        counts.replace_partitions(
            affected_rows.groupBy("year_month", "day", "source", "category").agg(
                *totals
            )
        )

    run_in_order(
        lake,
        "stream_post_categories",
        lake.source("posts"),
        "row_id",
        update_counts,
        intake,
    )
    return counts.read().drop("year_month")


def stream_feed_audit(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intake: Intake = CATCH_UP_OPTIONS,
) -> DataFrame:
    """Monitor the three polled feeds for malformed messages and changes in daily record volume."""
    lake = Lake(spark, input_dir, lake_dir)
    volumes = lake.batch_table(
        "live/feed_volumes", f"feed string, day date, {_VOLUME_SCHEMA}"
    )
    batch_log = lake.batch_table(
        "audit/batches/polled_feeds",
        f"feed string, {_VOLUME_SCHEMA}, processing_time_sec double",
    )

    def record_metrics(delivery_stats: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        daily_volumes = volumes.batch(batch_id).replace(
            audit.aggregate_volume(delivery_stats, "feed", "day")
        )
        elapsed_seconds = lit(time.monotonic() - start_time)
        batch_log.append(
            audit.aggregate_volume(daily_volumes, "feed").withColumn(
                "processing_time_sec", elapsed_seconds
            ),
            batch_id,
        )

    payloads = read_stream(lake.source("feed_payloads", *feeds.POLLED_FEEDS), intake)
    run_stream(
        lake,
        "stream_feed_audit",
        feeds.compute_delivery_stats(payloads),
        record_metrics,
        intake,
    )
    return audit.compute_daily_volume(volumes.read())
