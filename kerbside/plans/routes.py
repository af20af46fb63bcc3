"""Route polling jobs: congestion classification, incremental ingestion of changes and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.operators import routes
from kerbside.schemas import column_names
from kerbside.session import cached
from kerbside.sources.feeds import parse_route_polls
from kerbside.sources.lake import AssetTable, BatchTable, Lake, append_concurrently
from kerbside.sources.stored_images import StoredImages

OBSERVATION_SCHEMA = (
    "poll_id bigint, received_at timestamp, route_name string, file_name string, origin string, destination string, "
    "duration_sec bigint, duration_in_traffic_sec bigint, congestion_level string, image_dimensions string, "
    "file_size_in_kb double, run_at timestamp"
)
FAILURE_SCHEMA = "run_at timestamp, poll_id bigint, route_name string, error string"
RUN_COUNTS_SCHEMA = "polls bigint, data_count bigint, unchanged_count bigint, fail_count bigint, image_bytes bigint"


def route_congestion_levels(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Classify each route response as green, orange or red by traffic delay, or report why it is invalid."""
    return parse_route_polls(
        Lake(spark, input_dir, lake_dir).input("route_polls")
    ).select(
        "poll_id",
        "route_name",
        "error",
        "duration_sec",
        "duration_in_traffic_sec",
        "ratio",
        "congestion_level",
    )


def route_congestion_profile(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report typical congestion by route and hour of day."""
    return routes.build_congestion_profile(
        parse_route_polls(Lake(spark, input_dir, lake_dir).input("route_polls"))
    )


def route_congestion_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest each route's congestion and map when they change, resuming from the state saved by previous runs."""
    observation_table, _ = _land_new_polls(Lake(spark, input_dir, lake_dir))
    return observation_table.records().drop("run_at")


def route_run_manifest(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest new polls and return counts of ingested maps, unchanged routes and failures for each polling run."""
    _, audit_table = _land_new_polls(Lake(spark, input_dir, lake_dir))
    return (
        audit_table.read()
        .groupBy("run_at")
        .agg(*(F.sum(name).alias(name) for name in column_names(RUN_COUNTS_SCHEMA)))
    )


def _land_new_polls(lake: Lake) -> tuple[AssetTable, BatchTable]:
    """Write the maps, manifest, failures and audit counts for new polls, each tagged with its polling run."""
    observation_table = lake.asset_table("route_observations", OBSERVATION_SCHEMA)
    image_store = StoredImages(lake, "route_maps")
    quarantine_table = lake.batch_table(
        "quarantine/route_observations", FAILURE_SCHEMA, file_format="json"
    )
    audit_table = lake.batch_table(
        "audit/runs/routes", f"run_at timestamp, {RUN_COUNTS_SCHEMA}"
    )
    for polls_df, batch_id in lake.new_load(
        "route_observations", lake.source("route_polls"), "poll_id"
    ):
        previous_states = routes.get_latest_states(
            observation_table.rows.before(batch_id)
        )
        with (
            cached(
                parse_route_polls(
                    image_store.attach_measures(polls_df, "map_url", ["poll_id"])
                )
            ) as parsed_df,
            cached(routes.assign_outcomes(parsed_df, previous_states)) as outcomes_df,
        ):
            audit_table.append(routes.summarise_runs(outcomes_df), batch_id)
            failed_df = outcomes_df.filter(col("outcome") == routes.FAILED)
            changed_df = routes.add_landing_metadata(
                outcomes_df.filter(col("outcome") == routes.LANDED)
            )
            with_maps_df = image_store.attach_bytes(changed_df, "map_url", ["poll_id"])
            append_concurrently(
                batch_id,
                (quarantine_table, failed_df),
                (observation_table, with_maps_df),
            )
    return observation_table, audit_table
