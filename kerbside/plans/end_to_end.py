"""End-to-end pipelines that each process one type of raw payload, with every zone reading the previous zone's output.

Their tables are written to ``from_raw`` directories, separate from those built from the already landed input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from kerbside import schemas
from kerbside.operators import (
    air,
    boundaries,
    environment,
    incidents,
    posts,
    ridership,
    risk,
    sentiment,
)
from kerbside.operators.rows import last_per_key, split_rejects
from kerbside.operators.terms import TermLists
from kerbside.plans import file_loads, trusted
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.session import run_concurrently, materialize
from kerbside.sources import social
from kerbside.sources.lake import Lake
from kerbside.streaming import landing, publishing, relays
from kerbside.streaming.runner import CATCH_UP_OPTIONS, read_stream, run_stream


def raw_feeds_to_district_risk(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute the district risk index using only raw incident and air quality payloads and the boundaries."""
    lake = Lake(spark, input_dir, lake_dir)

    def write_districts() -> DataFrame:
        trusted.trusted_boundaries(spark, input_dir, lake.root)
        return TrustedZone(lake).districts()

    def write_air_days() -> DataFrame:
        landed = landing.air_stream_landing(spark, input_dir, lake.root)
        daily_readings = air.station_days(
            air.deduplicate_readings(landed, struct("payload_id", "item_index"))
        )
        return lake.table("trusted/from_raw/air_days").replace(daily_readings)

    def write_clusters() -> DataFrame:
        landed = relays.incident_feed_relay(spark, input_dir, lake.root)
        points = incidents.to_points(landed, struct("payload_id", "feature_index"))
        points = lake.table("trusted/from_raw/incident_points").replace(points)
        return lake.table("exploitation/from_raw/incident_clusters").replace(
            incidents.clusters(points)
        )

    districts, air_days, clusters = run_concurrently(
        spark, [write_districts, write_air_days, write_clusters]
    )
    scored = risk.score_districts(
        districts, risk.aggregate_by_position(air_days, clusters)
    )
    return lake.table("exploitation/from_raw/district_risk").replace(
        scored.select(risk.DISTRICT_RISK_COLUMNS)
    )


def raw_events_to_sentiment(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute post counts and sentiment per followed account from raw social network events."""
    lake = Lake(spark, input_dir, lake_dir)
    publishing.post_feed_publish(spark, input_dir, lake.root)
    landed = lake.batch_table(
        "landing/from_raw/posts",
        f"payload_id bigint, revision bigint, {schemas.POST_SCHEMA}",
    )
    messages = read_stream(publishing.post_topic(lake).source(), CATCH_UP_OPTIONS)
    run_stream(
        lake,
        "raw_posts",
        social.decode_post_messages(messages, "value", "revision"),
        landed.append,
        CATCH_UP_OPTIONS,
    )
    latest = last_per_key(landed.read(), ["payload_id"], "revision").withColumnRenamed(
        "payload_id", "row_id"
    )
    cleaned = lake.table("trusted/from_raw/posts").replace(posts.clean_posts(latest))
    scored = sentiment.transport_sentiment(cleaned, TermLists(lake.input("term_lists")))
    return lake.table("exploitation/from_raw/source_overview").replace(
        sentiment.source_overview(cleaned, scored)
    )


def raw_messages_to_topic_split(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build one row per post, with its category and first image, from raw post messages and their stored images."""
    lake = Lake(spark, input_dir, lake_dir)
    landed = landing.post_stream_landing(spark, input_dir, lake.root)
    with_row_id = landed.withColumn("row_id", struct("payload_id", "media_index"))
    cleaned = lake.table("trusted/from_raw/post_messages").replace(
        posts.clean_posts(with_row_id).drop("row_id")
    )
    classified = posts.classify(cleaned, TermLists(lake.input("term_lists")))
    result = classified.select("uri", "source", "clean_text", "category", "image_url")
    return lake.table(
        "exploitation/from_raw/post_messages", split_by=["category"]
    ).replace(result)


def raw_csv_to_station_usage(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute station usage from raw ridership files, using the latest ingest date on which each station appears."""
    lake = Lake(spark, input_dir, lake_dir)
    landed = ridership.get_latest_load_per_station(
        file_loads.PASSENGER_FILES.load(lake).read().drop("payload_id")
    )
    counts = lake.table("trusted/from_raw/passenger_volume").replace(
        ridership.clean_counts(landed)
    )
    return lake.table("exploitation/from_raw/station_usage").replace(
        ridership.station_usage(counts)
    )


def raw_sheets_to_co2_trends(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute CO2 trends from raw environmental sheets. Sheets have no operator ID, so each is a separate series."""
    lake = Lake(spark, input_dir, lake_dir)
    landed = file_loads.INDICATOR_SHEETS.load(lake).read()
    indicators = lake.table("trusted/from_raw/environmental_indicators").replace(
        environment.clean_indicators(landed)
    )
    return lake.table("exploitation/from_raw/co2_trends").replace(
        environment.co2_trends(indicators, by="payload_id")
    )


def raw_archives_to_districts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build cleaned, validated districts in lon/lat from zipped shapefiles, one per valid record."""
    lake = Lake(spark, input_dir, lake_dir)
    landed = file_loads.BOUNDARY_ARCHIVES.load(lake).read()
    valid, rejected = split_rejects(
        materialize(boundaries.clean_and_validate_shapes(landed))
    )
    lake.table("quarantine/from_raw/admin_boundaries").write(
        rejected.select(*landed.columns, "error")
    )
    districts = boundaries.to_districts(valid, "address", "record_no")
    return (
        lake.table("trusted/from_raw/admin_boundaries").replace(districts).drop("shape")
    )
