"""The run of all three zones."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from kerbside.operators.rows import union_by_name
from kerbside.plans import (
    districts,
    file_loads,
    images,
    rail,
    roads,
    routes,
    social,
    trusted,
)
from kerbside.session import run_concurrently
from kerbside.sources.lake import Lake, Table
from kerbside.streaming import landing

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, str, str], DataFrame]

# The jobs of a zone depend only on earlier zones, so they run side by side.
ZONES: dict[str, tuple[Job, ...]] = {
    "landing": (
        file_loads.indicator_sheet_landing,
        file_loads.passenger_csv_landing,
        file_loads.boundary_archive_landing,
        routes.route_congestion_landing,
        images.search_image_landing,
        images.tweet_landing,
        landing.post_stream_landing,
        landing.air_stream_landing,
        landing.incident_stream_landing,
        landing.notice_stream_landing,
    ),
    "trusted": (
        trusted.trusted_boundaries,
        trusted.trusted_indicators,
        trusted.trusted_passenger_volume,
        trusted.trusted_incident_points,
        trusted.trusted_air_days,
        trusted.trusted_posts,
    ),
    "exploitation": (
        rail.kpi_summary,
        roads.incident_clusters,
        districts.district_risk,
        social.post_topic_split,
        social.transport_sentiment_export,
    ),
}
JOB_OUTCOME_SCHEMA = "job string, zone string, status string, row_count bigint, error string, seconds double, ended_at timestamp"


def all_zones_run(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the landing, trusted and exploitation jobs in that order, and return how many rows each has stored.

    If the last run on this lake did not finish, this resumes it and skips the jobs that succeeded then.
    """
    lake = Lake(spark, input_dir, lake_dir)
    runs = lake.batch_table("audit/zone_runs", JOB_OUTCOME_SCHEMA)
    run_no = runs.finished_batches()
    outcomes = [
        outcome
        for zone, jobs in ZONES.items()
        for outcome in run_concurrently(
            spark, (partial(_run_once, lake, run_no, zone, job) for job in jobs)
        )
    ]
    return (
        runs.batch(run_no)
        .replace(union_by_name(outcomes).hint("rebalance"))
        .select("job", "zone", "row_count")
    )


def _run_once(lake: Lake, run_no: int, zone: str, job: Job) -> DataFrame:
    """Run a job unless it has succeeded in this run already, and return the record of its success."""
    started = time.monotonic()

    def record(status: str) -> Table:
        return lake.table(
            f"audit/jobs/{run_no}/{job.__name__}/{status}", JOB_OUTCOME_SCHEMA
        )

    def note(status: str, **facts: object) -> None:
        facts |= {
            "job": job.__name__,
            "zone": zone,
            "status": status,
            "seconds": time.monotonic() - started,
        }
        log.info("%s", facts)
        outcome = lake.spark.range(1, numPartitions=1).withColumns(
            {name: lit(fact) for name, fact in facts.items()}
        )
        record(status).write(outcome.withColumn("ended_at", current_timestamp()))

    if not record("succeeded").exists():
        try:
            row_count = job(lake.spark, lake.input_dir, lake.root).count()
        except Exception as error:
            note("failed", error=str(error))
            raise
        note("succeeded", row_count=row_count)
    return record("succeeded").read()
