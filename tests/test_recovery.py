"""Tests that incremental jobs produce the same result regardless of input batching or the point of failure."""

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.cli import discover_jobs
from kerbside.operators.snapshots import NoSnapshotError
from kerbside.plans import rail, trusted, zones
from kerbside.sources.lake import Lake, Table
from kerbside.streaming import landing
from kerbside.streaming.runner import Intake
from tests.support import (
    assert_same_rows,
    collect,
    append_input_file,
    read_rows,
    run_jobs,
    run_concurrently,
    utc,
)

# Input table for each batch job.
LOAD_JOBS = {
    "route_congestion_landing": "route_polls",
    "route_run_manifest": "route_polls",
    "search_image_landing": "social_payloads",
    "passenger_csv_landing": "feed_payloads",
    "boundary_archive_landing": "stored_files",
    "tweet_landing": "social_payloads",
    "post_failure_log": "social_payloads",
    "trusted_air_days": "air_readings",
    "trusted_incident_points": "road_incidents",
}
# Input table for each streaming job, and the output after which a failure is injected.
STREAMING_JOBS = {
    "incident_stream_landing": ("road_incidents", "audit/batches"),
    "air_stream_landing": ("feed_payloads", "landing/"),
    "notice_stream_landing": ("feed_payloads", "quarantine/"),
    "post_stream_landing": ("social_payloads", "audit/manifests"),
    "incident_feed_publish": ("feed_payloads", "topics/"),
    "post_feed_publish": ("social_payloads", "topics/"),
    "incident_feed_relay": ("feed_payloads", "landing/"),
    "post_feed_relay": ("social_payloads", "audit/manifests"),
    "stream_incident_clusters": ("road_incidents", "live/incident_clusters"),
    "stream_air_days": ("air_readings", "live/air_days"),
    "stream_route_changes": ("route_polls", "control/state"),
    "stream_post_categories": ("posts", "live/post_categories_seen"),
    "stream_feed_audit": ("feed_payloads", "audit/batches"),
}
RERUN_JOBS = ["raw_feeds_to_district_risk", "raw_events_to_sentiment"]


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def stopping():
    """Yield a context manager that injects a failure before or after writing a lake table matched by name substring."""
    failpoints, original_write = {}, Table.write

    def raise_on_failpoint(table, phase):
        for lake_path, patterns in list(failpoints.items()):
            if (
                phase in patterns
                and patterns[phase] in table.path.partition(f"{lake_path}/")[2]
            ):
                raise Stopped

    def interruptible_write(table, rows):
        raise_on_failpoint(table, "before")
        original_write(table, rows)
        raise_on_failpoint(table, "after")

    @contextmanager
    def inject_failure(lake_path, **patterns):
        failpoints[lake_path] = patterns
        with pytest.raises((Stopped, StreamingQueryException)) as exc_info:
            yield
        del failpoints[lake_path]
        assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "write", interruptible_write)
        yield inject_failure


def split_into_three_deliveries(source_dir, target_dir, table):
    """Symlink the supporting tables into target_dir and split the given table into three batches in arrival order."""
    for other_table in ("stored_files", "term_lists"):
        if other_table != table:
            (target_dir / f"{other_table}.parquet").symlink_to(
                f"{source_dir}/{other_table}.parquet"
            )
    rows = sorted(
        read_rows(source_dir, table), key=lambda row: next(iter(row.values()))
    )
    if table == "stored_files":
        rows = [row for row in rows if row["kind"] == "archive"]
    batch_size = len(rows) // 3 + 1
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


@pytest.fixture(scope="module")
def eventful_runs(spark, tables, stopping, tmp_path_factory):
    """Return each job's result after several runs on one lake, paired with that of a single uninterrupted run."""
    jobs = discover_jobs()
    root = tmp_path_factory.mktemp("eventful")

    def run_batch_with_failure(job, job_dir, lake_path, table):
        first_batch, second_batch, third_batch = split_into_three_deliveries(
            tables, job_dir, table
        )
        append_input_file(job_dir, table, first_batch)
        job(spark, str(job_dir), lake_path)
        append_input_file(job_dir, table, second_batch)
        with stopping(lake_path, before="ledgers/"):
            job(spark, str(job_dir), lake_path)
        append_input_file(job_dir, table, third_batch)
        job(spark, str(job_dir), lake_path)
        return job(spark, str(job_dir), lake_path)

    def run_stream_with_failure(job, job_dir, lake_path, table, fail_after):
        first_batch, *remaining_batches = split_into_three_deliveries(
            tables, job_dir, table
        )
        append_input_file(job_dir, table, first_batch)
        job(spark, str(job_dir), lake_path)
        for rows in remaining_batches:
            append_input_file(job_dir, table, rows)
        with stopping(lake_path, after=fail_after):
            job(spark, str(job_dir), lake_path, Intake(files_per_batch=1))
        return job(spark, str(job_dir), lake_path, Intake(files_per_batch=1))

    def run_scenario(name):
        job = jobs[name]
        job_dir = root / name
        lake_path = str(root / name / "lake")
        job_dir.mkdir()
        if name in RERUN_JOBS:
            baseline = collect(job(spark, tables, lake_path))
            return collect(job(spark, tables, lake_path)), baseline
        result_df = (
            run_batch_with_failure(job, job_dir, lake_path, LOAD_JOBS[name])
            if name in LOAD_JOBS
            else run_stream_with_failure(job, job_dir, lake_path, *STREAMING_JOBS[name])
        )
        return collect(result_df), collect(job(spark, tables))

    return run_concurrently(run_scenario, [*RERUN_JOBS, *LOAD_JOBS, *STREAMING_JOBS])


@pytest.mark.parametrize("name", [*RERUN_JOBS, *LOAD_JOBS, *STREAMING_JOBS])
def test_failures_and_reruns_do_not_lose_or_duplicate_rows(eventful_runs, name):
    assert_same_rows(*eventful_runs[name].result())


def test_late_incident_is_partitioned_by_event_month_and_batches_are_logged(
    spark, input_dir, lake_dir
):
    batches = [
        [utc(2025, 5, 1)] * 10,
        [None],
        [utc(2025, 3, 31, 23, 59), *[utc(2025, 5, 2)] * 4],
    ]
    for batch_index, timestamps in enumerate(batches):
        append_input_file(
            input_dir,
            "road_incidents",
            (
                {"msg_id": 10 * batch_index + n, "timestamp": t}
                for n, t in enumerate(timestamps)
            ),
        )

    landed_df = landing.incident_stream_landing(
        spark, str(input_dir), lake_dir, Intake(files_per_batch=1)
    )

    assert dict(landed_df.groupBy("year_month").count().collect()) == {
        "2025-03": 1,
        "2025-05": 14,
    }
    assert spark.read.parquet(f"{lake_dir}/quarantine/road_incidents").select(
        "msg_id"
    ).collect() == [(10,)]
    audit_df = spark.read.parquet(f"{lake_dir}/audit/batches/road_incidents").orderBy(
        "batch_id"
    )
    audit_rows = audit_df.select(
        "records_ingested", "errors", "previous_record_count", "change_percentage"
    ).collect()
    assert audit_rows == [(10, 0, None, None), (0, 1, 10, -100), (5, 0, 0, None)]


def test_points_can_be_upserted_in_any_order(
    spark, tables, tmp_path, input_dir, lake_dir
):
    batches = split_into_three_deliveries(tables, input_dir, "road_incidents")
    for batch_index, rows in enumerate(
        [batches[2], batches[0], batches[1], batches[0]]
    ):
        (batch_dir := tmp_path / f"delivery-{batch_index}").mkdir()
        append_input_file(batch_dir, "road_incidents", rows)
        points_df = trusted.trusted_incident_points(spark, str(batch_dir), lake_dir)
    assert_same_rows(points_df, collect(trusted.trusted_incident_points(spark, tables)))


def test_refresh_is_idempotent_and_lists_expired_snapshots(
    spark, small_tables, input_dir, lake_dir
):
    landed_by_table = {
        name: read_rows(small_tables, name) for name in trusted.SNAPSHOT_TABLES
    }
    for name, rows in landed_by_table.items():
        append_input_file(
            input_dir,
            name,
            (row | {"ingest_date": date(2025, 1, 1)} for row in rows[:5]),
        )
    trusted.trusted_zone_refresh(spark, str(input_dir), lake_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS refreshed")

    report = collect(trusted.trusted_zone_refresh(spark, small_tables, lake_dir))

    assert_same_rows(
        trusted.trusted_zone_refresh(
            spark, small_tables, lake_dir, database="refreshed"
        ),
        report,
    )
    assert len(report) == 3
    for row in report:
        dates = [
            landed_row["ingest_date"] for landed_row in landed_by_table[row["dataset"]]
        ]
        assert (row["snapshot_date"], row["landed_rows"], row["status"]) == (
            max(dates),
            dates.count(max(dates)),
            "ok",
        )
        assert row["trusted_rows"] == spark.table(f"refreshed.{row['dataset']}").count()
        assert row["trusted_rows"] + row["removed_rows"] == row["landed_rows"]
        snapshots_df = spark.read.parquet(f"{lake_dir}/trusted/{row['dataset']}_copies")
        assert (
            snapshots_df.filter(snapshots_df.ingest_date == max(dates)).count()
            == row["trusted_rows"]
        )
    expired_df = spark.read.parquet(f"{lake_dir}/audit/expired_copies").select(
        "dataset", "ingest_date"
    )
    assert dict(expired_df.collect()) == dict.fromkeys(
        landed_by_table, date(2025, 1, 1)
    )


def test_missing_and_empty_trusted_tables(spark, input_dir, lake_dir, caplog):
    table = Lake(spark, input_dir, lake_dir).table("trusted/passenger_volume")
    append_input_file(input_dir, "passenger_volume", [])
    with pytest.raises(NoSnapshotError):
        trusted.trusted_passenger_volume(spark, str(input_dir), lake_dir)
    with pytest.raises(FileNotFoundError, match="ridership"):
        trusted.check_published({"ridership": table})
    append_input_file(
        input_dir, "passenger_volume", [{"ingest_date": date(2025, 5, 1)}]
    )
    assert trusted.trusted_passenger_volume(spark, str(input_dir), lake_dir).isEmpty()
    trusted.check_published({"ridership": table})
    assert "ridership is empty" in caplog.text


def test_reports_read_published_tables(spark, small_tables, input_dir, lake_dir):
    trusted.trusted_passenger_volume(spark, small_tables, lake_dir)
    assert_same_rows(
        rail.top_stations(spark, str(input_dir), lake_dir),
        collect(rail.top_stations(spark, small_tables)),
    )


def test_all_zones_run_resumes_from_failed_job(spark, small_tables, lake_dir, stopping):
    with stopping(lake_dir, before="trusted/posts"):
        zones.all_zones_run(spark, small_tables, lake_dir)
    assert spark.read.parquet(f"{lake_dir}/audit/jobs/0/*/failed").select(
        "job"
    ).collect() == [("trusted_posts",)]
    succeeded_jobs = spark.read.parquet(
        f"{lake_dir}/audit/jobs/0/*/succeeded"
    ).collect()

    resumed_results = collect(zones.all_zones_run(spark, small_tables, lake_dir))

    assert len(succeeded_jobs) == 15 and set(succeeded_jobs) < set(
        spark.read.parquet(f"{lake_dir}/audit/jobs/0/*/succeeded").collect()
    )
    zone_by_job = {
        job.__name__: zone for zone, jobs in zones.ZONES.items() for job in jobs
    }
    standalone_results = [
        {"job": name, "zone": zone_by_job[name], "row_count": len(future.result())}
        for name, future in run_jobs(spark, small_tables, zone_by_job).items()
    ]
    assert_same_rows(resumed_results, standalone_results)
    assert_same_rows(
        zones.all_zones_run(spark, small_tables, lake_dir), standalone_results
    )
