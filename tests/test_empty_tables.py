"""On empty input, every job either returns the expected number of rows or raises NoSnapshotError."""

import pytest

from kerbside.cli import discover_jobs
from kerbside.operators.snapshots import NoSnapshotError
from kerbside.schemas import INPUT_TABLES
from tests.support import append_input_file, run_jobs

JOB_NAMES = sorted(set(discover_jobs()) - {"pretrained_sentiment_scoring"})
JOBS_REQUIRING_SNAPSHOT = {
    "all_zones_run",
    "raw_feeds_to_district_risk",
    "trusted_boundaries",
    "trusted_indicators",
    "trusted_passenger_volume",
    "trusted_zone_refresh",
}
EMPTY_INPUT_ROW_COUNTS = {
    "empty_column_pruning": 11,
    "incident_quality_report": 7,
    "kpi_summary": 1,
    "post_category_counts": 3,
    "post_cleaning_funnel": 1,
    "post_quality_report": 7,
    "quality_scorecard": 6,
    "structured_quality_report": 8,
    "trusted_table_health": 6,
}


@pytest.fixture(scope="module")
def from_nothing(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_input_file(input_dir, table, [])
    return run_jobs(spark, input_dir, JOB_NAMES)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_handles_empty_input(from_nothing, name):
    if name in JOBS_REQUIRING_SNAPSHOT:
        assert isinstance(from_nothing[name].exception(), NoSnapshotError)
    else:
        assert len(from_nothing[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_kpi_summary_returns_defaults_for_empty_input(from_nothing):
    (summary,) = from_nothing["kpi_summary"].result()
    defaults = {
        "total_stations": 0,
        "districts_with_stations": 0,
        "busiest_district": "N/A",
        "busiest_district_flow": 0,
    }
    assert {
        name: value for name, value in summary.items() if value is not None
    } == defaults
