"""Tests for daily data quality checks and the handling of missing datasets."""

from collections import defaultdict

import pytest

from kerbside.plans import quality
from tests.support import collect, append_input_file, read_rows, run_jobs

TABLES = [dataset.table for dataset in quality.DATASETS]
REPORTS = [
    "structured_quality_report",
    "incident_quality_report",
    "post_quality_report",
]


@pytest.fixture
def only_posts(small_tables, input_dir):
    (input_dir / "posts.parquet").symlink_to(f"{small_tables}/posts.parquet")
    return input_dir


def test_daily_quality_matches_reports_run_on_single_day(
    spark, small_tables, input_dir, lake_dir
):
    loads_by_day = defaultdict(lambda: defaultdict(list))
    for table in TABLES:
        for row in read_rows(small_tables, table):
            loads_by_day[row.get("ingest_date") or row["received_at"].date()][
                table
            ].append(row)
    target_day = max(loads_by_day, key=lambda day: len(loads_by_day[day]))
    for table in TABLES:
        append_input_file(input_dir, table, loads_by_day[target_day][table])
    single_day_results = [
        row
        for report in run_jobs(spark, input_dir, REPORTS).values()
        for row in report.result()
    ]

    daily_scores = {
        (row["day"], row["dataset"]): row
        for row in collect(quality.daily_load_quality(spark, small_tables, lake_dir))
    }

    assert {
        key: row["landed_rows"]
        for key, row in daily_scores.items()
        if key[1] != "overall"
    } == {
        (day, table): len(loads_by_day[day][table])
        for day in loads_by_day
        for table in TABLES
    }
    for dataset in quality.DATASETS:
        results = [
            row
            for row in single_day_results
            if row["dataset"] == dataset.name
            and loads_by_day[target_day][dataset.table]
        ]
        expected_counts = (
            max([0, *(row["element_count"] for row in results)]),
            len(results),
            sum(row["success"] for row in results),
        )
        assert (
            tuple(
                daily_scores[target_day, dataset.table][name]
                for name in ("trusted_rows", "rules", "passed")
            )
            == expected_counts
        )
    for name in quality.DAILY_COUNT_COLUMNS:
        assert all(
            daily_scores[day, "overall"][name]
            == sum(daily_scores[day, table][name] for table in TABLES)
            for day in loads_by_day
        )
    failed_rule_count = sum(
        row["rules"] - row["passed"]
        for (_, name), row in daily_scores.items()
        if name == "overall"
    )
    assert (
        spark.read.parquet(f"{lake_dir}/audit/daily_failed_rules").count()
        == failed_rule_count
        > 0
    )


def test_missing_and_unreadable_tables_have_no_daily_grade(spark, only_posts):
    # Deliberately not a Parquet file.
    (only_posts / "road_incidents.parquet").write_bytes(b"<html>502</html>")
    daily_scores_df = quality.daily_load_quality(spark, str(only_posts))
    scores = (
        daily_scores_df.select("dataset", "rules", daily_scores_df.grade.isNull())
        .distinct()
        .collect()
    )
    assert sorted(scores) == sorted(
        [
            ("overall", 7, False),
            ("posts", 7, False),
            *((name, 0, True) for name in TABLES[:4]),
        ]
    )


def test_scorecard_reports_zero_rules_for_missing_datasets(spark, only_posts):
    scorecard = {
        row.dataset: row[1:]
        for row in quality.quality_scorecard(spark, str(only_posts)).collect()
    }
    assert scorecard.pop("overall") == scorecard.pop("trusted_posts")
    assert list(scorecard.values()) == [(0, 0, None, None)] * 4
    assert quality.structured_quality_report(spark, str(only_posts)).isEmpty()
