"""Tests for the generic operators, including comparisons with standard windows and joins on skewed data."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    lag,
    last,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import IntegerType, StringType

from kerbside.operators import columns, quality, rows, sequences, snapshots
from tests.support import assert_same_rows, collect, settings, utc


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            row_id,
            rng.choice([None, None, 1, 2, 3]),
        )
        for row_id in rng.sample(range(-500, 5000), 1500)
    ]
    return spark.createDataFrame(data, "key string, id bigint, value int")


def use_shuffle_partitions(spark, num_partitions):
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    )


@pytest.mark.parametrize("blocks", [1, 7, 60])
def test_blockwise_lag_and_row_index_match_single_window(spark, skewed, blocks):
    row_id = col("id")
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "filled": lag("value").over(window),
            "row": lag(struct("value")).over(window),
            "position": row_number().over(window) - 1,
        }
    ).withColumn("filled", last("filled", ignorenulls=True).over(window))

    with use_shuffle_partitions(spark, blocks):
        lagged_df = sequences.with_previous(
            skewed, ["key"], row_id, {"filled": col("value"), "row": struct("value")}
        )
        indexed_df = sequences.with_row_index(lagged_df, ["key"], row_id, "position")

    assert_same_rows(indexed_df, collect(expected_df))


@pytest.mark.parametrize("gap", [1, 2**22])
def test_block_count_is_independent_of_id_gaps(spark, gap):
    with use_shuffle_partitions(spark, 8):
        block_sizes = (
            sequences.assign_range_blocks(
                spark.range(0, 8000 * gap, gap), [], col("id")
            )
            .groupBy("_block")
            .count()
            .collect()
        )
    assert len(block_sizes) == 8 and max(size for _, size in block_sizes) < 1500


def test_first_and_last_per_key_preserve_full_rows_including_nulls(skewed):
    sorted_rows = sorted(collect(skewed), key=lambda row: row["id"])
    assert_same_rows(
        rows.last_per_key(skewed, ["key"], "id"),
        {row["key"]: row for row in sorted_rows}.values(),
    )
    assert_same_rows(
        rows.first_per_key(skewed, ["key"], "id"),
        {row["key"]: row for row in sorted_rows[::-1]}.values(),
    )


def test_salted_lookup_matches_left_join_and_reduces_skew(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3)], "key string, found int"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = rows.salted_lookup(skewed, lookup_df, ["key"], ["id"])
        assert_same_rows(joined_df, collect(skewed.join(lookup_df, "key", "left")))
        max_partition_rows = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < skewed.count() / 3


def test_top_k_and_share_of_total(spark):
    df = spark.createDataFrame(
        [("b", 3), ("a", 3), ("c", None), ("d", 2)], "name string, size int"
    )
    ranked_df = rows.top_k(df, 3, [desc_nulls_last("size"), asc("name")], "rank")
    assert sorted(ranked_df.collect()) == [(1, "a", 3), (2, "b", 3), (3, "d", 2)]
    shares_df = df.select("name", rows.share_of_total(df, "size"))
    assert dict(shares_df.collect()) == {"a": 37.5, "b": 37.5, "c": None, "d": 25}


def test_union_fills_missing_columns_with_nulls(spark):
    dfs_by_tag = {"old": spark.sql("select 1 a"), "new": spark.sql("select 'x' b, 2 a")}
    assert sorted(rows.union_tagged(dfs_by_tag, "shape").collect()) == [
        ("new", 2, "x"),
        ("old", 1, None),
    ]


def test_snapshot_expires_only_after_retention_period(spark):
    dates_df = spark.createDataFrame(
        [(date(2025, 5, 1),), (date(2025, 4, 30),), (date(2025, 4, 30),)],
        "ingest_date date",
    )
    ages_df = snapshots.compute_snapshot_ages(
        {"t": dates_df}, as_of=date(2025, 5, 31)
    ).drop("dataset", "ingest_date")
    assert sorted(ages_df.collect()) == [(1, 30, False, 1), (2, 31, True, 1)]
    with pytest.raises(snapshots.NoSnapshotError, match="counts"):
        snapshots.require_snapshot(dates_df.limit(0), "counts")


def test_normalizes_spreadsheet_column_names_and_types(spark):
    raw_df = spark.createDataFrame(
        [("2019.0", 1.5, None), ("Total", 2.5, "x")],
        "` Año` string, a double, b string",
    )
    renamed_df = columns.rename_existing_columns(
        raw_df.toDF(" Año", " GWh (total) ", "No. x"),
        {"Año": "year", "Absent": "absent"},
    )
    cleaned_df = columns.cast_to_int_or_drop(
        columns.stringify(columns.normalize_columns(renamed_df)), "year"
    )
    assert collect(cleaned_df) == [{"year": 2019, "gwh_total": "1.5", "no._x": None}]
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_columns(raw_df.toDF("A b", "a_b", "c"))


def test_timestamp_detection_skips_columns_with_any_unparseable_value(spark):
    raw_df = spark.createDataFrame(
        [("2025-03-01", "2025-03-02"), ("soon", "")], "update_note string, fecha string"
    )
    assert [row["timestamp"] for row in collect(columns.detect_timestamp(raw_df))] == [
        utc(2025, 3, 2),
        None,
    ]
    assert columns.detect_timestamp(raw_df.drop("fecha")).columns == ["update_note"]


def test_rule_evaluation_error_does_not_affect_other_rules(spark):
    df = spark.createDataFrame(
        [(2000, "a"), (2030, "b"), (2031, "c"), (None, "d")], "year int, name string"
    )
    expected_by_rule = {
        quality.between("year", 2000, 2030): (1, False),
        quality.between("year", 0): (0, True),
        quality.not_null("year"): (1, False),
        quality.of_type("year", IntegerType): (0, True),
        quality.of_type("year", StringType): (4, False),
        quality.between("name", 0): (None, False),
        quality.not_null("absent"): (None, False),
        quality.Rule("year", "custom", lambda value, _: value["no_such_field"] > 0): (
            None,
            False,
        ),
    }
    results = quality.validate(df, "years", list(expected_by_rule)).collect()
    assert [(row.unexpected_count, row.success) for row in results] == list(
        expected_by_rule.values()
    )
    assert {row.element_count for row in results} == {4}
    assert (
        quality.validate(df.limit(0), "years", [quality.not_null("year")])
        .first()
        .success
    )


def test_grade_thresholds_are_inclusive(spark):
    scores = {
        "Excellent": (9, 10),
        "Good": (3, 4),
        "Acceptable": (1, 2),
        "Poor": (2, 5),
    }
    results = [
        (name, rule_index < passed)
        for name, (passed, total) in scores.items()
        for rule_index in range(total)
    ]
    scorecard_df = quality.build_scorecard(
        spark.createDataFrame(results, "dataset string, success boolean")
    )
    grades = dict(scorecard_df.select("dataset", "grade").collect())
    assert grades == {name: name for name in scores} | {"overall": "Acceptable"}
