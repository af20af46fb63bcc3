"""Data quality checks for the trusted tables. A missing dataset scores 0 of 0 and does not block the others."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, isnull, lit, zeroifnull
from pyspark.sql.types import IntegerType, StringType

from kerbside.functions.times import to_utc_date
from kerbside.operators import (
    boundaries,
    environment,
    incidents,
    posts,
    quality,
    ridership,
)
from kerbside.operators.quality import Rule, between, not_null, of_type, suggest_rules
from kerbside.operators.rows import union_by_name
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.session import run_concurrently, materialize
from kerbside.sources import files
from kerbside.sources.lake import Lake, Table, create_empty_df

# Column name substrings that identify station, passenger count and district name columns.
STATION_HINTS = ("station", "estacion", "codigo")
COUNT_HINTS = ("subid", "bajad", "passengers")
NAME_HINTS = ("name", "nom", "district")

INDICATOR_RULES = [not_null("year"), between("year", 2000, 2030)]
GEOMETRY_RULES = [not_null("geometry_wkt"), of_type("geometry_wkt", StringType)]
INCIDENT_RULES = [
    *map(not_null, ("lat", "lon", "cause", "point_time")),
    between("lat", -90, 90),
    between("lon", -180, 180),
    of_type("cause", StringType),
]
POST_RULES = [
    *map(not_null, ("uri", "timestamp", "text")),
    of_type("likes", IntegerType),
    *(between(column, 0) for column in ("likes", "reposts", "replies")),
]

DAILY_COUNT_COLUMNS = ["landed_rows", "trusted_rows", "rules", "passed"]


@dataclass(frozen=True)
class Dataset:
    """Validation config for a dataset: its input table, trusted table reader, per-day cleaning function and rules."""

    name: str
    table: str
    trusted: Callable[[TrustedZone], DataFrame]
    clean_by_day: Callable[[DataFrame], DataFrame]
    rules: Callable[[Sequence[str]], list[Rule]]


def _clean_districts_by_day(landed: DataFrame) -> DataFrame:
    return boundaries.to_districts(
        boundaries.clean_and_validate_shapes(landed).filter(isnull("error")), "day"
    )


STRUCTURED = (
    Dataset(
        "trusted_passenger_volume",
        "passenger_volume",
        TrustedZone.passenger_volume,
        ridership.clean_counts,
        lambda columns: suggest_rules(columns, STATION_HINTS, COUNT_HINTS),
    ),
    Dataset(
        "trusted_indicators",
        "environmental_indicators",
        TrustedZone.indicators,
        environment.clean_indicators,
        lambda _: INDICATOR_RULES,
    ),
    Dataset(
        "trusted_boundaries",
        "admin_boundaries",
        TrustedZone.districts,
        _clean_districts_by_day,
        lambda columns: GEOMETRY_RULES + suggest_rules(columns, NAME_HINTS),
    ),
)
INCIDENTS = Dataset(
    "trusted_incident_points",
    "road_incidents",
    TrustedZone.incident_points,
    lambda messages_df: incidents.to_points(messages_df, col("msg_id"), by=["day"]),
    lambda _: INCIDENT_RULES,
)
POSTS = Dataset(
    "trusted_posts",
    "posts",
    TrustedZone.posts,
    partial(posts.clean_posts, by=["day"]),
    lambda _: POST_RULES,
)
DATASETS = (*STRUCTURED, INCIDENTS, POSTS)


def structured_quality_report(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate ridership, indicators and boundaries, inferring station, count and name rules from column names."""
    return _build_quality_report(Lake(spark, input_dir, lake_dir), STRUCTURED)


def incident_quality_report(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check the incident points for missing values and out-of-range coordinates."""
    return _build_quality_report(Lake(spark, input_dir, lake_dir), [INCIDENTS])


def post_quality_report(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check the trusted posts for missing values and negative engagement counts."""
    return _build_quality_report(Lake(spark, input_dir, lake_dir), [POSTS])


def quality_scorecard(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Grade the trusted datasets by rule pass rate, individually and overall."""
    results_df = _build_quality_report(Lake(spark, input_dir, lake_dir), DATASETS)
    return quality.build_scorecard(results_df, [dataset.name for dataset in DATASETS])


def _build_quality_report(lake: Lake, datasets: Sequence[Dataset]) -> DataFrame:
    def validate_dataset(dataset: Dataset) -> DataFrame:
        trusted_df = dataset.trusted(TrustedZone(lake))
        return quality.validate(
            trusted_df, dataset.name, dataset.rules(trusted_df.columns)
        )

    results = [
        files.if_readable(dataset.table, partial(validate_dataset, dataset))
        for dataset in datasets
    ]
    return union_by_name(
        [create_empty_df(lake.spark, quality.RESULT_SCHEMA), *filter(None, results)]
    )


def trusted_table_health(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report row and column counts for the six trusted tables as stored, flagging empty and missing tables."""
    zone = TrustedZone(Lake(spark, input_dir, lake_dir))
    tables: dict[str, tuple[Table, Callable[[], DataFrame]]] = {
        "trusted_passenger_volume": (zone.passenger_table, zone.passenger_volume),
        "trusted_indicators": (zone.indicator_table, zone.indicators),
        "trusted_boundaries": (
            zone.boundary_table,
            lambda: zone.districts().drop("shape"),
        ),
        "trusted_incident_points": (zone.point_table, zone.incident_points),
        "trusted_air_days": (zone.station_days.table, zone.air_days),
        "trusted_posts": (zone.post_table, zone.posts),
    }
    return quality.check_table_health(
        spark,
        {
            name: read() if table.exists() else None
            for name, (table, read) in tables.items()
        },
    )


def daily_load_quality(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean, validate and grade each daily load of the five datasets independently, with an overall grade per day.

    Failed rules are written to ``audit/daily_failed_rules``. All days are processed in a single pass per table.
    """
    lake = Lake(spark, input_dir, lake_dir)
    tasks = (
        partial(
            files.if_readable,
            dataset.table,
            partial(_validate_daily_loads, lake, dataset),
        )
        for dataset in DATASETS
    )
    validations = list(filter(None, run_concurrently(spark, tasks)))
    failed_rule_dfs = [
        create_empty_df(spark, f"day date, {quality.RESULT_SCHEMA}"),
        *(results_df.filter(~col("success")) for _, results_df in validations),
    ]
    lake.table("audit/daily_failed_rules").write(union_by_name(failed_rule_dfs))

    counts_schema = "day date, dataset string, " + ", ".join(
        f"{name} bigint" for name in DAILY_COUNT_COLUMNS
    )
    loads_df = union_by_name(
        [
            create_empty_df(spark, counts_schema),
            *(counts_df for counts_df, _ in validations),
        ]
    )
    expected_df = loads_df.select(
        "day", explode(lit([dataset.table for dataset in DATASETS])).alias("dataset")
    )
    return (
        union_by_name([loads_df, expected_df])
        .withColumn("dataset", explode(array("dataset", lit("overall"))))
        .groupBy("day", "dataset")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in DAILY_COUNT_COLUMNS))
        .withColumns(quality.grade_columns())
    )


def _ingest_date_column(landed: DataFrame) -> Column:
    return (
        col("ingest_date")
        if "ingest_date" in landed.columns
        else to_utc_date(col("received_at"))
    )


def _validate_daily_loads(lake: Lake, dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return a dataset's row and rule counts per load date, and its rule results for each date with clean rows."""
    landed = lake.input(dataset.table)
    landed = landed.withColumn("day", _ingest_date_column(landed))
    cleaned_df = dataset.clean_by_day(landed)
    rules = dataset.rules(cleaned_df.columns)
    results_df = materialize(
        quality.validate(cleaned_df, dataset.table, rules, by=["day"])
    )
    daily_summary_df = results_df.groupBy("day").agg(
        F.max("element_count").alias("trusted_rows"),
        count_if(~col("success")).alias("failed"),
    )
    counts_df = (
        materialize(landed.groupBy("day").count())
        .join(daily_summary_df, "day", "left")
        .select(
            "day",
            lit(dataset.table).alias("dataset"),
            col("count").alias("landed_rows"),
            "trusted_rows",
            lit(len(rules)).alias("rules"),
            (len(rules) - zeroifnull("failed")).alias("passed"),
        )
    )
    return counts_df, results_df
