"""Congestion on polled routes. A route's *state* is its congestion level and its duration in traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from kerbside.functions.times import utc_hour
from kerbside.operators.media import image_error_reason
from kerbside.operators.rows import last_per_key
from kerbside.operators.sequences import with_previous

# Exclusive lower bound for each level, as a ratio of duration in traffic to baseline duration.
CONGESTION_THRESHOLDS = {"red": 1.3, "orange": 1.1}
FREE_FLOWING = "green"

LAST_STATE_SCHEMA = (
    "route_name string, congestion_level string, duration_in_traffic_sec bigint"
)
LANDED = "landed"
UNCHANGED = "unchanged"
FAILED = "failed"

_STATE_COLUMNS = ["congestion_level", "duration_in_traffic_sec"]
_SENTINEL_POLL_ID = -(2**63)


def congestion_level(ratio: Column) -> Column:
    """Map a duration ratio to red, orange or green, or null if the ratio is null."""
    levels = (
        when(ratio > threshold, name)
        for name, threshold in CONGESTION_THRESHOLDS.items()
    )
    return coalesce(*levels, when(ratio.isNotNull(), FREE_FLOWING))


def get_latest_states(
    polls: DataFrame, stored_states: DataFrame | None = None
) -> DataFrame:
    """Return each route's state from its latest poll, falling back to its stored state if it was not polled."""
    history = (
        polls if stored_states is None else _prepend_stored_states(polls, stored_states)
    )
    return last_per_key(
        history.select("route_name", "poll_id", *_STATE_COLUMNS),
        ["route_name"],
        "poll_id",
    ).drop("poll_id")


def _prepend_stored_states(polls: DataFrame, stored_states: DataFrame) -> DataFrame:
    return polls.unionByName(
        stored_states.withColumn("poll_id", lit(_SENTINEL_POLL_ID)),
        allowMissingColumns=True,
    )


def _with_previous_state(
    polls: DataFrame, stored_states: DataFrame, condition: Column
) -> DataFrame:
    """Add ``previous``: the state from the route's latest prior poll matching ``condition``, or its stored state."""
    poll_id = col("poll_id")
    is_stored = poll_id == _SENTINEL_POLL_ID
    state = {"previous": when(is_stored | condition, struct(*_STATE_COLUMNS))}
    history = with_previous(
        _prepend_stored_states(polls, stored_states), ["route_name"], poll_id, state
    )
    return history.filter(~is_stored)


def detect_state_changes(polls: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Filter valid polls to those that change their route's state, and add the previous state."""
    return (
        _with_previous_state(polls, stored_states, lit(True))
        .filter(~struct(*_STATE_COLUMNS).eqNullSafe(col("previous")))
        .withColumn("previous_level", col("previous.congestion_level"))
        .withColumn("previous_traffic_sec", col("previous.duration_in_traffic_sec"))
        .drop("previous")
    )


def assign_outcomes(polls: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Add ``outcome`` to polls with congestion levels and map image metadata, and set ``error`` on failures.

    A poll lands if its state differs from the last landed state and its map is readable. Unchanged routes need no
    map. Every valid poll has the last landed state, so comparing with the previous valid poll avoids recursion.
    """
    is_valid = isnull("error") & image_error_reason().isNull()
    outcome = (
        when(isnotnull("error"), FAILED)
        .when(struct(*_STATE_COLUMNS) == col("previous"), UNCHANGED)
        .when(is_valid, LANDED)
        .otherwise(FAILED)
    )
    return (
        _with_previous_state(polls, stored_states, is_valid)
        .withColumn("outcome", outcome)
        .withColumn(
            "error",
            when(col("outcome") == FAILED, coalesce("error", image_error_reason())),
        )
        .drop("previous")
    )


def add_landing_metadata(polls: DataFrame) -> DataFrame:
    """Add the map image's file name and size, and the route's origin and destination as ``lat,lon``."""

    def format_endpoint(index: int) -> Column:
        return concat(
            col(f"lat{index}").cast("string"),
            lit(","),
            col(f"lon{index}").cast("string"),
        )

    return polls.withColumns(
        {
            "file_name": format_string(
                "%02d_%s_route.png", "route_index", "route_name"
            ),
            "origin": format_endpoint(1),
            "destination": format_endpoint(2),
            "file_size_in_kb": F.round("image_size_kb", 4),
        }
    )


def summarise_runs(outcomes: DataFrame) -> DataFrame:
    """Count landed, unchanged and failed polls per run, and sum the landed image bytes."""
    outcome = col("outcome")
    return outcomes.groupBy("run_at").agg(
        count("*").alias("polls"),
        count_if(outcome == LANDED).alias("data_count"),
        count_if(outcome == UNCHANGED).alias("unchanged_count"),
        count_if(outcome == FAILED).alias("fail_count"),
        F.sum(when(outcome == LANDED, col("size_bytes")).otherwise(0)).alias(
            "image_bytes"
        ),
    )


def build_congestion_profile(polls: DataFrame) -> DataFrame:
    """Aggregate congestion by route and UTC hour of day, using each route's latest valid poll per run."""
    latest_polls = last_per_key(
        polls.filter(isnull("error")), ["route_name", "run_at"], "poll_id"
    )
    return latest_polls.groupBy(
        "route_name", utc_hour(col("run_at")).alias("hour_of_day")
    ).agg(
        count("*").alias("observations"),
        *(
            count_if(col("congestion_level") == level).alias(f"{level}_count")
            for level in [*CONGESTION_THRESHOLDS, FREE_FLOWING]
        ),
        avg("ratio").alias("mean_ratio"),
        F.max(col("duration_in_traffic_sec") - col("duration_sec")).alias(
            "max_delay_sec"
        ),
    )
