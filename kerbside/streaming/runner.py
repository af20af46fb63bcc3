"""Utilities for reading streaming sources and running micro-batch jobs.

Spark's checkpoint replays a retried batch with the same rows and batch ID, and every job keys its writes by that ID,
so a restart at any point neither loses nor duplicates rows. There is no watermark or effective file age limit, so
neither causes late data to be dropped.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import wraps
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from kerbside.session import cached
from kerbside.sources import files
from kerbside.sources.lake import Lake, Source

BatchHandler = Callable[[DataFrame, int], None]

# PySpark starts the Py4J callback server on first use, and that initialization is not thread-safe.
_FIRST_CALLBACK_LOCK = threading.Lock()
# By default, Spark ignores new files whose modification time is more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Intake:
    """Source and trigger options for a streaming job.

    ``files_per_batch`` or ``bytes_per_batch`` limits the micro-batch size. ``every`` sets a processing-time trigger,
    such as ``"1 minute"``, so the job keeps running after it has caught up. ``source`` overrides the input table
    with a stream that has the same columns.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    every: str | None = None
    source: DataFrame | None = None


# Split a large backlog into bounded batches so that a failure only requires reprocessing the current one.
CATCH_UP_OPTIONS = Intake(bytes_per_batch=2**37)


def read_stream(source: Source, intake: Intake) -> DataFrame:
    """Read a table or topic as a stream from the beginning, oldest file first."""
    if intake.source is not None:
        return source.chosen(intake.source)
    limits = {
        "maxFilesPerTrigger": intake.files_per_batch,
        "maxBytesPerTrigger": intake.bytes_per_batch,
    }
    return source.stream(
        maxFileAge=_MAX_FILE_AGE,
        **{name: limit for name, limit in limits.items() if limit},
    )


def with_cached_batch(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its batch, so multiple actions do not reread and reparse the input."""

    @wraps(handle)
    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handle(batch, batch_id)

    return handle_cached


def run_stream(
    lake: Lake, job_name: str, stream: DataFrame, handle: BatchHandler, intake: Intake
) -> None:
    """Call ``handle`` with each micro-batch and its ID, resuming from the job's checkpoint."""
    trigger = (
        {"processingTime": intake.every} if intake.every else {"availableNow": True}
    )
    with _FIRST_CALLBACK_LOCK:
        writer = stream.writeStream.foreachBatch(handle).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{lake.root}/control/checkpoints/{job_name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_in_order(
    lake: Lake,
    job_name: str,
    source: Source,
    key: str,
    handle: BatchHandler,
    intake: Intake,
    keep_late: bool = True,
) -> None:
    """Like :func:`run_stream`, but process batches in order of a ``key`` that increases with arrival time.

    The stream is only used to discover new files. Their rows are split into key ranges according to the limits in
    ``intake``, so results do not depend on file timestamps or batch size. Rows that arrive after a higher key has been
    processed are logged to ``quarantine/out_of_order``, and are still processed unless ``keep_late`` is false.
    """
    control_dir = f"{lake.root}/control/ranges/{job_name}"
    key_column = col(key)
    out_of_order = lake.batch_table(
        f"quarantine/out_of_order/{job_name}", source.schema
    )

    def handle_backlog(backlog: DataFrame, backlog_id: int) -> None:
        new_files = (
            [] if intake.source is not None else _collect_file_key_ranges(backlog, key)
        )

        def read_key_range(
            lower_bound: int | None, upper_bound: int | None
        ) -> DataFrame:
            matching_paths = [
                file.path
                for file in new_files
                if _overlaps_key_range(file, lower_bound, upper_bound)
            ]
            df = backlog if intake.source is not None else source.read(matching_paths)
            return df.filter(_in_key_range(key_column, lower_bound, upper_bound))

        # Compute and persist the ranges once, so a retry assigns the same rows to each batch ID.
        previous_plan, plan = (
            files.read_small_json(lake.spark, f"{control_dir}/plan-{n}")
            for n in (backlog_id - 1, backlog_id)
        )
        previous_plan = previous_plan or {"first_batch": backlog_id - 1, "ends": [None]}
        last_key = previous_plan["ends"][-1]
        if not plan:
            upper_bounds = _compute_range_upper_bounds(
                backlog.filter(_in_key_range(key_column, last_key, None)),
                key,
                _compute_batch_count(new_files, intake),
            )
            plan = {
                "first_batch": previous_plan["first_batch"]
                + len(previous_plan["ends"]),
                "ends": upper_bounds or [last_key],
            }
            files.write_small_file(
                lake.spark,
                f"{control_dir}/plan-{backlog_id}",
                json.dumps(plan).encode(),
            )
        if (
            last_key is not None
            and not (late_rows := read_key_range(None, last_key)).isEmpty()
        ):
            out_of_order.append(late_rows, backlog_id)
        ranges = pairwise([None if keep_late else last_key, *plan["ends"]])
        for batch_id, (lower_bound, upper_bound) in enumerate(
            ranges, plan["first_batch"]
        ):
            if not files.exists(lake.spark, f"{control_dir}/done-{batch_id}"):
                handle(read_key_range(lower_bound, upper_bound), batch_id)
                files.write_small_file(
                    lake.spark, f"{control_dir}/done-{batch_id}", b""
                )

    stream = read_stream(
        source, replace(intake, files_per_batch=None, bytes_per_batch=None)
    )
    if intake.source is None:
        stream = stream.select(
            key,
            files.decode_file_path(col("_metadata.file_path")).alias("path"),
            "_metadata.file_size",
        )
    run_stream(lake, job_name, stream, handle_backlog, intake)


def _collect_file_key_ranges(backlog: DataFrame, key: str) -> list[Row]:
    """Collect the min and max key per new file. Safe because Spark already holds the file list in memory."""
    return (
        backlog.groupBy("path", "file_size")
        .agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
        .collect()
    )


def _overlaps_key_range(
    file: Row, lower_bound: int | None, upper_bound: int | None
) -> bool:
    return (lower_bound is None or file.greatest > lower_bound) and (
        upper_bound is None or file.least <= upper_bound
    )


def _in_key_range(
    key: Column, lower_bound: int | None, upper_bound: int | None
) -> Column:
    return (lit(True) if lower_bound is None else key > lower_bound) & (
        lit(True) if upper_bound is None else key <= upper_bound
    )


def _compute_batch_count(new_files: list[Row], intake: Intake) -> int:
    by_files = len(new_files) / (intake.files_per_batch or math.inf)
    by_bytes = sum(file.file_size for file in new_files) / (
        intake.bytes_per_batch or math.inf
    )
    return math.ceil(max(by_files, by_bytes, 1))


def _compute_range_upper_bounds(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of up to ``num_ranges`` key ranges with roughly equal row counts."""
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles, max_key = df.agg(
        percentile_approx(key, probabilities, max(100 * num_ranges, 1000)), F.max(key)
    ).first()
    return [] if max_key is None else sorted({*quantiles[:-1], max_key})
