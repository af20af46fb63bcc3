"""Parsers for CSV deliveries in which each file has its own header.

Spark's CSV reader requires all files to share one schema. This module resolves column positions from each file's
header, then repartitions the lines across the cluster and parses them by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    floor,
    forall,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType

from kerbside.functions.documents import csv_fields, text_lines
from kerbside.functions.evaluation import evaluate_once
from kerbside.functions.numbers import parse_decimals, parse_integer, parse_truncated
from kerbside.functions.text import normalize_name, strip
from kerbside.functions.times import parse_iso, to_utc_date
from kerbside.operators.columns import TIME_COLUMN_HINTS
from kerbside.operators.rows import (
    contains_any,
    first_error_reason,
    get_shuffle_partitions,
)
from kerbside.schemas import (
    INDICATOR_HEADERS,
    INDICATOR_COLUMNS,
    PASSENGER_COUNT_SCHEMA,
)

# Large files are split into chunks of this many lines, which are hash-partitioned for parsing.
_LINES_PER_CHUNK = 2**12


def _parse_data_lines(
    files: DataFrame,
    normalize_header: Callable[[Column], Column],
    selected_cols: list[str],
    header_error: Column,
) -> DataFrame:
    """Return one row per non-empty data line, with all fields in ``cells`` and the selected ones in ``values``.

    ``header_error`` validates each file's ``header``. An invalid file produces one row with that ``error`` and no line.
    """
    lines = col("lines")
    positions = transform(
        lit(selected_cols), lambda name: array_position("header", name).cast("int") - 1
    )
    return (
        files.select(
            "payload_id",
            to_utc_date(col("received_at")).alias("ingest_date"),
            evaluate_once(array_remove(text_lines(col("body")), "")).alias("lines"),
        )
        .withColumn(
            "header",
            evaluate_once(transform(csv_fields(get(lines, 0)), normalize_header)),
        )
        .withColumns(
            {
                "positions": positions,
                "error": when(isnull("header"), "Empty file").otherwise(header_error),
            }
        )
        .withColumn("width", size("header"))
        .select(
            "payload_id",
            "ingest_date",
            "header",
            "positions",
            "width",
            "error",
            posexplode_outer(
                when(isnull("error"), F.slice(lines, 2, size(lines)))
            ).alias("item_index", "line"),
        )
        .filter(isnotnull("line") | isnotnull("error"))
        .repartition(
            get_shuffle_partitions(files),
            "payload_id",
            floor(col("item_index") / _LINES_PER_CHUNK),
        )
        .withColumn("cells", evaluate_once(csv_fields(col("line"))))
        .withColumn(
            "values",
            evaluate_once(
                transform("positions", lambda pos: nullif(get("cells", pos), lit("")))
            ),
        )
    )


def _parse_passenger_lines(files: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(PASSENGER_COUNT_SCHEMA)
    is_valid_header = forall(
        lit(schema.names),
        lambda name: size(F.filter("header", lambda h: h == name)) == 1,
    )
    columns = {}
    error_rules = {"Wrong number of fields": size("cells") != col("width")}
    for index, field in enumerate(schema):
        raw_value = columns[field.name] = get("values", index)
        if field.dataType == LongType():
            columns[field.name] = parse_integer(raw_value)
            error_rules[f"{field.name} is not an integer"] = (
                raw_value.isNotNull() & columns[field.name].isNull()
            )
    lines_df = _parse_data_lines(
        files,
        normalize_name,
        schema.names,
        when(~is_valid_header, "A column is missing or repeated"),
    )
    return lines_df.withColumns(
        {**columns, "error": coalesce("error", first_error_reason(error_rules))}
    )


def parse_passenger_files(files: DataFrame) -> DataFrame:
    """Parse ridership files into typed rows. Invalid lines and files set ``error``; invalid lines also set ``raw``."""
    return _prepare_for_landing(_parse_passenger_lines(files))


def parse_indicator_sheets(files: DataFrame) -> DataFrame:
    """Parse environmental sheets into typed rows. Rows without a year, such as totals and footnotes, set ``error``."""
    headers = list(INDICATOR_HEADERS)
    year = parse_truncated(get("values", 0))
    return _prepare_for_landing(
        _parse_data_lines(
            files,
            strip,
            headers,
            when(~array_contains("header", headers[0]), "No year column"),
        )
        .withColumns(
            {"year": year, "error": coalesce("error", when(year.isNull(), "No year"))}
        )
        .withColumn(
            "figures",
            evaluate_once(parse_decimals(F.slice("values", 2, len(INDICATOR_COLUMNS)))),
        )
        .withColumns(
            {
                name: get("figures", index)
                for index, name in enumerate(INDICATOR_COLUMNS)
            }
        )
        .drop("figures")
    )


def _prepare_for_landing(lines_df: DataFrame) -> DataFrame:
    raw_line = when(isnotnull("error"), col("line"))
    return lines_df.withColumn("raw", raw_line).drop(
        "header", "positions", "width", "line", "cells", "values"
    )


def detect_timestamp_columns(files: DataFrame) -> DataFrame:
    """For each ridership file with valid lines, find the leftmost candidate timestamp column whose values all parse."""

    def build_candidate(name: Column, position: Column) -> Column:
        return struct(
            position.alias("position"),
            name.alias("name"),
            get("cells", position).alias("text"),
        )

    candidates = F.filter(
        transform("header", build_candidate),
        lambda column: contains_any(column["name"], TIME_COLUMN_HINTS),
    )
    raw_value = nullif("text", lit(""))
    timestamp = col("time")
    column_stats_df = (
        _parse_passenger_lines(files)
        .filter(isnull("error"))
        .select("payload_id", inline_outer(candidates))
        .withColumn("time", parse_iso(raw_value))
        .groupBy("payload_id", "position", "name")
        .agg(
            (count(raw_value) == count(timestamp)).alias("qualifies"),
            count(timestamp).alias("timed_rows"),
            F.min(timestamp).alias("first_time"),
            F.max(timestamp).alias("last_time"),
        )
    )

    def get_first_qualifying(name: str) -> Column:
        return min_by(name, when(col("qualifies"), col("position")))

    return column_stats_df.groupBy("payload_id").agg(
        count("position").cast("int").alias("candidates"),
        get_first_qualifying("name").alias("detected_column"),
        zeroifnull(get_first_qualifying("timed_rows")).alias("timed_rows"),
        get_first_qualifying("first_time").alias("first_time"),
        get_first_qualifying("last_time").alias("last_time"),
    )
