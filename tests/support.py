"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.cli import discover_jobs
from kerbside.schemas import INPUT_TABLES
from kerbside.statements import build_statement


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def read_rows(input_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def append_input_file(input_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table, with a later mtime than earlier files. Omitted columns are null."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table]))
        ),
        path,
    )
    os.utime(path, (1_750_000_000 + file_index,) * 2)


def collect(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case and return the futures keyed by case.

    Jobs on small tables spend most of their time waiting, so several run concurrently.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_jobs(
    spark: SparkSession,
    input_dir: str | Path,
    names: Iterable[str],
    lake_root: Path | None = None,
) -> dict:
    """Run the named jobs and return a future per job holding its rows or exception.

    If ``lake_root`` is given, each job uses ``lake_root / name`` as its lake directory.
    """
    jobs = discover_jobs()
    return run_concurrently(
        lambda name: collect(
            jobs[name](spark, str(input_dir), lake_root and str(lake_root / name))
        ),
        names,
    )


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over a ``value`` column holding ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    rows = collect(df.select("position", expression.alias("result")))
    return [row["result"] for row in sorted(rows, key=lambda row: row["position"])]


def run_statement(input_dir: str | Path, name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(input_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = connection.execute(build_statement(name))
        column_names = [column[0] for column in result.description]
        return [
            dict(zip(column_names, map(_normalize_value, row)))
            for row in result.fetchall()
        ]


def _normalize_value(value):
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _sort_key(row: dict) -> tuple:
    exact_keys, float_keys = [], []
    for _, value in sorted(row.items()):
        if isinstance(value, float):
            float_keys.append(math.inf if math.isnan(value) else round(value, 6))
        exact_keys.append(
            ""
            if isinstance(value, float)
            else repr(value.timestamp() if isinstance(value, datetime) else value)
        )
    return exact_keys, float_keys


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: Iterable[dict],
    tolerances: Mapping[str, float] | None = None,
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance of 1e-9 unless overridden per column."""
    actual = collect(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(
                        value,
                        rel=1e-12,
                        abs=(tolerances or {}).get(name, 1e-9),
                        nan_ok=True,
                    )
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def png(width: int, height: int) -> bytes:
    """Build a PNG header with the given dimensions."""
    return (
        b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"
        + struct.pack(">II", width, height)
        + bytes(9)
    )


def make_jpeg(width: int, height: int, marker: int = 0xC0) -> bytes:
    """Build a minimal JPEG file containing only a frame header."""
    return (
        b"\xff\xd8\xff"
        + struct.pack(">BHBHH", marker, 11, 8, height, width)
        + bytes(4)
        + b"\xff\xd9"
    )
