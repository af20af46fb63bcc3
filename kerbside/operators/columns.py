"""Column cleanup for tables whose schema is not known in advance, such as manually exported spreadsheets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, nullif, struct

from kerbside.functions.numbers import parse_truncated
from kerbside.functions.text import FORBIDDEN_NAME_CHARS
from kerbside.functions.times import parse_iso

# Column name substrings that suggest a date or timestamp.
TIME_COLUMN_HINTS = ("timestamp", "fecha", "date")

_NAME_TRANSLATION_TABLE = str.maketrans(" ", "_", FORBIDDEN_NAME_CHARS)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def find_matching_columns(names: Iterable[str], substrings: Sequence[str]) -> list[str]:
    """Return the names that contain any of the lowercase substrings, ignoring case and preserving order."""
    return [
        name
        for name in names
        if any(substring in name.lower() for substring in substrings)
    ]


def normalize_columns(df: DataFrame, lower: bool = True) -> DataFrame:
    """Trim column names, replace spaces with underscores and remove characters that table formats do not allow."""
    names = [name.strip().translate(_NAME_TRANSLATION_TABLE) for name in df.columns]
    if duplicates := [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*(name.lower() if lower else name for name in names))


def rename_existing_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns whose trimmed name is in the mapping."""
    return df.toDF(*(mapping.get(name.strip(), name) for name in df.columns))


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return df.select(
        *(quoted_col(name).cast("string").alias(name) for name in df.columns)
    )


def cast_to_int_or_drop(df: DataFrame, name: str) -> DataFrame:
    """Truncate a column to an int and drop rows with non-numeric values, such as totals and footnotes."""
    return df.withColumn(name, parse_truncated(quoted_col(name).cast("string"))).filter(
        quoted_col(name).isNotNull()
    )


def detect_timestamp(
    df: DataFrame, hints: Sequence[str] = TIME_COLUMN_HINTS
) -> DataFrame:
    """Convert the first column that matches a hint and has no parse failures to ``timestamp``, using a single scan."""
    candidates = {
        name: nullif(quoted_col(name).cast("string"), lit(""))
        for name in find_matching_columns(df.columns, hints)
    }
    if not candidates:
        return df
    failure_counts = df.agg(
        *(F.count(col) - F.count(parse_iso(col)) for col in candidates.values())
    ).first()
    for name, failure_count in zip(candidates, failure_counts):
        if not failure_count:
            base_df = (
                df
                if name.lower() == "timestamp"
                else df.withColumnRenamed("timestamp", "timestamp_text")
            )
            return base_df.withColumn(
                name, parse_iso(candidates[name])
            ).withColumnRenamed(name, "timestamp")
    return df


def profile_column_completeness(
    df: DataFrame, expected_cols: Sequence[str]
) -> DataFrame:
    """Report the presence and non-null count of each expected column in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(index).alias("column_index"),
            lit(name in df.columns).alias("present"),
            F.count(quoted_col(name) if name in df.columns else lit(None)).alias(
                "filled_rows"
            ),
        )
        for index, name in enumerate(expected_cols, start=1)
    ]
    completeness_df = df.agg(array(*column_stats).alias("entries")).select(
        inline("entries")
    )
    return completeness_df.withColumn("kept", F.col("filled_rows") > 0)


def select_populated_columns(df: DataFrame, completeness_df: DataFrame) -> DataFrame:
    """Select the columns marked ``kept`` by :func:`profile_column_completeness`, in report order."""
    populated_cols = sorted(
        completeness_df.filter("kept").select("column_index", "column_name").collect()
    )
    return df.select(*(quoted_col(name) for _, name in populated_cols))
