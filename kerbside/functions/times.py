"""Timestamp parsing and UTC calendar fields. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    get,
    lit,
    pmod,
    split,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

_SECONDS_PER_DAY = 86_400
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_LOCAL_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.[0-9]+)?"
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_RFC_1123_PATTERN = rf"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{{1,2}} [A-Z][a-z]{{2}} [0-9]{{4}} {_TIME_PATTERN} GMT\z"


def parse_day(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date at the start of a string."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}"), substring(text, 1, 10).try_cast("date")
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    with_offset = (
        when(
            text.rlike(
                rf"\A{_LOCAL_DATETIME_PATTERN}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
            ),
            text,
        )
        .when(text.rlike(rf"\A{_LOCAL_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def parse_rfc_1123(text: Column) -> Column:
    """A time written like ``Sun, 09 Mar 2025 07:27:15 GMT``."""
    day, month, year, time_of_day = (
        get(split(text, " "), index) for index in range(1, 5)
    )
    iso = format_string(
        "%s-%02d-%sT%sZ", year, array_position(lit(_MONTHS), month), day, time_of_day
    )
    return when(text.rlike(_RFC_1123_PATTERN), iso.try_cast("timestamp"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in either format used by the feeds: ISO 8601 or RFC 1123."""
    return coalesce(parse_iso(text), parse_rfc_1123(text))


def to_utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / _SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def month_key(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def utc_month(time: Column) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return month_key(to_utc_date(time))


def iso_second(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, truncating fractional seconds."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(time), lit("1970-01-01").cast("timestamp_ntz")
    )
    return translate(utc_ntz.cast("string"), " ", "T")


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def calendar_features(time: Column) -> dict[str, Column]:
    """Return ``day_of_week`` (English name) and ``is_weekend`` (1 or 0) for a timestamp in UTC."""
    day = to_utc_date(time)
    return {
        "day_of_week": date_format(day, "EEEE"),
        "is_weekend": (weekday(day) >= 5).cast("int"),
    }
