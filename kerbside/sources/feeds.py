"""Parsers for the polled feeds: road incidents, air readings, rail notices, route responses and run logs.

Deliveries have a ``payload_id``, a ``received_at`` timestamp and a ``body``. The parsers are stateless, so they work
on both batch and streaming DataFrames. Invalid input is returned as a row with an ``error`` and its ``raw`` text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    create_map,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_entries,
    map_from_entries,
    map_keys,
    octet_length,
    posexplode_outer,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform_values,
    try_divide,
    when,
    zeroifnull,
)

from kerbside.functions.documents import (
    unquote_json_numbers,
    decode_json,
    json_array_objects,
    parse_json_object,
    parse_xml_root,
)
from kerbside.functions.evaluation import evaluate_once, bind_value
from kerbside.functions.geometry import parse_lon_lat
from kerbside.functions.numbers import parse_decimal, parse_integer, size_mb
from kerbside.functions.text import slugify
from kerbside.functions.times import iso_second, parse_iso, parse_time, to_utc_date
from kerbside.operators.routes import congestion_level
from kerbside.operators.rows import first_error_reason
from kerbside.schemas import AIR_READING_SCHEMA, INCIDENT_SCHEMA, column_names

POLLED_FEEDS = ("incident_gml", "air_json", "rail_notices")
MALFORMED_BODY_ERROR = "Broken body"

# XML tags of an incident feature and its fields, keyed by output column.
_FEATURE_TAG = "cite:mct2_v_afectacions_data"
_FIELD_TAGS = {
    "id": "cite:identificador",
    "type": "cite:tipus",
    "road": "cite:carretera",
    "pk_start": "cite:pk_inici",
    "pk_end": "cite:pk_fi",
    "cause": "cite:causa",
    "level": "cite:nivell",
    "destination": "cite:cap_a",
    "direction": "cite:sentit",
    "description": "cite:descripcio",
    "timestamp": "cite:data",
    "source": "cite:font",
}
_NUMERIC_PARSERS = {
    "id": parse_integer,
    "type": parse_integer,
    "pk_start": parse_decimal,
    "pk_end": parse_decimal,
    "level": parse_integer,
}
_TEXT_DEFAULTS = {
    "road": "",
    "cause": "",
    "destination": "Unknown",
    "direction": "",
    "description": "",
    "source": "",
}

_DIRECTIONS_SCHEMA = (
    "status string, routes array<struct<legs array<struct<"
    "duration struct<value bigint>, duration_in_traffic struct<value bigint>>>>>"
)
_RUN_LOG_SCHEMA = (
    "dataset string, timestamp string, records_ingested bigint, row_count bigint, file_size_MB double, "
    "file_size_bytes bigint, processing_time_sec double, processing_duration_seconds double, errors bigint, "
    "warnings array<string>"
)


def _parse_feature_members(body: Column, member_schema: str) -> Column:
    """Parse a feature collection into an array of members, or null if the document is malformed."""
    members_type = f"array<struct<{member_schema}>>"
    root = parse_xml_root(
        body, "wfs:FeatureCollection", f"`gml:featureMember` {members_type}"
    )

    def extract_members(collection: Column) -> Column:
        return when(
            collection.isNotNull(),
            coalesce(collection["gml:featureMember"], array().cast(members_type)),
        )

    return bind_value(root, extract_members)


def explode_items(deliveries: DataFrame, items: Column) -> DataFrame:
    """Explode each delivery into one row per non-null ``item``, or a single error row if ``items`` itself is null."""
    passthrough_cols = [name for name in deliveries.columns if name != "body"]
    is_malformed = isnull("items")
    return (
        deliveries.withColumn("items", evaluate_once(items))
        .withColumns(
            {
                "error": when(is_malformed, MALFORMED_BODY_ERROR),
                "raw": when(is_malformed, col("body")),
            }
        )
        .select(
            *passthrough_cols,
            "error",
            "raw",
            posexplode_outer("items").alias("item_index", "item"),
        )
        .filter(isnotnull("item") | isnotnull("error"))
    )


def parse_incidents(deliveries: DataFrame) -> DataFrame:
    """Parse GML into one row per feature. Missing elements get defaults; features with invalid numbers are rejected."""
    fields_schema = ", ".join(f"`{tag}` string" for tag in _FIELD_TAGS.values())
    member_schema = f"`{_FEATURE_TAG}` struct<{fields_schema}, `cite:geom` struct<`gml:Point` struct<`gml:coordinates` string>>>"
    feature = col("item")[_FEATURE_TAG]
    raw_fields = {name: feature[tag] for name, tag in _FIELD_TAGS.items()}
    numeric_cols = [
        parse(coalesce(raw_fields[name], lit("0"))).alias(name)
        for name, parse in _NUMERIC_PARSERS.items()
    ]
    text_cols = {
        name: when(raw_fields[name].isNull(), default).when(
            raw_fields[name] != "", raw_fields[name]
        )
        for name, default in _TEXT_DEFAULTS.items()
    }
    position = parse_lon_lat(feature["cite:geom"]["gml:Point"]["gml:coordinates"])
    numeric_error = coalesce(
        *(when(isnull(name), f"{name} is not a number") for name in _NUMERIC_PARSERS)
    )
    return (
        explode_items(deliveries, _parse_feature_members(col("body"), member_schema))
        .select("*", inline(array(struct(*numeric_cols))))
        .withColumns(
            {
                **text_cols,
                "timestamp": parse_time(raw_fields["timestamp"]),
                "position": position,
            }
        )
        .withColumns({"latitude": col("position.y"), "longitude": col("position.x")})
        .select(
            "payload_id",
            "item_index",
            *column_names(INCIDENT_SCHEMA),
            coalesce("error", numeric_error).alias("error"),
            coalesce("raw", when(numeric_error.isNotNull(), to_json(feature))).alias(
                "raw"
            ),
        )
    )


def decode_incident_messages(messages: DataFrame) -> DataFrame:
    """Decode published incident messages into typed rows. Set ``error`` if decoding fails or the timestamp is null."""
    error = first_error_reason(
        {
            "Undecodable message": isnull("message"),
            "Missing timestamp": isnull("message.timestamp"),
        }
    )
    return messages.withColumn(
        "message", evaluate_once(parse_json_object(col("value"), INCIDENT_SCHEMA))
    ).select(
        "payload_id",
        "item_index",
        "message.*",
        error.alias("error"),
        when(error.isNotNull(), col("value")).alias("raw"),
    )


def parse_air_readings(deliveries: DataFrame) -> DataFrame:
    """Parse each JSON array into one row per reading, preserving the original text of every field."""
    fields = (
        unquote_json_numbers(col("reading")[name]).alias(name)
        for name in column_names(AIR_READING_SCHEMA)
    )
    return (
        explode_items(deliveries, json_array_objects(col("body"), protected=True))
        .withColumn(
            "reading", evaluate_once(decode_json(col("item"), AIR_READING_SCHEMA))
        )
        .select("payload_id", "item_index", *fields, "error", "raw")
    )


def parse_notices(deliveries: DataFrame) -> DataFrame:
    """Return one row per notice, with all its fields in the ``notice`` map and ``timestamp`` set to ``received_at``."""
    keys = map_keys("sent")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    # from_json keeps duplicate keys, which the map functions reject, so keep only the last occurrence of each.
    entries = when(
        size(array_distinct(keys)) == size(keys), map_entries("sent")
    ).otherwise(F.filter(map_entries("sent"), is_last_occurrence))
    fields = map_from_entries(
        F.filter(entries, lambda entry: entry["key"] != "timestamp")
    )
    fields = transform_values(fields, lambda _, value: unquote_json_numbers(value))
    notice = map_concat(
        fields, create_map(lit("timestamp"), iso_second(col("received_at")))
    )
    return (
        explode_items(deliveries, json_array_objects(col("body"), protected=True))
        .withColumn(
            "sent", evaluate_once(decode_json(col("item"), "map<string, string>"))
        )
        .select(
            "payload_id",
            "received_at",
            "item_index",
            notice.alias("notice"),
            "error",
            "raw",
        )
    )


def parse_notice_listings(deliveries: DataFrame) -> DataFrame:
    """Extract the ``link`` and ``title`` of each notice whose link is a non-empty string."""
    raw_link = col("notice.link")
    link = when(schema_of_variant(raw_link) == "STRING", raw_link.cast("string"))
    return (
        explode_items(deliveries, json_array_objects(col("body")))
        .withColumn(
            "notice",
            evaluate_once(decode_json(col("item"), "link variant, title string")),
        )
        .select(
            "payload_id",
            "received_at",
            "item_index",
            link.alias("link"),
            "notice.title",
        )
        .filter(col("link") != "")
    )


def compute_delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Compute the UTC date, error flag, record count and size in bytes for each delivery of a polled feed."""
    body = col("body")
    record_count = when(
        col("feed") == "incident_gml",
        array_size(_parse_feature_members(body, "_VALUE string")),
    ).otherwise(array_size(array_compact(json_array_objects(body))))
    return deliveries.withColumn("records", evaluate_once(record_count)).select(
        "feed",
        to_utc_date(col("received_at")).alias("day"),
        lit(1).alias("messages"),
        isnull("records").cast("int").alias("errors"),
        zeroifnull("records").alias("records_ingested"),
        zeroifnull(octet_length(body)).alias("size_bytes"),
    )


def parse_route_polls(polls: DataFrame) -> DataFrame:
    """Replace each poll's ``response`` with its durations and congestion level, or with an ``error`` if invalid."""
    status = col("answer.status")
    leg = get(get("answer.routes", 0)["legs"], 0)
    base_duration = leg["duration"]["value"]
    traffic_duration = leg["duration_in_traffic"]["value"]
    error = (
        when(isnull("ruta"), "no_name")
        .when(status.isNull(), "broken")
        .when(status != "OK", status)
        .when(base_duration.isNull(), "no_leg")
        .when(base_duration == 0, "zero_duration")
    )
    durations = {
        "duration_sec": base_duration,
        "duration_in_traffic_sec": coalesce(traffic_duration, base_duration),
    }
    return (
        polls.withColumn(
            "answer",
            evaluate_once(parse_json_object(col("response"), _DIRECTIONS_SCHEMA)),
        )
        .withColumns({"route_name": slugify(col("ruta")), "error": error})
        .withColumns(
            {name: when(isnull("error"), value) for name, value in durations.items()}
        )
        .withColumn("ratio", try_divide("duration_in_traffic_sec", "duration_sec"))
        .withColumn("congestion_level", congestion_level(col("ratio")))
        .drop("answer", "response", "ruta")
    )


def parse_json_objects(
    deliveries: DataFrame,
    output_col: str,
    schema: str,
    error_conditions: Mapping[str, Column],
) -> DataFrame:
    """Parse each JSON body into ``output_col``. Set ``error`` if it is malformed or matches an error condition."""
    parsed_df = deliveries.withColumn(
        output_col, evaluate_once(parse_json_object(col("body"), schema))
    )
    return parsed_df.withColumn(
        "error",
        first_error_reason(
            {MALFORMED_BODY_ERROR: isnull(output_col), **error_conditions}
        ),
    )


def read_run_logs(deliveries: DataFrame) -> DataFrame:
    """Parse each run log into an ``entry`` struct, setting ``error`` if it is invalid."""
    return parse_json_objects(
        deliveries,
        "entry",
        _RUN_LOG_SCHEMA,
        {"Missing dataset": isnull("entry.dataset")},
    )


def parse_run_logs(deliveries: DataFrame) -> DataFrame:
    """Normalize micro-batch and file load log entries, which use different field names, to a common schema."""
    valid_df = read_run_logs(deliveries).filter(isnull("error"))
    return valid_df.select(
        "payload_id",
        "entry.dataset",
        parse_iso(col("entry.timestamp")).alias("logged_at"),
        coalesce("entry.records_ingested", "entry.row_count").alias("records"),
        coalesce("entry.file_size_MB", size_mb(col("entry.file_size_bytes"))).alias(
            "size_mb"
        ),
        coalesce(
            "entry.processing_time_sec", "entry.processing_duration_seconds"
        ).alias("seconds"),
        "entry.errors",
        array_size("entry.warnings").alias("warning_count"),
    )
