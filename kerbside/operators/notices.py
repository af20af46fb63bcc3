"""Rail service notices. Each poll returns all currently listed notices, so they repeat across polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, max_by, struct


def unpivot_notice_fields(notices: DataFrame) -> DataFrame:
    """Unpivot landed notices to one row per field."""
    field = explode("notice").alias("field_name", "field_value")
    return notices.select(
        "payload_id", col("item_index").alias("notice_index"), field, "year_month"
    )


def compute_notice_lifetimes(listings: DataFrame) -> DataFrame:
    """Return the first and last seen times, poll count, distinct title count and latest title for each ``link``."""
    return listings.groupBy("link").agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        count_distinct("payload_id").alias("polls"),
        count_distinct("title").alias("title_versions"),
        max_by("title", struct("payload_id", "item_index")).alias("last_title"),
    )
