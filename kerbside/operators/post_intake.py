"""Post ingestion joins: to accounts and details when publishing, and to history and images when landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from kerbside.functions.text import fingerprint
from kerbside.operators.media import is_download_missing
from kerbside.operators.rows import (
    last_per_key,
    drop_existing_keys,
    salted_lookup,
    union_by_name,
)
from kerbside.schemas import POST_DETAILS_SCHEMA, column_names

FAILURE_SCHEMA = "payload_id bigint, media_index int, uri string, error string"


def filter_followed_accounts(posts: DataFrame, term_lists: DataFrame) -> DataFrame:
    """Keep the posts whose ``did`` is on the ``account`` list, adding the account name as ``source``."""
    accounts = term_lists.filter(col("list_name") == "account").groupBy(
        col("term").alias("did")
    )
    return posts.join(accounts.agg(F.min("source").alias("source")), "did")


def attach_details(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Add each post's author and counts, or nulls if it has no matching details."""
    return salted_lookup(posts, details, ["uri"], ["payload_id"])


def apply_corrections(landed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Overwrite each landed post's author and counts with its latest correction, if any."""
    detail_columns = column_names(POST_DETAILS_SCHEMA)
    latest = last_per_key(corrections, ["payload_id"], "revision").select(
        "payload_id", struct(*detail_columns).alias("new")
    )
    updates = {
        name: when(isnull("new"), col(name)).otherwise(col("new")[name])
        for name in detail_columns
    }
    return landed.join(latest, "payload_id", "left").withColumns(updates).drop("new")


def reject_duplicates(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Set ``error`` on messages whose ``uri`` appears earlier in the batch or has already landed."""
    first_seen = (
        messages.filter(isnotnull("uri"))
        .groupBy("uri")
        .agg(F.min("payload_id").alias("payload_id"))
    )
    new_posts = drop_existing_keys(first_seen, landed, "uri").select(
        "payload_id", lit(True).alias("fresh")
    )
    duplicate_error = when(isnotnull("uri") & isnull("fresh"), "Duplicate post")
    return (
        messages.join(new_posts, "payload_id", "left")
        .withColumn("error", coalesce("error", duplicate_error))
        .drop("fresh")
    )


def explode_media_items(messages: DataFrame) -> DataFrame:
    """Explode valid messages to one row per media item, with its ``image_url`` or an ``error``."""
    return (
        messages.filter(isnull("error"))
        .select("payload_id", "uri", posexplode("media").alias("media_index", "item"))
        .select("payload_id", "uri", "media_index", "item.*")
    )


def validate_media(media: DataFrame) -> DataFrame:
    """Set ``error`` on items with no download, and name images by post and media index to avoid collisions."""
    post_hash = fingerprint(
        "uri", when(isnull("uri"), col("payload_id").cast("string"))
    )
    return media.withColumns(
        {
            "error": coalesce(
                "error", when(is_download_missing(), "Could not download image")
            ),
            "image_path": format_string("%s_%d.jpg", F.hex(post_hash), "media_index"),
        }
    )


def landed_rows(messages: DataFrame, media: DataFrame) -> DataFrame:
    """Return one row per valid message and downloaded image. A post with no images still gets a row."""
    images = media.filter(isnull("error")).drop("uri", "error")
    return (
        messages.filter(isnull("error"))
        .drop("media", "error")
        .join(images, "payload_id", "left")
    )


def get_failures(messages: DataFrame, media: DataFrame) -> DataFrame:
    """Return the rejected messages and media items with their errors."""
    failed = union_by_name([media, messages]).filter(isnotnull("error"))
    return failed.select("payload_id", "media_index", "uri", "error")
