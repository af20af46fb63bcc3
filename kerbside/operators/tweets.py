"""Join tweets to the users and media from the same search response (``payload_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, posexplode

from kerbside.operators.rows import first_per_key, last_per_key

TWEET_KEY = ["payload_id", "item_index"]


def attach_authors(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``username`` from the author's last entry in the response, defaulting to an empty string."""
    join_keys = ["payload_id", "author_id"]
    usernames = last_per_key(users, join_keys, "position").drop("position")
    return tweets.join(usernames, join_keys, "left").fillna("", ["username"])


def attach_first_photo(tweets: DataFrame, media: DataFrame) -> DataFrame:
    """Add the ``image_url`` and ``image_name`` of the first photo in each tweet's ``media_keys``."""
    join_keys = ["payload_id", "media_key"]
    photos = last_per_key(media.filter(col("type") == "photo"), join_keys, "position")
    attachments = tweets.select(
        *TWEET_KEY, posexplode("media_keys").alias("place", "media_key")
    )
    first_photos = first_per_key(
        attachments.join(photos, join_keys), TWEET_KEY, "place"
    ).select(*TWEET_KEY, "media_key", "url")
    image_name = concat("tweet_id", lit("_"), "media_key", lit(".jpg"))
    with_photo = tweets.join(first_photos, TWEET_KEY, "left")
    return with_photo.select(
        *tweets.columns, col("url").alias("image_url"), image_name.alias("image_name")
    )
