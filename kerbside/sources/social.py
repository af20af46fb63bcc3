"""Parsers for the social feeds: network events, post details, post messages, tweet searches and image searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from kerbside.functions.documents import decode_json, encode_json, parse_json_object
from kerbside.functions.evaluation import evaluate_once, bind_value
from kerbside.functions.text import slugify, uri_account
from kerbside.functions.times import iso_second
from kerbside.operators.rows import first_error_reason, last_per_key
from kerbside.sources.feeds import explode_items, parse_json_objects

# Record and embed types of the AT Protocol.
POST_COLLECTION = "app.bsky.feed.post"
IMAGES_EMBED = "app.bsky.embed.images"
RECORD_WITH_MEDIA_EMBED = "app.bsky.embed.recordWithMedia"
EXTERNAL_EMBED = "app.bsky.embed.external"

NO_TEXT_PLACEHOLDER = "[No Content]"
BLOB_URL = "https://blobs.example/get?did=%s&cid=%s"

# A media item may be a URL or an object, so it is read as a variant.
_IMAGES_SCHEMA = "`$type` string, images array<struct<fullsize variant>>"
_EMBED_SCHEMA = f"struct<{_IMAGES_SCHEMA}, media struct<{_IMAGES_SCHEMA}>, external struct<thumb variant>>"
_EVENT_SCHEMA = (
    "did string, commit struct<operation string, collection string, rkey string, "
    f"record struct<createdAt string, text string, embed {_EMBED_SCHEMA}>>"
)
_AUTHOR_SCHEMA = "author struct<handle string, displayName string, avatar string>"
_THREAD_SCHEMA = f"thread struct<post struct<likeCount int, repostCount int, replyCount int, {_AUTHOR_SCHEMA}>>"
_MESSAGE_SCHEMA = (
    f"timestamp string, text string, uri string, source string, media_urls array<variant>, {_AUTHOR_SCHEMA}, "
    "metrics struct<likes int, reposts int, replies int>"
)
_AUTHOR_FIELDS = {
    "author_handle": "handle",
    "author_name": "displayName",
    "author_avatar": "avatar",
}
_COUNT_FIELDS = {
    "likes": "likeCount",
    "reposts": "repostCount",
    "replies": "replyCount",
}

_TWEET_SCHEMA = (
    "id string, author_id string, text string, created_at string, lang string, possibly_sensitive boolean, "
    "public_metrics struct<like_count int, retweet_count int>, attachments struct<media_keys array<string>>"
)


def _author_columns(author: Column) -> list[Column]:
    return [author[field].alias(name) for name, field in _AUTHOR_FIELDS.items()]


def extract_media_items(embed: Column) -> Column:
    """Extract an embed's media: attached images, a quote post's images or an external link's thumbnail."""
    embed_type, media = embed["$type"], embed["media"]
    items = (
        when(embed_type == IMAGES_EMBED, embed["images"]["fullsize"])
        .when(
            (embed_type == RECORD_WITH_MEDIA_EMBED) & (media["$type"] == IMAGES_EMBED),
            media["images"]["fullsize"],
        )
        .when(embed_type == EXTERNAL_EMBED, array(embed["external"]["thumb"]))
    )
    return coalesce(items, array().cast("array<variant>"))


def _is_post_create_event() -> Column:
    return (col("event.commit.operation") == "create") & (
        col("event.commit.collection") == POST_COLLECTION
    )


def read_events(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery into a network ``event`` or an ``error``. Events other than post creation are not errors."""
    return parse_json_objects(
        deliveries,
        "event",
        _EVENT_SCHEMA,
        {"Missing rkey": _is_post_create_event() & isnull("event.commit.rkey")},
    )


def parse_post_events(deliveries: DataFrame) -> DataFrame:
    """Parse post creation events, skipping other event types and malformed events."""
    commit = col("event.commit")
    record = col("event.commit.record")
    return (
        read_events(deliveries)
        .filter(isnull("error") & _is_post_create_event())
        .select(
            "payload_id",
            "event.did",
            concat(
                lit("at://"), "event.did", lit(f"/{POST_COLLECTION}/"), commit["rkey"]
            ).alias("uri"),
            coalesce(record["createdAt"], iso_second(col("received_at"))).alias(
                "timestamp"
            ),
            coalesce(record["text"], lit(NO_TEXT_PLACEHOLDER)).alias("text"),
            extract_media_items(record["embed"]).alias("media_urls"),
        )
    )


def read_threads(deliveries: DataFrame) -> DataFrame:
    """Parse each post details response into the ``answer`` column, setting ``error`` if it is invalid."""
    error_rules = {
        "Missing request": isnull("request"),
        "No post in the answer": isnull("answer.thread.post"),
    }
    return parse_json_objects(deliveries, "answer", _THREAD_SCHEMA, error_rules)


def parse_post_details(deliveries: DataFrame) -> DataFrame:
    """Return the author and engagement counts per post ``uri`` from its latest valid response. Missing counts are 0."""
    post = col("answer.thread.post")
    responses_df = (
        read_threads(deliveries)
        .filter(isnull("error"))
        .select(
            "payload_id",
            col("request").alias("uri"),
            *_author_columns(post["author"]),
            *(
                zeroifnull(post[field]).alias(name)
                for name, field in _COUNT_FIELDS.items()
            ),
        )
    )
    return last_per_key(responses_df, ["uri"], "payload_id")


def encode_post_message() -> Column:
    """Serialise a flat post and its ``media_urls`` to the JSON message read by :func:`decode_post_messages`."""
    author = struct(
        *(col(name).alias(field) for name, field in _AUTHOR_FIELDS.items())
    ).alias("author")
    metrics = struct(*_COUNT_FIELDS).alias("metrics")
    return encode_json(
        struct("timestamp", "text", "uri", "source", "media_urls", author, metrics)
    )


def decode_post_messages(
    messages_df: DataFrame, json_col: str = "body", *passthrough_cols: str
) -> DataFrame:
    """Decode post messages into flat rows, leaving ``media_urls`` unresolved. Malformed messages only set ``error``."""
    return messages_df.select(
        "payload_id",
        *passthrough_cols,
        evaluate_once(parse_json_object(col(json_col), _MESSAGE_SCHEMA)).alias(
            "message"
        ),
    ).select(
        "payload_id",
        *passthrough_cols,
        *(f"message.{name}" for name in ("uri", "timestamp", "text", "source")),
        *_author_columns(col("message.author")),
        "message.metrics.*",
        "message.media_urls",
        when(isnull("message"), "Malformed message").alias("error"),
    )


def parse_post_messages(deliveries: DataFrame, blob_url: str = BLOB_URL) -> DataFrame:
    """Decode post messages and resolve each non-empty media item to a URL or an error reason in ``media``."""

    def is_non_empty(item: Column) -> Column:
        return ~to_json(item).isin("null", '""', "{}")

    def resolve_media_item(item: Column) -> Column:
        is_url = schema_of_variant(item) == "STRING"
        is_blob = try_variant_get(item, '$["$type"]', "string").eqNullSafe("blob")
        cid = try_variant_get(item, '$.ref["$link"]', "string")
        has_cid = coalesce(cid, lit("")) != ""
        url = when(is_url, item.cast("string")).when(
            is_blob & has_cid, format_string(blob_url, uri_account(col("uri")), cid)
        )
        error_rules = {
            "CID not found in blob": is_blob & ~has_cid,
            "Unrecognized media format": ~is_url & ~is_blob,
        }
        return struct(
            url.alias("image_url"), first_error_reason(error_rules).alias("error")
        )

    media = transform(F.filter("media_urls", is_non_empty), resolve_media_item)
    return (
        decode_post_messages(deliveries).withColumn("media", media).drop("media_urls")
    )


def parse_tweets(deliveries: DataFrame) -> DataFrame:
    """Explode search responses into one row per tweet, setting ``error`` if the ID or author is missing."""

    def extract_tweets(response: Column) -> Column:
        items = when(response.isNotNull(), coalesce(response["data"], array()))
        return transform(
            items, lambda item: decode_json(coalesce(item, lit("{}")), _TWEET_SCHEMA)
        )

    tweet = col("item")
    error_reason = first_error_reason(
        {
            "Missing id": tweet["id"].isNull(),
            "Missing author_id": tweet["author_id"].isNull(),
        }
    )
    return explode_items(
        deliveries,
        bind_value(
            parse_json_object(col("body"), "data array<string>"), extract_tweets
        ),
    ).select(
        "payload_id",
        "item_index",
        tweet["id"].alias("tweet_id"),
        "item.author_id",
        coalesce(tweet["text"], lit("")).alias("text"),
        "item.created_at",
        "item.lang",
        coalesce(tweet["possibly_sensitive"], lit(False)).alias("sensitive"),
        zeroifnull(tweet["public_metrics"]["like_count"]).alias("likes"),
        zeroifnull(tweet["public_metrics"]["retweet_count"]).alias("retweets"),
        "item.attachments.media_keys",
        coalesce("error", error_reason).alias("error"),
        coalesce("raw", when(error_reason.isNotNull(), to_json(tweet))).alias("raw"),
    )


def parse_tweet_includes(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the users and media from each search response's ``includes``, with their array ``position``."""

    def explode_includes(name: str, item_schema: str) -> DataFrame:
        items = decode_json(
            col("body"), f"includes struct<{name} array<struct<{item_schema}>>>"
        )["includes"][name]
        exploded_df = deliveries.select(
            "payload_id", posexplode(items).alias("position", "item")
        )
        return exploded_df.select("payload_id", "position", "item.*")

    users_df = explode_includes(
        "users", "id string, username string"
    ).withColumnRenamed("id", "author_id")
    return users_df, explode_includes(
        "media", "media_key string, type string, url string"
    )


def read_image_searches(deliveries: DataFrame) -> DataFrame:
    """Parse each image search response into the ``answer`` column, setting ``error`` if it is invalid."""
    return parse_json_objects(
        deliveries,
        "answer",
        "images_results array<string>",
        {"Missing request": isnull("request")},
    )


def parse_image_hits(deliveries: DataFrame) -> DataFrame:
    """Return one row per image search hit, with its thumbnail ``url`` and target ``file_name``."""
    return (
        read_image_searches(deliveries)
        .filter(isnull("error"))
        .select(
            "payload_id",
            "request",
            posexplode("answer.images_results").alias("hit_index", "hit"),
        )
        .select(
            format_string(
                "%s_image_%d.jpg", slugify(col("request")), "hit_index"
            ).alias("file_name"),
            "payload_id",
            "hit_index",
            evaluate_once(
                decode_json(col("hit"), "thumbnail string")["thumbnail"]
            ).alias("url"),
        )
    )
