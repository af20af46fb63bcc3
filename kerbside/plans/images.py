"""Image ingestion and profiling jobs for tweet photos, image search results and downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from kerbside import schemas
from kerbside.operators import media
from kerbside.operators.rows import split_rejects
from kerbside.operators.tweets import TWEET_KEY, attach_authors, attach_first_photo
from kerbside.session import cached
from kerbside.sources import files, social
from kerbside.sources.lake import Lake, append_concurrently
from kerbside.sources.stored_images import StoredImages

TWEET_RECORD_SCHEMA = (
    "payload_id bigint, item_index int, tweet_id string, username string, author_id string, text string, "
    "created_at string, lang string, sensitive boolean, likes int, retweets int, image_url string, "
    "image_name string, image_width int, image_height int, image_size_kb float"
)
SEARCH_IMAGE_RECORD_SCHEMA = "file_name string, payload_id bigint, hit_index int, url string, image_dimensions string, file_size_in_kb double"
SEARCH_FAILURE_SCHEMA = "payload_id bigint, hit_index int, url string, error string"
RUN_COUNTS_SCHEMA = "data_count bigint, fail_count bigint"


def tweet_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest tweets from new search responses with their author and first photo; return them without image bytes."""
    lake = Lake(spark, input_dir, lake_dir)
    tweet_table = lake.asset_table("tweets", TWEET_RECORD_SCHEMA)
    image_store = StoredImages(lake, "tweets")
    for responses_df, batch_id in lake.new_load(
        "tweets", lake.source("social_payloads", "tweet_search"), "payload_id"
    ):
        with cached(social.parse_tweets(responses_df)) as parsed_df:
            valid_df, rejected_df = split_rejects(parsed_df)
            lake.batch_table("quarantine/tweets", schemas.REJECT_SCHEMA).append(
                rejected_df, batch_id
            )
            users_df, attachments_df = social.parse_tweet_includes(responses_df)
            with (
                cached(
                    attach_authors(
                        attach_first_photo(valid_df, attachments_df), users_df
                    )
                ) as enriched_df,
                cached(
                    image_store.attach_measures(enriched_df, "image_url", TWEET_KEY)
                ) as profiled_df,
            ):
                tweet_table.append(
                    image_store.attach_bytes(profiled_df, "image_url", TWEET_KEY),
                    batch_id,
                )
    return tweet_table.records()


def search_image_landing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest one image per search query and result position, using the first response with a readable thumbnail."""
    lake = Lake(spark, input_dir, lake_dir)
    image_table = lake.asset_table("search_images", SEARCH_IMAGE_RECORD_SCHEMA)
    image_store = StoredImages(lake, "search_images")
    quarantine_table = lake.batch_table(
        "quarantine/search_images", SEARCH_FAILURE_SCHEMA, file_format="json"
    )
    audit_table = lake.batch_table(
        "audit/runs/search_images", RUN_COUNTS_SCHEMA, file_format="json"
    )
    search_source = lake.source("social_payloads", "image_search")
    key_columns = ["payload_id", "hit_index"]
    for responses_df, batch_id in lake.new_load(
        "search_images", search_source, "payload_id"
    ):
        with (
            cached(social.parse_image_hits(responses_df)) as hits_df,
            cached(
                image_store.attach_measures(hits_df, "url", key_columns)
            ) as profiled_df,
            cached(
                media.deduplicate_search_hits(
                    profiled_df, image_table.rows.before(batch_id)
                )
            ) as deduped_df,
        ):
            valid_df, failed_df = split_rejects(
                deduped_df.withColumn("file_size_in_kb", F.round("image_size_kb", 4))
            )
            counts_df = deduped_df.agg(
                count_if(isnull("error")).alias("data_count"),
                count("error").alias("fail_count"),
            )
            audit_table.append(counts_df, batch_id)
            append_concurrently(
                batch_id,
                (quarantine_table, failed_df),
                (image_table, image_store.attach_bytes(valid_df, "url", key_columns)),
            )
    return image_table.records()


def image_profiles(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Return each downloaded image's file size, along with the format and dimensions from its header.

    If ``pattern`` is set (e.g. ``*.jpg``), profile the matching files under the input directory instead.
    """
    if pattern:
        return profile_image_folder(spark, input_dir, pattern)
    return media.profile_images(
        Lake(spark, input_dir, lake_dir).stored_files("download")
    )


def profile_image_folder(
    spark: SparkSession, folder: str, pattern: str = "*.{jpg,jpeg,png}"
) -> DataFrame:
    """Profile the image files under ``folder`` that match a glob pattern. See :func:`image_profiles`."""
    return media.profile_images(files.read_blobs(spark, folder, pattern))
