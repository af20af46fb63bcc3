"""Reports on social posts: local transport topic classification and sentiment analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, zeroifnull

from kerbside.functions.text import base_name
from kerbside.operators import posts, sentiment
from kerbside.operators.inference import (
    ModelSettings,
    build_pretrained_scorer,
    unpack_model,
)
from kerbside.operators.terms import TermLists
from kerbside.plans.trusted_zone import TrustedZone
from kerbside.session import materialize
from kerbside.sources.lake import Lake

SENTIMENT_EXPORT_SCHEMA = (
    "timestamp string, text string, source string, sentiment string"
)


def post_topic_split(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Classify trusted posts as local transport or other using term lists, and write them partitioned by category."""
    lake = Lake(spark, input_dir, lake_dir)
    classified_df = posts.classify(*_load_posts_and_terms(lake)).drop(
        "marked_text", "places"
    )
    saved_df = lake.table("exploitation/posts", split_by=["category"]).replace(
        classified_df
    )
    lake.report("post_categories", posts.compute_category_totals(saved_df))
    return saved_df.select("uri", "source", "clean_text", "category")


def post_image_filing(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Copy landed ``.jpg`` files to the trusted zone and write the referenced images partitioned by post category."""
    lake = Lake(spark, input_dir, lake_dir)
    address = col("address")
    landed_df = lake.stored_files("post_image").filter(address.endswith(".jpg"))
    images_df = lake.table("trusted/post_images").replace(
        landed_df.select(
            address,
            base_name(address).alias("file_name"),
            length("content").cast("bigint").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
            "content",
        )
    )
    ref_counts_df = materialize(
        posts.count_image_references(posts.classify(*_load_posts_and_terms(lake)))
    )
    lake.table("exploitation/post_images", split_by=["category"]).write(
        images_df.join(ref_counts_df, "file_name")
    )
    return images_df.join(ref_counts_df, "file_name", "left").select(
        address,
        "category",
        "file_name",
        zeroifnull("post_count").alias("post_count"),
        "size_bytes",
        "sha256",
    )


def transport_sentiment_export(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    scorer: sentiment.Scorer | None = None,
) -> DataFrame:
    """Label transport posts by sentiment and export them as CSV. The default scorer is lexicon-based."""
    lake = Lake(spark, input_dir, lake_dir)
    scored_df = _load_scored_posts(lake, scorer).select(
        "uri", "timestamp", "text", "source", "score", "sentiment"
    )
    saved_df = lake.table("exploitation/transport_sentiment").replace(scored_df)
    lake.table(
        "exploitation/transport_sentiment_csv",
        SENTIMENT_EXPORT_SCHEMA,
        file_format="csv",
    ).write(saved_df)
    return saved_df


def pretrained_sentiment_scoring(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    model_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Score transport post sentiment with a pretrained ONNX classifier, without truncating the text.

    The model is loaded from ``model_dir`` if set, otherwise from the ``sentiment_model`` input table.
    """
    lake = Lake(spark, input_dir, lake_dir)
    model_dir = model_dir or unpack_model(
        lake.input("sentiment_model"), f"{lake.root}/models/pretrained_sentiment"
    )
    scored_df = _load_scored_posts(
        lake, build_pretrained_scorer(spark, model_dir, settings)
    )
    return lake.table("exploitation/pretrained_sentiment").replace(
        scored_df.select(
            "uri",
            "timestamp",
            "text",
            "source",
            col("score").alias("positive_probability"),
            "sentiment",
        )
    )


def post_category_counts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return counts of unmuted transport posts and other posts, plus their total."""
    return posts.count_by_category(
        _load_unmuted_posts(Lake(spark, input_dir, lake_dir))
    )


def top_accounts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rank the top ten accounts by number of posts in either category."""
    return posts.get_top_accounts(_load_unmuted_posts(Lake(spark, input_dir, lake_dir)))


def sentiment_counts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count positive and negative transport posts."""
    return sentiment.count_by_sentiment(
        _load_scored_posts(Lake(spark, input_dir, lake_dir))
    )


def sentiment_by_top_sources(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return sentiment counts for the five accounts with the most transport posts."""
    return sentiment.count_sentiment_by_top_sources(
        _load_scored_posts(Lake(spark, input_dir, lake_dir))
    )


def featured_transport_posts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Select the twelve transport posts featured on the dashboard."""
    return sentiment.get_featured_posts(
        _load_scored_posts(Lake(spark, input_dir, lake_dir))
    )


def place_sentiment_daily(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate transport post volume and sentiment by place and day."""
    return sentiment.compute_daily_place_sentiment(
        _load_scored_posts(Lake(spark, input_dir, lake_dir))
    )


def _load_posts_and_terms(lake: Lake) -> tuple[DataFrame, TermLists]:
    return TrustedZone(lake).posts(), TermLists(lake.input("term_lists"))


def _load_unmuted_posts(lake: Lake) -> DataFrame:
    posts_df, terms = _load_posts_and_terms(lake)
    return posts.drop_muted_posts(posts.classify(posts_df, terms), terms)


def _load_scored_posts(lake: Lake, scorer: sentiment.Scorer | None = None) -> DataFrame:
    return sentiment.transport_sentiment(*_load_posts_and_terms(lake), scorer)
