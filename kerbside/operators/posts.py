"""Clean and deduplicate social posts, and classify them as local transport news or other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    isnotnull,
    lower,
    size,
    trim,
    when,
    zeroifnull,
)

from kerbside.functions.evaluation import evaluate_once
from kerbside.functions.text import base_name, clean_text, mark_word_boundaries
from kerbside.functions.times import to_utc_date
from kerbside.operators.rows import all_present, first_per_key, top_k
from kerbside.operators.terms import TermLists

TRANSPORT = "Transport"
OTHER = "Other"


def is_complete() -> Column:
    """Return whether a landed row has all the fields required for a trusted post."""
    return all_present("uri", "timestamp", "text", "source")


def clean_posts(landed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the first complete row per ``uri`` in each group, and trim and lowercase its text."""
    deduplicated = first_per_key(landed.filter(is_complete()), [*by, "uri"], "row_id")
    return deduplicated.withColumn("text", lower(trim("text")))


def compute_cleaning_funnel(landed: DataFrame) -> DataFrame:
    """Return one row with the total, incomplete, duplicate, removed and kept row counts."""
    total_count = count("*")
    complete_count = count_if(is_complete())
    distinct_count = count_distinct(when(is_complete(), col("uri")))
    return landed.agg(
        total_count.alias("total_rows"),
        (total_count - complete_count).alias("incomplete_rows"),
        (complete_count - distinct_count).alias("repeated_rows"),
        (total_count - distinct_count).alias("removed_rows"),
        distinct_count.alias("kept_rows"),
    )


def classify(
    posts: DataFrame, terms: TermLists, whole_word_exclusions: bool = False
) -> DataFrame:
    """Add ``clean_text``, ``marked_text``, the matched ``places`` and a ``category`` to each post.

    A post is about local transport if it matches a topic and a place but no exclusion. By default exclusions match
    as substrings, even inside a longer word.
    """
    annotated = posts.withColumn("clean_text", evaluate_once(clean_text(col("text"))))
    annotated = annotated.withColumn(
        "marked_text", evaluate_once(mark_word_boundaries(col("clean_text")))
    )
    for list_name, text_column in (
        ("place", "marked_text"),
        ("topic", "marked_text"),
        ("exclusion", "clean_text"),
    ):
        annotated = terms.find(annotated, list_name, text_column)
    if whole_word_exclusions:
        is_excluded = exists(
            "exclusion",
            lambda entry: col("marked_text").contains(
                mark_word_boundaries(entry["term"])
            ),
        )
    else:
        is_excluded = size("exclusion") > 0
    category = when(
        (size("place") > 0) & (size("topic") > 0) & ~is_excluded, TRANSPORT
    ).otherwise(OTHER)
    return annotated.select(
        *posts.columns,
        "clean_text",
        "marked_text",
        col("place.term").alias("places"),
        category.alias("category"),
    )


def drop_muted_posts(classified: DataFrame, terms: TermLists) -> DataFrame:
    """Drop the transport posts that match both the source and text substrings of a mute rule."""
    lowercased = classified.withColumn("lower_text", evaluate_once(lower("text")))
    is_muted = exists(
        "mute", lambda rule: lower("source").contains(rule["source"])
    ).eqNullSafe(True)
    unmuted = terms.find(lowercased, "mute", "lower_text").filter(
        ~(is_muted & (col("category") == TRANSPORT))
    )
    return unmuted.select(classified.columns)


def compute_category_totals(classified: DataFrame) -> DataFrame:
    """Return one row with the post count for each category and the overall ``Total``."""
    counts = (
        count_if(col("category") == name).alias(name) for name in (TRANSPORT, OTHER)
    )
    return classified.agg(*counts, count("*").alias("Total"))


def count_by_category(classified: DataFrame) -> DataFrame:
    """Unpivot :func:`compute_category_totals` to three rows, so that empty categories are included."""
    totals = compute_category_totals(classified)
    return totals.unpivot([], totals.columns, "category", "post_count")


def compute_daily_counts(classified: DataFrame) -> DataFrame:
    """Count posts, posts with an image and likes by UTC date received, source and category."""
    return classified.groupBy(
        to_utc_date(col("received_at")).alias("day"), "source", "category"
    ).agg(
        count("*").alias("post_count"),
        count("image_url").alias("posts_with_image"),
        zeroifnull(F.sum("likes")).alias("likes"),
    )


def get_top_accounts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` accounts with the most posts."""
    accounts = posts.groupBy(col("source").alias("account")).agg(
        count("*").alias("post_count")
    )
    return top_k(accounts, k, [desc("post_count"), asc("account")], "account_rank")


def count_image_references(classified: DataFrame) -> DataFrame:
    """Count the posts that reference each image ``file_name``, by category."""
    return (
        classified.filter(isnotnull("image_path"))
        .groupBy(base_name(col("image_path")).alias("file_name"), "category")
        .agg(count("*").alias("post_count"))
    )
