"""Sentiment analysis of transport posts.

A *scorer* is any function that adds ``score`` and ``sentiment`` to classified posts. Labels are positive or
negative; there is no neutral class.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    length,
    lit,
    replace,
    when,
    zeroifnull,
)

from kerbside.functions.numbers import percent
from kerbside.functions.times import parse_iso, to_utc_date
from kerbside.operators.posts import TRANSPORT, classify, drop_muted_posts
from kerbside.operators.rows import top_k
from kerbside.operators.terms import TermLists

Scorer = Callable[[DataFrame], DataFrame]

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"


def label(is_positive: Column) -> Column:
    """Map a boolean column to a sentiment label, preserving nulls."""
    return when(is_positive, POSITIVE).when(~is_positive, NEGATIVE)


def build_lexicon_scorer(terms: TermLists) -> Scorer:
    """Build a scorer that counts positive minus negative terms. It needs no model, but may be less accurate than one."""
    text = col("marked_text")

    def count_occurrences(list_name: str) -> Column:
        def add_term_count(acc: Column, term: Column) -> Column:
            removed_chars = length(text) - length(replace(text, term["needle"]))
            return acc + (removed_chars / length(term["needle"])).cast("int")

        return aggregate(list_name, lit(0), add_term_count)

    def score_posts(posts: DataFrame) -> DataFrame:
        with_matches = terms.find(
            terms.find(posts, "positive", "marked_text"), "negative", "marked_text"
        )
        scored_posts = with_matches.select(
            *posts.columns,
            (count_occurrences("positive") - count_occurrences("negative")).alias(
                "score"
            ),
        )
        return scored_posts.withColumn("sentiment", label(col("score") >= 0))

    return score_posts


def transport_sentiment(
    posts: DataFrame, terms: TermLists, scorer: Scorer | None = None
) -> DataFrame:
    """Classify cleaned posts and score the unmuted transport posts, using the lexicon scorer by default."""
    transport_posts = classify(posts, terms).filter(col("category") == TRANSPORT)
    return (scorer or build_lexicon_scorer(terms))(
        drop_muted_posts(transport_posts, terms)
    )


def _sentiment_aggregates() -> list[Column]:
    return [
        count_if(col("sentiment") == POSITIVE).alias("positive_posts"),
        count_if(col("sentiment") == NEGATIVE).alias("negative_posts"),
    ]


def count_by_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Compute the count and percentage of posts per sentiment label."""
    counts = scored_posts.groupBy("sentiment").agg(count("*").alias("post_count"))
    return counts.withColumn(
        "share_pct",
        percent(col("post_count"), F.sum("post_count").over(Window.partitionBy())),
    )


def count_sentiment_by_top_sources(scored_posts: DataFrame, k: int = 5) -> DataFrame:
    """Count posts per sentiment label for the ``k`` sources with the most posts."""
    source_counts = scored_posts.groupBy("source").agg(
        count("*").alias("posts"), *_sentiment_aggregates()
    )
    return (
        top_k(source_counts, k, [desc("posts"), asc("source")], "source_rank")
        .withColumnsRenamed({"positive_posts": POSITIVE, "negative_posts": NEGATIVE})
        .unpivot(
            ["source", "source_rank"], [POSITIVE, NEGATIVE], "sentiment", "post_count"
        )
        .filter(col("post_count") > 0)
        .select("source", "sentiment", "source_rank", "post_count")
    )


def get_featured_posts(scored_posts: DataFrame, k: int = 12) -> DataFrame:
    """Return the first ``k`` ingested posts as dashboard cards."""
    cards = scored_posts.select("row_id", "uri", "source", "text", "sentiment")
    return top_k(cards, k, [asc("row_id")], "card_no").drop("row_id")


def compute_daily_place_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Aggregate posts, sentiment and likes by place and day, using ``received_at`` if ``timestamp`` is unparseable."""
    day = to_utc_date(coalesce(parse_iso(col("timestamp")), "received_at"))
    return (
        scored_posts.select(day.alias("day"), "sentiment", "likes", "places")
        .withColumn("place", explode("places"))
        .groupBy("place", "day")
        .agg(
            count("*").alias("post_count"),
            *_sentiment_aggregates(),
            zeroifnull(F.sum("likes")).alias("likes"),
        )
    )


def source_overview(posts: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """Return each source's total post count, plus the count, sentiment and likes of its scored transport posts."""
    return (
        posts.select("source")
        .unionByName(
            scored_posts.select("source", "sentiment", "likes"),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            count_if(isnull("sentiment")).alias("post_count"),
            count("sentiment").alias("transport_posts"),
            *_sentiment_aggregates(),
            zeroifnull(F.sum("likes")).alias("transport_likes"),
        )
    )
