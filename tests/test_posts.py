"""Tests for topic classification, sentiment and images of social posts. All posts defined here are synthetic."""

import csv
import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from onnxruntime import InferenceSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kerbside.operators import inference, posts, sentiment
from kerbside.operators.terms import MAX_INLINE_TERMS, TermLists
from kerbside.plans import end_to_end, social
from kerbside.schemas import INPUT_TABLES
from kerbside.sources import files
from kerbside.sources.lake import Lake
from tests.onnx_models import build_word_weight_model
from tests.plain.social import published_posts
from tests.support import (
    assert_same_rows,
    collect,
    append_input_file,
    executed_plan,
    read_rows,
    run_statement,
)

TERMS = [
    ("topic", "Metro", None),
    ("topic", "night bus", None),
    ("topic", "🚇", None),
    ("place", "Sants", None),
    ("place", "Port-Llumet", None),
    ("exclusion", "pan", None),
    ("exclusion", " ! ", None),
    ("positive", "ràpid", None),
    ("positive", "Ràpid!", None),
    ("positive", "very good", None),
    ("negative", "late", None),
    ("mute", "Win (2) tickets", "SHOP"),
    ("mute", "metro", None),
]


@pytest.fixture(params=[MAX_INLINE_TERMS, 0], ids=["inline", "joined"])
def terms(spark, request):
    return TermLists(
        spark.createDataFrame(TERMS, INPUT_TABLES["term_lists"]), request.param
    )


def make_posts_df(spark, texts, source="news"):
    return spark.createDataFrame(
        [(str(n), text, source) for n, text in enumerate(texts)],
        "uri string, text string, source string",
    )


def test_transport_category_requires_topic_and_place_without_exclusions(spark, terms):
    transport_texts = [
        "Metro a Sants!",
        "sants\xa0night bus\n",
        "#metro portllumet",
        "x " * 5_000 + "metro sants",
    ]
    other_texts = [
        "metro sants espanya",
        "metropolis sants",
        "night  bus sants",
        "🚇 sants",
        "metro http://x/ sants.y",
        "",
        None,
    ]
    classified_df = posts.classify(
        make_posts_df(spark, transport_texts + other_texts), terms
    ).select("text", "category")
    assert dict(classified_df.collect()) == dict.fromkeys(
        transport_texts, "Transport"
    ) | dict.fromkeys(other_texts, "Other")
    whole_word_df = posts.classify(
        make_posts_df(spark, ["metro sants espanya", "metro sants pan"]),
        terms,
        whole_word_exclusions=True,
    )
    assert [row.category for row in whole_word_df.orderBy("uri").collect()] == [
        "Transport",
        "Other",
    ]


def test_sentiment_counts_every_occurrence_and_excludes_muted_posts(spark, terms):
    texts = [
        "metro sants ràpid ràpid late",
        "metro sants late late lately very good",
        "metro sants win (2) TICKETS",
    ]
    for source, expected_scores in (("a.shop.example", [1, -2]), ("news", [1, -2, 0])):
        scored_rows = (
            sentiment.transport_sentiment(make_posts_df(spark, texts, source), terms)
            .orderBy("uri")
            .collect()
        )
        assert [row.score for row in scored_rows] == expected_scores
        assert [row.sentiment for row in scored_rows] == [
            "NEGATIVE" if score < 0 else "POSITIVE" for score in expected_scores
        ]


def test_joined_term_lists_match_reference(spark, tables):
    lake = Lake(spark, tables)
    scored_df = sentiment.transport_sentiment(
        posts.clean_posts(lake.input("posts")), TermLists(lake.input("term_lists"), 0)
    )
    expected = run_statement(tables, "transport_sentiment_export")
    assert_same_rows(scored_df.select(list(expected[0])), expected)


def test_large_term_list_matches_shared_prefixes_without_shuffle(spark):
    places = [
        "sant",
        "sant andreu",
        "sant andreu de la barca",
        "andreu",
        *(f"place{n}" for n in range(20_000)),
    ]
    terms = TermLists(
        spark.createDataFrame(
            [("place", place, None) for place in places], INPUT_TABLES["term_lists"]
        )
    )
    matches_df = posts.classify(
        make_posts_df(spark, ["Sant Andreu de Palomar, place19999 place20000"]), terms
    ).select("places")
    assert sorted(matches_df.first().places) == [
        "andreu",
        "place19999",
        "sant",
        "sant andreu",
    ]
    assert "Exchange" not in executed_plan(matches_df)


def test_csv_export_round_trips(spark, input_dir, lake_dir):
    texts = [
        'metro sants "glòries", 🚇',
        "\tmetro sants\r\nline\nline\r",
        'metro sants \\" \\',
        "metro;sants metro sants",
    ]
    rows = [
        {"timestamp": "", "text": text, "source": " #a ", "sentiment": "custom"}
        for text in texts
    ]
    append_input_file(
        input_dir,
        "posts",
        (row | {"row_id": n, "uri": str(n)} for n, row in enumerate(rows)),
    )
    append_input_file(
        input_dir,
        "term_lists",
        (dict(zip(("list_name", "term", "source"), term)) for term in TERMS),
    )

    def stub_scorer(df):
        return df.withColumns({"score": lit(0), "sentiment": lit("custom")})

    social.transport_sentiment_export(spark, str(input_dir), lake_dir, stub_scorer)

    export_dir = Path(lake_dir, "exploitation/transport_sentiment_csv")
    assert_same_rows(files.read_table(spark, str(export_dir), "csv"), rows)
    exported_rows = []
    for part_path in export_dir.glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            exported_rows.extend(csv.DictReader(csv_file))
    assert_same_rows(exported_rows, rows)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_model_scores_long_texts_without_truncation(spark, tmp_path, scheme):
    for name, content in build_word_weight_model({"good": 2, "bad": -3}).items():
        (tmp_path / name).write_bytes(content)
    good_score = 1 / (1 + math.exp(-2))
    bad_score = 1 / (1 + math.exp(3))
    expected_scores = {
        "GOOD": good_score,
        "so bad": bad_score,
        "": 0.5,
        None: None,
        "x " * 29 + "bad": (4 * 0.5 + bad_score) / 5,
    }
    scorer = inference.build_pretrained_scorer(
        spark, f"{scheme}{tmp_path}", inference.ModelSettings(8, 3)
    )

    scored_df = scorer(make_posts_df(spark, expected_scores).coalesce(1)).select(
        "text", "score", "sentiment"
    )

    labels = ["POSITIVE", "NEGATIVE", "POSITIVE", None, "NEGATIVE"]
    expected_rows = [
        {"text": text, "score": score, "sentiment": label}
        for (text, score), label in zip(expected_scores.items(), labels)
    ]
    assert_same_rows(scored_df, expected_rows)


def test_stored_model_scores_match_direct_onnx_inference(spark, tables):
    model_files = {
        row["file_name"]: row["content"] for row in read_rows(tables, "sentiment_model")
    }
    tokenizer = Tokenizer.from_buffer(model_files["tokenizer.json"])
    model = InferenceSession(model_files["model.onnx"])

    scored_by_uri = {
        row.uri: row
        for row in social.pretrained_sentiment_scoring(spark, tables).collect()
    }

    assert sorted(scored_by_uri) == sorted(
        row["uri"] for row in run_statement(tables, "transport_sentiment_export")
    )
    for row in scored_by_uri.values():
        input_ids = np.array([tokenizer.encode(row.text).ids])
        if input_ids.size <= inference.ModelSettings().max_tokens:
            negative_logit, positive_logit = model.run(
                None,
                {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)},
            )[0][0]
            assert row.positive_probability == pytest.approx(
                1 / (1 + math.exp(negative_logit - positive_logit)), abs=1e-4
            )
        assert row.sentiment == (
            "POSITIVE" if row.positive_probability >= 0.5 else "NEGATIVE"
        )


def test_images_are_stored_unchanged_by_category(spark, tables, lake_dir):
    classified_rows = run_statement(tables, "classified_posts")
    post_counts = Counter(
        (row["image_path"].split("/")[-1], row["category"])
        for row in classified_rows
        if row["image_path"]
    )
    stored_images = [
        row for row in read_rows(tables, "stored_files") if row["kind"] == "post_image"
    ]
    contents = {
        row["address"]: row["content"]
        for row in stored_images
        if row["address"].endswith(".jpg")
    }
    expected = []
    for address, content in contents.items():
        name = address.split("/")[-1]
        size, digest = (
            (None, None)
            if content is None
            else (len(content), hashlib.sha256(content).hexdigest())
        )
        for category in [
            category
            for category in ("Transport", "Other")
            if post_counts[name, category]
        ] or [None]:
            metadata = {
                "address": address,
                "category": category,
                "file_name": name,
                "post_count": post_counts[name, category],
            }
            expected.append(metadata | {"size_bytes": size, "sha256": digest})

    assert_same_rows(social.post_image_filing(spark, tables, lake_dir), expected)

    assert (
        dict(
            spark.read.parquet(f"{lake_dir}/trusted/post_images")
            .select("address", "content")
            .collect()
        )
        == contents
    )
    categorized_images = collect(
        spark.read.parquet(f"{lake_dir}/exploitation/post_images")
    )
    assert len(categorized_images) == sum(row["post_count"] > 0 for row in expected)
    assert all(
        row["content"] == contents[row["address"]]
        and post_counts[row["file_name"], row["category"]]
        for row in categorized_images
    )


def test_raw_events_to_sentiment_end_to_end(spark, tables, lake_dir, input_dir):
    term_lists = read_rows(tables, "term_lists")
    published_rows = published_posts(read_rows(tables, "social_payloads"), term_lists)
    append_input_file(
        input_dir,
        "posts",
        (row | {"row_id": row["payload_id"]} for row in published_rows),
    )
    append_input_file(input_dir, "term_lists", term_lists)
    scored_rows = run_statement(input_dir, "scored_transport_posts")
    expected = []
    for source, count in Counter(
        row["source"] for row in run_statement(input_dir, "trusted_posts")
    ).items():
        source_posts = [row for row in scored_rows if row["source"] == source]
        expected.append(
            {
                "source": source,
                "post_count": count,
                "transport_posts": len(source_posts),
                "positive_posts": sum(row["score"] >= 0 for row in source_posts),
                "negative_posts": sum(row["score"] < 0 for row in source_posts),
                "transport_likes": sum(row["likes"] or 0 for row in source_posts),
            }
        )
    assert_same_rows(
        end_to_end.raw_events_to_sentiment(spark, tables, lake_dir), expected
    )
