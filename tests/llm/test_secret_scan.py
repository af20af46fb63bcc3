"""Tests for secret scanning. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import secret_scan
from kerbside.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretRule
from kerbside.llm.trigram_index import (
    MATCH_ALL,
    SEGMENT_BYTES,
    AllOf,
    AnyOf,
    build_index,
    build_trigram_query,
)
from tests.llm import plain
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, documents, generate_text

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'🚇é TOKEN = "{HEX}" and Api_Key\':abcd/+==.- apikey=short',
    "token=token= 12345678 passwd:secret=abcdefgh",
    f"AKIA{'X' * 11} AKIA{'X' * 12} akia{'x' * 16} xAKIAAKIA{'7' * 8}",
    f"{HEX[:-1]} {HEX}0 {HEX.upper()}",
    "ſecret=abcdefghij toKen=abcdefghij",
    "pass",
    "word=abcdefghij",
]


def matches_query(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


def test_spans_match_full_scan_reference(spark):
    segment_boundary_texts = [
        " " * (SEGMENT_BYTES - offset) + "token=12345678" for offset in range(1, 4)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(TEXTS * 60 + segment_boundary_texts)]
    result_df = secret_scan.find_secrets(
        documents(spark, rows, partitions=1), BASE_RULES
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, plain.find_base_secrets(text)) for doc_id, text in rows
    )


def test_assignment_rule_spans_name_and_value_but_validates_value(spark):
    texts = [
        '🚇 Token = "12345678"',
        "password=1234567",
        f"api_key:{HEX}",
        f"secret=AKIA{'X' * 12}",
        "x://me:pw@host",
    ]
    assert dict(
        secret_scan.find_secrets(documents(spark, enumerate(texts))).collect()
    ) == {
        0: [("assign", 2, 19)],
        1: [],
        2: [("assign", 0, 40), ("hex", 8, 40)],
        3: [("assign", 0, 23), ("access", 7, 23)],
        4: [("url_password", 7, 9)],
    }


def test_detects_known_credential_formats(spark):
    examples = {
        "private_key": "-----BEGIN EXAMPLE PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EXAMPLE PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 24,
        "google_key": "AIza" + "x" * 35,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
        "bearer_token": "Bearer " + "x" * 40,
        "url_password": "postgres://me:example@db.example/x",
    }
    spans_by_id = dict(
        secret_scan.find_secrets(
            documents(spark, enumerate(examples.values()))
        ).collect()
    )
    assert [
        [span.kind for span in spans_by_id[doc_id]] for doc_id in range(len(examples))
    ] == [[kind] for kind in examples]


def test_stored_index_prunes_documents_without_required_trigrams(spark, tmp_path):
    texts = [
        "has a needle42",
        "NEEDLE",
        "needl eedle",
        *(generate_text(n, 30) for n in range(300)),
    ]
    build_index(documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rules = [SecretRule("pin", r"needle\d+"), SecretRule("n", r"\d+")]
    candidate_flags = dict(
        secret_scan.candidates(index_df, rules).select("doc_id", "suspected").collect()
    )
    assert candidate_flags == {
        doc_id: [doc_id < 3, True] for doc_id in range(len(texts))
    }
    assert to_multiset(
        secret_scan.search_index(index_df, rules[:1]).filter("size(spans) > 0")
    ) == to_multiset([(0, [("pin", 6, 14)])])


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf((b"aki", b"kia"))),
        ("ab[cd].*xyz", AllOf((AnyOf((b"abc", b"abd")), b"xyz"))),
        ("(?:abc.+|xyz)", AnyOf((b"abc", b"xyz"))),
        ("(?:abc)+", b"abc"),
        ("(?:abc)*", MATCH_ALL),
        ("abc|x", MATCH_ALL),
        ("a[^b]c", MATCH_ALL),
        ("[0-9a-f]{32,}", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "Ab", "abc", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)", "(?i:bC)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=3).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,4}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "Ab", "abc", "é", "Bc", " "]), max_size=5).map(
            "".join
        )
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, text)
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )
