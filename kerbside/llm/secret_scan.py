"""Scan documents for credentials, using a trigram index to select the candidate documents for each pattern."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, lit, posexplode, when

from kerbside.llm.batches import split_batches
from kerbside.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    evaluate_query,
    build_trigram_query,
)
from kerbside.session import register_module_by_value

register_module_by_value(__name__)

SPANS_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule based on a Python regex with ASCII character classes.

    Capture group ``group`` is reported as the secret if it has at least ``min_length`` characters. If ``length_group``
    is set, the length check applies to that group instead.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    length_group: int | None = None

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield secret spans from the leftmost non-overlapping matches. A too-short match still consumes its text."""
        length_group = self.group if self.length_group is None else self.length_group
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(length_group) - match.start(length_group) >= self.min_length:
                yield match.span(self.group)


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        length_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus credentials identifiable by their published formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer_token", r"\bBearer ([\w.~+/-]{32,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", group=1),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of the secrets in its text.

    Offsets are zero-based, in code points, and end-exclusive. Spans are sorted by start and then by rule; spans from
    different rules may overlap. A null or empty text has no spans. Null and duplicate ids are passed through unchanged.
    """
    return search_index(build_index(docs), rules)


def candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return every indexed document with a candidate flag per rule in ``suspected``.

    A rule without trigrams flags every document.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    candidate_cols = {
        f"places_{i}": evaluate_query(query, col("postings"))
        for i, query in enumerate(queries)
        if query != MATCH_ALL
    }
    candidate_flags = [
        (
            lit(True)
            if query == MATCH_ALL
            else array_contains(f"places_{i}", col("place").cast("smallint"))
        )
        for i, query in enumerate(queries)
    ]
    exploded_docs = index.withColumns(candidate_cols).select(
        *candidate_cols, posexplode("documents").alias("place", "document")
    )
    return exploded_docs.select(
        "document.*", array(*candidate_flags).cast("array<boolean>").alias("suspected")
    )


def search_index(
    index: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan a prebuilt trigram index for secrets. See :func:`find_secrets` for the output."""

    def find_spans(
        text: str, candidate_flags: list[bool]
    ) -> list[tuple[str, int, int]]:
        matches = [
            (rule.kind, *span)
            for rule, is_candidate in zip(rules, candidate_flags)
            if is_candidate
            for span in rule.spans(text)
        ]
        return sorted(matches, key=lambda span: span[1])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans = list(
                map(
                    find_spans,
                    batch["text"].to_pylist(),
                    batch["suspected"].to_pylist(),
                )
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    candidate_text = when(array_contains("suspected", True), col("text"))
    return (
        candidates(index, rules)
        .withColumn("text", candidate_text)
        .mapInArrow(scan_batches, SPANS_SCHEMA)
    )
