"""Match term lists against post text."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    greatest,
    isnotnull,
    left,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from kerbside.functions.text import clean_text, mark_word_boundaries
from kerbside.session import materialize

MAX_INLINE_TERMS = 200_000

_WHOLE_WORD_LISTS = ("topic", "place")
_SINGLE_WORD_LISTS = ("positive", "negative")
_ENTRY_COLUMNS = ["term", "needle", "source"]
_ENTRIES_TYPE = "array<struct<term string, needle string, source string>>"


class TermLists:
    """Matcher for the ``topic``, ``place``, ``exclusion``, ``positive``, ``negative`` and ``mute`` term lists.

    Each term is normalized to a search substring (``needle``): whole-word terms get word boundary markers, exclusions
    are only cleaned, and mute rules are only lowercased. Each list is compiled into one trie-based regex, which avoids
    a shuffle and costs about the same regardless of list size. Above ``max_inline`` terms, the lists are too large to
    send to every task and matching falls back to a join.
    """

    def __init__(
        self, term_lists: DataFrame, max_inline: int = MAX_INLINE_TERMS
    ) -> None:
        list_name = col("list_name")
        cleaned = clean_text(col("term"))
        needle = (
            when(list_name == "mute", lower("term"))
            .when(~cleaned.rlike(r"(?U)\S"), None)
            .when(list_name == "exclusion", cleaned)
            .when(list_name.isin(*_WHOLE_WORD_LISTS), mark_word_boundaries(cleaned))
            .when(
                list_name.isin(*_SINGLE_WORD_LISTS) & ~cleaned.rlike(r"(?U)\s"),
                mark_word_boundaries(cleaned),
            )
        )
        entry_cols = {
            "term": cleaned,
            "needle": needle,
            "source": when(list_name == "mute", lower("source")),
        }
        self._terms = (
            term_lists.withColumns(entry_cols)
            .select(list_name, *_ENTRY_COLUMNS)
            .filter(isnotnull("needle"))
        )
        head = self._terms.head(max_inline + 1)
        self._inline = set(head) if len(head) <= max_inline else None

    def find(self, posts: DataFrame, list_name: str, text_col: str) -> DataFrame:
        """Add a column, named after the list, of the distinct entries whose needle occurs in ``text_col``.

        ``posts`` must be unique by ``uri``.
        """
        if self._inline is None:
            return self._find_by_join(posts, list_name, text_col)
        rules = [
            {"needle": needle, "source": source}
            for name, _, needle, source in self._inline
            if name == list_name
        ]
        matches = _find_substrings(
            col(text_col), sorted({rule["needle"] for rule in rules})
        )
        if list_name == "mute":
            # A mute rule's source cannot be derived from its needle, so look it up for the few posts that match.
            all_rules = from_json(lit(json.dumps(rules)), _ENTRIES_TYPE)
            matched_rules = F.filter(
                all_rules, lambda rule: col(text_col).contains(rule["needle"])
            )
            return posts.withColumn(
                list_name,
                when(size(matches) > 0, matched_rules).otherwise(
                    array().cast(_ENTRIES_TYPE)
                ),
            )

        def build_entry(needle: Column) -> Column:
            term = translate(needle, "<>", "")
            return struct(
                term.alias("term"),
                needle.alias("needle"),
                lit(None).cast("string").alias("source"),
            )

        return posts.withColumn(list_name, transform(matches, build_entry))

    def _find_by_join(
        self, posts: DataFrame, list_name: str, text_col: str
    ) -> DataFrame:
        """Explode each text into character n-grams of every needle length and join them to the terms."""
        terms = self._terms.filter(col("list_name") == list_name).distinct()
        lengths = terms.select(collect_set(F.length("needle"))).scalar()

        def extract_ngram(start: Column) -> Column:
            return array_join(F.slice("letters", start, "length"), "")

        starts = sequence(lit(1), greatest(size("letters") - col("length") + 1, lit(1)))
        matches = materialize(
            posts.select(
                "uri", split(text_col, "").alias("letters"), lengths.alias("lengths")
            )
            .withColumn("length", explode("lengths"))
            .select(
                "uri",
                explode(array_distinct(transform(starts, extract_ngram))).alias(
                    "needle"
                ),
            )
            .join(terms, "needle")
            .groupBy("uri")
            .agg(collect_set(struct(*_ENTRY_COLUMNS)).alias(list_name))
        )
        empty_array = array().cast(_ENTRIES_TYPE)
        return posts.join(matches, "uri", "left").select(
            *posts.columns, coalesce(list_name, empty_array).alias(list_name)
        )


def _find_substrings(text: Column, needles: Sequence[str]) -> Column:
    """Return an array of the needles that occur in ``text``. ``needles`` must be sorted and distinct."""
    if not needles:
        return array().cast("array<string>")
    pattern = _build_trie_pattern(needles)
    longest_matches = array_distinct(
        regexp_extract_all(text, lit(f"(?=({pattern}))"), 1)
    )
    if not any(longer.startswith(shorter) for shorter, longer in pairwise(needles)):
        return longest_matches

    def get_prefixes(needle: Column) -> Column:
        return transform(
            sequence(lit(0), F.length(needle)), lambda length: left(needle, length)
        )

    candidates = array_distinct(flatten(transform(longest_matches, get_prefixes)))
    return F.filter(candidates, lambda candidate: candidate.rlike(rf"\A{pattern}\z"))


def _build_trie_pattern(needles: Sequence[str]) -> str:
    """Build a longest-match regex from sorted, distinct needles, factoring out common prefixes."""
    prefix = os.path.commonprefix(needles)
    literal = "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in prefix
    )
    suffixes = [needle[len(prefix) :] for needle in needles if needle != prefix]
    branches = [
        _build_trie_pattern(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
    ]
    return (
        f"{literal}(?:{'|'.join(branches)}){'?' * (needles[0] == prefix)}"
        if branches
        else literal
    )
