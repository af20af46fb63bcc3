"""Document-level text metrics as built-in column expressions. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from kerbside.functions.evaluation import bind_value
from kerbside.llm.corpus import indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PHRASE_WORDS = 3

# English insults. Several are harmless in isolation, so a rule should require more than one match.
INSULTS = (
    "asshole bastard bitch clown cretin degenerate dimwit disgusting dumbass filthy halfwit idiot imbecile jerk loser "
    "lowlife moron nitwit pathetic scum scumbag slut stupid trash vermin whore worthless"
).split()


def n_words(text: Column) -> Column:
    """Count the words in the text."""
    return regexp_count(text, lit(WORD_PATTERN))


def word_chars(text: Column) -> Column:
    """Count the code points across all words."""
    return length(regexp_replace(text, r"[\x20\x09-\x0D]+", ""))


def n_symbols(text: Column) -> Column:
    """Count the symbols typical of markup and spam."""
    return regexp_count(text, lit("[#*$%&|<>]"))


def n_capitals(text: Column) -> Column:
    """Count the uppercase letters in any script."""
    return length(text) - length(regexp_replace(text, r"\p{Lu}+", ""))


def n_digits(text: Column) -> Column:
    """Count the ASCII digits."""
    return length(text) - length(regexp_replace(text, "[0-9]+", ""))


def n_insults(text: Column) -> Column:
    """Count the case-insensitive, whole-word matches of :data:`INSULTS`."""
    return regexp_count(text, lit(_build_stem_pattern(INSULTS) + r"(?!\p{L})"))


def n_blocklisted_words(text: Column, stems: Sequence[str]) -> Column:
    """Count the runs of letters that start with any of the lowercase ``stems``, ignoring case."""
    return regexp_count(text, lit(_build_stem_pattern(stems))) if stems else lit(0)


def _build_stem_pattern(stems: Sequence[str]) -> str:
    # Regex alternatives are tried one by one, so reject most text first with a lookahead of per-position classes.
    char_classes = ("".join(sorted(set(letters))) for letters in zip(*stems))
    prefilter = "".join(
        f"[{re.escape(letters + letters.upper())}]" for letters in char_classes
    )
    return rf"(?={prefilter})(?<!\p{{L}})(?iu:{'|'.join(map(re.escape, stems))})"


def _get_non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def n_lines(text: Column) -> Column:
    """Count the non-blank lines."""
    return size(_get_non_blank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return bind_value(
        _get_non_blank_lines(text),
        lambda lines: size(lines) - size(array_distinct(lines)),
    )


def n_repeat_words(text: Column) -> Column:
    """Count the words covered by a repeated word trigram, including its first occurrence.

    Sorting integer hashes rules out nearly every trigram in prose, so only the remaining ones are compared as strings.
    """

    def count_repeated_words(words: Column) -> Column:
        def build_candidate(start: Column) -> Column:
            return struct(
                concat_ws(" ", *_get_ngram(words, start)).alias("phrase"),
                start.alias("start"),
            )

        candidates = transform(_find_repeated_hash_positions(words), build_candidate)
        repeats = _keep_duplicates_by_key(
            candidates, lambda candidate: candidate["phrase"]
        )
        spans = transform(
            repeats,
            lambda repeat: array(*(repeat["start"] + i for i in range(PHRASE_WORDS))),
        )
        return size(array_distinct(flatten(spans)))

    return bind_value(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), count_repeated_words
    )


def _get_ngram(words: Column, start: Column) -> list[Column]:
    return [get(words, start + i) for i in range(PHRASE_WORDS)]


def _find_repeated_hash_positions(words: Column) -> Column:
    # Pack each n-gram's hash into the upper 32 bits and its position into the lower 32 bits.
    packed = transform(
        indices(size(words) - (PHRASE_WORDS - 1)),
        lambda start: shiftleft(xxhash64(*_get_ngram(words, start)), 32).bitwiseOR(
            start
        ),
    )
    duplicates = _keep_duplicates_by_key(packed, lambda value: shiftright(value, 32))
    return transform(duplicates, lambda value: value.bitwiseAND(2**32 - 1).cast("int"))


def _keep_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(get(ordered, i - 1)))
            | (key(item) == key(get(ordered, i + 1))),
        )

    return bind_value(sort_array(items), keep_adjacent_duplicates)
