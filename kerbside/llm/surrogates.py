"""Generate PII surrogates from a secret key and the original value, using built-in column expressions.

A *value* is a normalized mention: a lowercased name or address, or just the digits of a number.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    element_at,
    left,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from kerbside.functions.evaluation import bind_value
from kerbside.llm.pii_patterns import GIVEN_NAMES

# After this many collisions a format is considered exhausted, and each further attempt adds one character.
ATTEMPTS_IN_FORMAT = 8

_DIGIT_KINDS = ("card", "ssn", "phone")
# (pattern, replacement alphabet) pairs, chosen so that words keep their script and stay pronounceable.
_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvz"),
    ("[аеёиоуыэюяєії]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
)
# Family name suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:[eo]va?|ová|sk[aiy]|dóttir|[ео]ва?|ина?|ская|ский|ας|ης|ος|ου)$"
)
_COUNTRY_CODE_DIGITS = 2


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to its value. North American phone numbers match with or without their country code."""
    digits = regexp_replace(mention, "[^0-9]", "")
    return (
        when(kind == "phone", regexp_replace(digits, "^1(?=[0-9]{10}$)", ""))
        .when(kind.isin(*_DIGIT_KINDS), digits)
        .otherwise(lower(mention))
    )


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate value with the separators, country code and capitalization of the original mention."""
    digits = regexp_replace(mention, "[^0-9]", "")
    all_digits = concat(
        left(digits, F.length(digits) - F.length(normalize_mention(kind, mention))),
        surrogate,
    )
    with_separators = zip_with(
        split(mention, "[0-9]"),
        _split_characters(all_digits),
        lambda sep, digit: concat_ws("", sep, digit),
    )
    with_casing = zip_with(
        _split_characters(mention),
        _split_characters(surrogate),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return array_join(
        when(kind.isin(*_DIGIT_KINDS), with_separators).otherwise(with_casing), ""
    )


def permute_given_name(key: str, name: Column) -> Column:
    """Map a given name to the next name of the same gender and script in a keyed cyclic order.

    The mapping is one-to-one, and no name maps to itself.
    """
    successors = {}
    for names in GIVEN_NAMES.values():
        ring = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        successors |= zip(ring, ring[1:] + ring[:1])
    return try_element_at(
        map_from_arrays(lit(list(successors)), lit(list(successors.values()))), name
    )


def generate_surrogate(key: str, kind: Column, value: Column, attempt: int) -> Column:
    """Generate a surrogate for any value except a given name. Each ``attempt`` uses a different seed."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    n_extra = max(attempt - ATTEMPTS_IN_FORMAT + 1, 0)

    def generate_from_seed(seed: Column) -> Column:
        return (
            when(kind == "email", _generate_email(seed, value, n_extra))
            .when(
                kind == "card",
                _append_luhn_digit(
                    _generate_number(seed, left(value, F.length(value) - 1), 1, n_extra)
                ),
            )
            .when(
                kind == "phone",
                _generate_number(seed, value, _COUNTRY_CODE_DIGITS, n_extra),
            )
            .when(kind == "ssn", _generate_number(seed, value, 0, n_extra))
            .when(kind == "ip", _generate_ipv4(seed, value, n_extra))
            .otherwise(_generate_family_name(seed, value, n_extra))
        )

    return bind_value(
        sha2(concat_ws(":", lit(secret), kind, lit(str(attempt)), value), 256),
        generate_from_seed,
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _hash_to_index(seed: Column, place: Column, choices: Column | int) -> Column:
    return pmod(xxhash64(seed, place), choices).cast("int")


def _scramble_text(seed: Column, text: Column) -> Column:
    def replace_char(char: Column, place: Column) -> Column:
        branches = [
            (
                char.rlike(pattern),
                substr(
                    lit(alphabet),
                    _hash_to_index(seed, place, len(alphabet)) + 1,
                    lit(1),
                ),
            )
            for pattern, alphabet in _ALPHABETS
        ]
        return reduce(
            lambda acc, branch: acc.when(*branch), branches[1:], when(*branches[0])
        ).otherwise(char)

    return array_join(transform(_split_characters(text), replace_char), "")


def _make_filler_text(length: int) -> Column:
    return lit(("an" * length)[:length])


def _generate_email(seed: Column, address: Column, n_extra: int) -> Column:
    tld = substring_index(address, ".", -1)
    prefix = left(address, F.length(address) - F.length(tld))
    return concat(_scramble_text(seed, concat(_make_filler_text(n_extra), prefix)), tld)


def _generate_family_name(seed: Column, name: Column, n_extra: int) -> Column:
    stem = concat(
        regexp_replace(name, _GENDERED_SUFFIX_PATTERN, ""), _make_filler_text(n_extra)
    )
    return concat(
        _scramble_text(seed, stem), regexp_extract(name, _GENDERED_SUFFIX_PATTERN, 0)
    )


def _generate_number(
    seed: Column, digits: Column, prefix_length: int, n_extra: int
) -> Column:
    suffix = concat(substr(digits, lit(prefix_length + 1)), lit("0" * n_extra))
    return concat(left(digits, lit(prefix_length)), _scramble_text(seed, suffix))


def _append_luhn_digit(number: Column) -> Column:
    """Append the Luhn check digit to a number."""

    def luhn_term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def append_check_digit(digits: Column) -> Column:
        terms = transform(_split_characters(reverse(digits)), luhn_term)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(digits, pmod(-total, 10).cast("string"))

    return bind_value(number, append_check_digit)


def _generate_ipv4(seed: Column, address: Column, n_extra: int) -> Column:
    """Generate an IPv4 address with the original octet lengths. Later attempts allow any octet, then append digits."""

    def generate_octet(original: Column, place: Column) -> Column:
        low = element_at(
            lit([0, 0, 0] if n_extra else [1, 10, 100]), F.length(original)
        )
        high = element_at(
            lit([255, 255, 255] if n_extra else [9, 99, 254]), F.length(original)
        )
        return (low + _hash_to_index(seed, place, high - low + 1)).cast("string")

    extra_digits = _scramble_text(
        reverse(seed), lit("0" * max(n_extra - ATTEMPTS_IN_FORMAT, 0))
    )
    return concat(
        array_join(transform(split(address, r"\."), generate_octet), "."), extra_digits
    )
