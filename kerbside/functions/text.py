"""Normalization of free text, column headers and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    encode,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring_index,
    to_json,
    translate,
    try_validate_utf8,
    unhex,
    when,
)

# Characters that table formats do not allow in column names.
FORBIDDEN_NAME_CHARS = ";{}()=\t\n"


def clean_text(text: Column) -> Column:
    """Lowercase text and remove URLs, punctuation and symbols. Whitespace and accents are preserved."""
    without_urls = regexp_replace(lower(coalesce(text, lit(""))), r"(?U)http\S+", "")
    return regexp_replace(without_urls, r"(?U)[^\p{L}\p{N}_\s]+", "")


def words(text: Column) -> Column:
    """Split text into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def mark_word_boundaries(cleaned_text: Column) -> Column:
    """Wrap each word of cleaned text in angle brackets: ``night bus`` becomes ``<night> <bus>``.

    Cleaned text contains no brackets, so searching the marked text for a marked phrase as a substring is equivalent to
    a whole-word match.
    """
    return concat(lit("<"), regexp_replace(cleaned_text, r"(?U)\s", ">$0<"), lit(">"))


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def normalize_name(header: Column) -> Column:
    """A header as a column name: `` Viajeros (Subidos)`` becomes ``viajeros_subidos``."""
    return lower(translate(strip(header), " " + FORBIDDEN_NAME_CHARS, "_"))


def repair_mojibake(text: Column) -> Column:
    """Repair UTF-8 text that was incorrectly decoded as Latin-1. Text that cannot be such mojibake is unchanged."""
    is_latin_1 = ~text.rlike(r"[^\x00-\xFF]")
    repaired = when(
        is_latin_1, try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    )
    return coalesce(repaired, text)


def slugify(text: Column) -> Column:
    """Replace spaces and slashes with underscores for use in a file name."""
    return translate(text, " /", "__")


def base_name(path: Column) -> Column:
    """Return the part of a path or URL after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the base name without its last extension."""
    return regexp_replace(base_name(path), r"\.[^.]*\z", "")


def uri_account(uri: Column) -> Column:
    """Extract the account from ``at://account/collection/key``, defaulting to ``unknown``."""
    return coalesce(get(split(uri, "/"), 2), lit("unknown"))


def fingerprint(*cols: Column | str) -> Column:
    """Hash string columns into one SHA-256 digest to shuffle in their place. Null and empty strings hash differently."""
    return unhex(sha2(to_json(array(*cols)), 256))
