"""Strict parsing of JSON, XML and CSV string columns. Malformed documents return null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    from_xml,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    to_json,
    transform,
    when,
    zip_with,
)

from kerbside.functions.evaluation import bind_value

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Captures the text before the next unquoted number, then the number. Possessive quantifiers avoid a stack overflow.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
)
_NUMBER_MARKER = "~kerbside:number~"


def decode_json(text: Column, schema: str) -> Column:
    """Parse JSON that is known to be well formed. Fields of the wrong type become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def encode_json(value: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields and writing timestamps in UTC with microsecond precision."""
    return to_json(value, _JSON_WRITE_OPTIONS)


def _is_json(text: Column, open_bracket: str) -> Column:
    # from_json partially parses truncated input and ignores trailing content. A sentinel field after the text is parsed
    # only if the text is a single value, or continues the enclosing object or array; it cannot continue both.
    def parses_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"body":{prefix}'), text, lit(f'{suffix},"reached":true}}')
        )
        return decode_json(wrapped, "reached boolean")["reached"]

    return (
        text.rlike(rf"\A\s*\{open_bracket}")
        & parses_sentinel("", "")
        & parses_sentinel("[", "]")
    )


def quote_json_numbers(text: Column) -> Column:
    """Wrap JSON numbers in marker-delimited strings so that the parser does not normalize ``12.50`` to ``12.5``."""
    return regexp_replace(
        text, _NEXT_JSON_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def unquote_json_numbers(value: Column) -> Column:
    """Reverse :func:`quote_json_numbers` on a number, object or array that was parsed as a string."""
    restored = regexp_replace(
        value, f'"?{_NUMBER_MARKER}([^~]*){_NUMBER_MARKER}"?', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Return null for any other input."""
    return when(_is_json(text, "{"), decode_json(text, schema))


def json_array_objects(text: Column, protected: bool = False) -> Column:
    """Return the elements of a JSON array as JSON strings, replacing non-object elements with null.

    If ``protected`` is true, their numbers are quoted with :func:`quote_json_numbers`.
    """

    def extract_objects(array: Column) -> Column:
        items = decode_json(array, "array<string>")
        # String elements are returned unquoted, so one that starts with a brace would be mistaken for an object.
        # If the document contains such a string, parse it again with the brace masked to distinguish the two.
        masked_items = decode_json(
            replace(array, lit('"{'), lit('"_')), "array<string>"
        )
        return when(
            array.contains('"{'),
            zip_with(
                items,
                masked_items,
                lambda item, masked: when(masked.startswith("{"), item),
            ),
        ).otherwise(transform(items, lambda item: when(item.startswith("{"), item)))

    return when(
        _is_json(text, "["),
        (
            bind_value(quote_json_numbers(text), extract_objects)
            if protected
            else extract_objects(text)
        ),
    )


def parse_xml_root(text: Column, root_tag: str, schema: str) -> Column:
    """Parse the root element's children into a struct. Return null if the XML is malformed or has a different root."""
    # from_xml validates neither the root tag nor trailing content, so parse the root as a child of a wrapper element.
    content = regexp_replace(
        text, r"\A\uFEFF?(?:<\?xml[^>]*>)?(?:\s*<!DOCTYPE[^>\[]*>)?", ""
    )
    wrapper = from_xml(
        concat(lit("<wrapper>"), content, lit("</wrapper>")),
        f"`{root_tag}` array<struct<{schema}>>, _VALUE string",
    )

    def extract_single_root(parsed: Column) -> Column:
        return when(
            (size(parsed[root_tag]) == 1) & parsed["_VALUE"].isNull(),
            get(parsed[root_tag], 0),
        )

    return bind_value(wrapper, extract_single_root)


def text_lines(text: Column) -> Column:
    """Split file contents into lines, removing the byte-order mark and line terminators."""
    return split(regexp_replace(text, r"\A\uFEFF", ""), r"\r?\n|\r\z")


def csv_fields(line: Column, separator: str = ";") -> Column:
    """Split a CSV line into any number of fields and unquote them. An unclosed quote extends to the end of the line."""
    sep = re.escape(separator)
    quoted_pattern = r'"([^"]*+(?:""[^"]*+)*+)"?'
    raw_fields = regexp_extract_all(
        concat(lit(separator), line), lit(rf"{sep}((?:{quoted_pattern})?[^{sep}]*)"), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, rf"\A{quoted_pattern}", "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, sep)
    )
