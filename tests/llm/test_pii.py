"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from kerbside.llm import pii, surrogates
from kerbside.llm.pii_patterns import GIVEN_NAMES
from tests.llm.documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
)

TEXTS = [
    "Write to Jo.Doe42@mail.example.com, or jo.doe42@MAIL.example.com; not to al@mail.example.org.",
    "Call +1 (988) 555-2485 or 988-555-2485, abroad +34 612 34 56 78.",
    "Card 4111 1111 1111 1111 = 4111111111111111 from 10.200.3.45. 电话123-45-6789",
    "Maria Quillfeather met Mr. O'Harrow. Later Quillfeather phoned John Quillfeather, and Maria left. The End",
    "Ольга Примерова и Иван Примеров; Ελένη Δοκιμαστοπούλου",
    "again jo.doe42@mail.example.com +1 (988) 555-2485 4111111111111111 10.200.3.45",
]
NON_PII_TEXTS = [
    "Version 1.2.3.4.5 of 2025-03-01 cost 3.4111111111111111 at 999.1.1.1, see a@b. The Apache License, Maria."
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.fixture(scope="module")
def result(spark):
    rows = [
        *enumerate([*TEXTS, *NON_PII_TEXTS]),
        *EDGE_CASE_ROWS,
        (None, TEXTS[0]),
        (None, TEXTS[0]),
    ]
    return rows, pii.pseudonymize(documents(spark, rows), "one key").collect()


@pytest.fixture(scope="module")
def by_id(result):
    return {
        row.doc_id: (row.text, [entity.surrogate for entity in row.entities])
        for row in result[1]
    }


def test_replaces_pii_and_preserves_format(by_id):
    for doc_id in (0, 1, 2, 5):
        assert shape(by_id[doc_id][0]) == shape(TEXTS[doc_id])
    combined_output = " ".join(by_id[doc_id][0] for doc_id in range(len(TEXTS))).lower()
    pii_values = [
        "doe42",
        "example",
        "555-2485",
        "612 34",
        "1111 1111",
        "10.200.3.45",
        "123-45-6789",
        "quillfeather",
        "пример",
    ]
    assert not [value for value in pii_values if value in combined_output]
    _, card, ip_address, _ = by_id[2][1]
    assert (
        card[0] == "4"
        and sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card)
        )
        % 10
        == 0
    )
    assert (
        ipaddress.ip_address(ip_address)
        and by_id[1][1][2].startswith("+34 ")
        and by_id[0][1][2].endswith(".org")
    )


def test_surrogates_are_consistent_across_formats_and_documents(by_id):
    emails, phones, numbers, repeated = (by_id[doc_id][1] for doc_id in (0, 1, 2, 5))
    assert emails[0].lower() == emails[1].lower() == repeated[0] != emails[2]
    assert re.sub(r"\D", "", phones[0]) == "1" + re.sub(r"\D", "", phones[1])
    assert [phones[0], numbers[0].replace(" ", ""), numbers[2]] == repeated[
        1:
    ] and numbers[1] == repeated[2]


def test_name_surrogates_preserve_gender_script_and_coreference(by_id):
    text, (maria, surname, other_surname, _, john, _, _) = by_id[3]
    assert (
        text
        == f"{maria} {surname} met Mr. {other_surname}. Later {surname} phoned {john} {surname}, and {maria} left. The End"
    )
    assert maria in set(GIVEN_NAMES["latin", "female"]) - {"Maria"}
    assert john in set(GIVEN_NAMES["latin", "male"]) - {"John"}
    assert shape(other_surname) == "A'Aaaaaa"
    olga, olga_surname, ivan, ivan_surname, eleni, eleni_surname = by_id[4][1]
    assert (
        olga in GIVEN_NAMES["cyrillic", "female"]
        and ivan in GIVEN_NAMES["cyrillic", "male"]
    )
    assert eleni in GIVEN_NAMES["greek", "female"]
    assert re.fullmatch(
        "[А-Я][а-я]{5}ова [А-Я][а-я]{5}ов [Α-Ω][α-ω]+ου",
        f"{olga_surname} {ivan_surname} {eleni_surname}",
    )


def test_preserves_non_pii_texts_and_extra_columns(result, by_id):
    input_rows, output_rows = result
    assert to_multiset(
        row[:2] for row in output_rows if not row.entities
    ) == to_multiset(row for row in input_rows if row[1] not in TEXTS)
    assert [row.text for row in output_rows if row.doc_id is None and row.entities] == [
        by_id[0][0]
    ] * 2
    assert list(output_rows[0].asDict()) == ["doc_id", "text", *CONFLICTING_COLUMNS]


def test_surrogates_are_deterministic_per_key(spark, by_id):
    docs_df = documents(spark, [(5, TEXTS[5])])
    assert pii.pseudonymize(docs_df, "one key").first().text == by_id[5][0]
    assert not {
        entity.surrogate
        for entity in pii.pseudonymize(docs_df, "other").first().entities
    } & set(by_id[5][1])
    with pytest.raises(ValueError, match="key"):
        pii.pseudonymize(docs_df, "")


def test_surrogates_avoid_collisions_when_format_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "ATTEMPTS_IN_FORMAT", 2)
    names = [consonant + vowel for consonant in "bcdfghklmnpr" for vowel in "aeiou"]
    entities_df = spark.createDataFrame(
        [("family_name", name) for name in names], "kind string, value string"
    )
    assignments = pii.assign_surrogates(entities_df, "key").collect()
    surrogate_names = {row.surrogate for row in assignments}
    assert sorted(row.value for row in assignments) == sorted(names)
    assert (
        len(surrogate_names) == len(names)
        and not surrogate_names & set(names)
        and {2, 3} <= set(map(len, surrogate_names))
    )
