import random

import pytest

from kerbside.llm import corpus, decontamination, positional_index
from tests.llm import plain
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, documents, generate_text

QUESTION = generate_text(1, 14)
ITEMS = [
    (9, QUESTION),
    (10, f"{QUESTION} and more"),
    (10, "Two words"),
    (None, "nameless item"),
    (3, "ha " * 12),
    (4, None),
    (5, "?!"),
    (6, "οδος strasse"),
    (7, generate_text(2, 10) + " unheardof"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        1,
        f"{generate_text(3, 5)}, {QUESTION.replace(' ', ' -- ').replace('a', 'A')}! {generate_text(4, 5)}",
    ),
    (2, " ".join(QUESTION.split()[2:12])),
    (3, " ".join(QUESTION.split()[:9])),
    (None, "a NAMELESS_item, two\nwords"),
]


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items],
        "item_id bigint, text string, words string",
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, corpus.MAX_BROADCAST_ROWS])
def test_contamination_matches_sliding_window_reference(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    result_df = decontamination.measure_contamination(
        documents(spark, ROWS), benchmark(spark, ITEMS)
    )
    expected = list(plain.find_contamination(ROWS, ITEMS))
    assert (1, 24, 14, ["10", "9"]) in expected
    assert to_multiset(result_df.drop("n_near")) == to_multiset(expected)


def test_exact_and_proximity_matches_with_small_vocabulary(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcdef", range(1, 7), k=3 * n))) for n in range(40)
    ]
    items = [(n, " ".join(rng.choices("abcdef", k=n))) for n in range(8)]
    docs_df = documents(spark, rows)
    postings_df = positional_index.build_index(docs_df, str(tmp_path / "index"))

    result_df = decontamination.measure_contamination(
        docs_df, benchmark(spark, items), width=4, slop=2, postings=postings_df
    )

    exact_hits = plain.find_contamination(rows, items, 4)
    assert to_multiset(result_df) == to_multiset(
        (*hit, plain.count_near_matches(text, items, 4, 2))
        for hit, (_, text) in zip(exact_hits, rows)
    )
    assert postings_df.count() == sum(len(plain.terms(text)) for _, text in rows)


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, ROWS)
    clean_rows = [
        row
        for row in docs_df.collect()
        if not next(plain.find_contamination([row[:2]], ITEMS))[2]
    ]
    assert to_multiset(
        decontamination.drop_contaminated(docs_df, benchmark(spark, ITEMS))
    ) == to_multiset(clean_rows)
    assert decontamination.drop_contaminated(
        docs_df, benchmark(spark, [])
    ).count() == len(ROWS)
