import random

from pyspark.sql.functions import lit

from kerbside.llm import line_dedup
from kerbside.llm.line_dedup import ChunkingConfig
from tests.llm.documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
)


def deduplicate_lines_sequentially(rows, config):
    seen = set()
    for doc_id, text in rows:
        lines, removed_indices = text.split("\n"), set()
        for start, length, _ in config.chunks(text.encode()):
            chunk = "\n".join(lines[start : start + length])
            removed_indices.update(
                range(start, start + length) if chunk in seen else []
            )
            seen.add(chunk)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)


def run_line_dedup(spark, rows):
    return line_dedup.remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_lines_removed"
    )


def test_matches_sequential_reference(spark):
    rng = random.Random(1)
    line_pool = [
        "",
        " ",
        *(
            generate_text(n, n_words)
            for n, n_words in enumerate([1, 2, 3, 5, 8, 13, 30, 60])
        ),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(25)))) for n in range(150)
    ]
    expected = list(deduplicate_lines_sequentially(rows, ChunkingConfig()))
    assert to_multiset(run_line_dedup(spark, rows)) == to_multiset(expected)
    assert {line for _, text, _ in expected for line in text.split("\n")} == set(
        line_pool
    )


def test_fully_removes_long_duplicate_passage_at_any_offset(spark):
    rows, expected = [], []
    for doc_id in range(120):
        passage = generate_text(
            doc_id % 24, 51 + doc_id % 24, [1, 3, 7, 20, 45, 99][doc_id % 6]
        )
        prefix = generate_text(1000 + doc_id, 1 + doc_id % 17, 4)
        suffix = generate_text(2000 + doc_id, 1 + doc_id % 11, 3)
        rows.append((doc_id, f"{prefix}\n{passage}\n{suffix}"))
        expected.append(
            (*rows[-1], 0)
            if doc_id < 24
            else (doc_id, f"{prefix}\n{suffix}", passage.count("\n") + 1)
        )
    assert to_multiset(run_line_dedup(spark, rows)) == to_multiset(expected)


def test_preserves_isolated_short_lines_and_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                n,
                f"{generate_text(n, 9)}\nAll rights reserved.\n{generate_text(50 + n, 9)}\n}}\n}}",
            )
            for n in range(20)
        ),
    ]
    result_df = line_dedup.remove_repeated_lines(documents(spark, rows))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines_removed",
    ]
    assert to_multiset(result_df) == to_multiset(
        (*row, 0) for row in documents(spark, rows).collect()
    )


def test_duplicate_documents_are_emptied_and_null_ids_rank_last(spark):
    text = generate_text(1, 40, 5)
    assert to_multiset(
        run_line_dedup(spark, [(None, text), (8, text), (5, text)])
    ) == to_multiset([(None, "", 8), (8, "", 8), (5, text, 0)])


def test_spare_copies_keeps_near_duplicates_but_removes_shared_passages(spark):
    article = generate_text(1, 600, 60)
    passage = generate_text(2, 60)
    expected = [
        (1, passage),
        (2, article),
        (3, article),
        (4, replace_words(article, 3, 1)),
        (5, generate_text(3, 90)),
    ]
    rows = [
        (doc_id, text if doc_id == 1 else f"{text}\n{passage}")
        for doc_id, text in expected
    ]
    result_df = line_dedup.remove_repeated_lines(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), spare_copies=True
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [*expected, *EDGE_CASE_ROWS]
    )


def run_line_dedup_keeping_copies(spark, rows):
    return line_dedup.remove_repeated_lines(
        documents(spark, rows), spare_copies=True
    ).select("doc_id", "text")


def test_spare_copies_uses_inclusive_threshold_and_removes_intra_document_duplicates(
    spark,
):
    # The article has 400 shingles, and each appended word adds one more.
    article = generate_text(1, 404, 101)
    suffix_at_limit = generate_text(2, 100)
    suffix_over_limit = generate_text(3, 101)
    unchanged_rows = [(1, article), (2, f"{article}\n{suffix_at_limit}")]
    rows = [
        *unchanged_rows,
        (3, f"{article}\n{suffix_over_limit}"),
        (4, f"{article}\n{article}"),
    ]
    assert to_multiset(run_line_dedup_keeping_copies(spark, rows)) == to_multiset(
        [*unchanged_rows, (3, suffix_over_limit), (4, article)]
    )


def test_spare_copies_requires_similar_output_texts(spark):
    footer = generate_text(1, 600, 60)
    body = generate_text(2, 300, 60)
    unique_text = generate_text(3, 30)
    shared_text = generate_text(4, 60)
    suffix = generate_text(5, 30)
    # Without the footer, documents 3 and 4 are no longer similar to 2. Without the body too, 4 is no longer similar to 3.
    rows = [
        (1, footer),
        (2, f"{footer}\n{body}\n{unique_text}"),
        (3, f"{footer}\n{body}\n{shared_text}"),
        (4, f"{footer}\n{body}\n{shared_text}\n{suffix}"),
    ]
    assert to_multiset(run_line_dedup_keeping_copies(spark, rows)) == to_multiset(
        [(1, footer), (2, f"{body}\n{unique_text}"), (3, shared_text), (4, suffix)]
    )


def test_chunk_boundaries_are_shift_invariant():
    config = ChunkingConfig(window=3)
    hashes = [random.Random(n).getrandbits(64) for n in range(300)]
    boundary_flags = config.boundaries(hashes)
    assert config.boundaries([1, 2, 3, 4, 5, *hashes])[7:] == boundary_flags[2:]
    assert 70 < sum(boundary_flags) < 130


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 60)),
            (2, generate_text(2, 60)),
            (3, generate_text(1, 60)),
        ],
    )
    colliding_df = line_dedup.fingerprint_chunks(docs_df, ChunkingConfig()).withColumn(
        "fingerprint", lit(0)
    )
    assert to_multiset(
        line_dedup.find_duplicate_chunks(docs_df, colliding_df).select(
            "doc_key.id", "spans"
        )
    ) == to_multiset([(3, [(0, 1)])])
