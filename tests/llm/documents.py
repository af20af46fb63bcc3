"""Synthetic test documents, including edge cases."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Names that collide with the operators' output and intermediate columns, plus some that require quoting.
CONFLICTING_COLUMNS = [
    *"doc_key n_words kept Rejected_By spans ids count fingerprint node row_number shard entities lines words".split(),
    *"x _findings_0 _listed_0 _tie_0 _place_0 _removed_0 _verdict_0".split(),
    *("a.b", "with space"),
]


def generate_text(seed: int, num_words: int, words_per_line: int = 1_000_000) -> str:
    """Generate random text with no repeated phrases, either within a text or across seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (-901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c\n"),
    (904, "one"),
    (905, "Two WORDS"),
    (906, generate_text(906, 80, 9)),
    (906, generate_text(906, 80, 9)),
    (906, generate_text(907, 70)),
    (None, generate_text(908, 60)),
    (None, generate_text(908, 60)),
    (None, None),
    (
        910,
        "İstanbul ΟΔΟΣ straße K a\xa0b c\x1cd \x85 e\x00f 🚇🚇 漢字かな it's we'll  <|endoftext|>  \n\n x ",
    ),
    (2**63 - 1, generate_text(911, 30_000, 40)),
    (912, "ha " * 3_000),
    (913, "z" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to test name collisions."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    extra_columns = [
        lit(None if index % 2 else "extra").cast("string").alias(name)
        for index, name in enumerate(CONFLICTING_COLUMNS)
    ]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def write_corpus(
    directory: Path, rows: Iterable[Row], benchmark_items: Iterable[Row] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables to ``directory`` and return its path."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    table = pa.Table.from_pylist(
        [
            {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
            for doc_id, text in rows
        ],
        schema,
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    pq.write_table(table, directory / "documents.parquet")
    benchmark_records = [
        {"item_id": item_id, "text": text} for item_id, text in benchmark_items
    ]
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist(benchmark_records, schema), directory / "benchmark.parquet"
    )
    return str(directory)


def read_texts(directory: str, table_name: str = "documents") -> list[Row]:
    """Read a table as a list of (ID, text) pairs."""
    table = pq.read_table(f"{directory}/{table_name}.parquet")
    return list(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting nested lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
