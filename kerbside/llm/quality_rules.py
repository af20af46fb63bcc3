"""Filter out low-quality documents with a rule cascade that short-circuits on the first failure.

Rules are profiled on a sample and ordered by rejections per second. The order affects the runtime and which rule is
reported, but never whether a document is kept. All rules are built-in column expressions. Most thresholds
follow Rae et al., *Scaling Language Models: Methods, Analysis & Insights from Training Gopher*, 2021.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from kerbside.functions.evaluation import evaluate_once
from kerbside.llm import text_measures as measures
from kerbside.llm.corpus import get_unused_column_name, text_or_empty
from kerbside.session import materialize

Measure = Callable[[Column], Column]
# Maps each precomputed measure to its column name.
MeasureColumns = Mapping[Measure, str]

SAMPLE_SIZE = 1000

# Timing differences below this are noise, so rules this cheap are ordered by rejection count.
_MIN_COST_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A quality rule. The ``rejects`` predicate receives the measures in ``needs``; a null result counts as a pass."""

    name: str
    needs: tuple[Measure, ...]
    rejects: Callable[..., Column]

    def broken(self, measure_cols: MeasureColumns) -> Column:
        """Return a boolean column that is true when a document fails the rule."""
        return self.rejects(
            *(
                (
                    col(measure_cols[measure])
                    if measure in measure_cols
                    else _compute_measure(measure)
                )
                for measure in self.needs
            )
        )


@dataclass(frozen=True)
class Trial:
    """A rule's runtime on the sample and the ids of the sample rows it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


TOO_SHORT = Rule("too_short", (measures.n_words,), lambda n_words: n_words < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    (measures.n_repeat_words, measures.n_words),
    lambda n_repeats, n_words: 100 * n_repeats > 50 * n_words,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines",
        (measures.n_dup_lines, measures.n_lines),
        lambda n_dup_lines, n_lines: 100 * n_dup_lines > 30 * n_lines,
    ),
    Rule(
        "symbols",
        (measures.n_symbols, measures.n_words),
        lambda n_symbols, n_words: 100 * n_symbols > 10 * n_words,
    ),
    Rule(
        "capitals",
        (measures.n_capitals, F.length),
        lambda n_capitals, length: 100 * n_capitals > 40 * length,
    ),
    Rule(
        "digits",
        (measures.n_digits, F.length),
        lambda n_digits, length: 100 * n_digits > 30 * length,
    ),
    Rule(
        "long_words",
        (F.length, measures.n_words),
        lambda length, n_words: length > 13 * n_words,
    ),
    Rule(
        "short_words",
        (F.length, measures.n_words),
        lambda length, n_words: length < 3 * n_words,
    ),
    Rule(
        "insults",
        (measures.n_insults, F.length),
        lambda n_matches, length: n_matches >= greatest(lit(3), length / 1000),
    ),
)


def build_abuse_rule(stems: Sequence[str]) -> Rule:
    """Build a rule rejecting texts where at least two words, and one per 1,000 characters, start with a blocked stem."""
    required_measures = (
        lambda text: measures.n_blocklisted_words(text, stems),
        F.length,
    )
    return Rule(
        "abuse",
        required_measures,
        lambda n_matches, length: n_matches >= greatest(lit(2), length / 1000),
    )


def _compute_measure(measure: Measure) -> Column:
    return measure(text_or_empty()).cast("bigint")


def _with_measures(docs: DataFrame, measure_cols: MeasureColumns) -> DataFrame:
    return docs.withColumns(
        {name: _compute_measure(measure) for measure, name in measure_cols.items()}
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    measure_cols: MeasureColumns,
    sample_size: int = SAMPLE_SIZE,
) -> list[Trial]:
    """Profile each rule independently on a random sample of at most ``sample_size`` documents."""
    texts = docs.select("text")
    fraction = min(1.0, sample_size / max(texts.count(), 1))
    sampled_texts = (
        texts.sample(fraction, seed=0)
        .limit(sample_size)
        .withColumn("row", monotonically_increasing_id())
    )
    sample = materialize(_with_measures(sampled_texts, measure_cols))

    def time_filter(condition: Column) -> tuple[float, frozenset[int]]:
        rejected_ids = sample.filter(condition).select("row")
        start_time = time.perf_counter()
        rows = rejected_ids.collect()
        return time.perf_counter() - start_time, frozenset(row_id for (row_id,) in rows)

    overhead = min(time_filter(col("text").isNull())[0] for _ in range(2))
    results = [time_filter(rule.broken(measure_cols)) for rule in rules]
    return [
        Trial(rule, seconds - overhead, rejected)
        for rule, (seconds, rejected) in zip(rules, results)
    ]


def order_rules_by_efficiency(profiles: Sequence[Trial]) -> list[Rule]:
    """Greedily order rules by rejections per second, counting only rows not already rejected by an earlier rule."""
    remaining, already_rejected, ordered_rules = list(profiles), frozenset(), []
    while remaining:
        best = max(
            remaining,
            key=lambda profile: (
                len(profile.rejected - already_rejected)
                / max(profile.seconds, _MIN_COST_SECONDS),
                -profile.seconds,
            ),
        )
        remaining.remove(best)
        already_rejected |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def first_failed_rule(rules: Sequence[Rule], measure_cols: MeasureColumns) -> Column:
    """Return the name of the first rule a document fails, or null if it passes all. Later rules are not evaluated."""
    return coalesce(
        *(when(rule.broken(measure_cols), rule.name) for rule in rules),
        lit(None).cast("string"),
    )


def _with_verdict(
    docs: DataFrame,
    output_col: str,
    rules: Sequence[Rule],
    report_cols: MeasureColumns,
    sample_size: int,
) -> DataFrame:
    """Add the reported measures and the first failed rule. Measures shared by several rules are precomputed once."""
    usage_counts = Counter(
        measure
        for rule in rules
        for measure in rule.needs
        if measure not in report_cols
    )
    shared_cols = {
        measure: get_unused_column_name(docs, f"measure_{i}")
        for i, measure in enumerate(usage_counts)
        if usage_counts[measure] > 1
    }
    measure_cols = {**shared_cols, **report_cols}
    ordered_rules = order_rules_by_efficiency(
        profile_rules(docs, rules, measure_cols, sample_size)
    )
    return (
        _with_measures(docs, measure_cols)
        .withColumn(
            output_col, evaluate_once(first_failed_rule(ordered_rules, measure_cols))
        )
        .drop(*shared_cols.values())
    )


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report_measures: Sequence[Measure] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``rejected_by``, ``kept`` and a column for each of ``report_measures``, without shuffling the documents.

    Reported measures are computed for every row, so rules that reuse them add almost no cost. A null or empty text
    scores 0 on every measure and is too short. Duplicate rows get the same result, and ids are ignored.
    """
    evaluated_docs = _with_verdict(
        docs,
        "rejected_by",
        rules,
        {measure: measure.__name__ for measure in report_measures},
        sample_size,
    )
    return evaluated_docs.withColumn("kept", col("rejected_by").isNull())


def drop_rejected(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_rules`, preserving the input schema."""
    verdict_col = get_unused_column_name(docs, "verdict")
    return (
        _with_verdict(docs, verdict_col, rules, {}, sample_size)
        .filter(col(verdict_col).isNull())
        .drop(verdict_col)
    )
