"""The word list of the quality rule against abuse, learned from labelled documents in built-in functions only.

A fixed list knows one language. The forms and compounds of an insult begin alike in most, so the list is learned as
*stems*, the first letters of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    log,
    lower,
    regexp_extract_all,
    substring,
    transform,
    when,
    xxhash64,
)

from kerbside.llm.corpus import text_or_empty
from kerbside.session import materialize

LABELLED_SAMPLE_SIZE = 5_000
MAX_STEMS = 200

_SHORTEST, _LONGEST = 4, 8
# A stem must be this many times as dense in toxic texts as in the others.
_MIN_LIFT = 20
# A harmless stem leans towards the toxic texts this much about once in e^14, a million, times (Chernoff's bound).
_MIN_LOG_LIKELIHOOD_RATIO = 14
# Every word gives several stems, of which only one is listed.
_CANDIDATES_PER_STEM = 25


def learn_stems(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = LABELLED_SAMPLE_SIZE,
    max_stems: int = MAX_STEMS,
) -> list[str]:
    """The stems that mark the documents which ``labels`` (``doc_id``, ``toxic``) calls toxic, the surest first.

    At most ``sample_size`` labelled documents are read, drawn by a hash of their id. Labels with a null in them and
    null or empty texts are skipped. An id or a text that occurs again counts once, and is toxic if any label says so.
    Without both toxic and harmless examples, the list is empty.
    """
    sample = materialize(_sample_labelled_texts(docs, labels, sample_size))
    n_toxic, n_harmless = sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    if not n_toxic or not n_harmless:
        return []
    # Of stems that are equally sure, the longest is the least likely to begin an innocent word.
    ranked = _find_toxic_stems(sample, n_toxic, n_harmless).orderBy(
        desc("evidence"), -F.length("stem"), "stem"
    )
    stems: list[str] = []
    for row in ranked.take(max_stems * _CANDIDATES_PER_STEM):
        if not any(
            row.stem.startswith(listed) or listed.startswith(row.stem)
            for listed in stems
        ):
            stems.append(row.stem)
    return stems[:max_stems]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    verdicts = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    drawn = (
        verdicts.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .filter(col("text") != "")
        .join(broadcast(drawn.limit(sample_size)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _extract_stems(text: Column) -> Column:
    words = array_distinct(
        regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{_SHORTEST},}}"), 0)
    )
    lengths = range(_SHORTEST, _LONGEST + 1)
    beginnings = transform(
        words, lambda word: array(*(substring(word, 1, length) for length in lengths))
    )
    return array_distinct(flatten(beginnings))


def _find_toxic_stems(sample: DataFrame, n_toxic: int, n_harmless: int) -> DataFrame:
    """Each ``stem`` that is typical of the toxic texts, with the log-likelihood ratio against chance as ``evidence``.

    A long text holds all sorts of rare words, so for the density each text counts inversely to its length.
    """
    toxic, weight = col("toxic"), col("weight")
    weighted = sample.withColumn(
        "weight", 1 / F.length("text") / when(toxic, n_toxic).otherwise(n_harmless)
    )
    tallies = (
        weighted.select(
            toxic, weight, explode(_extract_stems(col("text"))).alias("stem")
        )
        .groupBy("stem")
        .agg(
            count_if(toxic).alias("in_toxic"),
            count_if(~toxic).alias("in_harmless"),
            F.sum(when(toxic, weight).otherwise(-_MIN_LIFT * weight)).alias("surplus"),
        )
    )

    def surprise(seen: Column, texts: int) -> Column:
        expected = (
            (col("in_toxic") + col("in_harmless")) * texts / (n_toxic + n_harmless)
        )
        return when(seen > 0, seen * log(seen / expected)).otherwise(0)

    evidence = surprise(col("in_toxic"), n_toxic) + surprise(
        col("in_harmless"), n_harmless
    )
    scored = tallies.filter(col("surplus") > 0).select(
        "stem", evidence.alias("evidence")
    )
    return scored.filter(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
