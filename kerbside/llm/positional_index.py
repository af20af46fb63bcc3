"""A positional inverted index of a corpus, and phrase and proximity search on it, in built-in functions only.

The index is a Parquet table of postings. Each file covers some documents and is sorted by term, so building it takes no
shuffle and a common word is no hot key. Terms and documents are stored as 64-bit hashes. A clash can only add a
candidate, and every candidate is checked against its text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    every,
    explode,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from kerbside.functions.evaluation import bind_value
from kerbside.llm.corpus import DOC_KEY, select_keyed_texts, broadcast_or_salted_join
from kerbside.operators.rows import prefilter_by_keys, salted_join, salted_lookup
from kerbside.session import materialize

# ASCII letters and digits, and everything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Positions are joined in cells of 2^5, so a word that fills a long text is not paired with itself all over.
_CELL_BITS = 5


def tokenize_words(text: Column) -> Column:
    """The words of a text, with A-Z, and no other letters, in lower case."""
    is_ascii = F.length(text) == octet_length(text)
    folded = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(folded, lit(WORD_PATTERN), 0)


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Store a posting (``term``, ``doc``, ``position``) for every word of every document in a new folder."""
    texts = select_keyed_texts(docs).select(col(DOC_KEY)["hash"].alias("doc"), "text")
    words = texts.select(
        "doc", posexplode(tokenize_words(col("text"))).alias("position", "word")
    )
    postings = words.select(xxhash64("word").alias("term"), "doc", "position")
    postings.sortWithinPartitions("term").write.parquet(folder)
    return docs.sparkSession.read.schema(postings.schema).parquet(folder)


def find_phrases(
    postings: DataFrame,
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    lists: int = 2,
) -> DataFrame:
    """Where in the indexed ``docs`` the materialized ``phrases`` (``phrase_id``, ``words``) occur.

    A phrase matches at ``start`` if each of its words stands in its place or up to ``slop`` places after it, and at
    least one stands in its place. The match is ``exact`` if all do. The postings of each phrase's ``lists`` rarest
    words are intersected, and the few places that remain are read. Returns ``doc_key``, ``phrase_id``, ``start``,
    ``length`` and ``exact``.
    """
    candidates = materialize(
        _intersect_postings(
            postings,
            materialize(_select_rarest_terms(postings, phrases, lists)),
            slop,
            lists,
        )
    )
    compared = salted_join(candidates, phrases, ["phrase_id"]).join(
        _extract_contexts(docs, candidates, slop), ["doc", "start", "length"]
    )
    # For each word of the phrase: 1 if it is in its place, more if it is late, and 0 if it is missing.
    places = transform(
        "words",
        lambda word, at: array_position(F.slice("context", at + 1, slop + 1), word),
    )
    return (
        compared.withColumn("places", places)
        .filter(array_min("places") == 1)
        .select(
            DOC_KEY,
            "phrase_id",
            "start",
            "length",
            (array_max("places") == 1).alias("exact"),
        )
        .distinct()
    )


def _select_rarest_terms(
    postings: DataFrame, phrases: DataFrame, lists: int
) -> DataFrame:
    """``term_i`` and ``offset_i`` of the rarest words of each phrase whose words all occur somewhere."""
    terms = phrases.select(
        "phrase_id", posexplode("words").alias("offset", "word")
    ).select("phrase_id", "offset", xxhash64("word").alias("term"))
    counted = salted_lookup(
        terms, postings.groupBy("term").count(), ["term"], ["phrase_id"]
    )
    ranked = counted.groupBy("phrase_id").agg(
        sort_array(collect_list(struct("count", "offset", "term"))).alias("terms"),
        every(col("count").isNotNull()).alias("possible"),
    )
    length = size("terms")
    chosen = [
        get("terms", least(lit(rank), length - 1))[field].alias(f"{field}_{rank}")
        for rank in range(lists)
        for field in ("term", "offset")
    ]
    return ranked.filter("possible").select(
        "phrase_id", length.alias("length"), *chosen
    )


def _intersect_postings(
    postings: DataFrame, probes: DataFrame, slop: int, lists: int
) -> DataFrame:
    """The places where the offset-adjusted postings of a phrase's rarest words lie within ``slop`` of each other."""
    rarest = broadcast_or_salted_join(
        postings, probes.withColumnRenamed("term_0", "term"), ["term"]
    )
    places = rarest.withColumn("anchor", col("position") - col("offset_0")).drop(
        "term", "position", "offset_0"
    )
    for rank in range(1, lists):
        listed = broadcast_or_salted_join(
            postings,
            probes.select(col(f"term_{rank}").alias("term")).distinct(),
            ["term"],
        )
        cells = sequence(
            *(
                shiftright(col("position") + reach, _CELL_BITS)
                for reach in (-slop, slop)
            )
        )
        nearby = listed.select(
            col("doc").alias("in_doc"), "term", "position", explode(cells).alias("cell")
        )
        expected = col("anchor") + col(f"offset_{rank}")
        meets = [
            col("doc") == col("in_doc"),
            col(f"term_{rank}") == col("term"),
            shiftright(expected, _CELL_BITS) == col("cell"),
            F.abs(col("position") - expected) <= slop,
        ]
        places = places.join(nearby.hint("merge"), meets, "left_semi")
    starts = explode(sequence(col("anchor") - slop, col("anchor")))
    return places.select("doc", "phrase_id", "length", starts.alias("start")).distinct()


def _extract_contexts(docs: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    """The words at each candidate place, null outside the text. A text is split once, however many places it has."""
    wanted = materialize(
        candidates.groupBy("doc").agg(
            collect_set(struct("start", "length")).alias("spans")
        )
    )
    texts = select_keyed_texts(docs).withColumn("doc", col(DOC_KEY)["hash"])

    def contexts(words: Column) -> Column:
        def with_context(span: Column) -> Column:
            positions = sequence(
                span["start"], span["start"] + span["length"] + (slop - 1)
            )
            return span.withField(
                "context", transform(positions, lambda position: get(words, position))
            )

        return transform("spans", with_context)

    found = prefilter_by_keys(texts, wanted, ["doc"]).join(wanted, "doc")
    return found.select(
        DOC_KEY, "doc", inline(bind_value(tokenize_words(col("text")), contexts))
    )
