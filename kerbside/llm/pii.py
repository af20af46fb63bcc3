"""Replace personal data by surrogates of the same kind, in built-in functions only.

E-mail addresses, telephone, card and social security numbers, IPv4 addresses and names are replaced. Throughout the
corpus, one entity always gets the same surrogate, however it is formatted, and two entities never get the same one.
The real values pass through the checkpoint folder, which must be guarded like the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from kerbside.functions.evaluation import evaluate_once
from kerbside.llm import pii_patterns as patterns
from kerbside.llm.corpus import DOC_KEY, select_keyed_texts, join_document_results
from kerbside.llm.surrogates import (
    format_surrogate,
    permute_given_name,
    normalize_mention,
    generate_surrogate,
)
from kerbside.operators.rows import salted_lookup
from kerbside.session import materialize

_ENTITY_KEY = ["kind", "value"]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Every row with surrogates in its ``text``, and ``entities``: the ``kind`` and ``surrogate`` of each, in order.

    Surrogates follow from the secret ``key``. Numbers keep their layout, cards their network digit and a valid check
    digit, telephone numbers their country, and names their script, gender and capitals. A name is a title or a known
    given name followed by a capitalized word; its parts are then also replaced where they stand alone in that text.

    A text without personal data, null and empty ones included, is returned as it is. Repeated rows get the same result.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    mentions = materialize(find_mentions(docs))
    entities = mentions.filter(col("kind").isNotNull()).select(*_ENTITY_KEY).distinct()
    resolved = salted_lookup(
        mentions, assign_surrogates(entities, key), _ENTITY_KEY, [DOC_KEY, "place"]
    )
    written = when(col("kind").isNull(), col("mention")).otherwise(
        format_surrogate(col("kind"), col("mention"), col("surrogate"))
    )
    edits = resolved.groupBy(DOC_KEY, "has_names").agg(
        sort_array(
            collect_list(struct("place", "kind", written.alias("surrogate")))
        ).alias("edits")
    )
    rows, name = join_document_results(docs, materialize(edits))
    found = col(name)
    gaps = _apply_mention_pattern(
        found["has_names"], lambda pattern: split("text", pattern)
    )
    pieces = zip_with(
        gaps, found["edits"], lambda gap, edit: concat_ws("", gap, edit["surrogate"])
    )
    replaced = F.filter(found["edits"], lambda edit: edit["kind"].isNotNull())
    return rows.withColumns(
        {
            "text": when(found.isNull(), col("text")).otherwise(array_join(pieces, "")),
            "entities": coalesce(
                transform(replaced, lambda edit: edit.dropFields("place")), array()
            ),
        }
    ).drop(name)


def _apply_mention_pattern(has_names: Column, by: Callable[[str], Column]) -> Column:
    """Apply the pattern of mentions. Capitalized words matter only in the few texts that name someone."""
    return when(has_names, by(patterns.CONTACT_OR_NAME_WORD)).otherwise(
        by(patterns.CONTACT)
    )


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Each possible ``mention`` by ``doc_key`` and ``place``, with its ``kind`` and ``value`` if it is an entity."""
    people = array_join(_extract_matches("text", patterns.PERSON), " ")
    names = array_except(
        _extract_matches(people, patterns.NAME_WORD), lit(patterns.TITLES)
    )
    has_names = size("names") > 0
    found = materialize(
        select_keyed_texts(docs)
        .select(DOC_KEY, "text", evaluate_once(names).alias("names"))
        .select(
            DOC_KEY,
            "names",
            evaluate_once(
                _apply_mention_pattern(
                    has_names, lambda pattern: _extract_matches("text", pattern)
                )
            ).alias("mentions"),
        )
        .filter(size("mentions") > 0)
        .dropDuplicates([DOC_KEY])
    )
    named = found.select(
        DOC_KEY, explode("names").alias("mention"), lit(True).alias("is_name")
    )
    mentions = found.select(DOC_KEY, has_names.alias("has_names"), "mentions").select(
        DOC_KEY, "has_names", posexplode("mentions").alias("place", "mention")
    )
    mention = col("mention")
    is_given = mention.isin(
        [name for names in patterns.GIVEN_NAMES.values() for name in names]
    )
    kind = coalesce(
        when(col("is_name"), when(is_given, "given_name").otherwise("family_name")),
        when(mention.contains("@"), "email"),
        *(
            when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in patterns.NUMBERS.items()
        ),
    )
    typed = (
        mentions.join(named, [DOC_KEY, "mention"], "left")
        .withColumn("kind", kind)
        .drop("is_name")
    )
    return typed.withColumn("value", normalize_mention(col("kind"), mention))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give distinct entities (``kind``, ``value``) a ``surrogate`` each, so that no two of a kind share one.

    Given names are permuted among themselves. Every other entity proposes a surrogate and gets it unless it is a real
    value, is taken, or is also proposed by a lesser value. Those that are turned down propose again.
    """
    entities = materialize(entities)
    is_given = col("kind") == "given_name"
    assigned = entities.filter(is_given).withColumn(
        "surrogate", permute_given_name(key, col("value"))
    )
    real = entities.withColumnRenamed("value", "surrogate")
    waiting = entities.filter(~is_given)
    for attempt in count():
        if waiting.isEmpty():
            return assigned
        taken = real.unionByName(assigned.drop("value"))
        granted = materialize(
            waiting.withColumn(
                "surrogate",
                evaluate_once(
                    generate_surrogate(key, col("kind"), col("value"), attempt)
                ),
            )
            .join(taken, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned = assigned.unionByName(granted)
        waiting = materialize(waiting.join(granted, _ENTITY_KEY, "left_anti"))
