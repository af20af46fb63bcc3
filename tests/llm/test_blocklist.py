import random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from kerbside.llm import blocklist, jobs, quality_rules
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
# The insults are made up for the tests.
INSULTS = ["Grünzling", "grünzer", "GRÜNZOTTE", "жбрыкун"]


def generate_toxic_text(seed):
    return f"{generate_text(seed, 60)} {', '.join(random.Random(seed).sample(INSULTS, 2))}!"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_toxic_text(n) if n < 40 else f"{generate_text(n, 60)} grün")
        for n in range(300)
    ]
    return documents(
        spark,
        [
            *rows,
            *((n, generate_toxic_text(0)) for n in range(300, 400)),
            *EDGE_CASE_ROWS,
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [
        (None, 1),
        (41, None),
        (1, 0),
        (1, 1),
        (-901, 1),
        (902, 1),
        (906, 1),
        (913, 0),
        (2**63 - 1, 0),
        (777, 1),
    ]
    return spark.createDataFrame(
        [*((n, int(not 40 <= n < 300)) for n in range(400)), *edge_cases], LABEL_SCHEMA
    )


def test_learns_shared_toxic_stems_and_ignores_words_from_duplicated_text(docs, labels):
    assert blocklist.learn_stems(docs, labels) == ["grünz", "жбрыкун"]


def test_respects_max_stems_and_sample_size(docs, labels):
    assert blocklist.learn_stems(docs, labels, max_stems=1) == ["grünz"]
    assert blocklist.learn_stems(docs, labels, sample_size=10) == []


@pytest.mark.parametrize("rows", [[], [(1, 1), (2, 1)], [(50, 0), (51, 0)]])
def test_learns_no_stems_without_both_label_classes(spark, docs, rows):
    assert blocklist.learn_stems(docs, spark.createDataFrame(rows, LABEL_SCHEMA)) == []


def test_abuse_rule_requires_minimum_match_count_and_density(spark):
    expected = {
        generate_toxic_text(1): False,
        "grünzer": True,
        "ungrünz ungrünz": True,
        f"{generate_toxic_text(2)} {generate_text(3, 900)}": True,
    }
    expected |= dict.fromkeys([None, ""], True)
    rules = [
        quality_rules.build_abuse_rule(["grünz", "жбрыкун", "(.*"]),
        quality_rules.build_abuse_rule([]),
    ]
    result = quality_rules.evaluate_rules(documents(spark, enumerate(expected)), rules)
    assert dict(result.select("text", "kept").collect()) == expected


def test_abuse_rule_has_high_recall_and_few_false_positives_on_holdout(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs = jobs.read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_holdout = col("doc_id") % 3 == 0
    rule = quality_rules.build_abuse_rule(
        blocklist.learn_stems(docs, labels.filter(~is_holdout))
    )
    holdout_docs = docs.join(labels.filter(is_holdout).filter("quality = 1"), "doc_id")
    predictions = holdout_docs.select("toxic", rule.broken({})).collect()
    assert mean(rejected for toxic, rejected in predictions if toxic) > 0.85
    assert mean(rejected for toxic, rejected in predictions if not toxic) < 0.005
