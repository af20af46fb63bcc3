from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kerbside.llm import sharding
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, documents
from tests.support import settings

ROWS = [
    *EDGE_CASE_ROWS,
    *((3 * n, f"text {n % 7}") for n in range(250)),
    *[(None, "same")] * 20,
]


def places(spark, partitions=3, seed=0):
    assignments_df = sharding.assign_shards(documents(spark, ROWS, partitions), 8, seed)
    return assignments_df.select("doc_id", "text", "row_number", "shard", "slot")


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 101, 1025, 40_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = sharding.Permutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position_of(col("id"))
    )
    pdf = permuted_df.withColumn(
        "back", permutation.number_at(col("position"))
    ).toPandas()
    assert sorted(pdf.position) == list(range(size)) and (pdf.back == pdf.id).all()
    assert size < 1000 or abs(np.corrcoef(pdf.id, pdf.position)[0, 1]) < 0.1


def test_permutation_round_trips_for_trillion_row_corpus(spark):
    permutation = sharding.Permutation(10**12 + 1)
    permuted_df = spark.range(10**12 - 99, 10**12 + 1).withColumn(
        "position", permutation.position_of(col("id"))
    )
    assert (
        permuted_df.where(
            (permutation.number_at(col("position")) == col("id"))
            & (permuted_df.position <= 10**12)
        ).count()
        == 100
    )


def test_shards_are_balanced_and_slots_are_contiguous(spark):
    assignments_df = places(spark)
    rows = assignments_df.orderBy("row_number").collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(ROWS)
    assert [row.doc_id for row in rows] == sorted(
        (n for n, _ in ROWS), key=lambda n: (n is None, n or 0)
    )
    assert (
        sorted(8 * row.slot + row.shard for row in rows)
        == [row.row_number for row in rows]
        == list(range(len(ROWS)))
    )
    recovered_row_number = sharding.row_number_at(
        col("shard"), col("slot"), len(ROWS), 8
    )
    assert assignments_df.where(recovered_row_number != col("row_number")).isEmpty()


def test_order_depends_on_seed_but_not_partitioning(spark):
    baseline = to_multiset(places(spark))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_multiset(places(spark, partitions=7)) == baseline
    assert sum((to_multiset(places(spark, seed=1)) & baseline).values()) < 10


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"},
    ):
        sharding.write_shards(places(spark), str(tmp_path / "shards"))
    for shard, size in Counter(position % 8 for position in range(len(ROWS))).items():
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
