"""Cluster documents into connected components using an exact Jaccard self-join on their word shingles.

Pairs are found by traversing signature trees (:mod:`kerbside.llm.signature_tree`). A single tree over the whole corpus
would prune nothing near its root, where every bit is set, so the sets are first partitioned into bounded blocks:

1. Deduplicate identical shingle sets into one node.
2. Sketch each set (:meth:`Similarity.sketches`) and prune those with too many unique signatures to have a match.
3. Apply prefix filtering: keep just enough of each set's rarest signatures to share one with any similar set.
4. Assign sets to blocks by shared signatures. Two blocks form a candidate pair if they have a signature in common, and
   only the sets with such a signature are compared.

A task traverses the trees of one block pair and returns one row per set, never per matching pair. Candidates are never
capped. Counting the links in a near-duplicate cluster takes time quadratic in its size, distributed across its block
pairs. Deduplication needs only the components, and takes time linear in the size of such a cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.corpus import (
    DOC_KEY,
    doc_key,
    filter_documents,
    get_unused_column_name,
    join_texts,
)
from kerbside.llm.shingles import Similarity, profile_documents, with_shingles
from kerbside.llm.signature_tree import find_similar_pairs, build_token_bitmaps
from kerbside.operators.components import find_connected_components
from kerbside.operators.rows import prefilter_by_keys, salted_join, salted_lookup
from kerbside.session import materialize, register_module_by_value

register_module_by_value(__name__)

BLOCK_SHINGLES = 1 << 18

# Small sets get a minimum weight, which limits a block to roughly this many sets.
_MAX_SETS_PER_BLOCK = 1024
# Upper bound on the number of sketches per set, even at a 1% similarity threshold.
_SKETCHES_PER_ROW = 16
# If a signature's sets fill at most this many blocks, comparing all pairs is cheaper than detecting large components.
_HOT_SIGNATURE_BLOCK_THRESHOLD = 8
_NO_LARGE_COMPONENT = -1

# Finds the links in the block pairs defined by candidate rows (``node``, ``block``, ``other``).
Traversal = Callable[[DataFrame], DataFrame]
# Selects the block pairs to compare, given the prefix signatures, the block size and the traversal.
LinkStrategy = Callable[[DataFrame, int, Traversal], DataFrame]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of other similar rows) per row.

    ``component_id`` is the minimum id in the connected component, and is null only if all of its ids are null. Null or
    blank text matches nothing. Duplicate rows are linked to each other, but rows that share only an id are not.
    """
    clustered = _assign_components(docs, similarity, block_shingles, _find_all_links)
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the first row of each cluster in document order, unchanged. A text with no words is its own cluster.

    Rows with the same id and text are deduplicated, using a hash of the whole row as the tiebreaker.
    """
    duplicate_keys = materialize(
        _assign_components(docs, similarity, block_shingles, _find_spanning_links)
        .groupBy(DOC_KEY, (col(DOC_KEY) == col("first_key")).alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    rank_col = get_unused_column_name(docs, "place")
    dedup_window = Window.partitionBy(doc_key()).orderBy(xxhash64(to_json(struct("*"))))
    exact_duplicates = filter_documents(
        docs, duplicate_keys.filter("is_first"), keep_listed=True
    )
    deduplicated = (
        exact_duplicates.withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return filter_documents(docs, duplicate_keys, keep_listed=False).union(deduplicated)


def _assign_components(
    docs: DataFrame,
    similarity: Similarity,
    block_shingles: int,
    link_strategy: LinkStrategy,
) -> DataFrame:
    profiles = materialize(
        profile_documents(docs, similarity).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    shingle_sets = materialize(
        profiles.filter(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min(DOC_KEY).alias(DOC_KEY),
            F.min("doc_id").alias("least_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    prefix_signatures = _materialize_and_release_shuffles(
        _select_prefix_signatures(
            _filter_candidate_sketches(profiles).join(shingle_sets, "fingerprint")
        )
    )

    def traverse(candidates: DataFrame) -> DataFrame:
        blocks_by_node = candidates.groupBy("node", "block").agg(
            collect_set("other").alias("others")
        )
        candidate_nodes = materialize(
            blocks_by_node.join(shingle_sets.select("node", DOC_KEY, "copies"), "node")
        )
        texts = join_texts(docs, candidate_nodes).select(
            "node", "copies", "block", "others", "text"
        )
        return materialize(
            _traverse(with_shingles(texts, similarity), similarity.percent)
        )

    links = link_strategy(prefix_signatures, block_shingles, traverse)
    labelled_docs = salted_lookup(
        profiles.drop("sketches", "row"),
        _label_components(shingle_sets, links),
        ["fingerprint"],
        [DOC_KEY],
    )
    return labelled_docs.withColumns(
        {
            "first_key": coalesce("first_key", DOC_KEY),
            "component_id": coalesce("component_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def _materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its large shuffle files, which would otherwise remain until garbage collection."""
    materialized = materialize(df)
    df.rdd.cleanShuffleDependencies()
    return materialized


def _filter_candidate_sketches(profiles: DataFrame) -> DataFrame:
    """Return the distinct sketches that could have a match: those with at most ``tolerance`` unshared signatures."""
    sketches = profiles.select(
        "row", "fingerprint", posexplode("sketches").alias("place", "sketch")
    ).select(
        (col("row") * _SKETCHES_PER_ROW + col("place")).alias("owner"),
        "fingerprint",
        "sketch.*",
        size("sketch.signatures").alias("parts"),
    )
    unshared_counts = (
        sketches.select("owner", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(count("*").alias("holders"), F.min("owner").alias("owner"))
        .filter(col("holders") == 1)
        .groupBy("owner")
        .agg(count("*").alias("unshared"))
    )
    key_cols = ["fingerprint", "parts"]
    candidate_keys = _materialize_and_release_shuffles(
        sketches.drop("signatures")
        .join(unshared_counts, "owner", "left")
        .filter(zeroifnull("unshared") <= col("tolerance"))
        .select(key_cols)
        .distinct()
    )
    return (
        prefilter_by_keys(sketches.drop("owner"), candidate_keys, key_cols)
        .distinct()
        .join(candidate_keys, key_cols, "left_semi")
    )


def _select_prefix_signatures(sketches: DataFrame) -> DataFrame:
    """Select the shared signatures among each sketch's ``tolerance`` + 1 rarest, with each signature's minimum node.

    Only mismatched signatures can precede the rarest signature that two similar sets share, so it is in both prefixes.
    """
    metadata_cols = ["node", "n_shingles", "tolerance", "parts"]
    materialized = _materialize_and_release_shuffles(
        sketches.select(*metadata_cols, "signatures")
    )
    node_signatures = materialized.select(
        *metadata_cols, explode("signatures").alias("signature")
    )
    shared_signatures = (
        node_signatures.groupBy("signature")
        .agg(count("*").alias("holders"), F.min("node").alias("leader"))
        .filter(col("holders") > 1)
    )
    # Rank by descending frequency, because the join drops the unshared signatures that would start the prefix.
    frequency_window = Window.partitionBy("node", "parts").orderBy(
        desc("holders"), desc("signature")
    )
    return (
        salted_join(node_signatures, shared_signatures, ["signature"])
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= col("parts") - col("tolerance"))
        .select("node", "n_shingles", "signature", "leader")
    )


def _find_all_links(
    members: DataFrame, block_shingles: int, traverse: Traversal
) -> DataFrame:
    """Find every similarity link exactly once."""
    return traverse(
        _find_candidate_blocks(
            _assign_blocks(
                members, _assign_block_groups(members, block_shingles), block_shingles
            )
        )
    )


def _find_spanning_links(
    members: DataFrame, block_shingles: int, traverse: Traversal
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    Blocks containing a hot signature are first compared only with that signature's hub block. Any resulting component
    larger than a block (a *large component*, tracked in ``crowd``) is moved to dedicated blocks, which are compared
    with all other blocks as usual, but not with each other.
    """
    block_groups = _assign_block_groups(members, block_shingles)
    assignments = _assign_blocks(members, block_groups, block_shingles)
    hub_pairs = materialize(_pair_with_hub_blocks(assignments, block_shingles))
    if hub_pairs.isEmpty():
        return traverse(_find_candidate_blocks(assignments))
    large_components = materialize(
        _find_large_components(
            traverse(salted_join(assignments, hub_pairs, ["signature", "block"])),
            block_groups,
            block_shingles,
        )
    )
    updated_groups = block_groups.join(large_components, "node", "left").withColumns(
        {"home": coalesce("root", "home"), "crowd": coalesce("root", "crowd")}
    )
    remaining_links = traverse(
        _find_cross_component_blocks(
            _assign_blocks(members, materialize(updated_groups), block_shingles)
        )
    )
    return remaining_links.unionByName(large_components, allowMissingColumns=True)


def _assign_block_groups(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each ``node`` a block group (``home``) and a ``weight``, with ``crowd`` set to ``_NO_LARGE_COMPONENT``."""
    weight = greatest(F.max("n_shingles"), lit(block_shingles // _MAX_SETS_PER_BLOCK))
    block_groups = members.groupBy("node").agg(
        F.min("leader").alias("home"), weight.alias("weight")
    )
    return materialize(
        block_groups.withColumn("crowd", lit(_NO_LARGE_COMPONENT).cast("bigint"))
    )


def _assign_blocks(
    members: DataFrame, block_groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition each group into blocks, returning ``node``, ``signature``, ``weight``, ``crowd`` and ``block``."""
    group_keys = ["crowd", "home"]
    block_counts = block_groups.groupBy(group_keys).agg(
        ceil(F.sum("weight") / block_shingles).alias("splits")
    )
    node_blocks = salted_lookup(
        block_groups, block_counts, group_keys, ["node"]
    ).select(
        "node",
        "weight",
        "crowd",
        xxhash64(*group_keys, pmod(xxhash64("node"), col("splits"))).alias("block"),
    )
    return materialize(members.select("node", "signature").join(node_blocks, "node"))


def _find_candidate_blocks(assignments: DataFrame) -> DataFrame:
    """Pair each node with every block (``other``) that contains one of its signatures, including its own block."""
    return salted_join(
        assignments,
        assignments.select("signature", col("block").alias("other")).distinct(),
        ["signature"],
    )


def _find_cross_component_blocks(assignments: DataFrame) -> DataFrame:
    """Find candidate blocks, filtering out pairs within the same large component before expanding it into blocks."""
    signature_blocks = (
        assignments.select("signature", "crowd", "block")
        .distinct()
        .toDF("signature", "other_crowd", "other")
    )
    component_pairs = salted_join(
        assignments, signature_blocks.drop("other").distinct(), ["signature"]
    )
    cross_component_pairs = component_pairs.filter(
        (col("crowd") == _NO_LARGE_COMPONENT) | (col("crowd") != col("other_crowd"))
    )
    return salted_join(
        materialize(cross_component_pairs),
        signature_blocks,
        ["signature", "other_crowd"],
    )


def _pair_with_hub_blocks(assignments: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each block of a hot ``signature`` with its hub (minimum block id), as ``block``/``other`` in both orders."""
    signature_blocks = assignments.groupBy("signature", "block").agg(
        F.sum("weight").alias("weight")
    )
    # All signatures use the same block ordering, so those of one large component select the same hub.
    hubs = (
        signature_blocks.groupBy("signature")
        .agg(F.sum("weight").alias("total"), F.min("block").alias("hub"))
        .filter(col("total") > _HOT_SIGNATURE_BLOCK_THRESHOLD * block_shingles)
    )
    directions = (("block", "hub"), ("hub", "block"))
    symmetric_pairs = array(
        *(
            struct(col(src).alias("block"), col(dst).alias("other"))
            for src, dst in directions
        )
    )
    return salted_join(signature_blocks, hubs, ["signature"]).select(
        "signature", inline(symmetric_pairs)
    )


def _find_large_components(
    links: DataFrame, block_groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Return ``node`` and ``root`` for the nodes of components whose total weight exceeds ``block_shingles``."""
    node_roots = block_groups.join(
        _resolve_component_roots(links), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    large_components = (
        node_roots.groupBy("root")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > block_shingles)
    )
    return salted_join(
        node_roots.select("node", "root"), large_components, ["root"]
    ).select("node", "root")


def _resolve_component_roots(links: DataFrame) -> DataFrame:
    return find_connected_components(
        links.filter(col("node") != col("root")).select("node", "root")
    )


def _traverse(guests: DataFrame, percent: int) -> DataFrame:
    """For each block pair, return each linked ``node``, its local ``root`` and its similar row count (``links``)."""
    block_pair_rows = guests.withColumn("other", explode("others")).select(
        least("block", "other").alias("left"),
        greatest("block", "other").alias("right"),
        "block",
        "node",
        "copies",
        "shingles",
    )
    return block_pair_rows.groupBy("left", "right").applyInArrow(
        lambda block_pair: _link_block_pair(block_pair, percent),
        "node bigint, root bigint, links bigint",
    )


def _link_block_pair(block_pair: pa.Table, percent: int) -> pa.Table:
    nodes, unique_indices = np.unique(block_pair["node"].to_numpy(), return_index=True)
    block_pair = block_pair.take(unique_indices)
    shingles = block_pair["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    copies = block_pair["copies"].to_numpy()
    is_left = block_pair["block"].to_numpy() == block_pair["left"].to_numpy()
    side_indices = np.flatnonzero(is_left), (
        None if is_left.all() else np.flatnonzero(~is_left)
    )
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for a, b in find_similar_pairs(
        build_token_bitmaps(shingles.flatten().to_numpy(), sizes),
        sizes,
        *side_indices,
        percent,
    ):
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = _union_components(roots, a, b)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of ``a`` and ``b`` pairwise and return each item's root, its component's minimum index."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _label_components(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its ``n_links`` and its component's ``first_key`` and ``component_id``."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_sets = materialize(
        shingle_sets.join(
            link_counts.join(_resolve_component_roots(links), "node", "left"),
            "node",
            "left",
        ).withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": col("copies") - 1 + coalesce("links", lit(0)),
            }
        )
    )
    component_labels = labelled_sets.groupBy("root").agg(
        F.min(DOC_KEY).alias("first_key"), F.min("least_id").alias("component_id")
    )
    members = labelled_sets.select("fingerprint", "n_links", "root")
    return salted_lookup(members, component_labels, ["root"], ["fingerprint"]).drop(
        "root"
    )
