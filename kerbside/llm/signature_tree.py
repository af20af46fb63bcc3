"""Signature trees over a bounded block of sets, and a dual-tree traversal for finding similar pairs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbside.session import register_module_by_value

register_module_by_value(__name__)

FAN_OUT = 4

# Number of 64-bit bitmap words compared per batch.
_WORDS_PER_BATCH = 1 << 19


class TreeLevel(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its sets' bitmaps and their minimum and maximum sizes."""

    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level, where node i aggregates the :data:`FAN_OUT` nodes starting at i * FAN_OUT."""
        group_starts = np.arange(0, len(self.least), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.least, group_starts),
            np.maximum.reduceat(self.most, group_starts),
        )


def build_token_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap for each of the sets concatenated in ``tokens``.

    Every token that occurs in at least two sets gets its own bit, so the bits common to two bitmaps are exactly the
    intersection of their sets.
    """
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared[token_ids]]
    bits = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    bitmaps = np.zeros((len(sizes), int(is_shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def find_similar_pairs(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar pairs between the sets indexed by ``left`` and ``right``.

    If ``right`` is None, ``left`` is self-joined. Both trees are traversed together, and a node pair is pruned with
    its subtrees as soon as the upper bound on its overlap is too low for even its smallest sets.
    """
    is_self_join = right is None
    left, right = (
        side[np.argsort(sizes[side], kind="stable")]
        for side in (left, left if is_self_join else right)
    )
    levels = [
        tuple(
            TreeLevel(bitmaps[side], sizes[side], sizes[side]) for side in (left, right)
        )
    ]
    while any(len(level.least) > 1 for level in levels[-1]):
        levels.append(tuple(level.parents() for level in levels[-1]))

    batch_size = max(_WORDS_PER_BATCH // (bitmaps.shape[1] * FAN_OUT**2), 1)
    child_a, child_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    # Each entry holds a height and the parent node pairs to expand, starting from a virtual parent of both roots.
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, a, b = stack.pop()
        left_level, right_level = levels[height]
        a, b = (a[:, None] * FAN_OUT + child_a).ravel(), (
            b[:, None] * FAN_OUT + child_b
        ).ravel()
        is_valid = (a < len(left_level.least)) & (b < len(right_level.least))
        if is_self_join:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]
        is_candidate = may_be_similar(left_level, a, right_level, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if height:
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in range(0, len(a), batch_size)
            ]
        elif len(a):
            yield left[a], right[b]


def may_be_similar(
    ours: TreeLevel, a: np.ndarray, theirs: TreeLevel, b: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether any set under node ``a`` could be similar to one under ``b``. The check is exact for leaves."""
    common_bits = np.bitwise_count(ours.bitmaps[a] & theirs.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(common_bits, np.minimum(ours.most[a], theirs.most[b]))
    return 100 * max_overlap >= percent * (
        ours.least[a] + theirs.least[b] - max_overlap
    )
