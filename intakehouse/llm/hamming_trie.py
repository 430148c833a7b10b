"""A self-join of 64-bit fingerprints by Hamming distance, traversing pairs of trie nodes.

The traversal descends from two nodes of a binary trie at once and counts the bits in which their
prefixes differ. A pair and its subtrees are pruned when the count exceeds the distance budget.

The budget increases with depth. Split the bits into ``d + 1`` blocks: if two fingerprints differ in
at most ``d`` bits, then in some rotation of the blocks, the first ``k`` blocks contain fewer than
``k`` differences for every ``k`` (the cycle lemma). So one trie per rotation, with a budget that
starts at zero and grows by one per block, finds every pair without traversing the first block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.llm.batches import rebatch_by_group
from intakehouse.operators.joins import lookup, union_all
from intakehouse.sources.scratch import materialize

BITS = 64
# Maximum fingerprints under a node pair that one task traverses. Larger pairs are split in Spark.
MAX_PAIR_ROWS = 20_000
_LEVELS_PER_SHUFFLE = 4
_FRONTIER_PAIRS = 100_000
# A node pair is identified by its lower prefix and the XOR of its two prefixes.
_PAIR_KEY = ("rotation", "depth", "low_path", "differing")


@dataclass(frozen=True)
class _DistanceBudget:
    max_distance: int

    @property
    def block_bits(self) -> int:
        return BITS // (self.max_distance + 1)

    def at(self, depth: int) -> int:
        return min(self.max_distance, (depth - 1) // self.block_bits)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, pair_rows: int = MAX_PAIR_ROWS
) -> DataFrame:
    """Return edges spanning the connected components of fingerprints within ``max_distance``.

    Each task reduces its matching pairs to a spanning forest, so a dense cluster produces about as
    many edges as it has members.

    Args:
        fingerprints: Distinct, non-null values in a bigint column ``fingerprint``.
        max_distance: Maximum Hamming distance of a matching pair.
        pair_rows: See ``MAX_PAIR_ROWS``. Does not affect the connected components.
    """
    if not 0 <= max_distance < BITS or pair_rows < 2:
        raise ValueError("max_distance must be from 0 to 63, and pair_rows at least 2")
    budget = _DistanceBudget(max_distance)
    return (
        union_all(_iter_small_node_pairs(fingerprints, budget, pair_rows))
        .repartition(*_PAIR_KEY)
        .sortWithinPartitions(*_PAIR_KEY, "rotated")
        .mapInArrow(
            partial(_build_spanning_forest, budget), "fingerprint bigint, other bigint"
        )
    )


def _iter_small_node_pairs(
    fingerprints: DataFrame, budget: _DistanceBudget, max_rows: int
) -> Iterator[DataFrame]:
    """Traverse the upper trie levels in Spark until each node pair is small enough for one task."""
    value = F.col("fingerprint")
    shifts = (block * budget.block_bits for block in range(budget.max_distance + 1))
    rotations = [
        F.shiftleft(value, n).bitwiseOR(F.shiftrightunsigned(value, BITS - n))
        for n in shifts
    ]
    df = fingerprints.select(
        value,
        F.posexplode(F.array(*rotations)).alias("rotation", "rotated"),
        F.lit(0).cast("bigint").alias("differing"),
    )
    depth = budget.block_bits
    while True:
        path = _path(depth)
        low_path = F.least(path, path.bitwiseXOR(F.col("differing")))
        df = df.withColumns({"depth": F.lit(depth), "low_path": low_path})
        has_both_nodes = F.min(path).bitwiseXOR(F.max(path)) == F.col("differing")
        oversized_pairs = materialize(
            df.groupBy(*_PAIR_KEY)
            .agg(F.count("*").alias("size"), has_both_nodes.alias("descends"))
            .filter(F.col("size") > max_rows)
        )
        if oversized_pairs.isEmpty():
            yield df
            return
        yield lookup(df, oversized_pairs, _PAIR_KEY, "anti")
        levels = min(_LEVELS_PER_SHUFFLE, BITS - depth)
        depth += levels
        diff_masks = [
            F.lit(mask << (BITS - depth)).cast("bigint") for mask in range(1 << levels)
        ]
        df = materialize(
            lookup(df, oversized_pairs.filter("descends"), _PAIR_KEY, "semi")
            .withColumn(
                "differing",
                F.explode(F.array(*map(F.col("differing").bitwiseOR, diff_masks))),
            )
            .filter(F.bit_count("differing") <= budget.at(depth))
        )


def _path(depth: int) -> Column:
    return F.col("rotated").bitwiseAND(F.lit(-1 << (BITS - depth)).cast("bigint"))


def _build_spanning_forest(
    budget: _DistanceBudget, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, bounds in rebatch_by_group(batches, _PAIR_KEY):
        roots = np.arange(table.num_rows)
        for left, right in _find_close_leaf_pairs(
            table["rotated"].to_numpy(), bounds, budget
        ):
            roots = _union_trees(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        values = table["fingerprint"].to_numpy()
        yield pa.record_batch(
            {"fingerprint": values[non_roots], "other": values[roots[non_roots]]}
        )


def _find_close_leaf_pairs(
    values: np.ndarray, bounds: np.ndarray, budget: _DistanceBudget
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the tries of many groups at once. A node is a range of a group's sorted values."""
    cumulative_ones = np.zeros((BITS, len(values) + 1), np.int32)
    for depth in range(budget.block_bits, BITS):
        cumulative_ones[depth, 1:] = np.cumsum((values >> (BITS - 1 - depth)) & 1)
    starts, stops = bounds[:-1], bounds[1:]
    stack = [(budget.block_bits, np.stack([starts, stops, starts, stops, 0 * starts]))]
    while stack:
        depth, (a, a_end, b, b_end, distances) = stack.pop()
        if depth == BITS:
            yield a, b
            continue
        ones = cumulative_ones[depth]
        a_mid = a_end - ones[a_end] + ones[a]
        b_mid = b_end - ones[b_end] + ones[b]
        a, a_end, b, b_end, distances = children = np.hstack(
            [
                (a, a_mid, b, b_mid, distances),
                (a_mid, a_end, b_mid, b_end, distances),
                (a, a_mid, b_mid, b_end, distances + 1),
                (a_mid, a_end, b, b_mid, distances + 1),
            ]
        )
        has_two_leaves = (a < a_end) & (b < b_end) & (a <= b) & (b_end - a > 1)
        children = children[:, has_two_leaves & (distances <= budget.at(depth + 1))]
        for offset in range(0, children.shape[1], _FRONTIER_PAIRS):
            stack.append((depth + 1, children[:, offset : offset + _FRONTIER_PAIRS]))


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees of each pair in a union-find forest with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
