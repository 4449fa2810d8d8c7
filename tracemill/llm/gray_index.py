"""A hierarchical index in Gray code order that links 64-bit fingerprints within a Hamming distance.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Fingerprints that are adjacent in Gray code order share many bits. A node covering a run of them stores only the shared
bits, as the masks ``ones`` and ``zeros``; its children add more. The distance between two nodes can therefore only
grow with depth, and once it exceeds the threshold, that pair of subtrees is pruned.

The index has three tiers:

1. *Buckets.* The bits are split into blocks. Fingerprints within distance d differ in at most d blocks, so they share
   a bucket for at least one combination of blocks.
2. *Segments.* Spark range-partitions and sorts the buckets by Gray rank, and they are split into segments of bounded
   size. This spreads a skewed bucket over many tasks; two segments are compared only if their shared bits allow a match.
3. *Trees.* A task builds a tree over each segment and runs a dual-tree traversal.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.llm.batches import (
    BatchIterator,
    Ragged,
    map_batches,
    lengths_to_offsets,
    positions_within_rows,
)
from tracemill.scratch import materialise
from tracemill.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
SEGMENT_SIZE = 4096

_FANOUT = 4
_BUCKET_SIZE = 256
_MAX_KEY_BLOCKS = 4
_PAIR_BATCH_SIZE = 1 << 14
_FINGERPRINT_BATCH_SIZE = 1 << 19
_SEGMENT_SCHEMA = "bucket long, first long, ones long, zeros long, is_cut boolean, members array<long>"


class _TreeLevel(NamedTuple):
    """The nodes of one tree level: masks of the bits set and clear in all their leaves, and their child offsets.

    ``component`` is the connected component known to contain all fingerprints under a node, or -1.
    """

    ones: np.ndarray
    zeros: np.ndarray
    children: np.ndarray | None
    component: np.ndarray


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) that yield the same connected components as all close pairs would.

    Close pairs are ``fingerprint`` values that differ in at most ``max_distance`` bits. Every such pair is connected,
    but a task emits at most one edge per fingerprint, so a dense cluster's edge count is linear rather than quadratic.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS - _MAX_KEY_BLOCKS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - _MAX_KEY_BLOCKS - 1}, not {max_distance}"
        )
    distinct_fingerprints = materialise(fingerprints.select("fingerprint").distinct())
    entries = _rank_by_gray_code(
        distinct_fingerprints,
        build_bucket_masks(distinct_fingerprints.count(), max_distance),
    )
    sorted_entries = (
        entries.repartitionByRange("bucket", "rank")
        .sortWithinPartitions("bucket", "rank")
        .drop("rank")
    )
    segments = materialise(
        map_batches(
            sorted_entries, partial(_split_into_segments, segment_size), _SEGMENT_SCHEMA
        )
    )

    self_pairs = segments.filter(F.size("members") > 1).select(
        "members", F.array().cast("array<long>").alias("others")
    )
    segment_pairs = self_pairs.unionByName(
        _find_candidate_segment_pairs(segments.filter("is_cut"), max_distance)
    )
    return map_batches(
        segment_pairs, partial(_emit_edges, max_distance), "node long, neighbour long"
    )


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that close fingerprints match under at least one. Larger inputs get more, wider masks."""
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + key_blocks
        if (
            n_fingerprints >> (FINGERPRINT_BITS * key_blocks // n_blocks)
            <= _BUCKET_SIZE
        ):
            break
    block_masks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(
            FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)
        )
    ]
    return (
        np.array(
            [sum(combination) for combination in combinations(block_masks, key_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _rank_by_gray_code(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Return one row per fingerprint and mask, with its ``bucket`` and reflected Gray code ``rank`` (prefix XOR)."""
    ranked = fingerprints.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    buckets = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    return ranked.withColumn("bucket", F.explode(F.array(*buckets)))


def _split_into_segments(segment_size: int, batches: BatchIterator) -> BatchIterator:
    """Emit one row per run of a bucket. ``is_cut`` flags runs at a slice boundary, whose bucket may extend past it."""
    for batch in batches:
        for offset in range(0, batch.num_rows, segment_size):
            buckets, fingerprints = (
                batch[name].slice(offset, segment_size).to_numpy()
                for name in ("bucket", "fingerprint")
            )
            starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            yield pa.record_batch(
                {
                    "bucket": buckets[starts],
                    "first": fingerprints[starts],
                    "ones": np.bitwise_and.reduceat(fingerprints, starts),
                    "zeros": np.bitwise_and.reduceat(~fingerprints, starts),
                    "is_cut": (starts == 0) | (starts == starts[-1]),
                    "members": Ragged(
                        fingerprints, np.append(starts, len(fingerprints))
                    ).to_lists(),
                }
            )


def _find_candidate_segment_pairs(segments: DataFrame, max_distance: int) -> DataFrame:
    """Return the members of each pair of segments in a bucket whose shared bits do not rule out a close pair."""
    roots = segments.select("bucket", F.struct("first", "ones", "zeros").alias("root"))
    min_distance = F.expr(
        "bit_count(root.ones & other.zeros | root.zeros & other.ones)"
    )
    candidate_pairs = (
        roots.join(roots.withColumnRenamed("root", "other"), "bucket")
        .filter(
            (F.col("root.first") < F.col("other.first"))
            & (min_distance <= max_distance)
        )
        .select("bucket", "root.first", F.col("other.first").alias("other_first"))
    )
    members = segments.select("bucket", "first", "members")
    other_members = members.toDF("bucket", "other_first", "others")
    pairs_with_members = candidate_pairs.join(members, ["bucket", "first"]).join(
        other_members, ["bucket", "other_first"]
    )
    # These rows are small but expensive to process, so fix the partition count to stop Spark from coalescing them.
    repartitioned = pairs_with_members.repartition(
        get_shuffle_partitions(segments.sparkSession), "bucket", "first", "other_first"
    )
    return repartitioned.select("members", "others")


def _emit_edges(max_distance: int, batches: BatchIterator) -> BatchIterator:
    """Emit spanning edges from matching each row's ``members`` against its ``others``, or themselves if it has none."""
    for batch in batches:
        row_sizes = sum(column.value_lengths().to_numpy() for column in batch.columns)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(row_sizes) // _FINGERPRINT_BATCH_SIZE)) + 1
        )
        for start, end in pairwise([0, *split_points, batch.num_rows]):
            members, others = (
                Ragged.of_lists(column.slice(start, end - start))
                for column in batch.columns
            )
            has_others = others.lengths > 0
            left = np.arange(len(has_others))
            right = np.where(has_others, len(left) + np.cumsum(has_others) - 1, left)
            fingerprints = np.concatenate([members.values, others.values])
            levels = _build_trees(
                fingerprints,
                np.concatenate([members.lengths, others.lengths[has_others]]),
            )

            distinct_fingerprints, node_ids = np.unique(
                fingerprints, return_inverse=True
            )
            parents = np.arange(len(distinct_fingerprints))
            pairs_since_propagation = 0
            for left_leaves, right_leaves in _find_close_leaf_pairs(
                levels, left, right, max_distance
            ):
                _union(parents, node_ids[left_leaves], node_ids[right_leaves])
                if (
                    pairs_since_propagation := pairs_since_propagation
                    + len(left_leaves)
                ) > len(fingerprints) // _FANOUT:
                    _propagate_components(levels, _find_roots(parents, node_ids))
                    pairs_since_propagation = 0
            non_roots = np.flatnonzero(parents != np.arange(len(parents)))
            yield pa.record_batch(
                {
                    "node": distinct_fingerprints[non_roots],
                    "neighbour": distinct_fingerprints[_find_roots(parents, non_roots)],
                }
            )


def _build_trees(fingerprints: np.ndarray, node_counts: np.ndarray) -> list[_TreeLevel]:
    """Build one tree per segment and return the levels, from the fingerprint leaves up to the segment roots."""
    levels = [
        _TreeLevel(fingerprints, ~fingerprints, None, np.full(len(fingerprints), -1))
    ]
    while (node_counts > 1).any():
        parent_counts = -(-node_counts // _FANOUT)
        starts = np.repeat(
            lengths_to_offsets(node_counts)[:-1], parent_counts
        ) + _FANOUT * positions_within_rows(parent_counts)
        ones, zeros = (
            np.bitwise_and.reduceat(masks, starts) for masks in levels[-1][:2]
        )
        levels.append(
            _TreeLevel(
                ones,
                zeros,
                np.append(starts, node_counts.sum()),
                np.full(len(starts), -1),
            )
        )
        node_counts = parent_counts
    return levels


def _find_close_leaf_pairs(
    levels: list[_TreeLevel], left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the close leaf pairs under the given pairs of top-level nodes, depth first to limit memory use.

    Node pairs known to be in the same component are pruned, since their edges would be redundant.
    """
    *lower_levels, (ones, zeros, children, component) = levels
    min_distance = np.bitwise_count(
        (ones[left] & zeros[right] | zeros[left] & ones[right]).view(np.uint64)
    )
    left = left[min_distance <= max_distance]
    right = right[min_distance <= max_distance]
    may_be_disconnected = (component[left] < 0) | (component[left] != component[right])
    left = left[may_be_disconnected]
    right = right[may_be_disconnected]
    if not lower_levels:
        yield left, right
        return
    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        left_parents = left[start : start + _PAIR_BATCH_SIZE, None]
        right_parents = right[start : start + _PAIR_BATCH_SIZE, None]
        left_children = children[left_parents] + left_offsets
        right_children = children[right_parents] + right_offsets
        is_valid = (
            (left_children < children[left_parents + 1])
            & (right_children < children[right_parents + 1])
            & (left_children <= right_children)
        )
        yield from _find_close_leaf_pairs(
            lower_levels,
            left_children[is_valid],
            right_children[is_valid],
            max_distance,
        )


def _propagate_components(
    levels: list[_TreeLevel], leaf_components: np.ndarray
) -> None:
    levels[0].component[:] = leaf_components
    for child_level, level in pairwise(levels):
        min_component, max_component = (
            ufunc.reduceat(child_level.component, level.children[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        level.component[:] = np.where(min_component == max_component, min_component, -1)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the roots of ``nodes`` in a union-find forest, applying path halving in place."""
    while ((node_parents := parents[nodes]) != nodes).any():
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
