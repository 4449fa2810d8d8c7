"""Exact top-k inner-product search by no-random-access aggregation (NRA; Fagin, Lotem and Naor, 2001).

Candidates are split into shards, each indexed as one sorted list per dimension. The search scans the lists from both
ends, since the largest contributions are at one end or the other depending on the sign of the query component. Unread
values lie between the two cursors, which gives lower and upper bounds on every candidate's score. A query terminates
once no upper bound outside its top k reaches the k-th best lower bound. Exact scores are then computed for the top k.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm.batches import BatchIterator, Ragged, map_batches
from tracemill.scratch import materialise
from tracemill.session import get_shuffle_partitions

SHARD_ROWS = 4096
BLOCK_QUERIES = 8192

_QUERY_CHUNK_SIZE = 64
_INT64_INFO = np.iinfo(np.int64)
_SHARD_SCHEMA = "ids array<long>, sorted_values array<long>, sorted_rows array<int>"


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding floor(``scale`` * x) for each ``embedding`` component.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantise``. Each shard of at most ``shard_rows`` candidates is joined with
    each block of about ``block_queries`` queries, so neither side is broadcast or held fully in memory.

    Ties go to the smaller id, and a query never matches its own id. Duplicate candidates are ranked separately.
    Queries are deduplicated by id, keeping the minimum vector. Shorter vectors are zero-padded. Scores are clamped to
    the range of a long. Other columns are ignored.
    """
    shards_df = materialise(
        map_batches(
            candidates.select("vec_id", "vector"),
            partial(_build_shard_indexes, shard_rows),
            _SHARD_SCHEMA,
        )
    )
    unique_queries_df = materialise(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    n_blocks = unique_queries_df.count() // block_queries + 1
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    # Shards are hashed into buckets and each block is replicated per bucket, so use just enough to keep all tasks busy.
    n_buckets = min(-(-4 * n_partitions // n_blocks), 2 * shards_df.count() + 1)

    blocks_df = unique_queries_df.groupBy(
        _hash_bucket("vec_id", n_blocks).alias("block")
    ).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    join_keys = ("lane", "block")
    blocks_df = blocks_df.withColumn("lane", _explode_buckets(n_buckets)).repartition(
        n_partitions, *join_keys
    )
    shards_df = shards_df.withColumn("lane", _hash_bucket("ids", n_buckets)).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    joined_df = shards_df.repartition(n_partitions, *join_keys).join(
        blocks_df.hint("merge"), list(join_keys)
    )

    shard_top_k_df = map_batches(
        joined_df, partial(_search_batches, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SortedListIndex:
    """Sequential-access index of a shard. For dimension d, ``values[d]`` is ascending and ``rows[d]`` maps it to rows."""

    def __init__(self, values: np.ndarray, rows: np.ndarray):
        self._values, self._rows = values, rows
        self._dimension = np.arange(len(values))[:, None]
        self._seen = np.zeros_like(values)
        self._is_seen = np.zeros(values.shape, bool)
        self._steps: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = values.shape[1]
        self.unread = slice(0, self.size)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sum and difference of each component's bounds after each step. Steps are cached across queries."""
        for step in count():
            if step == len(self._steps):
                self._steps.append(self._read_on())
            yield self._steps[step]

    def complete(self, rows: np.ndarray) -> np.ndarray:
        """Return the full vectors of ``rows``, fetching missing components from the unread range of the lists."""
        unread_rows = self._rows[:, self.unread]
        dimensions, positions = np.nonzero(np.isin(unread_rows, rows))
        self._seen[dimensions, unread_rows[dimensions, positions]] = self._values[
            :, self.unread
        ][dimensions, positions]
        return self._seen[:, rows].T

    def _read_on(self) -> tuple[np.ndarray, np.ndarray]:
        """Read a third of the unread range from each end, and return the sum and difference of the new bounds."""
        start, end = self.unread.start, self.unread.stop
        stride = -(-(end - start) // 3)
        for chunk in (slice(start, start + stride), slice(end - stride, end)):
            self._seen[self._dimension, self._rows[:, chunk]] = self._values[:, chunk]
            self._is_seen[self._dimension, self._rows[:, chunk]] = True
        self.unread = slice(start + stride, max(start + stride, end - stride))
        cursors = (min(self.unread.start, self.size - 1), self.unread.stop - 1)
        lower, upper = (
            np.where(self._is_seen, self._seen, self._values[:, [cursor]])
            for cursor in cursors
        )
        return upper + lower, upper - lower


def find_top_k_rows(
    index: SortedListIndex, queries: np.ndarray, exclusion_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each query's top ``k`` rows outside ``exclusion_mask``. Earlier rows win ties."""
    active_queries = np.arange(len(queries))
    candidates = np.arange(index.size)
    results = []
    for bound_sums, bound_diffs in index.steps():
        weights = queries[active_queries] * index.size
        is_excluded = exclusion_mask[np.ix_(active_queries, candidates)]
        # Scores are scaled so that subtracting the row index breaks ties without otherwise changing the order.
        midpoint = weights @ bound_sums[:, candidates] - candidates
        margin = abs(weights) @ bound_diffs[:, candidates]
        lower_bounds = np.where(is_excluded, -np.inf, midpoint - margin)
        kth = max(len(candidates) - k, 0)
        may_qualify = (
            midpoint + margin >= np.partition(lower_bounds, kth, axis=1)[:, [kth]]
        ) & ~is_excluded
        is_resolved = may_qualify.sum(axis=1) <= k
        query_indices, candidate_indices = np.nonzero(may_qualify[is_resolved])
        results.append(
            (active_queries[is_resolved][query_indices], candidates[candidate_indices])
        )
        if is_resolved.all():
            break
        active_queries = active_queries[~is_resolved]
        candidates = candidates[may_qualify[~is_resolved].any(axis=0)]
    return tuple(map(np.concatenate, zip(*results)))


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_padded_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix with at least ``width`` columns."""
    ragged = Ragged.of_lists(vectors)
    matrix = np.zeros((len(vectors), ragged.lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < ragged.lengths[:, None]] = ragged.values
    return matrix


def _build_shard_indexes(shard_rows: int, batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for offset in range(0, batch.num_rows, shard_rows):
            shard = batch.slice(offset, shard_rows).sort_by("vec_id")
            values_by_dimension = _to_padded_matrix(shard["vector"], width=1).T
            sorted_rows = np.argsort(values_by_dimension, axis=1, kind="stable").astype(
                np.int32
            )
            columns = (
                shard["vec_id"].to_numpy(),
                np.take_along_axis(values_by_dimension, sorted_rows, axis=1),
                sorted_rows,
            )
            list_arrays = [
                Ragged(column.ravel(), np.array([0, column.size])).to_lists()
                for column in columns
            ]
            yield pa.record_batch(
                list_arrays, names=["ids", "sorted_values", "sorted_rows"]
            )


def _search_batches(k: int, batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for ids, values, rows, query_block in zip(
            *batch.select(["ids", "sorted_values", "sorted_rows", "queries"]).columns
        ):
            values, rows = (
                flat.values.to_numpy().reshape(-1, len(ids)) for flat in (values, rows)
            )
            yield _search_shard(
                ids.values.to_numpy(), values, rows, query_block.values, k
            )


def _search_shard(
    ids: np.ndarray, values: np.ndarray, rows: np.ndarray, query_block: pa.Array, k: int
) -> pa.RecordBatch:
    query_ids = query_block.field("vec_id").to_numpy()
    queries = _to_padded_matrix(query_block.field("vector"), len(values))[
        :, : len(values)
    ]
    # Doubles are fast, and exact while every bound stays below 2^53. Beyond that, fall back to exact Python integers.
    max_bound = (
        8
        * values.size
        * (abs(values.astype(float)).max() + 1)
        * (abs(queries.astype(float)).max() + 1)
    )
    dtype = float if max_bound < 2**53 else object
    index = SortedListIndex(values.astype(dtype), rows)
    queries = queries.astype(dtype)

    matches = []
    for offset in range(0, len(queries), _QUERY_CHUNK_SIZE):
        chunk = slice(offset, offset + _QUERY_CHUNK_SIZE)
        query_indices, row_indices = find_top_k_rows(
            index, queries[chunk], query_ids[chunk, None] == ids, k
        )
        matches.append((query_indices + offset, row_indices))
    query_indices, row_indices = map(np.concatenate, zip(*matches))
    scores = np.clip(
        (queries[query_indices] * index.complete(row_indices)).sum(axis=1),
        _INT64_INFO.min,
        _INT64_INFO.max,
    )
    return pa.record_batch(
        {
            "query_id": query_ids[query_indices],
            "vec_id": ids[row_indices],
            "score": scores.astype(np.int64),
        }
    )
