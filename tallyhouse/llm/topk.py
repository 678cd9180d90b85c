"""Exact top-k search by integer inner product, using block-max pruning.

The pruning follows Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024),
treating vector components as terms. It is most effective when adjacent ids have similar vectors;
on shuffled dense vectors it stays exact but scores nearly all blocks.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import sizes_to_offsets, expand_runs
from tallyhouse.workspace import ship_library, shuffle_partitions, stage

BLOCK_ROWS = 16
# Approximate number of vector components a task holds in memory per side (queries and candidates).
TILE_VALUES = 1 << 21

# Number of score upper bounds, one per (query, block) pair, held in memory at a time.
_BOUNDS_PER_BATCH = 1 << 20
_HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, candidate id and score."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        """Select hits by index array or boolean mask."""
        return self._make(column[indexer] for column in self)

    def best_with(self, other: Self, k: int) -> Self:
        """Merge with ``other`` and return the top ``k`` per query, sorted by query and rank."""
        merged = self._make(map(np.concatenate, zip(self, other)))
        sorted_hits = merged.take(
            np.lexsort((merged.ids, -merged.scores, merged.queries))
        )
        return sorted_hits.take(sorted_hits.ranks() <= k)

    def ranks(self) -> np.ndarray:
        """Return each hit's 1-based rank within its query. The hits must already be sorted."""
        return expand_runs(np.bincount(self.queries))[1] + 1


class BlockIndex:
    """Vectors sorted by id and split into blocks, with each block's per-component min and max."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS
    ):
        order = np.argsort(ids)
        rows = np.pad(order, (0, -len(ids) % block_rows), "edge").reshape(
            -1, block_rows
        )
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._is_real = np.arange(rows.size).reshape(rows.shape) < len(ids)
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        )

    @property
    def blocks(self) -> int:
        return len(self._ids)

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[Hits, int]:
        """Return the top ``k`` hits per query and the number of (query, block) pairs scored.

        Each query visits blocks by descending upper bound, until a bound is below its k-th score.
        """
        # A term is greatest at the block's maximum for a positive weight, else at its minimum.
        bounds = (
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
            @ self._extremes.T
        )
        order = np.argsort(-bounds, axis=1)
        # Until a query has k hits, use a sentinel k-th hit that every candidate ties or beats.
        kth_scores = -np.abs(queries) @ np.abs(self._forward).max(axis=(0, 1))
        kth_ids = np.full(len(queries), np.iinfo(np.int64).max)
        top_hits = Hits(kth_ids[:0], kth_ids[:0], kth_scores[:0])
        offset = 0
        num_scored = 0
        while True:
            # Double the step size each iteration, for few iterations and little wasted scoring.
            step = order[:, offset : 2 * offset + 1]
            query_idx, pos = np.nonzero(
                np.take_along_axis(bounds, step, 1) >= kth_scores[:, None]
            )
            if not len(query_idx):
                return top_hits, num_scored
            hits = self._better_hits(
                queries, query_idx, step[query_idx, pos], kth_scores, kth_ids
            )
            if exclude_ids is not None:
                hits = hits.take(hits.ids != exclude_ids[hits.queries])
            top_hits = top_hits.best_with(hits, k)
            kth = top_hits.take(top_hits.ranks() == k)
            kth_scores[kth.queries], kth_ids[kth.queries] = kth.scores, kth.ids
            offset = 2 * offset + 1
            num_scored = num_scored + len(query_idx)

    def _better_hits(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        blocks: np.ndarray,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
    ) -> Hits:
        """Return the hits in each ``blocks[i]`` that beat the k-th hit of query ``query_idx[i]``.

        Each block's forward index is read once, in a single matrix product with all its queries.
        """
        by_block = np.argsort(
            blocks.astype(np.min_scalar_type(self.blocks)), kind="stable"
        )
        query_idx = query_idx[by_block]
        blocks = blocks[by_block]
        scores = np.empty((len(blocks), self._ids.shape[1]), kth_scores.dtype)
        for block, (start, end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(blocks)).tolist())
        ):
            if start < end:
                scores[start:end] = (
                    queries.take(query_idx[start:end], 0) @ self._forward[block].T
                )

        competitive = (scores >= kth_scores[query_idx, None]).any(axis=1)
        query_idx = query_idx[competitive]
        blocks = blocks[competitive]
        scores = scores[competitive]
        ids = self._ids[blocks]
        cutoff = kth_scores[query_idx, None]
        is_better = (scores > cutoff) | (
            (scores == cutoff) & (ids <= kth_ids[query_idx, None])
        )
        pair, row = np.nonzero(is_better & self._is_real[blocks])
        return Hits(query_idx[pair], ids[pair, row], scores[pair, row])


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or not finite."""
    values = vector.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs have ``vec_id`` and an integer ``vector``. The output has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. Rows with a null id, vector or
    component are dropped, duplicate ids keep their smallest vector, and shorter vectors are
    zero-padded. A score that overflows 64 bits raises an error.

    Neither side is broadcast: each (candidate shard, query batch) pair is cogrouped into a tile,
    which emits up to ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    ship_library(spark)
    queries = stage(_clean_vectors(queries))
    candidates = stage(_clean_vectors(candidates))
    batches = _compute_num_partitions(queries, tile_values)
    cores = spark.sparkContext.defaultParallelism
    shards = max(_compute_num_partitions(candidates, tile_values), cores // batches)
    # Set the partition count explicitly, or AQE would coalesce the small but compute-heavy tiles.
    num_partitions = max(shuffle_partitions(spark), min(shards * batches, 16 * cores))

    def group_by_tile(df: DataFrame, shard: Column, batch: Column):
        tiled = df.select(
            shard.alias("shard"), batch.alias("batch"), "vec_id", "vector"
        )
        return tiled.repartition(num_partitions, "shard", "batch").groupBy(
            "shard", "batch"
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, skip_own_id)

    id_range = expr(f"vec_id DIV {BLOCK_ROWS}")
    hits = (
        group_by_tile(
            queries,
            _explode_partition_ids(shards),
            _hash_partition_id(batches, col("vec_id")),
        )
        .cogroup(
            group_by_tile(
                candidates,
                _hash_partition_id(shards, id_range),
                _explode_partition_ids(batches),
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _compute_num_partitions(df: DataFrame, tile_values: int) -> int:
    num_values = df.agg(count("*") * (F.max(size("vector")) + 1)).first()[0]
    return (num_values or 0) // tile_values + 1


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _hash_partition_id(num_partitions: int, key: Column) -> Column:
    return pmod(xxhash64(key), num_partitions).cast("int")


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _HITS_SCHEMA.empty_table()
    vectors = pa.concat_arrays(
        [*queries["vector"].chunks, *candidates["vector"].chunks]
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[expand_runs(lengths)] = vectors.flatten().to_numpy()
    query_matrix, candidate_matrix = np.split(matrix, [queries.num_rows])
    dtype = _choose_exact_dtype(query_matrix, candidate_matrix)

    index = BlockIndex(candidates["vec_id"].to_numpy(), candidate_matrix.astype(dtype))
    results = []
    batch_size = max(_BOUNDS_PER_BATCH // index.blocks, 1)
    for start in range(0, len(query_matrix), batch_size):
        batch = slice(start, start + batch_size)
        query_ids = queries["vec_id"][batch].to_numpy()
        hits, _ = index.search(
            query_matrix[batch].astype(dtype), k, query_ids if skip_own_id else None
        )
        columns = [query_ids[hits.queries], hits.ids, hits.scores.astype(np.int64)]
        results.append(pa.table(columns, _HITS_SCHEMA))
    return pa.concat_tables(results)


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes every inner product without rounding."""
    bound = (
        np.abs(queries, dtype=float) @ np.abs(candidates, dtype=float).max(axis=0)
    ).max()
    limits = ((2**23, np.float32), (2**52, np.float64), (2**62, np.int64))
    return next((dtype for limit, dtype in limits if bound < limit), object)
