"""Exact top-k search by inner product.

Queries are partitioned into blocks and the corpus into shards. Each task multiplies a block by a
shard, one tile at a time, and keeps each query's top k by partial selection. The per-shard results
are then tree-merged, so that no step holds more than ``fan_in`` result lists per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starmill.functions.values import hash_bucket
from starmill.llm import corpus
from starmill.llm.buffers import list_array, list_offsets
from starmill.operators.sizing import shuffle_partitions

MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class TilingConfig:
    """Block size, tile sizes and merge fan-in. These settings do not affect the result."""

    block_values: int = 2**21
    tile_queries: int = 128
    tile_candidates: int = 4_096
    fan_in: int = 16

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("A merge needs a fan_in of at least 2")


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to 64 bits; null unless all are finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(all_finite, F.transform(values, lambda value: F.floor(value * scale)))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_row: bool = False,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id. Set
    ``skip_own_row`` to exclude self-matches when the queries are rows of ``candidates``.

    Rows with a null id, vector or component are ignored. Inputs are not deduplicated. Shorter
    vectors are zero-padded. Scores are exact inner products, except that values outside the
    64-bit range are clamped.
    """
    queries, query_matrix_size = _prepare_vectors(queries)
    candidates, candidate_matrix_size = _prepare_vectors(candidates)
    num_blocks = max(1, math.ceil(query_matrix_size / tiling.block_values))
    min_shards = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / num_blocks
    )
    num_shards = max(min_shards, math.ceil(candidate_matrix_size / tiling.block_values))
    num_tasks = min(num_blocks * num_shards, shuffle_partitions(queries.sparkSession))
    task_id = (
        (F.col("block").cast("long") * num_shards + F.col("shard")) % num_tasks
    ).cast("int")

    def replicate_and_group(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ) -> GroupedData:
        return (
            df.withColumn(bucket_col, hash_bucket(buckets, "row"))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
            )
            .withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "block", "shard")
        )

    fetch_k = k + skip_own_row
    results = replicate_and_group(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(replicate_and_group(candidates, "shard", num_shards, "block", num_blocks))
    entry_type = "struct<negated_score: long, vec_id: long>"
    results = results.applyInArrow(
        lambda block, shard: _search_shard(block, shard, fetch_k, tiling),
        f"row long, own {entry_type}, shard int, best array<{entry_type}>",
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / tiling.fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, fetch_k)
        parent_shard = (F.col("shard") % num_shards).alias("shard")
        results = results.groupBy("row", "own", parent_shard).agg(merged.alias("best"))

    self_match_pos = (
        F.array_position("best", F.col("own")) if skip_own_row else F.lit(0)
    )
    results = results.withColumn("own_place", self_match_pos)
    top_k = F.slice(F.filter("best", lambda _, i: i + 1 != F.col("own_place")), 1, k)
    return results.select("own", F.posexplode(top_k)).select(
        F.col("own.vec_id").alias("query_id"),
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-F.col("col.negated_score")).alias("score"),
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid rows, checkpointed with unique row ids, and their matrix element count."""
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    valid_vectors = corpus.checkpoint_step(
        vectors.filter(is_valid).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.col("vector").cast("array<long>"),
        )
    )
    count, max_dim = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return valid_vectors, count * (max_dim or 1)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, tiling: TilingConfig
) -> pa.Table:
    """Return each query's self-match entry and its sorted top ``k`` matches in the shard."""
    shard = shard.sort_by("vec_id")
    queries, candidates = _to_exact_matrices(block["vector"], shard["vector"])
    scores = np.empty((len(block), min(k, len(shard))), dtype=np.int64)
    indices = np.empty_like(scores)
    for start in range(0, len(block), tiling.tile_queries):
        tile = slice(start, start + tiling.tile_queries)
        scores[tile], indices[tile] = _compute_tiled_top_k(
            queries[tile], candidates, k, tiling.tile_candidates
        )

    def build_entries(scores: np.ndarray, ids: np.ndarray) -> pa.StructArray:
        negated = -scores.astype(np.int64)
        return pa.StructArray.from_arrays([negated, ids], ["negated_score", "vec_id"])

    top_k = build_entries(scores.ravel(), shard["vec_id"].to_numpy()[indices.ravel()])
    return pa.table(
        {
            "row": block["row"],
            "own": build_entries(
                _clip_scores((queries * queries).sum(axis=1)),
                block["vec_id"].to_numpy(),
            ),
            "shard": block["shard"],
            "best": list_array(top_k, np.arange(len(block) + 1) * scores.shape[1]),
        }
    )


def _compute_tiled_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int, tile_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores in descending order, and their candidate indices."""
    scores = np.empty((len(queries), 0), dtype=queries.dtype)
    indices = np.empty((len(queries), 0), dtype=np.int64)
    for start in range(0, len(candidates), tile_size):
        tile_scores, tile_indices = _select_top_k(
            _clip_scores(queries @ candidates[start : start + tile_size].T), k
        )
        scores, selected = _select_top_k(np.hstack([scores, tile_scores]), k)
        indices = np.take_along_axis(
            np.hstack([indices, start + tile_indices]), selected, axis=1
        )
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(
        indices, order, axis=1
    )


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and indices in column order. Lower indices win ties."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.nonzero(scores >= kth_score[:, None])
    order = np.argsort(
        2 * rows + (scores[rows, columns] == kth_score[rows]), kind="stable"
    )
    row_starts = np.searchsorted(rows, np.arange(len(scores)))
    columns = np.sort(columns[order[row_starts[:, None] + np.arange(k)]], axis=1)
    return np.take_along_axis(scores, columns, axis=1), columns


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of the fastest dtype that keeps sums exact."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [np.diff(list_offsets(vectors)) for vectors in arrays]
    max_dim = max(sizes.max(initial=0) for sizes in lengths)
    matrices = [np.zeros((len(vectors), max_dim), dtype=np.int64) for vectors in arrays]
    for matrix, vectors, sizes in zip(matrices, arrays, lengths):
        matrix[np.arange(max_dim) < sizes[:, None]] = vectors.flatten().to_numpy()

    # Every partial sum of an inner product is bounded by the largest squared norm.
    bound = max(
        np.square(matrix, dtype=float).sum(axis=1).max(initial=0) for matrix in matrices
    )
    exact_dtype = (
        np.float32 if bound < 2**24 else np.float64 if bound < 2**52 else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-MAX_SCORE, MAX_SCORE) if scores.dtype == object else scores
