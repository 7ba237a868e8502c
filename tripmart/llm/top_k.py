"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``m`` slices. For a query, each slice ranks the candidates by partial
score, and a candidate's total score is the sum over these ``m`` lists (Cao and Wang, 2004).

1. Each candidate block reports the total scores of the top entries in its lists. The k-th best of
   these is the cutoff, a lower bound on the true k-th score.
2. The cutoff is sent to every block. A score that reaches it must have a partial score of at least
   ``cutoff / m``, so each list yields only the entries at or above this uniform threshold.
3. The remaining partial scores of those entries are looked up, and the exact scores are ranked.

Each query block is scored against each candidate block, emitting at most ``k`` rows per query.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.batches import positions_within_runs, run_start_mask
from tripmart.llm.frames import index_range, materialize
from tripmart.operators.lookup import BROADCAST_LIMIT_BYTES

BLOCK_ROWS = 4096
# Ratio of candidate block size to query block size.
_QUERY_BLOCK_RATIO = 16
_SCORES_SCHEMA = "query_id long, vec_id long, score long"
# Sentinel below any valid score, used as the cutoff for queries with fewer than k candidates.
_NO_SCORE = -(2**62)


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = 2,
    block_rows: int = BLOCK_ROWS,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded. Ties are broken by the smaller id, and a query with fewer than ``k`` candidates
    returns all of them. The last three arguments tune performance and never change the result.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the maximum
    vector. Shorter vectors are zero-padded. If either input is empty, so is the result. The search
    fails if components are large enough for a score to reach 2**62.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and the number of slices must be positive")
    queries = _materialize_valid_vectors(queries)
    candidates = _materialize_valid_vectors(candidates)
    n_queries, n_query_values = queries.agg(
        count("*"), F.sum(size("vector") + 4)
    ).first()
    n_query_blocks = max(1, ceil(n_queries * _QUERY_BLOCK_RATIO / block_rows))
    n_blocks = max(1, ceil(candidates.count() / block_rows))
    blocks = _partition_into_blocks(candidates, n_blocks).toDF("block", "candidates")
    blocks = blocks.withColumn("query_block", explode(index_range(n_query_blocks)))

    def run_phase(phase_queries: DataFrame, phase: Callable) -> DataFrame:
        query_blocks = _partition_into_blocks(phase_queries, n_query_blocks).toDF(
            "query_block", "queries"
        )
        if 8 * (n_query_values or 0) <= broadcast_bytes:
            tiles = blocks.join(broadcast(query_blocks), "query_block")
        else:
            query_blocks = query_blocks.withColumn(
                "block", explode(index_range(n_blocks))
            )
            tiles = blocks.join(query_blocks.hint("merge"), ["block", "query_block"])
        scores = tiles.mapInArrow(
            partial(_search_batches, phase=phase, k=k, slices=slices), _SCORES_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return scores.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )

    initial_top_k = run_phase(
        queries.withColumn("cutoff", lit(_NO_SCORE)), _list_head_mask
    )
    cutoffs = (
        initial_top_k.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "cutoff")
    )
    with_cutoffs = materialize(
        queries.join(cutoffs, "vec_id", "left").fillna({"cutoff": _NO_SCORE})
    )
    return run_phase(with_cutoffs, _threshold_mask).select(
        "query_id", "rank", "vec_id", "score"
    )


def _materialize_valid_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _partition_into_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Hash rows by their unique ids into evenly sized blocks, using as many tasks as blocks."""
    return (
        df.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
        .repartition(n_blocks, "block")
        .groupBy("block")
        .agg(collect_list(struct(*df.columns)))
    )


class _Tile(NamedTuple):
    """Per-slice partial scores of one query block against one candidate block."""

    query_ids: np.ndarray
    cutoffs: np.ndarray
    vec_ids: np.ndarray
    lists: list[np.ndarray]

    @classmethod
    def of(
        cls, queries: pa.StructArray, candidates: pa.StructArray, slices: int
    ) -> "_Tile":
        left = _to_matrix(queries.field("vector"))
        right = _to_matrix(candidates.field("vector"))
        n_dims = min(left.shape[1], right.shape[1])
        max_abs = [
            np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
        ]
        score_bound = n_dims * max_abs[0] * max_abs[1]
        if score_bound >= -_NO_SCORE:
            raise ValueError("The vectors' components are too large for 64-bit scores")
        # Matrix multiplication is much faster in float64, which is exact for integers up to 2**53.
        dtype = np.float64 if score_bound < 2**53 else np.int64
        partial_scores = [
            (left[:, dims].astype(dtype) @ right[:, dims].astype(dtype).T).astype(
                np.int64
            )
            for dims in np.array_split(np.arange(n_dims), slices)
        ]
        query_ids, cutoffs = (
            queries.field(name).to_numpy() for name in ("vec_id", "cutoff")
        )
        return cls(
            query_ids, cutoffs, candidates.field("vec_id").to_numpy(), partial_scores
        )


def _list_head_mask(tile: _Tile, k: int) -> np.ndarray:
    """Return a mask of each list's top ``k + 1`` entries, since one may be the query itself."""
    mask = np.zeros(tile.lists[0].shape, bool)
    n_top = min(k + 1, len(tile.vec_ids))
    for scores in tile.lists:
        np.put_along_axis(
            mask, np.argpartition(scores, -n_top)[:, -n_top:], True, axis=1
        )
    return mask


def _threshold_mask(tile: _Tile, k: int) -> np.ndarray:
    """Return a mask of the entries that reach the uniform threshold in any list."""
    thresholds = -(-tile.cutoffs // len(tile.lists))
    return np.logical_or.reduce(
        [scores >= thresholds[:, None] for scores in tile.lists]
    )


def _search_batches(
    batches: Iterable[pa.RecordBatch], phase: Callable, k: int, slices: int
) -> Iterator[pa.RecordBatch]:
    """Score the entries selected by ``phase`` and yield each query's top ``k`` per tile."""
    for batch in batches:
        for queries, candidates in zip(batch["queries"], batch["candidates"]):
            tile = _Tile.of(queries.values, candidates.values, slices)
            rows, columns = np.nonzero(phase(tile, k))
            scores = sum(partial_scores[rows, columns] for partial_scores in tile.lists)
            matches = np.stack([tile.query_ids[rows], tile.vec_ids[columns], scores])
            matches = matches[
                :, (scores >= tile.cutoffs[rows]) & (matches[0] != matches[1])
            ]
            matches = matches[:, np.lexsort([matches[1], -matches[2], matches[0]])]
            matches = matches[:, positions_within_runs(run_start_mask(matches[0])) < k]
            yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
