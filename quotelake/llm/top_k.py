"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates and queries are split into blocks of bounded size, and each pair of blocks is processed as one cogroup. The
candidate block is indexed as one sorted list per dimension. Each list is scanned from the end that maximises the
query's score, every row encountered is scored in full, and the query terminates once no unseen row can reach its kth
score. A window function then merges the per-block results into the global top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.arrays import parent_indices, local_indices
from quotelake.operators.scratch import scratch_table

# Batch sizes for queries that share a scan and for rows scored together. They bound the size of the score matrix.
QUERIES_PER_SCAN = 256
ROWS_PER_BATCH = 2048

_EMPTY_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BlockTopK:
    """Each query's top-k rows within one block, by descending score. Empty slots hold the minimum int64 score."""

    scores: np.ndarray
    ids: np.ndarray
    rows_scored: np.ndarray
    """The number of rows scored for each query before it terminated."""

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge the candidates ``ids`` into the top k in place. ``scores`` has one row per query index."""
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[query_indices], scores])
        ids = np.hstack(
            [
                self.ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            ]
        )
        top_mask = scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        counts = top_mask.sum(axis=1)
        scores = scores[top_mask]
        ids = ids[top_mask]
        top_indices = np.lexsort((ids, ~scores, parent_indices(counts)))[
            local_indices(counts) < k
        ].reshape(-1, k)
        self.scores[query_indices], self.ids[query_indices] = (
            scores[top_indices],
            ids[top_indices],
        )


class SortedLists:
    """A block of integer vectors with a sorted index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> BlockTopK:
        """Run the threshold algorithm for a batch of queries, scoring each visited row against all active queries."""
        size, shape = len(self.ids), (len(queries), k)
        top_k = BlockTopK(
            np.full(shape, _EMPTY_SCORE),
            np.zeros(shape, np.int64),
            np.zeros(len(queries), np.int64),
        )
        dtype = _choose_exact_dtype(queries, self.values[[0, -1]])
        seen = np.zeros(size, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active].astype(dtype)
            next_depth = min(size, 2 * depth + 1)

            # Sorted access: descending for non-negative weights, ascending for negative weights.
            descending_rows = self.rows[
                size - next_depth : size - depth, (weights >= 0).any(axis=0)
            ]
            ascending_rows = self.rows[depth:next_depth, (weights < 0).any(axis=0)]
            new_rows = np.concatenate([descending_rows.ravel(), ascending_rows.ravel()])
            new_rows = np.unique(new_rows[~seen[new_rows]])
            seen[new_rows] = True

            # Random access: compute the full score of each newly seen row.
            for start in range(0, len(new_rows), ROWS_PER_BATCH):
                rows = new_rows[start : start + ROWS_PER_BATCH]
                scores = _as_scores(weights @ self.vectors[rows].astype(dtype).T)
                scores[query_ids[active, None] == self.ids[rows]] = _EMPTY_SCORE
                top_k.admit(active, scores, self.ids[rows])
            top_k.rows_scored[active] += len(new_rows)

            # An unseen row that ties the kth score could still win on id, so stop only if the bound is strictly lower.
            frontier = np.where(
                weights >= 0,
                self.values[size - next_depth],
                self.values[next_depth - 1],
            ).astype(dtype)
            upper_bound = _as_scores((weights * frontier).sum(axis=1))
            active = active[upper_bound >= top_k.scores[active, -1]]
            depth = next_depth
        return top_k


def _choose_exact_dtype(queries: np.ndarray, extrema: np.ndarray) -> type:
    """Prefer float64, which is fastest and exact below 2 ** 53. Fall back to Python integers for larger scores."""
    score_bounds = np.abs(queries.astype(float)) @ np.abs(extrema.astype(float)).max(
        axis=0
    )
    return np.float64 if score_bounds.max() < 2**52 else object


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, _EMPTY_SCORE + 1, _MAX_SCORE)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return df.where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )


def _assign_blocks(df: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Deduplicate rows, counting ``copies``, and hash each to a ``block``. Return the rows and the block count."""
    distinct = scratch_table(
        _filter_valid_vectors(df)
        .groupBy("vec_id", "vector")
        .agg(F.count("*").alias("copies")),
        "vectors",
    )
    num_blocks = max(1, math.ceil(distinct.count() / block_size))
    keyed = distinct.withColumn("key", F.xxhash64("vec_id", "vector"))
    return (
        keyed.withColumn("block", F.pmod("key", F.lit(num_blocks)).cast("int")),
        num_blocks,
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 1024,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return up to ``k`` candidates per query by highest inner product, as ``query_id, rank, vec_id, score``.

    Both DataFrames need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. Candidates with
    the query's own id are excluded, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Shorter or empty vectors are zero-padded, and scores are clamped to the int64 range. Duplicate candidates
    each take a rank, duplicate queries are deduplicated, and the result is empty if either input is.

    ``query_block`` and ``candidate_block`` set how many rows of each input a task holds in memory at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [
            pa.table(
                dict.fromkeys(
                    ("query_id", "key", "vec_id", "score"), np.empty(0, np.int64)
                )
            )
        ]
        if not len(query_table) or not len(candidate_table):
            return results[0]
        candidate_table = candidate_table.take(
            parent_indices(np.minimum(candidate_table["copies"].to_numpy(), k))
        )
        num_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(t["vector"])).as_py()
                for t in (query_table, candidate_table)
            )
        )
        index = SortedLists(
            candidate_table["vec_id"].to_numpy(), _to_matrix(candidate_table, num_dims)
        )
        for start in range(0, len(query_table), QUERIES_PER_SCAN):
            batch = query_table.slice(start, QUERIES_PER_SCAN)
            top_k = index.search(
                batch["vec_id"].to_numpy(), _to_matrix(batch, num_dims), k
            )
            filled = top_k.scores != _EMPTY_SCORE
            query_keys = batch.select(["vec_id", "key"]).take(np.nonzero(filled)[0])
            results.append(
                pa.table(
                    [*query_keys.columns, top_k.ids[filled], top_k.scores[filled]],
                    schema=results[0].schema,
                )
            )
        return pa.concat_tables(results)

    def replicate_across_blocks(
        df: DataFrame, block_col: str, other_block_col: str, num_blocks: int
    ) -> DataFrame:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        return df.withColumnRenamed("block", block_col).withColumn(
            other_block_col, other_block_ids
        )

    blocked_queries, num_query_blocks = _assign_blocks(queries, query_block)
    blocked_candidates, num_candidate_blocks = _assign_blocks(
        candidates, candidate_block
    )
    keys = ["query_block", "candidate_block"]
    block_results = (
        replicate_across_blocks(blocked_queries, *keys, num_candidate_blocks)
        .groupBy(keys)
        .cogroup(
            replicate_across_blocks(
                blocked_candidates, *reversed(keys), num_query_blocks
            ).groupBy(keys)
        )
        .applyInArrow(search_block, "query_id long, key long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
