"""Tests comparing the top-k threshold algorithm with brute-force search."""

import math
import random

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.top_k import SortedLists, top_k_search
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    def rank_candidates(query_id, query):
        scores = [
            (-sum(x * y for x, y in zip(query, v, strict=False)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        return [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]

    return sorted(row for query in query_rows for row in rank_candidates(*query))


@pytest.mark.parametrize(
    ("dimensions", "largest"), [(1, 3), (3, 2), (16, 50), (2, 2**30)]
)
def test_blocked_search_with_ties_matches_brute_force(
    spark, at_scale, dimensions, largest
):
    rng = random.Random(dimensions)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(dimensions)])
        for i in range(600)
    ]
    # A third of the rows are copies of one vector.
    rows[::3] = [(i, rows[0][1]) for i, _ in rows[::3]]
    input_dfs = table(spark, VECTORS_SCHEMA, rows[::20]), table(
        spark, VECTORS_SCHEMA, rows
    )
    assert collect_sorted_tuples(
        top_k_search(*input_dfs, k=7, query_block=12, candidate_block=150)
    ) == brute_force_top_k(rows[::20], rows, 7)


def test_search_stops_early_when_upper_bound_cannot_improve_top_k():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (10_000, 2))
    result = SortedLists(np.arange(10_000), vectors).search(
        np.array([-1]), np.array([[3, -2]]), 5
    )
    assert result.scores[0].tolist() == sorted(vectors @ [3, -2], reverse=True)[:5]
    assert result.rows_scored[0] < 1_500


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, None),
        (4, [None, 1]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, [*rows, (5, [2**62, 2**62, 1])])
    )
    expected = [(0, 1, 5, 2**63 - 1), (0, 2, 1, 3), (0, 3, 1, 3), (0, 4, 2, 0)]
    assert (
        collect_sorted_tuples(
            top_k_search(vectors_df.where("vec_id IN (0, 3, 4)"), vectors_df, k=9)
        )
        == expected
    )
    assert top_k_search(vectors_df.limit(0), vectors_df, k=1).isEmpty()
    assert top_k_search(vectors_df, vectors_df.limit(0), k=1).isEmpty()


def test_excludes_non_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [math.nan]),
        (3, [math.inf]),
        (20, [-math.inf]),
        (40, None),
    ]
    table(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_tuples(queries.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, -64)
    ]
