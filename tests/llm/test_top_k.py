"""Tests for top-k inner product search against brute-force pairwise scoring."""

import math
from operator import mul

import numpy as np
import pytest

from tests.llm.corpus import VECTOR_SCHEMA, table, collect_tuples, with_clashes
from tickledger.llm import top_k
from tickledger.llm.top_k import top_k_inner_products

COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(rows, query_ids, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("dimensions", "spread_of_lengths"), [(2, 0.1), (3, 1.5), (24, 0.0)]
)
def test_pruned_search_matches_brute_force_including_ties(
    spread, dimensions, spread_of_lengths
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(2500, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = (vectors * rng.lognormal(0, spread_of_lengths, (2500, 1))).round(1)
    vectors[:800], vectors[800:830] = vectors[0], 0
    rows = list(zip(rng.permutation(2500).tolist(), vectors.tolist()))
    query_rows = rows[::20]
    input_dfs = (
        table(spread, VECTOR_SCHEMA, query_rows),
        table(spread, VECTOR_SCHEMA, rows),
    )
    result_df = top_k_inner_products(
        *input_dfs, k=5, shard_vectors=700, block_queries=50
    )
    assert sorted(collect_tuples(result_df, *COLUMNS)) == brute_force_top_k(
        rows, dict(query_rows), 5
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [-0.0001, 1.0]),
        (2, [1.0]),
        (3, []),
        (4, [1e6 + 0.001, 3.0]),
        (5, [-1e6 - 0.003]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    df = with_clashes(
        table(
            spark,
            VECTOR_SCHEMA,
            valid_rows + invalid_rows + [valid_rows[0], (2, [7.0])],
        ),
        "score",
    )
    result_df = top_k_inner_products(df, df, shard_vectors=2)
    assert sorted(collect_tuples(result_df, *COLUMNS)) == brute_force_top_k(
        valid_rows, dict(valid_rows), 10
    )


def test_clamps_scores_on_int64_overflow(spark):
    df = table(
        spark, VECTOR_SCHEMA, [(1, [1e200]), (2, [1e30]), (3, [-1e30]), (4, [0.0])]
    )
    result_df = top_k_inner_products(df.where("vec_id = 1"), df, k=3, shard_vectors=3)
    assert sorted(collect_tuples(result_df, "rank", "score")) == [
        (1, 2**63 - 1),
        (2, 0),
        (3, 1 - 2**63),
    ]


def test_local_cosine_threshold_selects_bucket_pruning_strategy():
    vectors = np.array([[10.0, 0.0], [0.0, 9.0], [-8.0, 0.0], [1.0, 1.0]])
    queries = np.array([[1.0, 1.0], [1.0, 0.0], [0.0, 1.0]])
    norms = [np.linalg.norm(matrix, axis=1) for matrix in (queries, vectors)]
    thresholds = np.array([5.0, 9.0, 11.0])
    candidates = top_k._prune_candidates(
        queries, norms[0], thresholds, vectors, norms[1]
    )
    assert [(list(rows), list(columns)) for rows, columns in candidates] == [
        ([0], [0, 1, 2]),
        ([1], [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        top_k_inner_products(
            table(spark, VECTOR_SCHEMA), table(spark, VECTOR_SCHEMA)
        ).count()
        == 0
    )
