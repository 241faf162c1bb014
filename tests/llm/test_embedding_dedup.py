"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    VECTOR_SCHEMA,
    brute_force_components,
    table,
    collect_tuples,
    with_clashes,
)
from tickledger.llm.binary_codes import COMPARED_BITS, l2_normalize, fit_binary_index
from tickledger.llm.embedding_dedup import embedding_components

COLUMNS = ("vec_id", "component_id", "n_links", "kept")


def rotate_vectors(vectors, cosine, rng):
    unit_vectors = l2_normalize(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(("dimensions", "offset"), [(64, 0), (200, 1)])
def test_high_recall_and_no_false_positives_near_threshold(spread, dimensions, offset):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1500, dimensions)) + offset
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:500], 0.9501, rng),
            rotate_vectors(base[500:], 0.9499, rng),
        ]
    )
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    expected = (cosines >= 0.95).sum(axis=1) - 1
    vectors_df = table(spread, VECTOR_SCHEMA, list(enumerate(vectors)))
    actual = np.array(
        sorted(
            collect_tuples(
                embedding_components(vectors_df, sample_size=600), "vec_id", "n_links"
            )
        )
    )
    assert expected.sum() == 1000 and (actual[:, 1] <= expected).all()
    assert actual[:, 1].sum() >= 0.95 * expected.sum()


def test_sliced_dense_cluster_counts_each_link_exactly_once(spread):
    rng = np.random.default_rng(2)
    cluster = rotate_vectors(np.tile(rng.normal(size=32), (90, 1)), 0.995, rng)
    angles = np.arange(15) * 0.2
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 30)])
    vectors = np.vstack([cluster, chain, cluster[[0] * 40], rng.normal(size=(100, 32))])
    ids = rng.permutation(len(vectors)).tolist()
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    components = brute_force_components(ids, lambda a, b: cosines[a, b] >= 0.95)
    components_df = embedding_components(
        table(spread, VECTOR_SCHEMA, list(zip(ids, vectors))), slice_vectors=16
    )
    expected = [
        (vec_id, root, n_links, vec_id == root)
        for vec_id, (root, n_links) in zip(ids, components)
    ]
    assert sorted(collect_tuples(components_df, *COLUMNS)) == sorted(expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (20, [0.0, 1.0]),
        (20, [0.0, 1.0]),
    ]
    rows += [(30, [1e300, 0.0]), (31, [1e-300, 0.0, 0.0]), (32, [2.0])]
    components_df = embedding_components(
        with_clashes(table(spark, VECTOR_SCHEMA, rows), "kept")
    )
    expected = [(vec_id, vec_id, 0, True) for vec_id in (*range(12), None)] + [
        (20, 20, 1, True)
    ] * 2
    expected += [(30, 30, 2, True), (31, 30, 2, False), (32, 30, 2, False)]
    assert Counter(collect_tuples(components_df, *COLUMNS)) == Counter(expected)


def test_codes_are_balanced_and_key_bits_scale_with_corpus_size():
    sample = np.random.default_rng(3).normal(size=(2000, 48)) + 0.5
    small_index, large_index = (
        fit_binary_index(sample, count, 0.95, 0.99) for count in (10**4, 10**7)
    )
    assert np.abs(small_index.bits(sample).mean(axis=0) - 0.5).max() < 0.1
    assert (
        large_index.key_bits == small_index.key_bits + 10
        and large_index.tables > small_index.tables
    )


def test_billion_vector_index_maintains_recall_with_32_byte_codes():
    rng = np.random.default_rng(4)
    sample, held_out = rng.normal(size=(2, 3000, 64))
    index = fit_binary_index(sample, 10**9, 0.95, 0.99)
    query_bits = index.bits(held_out)
    near_bits, far_bits = (
        index.bits(rotate_vectors(held_out, cosine, rng)) for cosine in (0.95, 0.5)
    )

    def is_within_radius(candidate_bits):
        differing_bits = np.bitwise_count(
            index.compared(query_bits) ^ index.compared(candidate_bits)
        )
        return differing_bits.sum(axis=1) <= index.radius

    shares_bucket = (index.buckets(query_bits) == index.buckets(near_bits)).any(axis=1)
    assert (
        query_bits.shape[1] > 3 * COMPARED_BITS
        and index.compared(query_bits).shape[1] == 32
    )
    assert (shares_bucket & is_within_radius(near_bits)).mean() > 0.98
    assert is_within_radius(far_bits).mean() < 0.01


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, VECTOR_SCHEMA)).count() == 0
