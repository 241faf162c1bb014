"""Tests that corpus jobs return the same rows after shuffle file loss."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.outages import run_with_shuffle_loss
from tickledger.llm.queries import embedding_near_dedup, exact_top_k, url_filter


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, url_filter, embedding_near_dedup, exact_top_k]
)
def test_shuffle_file_loss_does_not_change_results(spread, sample_dir, query):
    def run_query():
        return Counter(query(spread, sample_dir).collect())

    assert run_with_shuffle_loss(spread, run_query) == run_query()
