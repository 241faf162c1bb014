"""Test that jobs that number or slice rows return the same results after shuffle file loss."""

from collections import Counter

import pytest

from tests.outages import run_with_shuffle_loss
from tickledger.analytics.queries import realized_pnl, running_spend
from tickledger.models.queries import gold_account_performance
from tickledger.plans.queries import silver_trades_merge


@pytest.mark.parametrize(
    "query",
    [running_spend, realized_pnl, gold_account_performance, silver_trades_merge],
)
def test_shuffle_file_loss_does_not_change_results(spread, sample_dir, query):
    def collect_row_counts():
        return Counter(query(spread, sample_dir).collect())

    assert run_with_shuffle_loss(spread, collect_row_counts) == collect_row_counts()
