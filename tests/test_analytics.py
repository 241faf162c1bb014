"""Tests for analytics logic, using datasets small enough to verify by hand."""

from datetime import date

import numpy as np
import pytest

from tests.comparing import collect_records, values
from tests.rows import (
    account,
    at,
    epoch,
    make_table_df,
    position,
    snapshot,
    trade,
    make_df,
)
from tickledger.analytics import accounts, comovement, holdings, prices, risk, trading
from tickledger.models import silver
from tickledger.sources.schemas import (
    ACCOUNTS,
    MARKET_PRICES,
    POSITIONS,
    TRADES,
    WATCHLIST,
)


def make_snapshots(spark, *rows):
    return silver.market_prices(make_table_df(spark, MARKET_PRICES, list(rows)))


def valid_trades(spark, *rows):
    return silver.valid_trades(silver.trades(make_table_df(spark, TRADES, list(rows))))


def make_returns(spark, **returns_by_ticker):
    rows = [
        (ticker, at(days=day).date(), float(value))
        for ticker, daily_returns in returns_by_ticker.items()
        for day, value in enumerate(daily_returns)
    ]
    return make_df(spark, "ticker string, price_date date, daily_return double", rows)


def test_slippage_is_positive_for_unfavorable_execution(spark):
    trades_df = valid_trades(
        spark,
        trade(1, traded_at=epoch(microseconds=-1)),
        trade(2, price="6"),
        trade(3, price="6", trade_type="SELL", traded_at=epoch(days=90)),
    )
    quotes_df = make_snapshots(
        spark, snapshot("9", _ingested_at=at(seconds=-1)), snapshot("4")
    )
    result_df = trading.slippage(trades_df, quotes_df)
    assert values(result_df, "trade_id", "slippage_cost") == [
        (1, None),
        (2, 20),
        (3, -20),
    ]


def test_trailing_week_spans_seven_calendar_days(spark):
    account_days = [(1, 0), (2, 0), (2, 6), (3, 7)]
    rows = [
        trade(i, account_id=acct, traded_at=epoch(days=d))
        for i, (acct, d) in enumerate(account_days)
    ]
    result_df = trading.compute_daily_activity(valid_trades(spark, *rows))
    assert values(result_df, "trade_date", "new_accounts", "active_accounts_7d") == [
        (date(2025, 3, 3), 2, 2),
        (date(2025, 3, 9), 0, 2),
        (date(2025, 3, 10), 1, 2),
    ]


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spread):
    closes = ["8", "10", "10", "0", "5", "20", "10"]
    rows = [snapshot(close, at(hours=hour)) for hour, close in enumerate(closes)]
    result_df = prices.compute_max_drawdown(
        make_snapshots(spread, *rows, snapshot("3", ticker="RISING"))
    )
    assert values(result_df, "max_drawdown", "peak_at", "trough_at") == [
        (0, at(), at()),
        (0.5, at(hours=1), at(hours=4)),
    ]


def test_holdings_and_closes_are_forward_filled_across_market_days(spark):
    price_rows = [
        snapshot("6"),
        *(snapshot("1", at(days=day), ticker="BBB") for day in (3, 4)),
    ]
    position_versions = [
        position(1, last_updated=epoch(days=-400)),
        position(1, shares_held="20", last_updated=epoch(days=1)),
        position(1, shares_held="0", last_updated=epoch(days=3, hours=9)),
    ]
    bars_df = prices.build_true_daily_bars(make_snapshots(spark, *price_rows))
    result_df = holdings.compute_daily_portfolio_value(
        make_table_df(spark, POSITIONS, position_versions), bars_df
    )
    assert values(result_df, "price_date", "market_value", "unrealized_pnl") == [
        (date(2025, 3, 3), 60, 10),
        (date(2025, 3, 6), 120, 20),
    ]


def test_value_at_risk_treats_missing_returns_as_zero_loss(spark):
    positions = [(1, "AAA", 100), (2, "BBB", 100), (3, "NEW", 100)]
    portfolio_df = make_df(
        spark, "account_id long, ticker string, market_value decimal", positions
    )
    returns_df = make_returns(spark, AAA=[-day / 32 for day in range(20)], BBB=[-0.5])
    result_df = risk.compute_value_at_risk(portfolio_df, returns_df)
    assert values(
        result_df, "account_id", "scenario_count", "value_at_risk_95", "worst_loss"
    ) == [
        (1, 20, 56.25, 59.375),
        (2, 20, 0, 50),
        (3, 20, 0, 0),
    ]


@pytest.mark.parametrize("tile_tickers", [1, 100])
def test_correlations_use_overlapping_days_for_any_tile_size(spark, tile_tickers):
    returns_a, returns_b = np.random.default_rng(1).normal(size=(2, 15))
    series = {
        "A": returns_a,
        "B": returns_b[:10],
        "FLAT": [0.1] * 12,
        "SHORT": returns_b[:9],
    }
    watchlist_df = make_table_df(
        spark, WATCHLIST, [{"ticker": ticker} for ticker in series]
    )
    returns_df = make_returns(spark, UNWATCHED=returns_a, **series)
    matrix_df = comovement.compute_correlations(returns_df, watchlist_df, tile_tickers)
    assert values(matrix_df, *matrix_df.columns) == [
        (
            "A",
            "B",
            10,
            pytest.approx(np.corrcoef(returns_a[:10], returns_b[:10])[0, 1]),
        ),
        ("A", "FLAT", 12, None),
        ("B", "FLAT", 10, None),
    ]


def test_account_version_is_created_only_on_actual_change(spread):
    created = account(1)
    rows = [
        created,
        account(1, balance="100.001", _ingested_at=at(hours=1)),
        account(1, email=None, _ingested_at=at(hours=2)),
        created | {"_ingested_at": at(hours=3)},
        account(1, _cdc_op="d", _ingested_at=at(hours=4)),
        account(1, email=None, _ingested_at=at(hours=5)),
    ]
    result_df = accounts.build_version_history(make_table_df(spread, ACCOUNTS, rows))
    assert values(result_df, "version_no", "valid_from", "valid_to") == [
        (1, at(), at(hours=2)),
        (2, at(hours=2), at(hours=4)),
        (3, at(hours=5), None),
    ]


def test_email_matching_ignores_only_ascii_case_and_padding(spark):
    # These email addresses are synthetic.
    emails = [
        (1, "a@test"),
        (2, " A@TEST "),
        (2, "ö@test"),
        (3, "ö@test"),
        (4, "Ö@test"),
    ]
    rows = [
        account(account_id, email=email)
        for account_id, email in [*emails, (5, " "), (6, "")]
    ]
    results = collect_records(
        accounts.find_linked_accounts(make_table_df(spark, ACCOUNTS, rows)).orderBy(
            "account_id"
        )
    )
    assert [row["group_id"] for row in results] == [1, 1, 1, 4, 5, 6]
