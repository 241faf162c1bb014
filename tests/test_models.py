"""Test the silver and gold transformations on small inputs with hand-computed results."""

from decimal import Decimal

from tests.comparing import values
from tests.rows import account, at, epoch, make_table_df, position, snapshot, trade
from tickledger.models import gold, silver
from tickledger.models import queries as models
from tickledger.sources.schemas import ACCOUNTS, MARKET_PRICES, POSITIONS, TRADES


def accounts(spark, *ids):
    return silver.accounts(
        make_table_df(spark, ACCOUNTS, [account(account_id) for account_id in ids])
    )


def prices(spark, *snapshots):
    return silver.market_prices(make_table_df(spark, MARKET_PRICES, list(snapshots)))


def test_trade_deduplication_keeps_first_delivery(spark):
    rows = [
        trade(1, price="3", _ingested_at=at(seconds=1)),
        trade(1, price="2", _kafka_partition=1),
        trade(1, price="unreadable"),
        trade(1, price="4", _cdc_op="u"),
        *(trade(i, _cdc_op=op) for i, op in enumerate(["", "r", "d", None], start=2)),
        trade(None),
    ]
    trades_df = silver.trades(make_table_df(spark, TRADES, rows + rows))
    assert values(trades_df, "trade_id", "price", "traded_at") == [
        (1, None, at()),
        (2, 5, at()),
    ]


def test_open_positions_use_only_latest_version(spark):
    rows = [
        position(1, ticker="CLOSED", shares_held="0", last_updated=epoch(hours=1)),
        position(1, ticker="CLOSED"),
        position(2, ticker="TIED", shares_held="1"),
        position(2, ticker="TIED", shares_held="2"),
        position(2, ticker="TIED", shares_held="3", last_updated=None),
        position(3, ticker=None, account_id=None),
    ]
    positions_df = silver.positions(make_table_df(spark, POSITIONS, rows))
    assert values(positions_df, "ticker", "shares_held") == [(None, 10), ("TIED", 2)]


def test_cdc_deletes_apply_only_to_delete_aware_positions(spark):
    delete_row = position(
        1, _cdc_op="d", account_id=None, ticker=None, shares_held=None
    )
    bronze_df = make_table_df(
        spark, POSITIONS, [delete_row, position(1), position(2, ticker="BBB")]
    )
    assert values(silver.positions(bronze_df), "position_id") == [1, 2]
    assert values(silver.get_delete_aware_positions(bronze_df), "position_id") == [2]


def test_account_takes_all_values_from_latest_record(spark):
    rows = [
        account(1),
        account(1, email=None, balance="-0.005"),
        account(1, _cdc_op="d"),
    ]
    accounts_df = silver.accounts(make_table_df(spark, ACCOUNTS, rows))
    assert values(accounts_df, "email", "balance") == [(None, Decimal("-0.01"))]


def test_snapshots_require_ticker_close_price_and_timestamp(spark):
    valid = snapshot("0", ticker="", open_price="abc")
    invalid = [
        snapshot("abc"),
        snapshot("1", ticker=None),
        snapshot("1", fetched_at="2025-02-30"),
    ]
    prices_df = prices(spark, valid, valid, *invalid)
    assert (
        values(prices_df, "ticker", "open_price", "close_price") == [("", None, 0)] * 2
    )


def test_trading_activity_rounds_each_trade_and_ranks_across_accounts(spark):
    rows = [
        trade(1, quantity=1, price="0.005"),
        trade(2, quantity=1, price="0.0051"),
        trade(3, ticker=None, trade_type="SELL", price=None),
        trade(4, account_id=2, trade_type="buy"),
        trade(5, account_id=404),
    ]
    totals_df = gold.trade_totals(
        silver.trades(make_table_df(spark, TRADES, rows)), accounts(spark, 1, 2)
    )
    metric_cols = ("avg_buy_price", "total_spent", "total_received", "activity_rank")
    assert values(
        gold.trading_activity(totals_df), "pct_of_account_trades", *metric_cols
    ) == [
        (33.3, None, 0, None, 2),
        (66.7, Decimal("0.0051"), Decimal("0.02"), 0, 1),
        (100.0, None, 0, 0, 2),
    ]


def test_portfolios_are_valued_labelled_and_ranked(spark):
    costs = {1: "20", 2: "21", 3: "22.1053", 4: "30", 5: "0", 6: None}
    rows = [position(i, account_id=i, avg_buy_price=cost) for i, cost in costs.items()]
    rows += [position(7, ticker="UNPRICED"), position(8, account_id=404)]
    accounts_df = accounts(spark, *costs)
    prices_df = prices(
        spark, *(snapshot(str(close), at(minutes=close)) for close in range(13, 22))
    )

    positions_df = silver.positions(make_table_df(spark, POSITIONS, rows))
    portfolio_df = gold.portfolio_summary(positions_df, accounts_df, prices_df)
    assert set(values(portfolio_df, "market_value", "price_7day_avg")) == {(210, 18.0)}
    assert values(portfolio_df, "account_id", "pnl_pct", "position_status") == [
        (1, 5, "PROFIT"),
        (2, 0, "BREAKEVEN"),
        (3, -5, "LOSS"),
        (4, -30, "LOSS"),
        (5, None, "PROFIT"),
        (6, None, "BREAKEVEN"),
    ]

    totals_df = gold.trade_totals(
        silver.trades(make_table_df(spark, TRADES, [trade(1)])), accounts_df
    )
    performance_df = gold.account_performance(portfolio_df, totals_df)
    assert values(
        performance_df, "performance_rank", "performance_label", "lifetime_spent"
    ) == [
        (1, "STRONG GAIN", 50),
        (2, "SLIGHT GAIN", None),
        (3, "SLIGHT LOSS", None),
        (4, "SIGNIFICANT LOSS", None),
        (5, "SIGNIFICANT LOSS", None),
        (5, "SIGNIFICANT LOSS", None),
    ]


def test_price_analytics_use_daily_extremes_and_row_based_windows(spark):
    prices_df = prices(
        spark,
        snapshot("12"),
        snapshot("8", at(hours=1)),
        snapshot("13", at(days=30), open_price="0", volume=1),
        snapshot("1", ticker="BBB", volume=None),
    )
    result_df = gold.price_analytics(gold.daily_bars(prices_df))
    metric_cols = (
        "daily_return_pct",
        "close_7day_avg",
        "volume_7day_avg",
        "vs_7day_avg",
    )
    assert values(
        result_df, "day_close", *metric_cols, "volume_rank_today", "prev_day_close"
    ) == [
        (1, 0, 1, None, "BELOW_AVG", 2, None),
        (12, 50, 12, 200, "BELOW_AVG", 1, None),
        (13, None, Decimal("12.5"), 101, "ABOVE_AVG", 1, 12),
    ]


def test_portfolio_summary_is_sorted_by_unrealized_pnl_descending(spark, sample_dir):
    summary = models.gold_portfolio_summary(spark, sample_dir).toArrow()
    pnl_values = summary["unrealized_pnl"].to_pylist()
    non_null = [pnl for pnl in pnl_values if pnl is not None]
    assert non_null and pnl_values[: len(non_null)] == sorted(non_null, reverse=True)
