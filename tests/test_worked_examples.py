"""Query tests with hand-computed results, each covering a tie, a null or a boundary condition.

Truncated and malformed inputs are synthetic test data.
"""

from datetime import date
from decimal import Decimal
from itertools import accumulate
from operator import mul

import pytest
from pytest import approx

from tests.ahead import precompute_cases
from tests.comparing import values
from tests.rows import (
    account,
    at,
    epoch,
    message,
    position,
    to_message,
    session,
    snapshot,
    trade,
    write_extract,
)
from tickledger.registry import QUERIES
from tickledger.sources.schemas import ACCOUNTS, TRADES

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
THURSDAY = date(2025, 3, 6)

# Query name -> (columns to compare, expected rows in ascending order, input tables).
EXAMPLES = {}


def example(query, columns, expected, **tables):
    EXAMPLES[query] = (columns.split(), expected, tables)


def make_watchlist(*tickers):
    return [{"ticker": ticker} for ticker in tickers]


def make_daily_snapshots(ticker, closes):
    return [
        snapshot(str(close), at(days=day), ticker=ticker)
        for day, close in enumerate(closes)
    ]


def make_doubling_prices(ticker, daily_flags):
    """Build daily prices that double (a return of 1) on days flagged 1 and are otherwise flat."""
    return make_daily_snapshots(
        ticker, accumulate((1 + int(flag) for flag in daily_flags), mul, initial=1)
    )


def make_cdc_message(lag_ms, op="c", commit=epoch() // 1000):
    capture_ms = None if lag_ms is None else commit + lag_ms
    return message(
        TRADES.topic,
        {"op": op, "after": {}, "ts_ms": capture_ms, "source": {"ts_ms": commit}},
    )


# The market return is half of AAA's. FEW has nine returns, on other days; OFF is not watchlisted.
example(
    "ticker_beta",
    "ticker return_days alpha beta r_squared",
    [("AAA", 10, approx(0), approx(2), approx(1)), ("FLAT", 10, 0, 0, None)],
    bronze_market_prices=make_doubling_prices("AAA", "10" * 5)
    + make_doubling_prices("FLAT", "0" * 10)
    + make_doubling_prices("OFF", "01" * 5)
    + make_daily_snapshots("FEW", range(1, 22))[11:],
    watchlist=make_watchlist("AAA", "FLAT", "FEW"),
)
example(
    "ticker_volatility",
    "returns_used volatility_7 volatility_overall",
    [(1, None, approx(8**-0.5))]
    + [(n, approx(n**-0.5), approx(8**-0.5)) for n in range(2, 7)]
    + [(7, 0, approx(8**-0.5)), (7, approx(7**-0.5), approx(8**-0.5))],
    bronze_market_prices=make_doubling_prices("AAA", "10000000"),
)
# A close equal to its moving average counts as BELOW_AVG. No return is computed from a close of 0.
example(
    "momentum_signal_backtest",
    "vs_7day_avg signal_days up_days down_days mean_move_pct hit_rate",
    [("ABOVE_AVG", 2, 0, 1, -50, 0), ("BELOW_AVG", 1, 1, 0, 100, 0)],
    bronze_market_prices=make_daily_snapshots("AAA", [10, 20, 20, 0, 5]),
)
example(
    "price_feed_coverage",
    "ticker price_date snapshot_count minutes_covered longest_gap_seconds last_fetched_at",
    [
        ("AAA", MONDAY, 4, 2, 59.5, at(seconds=60)),
        ("AAA", TUESDAY, 0, 0, None, at(seconds=60)),
        ("NEVER", MONDAY, 0, 0, None, None),
        ("NEVER", TUESDAY, 0, 0, None, None),
    ],
    bronze_market_prices=[
        snapshot("1", at(seconds=second)) for second in (0, 0, 59.5, 60)
    ]
    + [snapshot("1", at(days=1), ticker="aaa")],
    watchlist=make_watchlist("AAA", "NEVER"),
)
example(
    "ticker_exposure",
    "ticker holder_no account_id holder_count holder_pct book_pct",
    [("AAA", i, i, 4, 25, 100) for i in (1, 2, 3)] + [("ZERO", 1, 1, 1, None, 0)],
    bronze_positions=[position(i, account_id=i) for i in (4, 3, 2, 1)]
    + [position(5, ticker="ZERO")],
    bronze_accounts=[account(i) for i in range(1, 5)],
    bronze_market_prices=[snapshot("2"), snapshot("0", ticker="ZERO")],
)
example(
    "position_reconciliation",
    "ticker share_difference status",
    [
        ("A", 0, "match"),
        ("B", 0, "cost_differs"),
        ("C", Decimal("0.5"), "shares_differ"),
        ("D", 10, "only_reported"),
        ("E", -10, "only_replayed"),
    ],
    bronze_trades=[trade(i, ticker=ticker) for i, ticker in enumerate("ABCDE")]
    + [trade(9, ticker="D", trade_type="SELL")],
    bronze_positions=[
        position(1, ticker="A"),
        position(2, ticker="B", avg_buy_price=None),
        position(3, ticker="C", shares_held="10.5", avg_buy_price="6"),
        position(4, ticker="D"),
    ],
)
# Each trade's value is rounded before the sum, but the weighted price is not.
example(
    "most_traded_tickers",
    "trade_rank ticker traded_value weighted_price",
    [
        (1, "AAA", Decimal("0.02"), Decimal("0.005")),
        (1, "BBB", 100, 5),
        (3, "CCC", 50, 5),
    ],
    bronze_trades=[trade(i, quantity=1, price="0.005") for i in (1, 2)]
    + [
        trade(3, ticker="BBB"),
        trade(4, ticker="BBB", trade_type="SELL"),
        trade(5, ticker="CCC"),
    ]
    + [trade(6, ticker="CCC", quantity=0)],
)
example(
    "account_trading_volume",
    "account_id lifetime_trades lifetime_spent top_ticker activity_rank",
    [(1, 4, 200, "B", 1), (2, 0, 0, None, 2), (3, 0, 0, None, 2)],
    bronze_trades=[
        trade(i, ticker=ticker) for i, ticker in enumerate(["a", "B", None, None])
    ],
    bronze_accounts=[account(1), account(2), account(3)],
)
# In the chain A-C-B, the correlation is 0.816 between adjacent tickers and 0.667 between A and B.
example(
    "correlated_ticker_groups",
    "ticker group_ticker group_size link_count",
    [
        ("A", "A", 3, 1),
        ("B", "A", 3, 1),
        ("C", "A", 3, 2),
        ("NO", "NO", 1, 0),
        ("OP", "OP", 1, 0),
    ],
    bronze_market_prices=make_doubling_prices("A", "1111000000")
    + make_doubling_prices("C", "1111100000")
    + make_doubling_prices("B", "1111110000")
    + make_doubling_prices("OP", "0000011111"),
    watchlist=make_watchlist("A", "B", "C", "NO", "OP"),
)
# The empty tables have 12, 11 and 11 columns.
example(
    "bronze_column_profile",
    "row_count column_no null_count empty_count distinct_count",
    sorted(
        (0, i, 0, 0, 0)
        for column_count in (12, 11, 11)
        for i in range(1, column_count + 1)
    )
    + [(5, 1, 0, 0, 1), (5, 2, 0, 0, 1), (5, 3, 0, 0, 1), (5, 4, 1, 1, 4)]
    + [(5, i, 0, 0, 5 if i == 9 else 1) for i in range(5, 11)],
    bronze_accounts=[
        account(1, balance=balance) for balance in (None, "", " ", "1", "1.0")
    ],
)
example(
    "flush_history",
    "flush_no written_at added_rows total_rows",
    [(2, at(seconds=30), 2, 3), (3, at(seconds=60), 1, 4), (4, at(seconds=630), 1, 5)],
    bronze_trades=[
        trade(1, _ingested_at=at(seconds=second)) for second in (-1, 0, 29.9, 30, 600)
    ],
)
example(
    "payload_schema_drift",
    "field_name declared present_count null_count missing_count",
    [
        ("Email", False, 1, 0, 1),
        ("account_id", True, 2, 1, 0),
        ("balance", True, 0, 0, 2),
        ("created_at", True, 0, 0, 2),
        ("email", True, 0, 0, 2),
        ("owner_name", True, 0, 0, 2),
    ],
    topic_messages=[
        message(ACCOUNTS.topic, {"account_id": 10**1500, "Email": {"balance": 1}}),
        message(ACCOUNTS.topic, {"account_id": None}),
        message(ACCOUNTS.topic, b'{"cut": '),
    ],
)
example(
    "model_test_report",
    "model test_name column_name failures",
    [
        ("gold_account_performance", "not_null", "account_id", 0),
        ("gold_account_performance", "unique", "account_id", 0),
        ("gold_portfolio_summary", "not_null", "account_id", 0),
        ("gold_portfolio_summary", "not_null", "current_price", 0),
        ("gold_portfolio_summary", "not_null", "ticker", 0),
        ("gold_price_analytics", "not_null", "price_date", 0),
        ("gold_price_analytics", "not_null", "ticker", 0),
        ("gold_trading_activity", "not_null", "account_id", 0),
        ("gold_trading_activity", "not_null", "ticker", 1),
        ("silver_accounts", "not_null", "account_id", 0),
        ("silver_accounts", "not_null", "email", 2),
        ("silver_accounts", "unique", "account_id", 0),
        ("silver_accounts", "unique", "email", 1),
        ("silver_market_prices", "not_null", "close_price", 0),
        ("silver_market_prices", "not_null", "fetched_at", 0),
        ("silver_market_prices", "not_null", "ticker", 0),
        ("silver_positions", "not_null", "account_id", 0),
        ("silver_positions", "not_null", "avg_buy_price", 1),
        ("silver_positions", "not_null", "position_id", 0),
        ("silver_positions", "not_null", "shares_held", 0),
        ("silver_positions", "not_null", "ticker", 0),
        ("silver_trades", "accepted_values", "ticker", 1),
        ("silver_trades", "accepted_values", "trade_type", 0),
        ("silver_trades", "not_null", "account_id", 0),
        ("silver_trades", "not_null", "price", 0),
        ("silver_trades", "not_null", "ticker", 2),
        ("silver_trades", "not_null", "trade_id", 0),
        ("silver_trades", "not_null", "trade_type", 0),
        ("silver_trades", "not_null", "traded_at", 0),
        ("silver_trades", "unique", "trade_id", 0),
    ],
    bronze_trades=[
        trade(i, ticker=ticker) for i, ticker in enumerate([None, None, "", "", "AAA"])
    ],
    bronze_accounts=[
        account(i, email=email) for i, email in enumerate([None, None, "", "", ""])
    ],
    bronze_positions=[position(1, avg_buy_price="abc")],
    watchlist=make_watchlist("AAA"),
)
example(
    "duplicate_keys",
    "rule_name key_id key_text occurrences",
    [
        ("account_email", None, "", 2),
        ("account_ticker", 1, "AAA", 2),
        ("trade_insert", 1, None, 2),
    ],
    bronze_trades=[trade(1), trade(None)] * 2 + [trade(2), trade(2, _cdc_op="u")],
    bronze_accounts=[
        account(i, email=email)
        for i, email in enumerate(["", "", "a", "A", None, None])
    ],
    bronze_positions=[position(i) for i in (1, 1, 2, 3)] + [position(3, _cdc_op="d")],
)
example(
    "unaccepted_values",
    "column_name bad_value trade_count first_trade_id",
    [("ticker", "", 1, 3), ("ticker", "AAA ", 2, 1), ("trade_type", "buy", 1, 3)],
    bronze_trades=[trade(2, ticker="AAA "), trade(1, ticker="AAA "), trade(5)]
    + [trade(3, ticker="", trade_type="buy"), trade(4, ticker=None, trade_type=None)],
    watchlist=make_watchlist("AAA"),
)
example(
    "constraint_violations",
    "record_id column_name rule_name",
    [
        (2, "quantity", "not_positive"),
        (2, "ticker", "too_long"),
        (2, "trade_type", "not_allowed"),
        (2, "trade_type", "too_long"),
        (3, "price", "not_null"),
        (3, "trade_type", "not_null"),
    ],
    bronze_trades=[
        trade(1, ticker="🙂" * 10, quantity=1),
        trade(2, ticker="🙂" * 11, quantity=0, trade_type="SELL "),
        trade(3, ticker="", trade_type=None, price="abc"),
    ],
)
example(
    "orphan_rows",
    "model account_id row_count first_at",
    [("silver_positions", 9, 1, None), ("silver_trades", 9, 2, at())],
    bronze_trades=[
        trade(1),
        trade(2, account_id=None),
        trade(3, account_id=9, traded_at=None),
    ]
    + [trade(4, account_id=9)] * 2,
    bronze_positions=[position(1, account_id=9, last_updated=None)],
    bronze_accounts=[account(1), account(9, _cdc_op="d")],
)
example(
    "silver_row_accounting",
    "table_name bronze_rows filtered_rows passed_over_rows silver_rows",
    [
        ("bronze_accounts", 0, 0, 0, 0),
        ("bronze_market_prices", 3, 1, 0, 2),
        ("bronze_positions", 2, 0, 2, 0),
        ("bronze_trades", 4, 2, 1, 1),
    ],
    bronze_trades=[
        trade(1),
        trade(1, _cdc_op=""),
        trade(2, _cdc_op="r"),
        trade(3, _cdc_op=None),
    ],
    bronze_positions=[position(1), position(1, shares_held="0")],
    bronze_market_prices=[snapshot("1"), snapshot("1"), snapshot("abc")],
)
# Trade 1's update is redelivered after its delete. Trade 3 belongs to an unknown account.
_UPDATE = trade(1, price="6", _cdc_op="u", _ingested_at=at(hours=1))
example(
    "ignored_trade_changes",
    "trade_id change changed_at booked_value corrected_value",
    [(1, "cancelled", at(hours=2), 50, None), (2, "corrected", at(), 50, 70)],
    bronze_trades=[trade(1), _UPDATE, trade(1, _cdc_op="d", _ingested_at=at(hours=2))]
    + [
        _UPDATE | {"_ingested_at": at(hours=3)},
        trade(2),
        trade(2, price="7", _cdc_op="u"),
    ]
    + [
        trade(3, account_id=9),
        trade(3, _cdc_op="d"),
        trade(4),
        trade(4, price="5.0", _cdc_op="u"),
    ],
    bronze_accounts=[account(1)],
)
example(
    "valuation_gaps",
    "ticker open_positions status",
    [("NONE", 1, "unpriced"), ("OLD", 1, "stale")],
    bronze_positions=[position(1, ticker=ticker) for ticker in ("DAY", "OLD", "NONE")]
    + [position(2, ticker="NONE", account_id=9)],
    bronze_market_prices=[
        snapshot("1"),
        snapshot("1", at(days=-1), ticker="DAY"),
        snapshot("1", at(days=-1, microseconds=-1), ticker="OLD"),
    ],
    bronze_accounts=[account(1)],
)
# One rejected message out of 100 is exactly at the 1% alert threshold; one out of 99 exceeds it.
example(
    "stream_ingest_monitor",
    "window_start messages tombstones rejected payload_bytes alert",
    [(at(minutes=-45), 99, 0, 1, 197, True)]
    + [(at(minutes=start), 100, 1, 1, 197, False) for start in (-30, -15, 0)]
    + [(at(minutes=15), 1, 1, 0, 0, False)],
    topic_messages=[
        message(TRADES.topic, value, kafka_ts=at()) for value in [b"{"] + [b"{}"] * 98
    ]
    + [message(TRADES.topic, None, kafka_ts=at(minutes=15))],
)
example(
    "stream_trade_quote_windows",
    "ticker window_start snapshot_count outside_range",
    [("AAA", at(), 2, False), ("AAA", at(hours=1), 0, None), ("BBB", at(), 1, True)],
    bronze_trades=[trade(1, price="101"), trade(2, ticker="BBB", price="98.9999")]
    + [trade(3, traded_at=epoch(hours=1))],
    bronze_market_prices=[snapshot("100")] * 2 + [snapshot("100", ticker="BBB")],
)
# The oldest of the eight snapshots arrives last, and the two latest have the same event time.
example(
    "stream_latest_price",
    "current_price price_as_of recent_avg snapshot_count",
    [(7, at(minutes=6), 4, 8)],
    topic_messages=[
        to_message(snapshot(str(i), at(minutes=min(i, 6)))) for i in range(7, 0, -1)
    ]
    + [to_message(snapshot("99"), kafka_ts=at(days=2))],
)
example(
    "cdc_capture_lag",
    "commit_hour change_count timed_count late_count p50_lag_ms p99_lag_ms max_lag_ms",
    [(None, 2, 0, 0, None, None, None), (at(), 101, 100, 1, -5, 60_000, 60_001)],
    change_envelopes=[
        make_cdc_message(lag_ms)
        for lag_ms in [-5] * 50 + [60_000] * 49 + [60_001, None]
    ]
    + [
        make_cdc_message(10**6, op="r"),
        make_cdc_message(9, commit=-1),
        make_cdc_message(9, commit=1000.0),
    ],
)
# A gap of exactly two minutes is not an outage. The market is closed on Wednesday, and the data
# covers only the first ten minutes of Thursday's session.
example(
    "price_feed_outages",
    "market_date silent_from silent_seconds whole_session",
    [
        (MONDAY, at(seconds=720), 120.5, False),
        (MONDAY, at(seconds=840.5), 2759.5, False),
        (TUESDAY, at(days=1), 3600, True),
        (THURSDAY, at(days=3), 600, False),
    ],
    bronze_market_prices=[
        snapshot("1", at(seconds=second)) for second in (600, 720, 840.5, 3601)
    ]
    + [snapshot(None, _ingested_at=at(days=3, minutes=10))],
    market_calendar=[session(day) for day in (-1, 0, 1, 3, 4)]
    + [session(2) | {"opens_at": None}],
)


@pytest.fixture(scope="module")
def result(request, spark, tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("examples")

    def run_query(query):
        columns, _, tables = EXAMPLES[query]
        return values(
            QUERIES[query](spark, write_extract(extracts_dir / query, **tables)),
            *columns,
        )

    yield from precompute_cases(request, run_query)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(result, query):
    assert result(query=query) == EXAMPLES[query][1]
