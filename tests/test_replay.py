"""Test the average-cost replay against worked examples and an exact pure-Python reference."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.comparing import collect_records, values
from tests.rows import epoch, make_table_df, trade, make_df
from tickledger.analytics import holdings
from tickledger.models import silver
from tickledger.operators import replay
from tickledger.operators.replay import replay_holdings
from tickledger.sources.schemas import TRADES

OPENING_POSITIONS_SCHEMA = """account_id bigint, ticker string, shares_held decimal(38,4),
    avg_buy_price decimal(18,4), trades_applied bigint"""


def make_ordered_trades(spark, steps):
    """Build trades one second apart from (ticker, side, quantity, price) tuples."""
    rows = [
        trade(-i, traded_at=epoch(seconds=i))
        | dict(zip(("ticker", "trade_type", "quantity", "price"), step))
        for i, step in enumerate(steps)
    ]
    return silver.valid_trades(silver.trades(make_table_df(spark, TRADES, rows)))


def replay_in_python(steps, opening_positions=()):
    """Return final (shares, cost, trades applied) by ticker and (shares, cost) before each sale."""
    positions = dict(opening_positions)
    pre_sale_states = []
    for ticker, side, quantity, price in steps:
        shares, cost, trades_applied = positions.get(ticker, (0, None, 0))
        if side == "SELL":
            pre_sale_states.append((shares, cost))
            if ticker in positions:
                positions[ticker] = (
                    max(shares - quantity, 0),
                    cost,
                    trades_applied + 1,
                )
            continue
        if ticker not in positions:
            cost = Fraction(price)
        elif cost is not None:
            mean = (shares * cost + quantity * Fraction(price)) / (shares + quantity)
            cost = Fraction(int(abs(mean) * 10_000 + Fraction(1, 2)), 10_000)
            cost = -cost if mean < 0 else cost
        positions[ticker] = (shares + quantity, cost, trades_applied + 1)
    return positions, pre_sale_states


def collect_final_holdings(replayed_df):
    columns = ("shares_held", "avg_buy_price", "trades_applied")
    rows = collect_records(replayed_df.dropna(subset="shares_held"))
    return {row["ticker"]: tuple(row[name] for name in columns) for row in rows}


def generate_random_steps(seed, buy_share):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["HOT"] * 20 + ["AAA", "ZZZ"]),
            "BUY" if rng.random() < buy_share(i) else "SELL",
            rng.randint(1, 50),
            f"{rng.uniform(-5, 300):.4f}",
        )
        for i in range(1200)
    ]


def test_replay_handles_sales_without_position_and_overselling(spark):
    steps = [
        ("AAA", "SELL", 5, "9"),
        ("AAA", "BUY", 1, "10"),
        ("AAA", "BUY", 2, "10.0001"),
        ("AAA", "SELL", 1, "12"),
        ("AAA", "SELL", 7, "9"),
        ("BBB", "SELL", 1, "1"),
    ]
    trades = make_ordered_trades(spark, steps)
    replayed_df = holdings.replay_positions(trades)
    assert collect_final_holdings(replayed_df) == {"AAA": (0, Decimal("10.0001"), 4)}
    assert values(
        holdings.realized_pnl(trades), "status", "shares_uncovered", "realized_pnl"
    ) == [
        ("covered", 0, 2),
        ("no_position", 1, 0),
        ("no_position", 5, 0),
        ("oversold", 5, -2),
    ]


@pytest.mark.parametrize(
    "buy_share",
    [
        pytest.param(lambda i: 0.5, id="often sold out"),
        pytest.param(lambda i: 0.97, id="never forgets its cost"),
        pytest.param(lambda i: i > 900, id="slices of sales before the first purchase"),
        pytest.param(lambda i: not 300 < i < 1000, id="slices of sales in between"),
    ],
)
def test_holding_spanning_multiple_slices_matches_reference(spread, buy_share):
    steps = generate_random_steps(1, buy_share)
    assert (
        collect_final_holdings(replay_holdings(make_ordered_trades(spread, steps)))
        == replay_in_python(steps)[0]
    )


def test_pre_sale_state_matches_reference_across_slices(spread):
    steps = generate_random_steps(2, lambda i: 0.7)
    sales_df = holdings.realized_pnl(make_ordered_trades(spread, steps))
    pre_sale_states = values(sales_df, "traded_at", "shares_before", "cost_before")
    assert [state[1:] for state in pre_sale_states] == replay_in_python(steps)[1]


@pytest.mark.parametrize("cost", [Decimal("3.5"), None])
def test_fractional_opening_position_propagates_across_slices(spread, cost):
    steps = generate_random_steps(3, lambda i: 0.9)
    opening_df = make_df(
        spread, OPENING_POSITIONS_SCHEMA, [(1, "HOT", Decimal("9000.25"), cost, 4)]
    )
    expected, _ = replay_in_python(
        steps, {"HOT": (Fraction("9000.25"), cost and Fraction(cost), 4)}
    )
    assert (
        collect_final_holdings(
            replay_holdings(make_ordered_trades(spread, steps), opening_df)
        )
        == expected
    )


def test_holdings_can_exceed_int64_range(spark):
    steps = [
        ("AAA", "BUY", 2**62, price) for price in ("99999999999999.9999", "1", "2")
    ]
    assert (
        collect_final_holdings(replay_holdings(make_ordered_trades(spark, steps)))
        == replay_in_python(steps)[0]
    )


def test_average_cost_rounds_half_away_from_zero(spark):
    prices = [f"{tick / 10_000:.4f}" for tick in range(-3, 4)]
    pairs = [(first, second) for first in prices for second in prices]
    steps = [
        (f"{first} {second}", "BUY", 1, price)
        for first, second in pairs
        for price in (first, second)
    ]
    assert (
        collect_final_holdings(replay_holdings(make_ordered_trades(spark, steps)))
        == replay_in_python(steps)[0]
    )


def test_hot_key_is_replayed_in_bounded_chunks_in_jvm(spark, monkeypatch, capsys):
    monkeypatch.setattr(replay, "SLICE_STEPS", 256)
    steps = generate_random_steps(4, lambda i: 0.6)
    trades = make_ordered_trades(spark, steps)
    chunks_df = replay._materialize_chunks(replay._build_replay_steps(trades, None))
    assert max(len(row["steps"]) for row in collect_records(chunks_df)) == 256
    replayed_df = replay_holdings(trades)
    assert collect_final_holdings(replayed_df) == replay_in_python(steps)[0]
    replayed_df.explain()
    assert "Arrow" not in capsys.readouterr().out
