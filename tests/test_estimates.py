"""Check sketches and solved growth rates against exact results, on enough rows to make the sketches lossy."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    lit,
    pmod,
    sqrt,
    timestamp_micros,
    when,
    xxhash64,
)

from tests.comparing import collect_records, values
from tests.rows import at, epoch, position, snapshot, trade, write_extract
from tickledger.analytics import queries, sketches
from tickledger.functions.money import PRICE
from tickledger.functions.utc import utc_monday
from tickledger.models import gold, silver
from tickledger.models.views import Models
from tickledger.quality.queries import approx_ingest_lag


@pytest.fixture(scope="module")
def many_trades(spread):
    """Generate skewed trades: a third each from one account, a few hundred accounts, and single-trade accounts."""
    row_id = col("id")
    noise = pmod(xxhash64(row_id), lit(100_000))
    account_id = (
        when(row_id % 3 == 0, -7)
        .when(row_id % 3 == 1, floor(sqrt(noise)))
        .otherwise(row_id + 999)
    )
    return spread.range(300_000, numPartitions=5).select(
        when(row_id % 1000 > 0, account_id).alias("account_id"),
        when(row_id % 10 > 1, "A:A").when(row_id % 10 == 1, "").alias("ticker"),
        when(row_id % 7 > 0, "BUY").otherwise("SELL").alias("trade_type"),
        (row_id % 50).alias("quantity"),
        (noise / 1000).cast(PRICE).alias("price"),
        timestamp_micros(epoch() + noise * 20_000_000).alias("traded_at"),
    )


def assert_is_quantile(estimate, sorted_values, quantile):
    tolerance = 0.001 * len(sorted_values) + 1
    target_rank = quantile * len(sorted_values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate does not occur"
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_active_account_estimates_are_within_five_percent(many_trades):
    non_null_df = many_trades.dropna(subset=["account_id", "ticker"])
    exact_df = (
        non_null_df.rollup("ticker", utc_monday("traded_at").alias("week"))
        .agg(
            F.count("*").alias("trades"), count_distinct("account_id").alias("accounts")
        )
        .dropna(subset="ticker")
    )
    approx_df = sketches.active_accounts(many_trades)
    row_pairs = zip(
        values(approx_df, *approx_df.columns),
        values(exact_df, *exact_df.columns),
        strict=True,
    )
    for actual, expected in row_pairs:
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05)


def test_trade_value_quantiles_are_within_rank_error_bound(many_trades):
    valid_df = silver.valid_trades(many_trades)
    groups = defaultdict(list)
    for row in collect_records(
        valid_df.select("ticker", "trade_type", gold.trade_value().alias("value"))
    ):
        groups[row["ticker"], row["trade_type"]].append(row["value"])
    estimates = collect_records(sketches.estimate_trade_value_quantiles(valid_df))
    assert len(estimates) == len(groups) == 4
    for row in estimates:
        sorted_values = sorted(groups[row["ticker"], row["trade_type"]])
        assert (row["trade_count"], row["max_value"]) == (
            len(sorted_values),
            sorted_values[-1],
        )
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"p{percentile}"], sorted_values, percentile / 100)


def test_heavy_hitters_include_frequent_and_exclude_infrequent_traders(many_trades):
    grouped = many_trades.dropna(subset=["account_id", "ticker"]).groupBy(
        "account_id", "ticker"
    )
    exact_counts = {
        (row["account_id"], row["ticker"]): row["count"]
        for row in collect_records(grouped.count())
    }
    total = sum(exact_counts.values())
    results = collect_records(sketches.find_heavy_hitters(many_trades))
    heavy_hitters = {
        pair for pair, count in exact_counts.items() if count >= 0.001 * total
    }
    assert len(heavy_hitters) > 100 and heavy_hitters <= {
        (row["account_id"], row["ticker"]) for row in results
    }
    for row in results:
        count = exact_counts[row["account_id"], row["ticker"]]
        assert count >= 0.0008 * total and row["total_trades"] == total
        assert abs(row["approx_trades"] - count) <= 0.0002 * total


def test_ingest_lag_excludes_cdc_snapshots_deletes_and_unknown_timestamps(
    spread, tmp_path
):
    lag_seconds = [*range(-5, 300), 3600, 3601]
    trades = [
        trade(1, traded_at=epoch(seconds=-lag), _cdc_op=None) for lag in lag_seconds
    ]
    trades += [trade(2, _cdc_op="r"), trade(3, _cdc_op="d"), trade(4, traded_at=None)]
    extract_dir = write_extract(
        tmp_path,
        files=3,
        bronze_trades=trades,
        bronze_positions=[position(1, last_updated=None)],
        bronze_market_prices=[
            snapshot(None, at(days=-1)),
            snapshot("1", fetched_at="soon"),
        ],
    )
    price_stats, trade_stats = collect_records(
        approx_ingest_lag(spread, extract_dir).orderBy("table_name")
    )
    assert (price_stats["row_count"], price_stats["p50_lag_us"]) == (1, 86_400_000_000)
    assert (trade_stats["row_count"], trade_stats["late_rows"]) == (len(lag_seconds), 1)
    assert (trade_stats["ingested_day"], trade_stats["max_lag_us"]) == (
        at().date(),
        3_601_000_000,
    )
    for percentile in (50, 99):
        assert_is_quantile(
            trade_stats[f"p{percentile}_lag_us"] / 1e6, lag_seconds, percentile / 100
        )


def assert_growth_solves_each_account(spark, extract_dir):
    models = Models.of_extract(spark, extract_dir)
    snapshots = values(models.silver_market_prices, *silver.SNAPSHOT_ORDER, "ticker")
    latest_prices = {ticker: close for *_, close, ticker in snapshots}
    purchases = [
        row
        for row in collect_records(models.valid_trades)
        if row["trade_type"] == "BUY"
        and row["price"] > 0
        and latest_prices.get(row["ticker"], 0) > 0
    ]
    valuation_date = max(
        snapshots[-1][0], *(row["traded_at"] for row in purchases)
    ).date()
    results = collect_records(queries.money_weighted_return(spark, extract_dir))
    buyer_ids = {row["account_id"] for row in purchases}
    assert sorted(row["account_id"] for row in results) == sorted(buyer_ids)
    for result in results:
        account_purchases = [
            row for row in purchases if row["account_id"] == result["account_id"]
        ]
        holding_days = [
            (valuation_date - row["traded_at"].date()).days + 1
            for row in account_purchases
        ]
        costs = [row["quantity"] * row["price"] for row in account_purchases]
        current_value = sum(
            row["quantity"] * latest_prices[row["ticker"]] for row in account_purchases
        )
        compounded = sum(
            float(cost) * result["daily_growth"] ** days
            for cost, days in zip(costs, holding_days)
        )
        assert (result["purchase_count"], result["total_cost"]) == (
            len(account_purchases),
            sum(costs),
        )
        assert result["current_value"] == current_value and math.isclose(
            compounded, current_value, rel_tol=1e-8
        )


def test_growth_rate_compounds_purchases_to_current_value(spark, awkward_dir):
    assert_growth_solves_each_account(spark, awkward_dir)


def test_growth_rate_converges_for_extreme_gains_and_losses(spark, tmp_path):
    rng = random.Random(1)
    trades = [
        trade(
            trade_id,
            account_id=trade_id % 40,
            price=rng.choice(["0.0001", "5", "5", "99999999"]),
            traded_at=epoch(days=rng.choice([3, 0, -1, -20_000])),
        )
        for trade_id in range(70)
    ]
    extract_dir = write_extract(
        tmp_path, bronze_trades=trades, bronze_market_prices=[snapshot("5")]
    )
    assert_growth_solves_each_account(spark, extract_dir)
