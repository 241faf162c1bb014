"""Column-level data tests run on the silver and gold models during every refresh."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from tickledger.operators.changes import union_all
from tickledger.quality.integrity import unaccepted_values

log = logging.getLogger(__name__)

# Columns covered by the not-null and uniqueness tests, by model.
NOT_NULL_COLUMNS = {
    "silver_trades": (
        "trade_id",
        "account_id",
        "ticker",
        "trade_type",
        "price",
        "traded_at",
    ),
    "silver_positions": (
        "position_id",
        "account_id",
        "ticker",
        "shares_held",
        "avg_buy_price",
    ),
    "silver_accounts": ("account_id", "email"),
    "silver_market_prices": ("ticker", "close_price", "fetched_at"),
    "gold_portfolio_summary": ("account_id", "ticker", "current_price"),
    "gold_trading_activity": ("account_id", "ticker"),
    "gold_price_analytics": ("ticker", "price_date"),
    "gold_account_performance": ("account_id",),
}
UNIQUE_COLUMNS = {
    "silver_trades": ("trade_id",),
    "silver_accounts": ("account_id", "email"),
    "gold_account_performance": ("account_id",),
}


def run_tests(models: Mapping[str, DataFrame], watchlist: DataFrame) -> DataFrame:
    """Run all tests, even if some fail, and return one row per test with its `failures` count."""
    results = [
        _check_not_null(models[model], model, names)
        for model, names in NOT_NULL_COLUMNS.items()
    ]
    results += [
        _check_unique(models[model], model, name)
        for model in UNIQUE_COLUMNS
        for name in UNIQUE_COLUMNS[model]
    ]
    results.append(_check_accepted_values(models["silver_trades"], watchlist))
    return union_all(results).withColumn("passed", col("failures") == 0)


def all_passed(report: DataFrame) -> bool:
    """Return whether all tests in `report` passed, logging an error for each failed test."""
    failed_tests = sorted(report.where(~col("passed")).collect())
    for model, column_name, test_name, failures, _ in failed_tests:
        log.error(
            "%s.%s fails %s with %d findings", model, column_name, test_name, failures
        )
    return not failed_tests


def _build_test_results(
    df: DataFrame, model: str, test_name: str, failure_counts: Mapping[str, Column]
) -> DataFrame:
    counts_df = df.agg(*(count.alias(name) for name, count in failure_counts.items()))
    return counts_df.unpivot(
        [], list(failure_counts), "column_name", "failures"
    ).select(
        lit(model).alias("model"),
        "column_name",
        lit(test_name).alias("test_name"),
        "failures",
    )


def _check_not_null(
    df: DataFrame, model: str, column_names: Sequence[str]
) -> DataFrame:
    return _build_test_results(
        df, model, "not_null", {name: count_if(isnull(name)) for name in column_names}
    )


def _check_unique(df: DataFrame, model: str, column_name: str) -> DataFrame:
    duplicates = df.groupBy(column_name).count().where(col("count") > 1)
    return _build_test_results(
        duplicates, model, "unique", {column_name: F.count(column_name)}
    )


def _check_accepted_values(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    failure_counts = {
        name: count_if(col("column_name") == name) for name in ("ticker", "trade_type")
    }
    invalid_values = unaccepted_values(trades, watchlist)
    return _build_test_results(
        invalid_values, "silver_trades", "accepted_values", failure_counts
    )
