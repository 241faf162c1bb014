"""Test physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from tickledger.analytics import queries, trading
from tickledger.ingest.messages import to_bronze_rows
from tickledger.models import gold, silver
from tickledger.models.views import Models
from tickledger.quality.losses import reconcile_row_counts
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import BRONZE_TABLES, POSITIONS, TOPIC_MESSAGES


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_latest_prices_push_down_filters_prune_columns_and_cast_once(
    spark, sample_dir, capsys
):
    prices_df = Models.of_extract(spark, sample_dir).silver_market_prices
    plan = get_physical_plan(
        gold.latest_prices(prices_df.where(col("ticker") == "AAA")), capsys
    )
    assert "EqualTo(ticker,AAA)" in plan
    assert "open_price" not in plan and "volume" not in plan
    assert len(re.findall(r"try_cast\(close_price", plan)) == 1


def test_trades_are_partially_deduplicated_before_single_shuffle(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(Models.of_extract(spark, sample_dir).silver_trades, capsys)
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample_dir, capsys):
    decoded_df = to_bronze_rows(
        Extract(spark, sample_dir).read(TOPIC_MESSAGES), POSITIONS
    )
    plan = get_physical_plan(silver.get_position_versions(decoded_df), capsys)
    assert plan.count("from_json(StructField") == 1
    assert f"EqualTo(topic,{POSITIONS.topic})" in plan and "Exchange" not in plan


def test_ranks_and_running_totals_avoid_single_partition(spread, sample_dir, capsys):
    models = Models.of_extract(spread, sample_dir)
    for df in (
        models.gold_trading_activity,
        trading.running_spend(models.silver_trades),
    ):
        plan = get_physical_plan(df, capsys)
        assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_row_count_reconciliation_scans_each_table_once(spark, sample_dir, capsys):
    plan = get_physical_plan(reconcile_row_counts(Extract(spark, sample_dir)), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == len(
        BRONZE_TABLES
    )


@pytest.mark.parametrize(
    "query", [queries.daily_portfolio_value, queries.portfolio_value_at_risk]
)
def test_exploded_daily_holdings_are_not_shuffled_even_without_broadcast(
    spread, sample_dir, capsys, query
):
    plan = get_physical_plan(query(spread, sample_dir), capsys)
    assert re.search(r"Keys \[2\]: \[account_id#\d+L, price_date", plan)
    assert not re.search(r"hashpartitioning\(account_id#\d+L, price_date", plan)
