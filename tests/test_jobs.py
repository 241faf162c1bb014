"""Tests for idempotency, late-arriving data and crash recovery in the refresh, merge and booking jobs."""

from decimal import Decimal

import pytest

from tests.ahead import precompute_cases
from tests.comparing import assert_matches_sql, assert_same_table, run_sql, values
from tests.crashes import BEFORE, CRASH_MESSAGE, inject_crashes
from tests.rows import (
    account,
    at,
    envelope,
    epoch,
    make_table_df,
    message,
    position,
    to_message,
    snapshot,
    trade,
    write_extract,
)
from tickledger.models import silver
from tickledger.models.sql import GOLD_PRICE_ANALYTICS
from tickledger.models.warehouse import Warehouse
from tickledger.plans import merges, queries, refresh, sql
from tickledger.plans.booking import TradeBook
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import (
    ACCOUNTS,
    CHANGE_ENVELOPES,
    MARKET_PRICES,
    POSITIONS,
    TRADES,
    WATCHLIST,
)

STATEMENTS = {
    queries.log_to_gold_run: sql.LOG_TO_GOLD_RUN,
    queries.hourly_model_refresh: sql.HOURLY_MODEL_REFRESH,
    queries.silver_trades_merge: sql.SILVER_TRADES_MERGE,
    queries.cdc_replica_merge: sql.CDC_REPLICA_MERGE,
    queries.trade_booking_upsert: sql.TRADE_BOOKING_UPSERT,
}


@pytest.fixture(scope="module")
def second_run(request, spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("twice")

    def run_twice(job):
        job(spark, awkward_dir, str(output_dir / job.__name__))
        return job(spark, awkward_dir, str(output_dir / job.__name__)).toArrow()

    yield from precompute_cases(request, run_twice)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_is_idempotent(second_run, awkward_dir, job):
    assert_same_table(second_run(job=job), run_sql(STATEMENTS[job], awkward_dir))


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    assert not queries.price_analytics_backfill(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert queries.price_analytics_backfill(spark, awkward_dir, str(tmp_path)).isEmpty()
    table = Warehouse(spark, tmp_path).table("gold_price_analytics")
    assert_matches_sql(table.read(), GOLD_PRICE_ANALYTICS, awkward_dir)


def test_empty_bronze_table_aborts_full_refresh_before_building_models(
    spark, tmp_path, caplog
):
    tables = {"bronze_trades": [trade(1)], "bronze_accounts": [account(1)]}
    extract = Extract(spark, write_extract(tmp_path / "in", **tables))
    report_df, passed = refresh.run_full_refresh(
        extract, extract.read(WATCHLIST), str(tmp_path / "out")
    )
    assert not passed and not (tmp_path / "out/silver").exists()
    assert (
        values(report_df, "status") == ["empty"] * 2 + ["fresh"] * 2 + ["skipped"] * 8
    )
    assert "No rows in bronze_market_prices, bronze_positions" in caplog.text


def test_late_arriving_stale_version_does_not_reopen_position(spark, tmp_path):
    job = merges.PositionMerge(Warehouse(spark, tmp_path).table("silver_positions"))
    history_df = make_table_df(
        spark, POSITIONS, [position(1), position(2, ticker="BBB")]
    )
    closing_update = position(1, shares_held="0", last_updated=epoch(hours=2))
    late_update = position(1, shares_held="7", last_updated=epoch(hours=1))
    for update in (closing_update, late_update):
        job.start(history_df)
        job.merge(make_table_df(spark, POSITIONS, [update]))
        assert values(job.table.read(), "ticker") == ["BBB"]


def test_stale_change_in_later_merge_does_not_undo_delete(spark, tmp_path):
    replica = merges.AccountReplica(spark, tmp_path)
    replica.start(
        silver.accounts(make_table_df(spark, ACCOUNTS, [account(1), account(2)]))
    )
    # The second envelope is intentionally truncated.
    first_batch = [
        envelope("d", account(1), lsn=9),
        message(ACCOUNTS.topic, b'{"op": "c"'),
    ]
    second_batch = [envelope("u", account(1), lsn=8), envelope("c", account(3), lsn=1)]
    for changes in (first_batch, second_batch):
        replica.merge(make_table_df(spark, CHANGE_ENVELOPES, changes))
    assert values(replica.table.read(), "account_id", "last_op") == [
        (2, None),
        (3, "c"),
    ]
    assert values(replica.invalid.read(), "reason") == ["invalid_json"]


def test_ledger_and_positions_are_consistent_after_crash_between_writes(
    spark, tmp_path
):
    def make_trades(*rows):
        return silver.trades(make_table_df(spark, TRADES, list(rows)))

    book = TradeBook(spark, tmp_path)
    settled_df = make_trades(trade(1))
    book.open(silver.positions(make_table_df(spark, POSITIONS, [position(1)])))
    book.positions.merge = inject_crashes(book.positions.merge, [BEFORE])
    buy = trade(2, price="6")
    sell_without_position = trade(3, ticker="BBB", trade_type="SELL")
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        book.book(
            make_trades(trade(1), buy, sell_without_position, trade(4, quantity=0)),
            settled_df,
        )
    book.book(make_trades(buy, trade(5, trade_type="SELL", quantity=1)), settled_df)

    assert values(book.ledger.read(), "trade_id") == [2, 3, 5]
    assert values(book.invalid.read(), "trade_id") == [4]
    positions = values(
        book.positions.read(), "shares_held", "avg_buy_price", "trades_applied"
    )
    assert positions == [(19, Decimal("5.5"), 2)]


def test_booking_continues_after_extremely_large_purchase(spark, tmp_path):
    book = TradeBook(spark, tmp_path)
    empty_df = silver.trades(make_table_df(spark, TRADES, []))
    book.open(silver.positions(make_table_df(spark, POSITIONS, [])))
    for row in (trade(1, quantity=10**15), trade(2, quantity=10**15, price="6")):
        book.book(silver.trades(make_table_df(spark, TRADES, [row])), empty_df)
    positions = values(book.positions.read(), "shares_held", "avg_buy_price")
    assert positions == [(2 * 10**15, Decimal("5.5"))]


def test_backfill_includes_snapshots_with_equal_or_older_ingest_time(spark, tmp_path):
    job = merges.PriceAnalyticsBackfill(
        Warehouse(spark, tmp_path).table("gold_price_analytics")
    )
    rows = [snapshot("1"), snapshot("2", _ingested_at=at(days=2))]
    job.start(make_table_df(spark, MARKET_PRICES, rows), through=at())
    job.merge(make_table_df(spark, MARKET_PRICES, rows))
    rows += [
        snapshot("9", _ingested_at=at(days=2)),
        snapshot("3", _ingested_at=at(days=-1)),
    ]
    job.counted.replace = inject_crashes(job.counted.replace, [BEFORE])
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        job.merge(make_table_df(spark, MARKET_PRICES, rows))
    job.merge(make_table_df(spark, MARKET_PRICES, rows))
    assert values(job.table.read(), "day_close", "snapshot_count") == [(9, 4)]


def test_merge_action_is_preserved_after_compaction_and_empty_merge(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path / "in", bronze_trades=[trade(1)], topic_messages=[to_message(trade(2))]
    )
    queries.silver_trades_merge(spark, extract_dir, str(tmp_path))
    table = Warehouse(spark, tmp_path).table("silver_trades")
    table.fold()
    rerun_df = queries.silver_trades_merge(spark, extract_dir, str(tmp_path))
    assert values(rerun_df, "trade_id", "merge_action") == [
        (1, "kept"),
        (2, "inserted"),
    ]
    assert len(table.versions()) == 1
