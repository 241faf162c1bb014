"""Test that streaming results match batch regardless of micro-batch boundaries or restarts."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.ahead import precompute_cases
from tests.comparing import assert_matches_sql, assert_same_table, run_sql, values
from tests.crashes import (
    AFTER,
    BEFORE,
    CRASH_MESSAGE,
    inject_crashes,
    drain_with_restarts,
)
from tests.rows import (
    account,
    add_file,
    at,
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
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import (
    ACCOUNTS,
    MARKET_PRICES,
    POSITIONS,
    TOPIC_MESSAGES,
    TRADES,
)
from tickledger.streaming import sql
from tickledger.streaming.aggregates import AccountUpsert, DailyBars, IngestMonitor
from tickledger.streaming.bronze_ingest import BronzeIngest
from tickledger.streaming.trades import (
    Positions,
    TradeDedup,
    TradeQuoteWindows,
    TradingSessions,
)
from tickledger.streaming.valuation import PortfolioValue, LatestPrices

STATEMENTS = {
    Positions: sql.STREAM_POSITIONS,
    PortfolioValue: sql.STREAM_PORTFOLIO_VALUE,
    TradingSessions: sql.STREAM_TRADING_SESSIONS,
    TradeQuoteWindows: sql.STREAM_TRADE_QUOTE_WINDOWS,
    LatestPrices: sql.STREAM_LATEST_PRICE,
    TradeDedup: sql.STREAM_TRADE_DEDUP,
    AccountUpsert: sql.STREAM_ACCOUNT_UPSERT,
    DailyBars: sql.STREAM_DAILY_OHLCV,
    IngestMonitor: sql.STREAM_INGEST_MONITOR,
}


@pytest.fixture(scope="module")
def after_crashes(request, spread, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("streams")
    extract = Extract(spread, awkward_dir)

    def run_job(job_type):
        static_dfs = (
            [silver.accounts(extract.read(ACCOUNTS))]
            if job_type is PortfolioValue
            else []
        )
        job = job_type(spread, output_dir / job_type.name, *static_dfs)
        job.table.merge = inject_crashes(
            job.table.merge, [BEFORE, None, AFTER, None, BEFORE]
        )
        streams = [extract.stream(table, files_per_batch=1) for table in job.inputs]
        return drain_with_restarts(job, *streams), job.result().toArrow()

    yield from precompute_cases(request, run_job)


@pytest.mark.parametrize("job_type", STATEMENTS)
def test_matches_sql_despite_out_of_order_batches_and_crashes(
    after_crashes, awkward_dir, job_type
):
    crash_count, table = after_crashes(job_type=job_type)
    assert crash_count == 3
    assert_same_table(table, run_sql(STATEMENTS[job_type], awkward_dir))


@pytest.fixture
def inbox(spark, tmp_path):
    return Extract(spark, write_extract(tmp_path / "inbox"))


def deliver(job, inbox, table, rows):
    add_file(inbox.folder, table, rows)
    job.drain(*map(inbox.stream, job.inputs))
    return job.result()


def test_ingestion_is_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    bronze = BronzeLayer(spark, tmp_path)
    job = BronzeIngest(bronze)
    job.write = inject_crashes(job.write, [None, AFTER])
    job.receipts.append = inject_crashes(
        job.receipts.append, [None, None, None, BEFORE]
    )
    message_stream = Extract(spark, awkward_dir).stream(
        TOPIC_MESSAGES, files_per_batch=1
    )

    assert drain_with_restarts(job, message_stream) == 2
    job.write = inject_crashes(job.write, [BEFORE])
    assert (
        drain_with_restarts(job, message_stream) == 0
    ), "finished input was read again"

    assert_matches_sql(job.accounting(), sql.BRONZE_INGEST_STREAM, awkward_dir)
    prices_df = bronze.read(MARKET_PRICES).drop("_ingested_at")
    assert_matches_sql(prices_df, sql.INGEST_PRICE_MESSAGES, awkward_dir)
    assert job.rejected.read().count() == sum(values(job.accounting(), "rejected"))
    assert bronze.append_history(TRADES).count() == 3


def test_graceful_shutdown_flushes_pending_messages(spark, inbox, tmp_path):
    bronze = BronzeLayer(spark, tmp_path / "bronze")
    stop = threading.Event()
    job = BronzeIngest(bronze, tmp_path / "progress", tables=[TRADES])
    add_file(inbox.folder, TOPIC_MESSAGES, [to_message(trade(1))])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.run_until, stop, inbox.stream(TOPIC_MESSAGES), seconds=86_400
        )
        while not (tmp_path / "progress/commits/0").exists() and not future.done():
            time.sleep(0.1)
        # The second message is corrupted on purpose.
        add_file(
            inbox.folder,
            TOPIC_MESSAGES,
            [to_message(trade(2)), message(TRADES.topic, b"\xff{")],
        )
        stop.set()
        future.result()
    assert values(bronze.read(TRADES), "trade_id") == [1, 2]
    assert values(job.rejected.read(), "msg_value", "reason") == [
        (b"\xff{", "invalid_utf8")
    ]


def test_run_until_propagates_query_failure(spark, inbox, tmp_path):
    job = TradeDedup(spark, tmp_path / "out")
    job.write = inject_crashes(job.write, [BEFORE])
    with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
        job.run_until(threading.Event(), inbox.stream(TRADES))


def test_sink_rejects_stream_with_lost_checkpoint(spark, inbox, tmp_path):
    deliver(TradeDedup(spark, tmp_path / "out"), inbox, TRADES, [trade(1)])
    restarted_job = TradeDedup(spark, tmp_path / "out", tmp_path / "new progress")
    with pytest.raises(StreamingQueryException, match="would count twice"):
        restarted_job.drain(inbox.stream(TRADES))
    assert values(restarted_job.result(), "deliveries") == [1]


def test_positions_update_incrementally_and_replay_on_late_trade(
    spark, inbox, tmp_path
):
    job = Positions(spark, tmp_path / "out")

    def apply_trades(*trades):
        positions_df = deliver(job, inbox, TRADES, list(trades))
        return values(positions_df, "shares_held", "avg_buy_price", "trades_applied")

    sale = trade(1, trade_type="SELL", quantity=4, traded_at=epoch(hours=1))
    assert apply_trades(sale, trade(2, price="8", traded_at=epoch(hours=2))) == [
        (10, 8, 1)
    ]
    assert apply_trades(trade(3, price="10", traded_at=epoch(hours=3)), sale) == [
        (20, 9, 2)
    ]
    assert apply_trades(trade(4, price="4")) == [(26, Decimal("7.8462"), 4)]


def test_extreme_quantity_does_not_block_later_batches(spark, inbox, tmp_path):
    job = Positions(spark, tmp_path / "out")
    deliver(job, inbox, TRADES, [trade(1, quantity=2**62)])
    positions_df = deliver(job, inbox, TRADES, [trade(2, traded_at=epoch(hours=1))])
    assert values(positions_df, "shares_held", "trades_applied") == [(2**62 + 10, 2)]


def test_late_trade_merges_two_sessions(spark, inbox, tmp_path):
    job = TradingSessions(spark, tmp_path / "out")
    columns = ("session_start", "trade_count")
    separate_df = deliver(
        job, inbox, TRADES, [trade(1), trade(2, traded_at=epoch(minutes=60))]
    )
    assert values(separate_df, *columns) == [(at(), 1), (at(minutes=60), 1)]
    merged_df = deliver(job, inbox, TRADES, [trade(3, traded_at=epoch(minutes=30))])
    assert values(merged_df, *columns) == [(at(), 3)]


def test_portfolio_value_is_inserted_when_priced_and_deleted_when_closed(
    spark, inbox, tmp_path
):
    accounts_df = silver.accounts(make_table_df(spark, ACCOUNTS, [account(1)]))
    job = PortfolioValue(spark, tmp_path / "out", accounts_df)
    closed_position = position(1, shares_held="0", last_updated=epoch(hours=1))
    assert deliver(job, inbox, POSITIONS, [position(1)]).isEmpty()
    assert values(
        deliver(job, inbox, MARKET_PRICES, [snapshot("7")]), "total_market_value"
    ) == [70]
    assert deliver(job, inbox, POSITIONS, [closed_position]).isEmpty()


def test_daily_bars_include_arbitrarily_late_snapshots(spark, inbox, tmp_path):
    job = DailyBars(spark, tmp_path / "out")
    deliver(job, inbox, MARKET_PRICES, [snapshot("1"), snapshot("2", at(days=900))])
    bars_df = deliver(job, inbox, MARKET_PRICES, [snapshot("3")])
    assert values(bars_df, "day_close", "snapshot_count") == [(2, 1), (3, 2)]


def test_micro_batch_reads_only_affected_partitions(spark, inbox, tmp_path):
    job = Positions(spark, tmp_path / "out")
    history = [
        trade(i * 5000, account_id=i, traded_at=epoch(hours=1)) for i in range(12)
    ]
    new = trade(1, account_id=0, traded_at=epoch(hours=2))
    late = trade(2, account_id=3, price="7")
    deliver(job, inbox, TRADES, history)

    # Temporarily corrupt all unaffected partitions so the batch fails if it reads them.
    batch_df = make_table_df(spark, TRADES, [new, history[7], late])
    backups = {}
    for table in job.tables:
        affected_partitions = values(
            batch_df, table.buckets.bucket() % table.buckets.partitions
        )
        for file in Path(table.location.path).glob("*/_partition=*/*.parquet"):
            if int(file.parent.name.partition("=")[2]) not in affected_partitions:
                backups[file] = file.read_bytes()
                file.write_bytes(b"unreadable")
    deliver(job, inbox, TRADES, [new, history[7], late])
    for file, content in backups.items():
        file.write_bytes(content)

    assert len(backups) > 20
    assert all(
        [v.is_full for v in table.versions()] == [True, False] for table in job.tables
    )
    updated = job.result().where("trades_applied > 1")
    assert values(updated, "account_id", "shares_held", "avg_buy_price") == [
        (0, 20, 5),
        (3, 20, 6),
    ]
