"""Tests for bronze quarantine replay, purges and append history, including crash recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import values
from tests.crashes import BEFORE, CRASH_MESSAGE, inject_crashes
from tests.rows import (
    account,
    at,
    make_table_df,
    message,
    repair,
    to_message,
    snapshot,
    trade,
    write_extract,
)
from tickledger.plans.purge import purge_closed_accounts, purged_accounts
from tickledger.plans.repairs import QuarantineReplay
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.compaction import compact
from tickledger.sources.files import Location
from tickledger.sources.schemas import ACCOUNTS, MESSAGE_REPAIRS, TOPIC_MESSAGES, TRADES
from tickledger.streaming.bronze_ingest import BronzeIngest, BronzeIngestWithHistory
from tickledger.streaming.queries import bronze_append_history


def test_first_valid_repair_is_replayed_exactly_once_despite_crash(spark, tmp_path):
    # Two of the messages are intentionally truncated.
    valid = to_message(trade(1))
    repairable = message(TRADES.topic, b"{")
    unrepairable = message(TRADES.topic, b"[")
    ingest = BronzeIngest(BronzeLayer(spark, tmp_path))
    ingest.write(
        ingest.prepare(
            make_table_df(spark, TOPIC_MESSAGES, [valid, repairable, unrepairable])
        ),
        "first",
    )
    repairs = [
        repair(1, valid, to_message(trade(5))),
        repair(2, repairable, to_message(trade(6)), repaired_at=at(days=31)),
        repair(3, repairable, unrepairable),
        repair(4, repairable, to_message(trade(7))),
        repair(5, repairable, unrepairable),
        repair(6, unrepairable, message(TRADES.topic, None)),
        repair(7, unrepairable, to_message(trade(8)), topic=TRADES.topic.upper()),
    ]
    job = QuarantineReplay(spark, tmp_path, ingest.rejected.location.path)
    job.resolved.merge = inject_crashes(job.resolved.merge, [BEFORE])
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        job.replay(make_table_df(spark, MESSAGE_REPAIRS, repairs))
    job.replay(
        make_table_df(
            spark,
            MESSAGE_REPAIRS,
            [*repairs, repair(8, repairable, to_message(trade(9)))],
        )
    )

    assert [
        row[1:] for row in values(job.report(), "repair_id", "outcome", "trade_id")
    ] == [
        ("in_bronze", None),
        ("in_bronze", None),
        ("still_rejected", None),
        ("replayed", 7),
        ("in_bronze", None),
        ("still_rejected", None),
        ("not_quarantined", None),
        ("in_bronze", None),
    ]
    stored_trades = values(ingest.bronze.read(TRADES), "trade_id", "_kafka_offset")
    assert stored_trades == [
        (1, valid["kafka_offset"]),
        (7, repairable["kafka_offset"]),
    ]
    assert values(job.unresolved(), "msg_value") == [b"["]


def test_purge_resumes_after_crash_and_skips_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    bronze = BronzeLayer(spark, tmp_path)
    accounts_by_day = {0: [1, 2, 2, None], 1: [1], 2: [2, 9]}
    trades = [
        trade(0, account_id=account_id, _ingested_at=at(days=day))
        for day in accounts_by_day
        for account_id in accounts_by_day[day]
    ]
    accounts = [
        account(1),
        account(1, _cdc_op="d"),
        account(2),
        account(None, _cdc_op="d"),
    ]
    bronze.append(TRADES, make_table_df(spark, TRADES, trades), "first")
    bronze.append(ACCOUNTS, make_table_df(spark, ACCOUNTS, accounts), "first")
    bronze.register("purged")
    unaffected_files = list(
        tmp_path.glob("bronze_trades.parquet/ingested_day=2025-03-05/*.parquet")
    )

    monkeypatch.setattr(
        Location, "move_to", inject_crashes(Location.move_to, [None, None, BEFORE])
    )
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        purge_closed_accounts(bronze)
    bronze.append(
        TRADES,
        make_table_df(spark, TRADES, [trade(5, _ingested_at=at(days=3))]),
        "late",
    )
    report_df = purge_closed_accounts(bronze).where("accounts_purged > 0")

    assert values(report_df, "ingested_day", "rows_before", "rows_after") == [
        (date(2025, 3, 6), 1, 0)
    ]
    assert values(spark.table("purged.trades"), "account_id") == [None, 2, 2, 2, 9]
    assert values(spark.table("purged.accounts"), "account_id") == [None, 2]
    assert values(purged_accounts(bronze).read(), "account_id") == [1]
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    for file in tmp_path.glob("bronze_*/**/part-*.parquet"):
        assert 1 not in pq.ParquetFile(file).read()["account_id"].to_pylist()


def test_append_history_supports_time_travel_after_retries_and_compaction(
    spark, tmp_path
):
    job = BronzeIngestWithHistory(BronzeLayer(spark, tmp_path), stamp_log_time=True)
    batches = {
        "b": [to_message(trade(1)), to_message(trade(2))],
        "a": [to_message(trade(3))],
    }
    for batch_id in "baa":
        job.write(
            job.prepare(make_table_df(spark, TOPIC_MESSAGES, batches[batch_id])),
            batch_id,
        )
    compact(job.bronze.table(TRADES))
    entries = values(
        job.history.read(), "append_no", "batch", "added_files", "added_rows"
    )
    assert entries == [(1, "b", 1, 2), (2, "a", 1, 1)]
    assert values(job.history.as_of(TRADES, 1), "trade_id") == [1, 2]


def test_daily_batch_appends_only_to_tables_with_valid_messages(spark, tmp_path):
    # Midnight is nine hours after START. The account message is intentionally truncated.
    messages = [
        to_message(trade(1), kafka_ts=at(hours=9, microseconds=-1)),
        to_message(trade(1), kafka_ts=at(hours=9)),
        to_message(trade(2), kafka_ts=at(hours=10)),
        to_message(snapshot("1"), kafka_ts=at(hours=10)),
        to_message(snapshot("1", ticker="BBB"), kafka_ts=at(hours=10)),
        message(ACCOUNTS.topic, b"{"),
    ]
    history_df = bronze_append_history(
        spark, write_extract(tmp_path, topic_messages=messages)
    )
    assert values(history_df, *history_df.columns) == [
        ("market_prices", 1, date(2025, 3, 4), "append", 2, 2, 2),
        ("trades", 1, date(2025, 3, 3), "append", 1, 1, 1),
        ("trades", 2, date(2025, 3, 4), "append", 2, 1, 3),
    ]
