"""Test the reports, warnings and errors produced by the data quality checks."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import values
from tests.rows import account, at, make_table_df, position, trade, write_extract
from tickledger.quality import bronze, delivery, validation
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import TRADES


@pytest.fixture
def extract(spark, tmp_path):
    return lambda **tables: Extract(spark, write_extract(tmp_path / "in", **tables))


def test_non_empty_check_reports_empty_tables(extract):
    sizes_df = bronze.table_sizes(
        extract(bronze_trades=[trade(1)], bronze_accounts=[account(1)])
    )
    with pytest.raises(bronze.EmptyTablesError) as exc_info:
        bronze.require_non_empty_tables(sizes_df)
    assert exc_info.value.tables == ["bronze_market_prices", "bronze_positions"]


def test_table_is_stale_only_beyond_freshness_threshold(extract, caplog):
    tables = extract(
        bronze_trades=[trade(1)],
        bronze_positions=[position(1, _ingested_at=at(microseconds=-1))],
    )
    report_df = bronze.build_freshness_report(
        bronze.table_sizes(tables), as_of=at(seconds=60)
    )
    assert values(report_df, "age_seconds", "status")[1:] == [
        (None, "empty"),
        (60.0, "fresh"),
        (60.000001, "stale"),
    ]
    bronze.warn_if_stale(report_df)
    assert caplog.messages == ["bronze_positions has had no new rows for 60 seconds"]


def test_validation_continues_after_corrupt_table_and_missing_column(
    extract, tmp_path, caplog
):
    tables = extract(
        bronze_trades=[trade(i, _ingested_at=at(minutes=i)) for i in range(5)]
    )
    # This file is corrupted on purpose.
    (tmp_path / "in/bronze_positions.parquet/part-0.parquet").write_bytes(
        b"no Parquet file"
    )
    accounts_path = tmp_path / "in/bronze_accounts.parquet/part-0.parquet"
    pq.write_table(pa.table({"account_id": [None, 1]}), accounts_path)
    with caplog.at_level(logging.INFO, "tickledger"):
        report_df = validation.validate(tables)
    assert report_df.count() == 25
    assert set(values(report_df, "table_name", "status")) == {
        ("bronze_trades", "ok"),
        ("bronze_positions", "error"),
        ("bronze_accounts", "nulls"),
        ("bronze_accounts", "missing"),
        ("bronze_market_prices", "empty"),
    }
    assert "column 6: price string" in caplog.text and "flushes: 5" in caplog.text
    assert "flush 3 at 2025-03-03T15:02:30+00:00: 1 rows" in caplog.text


def test_sample_returns_three_rows_without_kafka_metadata(spark):
    sample_df = validation.sample_rows(
        make_table_df(spark, TRADES, [trade(i) for i in range(5)])
    )
    assert sample_df.count() == 3
    assert sample_df.columns == [*TRADES.payload.names, "_ingested_at", "_cdc_op"]


def test_strict_quarantine_raises_on_unparseable_value(extract, tmp_path):
    invalid = trade(1, price="12,5")
    tables = extract(
        bronze_trades=[invalid, invalid, trade(2, price=" 1e2 "), trade(3, price=None)]
    )
    quarantined_df = bronze.quarantine_unparseable(tables, tmp_path / "out")
    assert values(quarantined_df, "raw_value", "copies") == [("12,5", 2)]
    with pytest.raises(bronze.UnparseableValuesError):
        bronze.quarantine_unparseable(tables, tmp_path / "out", strict=True)


def test_offset_audit_detects_gaps_within_and_across_bitmap_words_and_blocks(extract):
    offsets = [-2, 0, 0, 1, 5, 62, 63, 64, 127, 2**24 - 1, 2**24, 2**40]
    tables = extract(
        bronze_trades=[trade(1, _kafka_offset=offset) for offset in offsets]
    )
    columns = ("redelivered_rows", "gap_count", "longest_gap", "missing_offsets")
    assert values(delivery.audit_offsets(tables), *columns) == [
        (1, 6, 2**40 - 2**24 - 1, 2**40 - 8)
    ]
