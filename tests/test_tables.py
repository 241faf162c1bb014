"""Tests for table appends, merges, registration and compaction, including retries and failures."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, raise_error

from tests.comparing import assert_same_rows, assert_same_table, values
from tests.crashes import BEFORE, CRASH_MESSAGE, inject_crashes
from tests.rows import (
    account,
    at,
    epoch,
    make_table_df,
    snapshot,
    trade,
    make_df,
    write_extract,
)
from tickledger.sources import catalog, compaction, rewriting
from tickledger.sources.append_table import AppendTable
from tickledger.sources.bronze import PointInTimeBronze, BronzeLayer, conform_to_schema
from tickledger.sources.extract import Extract
from tickledger.sources.files import Location
from tickledger.sources.schemas import ACCOUNTS, MARKET_PRICES, TRADES
from tickledger.sources.versioned_table import BucketSpec, VersionedTable

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


@pytest.fixture
def keyed(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "keyed", ["key"], KEY_VALUE_SCHEMA)


def test_retried_batch_appends_only_missing_rows(spark, pairs, tmp_path):
    batch_df = pairs(("a", 1), ("a", 1), ("b", 2), (None, 3))
    table = AppendTable(spark, tmp_path, batch_df.schema, ["key"])
    table.append(pairs(("a", 1), (None, 3)), "cut short")
    table.append(batch_df, "cut short")
    table.append(batch_df, "cut short")
    assert_same_rows(table.read(), batch_df)
    table.append(batch_df, "next")
    assert table.read().count() == 8


def test_merge_inserts_updates_and_deletes(keyed, pairs):
    assert not keyed.exists() and keyed.read().isEmpty()
    keyed.replace(pairs((None, 1), ("gone", 2), ("kept", 3)))
    keyed.merge(pairs((None, 4), ("gone", None), ("new", 5)), delete=isnull("value"))
    keyed.merge(pairs(("new", 6)), "batch")
    keyed.merge(pairs(("new", 7)), "batch")
    assert values(keyed.read(), "key", "value") == [(None, 4), ("kept", 3), ("new", 6)]
    lookup_keys_df = pairs((None, 0), ("gone", 0), ("new", 0), ("unknown", 0))
    assert values(keyed.lookup(lookup_keys_df), "key", "value") == [
        (None, 4),
        ("new", 6),
    ]


def test_failed_write_leaves_table_unchanged(spark, keyed, pairs):
    keyed.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match=CRASH_MESSAGE):
        keyed.replace(
            spark.range(1).select(
                raise_error(CRASH_MESSAGE).cast("string").alias("key")
            )
        )
    keyed.merge(pairs(("b", 2)))
    assert values(keyed.read(), "key") == ["a", "b"]


@pytest.mark.parametrize("buckets", [None, BucketSpec("key", partitions=2)])
def test_only_fold_rewrites_table_and_results_are_unchanged(
    spark, pairs, tmp_path, buckets
):
    table = VersionedTable(spark, tmp_path, ["key"], KEY_VALUE_SCHEMA, buckets)

    def apply_batch(batch_id):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("value").alias("value"))

        return table.absorb(
            pairs(("all", 1), ("all", 1), (batch_id, 1)), sum_by_key, batch_id
        )

    for batch_id in "abc":
        apply_batch(batch_id)
    assert [version.is_full for version in table.versions()] == [True, False, False]
    table.fold()
    assert values(apply_batch("c"), "key", "value") == [("all", 6), ("c", 1)]
    apply_batch("d")
    assert dict(values(table.read(), "key", "value")) == {
        "all": 8,
        **dict.fromkeys("abcd", 1),
    }
    assert [version.is_full for version in table.versions()] == [True, False]
    assert len(table.superseded()) == 3


def test_concurrent_merge_during_fold_takes_precedence(spark, keyed, pairs):
    keyed.replace(pairs(("a", 1), ("b", 1)))
    keyed.merge(pairs(("a", 2)))
    original_write = keyed._write

    def write_after_concurrent_merge(*args):
        VersionedTable(spark, keyed.location.path, ["key"]).merge(pairs(("a", 3)))
        original_write(*args)

    keyed._write = write_after_concurrent_merge
    keyed.fold()
    assert values(keyed.read(), "key", "value") == [("a", 3), ("b", 1)]


def test_registered_versioned_table_reflects_all_writers(spark, keyed, pairs, tmp_path):
    catalog.create_namespace(spark, "named", str(tmp_path))
    keyed.merge(pairs((None, 1), ("gone", 2), ("never", None)), delete=isnull("value"))
    keyed.register("named.pairs")
    other_writer = VersionedTable(spark, keyed.location.path, ["key"])
    other_writer.merge(
        pairs((None, 4), ("gone", None), ("new", 5)), delete=isnull("value")
    )
    other_writer.merge(pairs(("new", 6)))
    assert values(spark.newSession().table("named.pairs"), "key", "value") == [
        (None, 4),
        ("new", 6),
    ]


def test_registered_bronze_tables_include_appended_partitions(spark, tmp_path):
    BronzeLayer(spark, tmp_path).register("appended")
    assert spark.table("appended.market_prices").isEmpty()
    rows = [snapshot("1", ticker=ticker) for ticker in (None, "", "AAA", "it's")]
    BronzeLayer(spark, tmp_path).append(
        MARKET_PRICES, make_table_df(spark, MARKET_PRICES, rows), "later"
    )
    assert values(spark.table("appended.market_prices"), "ticker") == [
        None,
        "",
        "AAA",
        "it's",
    ]


def test_repeated_setup_replaces_tables_and_partitions_by_ticker(spark, tmp_path):
    tickers = [None, "", " AAA", "..", "A/B", "AAA", "aaa", "é", "x" * 300, "é"]
    rows = [snapshot("1", ticker=ticker) for ticker in tickers]
    extract = Extract(spark, write_extract(tmp_path / "in", bronze_market_prices=rows))
    bronze = BronzeLayer(spark, tmp_path / "bronze")
    prices_df = extract.read(MARKET_PRICES)
    bronze.set_up("set_up_twice", extract)
    bronze.append(TRADES, make_table_df(spark, TRADES, [trade(1)]), "in between")
    bronze.set_up("set_up_twice", extract)
    assert values(spark.table("set_up_twice.market_prices"), "ticker") == tickers
    assert spark.table("set_up_twice.trades").isEmpty()
    assert (
        len(list(tmp_path.glob("bronze/bronze_*/ingested_day=2025-03-03/ticker_key=*")))
        == 10
    )
    assert_same_rows(
        Extract(spark, bronze.location.path).read(MARKET_PRICES), prices_df
    )


def test_invalid_extract_path_leaves_bronze_unchanged(spark, tmp_path):
    bronze = BronzeLayer(spark, tmp_path)
    bronze.append(TRADES, make_table_df(spark, TRADES, [trade(1)]), "live")
    with pytest.raises(ValueError, match="its own folder"):
        bronze.set_up("never_set_up", Extract(spark, f"file:{tmp_path}/"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        bronze.set_up("never_set_up", Extract(spark, tmp_path / "mistyped"))
    assert bronze.read(TRADES).count() == 1


def test_conform_to_schema_converts_typed_rows_to_feed_format(spread):
    typed_df = make_df(
        spread,
        "price decimal(18,4), trade_type boolean, traded_at timestamp, fetched_at timestamp",
        [(Decimal("182.45"), True, at(), at())],
    )
    conformed_df = conform_to_schema(typed_df, TRADES)
    assert conformed_df.columns == TRADES.schema.names
    assert values(conformed_df, "price", "trade_type", "traded_at", "ticker") == [
        ("182.4500", "true", epoch(), None)
    ]
    assert values(conform_to_schema(typed_df, MARKET_PRICES), "fetched_at") == [
        at().isoformat()
    ]


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a bronze layer with two daily trade partitions of three files each."""
    bronze = BronzeLayer(spark, tmp_path)
    for hour in range(3):
        rows = [trade(i, _ingested_at=at(days=i % 2, hours=hour)) for i in range(40)]
        bronze.append(TRADES, make_table_df(spark, TRADES, rows + rows), f"hour {hour}")
    return bronze


def test_append_history_and_point_in_time_read(fragmented):
    history_df = fragmented.append_history(TRADES)
    assert values(history_df, "batch", "added_files", "added_rows") == [
        (f"hour {hour}", 2, 80) for hour in range(3)
    ]
    assert PointInTimeBronze(fragmented, at(hours=1)).read(TRADES).count() == 80


def test_compaction_preserves_rows_and_skips_open_partitions(fragmented):
    table = fragmented.table(TRADES)
    report_columns = ("ingested_day", "files_before", "files_after")
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    expected = table.read_with_batches().toArrow()
    assert values(compaction.compact(table, before=tuesday), *report_columns) == [
        (monday, 3, 1)
    ]
    assert values(compaction.compact(table), *report_columns) == [
        (monday, 1, 1),
        (tuesday, 3, 1),
    ]
    assert_same_table(table.read_with_batches().toArrow(), expected)


def test_compaction_splits_large_partition_into_multiple_files(fragmented):
    table = fragmented.table(TRADES)
    target_bytes = 2 * max(values(compaction.get_data_file_stats(table), "bytes"))
    assert values(
        compaction.compact(table, target_bytes=target_bytes), "files_after"
    ) == [2, 2]


def test_compaction_crash_between_moves_loses_no_rows(fragmented, monkeypatch):
    table = fragmented.table(TRADES)
    expected = table.read().toArrow()
    monkeypatch.setattr(
        Location, "move_to", inject_crashes(Location.move_to, [None, BEFORE])
    )
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        compaction.compact(table)
    assert values(compaction.compact(table), "files_after") == [1, 1]
    assert_same_table(table.read().toArrow(), expected)


def test_compaction_aborts_on_concurrent_append(spark, fragmented, monkeypatch):
    original_split = compaction._in_shares

    def split_after_concurrent_append(*args, **kwargs):
        fragmented.append(
            TRADES, make_table_df(spark, TRADES, [trade(99)]), "meanwhile"
        )
        return original_split(*args, **kwargs)

    monkeypatch.setattr(compaction, "_in_shares", split_after_concurrent_append)
    with pytest.raises(rewriting.RewriteError, match="2025-03-03"):
        compaction.compact(fragmented.table(TRADES))
    assert fragmented.read(TRADES).count() == 241


def test_unpartitioned_table_compaction_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    bronze = BronzeLayer(spark, tmp_path)
    for i in range(3):
        bronze.append(
            ACCOUNTS, make_table_df(spark, ACCOUNTS, [account(i)]), f"batch {i}"
        )
    monkeypatch.setattr(
        Location, "move_to", inject_crashes(Location.move_to, [None, BEFORE])
    )
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        compaction.compact(bronze.table(ACCOUNTS))
    report_df = compaction.compact(bronze.table(ACCOUNTS))
    assert values(report_df, "ingested_day", "files_after") == [(None, 1)]
    assert values(bronze.read(ACCOUNTS), "account_id") == [0, 1, 2]
