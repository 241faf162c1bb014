"""Tests for decoding messages and CDC envelopes and publishing quotes. Malformed input is synthetic."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, values
from tests.rows import (
    QUOTE_FRAMES,
    at,
    envelope,
    make_table_df,
    message,
    payload,
    quote_bar,
    trade,
)
from tickledger.functions.payloads import parse_json_fields
from tickledger.ingest import envelopes, messages, price_events
from tickledger.ingest.publishing import QuoteTables
from tickledger.models import silver
from tickledger.models.views import Models
from tickledger.sources.schemas import (
    CHANGE_ENVELOPES,
    MARKET_PRICES,
    TOPIC_MESSAGES,
    TRADES,
)


def decode_snapshots(events_df):
    fields = parse_json_fields(col("msg_value"), MARKET_PRICES.payload).alias("fields")
    return silver.cast_columns(
        events_df.select(fields).select("fields.*"), MARKET_PRICES
    )


def test_last_operation_header_takes_precedence(spark):
    headers = [(), (b"c", b"u"), (b"c", None), (b"\xff", b"d"), (b"c", b"\xff")]
    raw_messages = [
        message(TRADES.topic, {"trade_id": i}, *ops) for i, ops in enumerate(headers)
    ]
    raw_messages += [
        message(TRADES.topic, None, b"\xff"),
        message("brokerage.heartbeat", b"ping"),
    ]
    raw_messages = make_table_df(spark, TOPIC_MESSAGES, raw_messages)
    bronze_df = messages.to_bronze_rows(raw_messages, TRADES)
    assert values(bronze_df, "trade_id", "_cdc_op") == [
        (0, ""),
        (1, "u"),
        (2, ""),
        (3, "d"),
    ]
    counts_df = messages.validate_messages(raw_messages).agg(
        *messages.message_count_aggs()
    )
    assert values(counts_df, "messages", "tombstones", "rejected") == [(6, 1, 1)]


def test_missing_cdc_operation_is_recovered_from_payload(spark):
    raw_messages = [
        message(TRADES.topic, {"__op": "u", "__deleted": True}, b"c"),
        message(TRADES.topic, {"__op": "u", "__deleted": True}, b"c", b""),
        message(TRADES.topic, {"__op": 7, "__deleted": True}),
        message(TRADES.topic, {"__op": "", "__deleted": "true"}),
        message(TRADES.topic, {"__OP": "u", "__deleted": "TRUE", "row": {"__op": "u"}}),
    ]
    result_df = messages.recover_cdc_operations(
        make_table_df(spark, TOPIC_MESSAGES, raw_messages)
    )
    assert [
        row[1:] for row in values(result_df, "kafka_offset", "cdc_op", "op_source")
    ] == [
        ("c", "header"),
        ("u", "payload"),
        ("d", "deleted_flag"),
        ("d", "deleted_flag"),
        ("", "none"),
    ]


def test_flattened_envelopes_decode_into_bronze_rows(spark):
    created = trade(1, price="1.5000")
    deleted = trade(2, ticker="Å\n")
    raw_envelopes = [
        envelope("c", created, lsn=5),
        envelope("d", deleted),
        message(TRADES.topic, None),
        envelope("t", trade(3)),
        message(TRADES.topic, {"op": "d", "after": payload(created)}),
        message(TRADES.topic, {"after": [1], "op": "c"}),
    ]
    parsed_df = envelopes.parse_envelopes(
        make_table_df(spark, CHANGE_ENVELOPES, raw_envelopes)
    )
    assert values(parsed_df, "reason") == [
        None,
        None,
        None,
        "no_image",
        "no_image",
        "unknown_op",
    ]

    flat_df = envelopes.flatten_envelopes(parsed_df)
    assert values(flat_df, "topic", "msg_key") == [(TRADES.topic, b"key")] * 3
    deleted_flags = [
        value and json.loads(value)["__deleted"]
        for value in values(flat_df, "msg_value")
    ]
    assert deleted_flags == [None, "false", "true"]
    assert values(
        messages.to_bronze_rows(flat_df, TRADES), *TRADES.payload.names, "_cdc_op"
    ) == [
        (*payload(created).values(), "c"),
        (*payload(deleted).values(), "d"),
    ]


def test_latest_complete_bar_per_download_is_published_once_to_both_sinks(
    spark, tmp_path, caplog
):
    bars = [
        quote_bar(1, 1),
        quote_bar(1, 2, close_aaa=5.03125, volume_aaa=7.9),
        quote_bar(1, 3, low_aaa=float("nan"), volume_bbb=1e300),
        quote_bar(2, 1, open_bbb=None),
    ]
    tables = QuoteTables.at(spark, tmp_path)
    for _ in range(2):
        tables.publisher().publish(
            make_table_df(spark, QUOTE_FRAMES, bars), "same batch"
        )
    assert values(
        tables.prices.read(), "download_id", "ticker", "close_price", "volume"
    ) == [
        (1, "AAA", Decimal("5.0312"), 7),
        (1, "BBB", 3, None),
        (2, "AAA", 1, 1),
    ]
    published_df = decode_snapshots(tables.events.read())
    assert_same_rows(published_df, tables.prices.read().drop("download_id"))
    assert values(tables.unquoted.read(), "download_id", "ticker") == [(2, "BBB")]
    assert "1 download and ticker pairs have no complete bar" in caplog.text


def test_snapshots_round_trip_through_price_messages(spread, awkward_dir):
    snapshots_df = Models.of_extract(spread, awkward_dir).silver_market_prices
    decoded_df = decode_snapshots(price_events.encode(snapshots_df))
    assert_same_rows(decoded_df, snapshots_df.drop("_ingested_at"))


def test_messages_are_partitioned_by_key_and_ordered_by_time(
    spread, awkward_dir, tmp_path
):
    snapshots_df = Models.of_extract(spread, awkward_dir).silver_market_prices
    price_events.write_topic_folder(snapshots_df, str(tmp_path / "topic"))
    times_by_key, files_by_key = {}, {}
    for file in sorted(tmp_path.glob("topic/*/*.parquet")):
        for row in pq.ParquetFile(file).read().to_pylist():
            times_by_key.setdefault(row["msg_key"], []).append(row["fetched_at"])
            files_by_key.setdefault(row["msg_key"], set()).add(file)
    assert all(times == sorted(times) for times in times_by_key.values())
    assert all(
        len({file.parent for file in files}) == 1 for files in files_by_key.values()
    )
    assert len(files_by_key["AAA"]) > 1, "the hot key was written by one task"


def test_key_partitioning_and_order_are_preserved_across_batches(spread, tmp_path):
    publisher = QuoteTables.at(spread, tmp_path).publisher()
    for batch_id, download_ids in {
        "z first": range(40),
        "a second": range(40, 80),
    }.items():
        bars_df = make_table_df(
            spread, QUOTE_FRAMES, [quote_bar(i, 1) for i in download_ids]
        )
        publisher.publish(bars_df.repartition(4), batch_id)
    times_by_key, key_partitions = {}, set()
    files = sorted(tmp_path.glob("price_events/partition=*/*/*.parquet"))
    for file in files:
        for row in pq.ParquetFile(file).read().to_pylist():
            times_by_key.setdefault(row["msg_key"], []).append(row["fetched_at"])
            key_partitions.add((row["msg_key"], file.parents[1]))
    assert len(files) > 4 and len(key_partitions) == 2
    assert times_by_key == dict.fromkeys(
        ["AAA", "BBB"], [at(hours=hour) for hour in range(80)]
    )


def test_numeric_literals_are_preserved_at_any_depth_and_length(spark):
    long_number = "9" * 2000
    prices = [
        '{"price":1.5}',
        "[12345678901234567.891,-0,1e5]",
        long_number,
        f'{{"a\\"1.0":[0.{long_number}]}}',
    ]
    payloads = [
        f'{{"other": {long_number}, "price": {price}, "quantity": 3}}'
        for price in prices
    ]
    messages_df = make_table_df(
        spark,
        TOPIC_MESSAGES,
        [message(TRADES.topic, text.encode()) for text in payloads],
    )
    decoded = values(messages.to_bronze_rows(messages_df, TRADES), "price", "quantity")
    assert decoded == sorted((price, 3) for price in prices)

    raw_envelopes = [
        message(TRADES.topic, f'{{"op": "c", "after": {text}}}'.encode())
        for text in payloads
    ]
    flat_df = envelopes.flatten_envelopes(
        envelopes.parse_envelopes(make_table_df(spark, CHANGE_ENVELOPES, raw_envelopes))
    )
    assert (
        values(envelopes.parse_flat_messages(flat_df), "price", "quantity") == decoded
    )
