"""DuckDB reference queries for the expected output of each streaming job once drained."""

from pyspark.sql.types import StructField

from tickledger.analytics.sql import POSITION_REPLAY, WEIGHTED_PRICE
from tickledger.functions.sql import parse_decimal, to_utc
from tickledger.ingest.envelopes import ROW_IMAGE_SCHEMA
from tickledger.ingest.sql import (
    PARSED_ENVELOPES,
    VALIDATED_MESSAGES,
    json_field,
    bronze_rows_sql,
)
from tickledger.models.sql import (
    DAILY_BARS,
    GOLD_PORTFOLIO_SUMMARY,
    LAST_ARRIVAL_FIRST,
    LATEST_PRICES,
    SILVER_MARKET_PRICES,
    SILVER_TRADES,
    VALID_TRADES,
)
from tickledger.sources.schemas import (
    ACCOUNTS,
    BIGINT,
    CHANGE_TABLES,
    MARKET_PRICES,
    POSITIONS,
    TRADES,
)

BRONZE_INGEST_STREAM = f"""
SELECT split_part(topic, '.', -1) AS table_name, kafka_partition, count(*) AS messages,
    count(msg_value) - count(reason) AS rows_written, count(*) - count(msg_value) AS tombstones,
    count(reason) AS rejected, max(kafka_offset) + 1 AS next_offset
FROM ({VALIDATED_MESSAGES}) GROUP BY ALL
"""

INGEST_TRADE_MESSAGES = (
    f"SELECT * EXCLUDE (_ingested_at) FROM ({bronze_rows_sql(TRADES)})"
)
INGEST_POSITION_MESSAGES = (
    f"SELECT * EXCLUDE (_ingested_at) FROM ({bronze_rows_sql(POSITIONS)})"
)
INGEST_ACCOUNT_MESSAGES = (
    f"SELECT * EXCLUDE (_ingested_at) FROM ({bronze_rows_sql(ACCOUNTS)})"
)
INGEST_PRICE_MESSAGES = (
    f"SELECT * EXCLUDE (_ingested_at) FROM ({bronze_rows_sql(MARKET_PRICES)})"
)

CDC_UNWRAP = f"""
SELECT topic, kafka_partition, kafka_offset, msg_value IS NULL AS tombstone, op,
    (op = 'd')::TEXT AS deleted, {json_field("body", StructField("lsn", BIGINT), "$.source")},
    {", ".join(json_field("image", field) for field in ROW_IMAGE_SCHEMA)}
FROM ({PARSED_ENVELOPES}) WHERE reason IS NULL
"""

CHANGE_FEED_INGEST = f"""
SELECT split_part(topic, '.', -1) AS table_name, kafka_partition, count(*) AS messages,
    count(msg_value) AS rows_written, messages - rows_written AS tombstones,
    0::BIGINT AS rejected, max(kafka_offset) + 1 AS next_offset
FROM ({PARSED_ENVELOPES})
WHERE reason IS NULL AND topic IN {tuple(table.topic for table in CHANGE_TABLES)}
GROUP BY topic, kafka_partition
"""

STREAM_TRADE_DEDUP = f"""
SELECT * FROM ({SILVER_TRADES}) JOIN (
    SELECT trade_id, count(*) AS deliveries FROM bronze_trades
    WHERE _cdc_op NOT IN ('r', 'd') GROUP BY trade_id) USING (trade_id)
"""

STREAM_ACCOUNT_UPSERT = f"""
SELECT account_id, owner_name, email, {parse_decimal("balance", 2)} AS balance,
    make_timestamp(created_at) AS created_at, {to_utc("_ingested_at")} AS _ingested_at
FROM bronze_accounts WHERE account_id IS NOT NULL AND _cdc_op IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY {LAST_ARRIVAL_FIRST}) = 1
    AND _cdc_op <> 'd'
"""

STREAM_DAILY_OHLCV = DAILY_BARS

STREAM_POSITIONS = POSITION_REPLAY

STREAM_INGEST_MONITOR = f"""
SELECT topic,
    time_bucket(INTERVAL 15 MINUTE, {to_utc("kafka_ts")}) - to_minutes(back) AS window_start,
    count(*) AS messages, count(*) - count(msg_value) AS tombstones, count(reason) AS rejected,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
    100 * rejected > messages AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({VALIDATED_MESSAGES}))
GROUP BY topic, window_start
"""

STREAM_LATEST_PRICE = f"""
WITH bronze_market_prices AS ({bronze_rows_sql(MARKET_PRICES)})
SELECT * RENAME (price_7day_avg AS recent_avg) FROM ({LATEST_PRICES}) JOIN (
    SELECT ticker, count(*) AS snapshot_count FROM ({SILVER_MARKET_PRICES}) GROUP BY ticker
) USING (ticker)
"""

STREAM_PORTFOLIO_VALUE = f"""
SELECT account_id, count(*) AS stocks_held, sum(total_invested) AS total_invested,
    sum(market_value) AS total_market_value, sum(unrealized_pnl) AS total_unrealized_pnl,
    min(price_as_of) AS oldest_price_at
FROM ({GOLD_PORTFOLIO_SUMMARY}) GROUP BY account_id
"""

STREAM_TRADING_SESSIONS = f"""
WITH marked AS (
    SELECT *, lag(traded_at) OVER (PARTITION BY account_id ORDER BY traded_at) AS earlier
    FROM ({SILVER_TRADES}) WHERE account_id IS NOT NULL AND traded_at IS NOT NULL),
started AS (
    SELECT *, max(traded_at) FILTER (earlier IS NULL OR traded_at > earlier + INTERVAL 30 MINUTE)
        OVER (PARTITION BY account_id ORDER BY traded_at) AS session_start
    FROM marked)
SELECT account_id, session_start, max(traded_at) AS session_end, count(*) AS trade_count,
    count(*) FILTER (trade_type = 'BUY') AS buy_count
FROM started GROUP BY ALL
"""

STREAM_TRADE_QUOTE_WINDOWS = f"""
SELECT * REPLACE (coalesce(snapshot_count, 0) AS snapshot_count),
    weighted_price NOT BETWEEN 0.99 * lowest_close::DECIMAL(28, 4)
        AND 1.01 * highest_close::DECIMAL(28, 4) AS outside_range
FROM (
    SELECT ticker, date_trunc('hour', traded_at) AS window_start, count(*) AS trade_count,
        {WEIGHTED_PRICE} AS weighted_price
    FROM ({VALID_TRADES}) GROUP BY ALL
) LEFT JOIN (
    SELECT ticker, date_trunc('hour', fetched_at) AS window_start, count(*) AS snapshot_count,
        min(close_price) AS lowest_close, max(close_price) AS highest_close
    FROM ({SILVER_MARKET_PRICES}) GROUP BY ALL
) USING (ticker, window_start)
"""
