"""DuckDB reference queries that fully recompute the expected output of each multi-step job."""

from tickledger.analytics.sql import FINAL_STATES, KEYED_POSITIONS, replay_states_sql
from tickledger.functions.sql import parse_decimal, to_utc
from tickledger.ingest.sql import MESSAGE_QUARANTINE, USABLE_MESSAGES, bronze_rows_sql
from tickledger.models import sql as models
from tickledger.models.sql import (
    GOLD_ACCOUNT_PERFORMANCE,
    GOLD_PRICE_ANALYTICS,
    SILVER_ACCOUNTS,
    SILVER_POSITIONS,
    SILVER_TRADES,
    VALID_TRADE,
)
from tickledger.models.warehouse import MODEL_KEYS
from tickledger.quality.sql import (
    ALL_MODEL_CTES,
    BRONZE_FRESHNESS,
    TABLE_SIZES,
    TEST_OUTCOMES,
    union,
)
from tickledger.sources.schemas import BRONZE_TABLES, POSITIONS, TRADES
from tickledger.streaming.sql import CDC_UNWRAP

_INGESTED_DAY_SQL = f"{to_utc('_ingested_at')}::DATE"

BRONZE_SETUP_AND_LOAD = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT 'trades' AS table_name, {_INGESTED_DAY_SQL} AS ingested_day, NULL AS ticker FROM bronze_trades
    UNION ALL SELECT 'positions', {_INGESTED_DAY_SQL}, NULL FROM bronze_positions
    UNION ALL SELECT 'accounts', NULL, NULL FROM bronze_accounts
    UNION ALL SELECT 'market_prices', {_INGESTED_DAY_SQL}, nullif(ticker, '') FROM bronze_market_prices
) GROUP BY ALL
"""

_MODEL_SIZES = union(
    f"SELECT '{model}' AS model, count(*) AS row_count FROM {model}"
    for model in MODEL_KEYS
)

HOURLY_MODEL_REFRESH = f"""
WITH {ALL_MODEL_CTES}
SELECT model, split_part(model, '_', 1) AS layer, row_count, count(*) AS tests_run,
    count(*) FILTER (failures > 0) AS tests_failed, max(tests_failed) OVER () = 0 AS run_passed
FROM ({_MODEL_SIZES}) JOIN ({TEST_OUTCOMES}) USING (model) GROUP BY model, row_count
"""

DAILY_FULL_RUN = f"""
WITH sizes AS ({TABLE_SIZES})
SELECT *, count(*) FILTER (status = 'ok') OVER () = 8 AS run_passed FROM (
    SELECT table_name, 'bronze' AS layer, row_count, status
    FROM sizes JOIN ({BRONZE_FRESHNESS}) USING (table_name)
    UNION ALL
    SELECT model, layer, if(skipped, NULL, row_count),
        CASE WHEN skipped THEN 'skipped' WHEN tests_failed > 0 THEN 'tests_failed' ELSE 'ok' END
    FROM (
        SELECT *, (SELECT min(row_count) = 0 FROM sizes) AS skipped FROM ({HOURLY_MODEL_REFRESH})))
"""

_UPDATED_BRONZE_CTES = ", ".join(
    f"{table.full_name} AS (SELECT * FROM {table.full_name} UNION ALL {bronze_rows_sql(table)})"
    for table in BRONZE_TABLES
)

LOG_TO_GOLD_RUN = f"WITH {_UPDATED_BRONZE_CTES} {GOLD_ACCOUNT_PERFORMANCE}"

NEW_TRADES = f"""
SELECT * FROM (WITH bronze_trades AS ({bronze_rows_sql(TRADES)}) {SILVER_TRADES})
ANTI JOIN ({SILVER_TRADES}) USING (trade_id)
"""

SILVER_TRADES_MERGE = f"""
SELECT *, 'kept' AS merge_action FROM ({SILVER_TRADES})
UNION ALL SELECT *, 'inserted' FROM ({NEW_TRADES})
"""

_POSITION_STRUCT = "struct_pack(account_id, ticker, position_id, shares_held, avg_buy_price, last_updated)"

SILVER_POSITIONS_MERGE = f"""
WITH earlier AS (SELECT {_POSITION_STRUCT} AS was FROM ({SILVER_POSITIONS})),
later AS (
    WITH bronze_positions AS (
        SELECT * FROM bronze_positions
        UNION ALL SELECT * FROM ({bronze_rows_sql(POSITIONS)})
        ANTI JOIN bronze_positions USING (_kafka_partition, _kafka_offset))
    SELECT {_POSITION_STRUCT} AS now FROM ({SILVER_POSITIONS}))
SELECT unnest(coalesce(now, was)),
    CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted'
        WHEN was IS DISTINCT FROM now THEN 'updated' ELSE 'kept' END AS merge_action
FROM earlier FULL JOIN later ON was.account_id IS NOT DISTINCT FROM now.account_id
    AND was.ticker IS NOT DISTINCT FROM now.ticker
"""

PRICE_ANALYTICS_BACKFILL = f"""
WITH earlier AS (
    WITH bronze_market_prices AS (
        SELECT * FROM bronze_market_prices
        WHERE _ingested_at <= TIMESTAMPTZ '2025-03-20 18:00:00+00')
    {GOLD_PRICE_ANALYTICS})
SELECT changed.*, if(earlier.snapshot_count IS NULL, 'inserted', 'updated') AS merge_action
FROM (SELECT * FROM ({GOLD_PRICE_ANALYTICS}) EXCEPT SELECT * FROM earlier) changed
LEFT JOIN earlier USING (ticker, price_date)
"""

CDC_REPLICA_MERGE = f"""
WITH winners AS (
    SELECT * FROM ({CDC_UNWRAP})
    WHERE topic = 'brokerage.public.accounts' AND account_id IS NOT NULL),
latest AS (
    SELECT * FROM winners JOIN change_envelopes USING (topic, kafka_partition, kafka_offset)
    QUALIFY 1 = row_number() OVER (PARTITION BY account_id
        ORDER BY lsn DESC NULLS LAST, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC))
SELECT *, NULL AS last_op, NULL::BIGINT AS last_lsn
FROM ({SILVER_ACCOUNTS}) ANTI JOIN latest USING (account_id)
UNION ALL
SELECT account_id, owner_name, email, {parse_decimal("balance", 2)}, make_timestamp(created_at),
    op, lsn
FROM latest WHERE op <> 'd'
"""

TRADE_BOOKING_UPSERT = (
    replay_states_sql(
        f"SELECT * FROM ({NEW_TRADES}) WHERE {VALID_TRADE}", KEYED_POSITIONS
    )
    + FINAL_STATES
)

_INGESTED_MESSAGES = union(
    f"""SELECT '{table.topic}' AS topic, _kafka_partition AS kafka_partition,
        _kafka_offset AS kafka_offset FROM {table.full_name}"""
    for table in BRONZE_TABLES
)
_ALL_DECODED = " UNION ALL BY NAME ".join(
    f"({bronze_rows_sql(table)})" for table in BRONZE_TABLES
)
_MESSAGE_KEY = "topic, kafka_partition, kafka_offset"

QUARANTINE_REPLAY = f"""
WITH held AS (
    {_INGESTED_MESSAGES} UNION SELECT {_MESSAGE_KEY} FROM ({USABLE_MESSAGES})),
decoded AS (
    WITH topic_messages AS (
        SELECT topic, kafka_partition, repair_id AS kafka_offset, repaired_at AS kafka_ts,
            msg_value, headers FROM message_repairs)
    SELECT _kafka_offset AS repair_id, * FROM ({_ALL_DECODED})),
judged AS (
    SELECT repair_id, {_MESSAGE_KEY}, CASE
        WHEN ({_MESSAGE_KEY}) IN (SELECT ({_MESSAGE_KEY}) FROM held) THEN 'in_bronze'
        WHEN reason IS NULL THEN 'not_quarantined'
        WHEN count(_kafka_offset) OVER (PARTITION BY {_MESSAGE_KEY} ORDER BY repaired_at, repair_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN 'in_bronze'
        WHEN _kafka_offset IS NULL THEN 'still_rejected' ELSE 'replayed' END AS outcome
    FROM message_repairs LEFT JOIN decoded USING (repair_id)
    LEFT JOIN ({MESSAGE_QUARANTINE}) USING ({_MESSAGE_KEY}))
SELECT judged.*, trade_id, position_id, account_id, ticker, trade_type, quantity, price, traded_at,
    shares_held, avg_buy_price, last_updated, owner_name, email, balance, created_at, open_price,
    high_price, low_price, close_price, volume, fetched_at, _cdc_op
FROM judged LEFT JOIN decoded ON decoded.repair_id = judged.repair_id AND outcome = 'replayed'
"""

CLOSED_ACCOUNT_PURGE = f"""
SELECT table_name, ingested_day, count(*) AS rows_before, count(*) - count(closed) AS rows_after,
    count(DISTINCT closed) AS accounts_purged
FROM (
    SELECT 'trades' AS table_name, {_INGESTED_DAY_SQL} AS ingested_day, account_id FROM bronze_trades
    UNION ALL SELECT 'positions', {_INGESTED_DAY_SQL}, account_id FROM bronze_positions
    UNION ALL SELECT 'accounts', NULL, account_id FROM bronze_accounts)
LEFT JOIN (SELECT DISTINCT account_id AS closed FROM bronze_accounts WHERE _cdc_op = 'd')
    ON closed = account_id
GROUP BY ALL
"""


def _stage_sizes_sql(
    stages: str, queries: dict[str, str], with_clause: str = ""
) -> str:
    """Build SQL returning one row per stage and table, for tables unchanged across `stages`."""
    timestamped_prefixes = (
        "bronze_",
        "silver_trades",
        "silver_positions",
        "silver_market_prices",
    )
    return union(
        f"""SELECT unnest({stages.split()}) AS stage, '{name}' AS table_name, count(*) AS row_count,
            {to_utc("max(_ingested_at)") if name.startswith(timestamped_prefixes) else "NULL"} AS last_ingested_at
        FROM ({with_clause} SELECT * FROM ({query}))"""
        for name, query in queries.items()
    )


_BRONZE_QUERIES = {
    table.full_name: f"FROM {table.full_name}" for table in BRONZE_TABLES
}
_MODEL_QUERIES = {name: getattr(models, name.upper()) for name in MODEL_KEYS}
_MERGE_QUERIES = {
    "silver_trades": SILVER_TRADES_MERGE,
    "silver_positions": f"""
        WITH bronze_positions AS (
            SELECT * FROM bronze_positions
            UNION ALL SELECT * FROM ({bronze_rows_sql(POSITIONS)})
            ANTI JOIN bronze_positions USING (_kafka_partition, _kafka_offset))
        SELECT * FROM ({SILVER_POSITIONS})""",
}

SQL_CATALOG_RUN = union(
    [
        _stage_sizes_sql("loaded", _BRONZE_QUERIES),
        _stage_sizes_sql(
            "ingested merged compacted refreshed",
            _BRONZE_QUERIES,
            f"WITH {_UPDATED_BRONZE_CTES}",
        ),
        _stage_sizes_sql("loaded ingested", _MODEL_QUERIES),
        _stage_sizes_sql("merged compacted", _MODEL_QUERIES | _MERGE_QUERIES),
        _stage_sizes_sql("refreshed", _MODEL_QUERIES, f"WITH {_UPDATED_BRONZE_CTES}"),
    ]
)
