"""DuckDB SQL equivalents of the data quality reports."""

from collections.abc import Iterable

from tickledger.functions.sql import (
    round_to_cents,
    parse_decimal,
    parse_timestamp,
    to_utc,
)
from tickledger.ingest.sql import PARSED_ENVELOPES, USABLE_MESSAGES
from tickledger.models import sql as models
from tickledger.models.silver import BAR_PRICES
from tickledger.models.warehouse import MODEL_KEYS
from tickledger.quality.model_tests import NOT_NULL_COLUMNS, UNIQUE_COLUMNS
from tickledger.quality.validation import CRITICAL_COLUMNS, METADATA_COLUMNS
from tickledger.sources.schemas import BRONZE_TABLES


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL ".join(selects)


ALL_MODEL_CTES = ", ".join(
    f"{name} AS ({getattr(models, name.upper())})" for name in MODEL_KEYS
)

_INGEST_METADATA = union(
    f"""SELECT '{table.full_name}' AS table_name, {to_utc("_ingested_at")} AS ingested_at,
        _kafka_partition, _kafka_offset FROM {table.full_name}"""
    for table in BRONZE_TABLES
)

TABLE_SIZES = union(
    f"""SELECT '{table.full_name}' AS table_name, count(*) AS row_count,
        {to_utc("max(_ingested_at)")} AS last_ingested_at FROM {table.full_name}"""
    for table in BRONZE_TABLES
)

BRONZE_HEALTH_GATE = f"""
SELECT table_name, row_count, row_count = 0 AS is_empty,
    sum(row_count) OVER ()::BIGINT AS total_rows, count(*) OVER () AS tables_checked,
    min(row_count) OVER () > 0 AS gate_passed
FROM ({TABLE_SIZES})
"""

BRONZE_FRESHNESS = f"""
SELECT table_name, last_ingested_at, max(last_ingested_at) OVER () AS as_of,
    (epoch_us(as_of) - epoch_us(last_ingested_at)) / 1e6 AS age_seconds,
    CASE WHEN row_count = 0 THEN 'empty' WHEN age_seconds > 60 THEN 'stale' ELSE 'fresh' END
        AS status
FROM ({TABLE_SIZES})
"""

_CHECKED_COLUMNS = union(
    f"""SELECT '{table.full_name}' AS table_name, '{name}' AS column_name, '{kind}' AS check_kind,
        count(*) AS row_count, {len(table.schema)}::BIGINT AS column_count,
        count(*) - count({name}) AS null_count FROM {table.full_name}"""
    for table in BRONZE_TABLES
    for kind, names in (
        ("metadata", METADATA_COLUMNS),
        ("critical", CRITICAL_COLUMNS[table]),
    )
    for name in names
)

BRONZE_VALIDATION_REPORT = f"""
SELECT *, CASE WHEN row_count = 0 THEN 'empty'
    WHEN check_kind = 'critical' AND null_count > 0 THEN 'nulls' ELSE 'ok' END AS status
FROM ({_CHECKED_COLUMNS})
"""

BRONZE_COLUMN_PROFILE = union(
    f"""SELECT '{table.full_name}' AS table_name, '{field.name}' AS column_name,
        {column_no}::BIGINT AS column_no, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count,
        count(*) FILTER ({field.name}::TEXT = '') AS empty_count,
        count(DISTINCT {field.name}) AS distinct_count FROM {table.full_name}"""
    for table in BRONZE_TABLES
    for column_no, field in enumerate(table.schema, start=1)
)

FLUSH_HISTORY = f"""
SELECT table_name, row_number() OVER flushes AS flush_no, written_at, 'append' AS operation,
    added_rows, sum(added_rows) OVER flushes::BIGINT AS total_rows
FROM (
    SELECT table_name, count(*) AS added_rows,
        time_bucket(INTERVAL 30 SECOND, ingested_at) + INTERVAL 30 SECOND AS written_at
    FROM ({_INGEST_METADATA}) GROUP BY ALL)
WINDOW flushes AS (PARTITION BY table_name ORDER BY written_at)
QUALIFY lead(written_at, 3) OVER flushes IS NULL
"""

_TEXT_CASTS = [
    ("bronze_trades", "price", parse_decimal("price")),
    ("bronze_positions", "shares_held", parse_decimal("shares_held")),
    ("bronze_positions", "avg_buy_price", parse_decimal("avg_buy_price")),
    ("bronze_accounts", "balance", parse_decimal("balance", 2)),
    *(("bronze_market_prices", name, parse_decimal(name)) for name in BAR_PRICES),
    ("bronze_market_prices", "fetched_at", parse_timestamp("fetched_at")),
]

CAST_QUARANTINE = union(
    f"""SELECT '{table}' AS table_name, {to_utc("_ingested_at")} AS _ingested_at, _kafka_partition,
        _kafka_offset, '{name}' AS column_name, {name} AS raw_value, count(*) AS copies
    FROM {table} WHERE {name} IS NOT NULL AND {cast_expr} IS NULL GROUP BY ALL"""
    for table, name, cast_expr in _TEXT_CASTS
)

OFFSET_AUDIT = f"""
SELECT table_name, _kafka_partition, count(*) AS row_count,
    count(DISTINCT _kafka_offset) AS distinct_offsets,
    row_count - distinct_offsets AS redelivered_rows, min(_kafka_offset) AS first_offset,
    max(_kafka_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
    sum(greatest(gap, 0))::BIGINT AS missing_offsets, greatest(max(gap), 0) AS longest_gap
FROM (
    SELECT *, _kafka_offset - 1 - lag(_kafka_offset) OVER (
        PARTITION BY table_name, _kafka_partition ORDER BY _kafka_offset) AS gap
    FROM ({_INGEST_METADATA}))
GROUP BY table_name, _kafka_partition
"""

_DECLARED_FIELDS = union(
    f"SELECT '{table.topic}' AS topic, unnest({table.payload.names}) AS field_name, true AS known"
    for table in BRONZE_TABLES
)

PAYLOAD_SCHEMA_DRIFT = f"""
WITH usable AS ({USABLE_MESSAGES}),
sent AS (
    SELECT topic, kafka_ts, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind
    FROM usable)
SELECT topic, field_name, known IS NOT NULL AS declared, count(kind) AS present_count,
    count(*) FILTER (kind = 'NULL') AS null_count, messages - count(kind) AS missing_count,
    {to_utc("min(kafka_ts)")} AS first_seen, {to_utc("max(kafka_ts)")} AS last_seen
FROM sent FULL JOIN ({_DECLARED_FIELDS}) USING (topic, field_name)
JOIN (SELECT topic, count(*) AS messages FROM usable GROUP BY topic) USING (topic)
GROUP BY topic, field_name, known, messages
"""

TEST_OUTCOMES = union(
    [
        """SELECT 'silver_trades' AS model, 'ticker' AS column_name, 'accepted_values' AS test_name,
            count(DISTINCT ticker) AS failures
        FROM silver_trades ANTI JOIN watchlist USING (ticker)""",
        """SELECT 'silver_trades', 'trade_type', 'accepted_values', count(DISTINCT trade_type)
        FROM silver_trades WHERE trade_type NOT IN ('BUY', 'SELL')""",
        *(
            f"SELECT '{model}', '{name}', 'not_null', count(*) - count({name}) FROM {model}"
            for model, names in NOT_NULL_COLUMNS.items()
            for name in names
        ),
        *(
            f"""SELECT '{model}', '{name}', 'unique', count({name})
            FROM (SELECT {name} FROM {model} GROUP BY ALL HAVING count(*) > 1)"""
            for model, names in UNIQUE_COLUMNS.items()
            for name in names
        ),
    ]
)

MODEL_TEST_REPORT = (
    f"WITH {ALL_MODEL_CTES} SELECT *, failures = 0 AS passed FROM ({TEST_OUTCOMES})"
)

DUPLICATE_KEYS = f"""
SELECT * FROM (
    SELECT 'trade_insert' AS rule_name, trade_id AS key_id, NULL AS key_text,
        count(*) AS occurrences
    FROM bronze_trades WHERE _cdc_op = 'c' AND trade_id IS NOT NULL GROUP BY trade_id
    UNION ALL
    SELECT 'account_email', NULL, email, count(email) FROM ({models.SILVER_ACCOUNTS}) GROUP BY email
    UNION ALL
    SELECT 'account_ticker', account_id, ticker, count(DISTINCT position_id)
    FROM bronze_positions
    ANTI JOIN (SELECT position_id FROM bronze_positions WHERE _cdc_op = 'd') USING (position_id)
    WHERE account_id IS NOT NULL AND ticker IS NOT NULL GROUP BY account_id, ticker
) WHERE occurrences > 1
"""

UNACCEPTED_VALUES = f"""
WITH trades AS ({models.SILVER_TRADES})
SELECT 'ticker' AS column_name, ticker AS bad_value, count(*) AS trade_count,
    min(trade_id) AS first_trade_id
FROM trades ANTI JOIN watchlist USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker
UNION ALL
SELECT 'trade_type', trade_type, count(*), min(trade_id)
FROM trades WHERE trade_type NOT IN ('BUY', 'SELL') GROUP BY trade_type
"""

CONSTRAINT_VIOLATIONS = f"""
WITH cells AS (
    SELECT 'silver_trades' AS model, trade_id AS record_id,
        unnest(['account_id', 'ticker', 'trade_type', 'quantity', 'price', 'traded_at'])
            AS column_name,
        unnest([account_id::TEXT, ticker, trade_type, quantity::TEXT, price::TEXT, traded_at::TEXT])
            AS text
    FROM ({models.SILVER_TRADES})
    UNION ALL
    SELECT 'silver_positions', position_id, unnest(['account_id', 'ticker', 'last_updated']),
        unnest([account_id::TEXT, ticker, last_updated::TEXT])
    FROM ({models.SILVER_POSITIONS})
    UNION ALL
    SELECT 'silver_accounts', account_id, unnest(['owner_name', 'email', 'balance', 'created_at']),
        unnest([owner_name, email, balance::TEXT, created_at::TEXT])
    FROM ({models.SILVER_ACCOUNTS}))
SELECT DISTINCT * FROM (
    SELECT model, record_id, column_name, unnest([
        if(text IS NULL, 'not_null', NULL),
        if(length(text) > CASE column_name WHEN 'ticker' THEN 10 WHEN 'trade_type' THEN 4
            WHEN 'owner_name' THEN 100 WHEN 'email' THEN 150 END, 'too_long', NULL),
        if(column_name = 'trade_type' AND text NOT IN ('BUY', 'SELL'), 'not_allowed', NULL),
        if(column_name = 'quantity' AND TRY_CAST(text AS BIGINT) <= 0, 'not_positive', NULL)
    ]) AS rule_name FROM cells
) WHERE rule_name IS NOT NULL
"""

ORPHAN_ROWS = f"""
SELECT model, account_id, count(*) AS row_count, min(seen) AS first_at, max(seen) AS last_at
FROM (
    SELECT 'silver_trades' AS model, account_id, traded_at AS seen FROM ({models.SILVER_TRADES})
    UNION ALL
    SELECT 'silver_positions', account_id, last_updated FROM ({models.SILVER_POSITIONS})
) ANTI JOIN ({models.SILVER_ACCOUNTS}) USING (account_id)
WHERE account_id IS NOT NULL GROUP BY ALL
"""

_ELIGIBLE_ROWS = {
    "trades": "bronze_trades WHERE trade_id IS NOT NULL AND _cdc_op NOT IN ('r', 'd')",
    "positions": """bronze_positions
        WHERE position_id IS NOT NULL AND shares_held IS NOT NULL AND _cdc_op <> 'd'""",
    "accounts": "bronze_accounts WHERE account_id IS NOT NULL AND _cdc_op <> 'd'",
    "market_prices": "silver_market_prices",
}

_STAGE_COUNTS = union(
    f"""SELECT 'bronze_{name}' AS table_name, (SELECT count(*) FROM bronze_{name}) AS bronze_rows,
        count(*) AS considered, (SELECT count(*) FROM silver_{name}) AS silver_rows
    FROM {eligible_rows}"""
    for name, eligible_rows in _ELIGIBLE_ROWS.items()
)

SILVER_ROW_ACCOUNTING = f"""
WITH {ALL_MODEL_CTES}
SELECT table_name, bronze_rows, bronze_rows - considered AS filtered_rows,
    considered - silver_rows AS passed_over_rows, silver_rows
FROM ({_STAGE_COUNTS})
"""

_TRADE_ATTRIBUTES = "(account_id, ticker, trade_type, quantity, price, traded_at)"

IGNORED_TRADE_CHANGES = f"""
WITH last_changes AS (
    SELECT * REPLACE ({parse_decimal("price")} AS price, make_timestamp(traded_at) AS traded_at)
    FROM (
        SELECT * FROM bronze_trades WHERE _cdc_op IN ('u', 'd')
        QUALIFY _ingested_at = min(_ingested_at) OVER (
            PARTITION BY trade_id, _kafka_partition, _kafka_offset))
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {models.LAST_ARRIVAL_FIRST}) = 1)
SELECT trade_id, account_id, ticker, change, changed_at, {models.TRADE_VALUE} AS booked_value,
    corrected_value
FROM ({models.SILVER_TRADES}) SEMI JOIN ({models.SILVER_ACCOUNTS}) USING (account_id) JOIN (
    SELECT trade_id, if(_cdc_op = 'd', 'cancelled', 'corrected') AS change,
        {to_utc("_ingested_at")} AS changed_at, {_TRADE_ATTRIBUTES} AS new_terms,
        if(_cdc_op = 'u', {models.TRADE_VALUE}, NULL) AS corrected_value
    FROM last_changes) USING (trade_id)
WHERE change = 'cancelled' OR new_terms IS DISTINCT FROM {_TRADE_ATTRIBUTES}
"""

VALUATION_GAPS = f"""
WITH latest AS ({models.LATEST_PRICES})
SELECT ticker, count(*) AS open_positions,
    sum({round_to_cents("shares_held", "avg_buy_price")}) AS total_invested, price_as_of,
    if(price_as_of IS NULL, 'unpriced', 'stale') AS status
FROM ({models.SILVER_POSITIONS}) SEMI JOIN ({models.SILVER_ACCOUNTS}) USING (account_id)
LEFT JOIN latest USING (ticker)
WHERE price_as_of IS NULL OR price_as_of + INTERVAL 1 DAY < (SELECT max(price_as_of) FROM latest)
GROUP BY ticker, price_as_of
"""


def _epoch_millis(json_path: str) -> str:
    millis = f"TRY_CAST(json_extract_string(body, '{json_path}') AS BIGINT)"
    is_integer = f"json_type(body, '{json_path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"if({is_integer} AND {millis} BETWEEN 0 AND 253402300799999, {millis}, NULL)"
    )


CDC_CAPTURE_LAG = f"""
SELECT topic, date_trunc('hour', make_timestamp(1000 * commit_ms)) AS commit_hour,
    count(*) AS change_count, count(lag) AS timed_count,
    count(*) FILTER (lag > 60000) AS late_count,
    make_timestamp(1000 * max(commit_ms)) AS last_committed_at,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS p50_lag_ms,
    list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_lag_ms,
    max(lag) AS max_lag_ms
FROM (
    SELECT topic, {_epoch_millis("$.source.ts_ms")} AS commit_ms,
        {_epoch_millis("$.ts_ms")} - commit_ms AS lag
    FROM ({PARSED_ENVELOPES}) WHERE reason IS NULL AND op <> 'r')
GROUP BY 1, 2
"""

PRICE_FEED_OUTAGES = f"""
WITH fetches AS (SELECT DISTINCT fetched_at FROM ({models.SILVER_MARKET_PRICES})),
watched AS (
    SELECT market_date, {to_utc("opens_at")} AS opens, {to_utc("closes_at")} AS closes,
        greatest(opens, (SELECT min(fetched_at) FROM fetches)) AS watched_from,
        least(closes, (SELECT {to_utc("max(_ingested_at)")} FROM bronze_market_prices))
            AS watched_until
    FROM market_calendar WHERE opens_at < closes_at AND EXISTS (FROM fetches)),
cuts AS (
    SELECT watched.*, fetched_at AS cut
    FROM watched JOIN fetches ON fetched_at BETWEEN watched_from AND watched_until
    UNION
    SELECT *, unnest([watched_from, watched_until]) FROM watched WHERE watched_from < watched_until)
SELECT market_date, silent_from, cut AS silent_until,
    (epoch_us(cut) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
    silent_from = opens AND cut = closes AS whole_session
FROM (SELECT *, lag(cut) OVER (PARTITION BY market_date ORDER BY cut) AS silent_from FROM cuts)
WHERE silent_seconds > 120
"""
