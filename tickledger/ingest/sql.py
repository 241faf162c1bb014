"""DuckDB SQL for decoding messages and reshaping quotes."""

from pyspark.sql.types import StructField

from tickledger.functions.sql import to_utc
from tickledger.models.sql import SILVER_MARKET_PRICES
from tickledger.sources.schemas import BRONZE_TABLES, STRING, BronzeTable

_TOPICS = ", ".join(f"'{table.topic}'" for table in BRONZE_TABLES)

_PAYLOAD_ERROR_CASES = """
        WHEN msg_value IS NULL THEN NULL
        WHEN text IS NULL THEN 'invalid_utf8'
        WHEN body IS NULL THEN 'invalid_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'"""
_PARSED = "try(decode(msg_value)) AS text, if(json_valid(text), text, NULL) AS body"

VALIDATED_MESSAGES = f"""
SELECT *, CASE {_PAYLOAD_ERROR_CASES}
    WHEN op_bytes IS NOT NULL AND header_op IS NULL THEN 'bad_header' END AS reason
FROM (
    SELECT *, {_PARSED}, try(decode(op_bytes)) AS header_op
    FROM (SELECT *, [h.value FOR h IN headers IF h.key = '__op'][-1] AS op_bytes
        FROM topic_messages WHERE topic IN ({_TOPICS})))
"""

USABLE_MESSAGES = (
    f"SELECT * FROM ({VALIDATED_MESSAGES}) WHERE body IS NOT NULL AND reason IS NULL"
)

PARSED_ENVELOPES = f"""
SELECT *, CASE {_PAYLOAD_ERROR_CASES}
    WHEN coalesce(op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
    WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'no_image' END AS reason
FROM (
    SELECT *, json_extract_string(body, '$.op') AS op,
        if(op = 'd', json_extract(body, '$.before'), json_extract(body, '$.after')) AS image
    FROM (SELECT *, {_PARSED} FROM change_envelopes))
"""


def json_field(json_expr: str, field: StructField, parent_path: str = "$") -> str:
    """Build a SQL expression that extracts a schema field from a JSON object as a named column."""
    arguments = f"{json_expr}, '{parent_path}.{field.name}'"
    text = f"json_extract_string({arguments})"
    if field.dataType == STRING:
        return f"{text} AS {field.name}"
    is_integer = f"json_type({arguments}) IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, TRY_CAST({text} AS BIGINT), NULL) AS {field.name}"


def bronze_rows_sql(table: BronzeTable) -> str:
    """Build a query that converts a table's pending messages to bronze rows.

    The Kafka timestamp is used as the ingestion time.
    """
    fields = ", ".join(json_field("body", field) for field in table.payload)
    operation = ", coalesce(header_op, '') AS _cdc_op" if table.has_operation else ""
    return f"""
        SELECT {fields}, kafka_ts AS _ingested_at, topic AS _kafka_topic,
            kafka_partition AS _kafka_partition, kafka_offset AS _kafka_offset {operation}
        FROM ({USABLE_MESSAGES}) WHERE topic = '{table.topic}'"""


_QUARANTINE_COLUMNS = f"""topic, kafka_partition, kafka_offset, {to_utc("kafka_ts")} AS kafka_ts,
    reason, octet_length(msg_value) AS value_bytes"""

MESSAGE_QUARANTINE = f"""
SELECT {_QUARANTINE_COLUMNS} FROM ({VALIDATED_MESSAGES}) WHERE reason IS NOT NULL
"""

ENVELOPE_QUARANTINE = f"""
SELECT {_QUARANTINE_COLUMNS} FROM ({PARSED_ENVELOPES}) WHERE reason IS NOT NULL
"""

CDC_OP_RECOVERY = f"""
SELECT topic, kafka_partition, kafka_offset, found[1] AS cdc_op, found[2] AS op_source
FROM (
    SELECT *, json_extract_string(body, '$.__op') AS stated, CASE
        WHEN header_op <> '' THEN [header_op, 'header']
        WHEN json_type(body, '$.__op') = 'VARCHAR' AND stated <> '' THEN [stated, 'payload']
        WHEN json_extract_string(body, '$.__deleted') = 'true' THEN ['d', 'deleted_flag']
        ELSE ['', 'none'] END AS found
    FROM ({USABLE_MESSAGES}) WHERE topic <> 'market_prices')
"""

_LONG_QUOTES = """
SELECT download_id, bar_no, upper(split_part(name, '_', 2)) AS ticker, fetched_at, bar_at,
    any_value(number) FILTER (name LIKE 'open%') AS open_price,
    any_value(number) FILTER (name LIKE 'high%') AS high_price,
    any_value(number) FILTER (name LIKE 'low%') AS low_price,
    any_value(number) FILTER (name LIKE 'close%') AS close_price,
    any_value(number) FILTER (name LIKE 'volume%') AS volume, count(*) = 5 AS complete
FROM (UNPIVOT quote_frames ON COLUMNS('^(open|high|low|close|volume)_') INTO NAME name VALUE number)
WHERE isfinite(number) GROUP BY ALL
"""

QUOTES_UNPIVOT = f"""
SELECT * EXCLUDE (fetched_at) REPLACE ({to_utc("bar_at")} AS bar_at) FROM ({_LONG_QUOTES})
"""

QUOTE_SNAPSHOT_PUBLISH = f"""
SELECT download_id, ticker, TRY_CAST(printf('%.4f', COLUMNS('_price$')) AS DECIMAL(18, 4)),
    TRY_CAST(trunc(volume) AS BIGINT) AS volume, {to_utc("fetched_at")} AS fetched_at
FROM ({_LONG_QUOTES}) WHERE complete
QUALIFY bar_no = max(bar_no) OVER (PARTITION BY download_id, ticker)
"""

UNQUOTED_TICKERS = f"""
SELECT download_id, ticker, {to_utc("arg_max(fetched_at, bar_no)")} AS fetched_at
FROM (
    SELECT *, upper(split_part(name, '_', 2)) AS ticker
    FROM quote_frames UNPIVOT INCLUDE NULLS (number FOR name IN (COLUMNS('^close_'))))
ANTI JOIN ({QUOTE_SNAPSHOT_PUBLISH}) USING (download_id, ticker)
GROUP BY download_id, ticker
"""

PRICE_EVENTS_ENCODE = f"""
SELECT 'market_prices' AS topic, ticker AS msg_key,
    json_object('ticker', ticker, 'open_price', open_price::TEXT, 'high_price', high_price::TEXT,
        'low_price', low_price::TEXT, 'close_price', close_price::TEXT, 'volume', volume,
        'fetched_at', fetched_text)::TEXT AS msg_value,
    close_price::TEXT AS close_text, fetched_text
FROM (
    SELECT *, replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS fetched_text
    FROM ({SILVER_MARKET_PRICES}))
"""
