"""Input row factories with valid defaults, so tests only specify the fields they care about.

All names, emails and tickers here are synthetic.
"""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from tickledger.functions.utc import EPOCH, to_micros
from tickledger.sources import schemas
from tickledger.sources.schemas import BIGINT, TIMESTAMP, BronzeTable, Table, struct_of

START = datetime(2025, 3, 3, 15, tzinfo=UTC)

QUOTE_FIELDS = ("open", "high", "low", "close", "volume")
QUOTE_COLUMNS = [
    f"{field}_{ticker}" for field in QUOTE_FIELDS for ticker in ("aaa", "bbb")
]
QUOTE_FRAMES = Table(
    "quote_frames",
    struct_of(
        download_id=BIGINT,
        bar_no=BIGINT,
        fetched_at=TIMESTAMP,
        bar_at=TIMESTAMP,
        **dict.fromkeys(QUOTE_COLUMNS, DoubleType()),
    ),
)
EXTRACT_TABLES = (
    *schemas.BRONZE_TABLES,
    schemas.TOPIC_MESSAGES,
    schemas.CHANGE_ENVELOPES,
    schemas.WATCHLIST,
    schemas.MESSAGE_REPAIRS,
    schemas.MARKET_CALENDAR,
    QUOTE_FRAMES,
)

# Kafka offsets increase in the order a test creates its rows.
_offsets = itertools.count()


def at(**delta: float) -> datetime:
    """Return START plus an offset given as timedelta keyword arguments."""
    return START + timedelta(**delta)


def epoch(**delta: float) -> int:
    """Return START plus the given offset, in epoch microseconds."""
    return to_micros(at(**delta) - EPOCH)


def _make_bronze_row(table: BronzeTable, defaults: tuple, overrides: dict) -> dict:
    metadata = (START, table.topic, 0, next(_offsets), "c")
    return dict(zip(table.schema.names, defaults + metadata)) | overrides


def trade(trade_id: int | None, **overrides) -> dict:
    return _make_bronze_row(
        schemas.TRADES, (trade_id, 1, "AAA", "BUY", 10, "5", epoch()), overrides
    )


def position(position_id: int | None, **overrides) -> dict:
    return _make_bronze_row(
        schemas.POSITIONS, (position_id, 1, "AAA", "10", "5", epoch()), overrides
    )


def account(account_id: int | None, **overrides) -> dict:
    defaults = (
        account_id,
        f"Owner {account_id}",
        f"{account_id}@example.test",
        "100",
        epoch(),
    )
    return _make_bronze_row(schemas.ACCOUNTS, defaults, overrides)


def snapshot(close: str | None, when: datetime = START, **overrides) -> dict:
    defaults = ("AAA", close, close, close, close, 100, when.isoformat())
    return _make_bronze_row(schemas.MARKET_PRICES, defaults, overrides)


def payload(row: dict) -> dict:
    """Return a bronze row's message payload, excluding metadata columns."""
    return {name: value for name, value in row.items() if not name.startswith("_")}


def message(
    topic: str, value: dict | bytes | None, *operations: bytes | None, **overrides
) -> dict:
    """Build a Kafka message with one `__op` header per operation."""
    return {
        "topic": topic,
        "kafka_partition": 0,
        "kafka_offset": next(_offsets),
        "kafka_ts": at(days=1),
        "msg_key": b"key",
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "headers": [{"key": "__op", "value": operation} for operation in operations],
    } | overrides


def to_message(row: dict, **overrides) -> dict:
    """Convert a bronze row to a Kafka message."""
    return message(
        row["_kafka_topic"], payload(row), row.get("_cdc_op", "").encode(), **overrides
    )


def envelope(op: str, row: dict, lsn: int | None = None, **overrides) -> dict:
    """Build a CDC envelope with a bronze row as its after image (before image for deletes)."""
    images = {
        "before": None,
        "after": None,
        "before" if op == "d" else "after": payload(row),
    }
    return message(
        row["_kafka_topic"], {**images, "op": op, "source": {"lsn": lsn}}, **overrides
    )


def repair(repair_id: int, target: dict, replacement: dict, **overrides) -> dict:
    """Build a repair that replaces the value and headers of `target` with `replacement`'s."""
    replacement_fields = {name: replacement[name] for name in ("msg_value", "headers")}
    return (
        target
        | replacement_fields
        | {"repair_id": repair_id, "repaired_at": at(days=30)}
        | overrides
    )


def session(day: int, open_minute: float = 0, close_minute: float = 60) -> dict:
    """Build a market calendar row, with open and close in minutes after START's time of day."""
    timestamps = {
        "opens_at": at(days=day, minutes=open_minute),
        "closes_at": at(days=day, minutes=close_minute),
    }
    return {"market_date": at(days=day).date(), **timestamps}


def quote_bar(download_id: int, bar_no: int, **overrides) -> dict:
    timestamps = {"fetched_at": at(hours=download_id), "bar_at": at(minutes=bar_no)}
    quote_values = dict.fromkeys(QUOTE_COLUMNS, float(bar_no))
    return (
        {"download_id": download_id, "bar_no": bar_no}
        | timestamps
        | quote_values
        | overrides
    )


def make_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame using an input table's declared schema."""
    return spark.createDataFrame(_to_arrow_table(table.schema, rows), table.schema)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return make_table_df(
        spark, Table("", schema), [dict(zip(schema.names, row)) for row in rows]
    )


def add_file(extract_dir: Path | str, table: Table, rows: list[dict]) -> None:
    """Atomically add a Parquet file to an extract table, so streams never see a partial write."""
    table_dir = Path(extract_dir) / f"{table.full_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(table.schema, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_extract(extract_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write an extract and return its path. Unspecified tables are written empty."""
    for table in EXTRACT_TABLES:
        for file_index in range(files):
            add_file(
                extract_dir, table, tables.get(table.full_name, [])[file_index::files]
            )
    return str(extract_dir)


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
