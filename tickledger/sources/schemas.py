"""Explicit schemas for every input. All columns are nullable; nothing is inferred."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()

# Rows that match on these three columns are exact duplicates.
ARRIVAL_ORDER = ("_ingested_at", "_kafka_partition", "_kafka_offset")

# CDC operation codes, and the header and fields that carry them.
SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"
OP_HEADER = "__op"
OP_FIELD = "__op"
DELETED_FIELD = "__deleted"


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """An input table definition, identified by its name in extracts and reports."""

    full_name: str
    schema: StructType


@dataclass(frozen=True, eq=False)
class BronzeTable(Table):
    """A bronze table definition: one topic's payload fields, followed by ingestion metadata."""

    name: str
    topic: str
    payload: StructType

    @property
    def has_operation(self) -> bool:
        """Whether the table holds change data capture (CDC) records."""
        return "_cdc_op" in self.schema.names


def _define_bronze_table(
    name: str, topic: str, payload: StructType, *, captured: bool
) -> BronzeTable:
    metadata_fields = struct_of(
        _ingested_at=TIMESTAMP,
        _kafka_topic=STRING,
        _kafka_partition=BIGINT,
        _kafka_offset=BIGINT,
    )
    cdc_fields = [StructField("_cdc_op", STRING)] if captured else []
    schema = StructType([*payload, *metadata_fields, *cdc_fields])
    return BronzeTable(f"bronze_{name}", schema, name, topic, payload)


# Decimals are serialized as strings. Timestamps are epoch microseconds from the database and
# ISO strings from the price feed.
TRADES = _define_bronze_table(
    "trades",
    "brokerage.public.trades",
    struct_of(
        trade_id=BIGINT,
        account_id=BIGINT,
        ticker=STRING,
        trade_type=STRING,
        quantity=BIGINT,
        price=STRING,
        traded_at=BIGINT,
    ),
    captured=True,
)
POSITIONS = _define_bronze_table(
    "positions",
    "brokerage.public.positions",
    struct_of(
        position_id=BIGINT,
        account_id=BIGINT,
        ticker=STRING,
        shares_held=STRING,
        avg_buy_price=STRING,
        last_updated=BIGINT,
    ),
    captured=True,
)
ACCOUNTS = _define_bronze_table(
    "accounts",
    "brokerage.public.accounts",
    struct_of(
        account_id=BIGINT,
        owner_name=STRING,
        email=STRING,
        balance=STRING,
        created_at=BIGINT,
    ),
    captured=True,
)
MARKET_PRICES = _define_bronze_table(
    "market_prices",
    "market_prices",
    struct_of(
        ticker=STRING,
        open_price=STRING,
        high_price=STRING,
        low_price=STRING,
        close_price=STRING,
        volume=BIGINT,
        fetched_at=STRING,
    ),
    captured=False,
)
CHANGE_TABLES = (TRADES, POSITIONS, ACCOUNTS)
BRONZE_TABLES = (*CHANGE_TABLES, MARKET_PRICES)

_LOG_RECORD = struct_of(
    topic=STRING,
    kafka_partition=BIGINT,
    kafka_offset=BIGINT,
    kafka_ts=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)
_HEADERS = StructField("headers", ArrayType(struct_of(key=STRING, value=BINARY)))

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")
TOPIC_MESSAGES = Table("topic_messages", StructType([*_LOG_RECORD, _HEADERS]))
CHANGE_ENVELOPES = Table("change_envelopes", _LOG_RECORD)
WATCHLIST = Table("watchlist", struct_of(ticker=STRING))
MESSAGE_REPAIRS = Table(
    "message_repairs",
    struct_of(
        repair_id=BIGINT,
        topic=STRING,
        kafka_partition=BIGINT,
        kafka_offset=BIGINT,
        repaired_at=TIMESTAMP,
        msg_value=BINARY,
        headers=_HEADERS.dataType,
    ),
)
MARKET_CALENDAR = Table(
    "market_calendar",
    struct_of(
        market_date=DateType(), holiday=STRING, opens_at=TIMESTAMP, closes_at=TIMESTAMP
    ),
)
