"""Silver layer: bronze rows cast, filtered and deduplicated to one version per record.

Each model is a row-level transformation, reusable in streaming jobs, followed by deduplication.
Strings are never trimmed or case-folded, and values that cannot be cast become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, timestamp_micros

from tickledger.functions.money import BALANCE
from tickledger.functions.parsing import parse_decimal, parse_instant
from tickledger.operators.projection import with_parsed_columns
from tickledger.operators.top_rows import first_per_key, last_per_key
from tickledger.sources.schemas import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    DELETE,
    MARKET_PRICES,
    POSITIONS,
    SNAPSHOT,
    TRADES,
    BronzeTable,
)
from tickledger.workspace import materialize

BUY, SELL = "BUY", "SELL"
BAR_PRICES = ("open_price", "high_price", "low_price", "close_price")

TRADE_COLUMNS = (*TRADES.payload.names, "_ingested_at", "_cdc_op")
POSITION_COLUMNS = (*POSITIONS.payload.names, "_ingested_at")
ACCOUNT_COLUMNS = tuple(ACCOUNTS.payload.names)
SNAPSHOT_COLUMNS = (*MARKET_PRICES.payload.names, "_ingested_at")

TRADE_FIELDS = """
    trade_id bigint, account_id bigint, ticker string, trade_type string, quantity bigint,
    price decimal(18,4), traded_at timestamp"""
TRADE_SCHEMA = f"{TRADE_FIELDS}, _ingested_at timestamp, _cdc_op string"

POSITION_KEY = ("account_id", "ticker")
POSITION_ORDER = ("last_updated", *ARRIVAL_ORDER)
SNAPSHOT_ORDER = ("fetched_at", "_ingested_at", "close_price")

_REQUIRED_SNAPSHOT_COLUMNS = ("close_price", "fetched_at")
_EPOCH_COLUMNS = {
    TRADES: "traded_at",
    POSITIONS: "last_updated",
    ACCOUNTS: "created_at",
}


def text_parse_expressions(table: BronzeTable) -> dict[str, Column]:
    """Map each of a table's string-encoded columns to the expression that parses it."""
    if table is TRADES:
        return {"price": parse_decimal(col("price"))}
    if table is POSITIONS:
        return {
            name: parse_decimal(col(name)) for name in ("shares_held", "avg_buy_price")
        }
    if table is ACCOUNTS:
        return {"balance": parse_decimal(col("balance"), BALANCE)}
    price_exprs = {name: parse_decimal(col(name)) for name in BAR_PRICES}
    return {**price_exprs, "fetched_at": parse_instant(col("fetched_at"))}


def cast_columns(df: DataFrame, table: BronzeTable) -> DataFrame:
    """Cast a table's raw decimal and timestamp columns to their target types."""
    cast_exprs = text_parse_expressions(table)
    if table in _EPOCH_COLUMNS:
        cast_exprs[_EPOCH_COLUMNS[table]] = timestamp_micros(_EPOCH_COLUMNS[table])
    return df.withColumns(cast_exprs)


def passes_silver_filter(table: BronzeTable) -> Column:
    """Return the silver filter predicate for uncast bronze rows. It may evaluate to null."""
    cdc_op = col("_cdc_op")
    if table is TRADES:
        return isnotnull("trade_id") & ~cdc_op.isin(SNAPSHOT, DELETE)
    if table is POSITIONS:
        return isnotnull("position_id") & isnotnull("shares_held") & (cdc_op != DELETE)
    if table is ACCOUNTS:
        return isnotnull("account_id") & (cdc_op != DELETE)
    close, fetched_at = map(
        text_parse_expressions(table).get, _REQUIRED_SNAPSHOT_COLUMNS
    )
    return isnotnull("ticker") & close.isNotNull() & fetched_at.isNotNull()


def get_trade_events(bronze: DataFrame) -> DataFrame:
    """Return typed trade events, keeping duplicates but not snapshot, delete or null CDC ops."""
    return cast_columns(bronze.where(passes_silver_filter(TRADES)), TRADES)


def trades(bronze: DataFrame) -> DataFrame:
    """Keep the first ingested record per trade, ignoring later corrections and duplicates."""
    deduplicated = first_per_key(get_trade_events(bronze), ["trade_id"], ARRIVAL_ORDER)
    return deduplicated.select(*TRADE_COLUMNS)


def is_valid_trade() -> Column:
    """Return whether a silver trade is valid for booking and valuation. Never null."""
    not_null = [
        isnotnull(name) for name in ("account_id", "ticker", "price", "traded_at")
    ]
    has_valid_values = (col("quantity") > 0) & col("trade_type").isin(BUY, SELL)
    return (
        not_null[0]
        & not_null[1]
        & not_null[2]
        & not_null[3]
        & has_valid_values.eqNullSafe(True)
    )


def valid_trades(silver_trades: DataFrame) -> DataFrame:
    """Filter to buys and sells with an account, ticker, price, timestamp and positive quantity."""
    return silver_trades.where(is_valid_trade())


def get_position_versions(bronze: DataFrame) -> DataFrame:
    """Return all typed position versions that report `shares_held`, excluding deletes."""
    return cast_columns(bronze.where(passes_silver_filter(POSITIONS)), POSITIONS)


def newest_positions(versions: DataFrame) -> DataFrame:
    """Return the latest position version per account and ticker, whether open or closed."""
    return last_per_key(versions, POSITION_KEY, POSITION_ORDER)


def is_open_position() -> Column:
    """Return whether a typed position version has a positive share count."""
    return col("shares_held") > 0


def open_positions(latest_versions: DataFrame) -> DataFrame:
    """Filter to position versions with a positive share count."""
    return latest_versions.where(is_open_position()).select(*POSITION_COLUMNS)


def positions(bronze: DataFrame) -> DataFrame:
    """Return current open positions. A deleted position falls back to its previous version."""
    return open_positions(newest_positions(get_position_versions(bronze)))


def get_delete_aware_positions(bronze: DataFrame) -> DataFrame:
    """Return current open positions, excluding all versions of any position ID ever deleted."""
    deleted_ids = (
        bronze.where(col("_cdc_op") == DELETE).select("position_id").distinct()
    )
    return positions(bronze.join(materialize(deleted_ids), "position_id", "left_anti"))


def get_account_changes(bronze: DataFrame) -> DataFrame:
    """Return typed account CDC events with a non-null operation, including deletes."""
    return cast_columns(
        bronze.where(isnotnull("account_id") & isnotnull("_cdc_op")), ACCOUNTS
    )


def get_account_versions(bronze: DataFrame) -> DataFrame:
    """Return all typed account versions, excluding deletes."""
    return cast_columns(bronze.where(passes_silver_filter(ACCOUNTS)), ACCOUNTS)


def accounts(bronze: DataFrame) -> DataFrame:
    """Return each account's latest ingested version. A deleted account keeps its prior version."""
    latest_versions = last_per_key(
        get_account_versions(bronze), ["account_id"], ARRIVAL_ORDER
    )
    return latest_versions.select(*ACCOUNT_COLUMNS)


def market_prices(bronze: DataFrame) -> DataFrame:
    """Return price snapshots with a non-null ticker, close and timestamp, keeping duplicates."""
    optional = text_parse_expressions(MARKET_PRICES)
    required = {name: optional.pop(name) for name in _REQUIRED_SNAPSHOT_COLUMNS}
    snapshots = with_parsed_columns(bronze.where(isnotnull("ticker")), required)
    return (
        snapshots.dropna(subset=list(required))
        .withColumns(optional)
        .select(*SNAPSHOT_COLUMNS)
    )
