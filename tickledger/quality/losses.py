"""Reports on data that the models exclude by design, to explain discrepancies in totals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tickledger.functions.money import round_to_cents
from tickledger.functions.utc import DAY, to_micros, micros_between
from tickledger.models import gold, silver
from tickledger.operators.top_rows import first_per_key, last_per_key
from tickledger.quality.bronze import report_per_table
from tickledger.sources.extract import BronzeSource
from tickledger.sources.schemas import (
    ACCOUNTS,
    ARRIVAL_ORDER,
    DELETE,
    POSITIONS,
    TRADES,
    UPDATE,
    BronzeTable,
)
from tickledger.workspace import materialize

# Silver keeps at most one row per key. Prices are filtered but not deduplicated.
_RECORD_KEYS = {
    TRADES: ("trade_id",),
    POSITIONS: silver.POSITION_KEY,
    ACCOUNTS: ("account_id",),
}


def reconcile_row_counts(bronze: BronzeSource) -> DataFrame:
    """Count the rows that silver filters out, skips and retains for each bronze table.

    Skipped rows are duplicates, superseded versions or closed positions. Each table is
    scanned once, and only per-key counts are shuffled.
    """
    return report_per_table(bronze, _row_counts)


def _row_counts(rows: DataFrame, table: BronzeTable) -> DataFrame:
    passes_filter = silver.passes_silver_filter(table).eqNullSafe(True)
    flagged_df = silver.cast_columns(rows.withColumn("passes", passes_filter), table)
    retained_count = lit(1) if table in _RECORD_KEYS else count("*")
    if table is POSITIONS:
        retained_count = max_by(
            silver.is_open_position(), struct(*silver.POSITION_ORDER)
        ).cast("int")
    counts_by_key = flagged_df.groupBy("passes", *_RECORD_KEYS.get(table, ())).agg(
        count("*").alias("rows"), retained_count.alias("kept")
    )

    def sum_passing(column_name: str) -> Column:
        return zeroifnull(F.sum(when(col("passes"), col(column_name))))

    input_count = zeroifnull(F.sum("rows"))
    return counts_by_key.agg(
        input_count.alias("bronze_rows"),
        (input_count - sum_passing("rows")).alias("filtered_rows"),
        (sum_passing("rows") - sum_passing("kept")).alias("passed_over_rows"),
        sum_passing("kept").alias("silver_rows"),
    )


def ignored_trade_changes(bronze_trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return trades of known accounts whose latest CDC event is a cancellation or correction.

    Silver keeps the first version of a trade, so gold still counts these at their `booked_value`.
    Redelivered messages are deduplicated by first arrival, so they cannot undo a later change.
    """
    payload = struct(*TRADES.payload.names)
    is_cancelled = col("_cdc_op") == DELETE
    matched_trades = silver.trades(bronze_trades).join(
        accounts, "account_id", "left_semi"
    )
    booked_trades = matched_trades.select(
        "trade_id", payload.alias("booked"), gold.trade_value().alias("booked_value")
    )
    changes = silver.cast_columns(
        bronze_trades.where(col("_cdc_op").isin(UPDATE, DELETE)), TRADES
    )
    message_key = ["trade_id", "_kafka_partition", "_kafka_offset"]
    deduplicated_changes = first_per_key(changes, message_key, ["_ingested_at"])
    return (
        last_per_key(deduplicated_changes, ["trade_id"], ARRIVAL_ORDER)
        .join(booked_trades, "trade_id")
        .where(is_cancelled | ~payload.eqNullSafe(col("booked")))
        .select(
            "trade_id",
            "booked.account_id",
            "booked.ticker",
            when(is_cancelled, "cancelled").otherwise("corrected").alias("change"),
            col("_ingested_at").alias("changed_at"),
            "booked_value",
            when(~is_cancelled, gold.trade_value()).alias("corrected_value"),
        )
    )


def valuation_gaps(
    positions: DataFrame,
    accounts: DataFrame,
    prices: DataFrame,
    max_age: timedelta = DAY,
) -> DataFrame:
    """Return tickers held by known accounts whose price is missing or stale.

    A price is stale if it lags the feed's latest price by more than `max_age`. The portfolio
    summary drops unpriced positions but still values those with stale prices.
    """
    latest_price_times = materialize(
        prices.groupBy("ticker").agg(F.max("fetched_at").alias("price_as_of"))
    )
    price_age = micros_between(
        "price_as_of", latest_price_times.agg(F.max("price_as_of")).scalar()
    )
    holdings = (
        positions.join(accounts, "account_id", "left_semi")
        .groupBy("ticker")
        .agg(
            count("*").alias("open_positions"),
            F.sum(round_to_cents(col("shares_held") * col("avg_buy_price"))).alias(
                "total_invested"
            ),
        )
    )
    status = when(isnull("price_as_of"), "unpriced").when(
        price_age > to_micros(max_age), "stale"
    )
    return (
        holdings.join(latest_price_times, "ticker", "left")
        .withColumn("status", status)
        .dropna(subset="status")
    )
