"""Post-load checks for constraints that the source database enforces but the lake does not."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)

from tickledger.models.silver import BUY, SELL
from tickledger.operators.changes import union_all
from tickledger.sources.schemas import DELETE, INSERT
from tickledger.workspace import materialize

# NOT NULL columns and maximum character lengths from the source schema.
REQUIRED_COLUMNS = {
    "silver_trades": (
        "account_id",
        "ticker",
        "trade_type",
        "quantity",
        "price",
        "traded_at",
    ),
    "silver_positions": ("account_id", "ticker", "last_updated"),
    "silver_accounts": ("owner_name", "email", "balance", "created_at"),
}
MAX_LENGTHS = {"ticker": 10, "trade_type": 4, "owner_name": 100, "email": 150}


def duplicate_keys(
    bronze_trades: DataFrame, bronze_positions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find duplicate trade inserts, shared emails and holdings with multiple active IDs."""
    null_id = lit(None).cast("bigint")
    null_text = lit(None).cast("string")
    deleted_ids = (
        bronze_positions.where(col("_cdc_op") == DELETE)
        .select("position_id")
        .distinct()
    )
    active_positions = (
        bronze_positions.select("position_id", "account_id", "ticker")
        .dropna()
        .distinct()
        .join(materialize(deleted_ids), "position_id", "left_anti")
    )
    inserts = bronze_trades.where((col("_cdc_op") == INSERT) & isnotnull("trade_id"))
    keys_by_rule = {
        "trade_insert": inserts.select("trade_id", null_text),
        "account_email": accounts.where(isnotnull("email")).select(null_id, "email"),
        "account_ticker": active_positions.select("account_id", "ticker"),
    }
    occurrences = union_all(
        df.toDF("key_id", "key_text").withColumn("rule_name", lit(rule))
        for rule, df in keys_by_rule.items()
    )
    return (
        occurrences.groupBy("rule_name", "key_id", "key_text")
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )


def unaccepted_values(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return tickers not on the watchlist and unknown trade types, with their trade counts."""
    column_name = col("column_name")
    value = col("bad_value")
    value_counts = (
        trades.unpivot("trade_id", ["ticker", "trade_type"], "column_name", "bad_value")
        .where(
            value.isNotNull() & ~((column_name == "trade_type") & value.isin(BUY, SELL))
        )
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("trade_count"), F.min("trade_id").alias("first_trade_id"))
    )
    return value_counts.join(
        watchlist, (column_name == "ticker") & (value == col("ticker")), "left_anti"
    )


def constraint_violations(
    trades: DataFrame, positions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per silver record, column and violated constraint."""
    trade_checks = {
        ("trade_type", "not_allowed"): ~col("trade_type").isin(BUY, SELL),
        ("quantity", "not_positive"): col("quantity") <= 0,
    }
    return union_all(
        [
            _find_violations(trades, "silver_trades", "trade_id", trade_checks),
            # Silver positions are unique by account and ticker, so position IDs may be duplicated.
            _find_violations(
                positions, "silver_positions", "position_id", {}
            ).distinct(),
            _find_violations(accounts, "silver_accounts", "account_id", {}),
        ]
    )


def _find_violations(
    df: DataFrame,
    model: str,
    id_column: str,
    extra_checks: Mapping[tuple[str, str], Column],
) -> DataFrame:
    length_limits = {
        name: limit for name, limit in MAX_LENGTHS.items() if name in df.columns
    }
    rules = {
        **{(name, "not_null"): isnull(name) for name in REQUIRED_COLUMNS[model]},
        **{
            (name, "too_long"): length(name) > limit
            for name, limit in length_limits.items()
        },
        **extra_checks,
    }
    rule_results = [
        struct(lit(name), lit(rule), is_violated)
        for (name, rule), is_violated in rules.items()
    ]
    exploded_results = inline(array(*rule_results)).alias(
        "column_name", "rule_name", "broken"
    )
    return (
        df.where(greatest(*rules.values()))
        .select(
            lit(model).alias("model"),
            col(id_column).alias("record_id"),
            exploded_results,
        )
        .where("broken")
        .drop("broken")
    )


def orphan_rows(
    trades: DataFrame, positions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Report unknown accounts referenced by trades and positions. Gold joins drop these rows."""

    def select_account_references(
        df: DataFrame, model: str, timestamp_column: str
    ) -> DataFrame:
        return df.select(
            lit(model).alias("model"), "account_id", col(timestamp_column).alias("at")
        )

    return (
        select_account_references(trades, "silver_trades", "traded_at")
        .union(select_account_references(positions, "silver_positions", "last_updated"))
        .where(isnotnull("account_id"))
        .groupBy("model", "account_id")
        .agg(
            count("*").alias("row_count"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        .join(accounts, "account_id", "left_anti")
        .select("model", "account_id", "row_count", "first_at", "last_at")
    )
