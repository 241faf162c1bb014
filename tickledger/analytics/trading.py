"""Trading analytics: ticker and account volume, daily activity, running spend and slippage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_sum,
    when,
)

from tickledger.functions.money import (
    AMOUNT,
    UNROUNDED_AMOUNT,
    round_to_cents,
    mean_price,
    notional,
)
from tickledger.functions.utc import utc_date
from tickledger.models.gold import lifetime_aggregates, value_for_side, trade_value
from tickledger.models.silver import BUY, SELL, SNAPSHOT_ORDER
from tickledger.operators.as_of import join_as_of
from tickledger.operators.history import PartitionedHistory
from tickledger.operators.ranking import with_count_rank

TRAILING_DAYS = 7


def most_traded_tickers(valid_trades: DataFrame) -> DataFrame:
    """Rank tickers by trade count, with share volume, traded value, account count and VWAP."""
    total_shares = try_sum("quantity")
    total_notional = F.sum(notional(col("quantity"), col("price")))
    ticker_totals = valid_trades.groupBy("ticker").agg(
        count("*").alias("trade_count"),
        total_shares.alias("shares_traded"),
        F.sum(trade_value()).alias("traded_value"),
        count_distinct("account_id").alias("account_count"),
        mean_price(total_notional, total_shares).alias("weighted_price"),
    )
    return with_count_rank(ticker_totals, "trade_count", "trade_rank")


def compute_account_volume(trade_totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's lifetime totals, most traded ticker and activity rank.

    Accounts with no trades are included.
    """
    sort_key = when(isnotnull("ticker"), struct(-col("total_trades"), "ticker"))
    lifetime_totals = trade_totals.groupBy("account_id").agg(
        *lifetime_aggregates(), F.min(sort_key)["ticker"].alias("top_ticker")
    )
    all_accounts = accounts.select("account_id").join(
        lifetime_totals, "account_id", "left"
    )
    filled = all_accounts.fillna(
        0, ["lifetime_trades", "lifetime_spent", "lifetime_received"]
    )
    return with_count_rank(filled, "lifetime_trades", "activity_rank")


def compute_daily_activity(valid_trades: DataFrame) -> DataFrame:
    """Compute trade totals and active, new and trailing 7-day active accounts per UTC day.

    Each active day starts an interval that ends before the account's next active day, capped
    at seven days. An account's intervals never overlap, so the rolling distinct count reduces
    to a sum.
    """
    day = col("trade_date")
    dated_trades = valid_trades.withColumn("trade_date", utc_date("traded_at"))
    account_days = dated_trades.groupBy("account_id", "trade_date").agg(
        count("*").alias("trade_count"),
        F.sum(value_for_side(BUY, trade_value())).alias("bought_value"),
        F.sum(value_for_side(SELL, trade_value())).alias("sold_value"),
    )
    window = Window.partitionBy("account_id").orderBy("trade_date")
    sum_columns = (
        "trade_count",
        "bought_value",
        "sold_value",
        "active_accounts",
        "new_accounts",
    )
    intervals = (
        account_days.withColumns(
            {
                "active_accounts": lit(1),
                "new_accounts": lag(day).over(window).isNull().cast("int"),
                "days": least(
                    datediff(lead(day).over(window), day), lit(TRAILING_DAYS)
                ),
            }
        )
        .groupBy("trade_date", "days")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    return (
        intervals.withColumn("later", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add(day, "later").alias("trade_date"))
        .agg(
            *(
                F.sum(when(col("later") == 0, col(name))).alias(name)
                for name in sum_columns
            ),
            F.sum("active_accounts").alias("active_accounts_7d"),
        )
        .where(isnotnull("trade_count"))
    )


def running_spend(trades: DataFrame) -> DataFrame:
    """Compute each account's cumulative purchase value up to and including each trade."""
    spend = coalesce(value_for_side(BUY, trade_value()), lit(0)).cast(AMOUNT)
    trade_spend = trades.dropna(subset=["account_id", "traded_at"]).select(
        "trade_id", "account_id", "traded_at", spend.alias("spend")
    )
    history = PartitionedHistory.of(
        trade_spend, ["account_id"], ["traded_at", "trade_id"]
    )
    running_totals = history.running_sum("running_spend", col("spend"))
    return running_totals.rows.select(*trade_spend.columns, "running_spend")


def with_quotes(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `quote_price` and `quote_at` by as-of joining each trade to the latest known close."""
    joined = join_as_of(trades, prices, "ticker", "traded_at", SNAPSHOT_ORDER, "quote")
    return joined.select(
        *trades.columns,
        col("quote.close_price").alias("quote_price"),
        col("quote.fetched_at").alias("quote_at"),
    )


def slippage(valid_trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each trade's slippage against the latest known close.

    Positive slippage means a worse price for the customer.
    """
    trades = valid_trades.select(
        "trade_id", "ticker", "trade_type", "price", "quantity", "traded_at"
    )
    price_diff = col("price") - col("quote_price")
    slippage_per_share = when(col("trade_type") == BUY, price_diff).otherwise(
        -price_diff
    )
    metrics = {
        "slippage": slippage_per_share.cast(UNROUNDED_AMOUNT),
        "slippage_cost": round_to_cents(notional(col("quantity"), slippage_per_share)),
    }
    return (
        with_quotes(trades, prices).withColumns(metrics).drop("quantity", "traded_at")
    )
