"""Position replay and reconciliation, realized P&L and daily portfolio valuation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tickledger.functions.money import AMOUNT, round_to_cents, notional
from tickledger.functions.utc import utc_date
from tickledger.models import gold, silver
from tickledger.operators.replay import HOLDING_KEY, replay_holdings, replay_sales
from tickledger.operators.series import (
    SERIES,
    join_and_explode_series,
    collect_series_per_key,
)
from tickledger.operators.top_rows import last_per_key
from tickledger.workspace import materialize


def replay_positions(valid_trades_df: DataFrame) -> DataFrame:
    """Replay trades to get the final shares and average cost of every position ever opened."""
    return (
        replay_holdings(valid_trades_df)
        .where(isnotnull("shares_held"))
        .drop("last_trade_id")
    )


def realized_pnl(valid_trades_df: DataFrame) -> DataFrame:
    """Compute each sale's realized P&L against average cost. Uncovered shares contribute zero."""
    shares_sold = least("quantity", "shares_before")
    pnl = round_to_cents(notional(shares_sold, col("price") - col("cost_before")))
    status = (
        when(isnull("cost_before"), "no_position")
        .when(shares_sold < col("quantity"), "oversold")
        .otherwise("covered")
    )
    return replay_sales(valid_trades_df).select(
        "trade_id",
        *HOLDING_KEY,
        "traded_at",
        "shares_before",
        "cost_before",
        shares_sold.alias("shares_sold"),
        (col("quantity") - shares_sold).alias("shares_uncovered"),
        coalesce(pnl, lit(0)).cast(AMOUNT).alias("realized_pnl"),
        status.alias("status"),
    )


def reconcile_positions(reported_df: DataFrame, replayed_df: DataFrame) -> DataFrame:
    """Compare reported and replayed open positions and classify each discrepancy."""

    def select_open_positions(df: DataFrame, prefix: str) -> DataFrame:
        open_positions_df = df.dropna(subset=HOLDING_KEY).where(col("shares_held") > 0)
        shares = col("shares_held").cast("decimal(38,4)")
        cost = col("avg_buy_price")
        return open_positions_df.select(
            *HOLDING_KEY, shares.alias(f"{prefix}_shares"), cost.alias(f"{prefix}_cost")
        )

    share_difference = zeroifnull("reported_shares") - zeroifnull("replayed_shares")
    status = (
        when(isnull("replayed_shares"), "only_reported")
        .when(isnull("reported_shares"), "only_replayed")
        .when(share_difference != 0, "shares_differ")
        .when(col("reported_cost") == col("replayed_cost"), "match")
        .otherwise("cost_differs")
    )
    joined_df = select_open_positions(reported_df, "reported").join(
        select_open_positions(replayed_df, "replayed"), list(HOLDING_KEY), "full"
    )
    return joined_df.withColumns(
        {"share_difference": share_difference, "status": status}
    )


def compute_daily_portfolio_value(
    bronze_positions_df: DataFrame, true_bars_df: DataFrame
) -> DataFrame:
    """Value each account's holdings at the end of every market day, using the last known close.

    Position versions and closes are each reduced to one per market day. Each ticker's closes are
    forward-filled into one array, which is sliced to each version's validity interval.
    """
    close_price = col("true_close").alias("current_price")
    closes_df = materialize(true_bars_df.select("ticker", "price_date", close_price))
    calendar_df = materialize(_build_market_calendar(closes_df))
    market_dates_df = calendar_df.groupBy("day_no").agg(
        F.max("date").alias("price_date")
    )
    indexed_closes_df = closes_df.join(
        calendar_df, col("price_date") == col("date")
    ).drop("price_date")
    exploded_days = explode(sequence("day_no", "last_no"))
    filled_prices_df = _with_last_day(indexed_closes_df, ["ticker"]).withColumn(
        "day_no", exploded_days
    )
    daily_prices_df = filled_prices_df.join(
        market_dates_df, "day_no"
    ).withColumnRenamed("day_no", "close_no")
    price_series_df = collect_series_per_key(
        daily_prices_df.select("ticker", "close_no", "price_date", "current_price"),
        "ticker",
    )

    first_date = calendar_df.agg(F.min("date")).scalar()
    versions_df = (
        silver.get_position_versions(bronze_positions_df)
        .dropna(subset=[*HOLDING_KEY, "last_updated"])
        .withColumn("date", greatest(utc_date("last_updated"), first_date))
        .join(calendar_df, "date")
    )
    end_of_day_df = last_per_key(
        versions_df, [*HOLDING_KEY, "day_no"], silver.POSITION_ORDER
    )
    # Repartition by account before the explode so the window and final aggregation share a shuffle.
    intervals_df = _with_last_day(end_of_day_df.repartition("account_id"), HOLDING_KEY)
    open_positions_df = intervals_df.where(col("shares_held") > 0)
    return (
        gold.with_valuation(
            join_and_explode_series(
                open_positions_df,
                price_series_df,
                together="account_id",
                part=_slice_holding_period_closes(),
            )
        )
        .groupBy("account_id", "price_date")
        .agg(
            count("*").alias("positions_held"),
            F.sum("market_value").alias("market_value"),
            F.sum("unrealized_pnl").alias("unrealized_pnl"),
        )
    )


def _build_market_calendar(closes_df: DataFrame) -> DataFrame:
    """Build a calendar with one row per `date` from the first market day to the last.

    `day_no` is the index of the first market day on or after that date.
    """

    def get_dates_since_previous(market_day: Column, day_index: Column) -> Column:
        start_date = date_add(get("days", day_index - 1), 1)
        return sequence(coalesce(start_date, market_day), market_day)

    market_days_df = closes_df.agg(sort_array(collect_set("price_date")).alias("days"))
    indexed_days_df = market_days_df.select(
        size("days").alias("day_count"),
        posexplode(transform("days", get_dates_since_previous)).alias(
            "day_no", "dates"
        ),
    )
    return indexed_days_df.select("day_count", "day_no", explode("dates").alias("date"))


def _with_last_day(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `last_no`, the index of the last market day on which each row is valid.

    This is the market day before the key's next row, or the final market day if there is none.
    """
    next_day_index = lead("day_no").over(Window.partitionBy(*keys).orderBy("day_no"))
    return df.withColumn("last_no", coalesce(next_day_index, "day_count") - 1)


def _slice_holding_period_closes() -> Column:
    """Slice the series of closes from `day_no` through `last_no`, inclusive.

    The series must have no gaps, but may start after `day_no`.
    """
    series_start_day = get(SERIES, 0)["close_no"]
    slice_start_day = greatest("day_no", series_start_day)
    day_count = greatest(col("last_no") - slice_start_day + 1, lit(0))
    return F.slice(SERIES, slice_start_day - series_start_day + 1, day_count)
