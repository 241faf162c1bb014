"""Approximate trade aggregates using mergeable sketches, which stay small for any group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
)

from tickledger.functions.utc import utc_monday
from tickledger.models.gold import trade_value

# 2^14 registers give a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14
# The frequent-items sketch's error bound is 3.5 / map size of all rows; its load factor is 0.75.
_SKETCH_ERROR_FACTOR = 3.5 * 0.75
_SKETCH_MERGE_TASKS = 256


def active_accounts(trades: DataFrame) -> DataFrame:
    """Estimate distinct accounts per ticker, both weekly and overall (null `week_start`)."""
    sketch = hll_sketch_agg("account_id", _HLL_REGISTER_BITS)
    weekly = (
        trades.dropna(subset=["account_id", "ticker", "traded_at"])
        .groupBy("ticker", utc_monday("traded_at").alias("week_start"))
        .agg(count("*").alias("trades"), sketch.alias("accounts"))
    )
    return weekly.groupingSets(
        [["ticker", "week_start"], ["ticker"]], "ticker", "week_start"
    ).agg(
        F.sum("trades").alias("trade_count"),
        hll_sketch_estimate(hll_union_agg("accounts")).alias("approx_accounts"),
    )


def estimate_trade_value_quantiles(
    valid_trades: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 trade values per ticker and side.

    The relative rank error is at most 1/`accuracy`.
    """
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        valid_trades.withColumn("value", trade_value())
        .groupBy("ticker", "trade_type")
        .agg(
            count("*").alias("trade_count"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
            F.max("value").alias("max_value"),
        )
    )


def find_heavy_hitters(
    trades: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find (account, ticker) pairs with at least `share` of all trades and estimate their counts.

    The count error is at most `error` times the total trade count. Every pair at or above
    `share` is returned, and none below `share - 2 * error`. Only sketches are shuffled, not
    the raw pairs, and they are merged in two stages.
    """
    max_tracked = int(_SKETCH_ERROR_FACTOR / error) + 1
    # Fewer than `top_k` pairs can reach the threshold, so no qualifying pair is truncated.
    top_k = int(1 / (share - 2 * error)) + 1
    pairs = trades.select(
        concat("account_id", lit(":"), "ticker").alias("pair")
    ).dropna()
    merge_bucket = pmod(spark_partition_id(), lit(_SKETCH_MERGE_TASKS))
    grouped = pairs.withColumn("merger", merge_bucket).groupBy("merger")
    partial_sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(pair, {max_tracked})").alias("sketch"),
        count("*").alias("trades"),
    )
    # The always-true key yields a single group. With a global aggregation, Spark fails to
    # serialize the sketch of an empty task.
    merged = partial_sketches.groupBy(col("trades") > 0).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("trades").alias("total_trades"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_trades"
    )
    key_parts = split("item", ":", 2)
    return estimates.where(
        col("count") >= col("total_trades") * (share - error)
    ).select(
        key_parts[0].cast("bigint").alias("account_id"),
        key_parts[1].alias("ticker"),
        col("count").alias("approx_trades"),
        "total_trades",
    )
