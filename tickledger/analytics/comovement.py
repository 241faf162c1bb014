"""Return correlations, correlated groups and market betas for watchlist tickers."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    unix_date,
    when,
)

from tickledger.analytics.prices import filter_by_watchlist
from tickledger.operators.components import with_connected_components
from tickledger.workspace import materialize

MIN_RETURN_DAYS = 10
MIN_LINK_CORRELATION = 0.8
TICKERS_PER_TILE = 128


def compute_correlations(
    returns: DataFrame, watchlist: DataFrame, tickers_per_tile: int = TICKERS_PER_TILE
) -> DataFrame:
    """Correlate the daily returns of each pair of watchlist tickers over their overlapping days.

    The correlation matrix is split into tiles of about `tickers_per_tile` tickers per side. A task
    computes each tile from its row and column blocks of return series. Tile size is bounded by
    the configured watchlist and the calendar, and no self-join is needed.
    """
    num_blocks = max(1, math.ceil(watchlist.count() / tickers_per_tile))
    block = col("block")
    other_block = col("other")
    tiled_df = (
        filter_by_watchlist(returns, watchlist)
        .withColumn("block", pmod(F.hash("ticker"), lit(num_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .select(
            least(block, other_block).alias("row_block"),
            greatest(block, other_block).alias("column_block"),
            "block",
            "ticker",
            unix_date("price_date").alias("day"),
            "daily_return",
        )
    )
    return tiled_df.groupBy("row_block", "column_block").applyInPandas(
        _compute_correlation_tile,
        "ticker_a string, ticker_b string, common_days bigint, correlation double",
    )


def _compute_correlation_tile(
    key: tuple[int, int], returns: pd.DataFrame
) -> pd.DataFrame:
    pivoted_pdf = returns.pivot(
        index=["block", "ticker"], columns="day", values="daily_return"
    )
    block_ids = pivoted_pdf.index.get_level_values("block").to_numpy()
    tickers = pivoted_pdf.index.get_level_values("ticker").to_numpy()
    return_matrix = pivoted_pdf.to_numpy()
    cells = []
    for row_index in np.flatnonzero(block_ids == key[0]):
        column_indices = np.flatnonzero(
            (block_ids == key[1]) & (np.arange(len(block_ids)) > row_index)
        )
        common_days, correlation = _pearson(
            return_matrix[row_index], return_matrix[column_indices]
        )
        pair_tickers = tickers[[row_index]], tickers[column_indices]
        cells += zip(
            np.minimum(*pair_tickers),
            np.maximum(*pair_tickers),
            common_days,
            correlation,
        )
    tile_pdf = pd.DataFrame(
        cells, columns=["ticker_a", "ticker_b", "common_days", "correlation"]
    )
    return tile_pdf[tile_pdf["common_days"] >= MIN_RETURN_DAYS]


def _pearson(
    series: np.ndarray, other_series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping day counts and correlations of `series` with each row of `other_series`.

    The correlation is NaN if either series is constant over the overlapping days.
    """
    overlap_mask = ~np.isnan(series) & ~np.isnan(other_series)
    common_days = overlap_mask.sum(axis=1)

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Shift by the maximum first so that a constant series centers to exactly zero.
        row_max = np.where(overlap_mask, values, -np.inf).max(axis=1, keepdims=True)
        shifted = np.where(overlap_mask, values - row_max, 0.0)
        return np.where(
            overlap_mask,
            shifted - shifted.sum(axis=1, keepdims=True) / common_days[:, None],
            0.0,
        )

    with np.errstate(invalid="ignore", divide="ignore"):
        x = mean_center(series)
        y = mean_center(other_series)
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return common_days, np.clip(correlation, -1.0, 1.0)


def find_correlated_groups(correlations: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Group watchlist tickers into connected components of highly correlated pairs.

    `link_count` is the number of tickers each one is directly linked to.
    """
    correlated_pairs_df = correlations.where(col("correlation") >= MIN_LINK_CORRELATION)
    edges_df = materialize(correlated_pairs_df.select("ticker_a", "ticker_b"))
    endpoints_df = edges_df.select(
        explode(array("ticker_a", "ticker_b")).alias("ticker")
    )
    degrees_df = endpoints_df.groupBy("ticker").agg(count("*").alias("link_count"))
    components_df = with_connected_components(
        watchlist.select("ticker"), edges_df, "group_ticker"
    )
    return components_df.join(degrees_df, "ticker", "left").fillna(0, ["link_count"])


def compute_betas(returns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Fit an OLS regression of each watchlist ticker's return on the watchlist's mean return."""
    ticker_return = col("daily_return")
    market_return = col("market_return")
    with_market_df = filter_by_watchlist(returns, watchlist).withColumn(
        "market_return", avg(ticker_return).over(Window.partitionBy("price_date"))
    )
    market_varies = F.min(market_return) < F.max(market_return)
    ticker_varies = F.min(ticker_return) < F.max(ticker_return)
    both_vary = market_varies & ticker_varies
    alpha = when(both_vary, regr_intercept(ticker_return, market_return)).when(
        market_varies, F.min(ticker_return)
    )
    beta = when(both_vary, regr_slope(ticker_return, market_return)).when(
        market_varies, 0.0
    )
    regressions_df = with_market_df.groupBy("ticker").agg(
        count("*").alias("return_days"),
        alpha.alias("alpha"),
        beta.alias("beta"),
        when(both_vary, regr_r2(ticker_return, market_return)).alias("r_squared"),
    )
    return regressions_df.where(col("return_days") >= MIN_RETURN_DAYS)
