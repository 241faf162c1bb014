"""Reshape wide quote downloads (`<field>_<ticker>` columns) into bars and price snapshots."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from tickledger.functions.money import nearest_price
from tickledger.functions.parsing import finite_or_null, whole_number
from tickledger.models.silver import BAR_PRICES
from tickledger.operators.top_rows import last_per_key

# Maps each source column prefix to its bar column name.
_FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}


def get_quoted_tickers(quotes: DataFrame) -> list[str]:
    """Return the distinct tickers in the column names, preserving their case."""
    parts = (column.partition("_") for column in quotes.columns)
    return list(dict.fromkeys(ticker for field, _, ticker in parts if field in _FIELDS))


def _unpivot_bars(quotes: DataFrame) -> DataFrame:
    def parse_value(column: str) -> Column:
        raw_value = col(f"`{column}`") if column in quotes.columns else lit(None)
        return finite_or_null(raw_value.cast("double"))

    def build_bar(ticker: str) -> Column:
        values = [
            parse_value(f"{field}_{ticker}").alias(name)
            for field, name in _FIELDS.items()
        ]
        return struct(lit(ticker.upper()).alias("ticker"), *values)

    per_ticker = inline(array(*map(build_bar, get_quoted_tickers(quotes))))
    bars = quotes.select("download_id", "bar_no", "fetched_at", "bar_at", per_ticker)
    return bars.withColumn("complete", reduce(and_, map(isnotnull, _FIELDS.values())))


def extract_minute_bars(quotes: DataFrame) -> DataFrame:
    """Return one row per download, bar and ticker, dropping bars with all values missing.

    NaN and infinity are treated as missing.
    """
    value_columns = list(_FIELDS.values())
    bars = _unpivot_bars(quotes).dropna(how="all", subset=value_columns)
    return bars.select(
        "download_id", "bar_no", "ticker", "bar_at", *value_columns, "complete"
    )


def get_latest_bars(quotes: DataFrame) -> DataFrame:
    """Return the latest complete bar per download and ticker, falling back to an incomplete one."""
    return last_per_key(
        _unpivot_bars(quotes), ["download_id", "ticker"], ["complete", "bar_no"]
    )


def to_snapshots(latest_bars: DataFrame) -> DataFrame:
    """Convert the complete bars to price snapshots, timestamped with the download time."""
    return latest_bars.where("complete").select(
        "download_id",
        "ticker",
        *(nearest_price(col(name)).alias(name) for name in BAR_PRICES),
        whole_number(col("volume")).alias("volume"),
        "fetched_at",
    )


def unquoted(latest_bars: DataFrame) -> DataFrame:
    """Return the download and ticker pairs that have no complete bar, and so no snapshot."""
    return latest_bars.where(~col("complete")).select(
        "download_id", "ticker", "fetched_at"
    )
