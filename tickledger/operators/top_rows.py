"""Select the top N rows per key.

Spark plans a filter on `row_number` as a partial WindowGroupLimit before the shuffle.
Each map task therefore emits at most `limit` rows per key, regardless of skew, and
columns that the caller does not use are still pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    row_number_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `row_number_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(row_number_col, row_number).where(col(row_number_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Null is treated as a regular key value."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, with nulls ordered before all other values."""
    return first_per_key(df, keys, descending(order))


def descending(order: Sequence[str]) -> list[Column]:
    """Return descending, nulls-last sort expressions for the given columns."""
    return [desc_nulls_last(name) for name in order]
