"""Explode rows along a time series without shuffling the exploded output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from tickledger.workspace import materialize

SERIES = "series"


def collect_series_per_key(df: DataFrame, key: str) -> DataFrame:
    """Collect the non-key columns into one `series` array per key, sorted by those columns in order.

    Each key must have a bounded number of entries, such as one per day.
    """
    entry = struct(*df.drop(key).columns)
    return materialize(
        df.groupBy(key).agg(sort_array(collect_list(entry)).alias(SERIES))
    )


def join_and_explode_series(
    df: DataFrame, series_df: DataFrame, together: str, part: Column | None = None
) -> DataFrame:
    """Join each row to its key's series and explode it, or the subset `part`, into entry fields.

    The result is partitioned by the `together` column, so aggregating by it needs no extra shuffle.
    The explode runs last. If the series are small enough to broadcast, Spark skips the second
    repartition; otherwise that repartition shuffles each row once, along with its array.
    """
    entries = (col(SERIES) if part is None else part).alias(SERIES)
    joined_df = df.repartition(together).join(series_df, series_df.drop(SERIES).columns)
    repartitioned_df = joined_df.select(*df.columns, entries).repartition(together)
    return repartitioned_df.select(*df.columns, inline(SERIES))
