"""Compute global ranks without sorting the whole table in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull

from tickledger.operators.history import PartitionedHistory
from tickledger.workspace import materialize


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add each row's descending rank by the numeric `value_col`, with nulls last.

    Equivalent to RANK() OVER (ORDER BY value_col DESC). Rows are counted per value, a running
    sum of the counts across slices gives the ranks, and the ranks are joined back.
    """
    df = materialize(df)
    counts_df = df.groupBy(col(value_col).alias("_value")).count()
    sortable_df = counts_df.withColumns(
        {"_missing": isnull("_value"), "_negated": -col("_value")}
    )
    cumulative = PartitionedHistory.of(
        sortable_df, [], ["_missing", "_negated"]
    ).running_sum("_upto", col("count"))
    ranks_df = cumulative.rows.select(
        "_value", (col("_upto") - col("count") + 1).alias(rank_col)
    )
    return df.join(
        materialize(ranks_df), col(value_col).eqNullSafe(col("_value"))
    ).drop("_value")


def with_count_rank(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add each row's descending rank by the non-null `count_col`.

    Counts that sum to n have fewer than sqrt(2n) distinct values, so their histogram fits in
    a single task: at most 1.4 million rows for a total count of one trillion.
    """
    df = materialize(df)
    histogram_df = df.groupBy(col(count_col).alias("_value")).count()
    cumulative_count = F.sum("count").over(Window.orderBy(desc("_value")))
    ranks_df = histogram_df.select(
        "_value", (cumulative_count - col("count") + 1).alias(rank_col)
    )
    return df.join(materialize(ranks_df), col(count_col) == col("_value")).drop(
        "_value"
    )
