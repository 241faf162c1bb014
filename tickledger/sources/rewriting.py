"""Rewrite daily partitions of an append table, or all files of an unpartitioned one.

New files are written to a staging directory inside the table and swapped in only after their row
counts are verified. Old files are archived in the sibling `_replaced` directory. If a swap is
interrupted, `commit_verified_rewrites` completes it. Until then `AppendTable.read` still returns
all rows, but reading the directory directly or through the catalog may miss some.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickledger.sources.append_table import AppendTable
from tickledger.sources.bronze import INGESTED_DAY
from tickledger.sources.exchange import Exchange, list_data_entries

Transform = Callable[[DataFrame], DataFrame]


class RewriteError(RuntimeError):
    """The staged files failed row count validation; nothing was replaced."""


def ingested_day_column(table: AppendTable) -> Column:
    """Return the `ingested_day` column, or a null date for an unpartitioned table."""
    day = col(INGESTED_DAY) if table.partition_by else lit(None).cast("date")
    return day.alias(INGESTED_DAY)


def rewrite_partitions(
    table: AppendTable,
    days: Sequence[date | None],
    arrange: Transform,
    keep: Transform = lambda df: df,
) -> None:
    """Rewrite the given days, filtering rows with `keep` and laying out files with `arrange`."""
    reader = table.spark.read.schema(table.stored_schema)
    if table.partition_by:
        entries = [f"{INGESTED_DAY}={day}" for day in days]
    else:
        entries = list_data_entries(table.location)

    def read_filtered() -> DataFrame:
        paths = [f"{table.location.path}/{entry}" for entry in entries]
        source_reader = table.spark.read.schema(table.stored_schema).option(
            "basePath", table.location.path
        )
        return keep(source_reader.parquet(*paths))

    def count_by_day(df: DataFrame) -> set[tuple]:
        return set(map(tuple, df.groupBy(ingested_day_column(table)).count().collect()))

    exchange = Exchange(table.location)
    staging = exchange.staging
    output_df = arrange(read_filtered()).select(*table.stored_schema.names)
    output_df.write.parquet(staging.path, partitionBy=list(table.partition_by))
    if mismatches := count_by_day(reader.parquet(staging.path)) ^ count_by_day(
        read_filtered()
    ):
        failed_partitions = sorted(
            {str(day or table.location.path) for day, _ in mismatches}
        )
        raise RewriteError(
            f"Row counts differ after rewriting {', '.join(failed_partitions)}"
        )
    exchange.begin(entries)
    commit_verified_rewrites(table)


def commit_verified_rewrites(table: AppendTable) -> None:
    """Swap in the staged files of every rewrite that passed row count validation."""
    while exchange := Exchange.unfinished(table.location):
        exchange.finish()
        table.renew_names()
