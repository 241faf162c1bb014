"""Purge the records of closed accounts from bronze."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tickledger.operators.changes import union_all
from tickledger.session import run_concurrently
from tickledger.sources.bronze import INGESTED_DAY, BronzeLayer
from tickledger.sources.rewriting import (
    ingested_day_column,
    commit_verified_rewrites,
    rewrite_partitions,
)
from tickledger.sources.schemas import ACCOUNTS, CHANGE_TABLES, DELETE, BronzeTable
from tickledger.sources.versioned_table import VersionedTable
from tickledger.workspace import materialize


def purged_accounts(bronze: BronzeLayer) -> VersionedTable:
    """Return the table of purged accounts, which stores only their IDs."""
    path = f"{bronze.location.path}/purged_accounts"
    return VersionedTable(bronze.spark, path, ["account_id"], "account_id bigint")


def purge_closed_accounts(bronze: BronzeLayer) -> DataFrame:
    """Remove all rows of accounts deleted at the source and return per-partition counts.

    The IDs are saved first because the purge also removes the CDC deletes that identify them. A
    rerun therefore completes an interrupted purge and removes late-arriving rows. Only affected
    daily partitions are rewritten. Their old files are moved to `_replaced`, and the erasure
    is complete once that directory has been expired.
    """
    for table in CHANGE_TABLES:
        commit_verified_rewrites(bronze.table(table))
    purged_table = purged_accounts(bronze)
    deleted_ids_df = (
        bronze.read(ACCOUNTS).where(col("_cdc_op") == DELETE).select("account_id")
    )
    closed = purged_table.replace(
        purged_table.read().union(deleted_ids_df.dropna()).distinct()
    )
    purge_tasks = [
        partial(_purge_table, bronze, table, closed) for table in CHANGE_TABLES
    ]
    return union_all(run_concurrently(bronze.spark, purge_tasks))


def _purge_table(
    bronze: BronzeLayer, table: BronzeTable, closed: DataFrame
) -> DataFrame:
    target_table = bronze.table(table)
    partition = struct(ingested_day_column(target_table)).alias("partition")
    account_counts_df = target_table.read().groupBy(partition, "account_id").count()
    counts_before_df = materialize(
        account_counts_df.join(
            closed.withColumn("closed", lit(True)), "account_id", "left"
        )
        .groupBy("partition")
        .agg(
            F.sum("count").alias("rows_before"),
            count("closed").alias("accounts_purged"),
        )
    )
    affected_partitions_df = counts_before_df.where(col("accounts_purged") > 0).select(
        "partition.*"
    )
    if days := [day for (day,) in affected_partitions_df.collect()]:
        rewrite_partitions(
            target_table,
            days,
            arrange=lambda df: df.hint("rebalance", *target_table.partition_by),
            keep=lambda df: df.join(closed, "account_id", "left_anti"),
        )
    counts_after_df = (
        target_table.read().groupBy(partition).agg(count("*").alias("rows_after"))
    )
    return counts_before_df.join(counts_after_df, "partition", "left").select(
        lit(table.name).alias("table_name"),
        f"partition.{INGESTED_DAY}",
        "rows_before",
        coalesce("rows_after", lit(0)).alias("rows_after"),
        "accounts_purged",
    )
