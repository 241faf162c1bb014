"""Compact the small files produced by frequent appends into fewer large files.

Only fragmented days are rewritten (see `rewriting`); an unpartitioned table is treated as a single
null day. Do not compact a day that is still being ingested; use `before` to exclude it. Do not
compact the source of a file stream either, as it would reprocess the compacted files as new rows.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count, lit, pmod, struct, xxhash64

from tickledger.sources.append_table import BATCH_COLUMN, AppendTable
from tickledger.sources.bronze import INGESTED_DAY
from tickledger.sources.rewriting import (
    ingested_day_column,
    commit_verified_rewrites,
    rewrite_partitions,
)
from tickledger.workspace import materialize

TARGET_FILE_BYTES = 128 * 2**20


def get_data_file_stats(table: AppendTable, before: date | None = None) -> DataFrame:
    """Return each data file's partition, `bytes` and `rows`, without reading data columns."""
    df = table.read_with_batches()
    if before and table.partition_by:
        df = df.where(col(INGESTED_DAY) < lit(before))
    return df.groupBy(
        ingested_day_column(table),
        *table.partition_by[1:],
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("bytes"),
    ).agg(count("*").alias("rows"))


def compact(
    table: AppendTable,
    before: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a table and return each day's file count before and after."""
    commit_verified_rewrites(table)
    files = materialize(get_data_file_stats(table, before))
    targets_df = files.groupBy(INGESTED_DAY, *table.partition_by[1:]).agg(
        count("*").alias("_files"), ceil(F.sum("bytes") / target_bytes).alias("_wanted")
    )
    plan_df = targets_df.groupBy(INGESTED_DAY).agg(
        F.sum("_wanted").alias("files"),
        bool_or(col("_files") > col("_wanted")).alias("due"),
    )
    targets_by_day = dict(plan_df.where("due").select(INGESTED_DAY, "files").collect())
    if targets_by_day:
        tasks = max(
            sum(targets_by_day.values()), table.spark.sparkContext.defaultParallelism
        )
        rewrite_partitions(
            table,
            list(targets_by_day),
            partial(_in_shares, table=table, wanted=targets_df, tasks=tasks),
        )
    counts_after_df = _count_files_per_day(
        get_data_file_stats(table, before), "files_after"
    )
    counts_df = _count_files_per_day(files, "files_before").join(counts_after_df, "day")
    return counts_df.select("day.*", "files_before", "files_after")


def _count_files_per_day(files: DataFrame, name: str) -> DataFrame:
    return files.groupBy(struct(INGESTED_DAY).alias("day")).agg(count("*").alias(name))


def _in_shares(
    rows: DataFrame, table: AppendTable, wanted: DataFrame, tasks: int
) -> DataFrame:
    """Repartition to each table partition's target file count, so large days use more tasks."""
    rows = rows.withColumn(
        "_origin", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    partition_key = struct(ingested_day_column(table), *table.partition_by[1:])
    targets_df = materialize(
        wanted.select(partition_key.alias("_partition"), "_wanted")
    )
    if table.partition_by:
        rows = rows.join(targets_df, partition_key == col("_partition"))
    else:
        rows = rows.withColumn("_wanted", targets_df.select("_wanted").scalar())
    # Assign a partition's splits to consecutive tasks, so no two end up in the same file.
    task_id = pmod(F.hash(partition_key) + pmod("_origin", "_wanted"), lit(tasks))
    sort_col = "_ingested_at" if "_ingested_at" in rows.columns else BATCH_COLUMN
    repartitioned_df = rows.repartitionById(tasks, task_id.cast("int"))
    return repartitioned_df.sortWithinPartitions(*table.partition_by, sort_col)
