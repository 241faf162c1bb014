"""Persistent log of bronze appends that supports time travel reads."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    current_timestamp,
    desc,
    input_file_name,
    lit,
    row_number,
)

from tickledger.operators.changes import union_all
from tickledger.sources.append_table import BATCH_COLUMN, AppendTable
from tickledger.sources.bronze import INGESTED_DAY, BronzeLayer
from tickledger.sources.schemas import (
    BIGINT,
    BRONZE_TABLES,
    STRING,
    TIMESTAMP,
    BronzeTable,
    struct_of,
)

_SCHEMA = struct_of(
    table_name=STRING, committed_at=TIMESTAMP, added_files=BIGINT, added_rows=BIGINT
)


class AppendHistory:
    """Append log with one entry per table and non-empty batch. Unaffected by compaction."""

    def __init__(self, bronze: BronzeLayer):
        self.bronze = bronze
        self.entries = AppendTable(
            bronze.spark, f"{bronze.location.path}/appends", _SCHEMA
        )

    def record(self, batch_id: str, start_date: date) -> None:
        """Record a completed batch's file and row counts, unless already recorded.

        Only ingest dates on or after `start_date` are scanned.
        """

        def read_batch_rows(table: BronzeTable) -> DataFrame:
            df = (
                self.bronze.table(table)
                .read_with_batches()
                .where(col(BATCH_COLUMN) == batch_id)
            )
            if INGESTED_DAY in df.columns:
                df = df.where(col(INGESTED_DAY) >= start_date)
            file_path = input_file_name().alias("file_path")
            return df.select(lit(table.name).alias("table_name"), file_path)

        counts = (
            union_all(map(read_batch_rows, BRONZE_TABLES))
            .groupBy("table_name")
            .agg(
                count_distinct("file_path").alias("added_files"),
                F.count("*").alias("added_rows"),
            )
        )
        existing_entries = self.entries.read_with_batches().where(
            col(BATCH_COLUMN) == batch_id
        )
        new_entries = counts.join(existing_entries, "table_name", "left_anti")
        self.entries.append(
            new_entries.withColumn("committed_at", current_timestamp()), batch_id
        )

    def read(self) -> DataFrame:
        """Return all entries with their `batch` and a 1-based `append_no` per table."""
        commit_window = Window.partitionBy("table_name").orderBy(
            "committed_at", "batch"
        )
        entries = self.entries.read_with_batches().withColumnRenamed(
            BATCH_COLUMN, "batch"
        )
        return entries.withColumn(
            "append_no", row_number().over(commit_window).cast("bigint")
        )

    def latest(self, table: BronzeTable, count: int = 3) -> DataFrame:
        """Return a table's latest `count` entries, newest first."""
        return self._of(table).orderBy(desc("append_no")).limit(count)

    def as_of(self, table: BronzeTable, append_no: int) -> DataFrame:
        """Read a table as of `append_no`, excluding rows from later appends."""
        later_appends = self._of(table).where(col("append_no") > append_no)
        df = self.bronze.table(table).read_with_batches()
        snapshot_df = df.join(
            later_appends.select(col("batch").alias(BATCH_COLUMN)),
            BATCH_COLUMN,
            "left_anti",
        )
        return snapshot_df.select(*table.schema.names)

    def with_totals(self) -> DataFrame:
        """Return all entries with `total_rows`, the `as_of` row count, scanning each table once."""
        batch_counts = union_all(
            self.bronze.table(table)
            .read_with_batches()
            .groupBy(
                lit(table.name).alias("table_name"), col(BATCH_COLUMN).alias("batch")
            )
            .count()
            for table in BRONZE_TABLES
        )
        # Rows that predate the log have a null append_no, so they sort first in the running total.
        running_total = F.sum("count").over(
            Window.partitionBy("table_name").orderBy("append_no")
        )
        joined_df = (
            self.read()
            .join(batch_counts, ["table_name", "batch"], "full")
            .fillna(0, ["count"])
        )
        return (
            joined_df.withColumn("total_rows", running_total)
            .dropna(subset="append_no")
            .drop("count")
        )

    def _of(self, table: BronzeTable) -> DataFrame:
        return self.read().where(col("table_name") == table.name)
