"""A plain partitioned Parquet table with exactly-once batch appends."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from tickledger.operators.changes import build_range_filter, union_all
from tickledger.sources import catalog
from tickledger.sources.exchange import Exchange
from tickledger.sources.files import Location, create_empty_df

BATCH_COLUMN = "_batch"


class AppendTable:
    """An append-only table that any Parquet reader can use.

    Every row is tagged with its batch ID. A marker file is created before each write attempt,
    so a retry can detect earlier attempts and append only the missing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ):
        """If `order_by` is set, file names follow that sort order per batch and partition."""
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.order_by = tuple(order_by)
        self.stored_schema = StructType(
            [*schema, StructField(BATCH_COLUMN, StringType())]
        )

    def read(self) -> DataFrame:
        """Read all rows. The result is empty before the first append."""
        return self.read_with_batches().select(*self.schema.names)

    def read_with_batches(self) -> DataFrame:
        """Read all rows with their batch ID in `_batch`, even after an interrupted rewrite."""
        if not self.location.exists():
            return create_empty_df(self.spark, self.stored_schema)
        if exchange := Exchange.unfinished(self.location):
            dfs = (
                self.spark.read.schema(self.stored_schema)
                .option("basePath", base)
                .parquet(*paths)
                for base, paths in exchange.present_paths().items()
            )
            return union_all([create_empty_df(self.spark, self.stored_schema), *dfs])
        return self.spark.read.schema(self.stored_schema).parquet(self.location.path)

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch. Retrying with the same rows is idempotent, even after a crash."""
        df = df.select(*self.schema.names, lit(batch_id).alias(BATCH_COLUMN))
        marker_dir = self.location / "_attempts"
        attempt = next(
            n
            for n in itertools.count()
            if (marker_dir / f"{batch_id}.{n}").create_marker()
        )
        missing_df = (
            df.exceptAll(self._already_written(df, batch_id)) if attempt else df
        )
        (
            self._arranged(missing_df)
            .write.mode("append")
            # Keeps this commit from picking up task files that a killed attempt left behind.
            .option("mapreduce.job.application.attempt.id", attempt)
            .partitionBy(*self.partition_by)
            .parquet(self.location.path)
        )
        self.renew_names(df)

    def register(self, name: str) -> None:
        """Register the table in the catalog. Subsequent writes refresh the catalog entry."""
        catalog.record_catalog_name(self.location, name)
        catalog.register_table(
            self.spark, name, self.location.path, self.schema, self.partition_by
        )

    def renew_names(self, appended_df: DataFrame | None = None) -> None:
        """Refresh the table's catalog entries and register any partitions in `appended_df`."""
        for name in filter(
            self.spark.catalog.tableExists, catalog.get_catalog_names(self.location)
        ):
            if appended_df is not None and self.partition_by:
                partitions = appended_df.select(*self.partition_by).distinct().collect()
                catalog.add_partitions(self.spark, name, partitions)
            self.spark.catalog.refreshTable(name)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition to write few files per partition. Large partitions or keys are still split."""
        if not self.order_by:
            return df.hint("rebalance", *self.partition_by)
        sort_columns = [*self.partition_by, *self.order_by]
        repartitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*sort_columns, "_origin")
        return repartitioned_df.drop("_origin").sortWithinPartitions(*sort_columns)

    def _already_written(self, df: DataFrame, batch_id: str) -> DataFrame:
        existing_df = self.read_with_batches().where(col(BATCH_COLUMN) == batch_id)
        if self.partition_by:
            existing_df = existing_df.where(build_range_filter(df, self.partition_by))
        return existing_df.select(*df.columns)
