"""The bronze layer: four append-only tables of raw rows, with point-in-time views."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    input_file_name,
    lit,
    md5,
    nullif,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from tickledger.functions.utc import iso_text, utc_date
from tickledger.operators.changes import union_all
from tickledger.session import default_settings, run_concurrently
from tickledger.sources import catalog
from tickledger.sources.append_table import BATCH_COLUMN, AppendTable
from tickledger.sources.extract import BronzeSource, Extract, table_path
from tickledger.sources.files import Location
from tickledger.sources.schemas import (
    ACCOUNTS,
    BRONZE_TABLES,
    MARKET_PRICES,
    POSITIONS,
    STRING,
    TIMESTAMP,
    TRADES,
    BronzeTable,
    struct_of,
)

INGESTED_DAY = "ingested_day"
TICKER_KEY = "ticker_key"
_PARTITION_FIELDS = struct_of(ingested_day=DateType(), ticker_key=STRING)
_LOADED_MARKER = "_loaded"
# Writing one file per ticker is slow regardless of row count, so parallelize even small batches.
_MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}

PARTITION_COLUMNS = {
    TRADES: [INGESTED_DAY],
    POSITIONS: [INGESTED_DAY],
    ACCOUNTS: [],
    MARKET_PRICES: [INGESTED_DAY, TICKER_KEY],
}


def ticker_key(ticker: Column) -> Column:
    """Return the ticker as a partition value, or its MD5 hash if it is not a safe directory name.

    The original ticker is kept in the data files, because directory names cannot distinguish
    null from an empty string or, on some file systems, letter case and Unicode forms.
    """
    return when(ticker.rlike(r"^[A-Z0-9.-]{1,31}\z"), ticker).otherwise(md5(ticker))


def conform_to_schema(df: DataFrame, table: BronzeTable) -> DataFrame:
    """Cast to the table's declared schema, dropping extra columns and null-filling missing ones.

    Typed values are converted to the feeds' wire format: decimals and booleans become strings,
    and timestamps become ISO strings or epoch microseconds.
    """
    input_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if input_types.get(field.name) == field.dataType:
            return field.name
        if input_types.get(field.name) == TIMESTAMP:
            encode = iso_text if field.dataType == STRING else unix_micros
            return encode(field.name).alias(field.name)
        source_col = col(field.name) if field.name in input_types else lit(None)
        return source_col.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, table.schema))


class BronzeLayer:
    """The four bronze tables under one directory, which can also be read as an extract."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def table(self, table: BronzeTable) -> AppendTable:
        """Return the backing table, with the declared columns followed by partition columns."""
        partition_by = PARTITION_COLUMNS[table]
        schema = StructType(
            [*table.schema, *(_PARTITION_FIELDS[name] for name in partition_by)]
        )
        path = table_path(self.location.path, table.full_name)
        return AppendTable(self.spark, path, schema, partition_by)

    def read(self, table: BronzeTable) -> DataFrame:
        """Read a table with its declared schema. The result is empty before the first append."""
        if not self.location.exists():
            raise FileNotFoundError(f"There is no bronze layer at {self.location.path}")
        return self.table(table).read().select(*table.schema.names)

    def read_as_stored(self, table: BronzeTable) -> DataFrame:
        """Read a table's data columns with the schema inferred from its files."""
        append_table = self.table(table)
        return self.spark.read.parquet(append_table.location.path).drop(
            BATCH_COLUMN, *append_table.partition_by
        )

    def append(self, table: BronzeTable, df: DataFrame, batch: str) -> None:
        """Append a batch to a table idempotently."""
        df = conform_to_schema(df, table).withColumn(
            INGESTED_DAY, utc_date("_ingested_at")
        )
        by_ticker = TICKER_KEY in PARTITION_COLUMNS[table]
        if by_ticker:
            df = df.withColumn(TICKER_KEY, ticker_key(col("ticker")))
        with default_settings(
            df.sparkSession, _MANY_FILES_SETTINGS if by_ticker else {}
        ):
            self.table(table).append(df, batch)

    def load(
        self, history: BronzeSource, tables: Sequence[BronzeTable] = BRONZE_TABLES
    ) -> None:
        """Backfill the tables from historical data, skipping any that are already loaded."""

        def backfill_table(table: BronzeTable) -> None:
            loaded_marker = self.table(table).location / _LOADED_MARKER
            if not loaded_marker.exists():
                self.append(table, history.read(table), "history")
                loaded_marker.create_marker()

        run_concurrently(
            self.spark, [partial(backfill_table, table) for table in tables]
        )

    def set_up(self, namespace: str, history: Extract) -> None:
        """Rebuild the layer from historical data, archiving existing files in `_replaced`.

        Nothing is modified unless the historical data exists and is in a different directory.
        """
        if self.location.is_same_as(history.folder):
            raise ValueError("A bronze layer cannot be set up from its own folder")
        for table in BRONZE_TABLES:
            history.read(table)
        catalog.create_namespace(self.spark, namespace, self.location.path)
        for table in BRONZE_TABLES:
            catalog.drop_table(self.spark, f"{namespace}.{table.name}")
            self.table(table).location.keep_aside()
        self.load(history)
        self.register(namespace)

    def register(self, namespace: str) -> None:
        """Register the four tables in the catalog. Later appends keep the entries up to date."""
        catalog.create_namespace(self.spark, namespace, self.location.path)
        for table in BRONZE_TABLES:
            self.table(table).register(f"{namespace}.{table.name}")

    def partition_counts(self) -> DataFrame:
        """Count the rows per partition. Null and empty tickers are grouped together as null."""

        def count_by_partition(table: BronzeTable) -> DataFrame:
            partition_by = PARTITION_COLUMNS[table]
            day = col(INGESTED_DAY) if INGESTED_DAY in partition_by else lit(None)
            ticker = (
                nullif("ticker", lit("")) if TICKER_KEY in partition_by else lit(None)
            )
            grouped = (
                self.table(table)
                .read()
                .groupBy(
                    lit(table.name).alias("table_name"),
                    day.cast("date").alias(INGESTED_DAY),
                    ticker.cast("string").alias("ticker"),
                )
            )
            return grouped.agg(count("*").alias("row_count"))

        return union_all(map(count_by_partition, BRONZE_TABLES))

    def append_history(self, table: BronzeTable) -> DataFrame:
        """Return the row and file counts of each batch in a table, newest first."""
        df = self.table(table).read_with_batches().withColumn("file", input_file_name())
        batches_df = df.groupBy(col(BATCH_COLUMN).alias("batch")).agg(
            F.max("_ingested_at").alias("written_at"),
            count_distinct("file").alias("added_files"),
            count("*").alias("added_rows"),
        )
        return batches_df.orderBy(desc("written_at"))


@dataclass(frozen=True)
class PointInTimeBronze:
    """A view of bronze as of a timestamp. Bronze is append-only, so no snapshots are needed."""

    source: BronzeSource
    instant: datetime

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def read(self, table: BronzeTable) -> DataFrame:
        """Read the rows ingested at or before `instant`."""
        return self.source.read(table).where(col("_ingested_at") <= lit(self.instant))
