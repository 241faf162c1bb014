"""Read an extract: a directory with one Parquet table per input, named `<table>.parquet`.

The bronze layer and the flattened change feed use the same naming convention, so their
directories can be used wherever an extract is expected.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickledger.sources.files import Location
from tickledger.sources.schemas import BronzeTable, Table

QUOTE_FRAMES = "quote_frames"
# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


class BronzeSource(Protocol):
    """Interface for reading bronze tables."""

    spark: SparkSession

    def read(self, table: BronzeTable) -> DataFrame:
        """Read a table with its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table within an extract."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Extract:
    """A directory of input tables. Each may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, dropping any undeclared partition columns."""
        path = table_path(self.folder, table.full_name)
        return (
            self.spark.read.schema(table.schema)
            .parquet(path)
            .select(*table.schema.names)
        )

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(table_path(self.folder, table.full_name))

    def quote_frames(self) -> DataFrame:
        """Read the wide-format quote downloads. Their schema determines the tickers covered."""
        return self.spark.read.parquet(table_path(self.folder, QUOTE_FRAMES))

    def quote_table(self) -> Table:
        """Return the quote table definition for `stream`, using the existing files' schema."""
        return Table(QUOTE_FRAMES, self.quote_frames().schema)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table from the beginning. Every file added later is treated as new rows."""
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        path = table_path(self.folder, table.full_name)
        if Location(self.spark, path).is_folder():
            return reader.parquet(path)
        # The file source only accepts directories and globs, so match a single file with a glob.
        return reader.parquet(table_path(self.folder, "{" + table.full_name + "}"))
