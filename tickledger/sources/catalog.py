"""Register tables in the Spark catalog so they can be queried with SQL.

A table's catalog names are stored in its directory, so the next writer can refresh the entries.
"""

from collections.abc import Sequence

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

from tickledger.sources.files import Location

_CATALOG_NAMES_DIR = "_names"


def create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    """Create a namespace at `path` if it does not already exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(path)}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Reject managed tables, whose files would be deleted."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; choose another namespace"
            )
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory as an external table, replacing any existing definition."""
    drop_table(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {_quote_identifier(name)} ({schema.toNullable().toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_literal(path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def add_partitions(spark: SparkSession, name: str, partitions: Sequence[Row]) -> None:
    """Add the given partitions to the catalog without running full partition discovery."""

    def build_partition_clause(partition: Row) -> str:
        assignments = (
            f"{column} = {'NULL' if value is None else _quote_literal(str(value))}"
            for column, value in partition.asDict().items()
        )
        return f"PARTITION ({', '.join(assignments)})"

    if partitions:
        clauses = " ".join(map(build_partition_clause, partitions))
        spark.sql(f"ALTER TABLE {_quote_identifier(name)} ADD IF NOT EXISTS {clauses}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view if its namespace exists in this session's catalog."""
    if spark.catalog.databaseExists(name.rpartition(".")[0]):
        spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS {query}")


def record_catalog_name(table: Location, name: str) -> None:
    """Record a catalog name as a marker file in the table's directory."""
    (table / _CATALOG_NAMES_DIR / name).create_marker()


def get_catalog_names(table: Location) -> list[str]:
    """Return the catalog names recorded in the table's directory."""
    return (table / _CATALOG_NAMES_DIR).names()


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
