"""JDBC sink. Requires the database's JDBC driver on the cluster's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append(
    df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Insert rows with at-least-once semantics, using one transaction per connection."""
    jdbc_options = {
        "url": url,
        "dbtable": table,
        "batchsize": "10000",
        "numPartitions": "16",
        **(options or {}),
    }
    df.write.format("jdbc").options(**jdbc_options).mode("append").save()
