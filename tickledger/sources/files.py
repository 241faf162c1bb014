"""File operations for tables, on any Hadoop-compatible file system.

This module never deletes data. Superseded files are archived for a retention policy to expire.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

REPLACED = "_replaced"


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Location:
    """A file or directory path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._fs, self._hadoop_path = get_filesystem_and_path(spark, self.path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def is_same_as(self, path: str) -> bool:
        """Return whether `path` resolves to the same fully qualified path."""
        other_fs, other_path = get_filesystem_and_path(self.spark, str(path))
        return other_fs.makeQualified(other_path).equals(
            self._fs.makeQualified(self._hadoop_path)
        )

    def qualified(self) -> "Location":
        """Return the fully qualified location, which resolves the same way in any session."""
        return Location(
            self.spark, self._fs.makeQualified(self._hadoop_path).toString()
        )

    def is_folder(self) -> bool:
        """Return whether this path is a directory. The path must exist."""
        return self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create_marker(self) -> bool:
        """Create an empty marker file and return whether it was newly created."""
        return self._fs.createNewFile(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def keep_aside(self) -> None:
        """Archive this path, if it exists, in the sibling `_replaced` directory for recovery."""
        parent_dir, _, name = self.path.rpartition("/")
        if self.exists():
            self.move_to(
                Location(
                    self.spark, f"{parent_dir}/{REPLACED}/{uuid.uuid4().hex}/{name}"
                )
            )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
