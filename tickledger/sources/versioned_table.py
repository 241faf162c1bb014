"""Atomic overwrite and upsert for keyed tables on plain Parquet.

Each write goes to a new version directory and is committed once Spark writes `_SUCCESS`, so an
interrupted job has no effect. `replace` writes a full snapshot; `merge` writes only a delta, which
is applied to the latest snapshot at read time (merge-on-read). Merges never rewrite the table;
`fold` compacts it as maintenance. Only one writer is supported, but `fold` may run concurrently.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, isnull, lit, pmod, when
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tickledger.operators.changes import (
    DELETED,
    INSERTED,
    KEPT,
    MERGE_ACTION,
    build_range_filter,
    union_all,
    semi_join,
    anti_join,
)
from tickledger.operators.top_rows import last_per_key
from tickledger.session import cached
from tickledger.sources import catalog
from tickledger.sources.files import Location, create_empty_df

_FOLDER_NAME = re.compile(r"v(\d+)-(full|changes)-?(.*)")
_METADATA_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
    StructField("_bucket", IntegerType()),
    StructField("_partition", IntegerType()),
]
_BUCKET_COUNT = 2**16


class Version(NamedTuple):
    """A single write, either a snapshot or a delta. The label identifies its batch or input."""

    number: int
    is_full: bool
    label: str
    path: str


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing on one key column, so that a lookup reads only the buckets containing its keys.

    Values are bucketed in ranges of size `span`, which suits roughly increasing IDs and timestamps;
    without a span, they are hashed. A snapshot distributes the buckets across `partitions`
    directories. Files are sorted by bucket, so Parquet statistics allow data skipping within each.
    """

    column: str
    span: int | None = None
    partitions: int = 32

    def bucket(self) -> Column:
        """Return the bucket ID expression. Null keys are also assigned a bucket."""
        key = col(self.column)
        raw_bucket = floor(key.cast("bigint") / self.span) if self.span else F.hash(key)
        return pmod(coalesce(raw_bucket, lit(0)), lit(_BUCKET_COUNT)).cast("int")

    def touched_by(self, rows: DataFrame) -> Column:
        """Build a bucket pruning filter for `rows`. Eagerly collects at most 65,536 bucket IDs."""
        buckets = {
            bucket for (bucket,) in rows.select(self.bucket()).distinct().collect()
        }
        ids_by_col = {
            "_bucket": buckets,
            "_partition": {b % self.partitions for b in buckets},
        }
        predicates = (
            f"{name} IN ({', '.join(map(str, ids))})"
            for name, ids in ids_by_col.items()
        )
        return expr(" AND ".join(predicates)) if buckets else lit(False)


BY_ACCOUNT = BucketSpec("account_id")
BY_TRADE_ID = BucketSpec("trade_id", span=4096)


class VersionedTable:
    """A table with at most one row per key. Key comparison is null-safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        buckets: BucketSpec | None = None,
    ):
        """Pass `schema` as a DDL string if the table may be read before its first write."""
        self.spark = spark
        self.location = Location(spark, path)
        self.keys = tuple(keys)
        self.buckets = buckets
        self._schema = StructType.fromDDL(schema) if schema else None
        self._finished: set[Version] = set()

    def versions(self) -> list[Version]:
        """Return the latest committed snapshot and its subsequent deltas, oldest first."""
        active = []
        for version in reversed(self._folders()):
            if self._is_finished(version):
                active.insert(0, version)
                if version.is_full:
                    break
        return active

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def last_label(self) -> str:
        """Return the label of the latest committed version, or an empty string if there is none."""
        versions = self.versions()
        return versions[-1].label if versions else ""

    def superseded(self) -> list[str]:
        """Return the obsolete version directories that a retention job can expire."""
        active = self.versions()
        return [
            version.path
            for version in self._folders()
            if active and version < active[0]
        ]

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._visible(self._newest(self.versions()))

    def read_with_origin(self) -> DataFrame:
        """Read rows with a `merge_action`: kept since the last replace, or inserted by a merge."""
        action = when(isnull("_version"), KEPT).otherwise(INSERTED).alias(MERGE_ACTION)
        return self._visible(self._newest(self.versions()), action)

    def read_version(self, version: Version) -> DataFrame:
        """Read the rows upserted by a single merge."""
        return self._visible(
            self._scan([version]).where(col("_version") == version.number)
        )

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the rows that match `wanted` on the key columns it contains.

        The scan is pruned by bucket or, for unbucketed tables, by the range of each join key.
        Only matching rows are shuffled, provided `wanted` is small.
        """
        versions = self.versions()
        df = self._scan(versions)
        if versions:
            join_keys = [key for key in self.keys if key in wanted.columns]
            scan_filter = (
                self.buckets.touched_by(wanted)
                if self.buckets
                else build_range_filter(wanted, join_keys)
            )
            df = semi_join(df.where(scan_filter), wanted, join_keys)
        if len(versions) > 1:
            df = last_per_key(df, self.keys, ["_version"])
        return self._visible(df)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `rows` and return them, read back from storage."""
        version = self._next_version(is_full=True, label=label)
        self._write(rows, version)
        self._schema = rows.schema
        self._renew_names()
        return self._visible(self._scan([version]))

    def merge(
        self, rows: DataFrame, label: str = "", delete: Column | None = None
    ) -> DataFrame:
        """Upsert one row per key, or delete the key where `delete` is true.

        If the latest version has the same label, the call is treated as a retry and skips the
        write. Returns the upserted rows, read back from storage.
        """
        versions = self.versions()
        if label and versions and versions[-1].label == label:
            version = versions[-1]
        else:
            # The first write is often a large backlog. Storing it as a snapshot avoids sorting it.
            version = self._next_version(is_full=not versions, label=label)
            changes_df = rows.select(
                *(col(field.name).cast(field.dataType) for field in self.schema),
                lit(version.number).cast("bigint").alias("_version"),
                (lit(False) if delete is None else delete).alias("_deleted"),
            )
            self._write(changes_df, version)
        self._renew_names()
        return self.read_version(version)

    def absorb(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> DataFrame:
        """Combine incoming rows with the existing rows for their keys and upsert the result.

        `combine` must return one row per key and accept its own output as input.
        """
        incoming_df = combine(rows)
        if not self.exists():
            return self.merge(incoming_df, label)
        with cached(incoming_df):
            return self.merge(
                combine(incoming_df.unionByName(self.lookup(incoming_df))), label
            )

    def apply(self, diff_df: DataFrame, label: str = "") -> DataFrame:
        """Merge the inserts, updates and deletes produced by `diff_by_key`."""
        action = col(MERGE_ACTION)
        return self.merge(
            diff_df.where(action != KEPT), label, delete=action == DELETED
        )

    def fold(self) -> None:
        """Compact the table into a single snapshot, so readers have no deltas to apply.

        The snapshot reuses the latest delta's number and label, and each row keeps its original
        `_version`. Query results are unchanged, and concurrent merges still take precedence.
        """
        versions = self.versions()
        if len(versions) > 1:
            snapshot = self._version(versions[-1].number, True, versions[-1].label)
            Location(self.spark, snapshot.path).keep_aside()
            self._write(
                self._visible(self._newest(versions), col("_version")), snapshot
            )
            self._renew_names()

    def register(self, name: str) -> None:
        """Register the table as a SQL view that is refreshed on every subsequent write."""
        catalog.record_catalog_name(self.location, name)
        self._renew_names()

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the schema of the latest snapshot."""
        if self._schema is None:
            versions = self.versions()
            if not versions:
                raise FileNotFoundError(
                    f"No table has been written at {self.location.path}"
                )
            snapshot_df = self.spark.read.parquet(versions[0].path)
            self._schema = snapshot_df.drop(
                *(field.name for field in _METADATA_FIELDS)
            ).schema
        return self._schema

    def _folders(self) -> list[Version]:
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self.location.names()))
        return sorted(self._version(int(m[1]), m[2] == "full", m[3]) for m in matches)

    def _is_finished(self, version: Version) -> bool:
        if (
            version in self._finished
            or Location(self.spark, f"{version.path}/_SUCCESS").exists()
        ):
            self._finished.add(version)
        return version in self._finished

    def _version(self, number: int, is_full: bool, label: str) -> Version:
        name = "-".join(
            filter(None, [f"v{number:08d}", "full" if is_full else "changes", label])
        )
        return Version(number, is_full, label, f"{self.location.path}/{name}")

    def _next_version(self, is_full: bool, label: str) -> Version:
        latest_number = max((version.number for version in self._folders()), default=0)
        return self._version(latest_number + 1, is_full, label)

    def _write(self, rows: DataFrame, version: Version) -> None:
        partition_by = ["_partition"] if self.buckets and version.is_full else []
        if self.buckets:
            bucket = self.buckets.bucket()
            bucket_cols = {
                "_bucket": bucket,
                "_partition": bucket % self.buckets.partitions,
            }
            rebalanced_df = rows.withColumns(bucket_cols).hint(
                "rebalance", "_partition"
            )
            rows = rebalanced_df.sortWithinPartitions(*partition_by, "_bucket")
        # Force the `_SUCCESS` marker: some clusters disable it, so no version would ever commit.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(version.path, partitionBy=partition_by)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read raw rows. `_version` and `_deleted` are null for those written by `replace`."""
        schema = StructType([*self.schema, *_METADATA_FIELDS])
        path_groups = (
            [v.path for v in versions if v.is_full == is_full]
            for is_full in (True, False)
        )
        dfs = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in path_groups
            if paths
        ]
        return union_all(dfs) if dfs else create_empty_df(self.spark, schema)

    def _newest(self, versions: Sequence[Version]) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        snapshot_df = self._scan(versions[:1])
        deltas = versions[1:]
        if not deltas:
            return snapshot_df
        delta_df = self._scan(deltas)
        latest_df = (
            last_per_key(delta_df, self.keys, ["_version"])
            if len(deltas) > 1
            else delta_df
        )
        return anti_join(snapshot_df, delta_df, self.keys).unionByName(latest_df)

    def _visible(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        return rows.where(~col("_deleted").eqNullSafe(True)).select(
            *self.schema.names, *extra_cols
        )

    def _renew_names(self) -> None:
        for name in catalog.get_catalog_names(self.location):
            catalog.register_view(self.spark, name, self._as_sql())

    def _as_sql(self) -> str:
        """Build the SQL query equivalent to `read`."""
        locations = (
            Location(self.spark, version.path).qualified()
            for version in self.versions()
        )
        snapshot, *deltas = (f"parquet.`{location.path}`" for location in locations)
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        not_deleted = "WHERE _deleted IS NOT TRUE"
        base_filter = (
            not_deleted
            if "_deleted" in self.spark.sql(f"TABLE {snapshot}").columns
            else ""
        )
        if not deltas:
            return f"SELECT {columns} FROM {snapshot} {base_filter}"
        delta_sql = " UNION ALL ".join(f"SELECT * FROM {delta}" for delta in deltas)
        join_condition = " AND ".join(
            f"base.{key} <=> changed.{key}" for key in self.keys
        )
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
        return f"""
            SELECT {columns} FROM {snapshot} base
            ANTI JOIN ({delta_sql}) changed ON {join_condition} {base_filter}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {row_num} AS _age FROM ({delta_sql})) {not_deleted} AND _age = 1"""
