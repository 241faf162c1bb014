"""Row count, freshness and data validity checks for the bronze tables."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from tickledger.functions.utc import to_micros, period_index, seconds_between
from tickledger.models.silver import text_parse_expressions
from tickledger.operators.changes import union_all
from tickledger.operators.top_rows import top_per_key
from tickledger.sources.extract import BronzeSource
from tickledger.sources.schemas import ARRIVAL_ORDER, BRONZE_TABLES, BronzeTable
from tickledger.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

FRESHNESS_LIMIT = timedelta(seconds=60)
FLUSH_INTERVAL = timedelta(seconds=30)
MAX_REPORTED_FLUSHES = 3
FRESH, STALE, EMPTY = "fresh", "stale", "empty"


class EmptyTablesError(RuntimeError):
    """Raised when one or more bronze tables are empty; `tables` lists their names."""

    def __init__(self, tables: list[str]):
        super().__init__(
            f"No rows in {', '.join(tables)}; check that ingestion is running"
        )
        self.tables = tables


class UnparseableValuesError(ValueError):
    """Raised when bronze contains strings that cannot be parsed to their target types."""


def report_per_table(
    bronze: BronzeSource,
    build_report: Callable[[DataFrame, BronzeTable], DataFrame],
    tables: Iterable[BronzeTable] = BRONZE_TABLES,
) -> DataFrame:
    """Build a report for each table and union the results with a leading `table_name` column."""
    return union_all(
        build_report(bronze.read(table), table).select(
            lit(table.full_name).alias("table_name"), "*"
        )
        for table in tables
    )


def table_sizes(bronze: BronzeSource) -> DataFrame:
    """Return `row_count` and `last_ingested_at` for each of the four bronze tables."""
    aggregations = [
        F.count("*").alias("row_count"),
        F.max("_ingested_at").alias("last_ingested_at"),
    ]
    return report_per_table(bronze, lambda df, _: df.agg(*aggregations))


def build_health_report(sizes: DataFrame) -> DataFrame:
    """Report per-table and total row counts, and whether all tables are non-empty."""
    is_empty = col("row_count") == 0
    table_stats = struct("table_name", "row_count", is_empty.alias("is_empty"))
    summary = sizes.agg(
        collect_list(table_stats).alias("each"),
        F.sum("row_count").alias("total_rows"),
        F.count("*").alias("tables_checked"),
        bool_and(~is_empty).alias("gate_passed"),
    )
    return summary.select(inline("each"), *summary.columns[1:])


def require_non_empty_tables(sizes: DataFrame) -> None:
    """Raise EmptyTablesError if any table in `sizes` has no rows."""
    empty_tables = sorted(
        row.table_name for row in sizes.where(col("row_count") == 0).collect()
    )
    if empty_tables:
        raise EmptyTablesError(empty_tables)


def build_freshness_report(
    sizes: DataFrame,
    as_of: datetime | None = None,
    max_age: timedelta = FRESHNESS_LIMIT,
) -> DataFrame:
    """Report each table's freshness at `as_of` (default: the latest ingestion across tables)."""
    reference_time = lit(as_of) if as_of else F.max("last_ingested_at")
    table_stats = collect_list(struct("table_name", "last_ingested_at"))
    table_ages = (
        sizes.agg(table_stats.alias("each"), reference_time.alias("as_of"))
        .select(inline("each"), "as_of")
        .withColumn("age_seconds", seconds_between("last_ingested_at", "as_of"))
    )
    status = (
        when(isnull("last_ingested_at"), EMPTY)
        .when(col("age_seconds") > max_age.total_seconds(), STALE)
        .otherwise(FRESH)
    )
    return table_ages.withColumn("status", status)


def warn_if_stale(freshness_report: DataFrame) -> None:
    """Log a warning for each stale table. Staleness never fails a job."""
    for row in freshness_report.where(col("status") == STALE).collect():
        log.warning(
            "%s has had no new rows for %.0f seconds", row.table_name, row.age_seconds
        )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, type and exact null, empty and distinct counts.

    The table is scanned once, unpivoted and partially aggregated by value before the shuffle.
    Timestamps are compared as epoch microseconds, so each value is a number or a string.
    """
    value_structs, metadata_structs = [], []
    for column_no, field in enumerate(df.schema, start=1):
        value = col(field.name)
        is_string = isinstance(field.dataType, StringType)
        numeric_value = (
            unix_micros(value) if isinstance(field.dataType, TimestampType) else value
        )
        ordinal = lit(column_no).cast("bigint").alias("column_no")
        value_structs.append(
            struct(
                ordinal,
                (value if is_string else lit(None)).cast("string").alias("text"),
                (lit(None) if is_string else numeric_value)
                .cast("bigint")
                .alias("number"),
            )
        )
        name = lit(field.name)
        data_type = lit(field.dataType.simpleString())
        metadata_structs.append(
            struct(name.alias("column_name"), ordinal, data_type.alias("data_type"))
        )

    is_null = isnull("text") & isnull("number")
    counts = (
        df.select(inline(array(*value_structs)))
        .groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            F.sum(when(col("text") == "", col("count"))).alias("empty_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    schema_df = df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*metadata_structs))
    )
    profile = schema_df.join(counts, "column_no", "left").fillna(0)
    return profile.select(*schema_df.columns, *counts.columns[1:])


def summarise_flushes(df: DataFrame) -> DataFrame:
    """Count the rows ingested per flush interval, treating each interval as one append."""
    interval_end = (period_index("_ingested_at", FLUSH_INTERVAL) + 1) * to_micros(
        FLUSH_INTERVAL
    )
    intervals = df.groupBy(timestamp_micros(interval_end).alias("written_at"))
    return intervals.agg(F.count("*").alias("added_rows"))


def flush_history(
    bronze: BronzeSource, max_flushes: int = MAX_REPORTED_FLUSHES
) -> DataFrame:
    """Return each table's latest `max_flushes` appends, with the total row count after each.

    Flush numbers and running totals are derived by subtracting from the table's totals, so
    only the reported appends need to be sorted.
    """
    flushes = report_per_table(bronze, lambda df, _: summarise_flushes(df))
    totals = flushes.groupBy("table_name").agg(
        F.count("*").alias("flushes"), F.sum("added_rows").alias("rows")
    )
    latest_flushes = top_per_key(
        flushes, ["table_name"], [desc("written_at")], max_flushes
    )
    reverse_running_total = F.sum("added_rows").over(
        Window.partitionBy("table_name").orderBy("place")
    )
    return latest_flushes.join(totals, "table_name").select(
        "table_name",
        (col("flushes") - col("place") + 1).alias("flush_no"),
        "written_at",
        lit("append").alias("operation"),
        "added_rows",
        (col("rows") - reverse_running_total + col("added_rows")).alias("total_rows"),
    )


def find_unparseable_values(bronze: BronzeSource) -> DataFrame:
    """Return each string that silver would parse as null, with its source row and copy count."""

    def find_parse_failures(df: DataFrame, table: BronzeTable) -> DataFrame:
        value_structs = [
            struct(
                lit(name).alias("column_name"),
                when(parsed.isNull(), col(name)).alias("raw_value"),
            )
            for name, parsed in text_parse_expressions(table).items()
        ]
        return df.select(*ARRIVAL_ORDER, inline(array(*value_structs))).dropna(
            subset="raw_value"
        )

    failures = report_per_table(bronze, find_parse_failures)
    return failures.groupBy(*failures.columns).agg(F.count("*").alias("copies"))


def quarantine_unparseable(
    bronze: BronzeSource, path: str, strict: bool = False
) -> DataFrame:
    """Overwrite the quarantine table with unparseable values. If `strict`, raise if any exist."""
    quarantined = VersionedTable(bronze.spark, path).replace(
        find_unparseable_values(bronze)
    )
    if strict and (count := quarantined.count()):
        raise UnparseableValuesError(
            f"{count} values cannot be typed; they are listed in {path}"
        )
    return quarantined
