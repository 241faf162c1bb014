"""Human-readable validation report for the bronze tables. Failed checks never raise."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tickledger.functions.utc import iso_text
from tickledger.operators.changes import union_all
from tickledger.quality.bronze import MAX_REPORTED_FLUSHES, summarise_flushes
from tickledger.session import cached, run_concurrently
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import (
    ACCOUNTS,
    BRONZE_TABLES,
    MARKET_PRICES,
    POSITIONS,
    TRADES,
    BronzeTable,
)
from tickledger.workspace import materialize

log = logging.getLogger(__name__)

SAMPLE_ROWS = 3
METADATA_COLUMNS = ("_ingested_at", "_kafka_topic", "_kafka_partition", "_kafka_offset")
# Columns that must be populated for a row to be usable downstream.
CRITICAL_COLUMNS = {
    TRADES: ("trade_id", "ticker", "price"),
    POSITIONS: ("position_id", "ticker"),
    ACCOUNTS: ("account_id", "email"),
    MARKET_PRICES: ("ticker", "close_price"),
}


def validate(bronze: Extract | BronzeLayer) -> DataFrame:
    """Return one row per table and checked column, and log schemas, samples and flushes.

    Tables are read with their stored schema so that missing columns are detected. An unreadable
    table gets the status 'error' and does not stop validation of the others.
    """
    validation_tasks = [
        partial(_validate_table, bronze, table) for table in BRONZE_TABLES
    ]
    return union_all(run_concurrently(bronze.spark, validation_tasks))


def sample_rows(df: DataFrame) -> DataFrame:
    """Return a few arbitrary rows without the Kafka metadata columns."""
    display_columns = [name for name in df.columns if not name.startswith("_kafka")]
    return df.select(*display_columns).limit(SAMPLE_ROWS)


def _validate_table(bronze: Extract | BronzeLayer, table: BronzeTable) -> DataFrame:
    try:
        df = bronze.read_as_stored(table)
        report = materialize(_run_column_checks(df, table))
        log.info("%s", "\n".join(_describe_table(df, table)))
        return report
    except Exception as error:
        log.error("%s could not be validated: %s", table.full_name, error)
        count_columns = ("row_count", "column_count", "null_count")
        unknown_counts = dict.fromkeys(count_columns, lit(None).cast("bigint"))
        placeholder_report = _run_column_checks(bronze.spark.range(0), table)
        return placeholder_report.withColumns(
            {**unknown_counts, "status": lit("error")}
        )


def _run_column_checks(df: DataFrame, table: BronzeTable) -> DataFrame:
    def build_check(name: str, kind: str) -> Column:
        null_count = count_if(isnull(name)) if name in df.columns else lit(None)
        return struct(
            lit(name).alias("column_name"),
            lit(kind).alias("check_kind"),
            null_count.cast("bigint").alias("null_count"),
        )

    checks = [build_check(name, "metadata") for name in METADATA_COLUMNS]
    checks += [build_check(name, "critical") for name in CRITICAL_COLUMNS[table]]
    counts = df.agg(count("*").alias("row_count"), array(*checks).alias("checks"))
    status = (
        when(col("row_count") == 0, "empty")
        .when(isnull("null_count"), "missing")
        .when((col("check_kind") == "critical") & (col("null_count") > 0), "nulls")
        .otherwise("ok")
    )
    return counts.select("row_count", inline("checks")).select(
        lit(table.full_name).alias("table_name"),
        "column_name",
        "check_kind",
        "row_count",
        lit(len(df.columns)).cast("bigint").alias("column_count"),
        "null_count",
        status.alias("status"),
    )


def _describe_table(df: DataFrame, table: BronzeTable) -> list[str]:
    lines = [table.full_name]
    lines += [
        f"  column {i}: {name} {dtype}" for i, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    samples = sample_rows(df).select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    lines += [f"  sample: {row_json}" for (row_json,) in samples.collect()]
    if "_ingested_at" in df.columns:
        lines += _describe_flushes(df)
    return lines


def _describe_flushes(df: DataFrame) -> list[str]:
    with cached(summarise_flushes(df)) as flushes:
        flush_count = flushes.count()
        latest_df = flushes.orderBy(desc("written_at")).limit(MAX_REPORTED_FLUSHES)
        latest_rows = latest_df.select(iso_text("written_at"), "added_rows").collect()
    return [f"  flushes: {flush_count}"] + [
        f"  flush {flush_count - i} at {written_at}: {added_rows} rows"
        for i, (written_at, added_rows) in enumerate(latest_rows)
    ]
