"""Scheduled jobs that validate bronze, rebuild and test the models, or do both."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tickledger.models.warehouse import MODEL_KEYS, Warehouse, get_layer
from tickledger.operators.changes import union_all
from tickledger.quality import bronze as bronze_checks
from tickledger.quality import model_tests
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.extract import BronzeSource
from tickledger.sources.versioned_table import VersionedTable
from tickledger.streaming.bronze_ingest import BronzeIngest
from tickledger.workspace import materialize

log = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """A job's report and pass/fail status. The report is available even if the job failed."""

    report: DataFrame
    passed: bool


def refresh_models(
    bronze: BronzeSource, watchlist: DataFrame, output_path: str
) -> RunResult:
    """Rebuild and test all eight models under `output_path`, reporting one row per model.

    A failed test fails the run but does not roll back the tables. Test results are
    written to `<output_path>/test_results`.
    """
    models = Warehouse(bronze.spark, output_path).rebuild(bronze)
    results_table = VersionedTable(bronze.spark, f"{output_path}/test_results")
    test_results = results_table.replace(model_tests.run_tests(models, watchlist))
    passed = model_tests.all_passed(test_results)

    row_counts = union_all(
        df.agg(
            lit(model).alias("model"),
            lit(get_layer(model)).alias("layer"),
            count("*").alias("row_count"),
        )
        for model, df in models.items()
    )
    test_counts = test_results.groupBy("model").agg(
        count("*").alias("tests_run"), count_if(~col("passed")).alias("tests_failed")
    )
    return RunResult(
        row_counts.join(test_counts, "model").withColumn("run_passed", lit(passed)),
        passed,
    )


def check_bronze(bronze: BronzeSource, as_of: datetime | None = None) -> RunResult:
    """Report one row per bronze table, failing on empty tables and warning on stale ones."""
    sizes = materialize(bronze_checks.table_sizes(bronze))
    freshness = bronze_checks.build_freshness_report(sizes, as_of)
    report = sizes.join(freshness.select("table_name", "status"), "table_name").select(
        "table_name", lit("bronze").alias("layer"), "row_count", "status"
    )
    bronze_checks.warn_if_stale(freshness)
    try:
        bronze_checks.require_non_empty_tables(sizes)
    except bronze_checks.EmptyTablesError as error:
        log.error("%s", error)
        return RunResult(report, False)
    return RunResult(report, True)


def run_full_refresh(
    bronze: BronzeSource,
    watchlist: DataFrame,
    output_path: str,
    as_of: datetime | None = None,
) -> RunResult:
    """Validate bronze and refresh the models unless a table is empty. Report one row per table."""
    bronze_result = check_bronze(bronze, as_of)
    if bronze_result.passed:
        refresh_report, passed = refresh_models(bronze, watchlist, output_path)
        status = when(col("tests_failed") > 0, "tests_failed").otherwise("ok")
        model_report = refresh_report.select("model", "layer", "row_count", status)
    else:
        skipped_rows = [
            (model, get_layer(model), None, "skipped") for model in MODEL_KEYS
        ]
        model_report = bronze.spark.createDataFrame(
            skipped_rows, bronze_result.report.schema
        )
        passed = False
    return RunResult(
        bronze_result.report.union(model_report).withColumn("run_passed", lit(passed)),
        passed,
    )


def ingest_into_copy(
    source: BronzeSource, pending_messages: DataFrame, output_path: str
) -> BronzeIngest:
    """Copy bronze to `<output_path>/bronze` once, then ingest the message stream into the copy."""
    job = BronzeIngest(
        BronzeLayer(source.spark, f"{output_path}/bronze"), stamp_log_time=True
    )
    job.bronze.load(source)
    job.drain(pending_messages)
    return job


def catch_up(
    source: BronzeSource, pending_messages: DataFrame, output_path: str
) -> dict[str, DataFrame]:
    """Append a stream of pending messages to a copy of bronze, then rebuild all models from it.

    Rows use their log timestamp as the ingestion time. The copy and the stream's checkpoint
    are stored under `output_path`, so a rerun appends only new messages.
    """
    bronze = ingest_into_copy(source, pending_messages, output_path).bronze
    return Warehouse(source.spark, output_path).rebuild(bronze)
