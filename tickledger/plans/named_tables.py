"""Run the full lake pipeline on catalog tables, from the initial load to the next refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickledger.ingest.messages import to_bronze_rows
from tickledger.models.warehouse import MODEL_KEYS, Warehouse, get_layer
from tickledger.operators.changes import union_all
from tickledger.plans import merges
from tickledger.session import default_settings, run_concurrently
from tickledger.sources.bronze import BronzeLayer
from tickledger.sources.compaction import compact
from tickledger.sources.extract import Extract
from tickledger.sources.schemas import BRONZE_TABLES, POSITIONS, TOPIC_MESSAGES, TRADES
from tickledger.streaming.bronze_ingest import BronzeIngest
from tickledger.workspace import materialize

# By default Spark launches one task per partition directory during file listing.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def get_catalog_table_sizes(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the row count and latest ingestion time of each of the twelve catalog tables."""
    catalog_names = {
        table.full_name: f"{prefix}bronze.{table.name}" for table in BRONZE_TABLES
    }
    catalog_names |= {
        model: f"{prefix}{get_layer(model)}.{model}" for model in MODEL_KEYS
    }

    def get_table_stats(table_name: str) -> DataFrame:
        df = spark.table(catalog_names[table_name])
        last_ingested_at = (
            F.max("_ingested_at") if "_ingested_at" in df.columns else lit(None)
        )
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            last_ingested_at.cast("timestamp").alias("last_ingested_at"),
        )

    with default_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        return materialize(
            union_all(
                run_concurrently(
                    spark, [partial(get_table_stats, name) for name in catalog_names]
                )
            )
        )


def run_catalog_pipeline(extract: Extract, output: str, prefix: str = "") -> DataFrame:
    """Load, ingest, merge, compact and refresh a new lake, reporting table sizes after each stage.

    Tables are registered once, after the load; later writes refresh their own catalog entries.
    """
    spark = extract.spark
    bronze = BronzeLayer(spark, f"{output}/bronze")
    warehouse = Warehouse(spark, output)

    def load() -> None:
        bronze.set_up(f"{prefix}bronze", extract)
        warehouse.rebuild(bronze)
        warehouse.register(prefix)

    def merge_trades() -> None:
        pending_df = to_bronze_rows(extract.read(TOPIC_MESSAGES), TRADES)
        merges.insert_new_trades(warehouse.table("silver_trades"), pending_df)

    def merge_positions() -> None:
        messages_df = extract.read(TOPIC_MESSAGES)
        history_df = extract.read(POSITIONS)
        job = merges.PositionMerge(warehouse.table("silver_positions"))
        job.start(history_df)
        job.merge(
            merges.filter_not_ingested(
                history_df, to_bronze_rows(messages_df, POSITIONS)
            )
        )

    compaction_tasks = [
        partial(compact, bronze.table(table)) for table in BRONZE_TABLES
    ]
    stages = {
        "loaded": load,
        "ingested": lambda: BronzeIngest(bronze, stamp_log_time=True).drain(
            extract.stream(TOPIC_MESSAGES)
        ),
        "merged": lambda: run_concurrently(spark, [merge_trades, merge_positions]),
        "compacted": lambda: run_concurrently(spark, compaction_tasks),
        "refreshed": lambda: warehouse.rebuild(bronze),
    }
    reports = []
    for stage, run_stage in stages.items():
        run_stage()
        reports.append(
            get_catalog_table_sizes(spark, prefix).select(
                lit(stage).alias("stage"), "*"
            )
        )
    return union_all(reports)
