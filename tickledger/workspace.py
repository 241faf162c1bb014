"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickledger.sources.files import get_filesystem_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Subdirectory of the shared directory that holds all of this process's temporary paths.
_RUN_FOLDER = f"tickledger-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate results.

    Also sets the SparkContext checkpoint directory if it is unset. Only local mode may
    omit the configuration; it falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tickledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{shared_folder(spark)}/{_RUN_FOLDER}/{purpose}-{uuid.uuid4().hex}"


def cleanup_workspace(spark: SparkSession) -> None:
    """Delete this process's `new_temp_path` data. Call only once no DataFrame depends on it."""
    fs, run_path = get_filesystem_and_path(
        spark, f"{shared_folder(spark)}/{_RUN_FOLDER}"
    )
    fs.delete(run_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back to avoid recomputation.

    Besides truncating lineage, this prepares a lookup table for a join on a skewed key.
    Spark sees the table's actual size and broadcasts it only if it is below the broadcast
    threshold. Otherwise both sides are plain shuffles, so adaptive query execution (AQE)
    can split skewed partitions, which it cannot do when an aggregation feeds the join directly.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, preserving partitioning and ordering."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
