"""Run pipeline stages sequentially, resuming an interrupted job after its last completed stage."""

import logging
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tickledger.llm.frames import stored
from tickledger.sources.extract import table_path
from tickledger.sources.files import Location, get_filesystem_and_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FINISHED = "_FINISHED"
_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], sf_dir: str, output: str
) -> DataFrame:
    """Run named stages on an extract's documents, each reading the previous stage's Parquet output.

    Outputs are written to `<output>/<input digest>/<number>-<name>/attempt-<n>` and reused once
    complete. An incomplete attempt is left in place, and that stage and all downstream stages rerun
    in new attempt directories. Different or modified input produces a new digest. Code changes do
    not, so they require a new `output`.
    """
    source_path = table_path(sf_dir, "documents")
    docs = spark.read.parquet(source_path)
    run_dir = Location(spark, output) / _table_fingerprint(spark, source_path)
    resuming = True
    for number, (name, stage) in enumerate(stages, start=1):
        stage_dir = run_dir / f"{number}-{name}"
        attempt_count = len(stage_dir.names())
        attempt_dir = stage_dir / f"attempt-{attempt_count}"
        resuming = resuming and (attempt_dir / _FINISHED).exists()
        if resuming:
            docs = spark.read.parquet(attempt_dir.path)
        else:
            attempt_dir = stage_dir / f"attempt-{attempt_count + 1}"
            docs = stored(stage(spark, docs, sf_dir), attempt_dir.path)
            (attempt_dir / _FINISHED).create_marker()
        _log.info(
            "%s %s %s",
            name,
            "was already in" if resuming else "went to",
            attempt_dir.path,
        )
    return docs


def _table_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a table's path, size and modification time."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    metadata = f"{status.getPath().toString()} {size} {status.getModificationTime()}"
    return sha256(metadata.encode()).hexdigest()[:16]
