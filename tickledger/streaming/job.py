"""Base classes for streaming jobs: checkpointing, triggers and batch labels."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickledger.session import default_settings
from tickledger.sources.schemas import Table
from tickledger.sources.versioned_table import BucketSpec, VersionedTable

log = logging.getLogger(__name__)

FLUSH_SECONDS = 30

# Aggregation state grows with the number of keys, so keep it on disk in RocksDB, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write it in micro-batches.

    Spark commits a batch only after `write` returns. If the job stops before then, the batch
    is retried with the same label. Table writes are idempotent per label, which gives
    exactly-once semantics.
    """

    # Source tables, in the order their streams are passed to `prepare`.
    inputs: tuple[Table, ...]

    def __init__(self, spark: SparkSession, output: str, progress: str | None = None):
        self.spark = spark
        self.output = str(output).rstrip("/")
        self.progress = str(progress or f"{self.output}/_progress")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation. Aggregations emit only updated rows."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: str) -> None:
        """Write one micro-batch of transformed rows."""

    def check_output(self, query_id: str) -> None:
        """Raise if this query must not write to the output. By default, outputs can be shared."""

    def start(
        self, *streams: DataFrame, seconds: float = FLUSH_SECONDS
    ) -> StreamingQuery:
        """Start the query in the background with a trigger interval of `seconds`."""
        return self._start(
            streams, processingTime=f"{round(seconds * 1000)} milliseconds"
        )

    def drain(self, *streams: DataFrame) -> None:
        """Process all available input, then return."""
        self._start(streams, availableNow=True).awaitTermination()

    def run_until(
        self,
        stop_event: threading.Event,
        *streams: DataFrame,
        seconds: float = FLUSH_SECONDS,
    ) -> None:
        """Run until `stop_event` is set, then drain pending input. Query failures propagate."""
        query = self.start(*streams, seconds=seconds)
        try:
            while query.isActive and not stop_event.is_set():
                query.awaitTermination(1)
        finally:
            query.stop()
        query.awaitTermination()
        self.drain(*streams)

    def _start(self, streams: tuple[DataFrame, ...], **trigger) -> StreamingQuery:
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.progress)
            .foreachBatch(self._write_named)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def _write_named(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch labels never collide across streams.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.check_output(query_id)
        self.write(batch_df, f"{query_id}-{batch_id}")
        log.info("Wrote batch %d to %s", batch_id, self.output)


class TableJob(StreamJob):
    """Base class for jobs whose result is one keyed table, stored at `<output>/<name>`."""

    name: str
    keys: tuple[str, ...]
    schema: str
    buckets: BucketSpec | None = None

    def __init__(self, spark: SparkSession, output: str, progress: str | None = None):
        super().__init__(spark, output, progress)
        self.tables: list[VersionedTable] = []
        self.table = self.keep_table(self.name, self.keys, self.schema, self.buckets)

    def keep_table(
        self,
        name: str,
        keys: Sequence[str],
        schema: str,
        buckets: BucketSpec | None = None,
    ) -> VersionedTable:
        """Register and return a versioned table managed by this job."""
        self.tables.append(
            VersionedTable(self.spark, f"{self.output}/{name}", keys, schema, buckets)
        )
        return self.tables[-1]

    def fold(self) -> None:
        """Compact each table's batches into a full snapshot. Safe to call while the job runs."""
        for table in self.tables:
            table.fold()

    def check_output(self, query_id: str) -> None:
        label = self.table.last_label()
        if label and not label.startswith(query_id):
            raise RuntimeError(
                f"{self.output} was written under other progress than {self.progress}, so its "
                "input would count twice. Restore that progress, or start a new output."
            )

    def result(self) -> DataFrame:
        """Return the current contents of the result table."""
        return self.table.read()
