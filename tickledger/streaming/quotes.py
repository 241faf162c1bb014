"""Streaming job that publishes quote downloads as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tickledger.ingest.publishing import QuotePublisher
from tickledger.streaming.job import StreamJob


class QuotePublishJob(StreamJob):
    """Publishes each new file of wide-format quotes. A download never spans multiple files."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        publisher: QuotePublisher,
        progress: str | None = None,
    ):
        super().__init__(spark, output, progress)
        self.publisher = publisher

    def prepare(self, wide_quotes: DataFrame) -> DataFrame:
        return wide_quotes

    def write(self, batch_df: DataFrame, batch: str) -> None:
        self.publisher.publish(batch_df, batch)
