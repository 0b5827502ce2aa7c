"""Console preview of every micro-batch of a feed, for a person watching a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.streaming.common import start, write_batch


class PreviewJob:
    """Print the record count and the first ``rows`` rows (or the schema) of each batch.

    The count of every batch is also written to ``log_dir/batch_id=N`` so the
    preview leaves a record of what it showed.
    """

    def __init__(self, spark: SparkSession, feed: str, log_dir: str, rows: int = 10, schema_only: bool = False):
        self.spark = spark
        self.feed = feed
        self.log_dir = log_dir
        self.rows = rows
        self.schema_only = schema_only

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.count()
        print(f"-- {self.feed} batch {batch_id}: {records} records")
        if self.schema_only:
            batch.printSchema()
        elif records:
            batch.show(self.rows, truncate=80)
        shown = 0 if self.schema_only else min(records, self.rows)
        log = self.spark.createDataFrame(
            [(self.feed, batch_id, records, shown)],
            "feed string, batch bigint, records bigint, rows_shown bigint",
        )
        write_batch(log, self.log_dir, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: str = "10 seconds",
              available_now: bool = False) -> StreamingQuery:
        return start(stream, self.process, checkpoint, trigger, available_now, f"preview_{self.feed}")
