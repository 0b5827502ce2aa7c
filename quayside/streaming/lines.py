"""Continuous ingest of comma-separated socket lines in 5-second batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import lines
from quayside.streaming.common import start, write_batch

LINE_SCHEMA = "arrival_ts timestamp, line string"


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time.

    The socket source cannot be replayed, so a restart resumes from what the
    sender delivers next; stored lines are replayed with :func:`read_line_files`.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.current_timestamp().alias("arrival_ts"), F.col("value").alias("line"))


def read_line_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored (arrival_ts, line) rows replayed as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class IngestLinesJob:
    """Split each line into its first three fields; short lines are set aside.

    An idle batch writes nothing and raises nothing. Rows go to
    ``output_dir/batch_id=N`` and short lines to ``quarantine_dir/batch_id=N``.
    """

    def __init__(self, output_dir: str, quarantine_dir: str):
        self.output_dir = output_dir
        self.quarantine_dir = quarantine_dir

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            ticked = lines.with_tick5(batch)
            write_batch(lines.leading_fields(ticked, keep=["arrival_ts", "tick"]), self.output_dir, batch_id)
            write_batch(lines.short_lines(batch).select("arrival_ts", "line"), self.quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, trigger: str = "5 seconds",
              available_now: bool = False) -> StreamingQuery:
        return start(stream, self.process, checkpoint, trigger, available_now, "ingest_lines")
