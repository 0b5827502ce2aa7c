"""An archive of message feeds: every record once, however far apart its deliveries are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from quayside.operators.records import RECORD_KEY
from quayside.sources.messages import MESSAGE_SCHEMA
from quayside.streaming.common import start

# Folders of the archive, named after each record's topic and UTC day.
FOLDERS = ["feed", "day"]
# Records that one task compares and writes.
RECORDS_PER_TASK = 250_000
ARCHIVE_SCHEMA = StructType([*MESSAGE_SCHEMA.fields, StructField("feed", StringType()), StructField("day", DateType())])


def read_archive(spark: SparkSession, archive_dir: str, topic: str | None = None, day: str | None = None) -> DataFrame:
    """Archived records, in the message schema; with ``topic`` or ``day`` (``2026-03-02``), no other folders are read."""
    records = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir)
    for column, value in zip(FOLDERS, (topic, day)):
        if value is not None:
            records = records.where(F.col(column) == F.lit(value).cast(ARCHIVE_SCHEMA[column].dataType))
    return records.select(*MESSAGE_SCHEMA.names)


def start_archive(records: DataFrame, archive_dir: str, checkpoint: str, trigger: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Append the feed's new records to the archive.

    A repeated delivery has the arrival time of the first one, so a batch is
    compared with the archive's folders of its own topics and days only, and
    there with the offsets that it covers. This also makes a batch harmless
    that is run again after a failure. No record is ever too late. One batch
    writes few files if the ``trigger`` is not too short.
    """
    spark = records.sparkSession
    spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("append").parquet(archive_dir)  # readable from the start

    def append(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumns({"feed": F.col("topic"), "day": F.to_date("arrival_ts")}).persist()
        try:
            # One row for each topic and day, not for each record.
            spans = named.groupBy(*FOLDERS).agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"), F.count("*").alias("n")).collect()
            if not spans:
                return
            met = F.lit(False)
            for s in spans:
                met = met | ((F.col("feed") == s.feed) & (F.col("day") == F.lit(s.day)) & F.col("kafka_offset").between(s.low, s.high))
            known = batch.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir).where(met).select(*RECORD_KEY)
            # A stream's own number of partitions is fixed, so large batches would make large tasks.
            tasks = sum(s.n for s in spans) // RECORDS_PER_TASK + 1
            new = named.repartition(tasks, *RECORD_KEY).distinct().join(known.repartition(tasks, *RECORD_KEY), RECORD_KEY, "left_anti")
            new.write.mode("append").partitionBy(*FOLDERS).parquet(archive_dir)
        finally:
            named.unpersist()

    return start(records, append, checkpoint, trigger, available_now, "archive_feeds")
