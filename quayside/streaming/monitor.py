"""Continuous monitoring of feeds: records per micro-batch and per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.ticks import tick_end
from quayside.operators.deals import describe_records
from quayside.operators.records import RECORD_KEY
from quayside.streaming.common import start, write_batch


def tick_report(records: DataFrame) -> DataFrame:
    """Per topic and tick, from its first to its last: records, the partitions they came from and the most of one partition.

    ``records`` are the record keys that the job has written so far; repeated
    deliveries count once.
    """
    parts = records.distinct().groupBy("topic", "tick", "kafka_partition").agg(F.count("*").alias("n"))
    ticks = parts.groupBy("topic", "tick").agg(
        F.sum("n").alias("records"), F.count("*").alias("active_partitions"), F.max("n").alias("largest_partition")
    )
    # Each tick also stands for the empty ones up to the next.
    following = F.lead("tick").over(Window.partitionBy("topic").orderBy("tick"))
    step = F.expr("INTERVAL 10 SECONDS")
    last = F.coalesce(F.col("following") - step, F.col("tick"))
    filled = ticks.withColumn("following", following).withColumn("at", F.explode(F.sequence("tick", last, step)))
    counts = ("records", "active_partitions", "largest_partition")
    return filled.select("topic", F.col("at").alias("tick"), *(F.when(F.col("at") == F.col("tick"), F.col(c)).otherwise(0).alias(c) for c in counts))


class TopicMonitorJob:
    """Write each micro-batch's record count per topic and per partition.

    Every subscribed topic gets a row in every batch, with 0 when it received
    nothing, so an idle feed is visible. Counts go to
    ``<output>/topics/batch_id=N`` and ``<output>/partitions/batch_id=N``, and
    the keys of the records to ``<output>/records``, from which
    :func:`tick_report` counts each record once by its arrival time. With
    ``list_records``, every record is also written to ``<output>/listing`` as a
    line of text with its delivery metadata, except those whose payload is ``{}``.
    """

    def __init__(self, spark: SparkSession, output_dir: str, topics: list[str], list_records: bool = False):
        self.spark = spark
        self.output_dir = output_dir.rstrip("/")
        self.topics = topics
        self.list_records = list_records

    def process(self, batch: DataFrame, batch_id: int) -> None:
        per_partition = batch.groupBy("topic", "kafka_partition").agg(F.count(F.lit(1)).alias("records")).persist()
        try:
            write_batch(per_partition, f"{self.output_dir}/partitions", batch_id)
            keys = batch.select(*RECORD_KEY, tick_end("arrival_ts", 10).alias("tick"))
            write_batch(keys, f"{self.output_dir}/records", batch_id)
            if self.list_records:
                write_batch(describe_records(batch), f"{self.output_dir}/listing", batch_id)
            subscribed = self.spark.createDataFrame([(t,) for t in self.topics], "topic string")
            totals = per_partition.groupBy("topic").agg(F.sum("records").alias("records"))
            per_topic = subscribed.join(totals, "topic", "left").select(
                "topic", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
            )
            write_batch(per_topic, f"{self.output_dir}/topics", batch_id)
            for row in per_topic.collect():
                print(f"batch {batch_id}: {row.topic} {row.records} records")
        finally:
            per_partition.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, trigger: str = "10 seconds",
              available_now: bool = False) -> StreamingQuery:
        return start(stream, self.process, checkpoint, trigger, available_now, "topic_monitor")
