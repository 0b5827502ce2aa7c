"""Monitoring jobs over all four message feeds: batch sizes, skew and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import arrival, counts
from quayside.operators.records import distinct_records, replayed_records as replays
from quayside.operators.records import with_tick
from quayside.sources.messages import read_messages

FEEDS = ["metric_msgs", "trigger_msgs", "deal_msgs", "landing_msgs"]


def _raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = [
        read_messages(spark, tables_dir, name).select(
            "topic", "kafka_partition", "kafka_offset", "arrival_ts"
        )
        for name in FEEDS
    ]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union


def _all_records(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    return with_tick(distinct_records(_raw_records(spark, tables_dir)), seconds)


def topic_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and 10-second batch, with empty batches as zeros."""
    return counts.counts_with_gaps(_all_records(spark, tables_dir), ["topic"])


def topic_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per partition in every non-empty 10-second batch of each topic."""
    return counts.partition_counts(_all_records(spark, tables_dir), _raw_records(spark, tables_dir))


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the four feeds delivered more than once, with their delivery count."""
    return replays(*[read_messages(spark, tables_dir, name) for name in FEEDS])


def landing_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the row feed per 5-second batch, with empty batches as zeros."""
    records = read_messages(spark, tables_dir, "landing_msgs").select(
        "topic", "kafka_partition", "kafka_offset", "arrival_ts"
    )
    ticked = with_tick(distinct_records(records), 5)
    return counts.counts_with_gaps(ticked, [], seconds=5)


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed partition: records, how many arrived late and by at most how much.

    A record is late when an earlier offset of its partition carries a later
    arrival time; the largest such gap is the lateness bound a streaming job
    over that feed needs to emit complete ticks.
    """
    frames = [
        read_messages(spark, tables_dir, name).select(
            "topic", "kafka_partition", "kafka_offset", "arrival_ts", "ts_type"
        )
        for name in FEEDS
    ]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return arrival.lateness_summary(distinct_records(union))
