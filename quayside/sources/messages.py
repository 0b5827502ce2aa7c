"""Message feeds in the shape a Kafka consumer delivers them.

Every feed is handled as rows of ``MESSAGE_SCHEMA``: the record's identity
(topic, partition, offset), its timestamp and timestamp type, and key and
payload as text. Stored dumps already have this shape; a live Kafka source is
mapped onto it by :func:`from_kafka_rows`, so the same transforms serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quayside.sources.tables import table_path

MESSAGE_SCHEMA = StructType(
    [
        StructField("kafka_offset", LongType()),
        StructField("kafka_partition", IntegerType()),
        StructField("topic", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("ts_type", IntegerType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
    ]
)

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def read_messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored dump of one topic as a static DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, name))


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of dumped records replayed as a stream, with the declared schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map rows of Spark's Kafka source (binary key and value) onto ``MESSAGE_SCHEMA``."""
    return df.select(
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("topic").cast("string").alias("topic"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.col("timestampType").cast("int").alias("ts_type"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topics: str | list[str],
    starting: str = "latest",
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to Kafka topics and return records in ``MESSAGE_SCHEMA``.

    Offsets are tracked by the streaming checkpoint, not committed to the
    broker, so a restarted query resumes exactly where it stopped. Needs the
    ``spark-sql-kafka`` package on the classpath.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return from_kafka_rows(reader.load())
