"""Publishing rows as Kafka messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def kafka_rows(df: DataFrame, value: str = "msg_value", key: str | None = "msg_key") -> DataFrame:
    """The ``key``/``value`` columns Spark's Kafka sink expects; a NULL key makes a keyless message."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.col(value).cast("string").alias("value"))


def write_kafka(df: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Publish every row of a table as one message to ``topic``."""
    writer = kafka_rows(df).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def stream_to_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish every row of a stream to ``topic``; the checkpoint keeps delivery at least once."""
    return (
        kafka_rows(df).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
