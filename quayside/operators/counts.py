"""Per-batch record counts of feeds, with empty batches filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counts_with_gaps(
    records: DataFrame, keys: list[str], tick: str = "tick", seconds: int = 10
) -> DataFrame:
    """Records per (keys, tick) for every tick from each group's first to last.

    The dense tick grid is generated per group from its bounds, so its size
    follows the time span, not the data volume; ticks without records get 0.
    """
    counted = records.groupBy(*keys, tick).agg(F.count(F.lit(1)).alias("records"))
    bounds = counted.groupBy(*keys).agg(F.min(tick).alias("_lo"), F.max(tick).alias("_hi"))
    grid = bounds.select(
        *keys,
        F.explode(
            F.sequence("_lo", "_hi", F.expr(f"INTERVAL {seconds} SECONDS"))
        ).alias(tick),
    )
    return (
        grid.join(counted, [*keys, tick], "left")
        .select(*keys, tick, F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))
    )


# Largest partition list broadcast to the tick grid; beyond it a shuffle join is used.
MAX_BROADCAST_PARTITIONS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def partition_counts(records: DataFrame, partitions: DataFrame | None = None) -> DataFrame:
    """Records per partition in each non-empty tick of each topic, zeros included.

    Every partition seen anywhere in a topic gets a row in each of that
    topic's non-empty ticks. The (topic, partition) list is small and its
    size is checked before it is broadcast to the topic's ticks; a topic's
    ticks are never gathered in one task. ``partitions`` may be given from a
    cheaper source (copies do not change it); by default it comes from
    ``records``.
    """
    counted = records.groupBy("topic", "tick", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records")
    )
    ticks = counted.select("topic", "tick").distinct()
    parts = (partitions if partitions is not None else records).select("topic", "kafka_partition").distinct()
    grid = ticks.join(broadcast_if_small(parts, MAX_BROADCAST_PARTITIONS), "topic")
    return grid.join(counted, ["topic", "tick", "kafka_partition"], "left").select(
        "topic",
        "tick",
        "kafka_partition",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )
