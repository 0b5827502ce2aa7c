"""Record identity shared by all message feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.ticks import tick_end

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a frame that includes those columns.

    Replayed deliveries repeat whole rows, so a ``distinct`` over the record
    key plus whatever columns the job kept removes exactly the copies. It is
    a hash aggregation, combined map-side, shuffled on the whole row, which
    is spread evenly whatever the skew of hosts or districts.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.distinct()


def reason_code(reason: Column, reasons: list[str]) -> Column:
    """Encode a rejection reason as its 1-based place in ``reasons``; 0 when valid."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(r) for r in reasons]), reason).cast("int"), F.lit(0)
    )


def reason_name(code: Column, reasons: list[str]) -> Column:
    """The reason that :func:`reason_code` encoded; NULL when valid."""
    return F.when(code > 0, F.element_at(F.array(*[F.lit(r) for r in reasons]), code))


def drop_copies(df: DataFrame, reasons: list[str], code: str = "reason_code") -> DataFrame:
    """Drop replayed copies of parsed records and decode the rejection reason.

    A replay repeats the whole row, so its parsed columns repeat too: grouping
    on them removes exactly the copies. They are shuffled first: few records
    are copies, so combining them where they are read would hold nearly all
    records of a file split in one task's memory. The reason travels as an
    aggregated integer rather than a grouping key, so a later filter on
    validity stays above the aggregate and reads the computed value instead of
    being pushed down and re-parsing every payload.
    """
    keys = [c for c in df.columns if c != code]
    out = df.repartition(*keys).groupBy(*keys).agg(F.max(code).alias(code))
    return out.select(*keys, reason_name(F.col(code), reasons).alias("reason"))


def with_tick(df: DataFrame, seconds: int = 10, ts: str = "arrival_ts", name: str = "tick") -> DataFrame:
    """Add the end of the ``seconds`` batch interval holding ``ts``."""
    return df.withColumn(name, tick_end(ts, seconds))


def replayed_records(*feeds: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of deliveries."""
    keys = None
    for feed in feeds:
        part = feed.select(*RECORD_KEY)
        keys = part if keys is None else keys.unionByName(part)
    return (
        keys.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )
