"""How far arrival times run backwards relative to the order records were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block of the two-level running maximum; bounds one window group.
BLOCK_OFFSETS = 100_000


def delivered(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """``records`` with ``delivered_ts``: the latest ``arrival_ts`` of its partition up to and including each record's offset.

    The running maximum over offsets is computed in two levels so no
    partition, however hot, is ordered in one task: each block of ``block``
    offsets gets its maximum, a window over the (few) blocks gives the maximum
    before each block, and a window inside each block finishes the job.
    """
    names = records.columns
    keyed = records.withColumn("_b", F.floor(F.col("kafka_offset") / block))
    part = ["topic", "kafka_partition"]
    blocks = keyed.groupBy(*part, "_b").agg(F.max("arrival_ts").alias("_bmax"))
    before = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_b", F.max("_bmax").over(before).alias("_prior"))
    inside = Window.partitionBy(*part, "_b").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.greatest("_prior", F.max("arrival_ts").over(inside))
    return keyed.join(blocks, [*part, "_b"], "left").withColumn("delivered_ts", latest).select(*names, "delivered_ts")


def lateness(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Per record, how much earlier it arrived than the latest earlier offset of its partition; 0 if it is not late."""
    late = (F.unix_micros("delivered_ts") - F.unix_micros("arrival_ts")).cast("double") / 1e6
    return delivered(records, block).select("topic", "kafka_partition", "kafka_offset", "arrival_ts", "ts_type", late.alias("late_seconds"))


def lateness_summary(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Per topic and partition: records, late records and the largest lateness in seconds."""
    per = lateness(records, block)
    return per.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("late_seconds") > 0).alias("late_records"),
        F.max("late_seconds").alias("max_late_seconds"),
    )
