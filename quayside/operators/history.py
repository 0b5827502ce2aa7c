"""Hourly summaries of host readings, from which longer spans follow without the readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.ticks import tick_seconds
from quayside.operators.hosts import TICK_SECONDS
from quayside.operators.stats import QUARTILES

HOUR, DAY = 3600, 86400
# Size of the quantile sketches. The ranks that they give err by about 0.3 % of a span's readings, merged or not.
SKETCH_SIZE = 1000


def _start(seconds: Column, length: int) -> Column:
    return F.timestamp_seconds(F.floor(seconds / length) * length)


def summarise_hours(readings: DataFrame) -> DataFrame:
    """(host, hour, count, max, min, total, sketch): one bounded row per host and UTC hour, whatever its number of readings."""
    arrived = tick_seconds("tick") - TICK_SECONDS  # the start of a tick lies in the hour of its records
    return readings.groupBy("host", _start(arrived, HOUR).alias("hour")).agg(
        F.count("cnt").alias("count"), F.max("cnt").alias("max"), F.min("cnt").alias("min"),
        F.sum(F.col("cnt").cast("decimal(19,0)")).alias("total"), F.kll_sketch_agg_bigint("cnt", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def merged_statistics(summaries: DataFrame, length: int) -> DataFrame:
    """Count, extremes, mean and approximate quartiles of every host for spans of ``length`` seconds, a whole number of hours.

    Each quartile is an actual reading.
    """
    merged = summaries.groupBy("host", _start(F.unix_seconds("hour"), length).alias("span_start")).agg(
        F.sum("count").alias("count"), F.max("max").alias("max"), F.min("min").alias("min"),
        F.sum("total").alias("total"), F.kll_merge_agg_bigint("sketch").alias("sketch"),
    )
    quartiles = F.kll_sketch_get_quantile_bigint("sketch", F.array(*map(F.lit, QUARTILES)))
    merged = merged.withColumn("quartiles", quartiles)
    return merged.select(
        "host", "span_start", "count", "max", "min", (F.col("total").cast("double") / F.col("count")).alias("avg"),
        *(F.col("quartiles")[i].alias(name) for i, name in enumerate(("pa25", "pa50", "pa75"))),
    )
