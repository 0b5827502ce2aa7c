"""Departures of a host's readings from its recent past, and the incidents that triggers form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.ticks import tick_seconds
from quayside.operators import hosts, stats
from quayside.operators.arrival import delivered
from quayside.operators.windows import Ranked, Windows, per_window, spans_with_asked

FEWEST_EARLIER = 4  # readings it takes to judge others
REACH = 1.5  # interquartile ranges from the quartiles to the limits


def _outlying(windows: Windows) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """earlier, outliers, low and high of the ticks with readings outside what those before them suggest."""
    for found, starts, values, counts in windows.laid_out():
        ranked = Ranked(starts, values, counts)
        q1, q3 = ranked.interpolated(0.25), ranked.interpolated(0.75)
        low, high = q1 - REACH * (q3 - q1), q3 + REACH * (q3 - q1)
        first, end = (edge[found] for edge in windows.now)
        sizes = end - first
        starts = np.cumsum(sizes) - sizes
        rows = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
        now = windows.values[rows].astype(float)
        inside = (now >= np.repeat(low, sizes)) & (now <= np.repeat(high, sizes))
        outliers = np.add.reduceat(np.where(inside, 0, windows.counts[rows]), starts)
        raised = (outliers > 0) & (ranked.n >= FEWEST_EARLIER)
        yield found[raised], [pa.array(column[raised]) for column in (ranked.n, outliers, low, high)]


def outlying_ticks(readings: DataFrame, lookback_seconds: int = hosts.LOOKBACK_SECONDS) -> DataFrame:
    """(tick, host, earlier, outliers, low, high): ticks with readings outside what the look-back before them suggests.

    Equal readings of a tick travel as one row.
    """
    counted = readings.groupBy("host", tick_seconds("tick").alias("seconds"), "cnt").agg(F.count("*").alias("n"))
    rows = spans_with_asked(counted, counted.select("host", "seconds").distinct(), lookback_seconds)
    found = per_window(rows, -lookback_seconds, -1, _outlying, "earlier long, outliers long, low double, high double")
    return found.select(F.timestamp_seconds("seconds").alias("tick"), "host", "earlier", "outliers", "low", "high")


def trigger_messages(raised: DataFrame) -> DataFrame:
    """One trigger payload per row, ``{"message":N,"hosts":"..."}``, numbered by the second of its tick."""
    fields = F.struct(tick_seconds("tick").alias("message"), F.col("host").alias("hosts"))
    return raised.select(F.to_json(fields, {"ignoreNullFields": "false"}).alias("value"))


def trigger_incidents(pairs: DataFrame, gap_seconds: int = hosts.LOOKBACK_SECONDS) -> DataFrame:
    """(host, first_tick, last_tick, triggers): runs of a host's triggers with less than ``gap_seconds`` between neighbours.

    ``pairs`` has one row per (tick, host) with ``n_triggers``; of a host, one
    task orders no more rows than the feed has ticks.
    """
    order = Window.partitionBy("host").orderBy("tick")
    since = tick_seconds("tick") - F.lag(tick_seconds("tick")).over(order)
    opens = F.when(since < gap_seconds, 0).otherwise(1)
    numbered = pairs.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
    return numbered.groupBy("host", "number").agg(
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"), F.sum("n_triggers").alias("triggers")
    ).drop("number")


def incident_readings(readings: DataFrame, incidents: DataFrame, lookback_seconds: int = hosts.LOOKBACK_SECONDS) -> DataFrame:
    """(host, first_tick, before, cnt, n): how often the host had each reading before and during each incident.

    Before: the look-back's length up to the first trigger. During: from there
    until that length after the last one. Readings and incidents meet by host
    and time bucket.
    """
    length = F.expr(f"INTERVAL {lookback_seconds} SECONDS")
    bucket = lambda seconds: F.floor(seconds / lookback_seconds)
    first, last = tick_seconds("first_tick"), tick_seconds("last_tick")
    reach = incidents.select(
        F.col("host").alias("_host"), "first_tick", "last_tick",
        F.explode(F.sequence(bucket(first - lookback_seconds), bucket(last + lookback_seconds))).alias("_bucket"),
    )
    within = (
        (bucket(tick_seconds("tick")) == F.col("_bucket")) & F.col("host").eqNullSafe(F.col("_host"))
        & (F.col("tick") >= F.col("first_tick") - length) & (F.col("tick") < F.col("last_tick") + length)
    )
    met = readings.join(reach, within).select("host", "first_tick", (F.col("tick") < F.col("first_tick")).alias("before"), "cnt")
    return met.groupBy(*met.columns).agg(F.count("*").alias("n"))


def compare_incidents(counted: DataFrame, incidents: DataFrame) -> DataFrame:
    """``incidents`` with the number and the median of the host's readings before and during each.

    ``counted`` are the :func:`incident_readings`. They are read twice, so keep them.
    """
    medians = stats.medians_by(counted, ["host", "first_tick", "before"], "cnt", "n")
    of = lambda column, before: F.max(F.when(F.col("before") == before, F.col(column)))
    none = F.lit(0).cast("long")
    # An incident without readings has its own row only.
    return incidents.unionByName(medians, allowMissingColumns=True).groupBy("host", "first_tick").agg(
        F.max("last_tick").alias("last_tick"), F.max("triggers").alias("triggers"),
        F.coalesce(of("n", True), none).alias("readings_before"), of("p50", True).alias("p50_before"),
        F.coalesce(of("n", False), none).alias("readings_during"), of("p50", False).alias("p50_during"),
    )


def late_readings(metrics: DataFrame, pairs: DataFrame, lookback_seconds: int = hosts.LOOKBACK_SECONDS) -> DataFrame:
    """(tick, readings, late_readings, late_hosts, max_late_seconds): what the profiles of each trigger tick missed when they came out.

    ``metrics`` are classified records, the invalid ones too, since these also
    show how far a partition had been delivered. A reading is late if its
    partition reached it only after the trigger's tick.
    """
    size = F.when(F.col("reason").isNull(), F.size("items")).alias("size")
    # The latest tick is that of the latest arrival.
    sized = delivered(metrics.select("topic", "kafka_partition", "kafka_offset", F.col("tick").alias("arrival_ts"), "host", size))
    records = sized.where("size > 0").groupBy("host", F.col("arrival_ts").alias("tick"), F.col("delivered_ts").alias("delivered")).agg(F.sum("size").alias("size"))
    met = hosts.within_lookback(records, pairs, lookback_seconds)
    late = F.when(F.col("delivered") > F.col("trigger_tick"), tick_seconds("delivered") - tick_seconds("trigger_tick"))
    of_host = met.groupBy("trigger_tick", "host").agg(
        F.sum("size").alias("readings"), F.sum(F.when(late.isNotNull(), F.col("size"))).alias("late_readings"), F.max(late).alias("late_seconds")
    )
    by_tick = of_host.groupBy(F.col("trigger_tick").alias("tick")).agg(
        F.sum("readings").alias("readings"), F.sum("late_readings").alias("late_readings"),
        F.count("late_seconds").alias("late_hosts"), F.max("late_seconds").alias("max_late_seconds"),
    )
    columns = ("readings", "late_readings", "late_hosts", "max_late_seconds")
    return pairs.select("tick").distinct().join(by_tick, "tick", "left").select("tick", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in columns))
