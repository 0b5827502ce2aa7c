"""Watches a live metric feed for hosts that stop reporting.

Every host keeps its spans of activity as state: readings at most ``silence``
seconds apart share one. A span is a first and a last tick however many readings
it holds, and spans merge in any order, so late readings need no buffer. Timers
report a silence while it lasts, and again with its end when the host is back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import hosts
from quayside.streaming.common import set_aside, start, write_batch

REPORT_SCHEMA = "host string, last_tick timestamp, back_tick timestamp"


def merge_spans(spans: list[tuple[int, int]], silence: int) -> list[tuple[int, int]]:
    """Sorted spans, with those at most ``silence`` apart made one."""
    merged = []
    for first, last in sorted(spans):
        if merged and first - merged[-1][1] <= silence:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def watch(metrics: DataFrame, lateness: str, silence_seconds: int = hosts.LOOKBACK_SECONDS) -> DataFrame:
    """(host, last_tick, back_tick) of every silence: once when it is certain, without ``back_tick``, and once when it has ended.

    What is reported is certain when the feed has readings ``lateness`` newer;
    readings that come later than that are dropped.
    """
    import pandas as pd

    silence = silence_seconds * 1000

    def follow(key, readings, state):
        told, *ticks = state.get[0] if state.exists else [0]  # whether the silence after the first span has been reported
        spans = list(zip(ticks[::2], ticks[1::2]))
        for part in readings:
            spans += [(tick, tick) for tick in part["at"].tolist()]
        spans, now, found = merge_spans(spans, silence), state.getCurrentWatermarkMs(), []
        while len(spans) > 1 and spans[1][0] <= now:
            found.append((key[0], spans.pop(0)[1], spans[0][0]))
            told = 0
        if not told and spans[0][1] + silence <= now:
            found.append((key[0], spans[0][1], None))
            told = 1
        state.update(([told, *(tick for span in spans for tick in span)],))
        next_report = [] if told else [spans[0][1] + silence]
        if len(spans) > 1:
            next_report.append(spans[1][0])
        if next_report:
            state.setTimeoutTimestamp(min(next_report))
        yield pd.DataFrame({name: pd.Series(column, dtype=kind) for name, column, kind in zip(
            ("host", "last", "back"), zip(*found) if found else ((),) * 3, ("object", "int64", "Int64"))})

    parsed = hosts.read_metrics(metrics).withWatermark("tick", lateness)
    # One row per host and tick, so that a busy host sends its state no more than that. Invalid
    # records are dropped after it: before, they would not move the watermark.
    ticks = parsed.select("host", "tick", ((F.col("reason_code") == 0) & (F.size("items") > 0)).alias("valid"))
    ticks = ticks.dropDuplicatesWithinWatermark(["host", "tick", "valid"]).where("valid").withColumn("at", F.unix_millis("tick"))
    found = ticks.groupBy("host").applyInPandasWithState(
        follow, "host string, last long, back long", "spans array<long>", "append", "EventTimeTimeout"
    )
    return found.select("host", F.timestamp_millis("last").alias("last_tick"), F.timestamp_millis("back").alias("back_tick"))


def start_watch(metrics: DataFrame, output_dir: str, quarantine_dir: str, checkpoint: str, lateness: str, **when) -> list[StreamingQuery]:
    """Write the reports of silent hosts below ``output_dir`` and invalid records to ``quarantine_dir``."""

    def write_reports(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, output_dir, batch_id)

    return [
        start(watch(metrics, lateness), write_reports, f"{checkpoint}/silences", name="silent_hosts", **when),
        set_aside(hosts.read_metrics(metrics, payload=True), hosts.METRIC_REASONS, quarantine_dir, f"{checkpoint}/quarantine", lateness, **when),
    ]


def silences(reports: DataFrame, now=None, silence_seconds: int = hosts.LOOKBACK_SECONDS) -> DataFrame:
    """One row per silence with its length in seconds; ``back_tick`` is null while it lasts.

    A silence that lasts is measured up to ``now``, by default the latest tick in
    the reports, and is left out where that is no more than ``silence_seconds``.
    """
    each = reports.groupBy("host", "last_tick").agg(F.max("back_tick").alias("back_tick"))
    latest = F.lit(now).cast("timestamp") if now else F.col("latest")
    ends = reports.agg(F.max(F.greatest("last_tick", "back_tick")).alias("latest"))  # one row
    seconds = F.unix_seconds(F.coalesce("back_tick", latest)) - F.unix_seconds("last_tick")
    return each.join(F.broadcast(ends)).select("host", "last_tick", "back_tick", seconds.alias("silent_seconds")).where(F.col("silent_seconds") > silence_seconds)
