"""Host metric and trigger feeds: parsing, validation and the look-back join.

Metric payloads look like ``{"message":N,"hosts":"dev","num":"101,12"}``;
trigger payloads like ``{"message":N,"hosts":"dev"}``. ``hosts`` may be a
string, a number (kept as its text) or JSON null (a null host, which matches
other null hosts). ``num`` is a string of comma-separated 64-bit integers;
trailing empty items are dropped and any other bad item rejects the record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.functions.json import (
    json_kind,
    json_object,
    kind_is_integer,
    kind_is_number,
    typed_fields,
)
from quayside.functions.numbers import INTEGER_PATTERN
from quayside.functions.split import split_drop_trailing
from quayside.functions.ticks import tick_end, tick_seconds
from quayside.operators.records import drop_copies, reason_code
from quayside.operators.windows import QUARTILES, Ranked, Windows, per_window, spans_with_asked

# Declared payload schemas of the two feeds (the typed result of parsing).
METRIC_PAYLOAD = StructType(
    [
        StructField("message", LongType()),
        StructField("hosts", StringType()),
        StructField("num", StringType()),
    ]
)
TRIGGER_PAYLOAD = StructType(
    [StructField("message", LongType()), StructField("hosts", StringType())]
)

# Why a metric or trigger record is set aside, in the order they are checked.
METRIC_REASONS = [
    "null payload",
    "not a JSON object",
    "missing hosts",
    "hosts is not a string, number or null",
    "missing num",
    "num is not a string",
    "num has an empty item",
    "num item is not a 64-bit integer",
]
TRIGGER_REASONS = METRIC_REASONS[:4]

# Record columns carried through parsing: what identifies a record, and what a quarantine shows of it.
IDENTITY = ["topic", "kafka_partition", "kafka_offset"]
PAYLOAD = ["arrival_ts", "msg_value"]
# A number as it is written after its key. Strings cannot hold this: quotes are escaped in them.
NUMBER_HOST = r'"hosts"\s*:\s*(-?[0-9][0-9.eE+-]*)'

LOOKBACK_SECONDS = 1200
TICK_SECONDS = 10
# Buckets of one look-back length in which readings and triggers meet.
BUCKETS = 3


def _carried(payload: bool) -> list[Column]:
    """The record columns to carry. In place of the payload, its hash tells a copy from another record."""
    rest = [F.col(c) for c in PAYLOAD] if payload else [F.xxhash64(*PAYLOAD).alias("payload_hash")]
    return [*(F.col(c) for c in IDENTITY), *rest]


def _host_text(hosts_value: Column, kind: Column) -> Column:
    """``hosts`` as text: strings as given, numbers as they are written, JSON null as NULL.

    Parsing rewrites numbers (``1.50`` becomes ``1.5``), so their text is taken
    from the payload: the first number under such a key that equals the parsed one.
    """
    written = F.regexp_extract_all("msg_value", F.lit(NUMBER_HOST), F.lit(1))
    equal = F.filter(written, lambda text: text.try_cast("double") == hosts_value.try_cast("double"))
    return (
        F.when(kind == F.lit("VOID"), F.lit(None).cast("string"))
        .when(kind_is_number(kind), F.coalesce(F.get(equal, F.lit(0)), hosts_value))
        .otherwise(hosts_value)
    )


def _host_reason(kind: Column) -> Column:
    return (
        F.when(kind.isNull(), F.lit("missing hosts"))
        .when(
            ~((kind == F.lit("STRING")) | (kind == F.lit("VOID")) | kind_is_number(kind)),
            F.lit("hosts is not a string, number or null"),
        )
    )


def classify_metrics(records: DataFrame, seconds: int = TICK_SECONDS, payload: bool = True) -> DataFrame:
    """Parse metric records, one row per distinct record; ``reason`` is NULL for valid ones.

    Adds ``tick``, ``host`` and ``items`` (the reading texts). A record is
    valid when its payload is a JSON object with ``hosts`` (string, number or
    null) and ``num`` (a string whose items are all 64-bit integers).
    Replayed copies are dropped after parsing (see ``drop_copies``). Jobs that
    quarantine nothing leave the ``payload`` out of that shuffle.
    """
    return drop_copies(read_metrics(records, seconds, payload), METRIC_REASONS)


def read_metrics(records: DataFrame, seconds: int = TICK_SECONDS, payload: bool = False) -> DataFrame:
    """Metric records parsed one by one, copies included; ``reason_code`` is 0 for valid ones. Also serves streams."""
    parsed = records.withColumn("_obj", json_object(F.col("msg_value")))
    fields = typed_fields(F.col("_obj"), METRIC_PAYLOAD)
    parsed = parsed.withColumns(
        {
            "_hk": json_kind(F.col("_obj"), "hosts"),
            "_nk": json_kind(F.col("_obj"), "num"),
            "_hosts": fields["hosts"],
            "_num": fields["num"],
        }
    )
    items = split_drop_trailing(F.col("_num"), ",")
    parsed = parsed.withColumn("items", items)
    good_items = F.forall(
        F.col("items"), lambda x: x.rlike(INTEGER_PATTERN) & x.try_cast("bigint").isNotNull()
    )
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null payload"))
        .when(F.col("_obj").isNull(), F.lit("not a JSON object"))
        .otherwise(
            F.coalesce(
                _host_reason(F.col("_hk")),
                F.when(F.col("_nk").isNull(), F.lit("missing num")),
                F.when(F.col("_nk") != F.lit("STRING"), F.lit("num is not a string")),
                F.when(
                    ~good_items,
                    F.when(
                        F.exists(F.col("items"), lambda x: x == F.lit("")),
                        F.lit("num has an empty item"),
                    ).otherwise(F.lit("num item is not a 64-bit integer")),
                ),
            )
        )
    )
    return parsed.select(
        *_carried(payload),
        tick_end("arrival_ts", seconds).alias("tick"),
        _host_text(F.col("_hosts"), F.col("_hk")).alias("host"),
        "items",
        reason_code(reason, METRIC_REASONS).alias("reason_code"),
    )


def metric_readings(classified: DataFrame) -> DataFrame:
    """One row per reading of a valid metric record: pos (1-based), host, tick, cnt."""
    valid = classified.filter(F.col("reason").isNull())
    # The outer form with a filter after it: the inner form would make
    # Catalyst infer a non-empty check on ``items`` and push it below the
    # copy removal, re-parsing every payload there.
    exploded = valid.select(
        "kafka_partition",
        "kafka_offset",
        "tick",
        "host",
        F.posexplode_outer("items").alias("_pos", "_item"),
    ).filter(F.col("_pos").isNotNull())
    return exploded.select(
        "kafka_partition",
        "kafka_offset",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        "tick",
        "host",
        F.col("_item").cast("bigint").alias("cnt"),
    )


def classify_triggers(records: DataFrame, seconds: int = TICK_SECONDS, payload: bool = True) -> DataFrame:
    """Parse trigger records, one row per distinct record; ``reason`` is NULL for valid ones.

    Adds ``tick``, ``host`` and ``message`` (the source's ``message`` field
    when it is a JSON integer, else NULL). A trigger is valid when its
    payload is a JSON object with a ``hosts`` key holding a string, a number
    or null. ``payload`` is as in :func:`classify_metrics`.
    """
    return drop_copies(read_triggers(records, seconds, payload), TRIGGER_REASONS)


def read_triggers(records: DataFrame, seconds: int = TICK_SECONDS, payload: bool = False) -> DataFrame:
    """Trigger records parsed one by one, copies included; ``reason_code`` is 0 for valid ones. Also serves streams."""
    parsed = records.withColumn("_obj", json_object(F.col("msg_value")))
    fields = typed_fields(F.col("_obj"), TRIGGER_PAYLOAD)
    parsed = parsed.withColumns(
        {
            "_hk": json_kind(F.col("_obj"), "hosts"),
            "_mk": json_kind(F.col("_obj"), "message"),
            "_hosts": fields["hosts"],
            "_message": fields["message"],
        }
    )
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null payload"))
        .when(F.col("_obj").isNull(), F.lit("not a JSON object"))
        .otherwise(_host_reason(F.col("_hk")))
    )
    return parsed.select(
        *_carried(payload),
        tick_end("arrival_ts", seconds).alias("tick"),
        _host_text(F.col("_hosts"), F.col("_hk")).alias("host"),
        F.when(kind_is_integer(F.col("_mk")), F.col("_message")).alias("message"),
        reason_code(reason, TRIGGER_REASONS).alias("reason_code"),
    )


def trigger_pairs(valid_triggers: DataFrame) -> DataFrame:
    """Distinct (tick, host) pairs asking for a profile, with their record count."""
    return valid_triggers.groupBy("tick", "host").agg(
        F.count(F.lit(1)).alias("n_triggers")
    )


def same_tick_readings(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Readings whose (tick, host) was named by a trigger in the same batch.

    A semi join: repeated triggers of one pair never repeat a reading. The host
    comparison is null-safe, so a null host matches a null trigger host.
    """
    right = pairs.select(F.col("tick").alias("_t"), F.col("host").alias("_h"))
    cond = (readings["tick"] == right["_t"]) & readings["host"].eqNullSafe(right["_h"])
    return readings.join(right, cond, "left_semi")


def within_lookback(readings: DataFrame, pairs: DataFrame, lookback_seconds: int) -> DataFrame:
    """``readings`` with the ``trigger_tick`` of each distinct trigger pair whose look-back window holds them.

    For a pair (T, host) the window holds that host's readings with tick t in
    ``(T - lookback, T]``. The range is turned into an equi-join by cutting
    time into ``BUCKETS`` buckets for each look-back length: a reading sits in
    the bucket of its tick and a trigger is copied to all buckets that its
    window touches. The join key is then (host, bucket), so no host's whole
    history meets one task, and adaptive execution splits any bucket that is
    still skewed. The exact range is a residual filter, which few of the pairs
    that meet fail. A reading appears once per pair that covers it.
    """
    bucket = F.floor(tick_seconds("tick") * BUCKETS / lookback_seconds)
    trig = pairs.select(
        F.col("tick").alias("trigger_tick"), F.col("host").alias("_th"), F.explode(F.sequence(bucket - BUCKETS, bucket)).alias("_tb")
    )
    read = readings.withColumn("_bucket", bucket)
    cond = (
        (read["_bucket"] == trig["_tb"])
        & read["host"].eqNullSafe(trig["_th"])
        & (read["tick"] <= trig["trigger_tick"])
        & (read["tick"] > trig["trigger_tick"] - F.expr(f"INTERVAL {lookback_seconds} SECONDS"))
    )
    return read.join(trig, cond, "inner").drop("_bucket", "_tb", "_th")


def lookback_rows(readings: DataFrame, pairs: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Every reading each distinct trigger pair selects from its look-back window."""
    return within_lookback(readings, pairs, lookback_seconds).select(
        "trigger_tick", "host", "kafka_partition", "kafka_offset", "pos", F.col("tick").alias("reading_tick"), "cnt"
    )


PROFILE = "count long, max long, min long, avg double, std double, range long, pa25 long, pa50 long, pa75 long, p25 double, p50 double, p75 double"


def _profiles(windows: Windows) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """The columns of ``PROFILE`` for every window with readings. A range beyond 64 bits is null, and so is the deviation of one reading."""
    for found, starts, values, counts in windows.laid_out():
        ranked = Ranked(starts, values, counts)
        n = ranked.n
        sizes = np.diff(np.r_[starts, len(values)])
        low, high = values[starts], values[starts + sizes - 1]
        mean = np.add.reduceat(values.astype(float) * counts, starts) / n
        apart = values.astype(float) - np.repeat(mean, sizes)
        std = np.sqrt(np.add.reduceat(counts * apart * apart, starts) / np.maximum(n - 1, 1))
        reach = high - low
        yield found, [
            *map(pa.array, (n, high, low, mean)), pa.array(std, mask=n == 1), pa.array(reach, mask=reach < 0),
            *(pa.array(ranked.at(np.ceil(q * n).astype(np.int64))) for q in QUARTILES),
            *(pa.array(ranked.interpolated(q)) for q in QUARTILES),
        ]


def lookback_profiles(readings: DataFrame, pairs: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """(tick, host) and the columns of ``PROFILE``: statistics of the readings in each trigger pair's look-back window.

    Equal readings of a tick travel as one row. All quartiles are read at exact ranks.
    """
    counted = readings.groupBy("host", tick_seconds("tick").alias("seconds"), "cnt").agg(F.count(F.lit(1)).alias("n"))
    rows = spans_with_asked(counted, pairs.select("host", tick_seconds("tick").alias("seconds")), lookback_seconds)
    found = per_window(rows, 1 - lookback_seconds, 0, _profiles, PROFILE)
    return found.select(F.timestamp_seconds("seconds").alias("tick"), "host", *found.columns[2:])
