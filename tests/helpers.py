"""Builders of small message tables for tests."""

from __future__ import annotations

import datetime as dt

from quayside.sources.messages import MESSAGE_SCHEMA

EPOCH = dt.datetime(2023, 11, 14, 22, 20, 0)  # 1700000400 seconds, a multiple of 10


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def messages(spark, rows, topic="t"):
    """rows: (seconds, payload[, partition, offset]) -> a frame in the message schema."""
    out = []
    for i, row in enumerate(rows):
        seconds, payload = row[0], row[1]
        partition = row[2] if len(row) > 2 else 0
        offset = row[3] if len(row) > 3 else i
        out.append((offset, partition, topic, at(seconds), 1, None, payload))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def write_table(df, folder: str, name: str) -> None:
    df.write.parquet(f"{folder}/{name}.parquet")
