"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet folder; by default refuse an existing folder."""
    df.write.mode(mode).parquet(path)
    return path


def write_quarantine(df: DataFrame, path: str) -> str:
    """Keep rejected records in their own Parquet folder so they stay visible."""
    return write_table(df, path, mode="errorifexists")


def write_json_lines(df: DataFrame, path: str, value: str = "value") -> str:
    """Write one JSON object per line from a column that already holds JSON text."""
    df.select(F.col(value).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_pair_lines(df: DataFrame, path: str, key: str, count: str) -> str:
    """Write ``(key,count)`` text lines to a new folder; fail if it exists."""
    line = F.format_string("(%s,%d)", F.col(key), F.col(count))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path
