"""Socket line jobs over a stored table of received lines (arrival_ts, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import lines
from quayside.session import fresh_dir
from quayside.sinks.files import write_quarantine
from quayside.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "socket_lines")


def peek_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second batch, its first line and how many comma-separated fields it has."""
    return lines.first_line_width(lines.with_tick5(_lines(spark, tables_dir)))


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with fewer than three fields, written to their own folder and read back."""
    short = lines.short_lines(_lines(spark, tables_dir)).select("arrival_ts", "line")
    path = write_quarantine(short, fresh_dir(spark, "quarantine-lines"))
    return spark.read.parquet(path)


def socket_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each comma-separated token within each 5-second batch."""
    return lines.token_counts(lines.with_tick5(_lines(spark, tables_dir)), ["tick"])


def stamp_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its arrival time in the sender's clock layout and as a UTC date."""
    return lines.stamp(_lines(spark, tables_dir)).select("arrival_ts", "line", "stamp", "day")


def ingest_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three fields of every line that has them, with its 5-second tick."""
    ticked = lines.with_tick5(_lines(spark, tables_dir))
    return lines.leading_fields(ticked, keep=["arrival_ts", "tick"])
