"""Comma-separated socket lines: ``yyyy/MM/dd HH:mm:ss.SSS,f1,f2,f3,testN``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import format_utc
from quayside.functions.split import split_all, split_drop_trailing
from quayside.functions.ticks import tick_end

MIN_FIELDS = 3


def leading_fields(lines: DataFrame, n: int = MIN_FIELDS, line: str = "line", sep: str = ",", keep: list[str] | None = None) -> DataFrame:
    """The first ``n`` fields of lines that have at least ``n``, as ``c0..c{n-1}``.

    Lines are split at every separator with all fields kept, so ``'a,,'``
    gives ``a``, empty, empty; nothing is trimmed.
    """
    keep = keep or []
    parts = lines.select(*keep, split_all(F.col(line), sep).alias("_f"))
    wide = parts.filter(F.size("_f") >= n)
    return wide.select(*keep, *[F.col("_f")[i].alias(f"c{i}") for i in range(n)])


def short_lines(lines: DataFrame, n: int = MIN_FIELDS, line: str = "line", sep: str = ",") -> DataFrame:
    """Lines with fewer than ``n`` fields, which the ingest sets aside."""
    return lines.filter(F.size(split_all(F.col(line), sep)) < n)


def first_line_width(lines: DataFrame, tick: str = "tick", ts: str = "arrival_ts", line: str = "line", sep: str = ",") -> DataFrame:
    """Per tick, the earliest line (ties broken by code-point order) and its field count."""
    first = lines.groupBy(tick).agg(F.min(F.struct(ts, line)).alias("_first"))
    return first.select(
        tick,
        F.col("_first")[line].alias("line"),
        F.size(split_all(F.col("_first")[line], sep)).cast("int").alias("n_fields"),
    )


def token_counts(lines: DataFrame, keys: list[str], line: str = "line", sep: str = ",") -> DataFrame:
    """Occurrences of each token per group, splitting with trailing empties dropped."""
    tokens = lines.select(*keys, F.explode(split_drop_trailing(F.col(line), sep)).alias("token"))
    return tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("count"))


def stamp(lines: DataFrame, ts: str = "arrival_ts") -> DataFrame:
    """Add the sender's clock text ``yyyy/MM/dd HH:mm:ss.SSS`` and the UTC date."""
    return lines.withColumns(
        {
            "stamp": format_utc(F.col(ts), "yyyy/MM/dd HH:mm:ss.SSS"),
            "day": format_utc(F.col(ts), "yyyy-MM-dd"),
        }
    )


def with_tick5(lines: DataFrame, ts: str = "arrival_ts") -> DataFrame:
    return lines.withColumn("tick", tick_end(ts, 5))
