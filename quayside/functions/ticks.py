"""Batch ticks: the end of the fixed interval that holds a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tick_end(ts: Column | str, seconds: int = 10) -> Column:
    """End of the ``seconds``-long interval holding ``ts``, counted from the epoch.

    ``floor(t / seconds) * seconds + seconds``, computed in whole microseconds
    so no rounding can move a row across a boundary. A timestamp exactly on a
    boundary starts a new interval, as a micro-batch clock does.
    """
    step = seconds * 1_000_000
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)) + F.lit(step))


def tick_seconds(tick: Column | str) -> Column:
    """Epoch seconds of a tick column, as a long."""
    return F.unix_seconds(F.col(tick) if isinstance(tick, str) else tick)
