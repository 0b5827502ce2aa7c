"""Timestamp formatting in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_utc(ts: Column, pattern: str) -> Column:
    """Render ``ts`` with a datetime ``pattern`` as wall time in UTC.

    ``date_format`` follows the session zone, and shifting by that zone is an
    hour off around clock changes; the CSV writer takes a zone of its own.
    ``pattern`` may hold no comma or quote. Fractions are truncated.
    """
    text = F.to_csv(F.struct(ts.alias("ts")), {"timeZone": "UTC", "timestampFormat": pattern})
    return F.when(ts.isNotNull(), text)
