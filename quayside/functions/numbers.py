"""Strict checks for numbers written as text.

A cast alone is too forgiving (it trims white space and, once pruned away,
never runs), so validity is decided by an explicit pattern and kept as a
column that filters rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal integer, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed decimal number with an optional fraction, padded by any
# characters up to U+0020 (what the JVM's String.trim removes).
DECIMAL_PATTERN = r"^[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[\x00-\x20]*\z"


def strip_control(text: Column) -> Column:
    """Remove leading and trailing characters whose code point is at most U+0020."""
    return F.trim(text, F.lit("".join(map(chr, range(0x21)))))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is a signed decimal integer that fits in 64 bits."""
    return F.coalesce(
        text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False)
    )


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a decimal number, optionally signed and padded."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
