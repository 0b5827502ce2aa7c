"""Two flavours of string splitting on a literal separator.

``split_all`` keeps every field, including trailing empty ones.
``split_drop_trailing`` drops trailing empty fields, the way a plain
``String.split`` on the JVM does: ``'a,,'`` gives ``['a']``, a string of only
separators gives ``[]`` and the empty string gives ``['']``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_all(text: Column | str, sep: str) -> Column:
    """Every field between separators, empty ones kept."""
    return F.split(_col(text), re.escape(sep), -1)


def split_drop_trailing(text: Column | str, sep: str) -> Column:
    """Fields between separators (one character each) with trailing empty fields removed."""
    if len(sep) != 1:
        raise ValueError("the separator must be a single character")
    text = _col(text)
    quoted = re.escape(sep)
    # Trimming is linear; a pattern anchored at the end is tried at every separator of the text.
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )
