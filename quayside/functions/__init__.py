"""Column expressions shared by the operators. All run inside the JVM."""

from quayside.functions.dates import format_utc
from quayside.functions.json import (
    json_kind,
    json_object,
    kind_is_integer,
    kind_is_number,
    kind_of,
)
from quayside.functions.numbers import is_decimal_text, is_integer_text, strip_control
from quayside.functions.split import split_all, split_drop_trailing
from quayside.functions.ticks import tick_end, tick_seconds

__all__ = [
    "format_utc",
    "is_decimal_text",
    "is_integer_text",
    "json_kind",
    "json_object",
    "kind_is_integer",
    "kind_is_number",
    "kind_of",
    "split_all",
    "split_drop_trailing",
    "strip_control",
    "tick_end",
    "tick_seconds",
]
