"""Readers for stored tables, message feeds, sockets, text folders and databases."""

from quayside.sources.messages import (
    MESSAGE_SCHEMA,
    from_kafka_rows,
    read_kafka,
    read_message_stream,
    read_messages,
)
from quayside.sources.tables import read_table, table_path

__all__ = [
    "MESSAGE_SCHEMA",
    "from_kafka_rows",
    "read_kafka",
    "read_message_stream",
    "read_messages",
    "read_table",
    "table_path",
]
