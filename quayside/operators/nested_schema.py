"""The full schema of nested JSON documents, inferred from the documents themselves.

Every task walks its documents and merges what it finds into one small schema
per group; only these schemas are shuffled, never a document.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

# What was seen at a path, as bits that add up over documents; JSON null adds none.
BIGINT, DOUBLE, BOOLEAN, STRING, ARRAY, OBJECT = (1 << k for k in range(6))
KINDS = {int: BIGINT, float: DOUBLE, bool: BOOLEAN, str: STRING, list: ARRAY, dict: OBJECT, type(None): 0}
# A task hands its schema on when it holds so many paths, so documents keyed by ids fit in memory too.
MOST_PATHS = 200_000


def _integer(digits: str) -> int | float:
    """Integers beyond 64 bits count as doubles. Only the type of the result matters."""
    return 0 if len(digits) < 19 or (len(digits) <= 20 and -(1 << 63) <= int(digits) < 1 << 63) else 0.0


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=_integer, parse_float=lambda digits: 0.0, parse_constant=_not_json)


def read_json(text: str | None):
    """The parsed document, its numbers as zeros of their type; ``ValueError`` unless it is one complete JSON value."""
    try:
        return _DECODER.decode(text or "")
    except RecursionError:
        raise ValueError("nested too deeply") from None


def paths_of(document) -> dict[str, int]:
    """Every path below the document's root and the kinds of value found there."""
    found, waiting = {}, [("", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = ((f"{path}/{key.replace('~', '~0').replace('/', '~1')}", v) for key, v in value.items())
        else:
            inner = ((f"{path}/~", v) for v in value) if isinstance(value, list) else ()
        for at, v in inner:
            found[at] = found.get(at, 0) | KINDS[type(v)]
            if v and isinstance(v, (dict, list)):
                waiting.append((at, v))
    return found


def _is_object(text: str | None) -> bool:
    try:
        return isinstance(read_json(text), dict)
    except ValueError:
        return False


def is_json_object(text: Column | str) -> Column:
    """Whether a text is exactly one complete JSON object; keys may repeat."""
    return F.udf(_is_object, BooleanType(), useArrow=True)(text)


def _field_type(kinds: Column) -> Column:
    alone = F.when(kinds == BIGINT, "bigint").when(kinds.isin(DOUBLE, DOUBLE | BIGINT), "double")
    return alone.when(kinds == BOOLEAN, "boolean").when(kinds == ARRAY, "array").when(kinds == OBJECT, "object").otherwise("string")


def nested_schema(documents: DataFrame, text: str, group: str, at: str) -> DataFrame:
    """(group, path, field_type, documents, first_ts, last_ts): one row per path in the documents of each group.

    A path adds ``/`` and the key for each object member (``~`` and ``/`` in keys
    become ``~0`` and ``~1``) and ``/~`` for the elements of an array. The type is
    the narrowest that holds all values other than null: bigint, double, boolean,
    string, array or object; mixed kinds and nothing but nulls give string. Of a
    key that repeats in one object the last value counts. ``at`` is the timestamp
    of a document. Texts that are null, not JSON or nested beyond what the parser
    takes (thousands of levels) add nothing.
    """

    def infer(batches):
        schema = {}

        def rows():
            names, paths = zip(*schema) if schema else ((), ())
            path = pa.array([p.encode("utf-8", "replace") for p in paths], pa.binary()).cast(pa.string())
            numbers = [pa.array(column, pa.int64()) for column in (zip(*schema.values()) if schema else ((),) * 4)]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), path, *numbers], ["name", "path", "kinds", "n", "first", "last"])

        for batch in batches:
            times = pc.cast(batch.column("at"), pa.int64()).to_pylist()
            for name, document, time in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist(), times):
                try:
                    paths = paths_of(read_json(document))
                except ValueError:
                    continue
                for path, kinds in paths.items():
                    seen = schema.get((name, path))
                    if seen is None:
                        schema[name, path] = [kinds, 1, time, time]
                        continue
                    seen[0] |= kinds
                    seen[1] += 1
                    if time is not None:
                        seen[2] = time if seen[2] is None else min(seen[2], time)
                        seen[3] = time if seen[3] is None else max(seen[3], time)
            if len(schema) > MOST_PATHS:
                yield rows()
                schema.clear()
        yield rows()

    numbers = [StructField(name, LongType()) for name in ("kinds", "n", "first", "last")]
    partial = StructType([StructField("name", StringType()), StructField("path", StringType()), *numbers])
    read = documents.select(F.col(group).cast("string").alias("name"), F.col(text).alias("text"), F.unix_micros(at).alias("at"))
    merged = read.mapInArrow(infer, partial).groupBy("name", "path").agg(
        F.bit_or("kinds").alias("kinds"), F.sum("n").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.select(
        F.col("name").alias(group), "path", _field_type(F.col("kinds")).alias("field_type"), "documents",
        F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"),
    )
