"""Tagged-host JSON lines: ``{"index":N,"host":"env#code"}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.functions.json import json_kind, json_object, kind_of, typed_fields
from quayside.functions.split import split_all

# Declared schema of a tag line, fields in name order.
TAG_SCHEMA = StructType([StructField("host", StringType()), StructField("index", LongType())])

TAG_REASONS = [
    "not a complete JSON object",
    "host is not a string",
    "index is not a 64-bit integer",
]


def _absent(kind):
    return kind.isNull() | (kind == F.lit("VOID"))


def classify_tags(lines: DataFrame, text: str = "json_text") -> DataFrame:
    """Parse tag lines with the declared schema; ``reason`` is NULL when valid.

    ``host`` must be a string and ``index`` an integer within 64 bits when
    they are present and not null; missing or null fields give NULL and other
    keys are ignored.
    """
    parsed = lines.withColumn("_obj", json_object(F.col(text)))
    parsed = parsed.withColumns(
        {"_hk": json_kind(F.col("_obj"), "host"), "_ik": json_kind(F.col("_obj"), "index")}
    )
    reason = (
        F.when(F.col("_obj").isNull(), F.lit(TAG_REASONS[0]))
        .when(~(_absent(F.col("_hk")) | (F.col("_hk") == F.lit("STRING"))), F.lit(TAG_REASONS[1]))
        .when(~(_absent(F.col("_ik")) | (F.col("_ik") == F.lit("BIGINT"))), F.lit(TAG_REASONS[2]))
    )
    return parsed.select(
        *[c for c in lines.columns],
        *[value.alias(name) for name, value in typed_fields(F.col("_obj"), TAG_SCHEMA).items()],
        reason.alias("reason"),
    )


def explode_tokens(tags: DataFrame, col: str = "host", sep: str = "#", out: str = "res", keep: list[str] | None = None) -> DataFrame:
    """One row per ``sep``-separated token of ``col`` with its 1-based ``pos``.

    Every token is kept, empty ones included at the start, middle and end; a
    NULL value gives no rows.
    """
    keep = keep if keep is not None else [c for c in tags.columns if c != col]
    rows = tags.select(
        *keep, F.posexplode_outer(split_all(F.col(col), sep)).alias("_pos", out)
    ).filter(F.col("_pos").isNotNull())
    return rows.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), out)


def field_kind_class(value) -> F.Column:
    """Class of a JSON value for schema inference: int, num, bool, null or other."""
    kind = kind_of(value)
    return (
        F.when(kind == F.lit("BIGINT"), F.lit("int"))
        .when((kind == F.lit("DOUBLE")) | kind.startswith("DECIMAL"), F.lit("num"))
        .when(kind == F.lit("BOOLEAN"), F.lit("bool"))
        .when(kind == F.lit("VOID"), F.lit("null"))
        .otherwise(F.lit("other"))
    )


def infer_schema(lines: DataFrame, text: str = "json_text") -> DataFrame:
    """Every top-level key of the complete JSON objects and the narrowest type of its values.

    Each object is cut into (key, value) rows and the value kinds are counted
    per key with a map-side combined aggregation, so only one small row per
    key and task crosses the shuffle. A key is ``bigint`` when all non-null
    values are 64-bit integers, ``double`` when all are numbers and some are
    not, ``boolean`` when all are booleans, else ``string`` (mixed kinds, or
    only nulls). Keys are numbered in code-point order.
    """
    objs = lines.select(json_object(F.col(text)).alias("_obj")).filter(F.col("_obj").isNotNull())
    pairs = objs.select(
        F.explode(F.variant_get(F.col("_obj"), "$", "map<string,variant>")).alias("field_name", "_v")
    )
    classes = pairs.select("field_name", field_kind_class(F.col("_v")).alias("_c"))
    counted = classes.groupBy("field_name").agg(
        *[F.count_if(F.col("_c") == F.lit(c)).alias(c) for c in ["int", "num", "bool", "null", "other"]]
    )
    non_null = F.col("int") + F.col("num") + F.col("bool") + F.col("other")
    field_type = (
        F.when(non_null == 0, F.lit("string"))
        .when(F.col("int") == non_null, F.lit("bigint"))
        .when(F.col("int") + F.col("num") == non_null, F.lit("double"))
        .when(F.col("bool") == non_null, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    typed = counted.select("field_name", field_type.alias("field_type"))
    # Numbering needs one ordered pass, which is small: it orders the
    # distinct keys, not the lines.
    order = Window.orderBy(F.col("field_name").cast("binary"))
    return typed.select(
        F.row_number().over(order).cast("int").alias("ordinal"), "field_name", "field_type"
    )
