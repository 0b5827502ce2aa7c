"""Strict JSON reading on top of Spark's VARIANT type.

``try_parse_json`` rejects what JSON rejects (single quotes, bare keys,
``NaN``, duplicate keys, truncation), so a payload is parsed once into a
variant and every field's JSON kind is read from it. Kinds are the names
``schema_of_variant`` gives: ``STRING``, ``BIGINT`` (an integer within 64
bits), ``DECIMAL(p,s)`` (a fraction, or an integer beyond 64 bits),
``DOUBLE`` (exponent notation or too many digits), ``BOOLEAN``, ``VOID``
(JSON null), ``OBJECT<...>`` and ``ARRAY<...>``. A missing key gives SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The payload as a variant when it is exactly one complete JSON object, else NULL.

    The parser stops after the first value, so the text is parsed inside
    ``[`` and ``]``: anything after the object (a stray brace, a second
    value) then makes the whole text invalid, and the array must hold
    exactly one element, which must be an object. Only a text that closes the
    array itself could still hide something behind the object, so texts with
    a ``]`` must also parse as a field's value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    complete = ~text.contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(single & F.schema_of_variant(first).startswith("OBJECT") & complete, first)


def kind_of(variant: Column) -> Column:
    """JSON kind of a variant value; NULL for SQL NULL (a missing key)."""
    return F.schema_of_variant(variant)


def json_kind(obj: Column, field: str) -> Column:
    """JSON kind of ``obj.field``; NULL when the key is absent."""
    return kind_of(F.variant_get(obj, f"$.{field}", "variant"))


def kind_is_integer(kind: Column) -> Column:
    """An integer that fits in 64 bits."""
    return kind == F.lit("BIGINT")


def kind_is_number(kind: Column) -> Column:
    """Any JSON number."""
    return (kind == F.lit("BIGINT")) | (kind == F.lit("DOUBLE")) | kind.startswith("DECIMAL")


def typed_fields(obj: Column, schema) -> dict[str, Column]:
    """Each field of a declared ``StructType`` read from the variant, cast to its type.

    A field whose value cannot take the type (or is missing or JSON null)
    reads as NULL; validity is decided separately from the JSON kinds.
    """
    return {
        field.name: F.try_variant_get(obj, f"$.{field.name}", field.dataType.simpleString())
        for field in schema.fields
    }
