"""Keys for tables whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def text_key(text: Column) -> Column:
    """What tells the texts of one id apart; never null."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def text_row(row_id: Column, text: Column) -> Column:
    """(id, text_key): equal for rows of the same id and text only, and also joined where the id is null."""
    return F.struct(row_id.alias("id"), text_key(text).alias("text_key"))


def whole_row(docs: DataFrame, id_col: str) -> Column:
    """Equal only for rows equal in every column; ordered by id, rows without one last."""
    cells = []
    for field in docs.schema.fields:
        value = F.col(f"`{field.name}`")
        cells += [value.isNull(), F.map_entries(value) if isinstance(field.dataType, MapType) else value]  # maps have no hash
    digests = (F.xxhash64(F.lit(i), *cells).alias(f"digest_{i}") for i in range(2))
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), *digests)
