"""Compare a job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duckdb_result(tables_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``tables_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64()
    if hasattr(value, "item"):
        return value.item()
    return value


def _micros(value):
    if value is None or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    stamp = pd.Timestamp(value)
    if stamp.tzinfo is None:
        stamp = stamp.tz_localize("UTC")
    return int(stamp.value // 1000)


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for row in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in row))
    return sorted(out, key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


# Columns whose content is free-form and is not compared.
OPEN_COLUMNS = {"reason"}


def compare(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the expected rows, compared as multisets."""
    columns = [c for c in spark_df.columns if c not in OPEN_COLUMNS]
    problems = []
    missing = [c for c in columns if c not in expected.columns]
    if missing:
        return [f"expected result lacks columns {missing}"]
    # Timestamps are compared as epoch microseconds, whatever either side's zone.
    times = [c for c, t in spark_df.dtypes if c in columns and t.startswith("timestamp")]
    spark_side = spark_df.select(
        *[F.unix_micros(F.col(c)).alias(c) if c in times else F.col(c) for c in columns]
    ).toPandas()
    expected = expected.copy()
    for c in times:
        expected[c] = [_micros(v) for v in expected[c]]
    got = _rows(spark_side, columns)
    want = _rows(expected, columns)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != expected {len(want)}")
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"row {i}: got {g} expected {w}")
            if len(problems) > 5:
                break
    return problems
