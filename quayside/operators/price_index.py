"""A price index of apartments: what months cost once district, size, age and floor are taken out.

``ln(price) = month + district + a * ln(space) + b * age + c * floor`` is fitted by
least squares. Deals are first summed by district and month. Each district then
takes its own constant out of its sums, so what is solved at the end has one
row per month and three more, however many deals and districts there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["one", "size", "age", "level", "price_log"]
# In the summed equations months are numbered from 1 and measures down from -1; 0 holds each one's own sum of squares.
PRICE = 1 - len(MEASURES)
INDEX_SCHEMA = "year_month string, deals long, price_index double"


def _measured(valid: DataFrame) -> DataFrame:
    month = F.col("year_month").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z") & F.col("built_year").rlike(r"^[0-9]{4}\z") & F.col("floor").rlike(r"^[+-]?[0-9]{1,3}\z")
    finite = (F.col("space") > 0) & (F.col("price") > 0) & (F.col("space") < float("inf")) & (F.col("price") < float("inf"))
    year = F.substring("year_month", 1, 4).try_cast("int")
    return valid.where(month & finite).select(
        "reg_cd", (year * 12 + F.substring("year_month", 5, 2).try_cast("int")).alias("month"), F.lit(1.0).alias("one"), F.ln(F.col("space").cast("double")).alias("size"),
        (year - F.col("built_year").try_cast("int")).cast("double").alias("age"), F.col("floor").try_cast("double").alias("level"), F.ln(F.col("price").cast("double")).alias("price_log"),
    )


def _without_district(cells: pd.DataFrame) -> pd.DataFrame:
    """One district's share of the normal equations, its constant taken out: (i, j, value) with i <= j, and sums of squares at j = 0."""
    months, width = len(cells), len(MEASURES)
    products = np.zeros((months, width, width))
    for i in range(width):
        for j in range(i, width):
            products[:, i, j] = products[:, j, i] = cells[f"p{i}{j}"]
    equations = np.zeros((months + width - 1,) * 2)
    deals = products[:, 0, 0]
    equations[:months, :months] = np.diag(deals)
    equations[:months, months:] = products[:, 0, 1:]
    equations[months:, :months] = products[:, 0, 1:].T
    equations[months:, months:] = products[:, 1:, 1:].sum(axis=0)
    squares = equations.diagonal().copy()
    sums = np.concatenate([deals, products[:, 0, 1:].sum(axis=0)])
    equations -= np.outer(sums, sums) / deals.sum()
    names = np.concatenate([cells["month"].to_numpy(np.int64), -np.arange(1, width)])
    rows, columns = np.nonzero(names[:, None] <= names[None, :])
    return pd.DataFrame({"i": np.concatenate([names[rows], names]), "j": np.concatenate([names[columns], np.zeros(len(names), np.int64)]),
                         "value": np.concatenate([equations[rows, columns], squares])})


def _solved(sums: pd.DataFrame) -> list[tuple[str, int, float | None]]:
    squares = sums[sums["j"] == 0].set_index("i")["value"]
    names = np.sort(squares.index.to_numpy())
    place = {name: k for k, name in enumerate(names)}
    equations = np.zeros((len(names),) * 2)
    for i, j, value in sums[sums["j"] != 0].itertuples(index=False):
        equations[place[i], place[j]] = equations[place[j], place[i]] = value
    known = names != PRICE
    scale = np.sqrt(np.maximum(squares[names[known]].to_numpy(), 1e-300))
    values, vectors = np.linalg.eigh(equations[np.ix_(known, known)] / np.outer(scale, scale))
    open_, fixed = vectors[:, values <= 1e-11], vectors[:, values > 1e-11]
    right = equations[known, place[PRICE]] / scale
    solution = fixed @ (fixed.T @ right / values[values > 1e-11])
    months = np.flatnonzero(names[known] > 0)
    found = []
    for k in months:
        change = np.zeros(len(scale))
        change[k] += 1 / scale[k]
        change[months[0]] -= 1 / scale[months[0]]
        # A change is determined when no free direction of the solution alters it.
        determined = np.linalg.norm(open_.T @ change) <= 1e-6 * np.linalg.norm(change)
        month = int(names[known][k]) - 1
        found.append((f"{month // 12:04d}{month % 12 + 1:02d}", round(scale[k] ** 2), float(100 * np.exp(change @ solution)) if determined else None))
    return found


def price_index(valid: DataFrame) -> DataFrame:
    """(year_month, deals, price_index) of parsed deals; the earliest month has 100.

    Left out are deals without a positive, finite area and price, with an impossible month, a
    year of construction that is not four digits or a floor that is not up to three.
    The index is null where the deals do not determine the change since the
    earliest month, as when no district links the two.
    """
    each = [(i, j) for i in range(len(MEASURES)) for j in range(i, len(MEASURES))]
    cells = _measured(valid).groupBy("reg_cd", "month").agg(*(F.sum(F.col(MEASURES[i]) * F.col(MEASURES[j])).alias(f"p{i}{j}") for i, j in each))
    sums = cells.groupBy("reg_cd").applyInPandas(_without_district, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    collected = sums.toPandas()  # a few numbers for each pair of months
    return valid.sparkSession.createDataFrame(_solved(collected) if len(collected) else [], INDEX_SCHEMA)
