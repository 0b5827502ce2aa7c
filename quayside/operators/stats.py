"""Grouped statistics of a 64-bit column.

Every aggregate combines partial results map-side, so a hot group is
reduced within each task before the shuffle. Exact quartiles are read at
ranks from each group's sorted distinct values (a spillable window, one
count per distinct value, which is the least an exact answer needs); the
approximate ones keep a bounded sketch per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]
# Accuracy of the quartile sketch: rank error at most n / APPROX_ACCURACY. The
# sketch keeps every value while a group has fewer than half as many readings.
APPROX_ACCURACY = 20000


def summary_aggs(value: str) -> list[Column]:
    """count, max, min, avg, sample std (NULL for one value) and range = max - min.

    The mean and deviation are computed in double precision, so values near
    2^62 cannot overflow; a range beyond 64 bits comes out as NULL.
    """
    v = F.col(value)
    return [
        F.count(v).alias("count"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
        F.avg(v).alias("avg"),
        F.stddev_samp(v).alias("std"),
        F.try_subtract(F.max(v), F.min(v)).alias("range"),
    ]


def approx_quartile_agg(value: str, accuracy: int = APPROX_ACCURACY) -> Column:
    """Array of three readings at ranks ceil(q n), within n / accuracy ranks."""
    return F.percentile_approx(F.col(value), QUARTILES, accuracy)


def describe_by(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """count, max, min, avg, std and range of ``value`` per group."""
    return df.groupBy(*keys).agg(*summary_aggs(value))


def _at_rank(value: str, rank: Column) -> Column:
    """The value at 1-based ``rank`` of the sorted group."""
    return F.min(F.when(F.col("_cum") >= rank, F.col(value)))


def _exact_quartiles(value: str) -> list[Column]:
    """p25, p50, p75 interpolated at q (n - 1), from exact values at two ranks each.

    ``_n`` is the same on every row of a group, so rank thresholds use it row
    by row and the interpolation fraction uses it once per group.
    """
    out = []
    row_n = F.col("_n")
    for q, name in zip(QUARTILES, ["p25", "p50", "p75"]):
        k = F.floor(F.lit(q) * (row_n - 1))
        lower = _at_rank(value, k + 1).cast("double")
        upper = _at_rank(value, F.least(k + 2, row_n)).cast("double")
        pos = F.lit(q) * (F.first("_n") - 1)
        out.append((lower + (upper - lower) * (pos - F.floor(pos))).alias(name))
    return out


def _rank_quartiles(value: str) -> list[Column]:
    """pa25, pa50, pa75: the smallest value with at least q n values at or below it."""
    return [
        _at_rank(value, F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1))).alias(name)
        for q, name in zip(QUARTILES, ["pa25", "pa50", "pa75"])
    ]


# Value ranges each group is cut into before ranking, so no group is ranked in one task.
RANK_BUCKETS = 64


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], prefix: str):
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = part if cond is None else cond & part
    return cond


def _bucketed_value_counts(df: DataFrame, keys: list[str], value: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Distinct values per group with multiplicity, group size and exact cumulative count.

    A group as large as a third of all rows must not be ranked in one task.
    Each group's value range is cut into ``buckets`` ranges at approximate
    quantiles (a bounded sketch per group); small per-bucket totals give every
    bucket's starting rank, and a window inside each bucket finishes the
    cumulative count. Ranks stay exact: the sketch only decides where ranges
    are cut.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    if buckets > 1:
        qs = [i / buckets for i in range(1, buckets)]
        cuts = df.groupBy(*keys).agg(F.percentile_approx(F.col(value), qs, APPROX_ACCURACY).alias("_cuts"))
        right = cuts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_cuts")
        bucketed = counted.join(right, _null_safe_on(counted, right, keys, "_k_"), "inner").select(
            *keys,
            value,
            "_c",
            F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_b"),
        )
    else:
        bucketed = counted.withColumn("_b", F.lit(0))
    totals = bucketed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_t"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    starts = totals.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.col("_b").alias("_s_b"),
        F.coalesce(
            F.sum("_t").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_t").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    cond = _null_safe_on(bucketed, starts, keys, "_s_") & (bucketed["_b"] == starts["_s_b"])
    placed = bucketed.join(starts, cond, "inner").select(*keys, value, "_c", "_b", "_before", "_n")
    inside = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("_cum", F.col("_before") + F.sum("_c").over(inside))


def quartiles_exact_by(df: DataFrame, keys: list[str], value: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """n and the exact interpolated quartiles p25, p50, p75 per group.

    Ranks come from :func:`_bucketed_value_counts`, so even a group holding a
    large share of all rows is ranked by many tasks.
    """
    counts = _bucketed_value_counts(df, keys, value, buckets)
    return counts.groupBy(*keys).agg(F.first("_n").alias("n"), *_exact_quartiles(value))


def medians_by(counted: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """n and the exact median p50 per group of 64-bit values; ``weight`` tells how many readings a row stands for.

    Values fall into ranges that widen with their size. Totals per range tell
    which one or two of them hold the middle of a group, and only their values
    are ranked. ``counted`` is read twice.
    """
    size = F.col(value).cast("double")
    ranged = counted.withColumn("_b", F.signum(size) * F.floor(F.log1p(F.abs(size)) * RANK_BUCKETS))
    totals = ranged.groupBy(*keys, "_b").agg(F.sum(weight).alias("_t"))
    group = Window.partitionBy(*keys)
    totals = totals.withColumns({"_n": F.sum("_t").over(group), "_up_to": F.sum("_t").over(group.orderBy("_b"))})
    # 1-based ranks of the two values in the middle, which are one and the same when the number is odd.
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = totals.where((F.col("_up_to") >= low) & (F.col("_up_to") - F.col("_t") < high)).select(
        *(F.col(k).alias(f"_m_{k}") for k in [*keys, "_b"]), "_n", (F.col("_up_to") - F.col("_t")).alias("_before")
    )
    held = ranged.join(middle, _null_safe_on(ranged, middle, [*keys, "_b"], "_m_"))
    ranked = held.withColumn("_cum", F.col("_before") + F.sum(weight).over(Window.partitionBy(*keys, "_b").orderBy(value)))
    lower, upper = (_at_rank(value, rank).cast("double") for rank in (low, high))
    return ranked.groupBy(*keys).agg(F.first("_n").alias("n"), (lower + (upper - lower) / 2).alias("p50"))


def quartiles_approx_by(
    df: DataFrame, keys: list[str], value: str, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """n and approximate quartiles pa25, pa50, pa75 per group, each an actual value.

    A bounded sketch per group (``percentile_approx``, rank error at most
    n / accuracy) finds each quartile. The sketch works in double precision,
    so a second pass snaps each result to the smallest actual value whose
    double is not below it, which is the sketch's value itself whenever
    values are exact as doubles. Both passes keep bounded state per group.
    """
    sketch = df.groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"), approx_quartile_agg(value, accuracy).alias("_pa")
    )
    right = sketch.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "n", "_pa")
    cond = None
    for k in keys:
        part = df[k].eqNullSafe(right[f"_k_{k}"])
        cond = part if cond is None else cond & part
    joined = df.join(right, cond, "inner")
    v = F.col(value)
    snapped = [
        F.min(F.when(v.cast("double") >= F.col("_pa")[i].cast("double"), v)).alias(name)
        for i, name in enumerate(["pa25", "pa50", "pa75"])
    ]
    return joined.groupBy(*keys).agg(F.first("n").alias("n"), *snapped)


def profile_by(df: DataFrame, keys: list[str], value: str, weight: str | None = None) -> DataFrame:
    """The twelve statistics of a host profile per group; ``weight`` tells how many readings a row stands for.

    Rows are reduced to (group, value, count), combined map-side, and one
    spillable window per group ranks its distinct values. All six quartiles are
    read at exact ranks, hence are right even near 2^63, where a double cannot
    hold a reading. The deviation is taken around the group's mean.
    """
    times = F.sum(weight) if weight else F.count(F.lit(1))
    counted = df.groupBy(*keys, value).agg(times.alias("_c"))
    # Both frames share one partitioning and order, so one sort serves them.
    ordered = Window.partitionBy(*keys).orderBy(value)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counted.withColumns(
        {
            "_n": F.sum("_c").over(whole),
            "_cum": F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_sum": F.sum(F.col("_c") * F.col(value).cast("double")).over(whole),
        }
    ).withColumn("_mean", F.col("_sum") / F.col("_n"))
    v, n = F.col(value), F.first("_n")
    dev = v.cast("double") - F.col("_mean")
    return ranked.groupBy(*keys).agg(
        n.alias("count"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
        F.first("_mean").alias("avg"),
        F.when(n > 1, F.sqrt(F.sum(F.col("_c") * dev * dev) / (n - 1))).alias("std"),
        F.try_subtract(F.max(v), F.min(v)).alias("range"),
        *_rank_quartiles(value),
        *_exact_quartiles(value),
    )
