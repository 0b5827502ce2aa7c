"""Hourly host summaries against brute force, and days merged from them."""

import datetime as dt
from bisect import bisect_left, bisect_right
from math import ceil

import pytest
from pyspark.sql import functions as F

from quayside.operators import history
from quayside.plans import hosts


def check(rows, groups):
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[r.host, r.span, r.span_start])
        n = len(values)
        assert (r["count"], r["max"], r["min"]) == (n, values[-1], values[0]) and r.avg == pytest.approx(sum(values) / n)
        for q, value in ((0.25, r.pa25), (0.5, r.pa50), (0.75, r.pa75)):
            first, last = bisect_left(values, value) + 1, bisect_right(values, value)
            assert first <= last and first - ceil(n / 100) <= ceil(q * n) <= last + ceil(n / 100)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hours_and_days_equal_brute_force(spark, data_root, folder):
    groups = {}
    for r in hosts.parse_metrics(spark, f"{data_root}/{folder}").collect():
        arrived = r.tick - dt.timedelta(seconds=10)
        hour = arrived.replace(minute=0, second=0)
        groups.setdefault((r.host, "hour", hour), []).append(r.cnt)
        groups.setdefault((r.host, "day", hour.replace(hour=0)), []).append(r.cnt)
    check(hosts.host_history(spark, f"{data_root}/{folder}").collect(), groups)


def test_ranks_stay_within_their_bound_for_many_readings(spark):
    readings = spark.range(200_000).select(
        F.lit("a").alias("host"), F.timestamp_seconds(F.col("id") % 86_400 + 10).alias("tick"), (F.xxhash64("id") % 10_000_000).alias("cnt")
    )
    day = history.merged_statistics(history.summarise_hours(readings), history.DAY).withColumn("span", F.lit("day")).collect()
    check(day, {("a", "day", day[0].span_start): [r.cnt for r in readings.select("cnt").collect()]})
