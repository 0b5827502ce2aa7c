"""Profiles and raised triggers of overlapping windows, which are never joined into one row per reading and window."""

import numpy as np
import pyarrow as pa
import pytest

from quayside.operators import hosts, incidents, stats
from tests.helpers import at

# Made up for the test: a null host, equal readings, values near the 64-bit limits.
READINGS = [(at(10 * (i * 37 % 400)), [None, "a", "b"][i % 3], [i % 7, 2**62 + i % 5, -(2**62) - i][i % 11 % 3]) for i in range(600)]


def test_profiles_equal_those_of_joined_rows(spark):
    readings = spark.createDataFrame([(0, i, 1, *r) for i, r in enumerate(READINGS)], "kafka_partition int, kafka_offset long, pos int, tick timestamp, host string, cnt long")
    pairs = spark.createDataFrame([(at(10 * i), h) for i in range(0, 500, 3) for h in (None, "a", "none")], "tick timestamp, host string")
    profiles = hosts.lookback_profiles(readings, pairs)
    assert "Join" not in profiles._jdf.queryExecution().executedPlan().toString()
    joined = stats.profile_by(hosts.lookback_rows(readings, pairs), ["trigger_tick", "host"], "cnt")
    want = {tuple(r)[:2]: tuple(r)[2:] for r in joined.collect()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profiles.collect()}
    assert got.keys() == want.keys() and len(got) == profiles.count() > 100
    for key, row in want.items():
        assert [v is None for v in got[key]] == [v is None for v in row]
        assert [v for v in got[key] if v is not None] == pytest.approx([v for v in row if v is not None], rel=1e-9, abs=1e4)
        assert [v for v in got[key] if isinstance(v, int)] == [v for v in row if isinstance(v, int)]


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_look_back_rows_do_not_depend_on_the_buckets_they_meet_in(spark, monkeypatch, buckets):
    monkeypatch.setattr(hosts, "BUCKETS", buckets)
    readings = spark.createDataFrame([(0, i, 1, *r) for i, r in enumerate(READINGS)], "kafka_partition int, kafka_offset long, pos int, tick timestamp, host string, cnt long")
    asked = [(at(10 * i), h) for i in range(0, 500, 7) for h in (None, "a")]
    rows = hosts.lookback_rows(readings, spark.createDataFrame(asked, "tick timestamp, host string")).collect()
    want = [(t, i) for t, h in asked for i, (tick, host, _) in enumerate(READINGS) if host == h and 0 <= (t - tick).total_seconds() < 1200]
    assert sorted((r.trigger_tick, r.kafka_offset) for r in rows) == sorted(want)


def test_raised_triggers_take_many_hosts_in_one_call(spark):
    readings = spark.createDataFrame(READINGS, "tick timestamp, host string, cnt long")
    assert "FlatMapGroups" not in incidents.outlying_ticks(readings)._jdf.queryExecution().executedPlan().toString()
