"""Raised triggers, incidents and late readings against brute force over stored and made-up records."""

import datetime as dt
from statistics import median, quantiles

import pytest
from pyspark.sql import functions as F

from quayside.operators import hosts, incidents, stats
from quayside.plans import hosts as host_plans
from quayside.plans import incidents as plans
from tests.helpers import at, messages

SPAN = dt.timedelta(seconds=1200)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feeds(request, spark, data_root):
    """(folder, readings by host, trigger ticks by host)."""
    folder = f"{data_root}/{request.param}"
    readings, triggers = {}, {}
    for r in host_plans.parse_metrics(spark, folder).collect():
        readings.setdefault(r.host, []).append((r.tick, r.cnt))
    for r in host_plans.parse_triggers(spark, folder).collect():
        triggers.setdefault(r.host, []).append(r.tick)
    return folder, readings, triggers


def test_raised_triggers_equal_brute_force(spark, feeds, scratch):
    folder, readings, _ = feeds
    want = {}
    for host, rows in readings.items():
        for tick in {t for t, _ in rows}:
            earlier = [float(v) for t, v in rows if tick - SPAN <= t < tick]
            if len(earlier) < 4:
                continue
            q1, _, q3 = quantiles(earlier, n=4, method="inclusive")
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            outliers = sum(t == tick and not low <= v <= high for t, v in rows)
            if outliers:
                want[tick, host] = (len(earlier), outliers, low, high)
    raised = plans.run_raise_triggers(spark, folder, f"{scratch}/out", f"{scratch}/messages", f"{scratch}/bad")
    got = {(r.tick, r.host): tuple(r)[2:] for r in raised.collect()}
    assert got.keys() == want.keys() and len(got) == raised.count() > 0
    assert all(got[k] == pytest.approx(want[k]) for k in want)

    sent = [(i, r.value) for i, r in enumerate(spark.read.text(f"{scratch}/messages").collect())]
    accepted = hosts.classify_triggers(messages(spark, sent)).where("reason is null").collect()
    assert sorted(str(r.host) for r in accepted) == sorted(str(h) for _, h in want)


def test_incidents_equal_brute_force(spark, feeds):
    folder, readings, triggers = feeds
    want = {}
    for host, ticks in triggers.items():
        runs = []
        for tick in sorted(ticks):
            if runs and tick - runs[-1][-1] < SPAN:
                runs[-1].append(tick)
            else:
                runs.append([tick])
        for run in runs:
            before = [v for t, v in readings.get(host, []) if run[0] - SPAN <= t < run[0]]
            during = [v for t, v in readings.get(host, []) if run[0] <= t < run[-1] + SPAN]
            middle = lambda values: float(median(values)) if values else None
            want[host, run[0]] = (run[-1], len(run), len(before), middle(before), len(during), middle(during))
    rows = plans.host_incidents(spark, folder).collect()
    assert {(r.host, r.first_tick): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)
    assert sum(r.triggers for r in rows) == sum(map(len, triggers.values()))


def test_triggers_a_look_back_apart_open_a_new_incident(spark):
    pairs = spark.createDataFrame([(at(t), h, 1) for h in ("a", None) for t in (0, 1190, 2390)], "tick timestamp, host string, n_triggers long")
    found = incidents.trigger_incidents(pairs).collect()
    assert sorted((str(r.host), r.first_tick, r.triggers) for r in found) == sorted((h, at(t), n) for h in ("a", "None") for t, n in ((0, 2), (2390, 1)))


def test_medians_are_exact_for_any_values(spark):
    """Made-up values: both signs, equal ones and the 64-bit limits; their weights stand for repeated readings."""
    groups = {"odd": [(-5, 1), (0, 1), (7, 3)], "apart": [(-(2**63), 2), (2**62, 2)], None: [(v * v * (-1) ** v, 1 + v % 3) for v in range(200)], "one": [(2**63 - 1, 1)]}
    counted = spark.createDataFrame([(h, v, n) for h, rows in groups.items() for v, n in rows], "host string, cnt long, n long")
    got = {r.host: (r.n, r.p50) for r in stats.medians_by(counted, ["host"], "cnt", "n").collect()}
    each = {h: [float(v) for v, n in rows for _ in range(n)] for h, rows in groups.items()}
    assert got == {h: (len(values), median(values)) for h, values in each.items()}


def test_late_readings_equal_brute_force(spark, feeds):
    folder, _, triggers = feeds
    records = hosts.classify_metrics(spark.read.parquet(f"{folder}/metric_msgs.parquet")).collect()
    newest, delivered = {}, []
    for r in sorted(records, key=lambda r: r.kafka_offset):
        part = r.topic, r.kafka_partition
        newest[part] = max(r.tick, newest.get(part, r.tick))
        if r.reason is None:
            delivered.append((r.host, r.tick, newest[part], len(r["items"])))
    want = {}
    for tick in {t for ticks in triggers.values() for t in ticks}:
        named = {h for h, ticks in triggers.items() if tick in ticks}
        used = [x for x in delivered if x[0] in named and tick - SPAN < x[1] <= tick and x[3]]
        late = [x for x in used if x[2] > tick]
        want[tick] = (sum(x[3] for x in used), sum(x[3] for x in late), len({x[0] for x in late}), max([int((x[2] - tick).total_seconds()) for x in late], default=0))
    rows = plans.host_profile_late(spark, folder).collect()
    assert {r.tick: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_reading_delivered_after_its_trigger_is_late(spark):
    metrics = hosts.classify_metrics(messages(spark, [(100, "{}"), (5, '{"hosts":null,"num":"1,2"}'), (3, '{"hosts":null,"num":"7"}', 1, 0)]))
    pairs = spark.createDataFrame([(at(10), None, 1), (at(500), "b", 1)], "tick timestamp, host string, n_triggers long")
    assert sorted(map(tuple, incidents.late_readings(metrics, pairs).collect())) == [(at(10), 3, 2, 1, 100), (at(500), 0, 0, 0, 0)]
