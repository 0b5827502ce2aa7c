import math

import pytest
from pyspark.sql import functions as F

from quayside.operators import hosts, stats
from tests.helpers import at, messages

METRICS = [
    (1, '{"message":0,"hosts":"dev","num":"1,2"}'),
    (2, '{"message":1,"hosts":"stg","num":"9"}'),
    (11, '{"message":2,"hosts":"dev","num":"3,4"}'),
]
TRIGGERS = [(10, "dev"), (13, "dev"), (1195, "dev"), (1205, "dev"), (1215, "dev"), (14, "stg"), (15, "op")]


def _profile(spark, metrics, triggers):
    readings = hosts.metric_readings(hosts.classify_metrics(messages(spark, metrics)))
    trig = hosts.classify_triggers(
        messages(spark, [(s, '{"message":%d,"hosts":"%s"}' % (i, h)) for i, (s, h) in enumerate(triggers)])
    )
    pairs = hosts.trigger_pairs(trig.filter(F.col("reason").isNull()))
    rows = hosts.lookback_rows(readings, pairs)
    return stats.profile_by(rows, ["trigger_tick", "host"], "cnt")


def test_lookback_window_scenario(spark):
    out = {(r.trigger_tick, r.host): r for r in _profile(spark, METRICS, TRIGGERS).collect()}
    assert set(out) == {(at(20), "dev"), (at(20), "stg"), (at(1200), "dev"), (at(1210), "dev")}
    dev = out[(at(20), "dev")]
    assert (dev["count"], dev["max"], dev["min"], dev["range"]) == (4, 4, 1, 3)
    assert dev["avg"] == 2.5 and math.isclose(dev["std"], 1.290994, rel_tol=1e-6)
    assert (dev.pa25, dev.pa50, dev.pa75) == (1, 2, 3)
    assert (dev.p25, dev.p50, dev.p75) == (1.75, 2.5, 3.25)
    stg = out[(at(20), "stg")]
    assert stg["count"] == 1 and stg["std"] is None and (stg.p25, stg.pa75) == (9.0, 9)
    assert out[(at(1200), "dev")]["count"] == 4
    late = out[(at(1210), "dev")]
    assert (late["count"], late["min"], late.p50, late.pa25) == (2, 3, 3.5, 3)


@pytest.mark.parametrize(
    "num, readings",
    [("1,2,", [1, 2]), (",", []), ("-5,+7", [-5, 7]), ("9223372036854775807", [9223372036854775807])],
)
def test_num_items_valid(spark, num, readings):
    df = messages(spark, [(0, '{"hosts":"a","num":"%s"}' % num)])
    classified = hosts.classify_metrics(df)
    assert classified.first().reason is None
    got = [r.cnt for r in hosts.metric_readings(classified).orderBy("pos").collect()]
    assert got == readings


# Payloads made up for the test, each broken on purpose.
@pytest.mark.parametrize(
    "payload",
    [
        None,
        "{}",
        '{"hosts":"a","num":""}',
        '{"hosts":"a","num":"1,,2"}',
        '{"hosts":"a","num":"x"}',
        '{"hosts":"a","num":" 1"}',
        '{"hosts":"a","num":"1.5"}',
        '{"hosts":"a","num":"9223372036854775808"}',
        '{"hosts":"a","num":12}',
        '{"num":"1"}',
        "{hosts:dev,num:'1,2'}",
        "host=dev num=1,2",
        '{"hosts":"a","num":"1"',
        '{"hosts":"a","num":"1","hosts":"b"}',
    ],
)
def test_bad_metric_records_are_set_aside(spark, payload):
    classified = hosts.classify_metrics(messages(spark, [(0, payload)]))
    assert classified.first().reason is not None


def test_host_kinds_and_null_matching(spark):
    metrics = [(0, '{"hosts":null,"num":"5"}'), (0, '{"hosts":62,"num":"6"}'), (0, '{"hosts":" Dev","num":"7"}')]
    triggers = messages(spark, [(5, '{"hosts":null}'), (5, '{"hosts":62,"severity":"x"}'), (5, '{"hosts":"dev"}')])
    readings = hosts.metric_readings(hosts.classify_metrics(messages(spark, metrics)))
    assert sorted((r.host or "<null>") for r in readings.collect()) == [" Dev", "62", "<null>"]
    pairs = hosts.trigger_pairs(hosts.classify_triggers(triggers).filter(F.col("reason").isNull()))
    matched = hosts.same_tick_readings(readings, pairs)
    assert sorted(r.cnt for r in matched.collect()) == [5, 6]


def test_copies_count_once(spark):
    rows = [(0, '{"hosts":"a","num":"1,2"}', 0, 7), (0, '{"hosts":"a","num":"1,2"}', 0, 7)]
    readings = hosts.metric_readings(hosts.classify_metrics(messages(spark, rows)))
    assert readings.count() == 2


def test_quartiles_are_actual_readings_near_2_pow_62(spark):
    big = 1649857073320020169
    df = spark.createDataFrame([("h", 29), ("h", big), ("h", big + 1)], "host string, cnt bigint")
    exact = stats.profile_by(df, ["host"], "cnt").first()
    assert (exact.pa25, exact.pa50, exact.pa75) == (29, big, big + 1)
    approx = stats.quartiles_approx_by(df, ["host"], "cnt").first()
    assert approx.pa50 in (big, big + 1) and approx.pa25 == 29


def test_approx_quartiles_rank_bound(spark):
    values = [(i * 7919) % 20011 for i in range(20000)]
    df = spark.createDataFrame([("h", v) for v in values], "host string, cnt bigint")
    row = stats.quartiles_approx_by(df, ["host"], "cnt").first()
    ordered = sorted(values)
    n = len(values)
    for q, got in [(0.25, row.pa25), (0.5, row.pa50), (0.75, row.pa75)]:
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(n / 10000)
    assert row.pa25 <= row.pa50 <= row.pa75


def test_kafka_rows_are_keyless_json(spark):
    from quayside.plans.hosts import publish_triggers_rows
    from quayside.sinks.kafka import kafka_rows

    triggers = hosts.classify_triggers(
        messages(spark, [(0, '{"message":7,"hosts":"dev","severity":"x"}'), (0, '{"message":"x","hosts":null}')])
    ).filter(F.col("reason").isNull())
    out = sorted((r.key, r.value) for r in kafka_rows(publish_triggers_rows(triggers)).collect())
    assert out == [(None, '{"message":7,"hosts":"dev"}'), (None, "{}")]


def test_bucketed_ranks_match_single_window(spark):
    import random

    rnd = random.Random(3)
    rows = [("hot", rnd.randint(-50, 5000)) for _ in range(3000)] + [(None, 5), (None, 9), ("one", 2**62)]
    df = spark.createDataFrame(rows, "host string, cnt bigint")
    split = {r.host: tuple(r)[1:] for r in stats.quartiles_exact_by(df, ["host"], "cnt", buckets=16).collect()}
    whole = {r.host: tuple(r)[1:] for r in stats.quartiles_exact_by(df, ["host"], "cnt", buckets=1).collect()}
    assert split == whole
    values = sorted(v for h, v in rows if h == "hot")
    n = len(values)
    for q, got in zip([0.25, 0.5, 0.75], split["hot"][1:]):
        pos = q * (n - 1)
        k = int(pos)
        want = values[k] + (values[min(k + 1, n - 1)] - values[k]) * (pos - k)
        assert math.isclose(got, want, rel_tol=1e-12)
    assert split["one"] == (1, 2.0**62, 2.0**62, 2.0**62)


def test_profile_of_counted_readings_matches_plain_statistics(spark):
    import random
    import statistics

    rnd = random.Random(5)
    rows = [("hot", rnd.choice([rnd.randint(-40, 40), rnd.randint(-5000, 9000)]), rnd.randint(1, 3)) for _ in range(2000)]
    rows += [(None, 5, 1), (None, -9, 2), ("one", 2**62 + 1, 1)]
    df = spark.createDataFrame(rows, "host string, cnt bigint, n bigint")
    found = {r.host: r for r in stats.profile_by(df, ["host"], "cnt", "n").collect()}
    assert set(found) == {"hot", None, "one"}
    for host, row in found.items():
        values = sorted(v for h, v, n in rows if h == host for _ in range(n))
        size = len(values)
        assert (row["count"], row.max, row.min, row.range) == (size, values[-1], values[0], values[-1] - values[0])
        assert math.isclose(row.avg, statistics.fmean(values), rel_tol=1e-9)
        assert row.std is None if size == 1 else math.isclose(row.std, statistics.stdev(values), rel_tol=1e-9)
        for q, whole, between in [(0.25, row.pa25, row.p25), (0.5, row.pa50, row.p50), (0.75, row.pa75, row.p75)]:
            assert whole == values[math.ceil(q * size) - 1]
            k = int(q * (size - 1))
            want = values[k] + (values[min(k + 1, size - 1)] - values[k]) * (q * (size - 1) - k)
            assert math.isclose(between, want, rel_tol=1e-9, abs_tol=1e-9)


def test_number_hosts_keep_their_text(spark):
    payloads = {
        '{"message":1,"hosts":1.50}': "1.50",
        '{"hosts" : 1e3, "message":1}': "1e3",
        '{"hosts":-7}': "-7",
        '{"inner":{"hosts":2},"hosts":3.0}': "3.0",
        '{"hosts":"1.50"}': "1.50",
        '{"hosts":null}': None,
    }
    rows = hosts.classify_triggers(messages(spark, [(0, text) for text in payloads])).collect()
    assert {r.msg_value: r.host for r in rows} == payloads
    assert all(r.reason is None for r in rows)


def test_kafka_source_rows_map_onto_the_record_shape(spark):
    import datetime as dt

    from quayside.sources.messages import MESSAGE_SCHEMA, from_kafka_rows

    stamp = dt.datetime(2021, 11, 19, 8, 5, 12, 734000)
    kafka = spark.createDataFrame(
        [(None, b'{"message":8,"hosts":"lab-3","num":"1,2"}', "host-metrics", 8, 9, stamp, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    records = from_kafka_rows(kafka)
    assert records.schema == MESSAGE_SCHEMA
    readings = hosts.metric_readings(hosts.classify_metrics(records))
    assert sorted((r.kafka_partition, r.kafka_offset, r.pos, r.cnt) for r in readings.collect()) == [(8, 9, 1, 1), (8, 9, 2, 2)]
