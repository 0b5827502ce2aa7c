import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.dates import format_utc
from quayside.functions.numbers import is_decimal_text, is_integer_text, strip_control
from quayside.functions.split import split_all, split_drop_trailing
from quayside.functions.ticks import tick_end


def test_split_drop_trailing_follows_plain_split(spark):
    cases = {"to be, To be": ["to", "be,", "To", "be"], " a  b ": ["", "a", "", "b"], "": [""], "  ": []}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.w for r in df.select("v", split_drop_trailing(F.col("v"), " ").alias("w")).collect()}
    assert got == cases


def test_split_all_keeps_trailing_fields(spark):
    df = spark.createDataFrame([("a,,",), ("",), ("a|b",)], "v string")
    got = [r.w for r in df.select(split_all(F.col("v"), ",").alias("w")).collect()]
    assert got == [["a", "", ""], [""], ["a|b"]]


def test_tick_end_boundaries(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [(base,), (base + dt.timedelta(microseconds=1),), (base + dt.timedelta(seconds=9.999999),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r.t for r in df.select(tick_end("ts", 10).alias("t")).collect()]
    assert got == [base + dt.timedelta(seconds=10)] * 3
    five = [r.t for r in df.select(tick_end("ts", 5).alias("t")).collect()]
    assert five == [base + dt.timedelta(seconds=s) for s in (5, 5, 10)]


def test_number_patterns(spark):
    texts = ["12", "+7", "-0", " 1", "1.5", "", "9223372036854775807", "9223372036854775808", "1e3", "12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.i for r in df.select("t", is_integer_text(F.col("t")).alias("i")).collect()}
    assert [got[t] for t in texts] == [True, True, True, False, False, False, True, False, False, False]
    dec = ["78.12", " 78.12 ", "-5", ".5", "5.", "84.9㎡", "N/A", "", "1e3"]
    df = spark.createDataFrame([(t,) for t in dec], "t string")
    got = {r.t: r.d for r in df.select("t", is_decimal_text(F.col("t")).alias("d")).collect()}
    assert [got[t] for t in dec] == [True, True, True, True, True, False, False, False, False]


def test_strip_control_and_format(spark):
    df = spark.createDataFrame([("\t ab cd \r\n",)], "v string")
    assert df.select(strip_control(F.col("v"))).first()[0] == "ab cd"
    ts = spark.createDataFrame([(dt.datetime(2021, 11, 19, 8, 5, 12, 734999),)], "ts timestamp")
    row = ts.select(format_utc(F.col("ts"), "yyyy/MM/dd HH:mm:ss.SSS")).first()
    assert row[0] == "2021/11/19 08:05:12.734"


def test_text_after_the_object_is_not_json(spark):
    from quayside.functions.json import json_object

    # Made-up payloads, most of them broken on purpose.
    texts = {'{"a":1}': True, ' {"a":[1]} ': True, '{"a":1}] junk': False, '{"a":1}} junk': False, '{"a":1},{}': False, "[1]": False, '{"a":"]"}': True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", json_object(F.col("t")).isNotNull().alias("ok")).collect()} == texts


def test_long_runs_of_spaces_are_linear(spark):
    import time

    df = spark.createDataFrame([("a" + " " * 40_000 + "b",)], "v string")
    began = time.perf_counter()
    row = df.select(split_drop_trailing(F.col("v"), " ").alias("w"), strip_control(F.col("v")).alias("s")).first()
    assert len(row.w) == 40_001 and len(row.s) == 40_002 and time.perf_counter() - began < 5


def test_utc_text_around_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = spark.sql("SELECT timestamp_seconds(1772937000) AS ts")  # 2026-03-08 02:30 in UTC
        assert ts.select(format_utc(F.col("ts"), "yyyy-MM-dd HH:mm")).first()[0] == "2026-03-08 02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_approximate_quartiles_are_exact_for_small_groups(spark):
    from quayside.operators.stats import quartiles_approx_by, quartiles_exact_by

    for n in (6_500, 9_999):
        df = spark.range(n).select(F.lit("h").alias("host"), (F.xxhash64("id") % 10**12).alias("cnt")).repartition(7)
        low = sorted(r.cnt for r in df.collect())
        row = quartiles_approx_by(df, ["host"], "cnt").first().asDict()
        assert [v for k, v in row.items() if k.startswith("pa")] == [low[-(-n * q // 4) - 1] for q in (1, 2, 3)]
        assert quartiles_exact_by(df, ["host"], "cnt").count() == 1
