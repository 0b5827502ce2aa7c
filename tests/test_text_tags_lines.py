from pyspark.sql import functions as F

from quayside.operators import lines, tags, text
from quayside.plans.text import word_count_files


def test_tokenize_and_count(spark):
    df = spark.createDataFrame([("to be, To be",), (" a  b ",), ("",), ("  ",), ("x\ty",)], "value string")
    counts = {r.word: r["count"] for r in text.word_counts(df).collect()}
    assert counts == {"to": 1, "be,": 1, "To": 1, "be": 1, "": 3, "a": 1, "b": 1, "x\ty": 1}


def test_grep_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("spark",), ("Spark",), ("sparkle",), ("a.b",), ("SPARK spark",)], "value string")
    assert text.count_containing(df, "spark").first().lines == 3
    assert text.containing(df, ".").count() == 1


def test_clean_lines(spark):
    df = spark.createDataFrame([(" ab cd ",), ("\tword\r",), ("é",), ("éx",)], "value string")
    rows = [tuple(r) for r in text.clean_lines(df).collect()]
    assert rows[0] == ("ab cd", 5, "ab", " cd")
    assert rows[1] == ("word", 4, "wo", "rd")
    assert rows[2] == ("é", 1, "é", "")
    assert rows[3] == ("éx", 3, "é", "x")


def test_word_count_files_round_trip(spark, scratch):
    folder = f"{scratch}/corpus"
    spark.createDataFrame([("a b a",), ("b",)], "value string").coalesce(1).write.text(folder)
    out = f"{scratch}/counts"
    word_count_files(spark, folder, out)
    saved = sorted(r.value for r in spark.read.text(out).collect())
    assert saved == ["(a,2)", "(b,2)"]
    try:
        word_count_files(spark, folder, out)
        raise AssertionError("an existing output folder must be refused")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "exists" in str(exc).lower()


def test_tags(spark):
    # Tag lines made up for the test, some truncated or mistyped on purpose.
    rows = [
        (1, '{"index":1,"host":"lab#k7"}'),
        (2, '{"index":2,"host":"lab#"}'),
        (3, '{"host":"#k7","zone":"z"}'),
        (4, '{"index":"4","host":"x"}'),
        (5, '{"index":5,"host":"lab#k7"'),
        (6, '{"index":6,"host":null}'),
        (7, '{"index":7,"host":""}'),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, json_text string")
    classified = tags.classify_tags(df)
    bad = sorted(r.line_id for r in classified.filter(F.col("reason").isNotNull()).collect())
    assert bad == [4, 5]
    valid = classified.filter(F.col("reason").isNull()).select("line_id", "host", "index")
    tokens = [
        (r.line_id, r.pos, r.res)
        for r in tags.explode_tokens(valid, keep=["line_id", "index"]).orderBy("line_id", "pos").collect()
    ]
    assert tokens == [(1, 1, "lab"), (1, 2, "k7"), (2, 1, "lab"), (2, 2, ""), (3, 1, ""), (3, 2, "k7"), (7, 1, "")]


def test_infer_schema(spark):
    rows = [
        (1, '{"index":1,"host":"a","flag":true,"x":1}'),
        (2, '{"index":2,"host":"b","flag":false,"x":1.5,"n":null}'),
        (3, '{"index":"3","host":"c","x":2}'),
        (4, "not json"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, json_text string")
    got = [(r.ordinal, r.field_name, r.field_type) for r in tags.infer_schema(df).orderBy("ordinal").collect()]
    assert got == [(1, "flag", "boolean"), (2, "host", "string"), (3, "index", "string"), (4, "n", "string"), (5, "x", "double")]


def test_socket_lines(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 0, 0, 1)
    # Socket lines made up for the test, some short or padded on purpose.
    rows = [
        (t0, "2021/11/19 08:05:12.734,r1,r2,r3,end"),
        (t0, "a,,"),
        (t0 + dt.timedelta(seconds=1), "a,b"),
        (t0 + dt.timedelta(seconds=1), ""),
        (t0, " x,y,z\r"),
    ]
    df = spark.createDataFrame(rows, "arrival_ts timestamp, line string")
    wide = sorted(tuple(r) for r in lines.leading_fields(df).collect())
    assert wide == [(" x", "y", "z\r"), ("2021/11/19 08:05:12.734", "r1", "r2"), ("a", "", "")]
    assert lines.short_lines(df).count() == 2
    peek = lines.first_line_width(lines.with_tick5(df)).first()
    assert (peek.line, peek.n_fields) == (" x,y,z\r", 3)
    counts = {r.token: r["count"] for r in lines.token_counts(lines.with_tick5(df), ["tick"]).collect()}
    assert counts["a"] == 2 and counts[""] == 1 and "z\r" in counts
