"""Schema inference of nested JSON documents."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.nested_schema import is_json_object, nested_schema


def _schema(spark, texts):
    day = dt.datetime(2025, 5, 1)
    rows = [("a", text, day + dt.timedelta(hours=i)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "feed string, body string, at timestamp").repartition(3)
    found = nested_schema(docs, "body", "feed", "at").collect()
    return {r.path: (r.field_type, r.documents, (r.first_ts - day).seconds // 3600, (r.last_ts - day).seconds // 3600) for r in found}


def test_every_path_at_every_depth(spark):
    texts = ['{"a": {"b": [1, 2.5, {"c/d": null}]}, "x~y": 1}', '{"a": {"b": []}, "x~y": 9223372036854775808}', '{"a": 3, "z": true}']
    assert _schema(spark, texts) == {
        "/a": ("string", 3, 0, 2), "/a/b": ("array", 2, 0, 1), "/a/b/~": ("string", 1, 0, 0), "/a/b/~/c~1d": ("string", 1, 0, 0),
        "/x~0y": ("double", 2, 0, 1), "/z": ("boolean", 1, 2, 2),
    }


def test_odd_documents(spark):
    """Repeated keys count by their last value; texts that are not JSON, null or endlessly nested add nothing."""
    deep = "[" * 200_000 + "]" * 200_000
    bad = [None, "", "{'k': 1}", '{"k": NaN}', '{"k": 1} {}', '{"k": 01}', deep]
    good = ['{"k": "text", "k": -9223372036854775808}', r'{"\ud800": 1e2}', '{"k": ' + "9" * 5000 + "}", "[]", "7"]
    found = _schema(spark, bad + good)
    assert found == {"/k": ("double", 2, 7, 9), "/?": ("double", 1, 8, 8)}
    assert _schema(spark, []) == {}


def test_whole_objects_only(spark):
    texts = ["{}", ' {"a": 1, "a": 2}\n', "{},{}", '{"a": 1}],"b":[{}', "[]", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in rows.select("i", is_json_object(F.col("t")).alias("ok")).orderBy("i").collect()] == [True, True, False, False, False, False]
