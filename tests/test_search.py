"""The stored word index."""

import math

from quayside.operators import search


def test_index_finds_and_ranks_files(spark, scratch):
    lines = [
        ("a", 1, "Harbour, harbour's CRANE_7"), ("a", 2, "the harbour"), ("b", 1, "the crane"), ("c", 3, "The Cáfe ΟΔΟΣ'Α"),
        ("d", 1, "!?"), ("d", 2, ""),
    ]
    search.write_index(spark.createDataFrame(lines, "file_name string, line_no long, value string"), f"{scratch}/index", shards=5)
    rows = {(r.word, r.file_name): (r.hits, r.first_line, r.weight) for r in search.read_index(spark, f"{scratch}/index").collect()}
    assert set(rows) == {
        *((w, "a") for w in ("harbour", "s", "crane", "7", "the")), ("the", "b"), ("crane", "b"), ("the", "c"), ("cáfe", "c"),
        ("οδος", "c"), ("α", "c"),
    }
    assert rows["harbour", "a"] == (3, 1, 3 * math.log(4)) and rows["the", "a"] == (1, 2, math.log(4 / 3))
    ranked = search.search(spark, f"{scratch}/index", "Harbour crane, the crane!").collect()
    assert [(r.file_name, r.words) for r in ranked] == [("a", 3), ("b", 2), ("c", 1)]
    assert search.search(spark, f"{scratch}/index", "?").count() == 0
    plan = search.files_with(spark, f"{scratch}/index", "harbour")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "EqualTo(word,harbour)" in plan
