"""Personal data: fixed formats, and identifiers found through the words around them.

E-mail addresses, IP addresses, card and phone numbers are found by pattern
and checked. They then seed a bootstrap: the words next to them become lexical
patterns, the words' other neighbours that look like identifiers become
instances, and patterns and instances score each other over several rounds on
the graph that joins them. A pattern's confidence is the share of all its
word's occurrences in the corpus that stand next to a trusted instance, so
common words never become patterns. Instances of trusted patterns are added
as spans of the kind that the pattern's seeds mostly have.

Everything runs as column expressions, joins and aggregations in the JVM.
Possessive quantifiers and the anchors before them keep every search linear in
the text.

Defined results: a null text counts as empty; an empty text has no spans. Rows
may share an id or have none: spans belong to an id and a text, named by its
``text_key``, and equal rows give the same spans once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.keys import text_key, text_row

LOCAL = "[A-Za-z0-9._%+-]"
# In the order in which spans that start together are listed. \G continues where the last match ended.
KINDS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for its kind's search to run at all.
HINTS = {"email": "@", "phone": "+"}
# White-space delimited words with a digit or an at sign, without quotes and punctuation around them.
IDENTIFIER = r"(?<![^\s\"'(<\[])[^\s\"'(<\[0-9@]*+[0-9@][^\s\"')>\]]*+"
NEAR = 48  # characters beside a span in which its neighbouring word is looked for


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches in order, with the length of the text before each and the text just around it."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    return F.transform(
        F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("gap"), F.slice(between, 2, F.size(found)).alias("next")),
        lambda m: F.struct(
            F.lit(kind).alias("kind"), m["value"].alias("value"), F.length(m["gap"]).alias("gap"),
            F.right(m["gap"], F.lit(NEAR)).alias("before"), F.left(m["next"], F.lit(NEAR)).alias("after"),
        ),
    )


def _luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5))
    )
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda a, x: a + x) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255))
        .when(kind == "card", F.length(digits).between(14, 19) & F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """(id, kind, start, end, value, before, after) of all matches; code points, end exclusive."""
    text = F.col("text")
    empty = F.expr("array()").cast("array<struct<kind:string,value:string,gap:int,before:string,after:string>>")
    has = lambda kind: text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9]")
    found = F.concat(*(F.when(has(kind), _matches(text, pattern, kind)).otherwise(empty) for kind, pattern in patterns.items()))
    # Lengths add up within one row, whatever other rows have its id.
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    rows = numbered.select("id", "row", F.posexplode(found).alias("place", "m")).select("id", "row", "place", "m.*")
    ends = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("place"))
    return rows.withColumn("end", ends).withColumn("start", F.col("end") - F.length("value")).drop("gap", "place", "row")


def find_patterned(docs: DataFrame) -> DataFrame:
    """Spans of the fixed formats in ``docs`` (id, text)."""
    return _spans(docs, KINDS).where(_valid(F.col("kind"), F.col("value")))


def discover(docs: DataFrame, seeds: DataFrame, rounds: int = 3, min_seeds: int = 3, trust: float = 0.5) -> DataFrame:
    """Further spans (id, kind, start, end) whose neighbouring words mark them as personal data.

    ``min_seeds``: different seed values that a pattern must stand beside.
    ``trust``: least confidence of a pattern that adds spans.
    """
    beside = lambda text, at: F.lower(F.element_at(F.split(F.trim(text), r"\s+"), at))
    candidates = (
        _spans(docs, {"identifier": IDENTIFIER})
        .withColumn("value", F.regexp_replace("value", r"[.,;:!?]+$", "")).withColumn("end", F.col("start") + F.length("value"))
    )
    found = candidates.unionByName(seeds).withColumn("seed", F.col("kind") != "identifier").checkpoint()
    # What overlaps a seed is the seed.
    kinds = seeds.select("id", F.col("start").alias("s"), F.col("end").alias("e"))
    fresh = found.where("not seed").join(kinds, (found["id"] == kinds["id"]) & (found["start"] < kinds["e"]) & (kinds["s"] < found["end"]), "left_anti")
    words = F.array(F.struct(F.lit("before").alias("side"), beside(F.col("before"), -1).alias("word")), F.struct(F.lit("after").alias("side"), beside(F.col("after"), 1).alias("word")))
    edges = (
        found.where("seed").unionByName(fresh).select("id", "kind", "start", "end", "value", "seed", F.explode(words).alias("w"))
        .select("*", "w.side", "w.word").drop("w").where(F.length("word") > 0)
    )
    supported = (
        edges.where("seed").groupBy("side", "word").agg(F.count_distinct("value").alias("seeds"), F.mode("kind", True).alias("as_kind")).where(F.col("seeds") >= min_seeds)
    )
    # How often each pattern's word stands anywhere in the corpus.
    listed = supported.select("word").distinct()
    spoken = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
    patterns = supported.join(listed.join(spoken, "word"), "word").checkpoint()
    graph = edges.join(patterns, ["side", "word"]).groupBy("side", "word", "as_kind", "uses", "value", "seed").agg(F.count("*").alias("n")).checkpoint()
    trusted = graph.select("value", F.col("seed").cast("double").alias("belief")).groupBy("value").agg(F.max("belief").alias("belief"))
    for _ in range(rounds):
        scored = graph.join(trusted, "value").groupBy("side", "word").agg(
            F.least(F.lit(1.0), F.sum(F.col("n") * F.col("belief")) / F.first("uses")).alias("confidence")
        )
        belief = F.when(F.bool_or("seed"), 1.0).otherwise(F.max("confidence"))
        trusted = graph.join(scored, ["side", "word"]).groupBy("value").agg(belief.alias("belief")).checkpoint()
    chosen = patterns.join(scored.where(F.col("confidence") >= trust), ["side", "word"])
    added = edges.where("not seed").join(chosen, ["side", "word"])
    return added.groupBy("id", "start", "end").agg(F.max_by("as_kind", F.struct("confidence", "as_kind")).alias("kind"))


def find_personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All spans (``id_col``, text_key, kind, start, end, base); ``base`` tells the fixed formats from what their contexts led to."""
    docs = docs.select(text_row(F.col(id_col), F.col(text_col)).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    base = find_patterned(docs).checkpoint()
    columns = ["id", "kind", "start", "end"]
    spans = base.select(*columns, F.lit(True).alias("base")).distinct().unionByName(discover(docs, base).select(*columns, F.lit(False).alias("base")))
    return spans.select(F.col("id.id").alias(id_col), "id.text_key", *columns[1:], "base")


def redact(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; of overlapping spans the first one is named."""
    columns = docs.columns
    cuts = spans.groupBy(F.col(id_col).alias("span_id"), F.col("text_key").alias("span_text")).agg(F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("cuts"))
    text = F.col(text_col)
    # The reached position and the output so far; a span is written if it begins at or after the position.
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        kept = F.substr(text, (state["at"] + 1).cast("int"), F.greatest(F.lit(0), span["start"] - state["at"]).cast("int"))
        label = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], F.array(kept, label)).alias("out"))

    done = F.aggregate("cuts", begin, cut, lambda s: F.concat(F.array_join(s["out"], ""), F.substr(text, (s["at"] + 1).cast("int"))))
    joined = docs.join(cuts, F.col(id_col).eqNullSafe(F.col("span_id")) & (text_key(text) == F.col("span_text")), "left")
    return joined.withColumn(text_col, F.when(F.col("cuts").isNull(), text).otherwise(done)).select(*columns)
