"""Reports of the corpus operators over stored tables: ``(spark, tables_dir) -> DataFrame``.

Where an operator returns texts or spans, these reduce them to counts and
digests that can be compared between runs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    chat,
    decontamination,
    exact_copies,
    hard_negatives,
    language,
    mixing,
    neighbours,
    personal_data,
    ppm,
    quality,
    simhash,
    token_alignment,
    urls,
)
from quayside.llm.keys import text_key
from quayside.sources.tables import read_table

GOOD = 0.3  # quality score from which on a document is kept
MAX_REPEATS = 2.0  # how often the least source may be repeated for one pass over the largest
URL_RULES = (
    urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/"),
)


def one_in(id_col: str, parts: int, part: int) -> Column:
    """A fixed split by id: true for one part of ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def text_code_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under the byte-context trie, a tenth of the documents held out."""
    return ppm.score_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text", one_in("doc_id", 10, 0))


def temperature_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: one row for each time a document is dealt, with its block and place in the mix."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_documents(docs.select("doc_id", "source", "text")).drop("text")


def mix_documents(docs: DataFrame) -> DataFrame:
    words = F.size(F.split(F.trim("text"), r"\s+"))
    return mixing.mix_sources(docs, "source", "doc_id", words, max_repeats=MAX_REPEATS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, a third of the documents held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = one_in("doc_id", 3, 1)
    model = language.train(docs.where(~held_out), "text", "lang")
    return language.predict(docs, "text", model, [F.col("doc_id"), held_out.alias("held_out")])


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict", "ratio")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of fixed-format personal data in every document, and all spans found in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = personal_data.find_personal_data(docs, "doc_id", "text")
    place = F.array_position(F.array(*map(F.lit, personal_data.KINDS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "end", F.concat_ws(":", "kind", "start", "end").alias("span"))
    in_order = lambda which: F.array_join(F.transform(F.sort_array(F.collect_list(F.when(which, span))), lambda s: s["span"]), ",")
    found = spans.groupBy(F.col("doc_id").alias("span_id"), "text_key").agg(
        *(F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in personal_data.KINDS),
        in_order(F.col("base")).alias("base_spans"), in_order(F.lit(True)).alias("spans"),
    )
    own = F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("row_text") == F.col("text_key"))
    joined = docs.select("doc_id", text_key(F.col("text")).alias("row_text")).join(found, own, "left")
    text = lambda column: F.coalesce(column, F.lit(""))
    return joined.select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(text("base_spans"), 256).alias("base_sha256"), text("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows of largest inner product for every twentieth embedding."""
    found = neighbours.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)
    return found.withColumnRenamed("id", "vec_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item, up to small edits."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_passages(docs, items, "doc_id", "text", "item_id", "text")


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> dict[str, np.ndarray]:
    """The classifier fitted on the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~one_in("doc_id", 5, 0)).select("doc_id", "quality")
    measured = quality.with_statistics(docs, "text", [F.col("doc_id")])
    return quality.fit(measured.join(labels, "doc_id"), "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, a fifth of the labels held out."""
    docs = read_table(spark, tables_dir, "documents")
    keep = [F.col("doc_id"), one_in("doc_id", 5, 0).alias("held_out")]
    scored = quality.score(docs, "text", quality_model(spark, docs, tables_dir), keep)
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text", shingle_words=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns, and the texts under the loss mask."""
    formatted = chat.format_conversations(messages, "conv_id", "turn", "role", "text")

    def read_back(batches):
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            # A batch's token lists are one array each, cut at the same places.
            cuts = batch.column("token_starts").offsets.to_numpy()
            tokens = [batch.column(c).values.to_numpy(zero_copy_only=False) for c in ("token_starts", "token_ends", "loss_mask")]
            for i, (talk, text) in enumerate(zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist())):
                turns = chat.read_turns(text)
                learned = "".join(chat.read_masked(text, *(x[cuts[i] : cuts[i + 1]] for x in tokens)))
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((talk, len(turns), digest(said), len(learned), digest(learned), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    kind = messages.schema["conv_id"].dataType.simpleString()
    return formatted.drop("n_turns", "token_ids").mapInArrow(read_back, f"conv_id {kind}, {columns}")


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups and the strength of the links."""
    aligned = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), "text", [F.col("doc_id")])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents of equal text stays: the longest as written."""
    docs = read_table(spark, tables_dir, "documents")
    longest_first = -F.length(F.coalesce("text", F.lit("")))
    return exact_copies.exact_duplicates(docs, "doc_id", "text", longest_first).withColumnRenamed("id", "doc_id")


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five best positives of every hundredth embedding."""
    return hard_negatives.mine_hard_negatives(vectors, "vec_id", "embedding", "label", F.col("vec_id") % 100 == 0)
