"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage works on what the one before it has kept, written as Parquet below
the cluster's shared work folder. A stopped run can be repeated from the start.
Documents may share a ``doc_id`` or have none; each is judged by its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import personal_data, quality, queries, simhash
from quayside.llm.decontamination import find_passages
from quayside.llm.keys import text_row, whole_row
from quayside.session import fresh_dir
from quayside.sources.tables import read_table

def whole() -> Column:
    """A document in one column, so that its own columns may have any names and types."""
    return F.struct("*").alias("document")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(spark, docs, tables_dir)
    scored = quality.score(docs, "text", model, [whole()])
    return scored.where(F.col("score") >= queries.GOOD).select("document.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    keyed = docs.select(whole(), "text", whole_row(docs, "doc_id").alias("row_key"))
    groups = simhash.near_duplicates(keyed, "row_key", "text", shingle_words=3)
    first = keyed.join(groups.where("component_id = row_key").select("row_key"), "row_key", "left_semi")
    return first.dropDuplicates(["row_key"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed = docs.select(whole(), "text", text_row(F.col("doc_id"), F.col("text")).alias("row_key"))
    found = find_passages(keyed, read_table(spark, tables_dir, "benchmark"), "row_key", "text", "item_id", "text")
    return keyed.join(found.select("row_key").distinct(), "row_key", "left_anti").select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    spans = personal_data.find_personal_data(docs.select("doc_id", "text"), "doc_id", "text")
    clean = personal_data.redact(docs.select(whole(), "doc_id", "text"), spans, "doc_id", "text")
    return clean.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document once for every time that the mix deals it, with its block and place."""
    return queries.mix_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the training mix."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
