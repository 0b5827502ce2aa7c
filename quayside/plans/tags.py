"""Tagged-host JSON jobs: typed reading, schema inference and token explosion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import tags
from quayside.session import fresh_dir
from quayside.sinks.files import write_quarantine
from quayside.sources.tables import read_table

CAP_ROWS = 50


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.classify_tags(read_table(spark, tables_dir, "tag_lines"))


def read_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tag lines as (line_id, host, index)."""
    valid = _classified(spark, tables_dir).filter(F.col("reason").isNull())
    return valid.select("line_id", "host", "index")


def infer_tag_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level key of the tag lines with the narrowest type holding its values."""
    return tags.infer_schema(read_table(spark, tables_dir, "tag_lines"))


def tags_drop_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per '#' token of each host, with the index; the host itself dropped."""
    return tags.explode_tokens(read_tags(spark, tables_dir), keep=["line_id", "index"]).select(
        "line_id", "pos", "index", "res"
    )


def tags_keep_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per '#' token of each host, beside the unsplit host and index."""
    exploded = tags.explode_tokens(
        read_tags(spark, tables_dir).withColumn("_host", F.col("host")),
        col="_host",
        keep=["line_id", "host", "index"],
    )
    return exploded.select("line_id", "pos", "host", "index", "res")


def tags_tokens_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every tagged host, nothing else."""
    return tags_drop_source(spark, tables_dir).select("res")


def tags_capped(spark: SparkSession, tables_dir: str, n: int = CAP_ROWS) -> DataFrame:
    """A quick look: at most ``n`` exploded token rows, whichever come first."""
    return tags_drop_source(spark, tables_dir).limit(n)


def quarantine_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag lines that are not usable JSON objects, written to their own folder and read back."""
    rejected = _classified(spark, tables_dir).filter(F.col("reason").isNotNull())
    path = write_quarantine(
        rejected.select("line_id", "json_text", "reason"), fresh_dir(spark, "quarantine-tags")
    )
    return spark.read.parquet(path)
