"""Text corpus jobs over a table of lines (file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import search, text
from quayside.session import fresh_dir
from quayside.sinks.files import write_pair_lines
from quayside.sources.tables import read_table

DEFAULT_TERM = "spark"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Occurrences of every word in the corpus, also saved as ``(word,count)`` text lines.

    The output folder must not exist yet; by default a new one is taken below
    the session's checkpoint folder.
    """
    counts = text.word_counts(_lines(spark, tables_dir))
    return _save_counts(spark, counts, output_dir or fresh_dir(spark, "word-count"))


def _save_counts(spark: SparkSession, counts: DataFrame, output_dir: str) -> DataFrame:
    """Count once: stage the counts as Parquet, write the text lines from them, return them."""
    staged = fresh_dir(spark, "word-count-staged")
    counts.write.parquet(staged)
    result = spark.read.parquet(staged)
    write_pair_lines(result, output_dir, "word", "count")
    return result


def word_count_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Word counts of a folder of text files, saved as ``(word,count)`` lines."""
    # Only a line feed ends a line, so a carriage return stays part of its word.
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(input_dir)
    return _save_counts(spark, text.word_counts(lines), output_dir)


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence with its file, line and 1-based position."""
    return text.tokenize(_lines(spark, tables_dir), keep=["file_name", "line_no"])


def grep_count(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Number of corpus lines containing ``term`` (literal, case-sensitive)."""
    return text.count_containing(_lines(spark, tables_dir), term)


def grep_lines(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Corpus lines containing ``term`` (literal, case-sensitive)."""
    return text.containing(_lines(spark, tables_dir), term).select("file_name", "line_no", "value")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line trimmed of control characters, its length, a two-character head and the rest."""
    return text.clean_lines(_lines(spark, tables_dir), keep=["file_name", "line_no"])


def search_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """The stored word index of the corpus; ``operators.search.search`` finds and ranks files with it.

    ``index_dir`` must not exist yet; by default a new folder is taken below the
    session's checkpoint folder.
    """
    index_dir = index_dir or fresh_dir(spark, "search-index")
    search.write_index(_lines(spark, tables_dir), index_dir)
    return search.read_index(spark, index_dir).drop("shard")
