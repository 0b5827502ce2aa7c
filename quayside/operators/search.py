"""A stored word index over text files: find and rank the files that hold given words.

A word is a longest run of letters, combining marks and numbers within a line, in
lower case. It weighs more in a file the more often it occurs there and the fewer
files hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{N}]+"
INDEX_SCHEMA = "word string, file_name string, hits bigint, first_line bigint, weight double"


def _words(lines: DataFrame, *keep: str) -> DataFrame:
    found = F.explode(F.regexp_extract_all("value", F.lit(WORD), F.lit(0)))
    # Each word is lowered by itself: how some letters are lowered depends on what stands beside them.
    return lines.select(*keep, found.alias("found")).select(*keep, F.lower("found").alias("word"))


def index_words(lines: DataFrame) -> DataFrame:
    """(word, file_name, hits, first_line, weight) of lines with file_name, line_no and value.

    ``weight`` is ``hits * ln(files / files holding the word)``, so a word of every
    file weighs nothing. Files without words count as files.
    """
    words = _words(lines, "file_name", "line_no")
    hits = words.groupBy("word", "file_name").agg(F.count("*").alias("hits"), F.min("line_no").cast("long").alias("first_line"))
    holders = hits.groupBy("word").agg(F.count("*").alias("holders"))
    files = lines.agg(F.count_distinct("file_name").alias("files"))  # one row
    weight = F.col("hits") * F.ln(F.col("files") / F.col("holders"))
    return hits.join(holders, "word").join(F.broadcast(files)).select("word", "file_name", "hits", "first_line", weight.alias("weight"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("word"), F.lit(shards)).cast("int")


def write_index(lines: DataFrame, folder: str, shards: int = 64) -> None:
    """Write the index of ``lines`` to a new folder, in ``shards`` parts that a word's hash selects.

    Rows are sorted by word, and a word in very many files is spread over several
    tasks and files. Take more shards for a larger corpus: a search reads one part
    for each word, and within it only the blocks whose range holds the word.
    """
    rows = index_words(lines).withColumn("shard", _shard(shards))
    order = ["shard", "word", "file_name"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(folder)
    lines.sparkSession.range(1).select(F.lit(shards).alias("shards")).write.parquet(f"{folder}/_shards")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The whole index."""
    return spark.read.schema(f"{INDEX_SCHEMA}, shard int").parquet(folder)


def files_with(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """The index rows of the words of ``query``, read from their shards alone."""
    shards = spark.read.parquet(f"{folder}/_shards").first().shards
    asked = _words(spark.createDataFrame([(query,)], "value string"))
    places = asked.select("word", _shard(shards).alias("shard")).distinct().collect()
    matches = [(F.col("shard") == place.shard) & (F.col("word") == place.word) for place in places]
    return read_index(spark, folder).where(reduce(lambda a, b: a | b, matches, F.lit(False))).drop("shard")


def search(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """(file_name, words, weight): files holding any word of ``query``, those of the highest summed weight first."""
    found = files_with(spark, folder, query).groupBy("file_name").agg(F.count("*").alias("words"), F.sum("weight").alias("weight"))
    return found.orderBy(F.desc("weight"), F.desc("words"), "file_name")
