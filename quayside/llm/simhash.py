"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

A fingerprint bit is set where more than half of a text's hashed word
shingles have it. Fingerprints are cut into four blocks; two that differ in at
most two bits share at least two blocks, so each pair of blocks is a join key
and the Hamming distance is verified on what meets there. Equal fingerprints
are reduced to one before the join.

A key shared by many fingerprints would make too many pairs. There each
fingerprint is linked to all words that differ from it in one bit, which two
fingerprints have in common exactly if they differ in at most two.

Defined results: a null text counts as empty; texts without words have
fingerprint zero and are linked like any other; repeated rows are one
document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.llm.components import smallest_reachable
from quayside.llm.text_batches import pieces, split_words, utf8_bytes

BLOCK_BITS = 16
CROWD = 64  # fingerprints under one key from which on they are linked without pairs
MAX_BITS = 2
SEED = 42


def _fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    words, owner = split_words(texts)
    data, offsets = utf8_bytes(pc.binary_join_element_wise(words, "", " "))  # each word and one space
    data = data.tobytes()
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    out = np.zeros(len(texts), np.uint64)
    hashed, spell = xxhash.xxh64_intdigest, memoryview(data)
    for row in np.flatnonzero(count):
        begin, shingles = first[row], max(1, count[row] - size + 1)
        starts = offsets[begin : begin + shingles].tolist()
        ends = (offsets[begin + min(size, count[row]) : begin + count[row] + 1] - 1).tolist()
        hashes = np.array([hashed(spell[s:e], SEED) for s, e in zip(starts, ends)], np.uint64)
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 4096):
            ones += np.unpackbits(hashes[at : at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[row] = np.packbits(ones * 2 > shingles).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(``id_col``, fingerprint): 64 bits as a long."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))

    def measure(batches):
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_fingerprints(batch.column("text"), shingle_words).view(np.int64))], [id_col, "fingerprint"])

    return rows.mapInArrow(measure, StructType([rows.schema[id_col], StructField("fingerprint", LongType())]))


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that differ in one or two bits."""
    block = lambda i: F.shiftrightunsigned("fingerprint", i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    pairs = [(i, j) for i in range(4) for j in range(i + 1, 4)]
    keys = F.array(*(F.struct(F.lit(k).alias("pair"), F.shiftleft(block(i), BLOCK_BITS).bitwiseOR(block(j)).alias("bits")) for k, (i, j) in enumerate(pairs)))
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).checkpoint()
    crowded = keyed.groupBy("key").count().where(F.col("count") > CROWD).select("key")
    few, many = keyed.join(crowded, "key", "left_anti"), keyed.join(crowded, "key", "left_semi")
    other = few.select("key", F.col("fingerprint").alias("other"))
    near = few.join(other, "key").where((F.col("fingerprint") < F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= MAX_BITS))
    flips = F.array(*(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    away = many.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("flip"))
    away = away.withColumn("word", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    # Only words that two fingerprints reach link anything; a word may be a fingerprint itself.
    reached = away.select("word", "fingerprint").unionByName(many.select(F.col("fingerprint").alias("word"), "fingerprint").distinct())
    least = reached.groupBy("word").agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
    joined = reached.join(least.where("least != most"), "word").select("fingerprint", F.col("least").alias("other"))
    return near.select("fingerprint", "other").unionByName(joined).toDF("a", "b").where("a != b").distinct()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(``id_col``, fingerprint, component_id): the smallest id reachable over links of at most two bits."""
    prints = fingerprints(docs, id_col, text_col, shingle_words).distinct().checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    roots = smallest_reachable(close_links(classes))
    grouped = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")
