"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a space, and the 2- and
3-grams of characters are hashed into buckets. Each language's smoothed log
probabilities form one row of a matrix that is broadcast; a batch of texts is
scored as its sparse rows of bucket counts times that matrix.

Defined results: a text that is null or has no letter is ``und`` with score 0;
so is every text when nothing could be learned; ties go to the language that
sorts first. Rows without a language or text teach nothing.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quayside.llm.text_batches import pieces, sum_by_row

SIZES = (2, 3)
BUCKET_BITS = 16
MATRIX_CELLS = 1 << 23  # largest size of the broadcast matrix; many languages share fewer buckets


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where([chr(i).isalpha() for i in range(sys.maxunicode + 1)], points, 32).astype(np.uint32)


def _hashed(texts: pa.Array, bits: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Per n-gram size the bucket at each character (the last bucket: none), where texts end, and their letters."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    ends = np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64))
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = _letters()[points]
    letters = sum_by_row(points != 32, ends)
    grams = []
    mixed = points
    for size in range(2, max(SIZES) + 1):
        mixed = mixed[:-1] * np.uint32(0x9E3779B1) + points[size - 1 :]
        if size in SIZES:
            spread = mixed * np.uint32(0x85EBCA6B)
            bucket = np.full(len(points), 1 << bits, np.int32)
            bucket[: len(mixed)] = spread >> np.uint32(32 - bits)
            for back in range(1, size):  # no n-gram runs into the next text
                bucket[np.maximum(ends - back, 0)[ends >= back]] = 1 << bits
            grams.append(bucket)
    return grams, ends, letters


def train(docs: DataFrame, text_col: str, lang_col: str, smoothing: float = 0.5) -> tuple[list[str], np.ndarray, np.ndarray, int]:
    """Languages in order, their log priors, the log-probability matrix and its bucket bits."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    priors = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    langs = sorted(priors)
    if not langs:
        return [], np.zeros(0), np.zeros((0, 0)), 1
    bits = min(BUCKET_BITS, int(np.log2(MATRIX_CELLS / len(langs))))
    place = {lang: i for i, lang in enumerate(langs)}

    def count(batches):
        counts = np.zeros((len(langs), (1 << bits) + 1), np.int64)
        for batch in pieces(batches, "text"):
            grams, ends, _ = _hashed(batch.column("text"), bits)
            codes = np.array([place[x] for x in batch.column("lang").to_pylist()])
            row = np.repeat(codes * counts.shape[1], np.diff(ends, prepend=0))
            for bucket in grams:
                counts += np.bincount(row + bucket, minlength=counts.size).reshape(counts.shape)
        lang, bucket = np.nonzero(counts[:, :-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(bucket, pa.int32()), pa.array(counts[lang, bucket])], ["lang", "bucket", "n"]
        )

    found = rows.mapInArrow(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(langs), 1 << bits), smoothing)
    counts[found["lang"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    matrix = np.log(counts / counts.sum(axis=1, keepdims=True))
    seen = np.array([priors[x] for x in langs], float)
    return langs, np.log(seen / seen.sum()), matrix, bits


def predict(docs: DataFrame, text_col: str, model: tuple, keep: list[Column]) -> DataFrame:
    """The ``keep`` columns plus lang_pred and score, the probability of the predicted language."""
    langs, priors, matrix, bits = model
    matrix = np.hstack([matrix, np.zeros((len(langs), 1))]).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(matrix)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).cast("string").alias("text"))

    def score(batches):
        table = shared.value
        for batch in pieces(batches, "text"):
            grams, ends, letters = _hashed(batch.column("text"), bits)
            known = (letters > 0) & bool(langs)
            names, sure = pa.array(["und"] * batch.num_rows), np.zeros(batch.num_rows)
            if known.any():
                logs = np.stack([
                    prior + sum(sum_by_row(line[bucket].astype(np.float64), ends) for bucket in grams)
                    for prior, line in zip(priors, table)
                ])
                best = logs.argmax(axis=0)
                sure = np.where(known, 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0), 0.0)
                names = pc.if_else(pa.array(known), pa.array(langs).take(pa.array(best)), "und")
            yield pa.RecordBatch.from_arrays([batch.column("kept"), names, pa.array(sure)], ["kept", "lang_pred", "score"])

    schema = StructType([rows.schema["kept"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema).select("kept.*", "lang_pred", "score")
