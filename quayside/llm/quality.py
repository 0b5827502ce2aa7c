"""Quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel over standardised
statistics of each text. Partitions of the labelled rows sum their parts of
the normal equations, whose ridge solution scores every document; isotonic
regression on rows held out of the fit turns scores into probabilities.

Defined results: a null text counts as empty; an empty text has all statistics
zero and is scored like any other; labels that are null or repeated teach as
they stand (nulls nothing, repeats again); with no labels every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quayside.llm.text_batches import pieces, split_words, sum_by_row, utf8_bytes

STATISTICS = (
    "log_bytes", "log_words", "word_length", "upper", "digits", "punctuation", "bangs", "symbols", "bars", "lines",
    "repeated_next", "distinct", "most_frequent", "stops", "non_ascii",
)


def _classes() -> dict[str, np.ndarray]:
    """Byte classes as 256-entry tables."""
    table = lambda chars: np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))
    return {
        "upper": table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": table("0123456789"), "punctuation": table(",;:'\"()-"),
        "bangs": table("!?"), "symbols": table("#$%&*+<=>@[\\]^_`{}~"), "bars": table("|"), "lines": table("\n"), "stops": table("."),
        "non_ascii": np.arange(256) > 127,
    }


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text, each a share of the text or a logarithm."""
    data, offsets = utf8_bytes(texts)
    ends, n = offsets[1:], len(texts)
    size = np.diff(offsets)
    words, owner = split_words(texts)
    count = np.bincount(owner, minlength=n)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    pairs, times = np.unique(owner * max(len(coded.dictionary), 1) + codes, return_counts=True)
    kind_owner = pairs // max(len(coded.dictionary), 1)
    most = np.zeros(n)
    np.maximum.at(most, kind_owner, times)
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    out = {
        "log_bytes": np.log1p(size), "log_words": np.log1p(count), "word_length": np.log1p(size / per_word),
        "repeated_next": np.bincount(owner[again], minlength=n) / per_word,
        "distinct": np.bincount(kind_owner, minlength=n) / np.maximum(count, 1) ** 0.9, "most_frequent": most / per_word,
    }
    out |= {name: np.sqrt(sum_by_row(table[data], ends) / per_byte) for name, table in _classes().items()}
    return np.column_stack([out[name] for name in STATISTICS])


def with_statistics(docs: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """The ``keep`` columns plus ``stats``, an array in the order of STATISTICS."""
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).cast("string").alias("text"))

    def measure(batches):
        for batch in pieces(batches, "text"):
            values = statistics(batch.column("text"))
            flat = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(STATISTICS)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), flat], ["kept", "stats"])

    schema = StructType([rows.schema["kept"], StructField("stats", ArrayType(DoubleType()))])
    return rows.mapInArrow(measure, schema).select("kept.*", "stats")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit(
    labelled: DataFrame, label_col: str, features: int = 384, width: float = 3.0, ridge: float = 1e-3,
    max_rows: int = 400_000, seed: int = 0,
) -> dict[str, np.ndarray]:
    """Fit on rows with ``stats`` and a 0/1 label.

    ``max_rows`` bounds the labelled sample that teaches the model: beyond it,
    rows are kept by a hash of their statistics, at an even rate. A fifth of the
    sample, by another hash, is used for calibration only.
    """
    rows = labelled.select("stats", F.col(label_col).cast("double").alias("label")).dropna().checkpoint()
    n = rows.count()
    if not n:
        return {}
    draw = lambda salt: F.pmod(F.xxhash64("stats", F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    rows = rows.where(draw(seed) < min(1.0, max_rows / n)).withColumn("check", draw(seed + 1) < 0.2).repartition(16).checkpoint()
    size = len(STATISTICS)
    each = [F.element_at("stats", i + 1) for i in range(size)]
    moments = np.array(rows.agg(*(F.avg(x) for x in each), *(F.stddev_pop(x) for x in each)).first(), float)
    rng = np.random.default_rng(seed)
    model = {
        "mean": moments[:size], "scale": np.where(moments[size:] > 1e-9, moments[size:], 1.0),
        "turn": rng.normal(0, 1 / width, (size, features)), "shift": rng.uniform(0, 2 * np.pi, features),
    }

    def normal_equations(batches):
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            use = ~batch.column("check").to_numpy(zero_copy_only=False)
            mapped = _mapped(_matrix(batch)[use], model)
            total += mapped.T @ np.column_stack([mapped, batch.column("label").to_numpy()[use]])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = rows.mapInArrow(normal_equations, "sums binary").collect()  # one matrix of fixed size from each of 16 partitions
    total = sum(np.frombuffer(p["sums"]).reshape(features + 1, features + 2) for p in parts)
    count = max(total[-1, -2], 1.0)
    model["weights"] = np.linalg.solve(total[:, :-1] / count + ridge * np.eye(features + 1), total[:, -1] / count)

    def raw(batches):
        for batch in batches:
            value = _mapped(_matrix(batch), model) @ model["weights"]
            yield pa.RecordBatch.from_arrays([pa.array(np.round(value, 3)), batch.column("label")], ["raw", "label"])

    held = rows.where("check") if rows.where("check").limit(1).count() else rows
    steps = (  # scores rounded to thousandths, so their number is bounded
        held.mapInArrow(raw, "raw double, label double").withColumn("raw", F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")))
        .groupBy("raw").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("raw").toArrow()
    )
    model["from"], model["to"] = _isotonic(steps["raw"].to_numpy(), steps["good"].to_numpy(), steps["n"].to_numpy())
    return model


def _mapped(stats: np.ndarray, model: dict) -> np.ndarray:
    """Random Fourier features and a constant."""
    turned = np.clip((stats - model["mean"]) / model["scale"], -8, 8) @ model["turn"] + model["shift"]
    return np.column_stack([np.cos(turned) * np.sqrt(2 / len(model["shift"])), np.ones(len(stats))])


def _isotonic(at: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the scores where each level begins and ends, and its share of good rows."""
    levels: list[list[float]] = []
    for x, g, m in zip(at, good, n):
        levels.append([g, m, x, x])
        while len(levels) > 1 and levels[-2][0] / levels[-2][1] >= levels[-1][0] / levels[-1][1]:
            g2, m2, _, end = levels.pop()
            levels[-1] = [levels[-1][0] + g2, levels[-1][1] + m2, levels[-1][2], end]
    share = [(g + 0.5) / (m + 1) for g, m, *_ in levels]  # never quite 0 or 1
    share = np.maximum.accumulate(share)
    return np.array([x for level in levels for x in level[2:]]), np.repeat(share, 2)


def score(docs: DataFrame, text_col: str, model: dict[str, np.ndarray], keep: list[Column]) -> DataFrame:
    """The ``keep`` columns plus score, the probability of label 1."""
    if not model:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).cast("string").alias("text"))

    def apply(batches):
        for batch in pieces(batches, "text"):
            value = np.interp(_mapped(statistics(batch.column("text")), model) @ model["weights"], model["from"], model["to"])
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(value)], ["kept", "score"])

    schema = StructType([rows.schema["kept"], StructField("score", DoubleType())])
    return rows.mapInArrow(apply, schema).select("kept.*", "score")
