"""Benchmark decontamination: passages within a small edit distance of a benchmark item.

Texts become sequences of hashed words (lower-cased, without punctuation). A
random walk over such a sequence (CGK embedding) repeats or advances at each
step by a random function of the word it stands on, so that sequences within a
small edit distance give outputs within a small Hamming distance. Keys sampled
from the outputs of item-sized windows are joined with the items' keys, over
enough repetitions to reach the target recall; what meets is verified by exact
edit distance over words.

Windows start where the text begins to share runs of three words with any
item, as every passage within the allowed distance must. Those runs and the
items' keys are looked up in bit maps of a fixed size first, so nothing but likely
windows leaves the scan. A map that is nearly full would tell nothing, so a large
benchmark is searched for in parts, with one scan of the texts for each: the time
grows with the items, what is found does not depend on their number.

Defined results: null texts count as empty; items of fewer than three words
cannot be told from ordinary text and match nothing; repeated rows and items
give the same match once; an item found at several places gives one row each.
Documents may share an id or have none.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quayside.llm.keys import text_row
from quayside.llm.text_batches import BYTE_VALUES, hash_runs, mixed, pieces, utf8_bytes

SHARE = 0.2  # edits per word of an item
WALKS, SAMPLE, TABLES = 12, 3, 48
MAP_BITS = 24
RUNS_PER_SCAN = 1 << 21  # an eighth of a map
WINDOW_WORDS = 1 << 23  # most words of windows that are walked over at a time
LEAD = 3  # words before a shared run at which windows also start

_SEPARATES = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BYTES = np.where(_SEPARATES, np.uint64(0), BYTE_VALUES)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words end."""
    data, offsets = utf8_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    inner = ~_SEPARATES[data]
    begins = inner.copy()
    begins[1:] &= ~inner[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inner[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    return hash_runs(_BYTES[data], starts) | np.uint64(1), np.searchsorted(starts, offsets[1:])


def _runs(words: np.ndarray) -> np.ndarray:
    """A hash of every three words in a row."""
    if len(words) < 3:
        return np.zeros(0, np.uint64)
    return mixed(mixed(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(5) + words[2:])


def _allowed(words: int) -> int:
    """Edits allowed to an item; never so many that no three words in a row need be left."""
    return max(0, min(int(SHARE * words), (words - 3) // 3))


def _size_class(words: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(words, 3) / 3) / np.log(1.25) + 1e-9).astype(np.int64)


def _smallest(size_class: int) -> int:
    return math.ceil(3 * 1.25**size_class - 1e-6)


def _keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size_class: int) -> np.ndarray:
    """TABLES keys for each window: words sampled from the outputs of WALKS random walks, as long as the class's smallest item."""
    steps = 2 * _smallest(size_class)
    most = max(1, WINDOW_WORDS // (steps * WALKS))
    if len(starts) > most:
        parts = [slice(i, i + most) for i in range(0, len(starts), most)]
        return np.concatenate([_keys(words, starts[part], ends[part], size_class) for part in parts])
    rng = np.random.default_rng(size_class)
    turn = rng.integers(0, 1 << 63, (steps, WALKS), np.uint64)
    at = np.repeat(starts[:, None], WALKS, axis=1)
    words = np.append(words, np.uint64(0))
    seen = np.empty((steps, len(starts), WALKS), np.uint64)
    for step in range(steps):
        seen[step] = words[np.where(at < ends[:, None], at, len(words) - 1)]
        at += (mixed(seen[step] ^ turn[step]) >> np.uint64(63)).astype(np.int64)
    keys = np.empty((len(starts), TABLES), np.uint64)
    for table in range(TABLES):
        key = np.full(len(starts), size_class * TABLES + table + 1, np.uint64)
        for step in rng.choice(steps, SAMPLE, replace=False):
            key = mixed(key * np.uint64(0x2545F4914F6CDD1D) + seen[step, :, table % WALKS])
        keys[:, table] = key
    return keys


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A map of MAP_BITS address bits with the slots of all ``hashes`` set; never more than 2^MAP_BITS slots are collected."""
    slot = F.shiftrightunsigned("hash", 64 - MAP_BITS).cast("int")
    slots = hashes.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()
    found = np.zeros(1 << MAP_BITS, bool)
    found[slots] = True
    return np.packbits(found)


def _on(bit_map: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - MAP_BITS)
    return (bit_map[slot >> np.uint64(3)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1


def _prepared(items: DataFrame) -> DataFrame:
    """(item, words, size_class, runs, keys) of every item of three words or more."""

    def prepare(batches):
        for batch in pieces(batches, "text"):
            words, ends = word_hashes(batch.column("text"))
            rows = []
            for i, (start, end) in enumerate(zip(np.concatenate(([0], ends[:-1])), ends)):
                if end - start >= 3:
                    own = words[start:end]
                    size_class = int(_size_class(np.array([len(own)]))[0])
                    keys = _keys(own, np.array([0]), np.array([len(own)]), size_class)[0]
                    rows.append((i, own.view(np.int64), size_class, _runs(own).view(np.int64), keys.view(np.int64)))
            if rows:
                at, own, classes, runs, keys = zip(*rows)
                lists = [pa.array(x, pa.list_(pa.int64())) for x in (own, runs, keys)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(at)), lists[0], pa.array(classes, pa.int32()), *lists[1:]],
                    ["item", "words", "size_class", "runs", "keys"],
                )

    longs = ArrayType(LongType())
    return items.mapInArrow(prepare, StructType([
        items.schema["item"], StructField("words", longs), StructField("size_class", IntegerType()), StructField("runs", longs), StructField("keys", longs),
    ]))


def _windows(docs: DataFrame, run_map, first_map, key_map, sizes: list[tuple[int, int, int]]) -> DataFrame:
    """(id, at, words, keys): likely windows, with the words around them and those of their keys that an item may have."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((run_map, first_map, key_map))

    def scan(batches):
        run_map, first_map, key_map = shared.value
        for batch in pieces(batches, "text", 4 << 20):
            words, ends = word_hashes(batch.column("text"))
            runs = _runs(words)
            hit = np.zeros(len(words) + 1, bool)
            hit[: len(runs)] = _on(run_map, runs)
            for back in (1, 2):  # runs that reach into the next text
                hit[np.maximum(ends - back, 0)] = False
            if not hit.any():
                continue
            total = np.concatenate(([0], np.cumsum(hit)))
            places = np.flatnonzero(hit)
            begins = places[~hit[places - 1] | (places == 0) | _on(first_map, runs[places])]
            row = np.searchsorted(ends, begins, side="right")
            text_start = np.concatenate(([0], ends[:-1]))
            starts = np.unique(np.maximum((begins[:, None] - np.arange(LEAD + 1)).ravel(), np.repeat(text_start[row], LEAD + 1)))
            row = np.searchsorted(ends, starts, side="right")
            found: dict[int, list[np.ndarray]] = {}
            for size_class, longest, least in sizes:
                reach = np.minimum(starts + longest + _allowed(longest) + LEAD, ends[row])
                likely = np.flatnonzero(total[reach] - total[starts] >= least)
                if len(likely):
                    keys = _keys(words, starts[likely], ends[row[likely]], size_class)
                    on = _on(key_map, keys)
                    for i in np.flatnonzero(on.any(axis=1)):
                        found.setdefault(int(likely[i]), []).append(keys[i][on[i]].view(np.int64))
            if found:
                chosen = sorted(found)
                longest = max(s[1] for s in sizes)
                spare = _allowed(longest) + LEAD
                cuts = [(max(text_start[row[i]], starts[i] - spare), min(ends[row[i]], starts[i] + longest + spare)) for i in chosen]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row[chosen])), pa.array([int(a - text_start[row[i]]) for i, (a, _) in zip(chosen, cuts)], pa.int64()),
                     pa.array([words[a:b].view(np.int64) for a, b in cuts], pa.list_(pa.int64())),
                     pa.array([np.concatenate(found[i]) for i in chosen], pa.list_(pa.int64()))],
                    ["id", "at", "words", "keys"],
                )

    longs = ArrayType(LongType())
    return docs.mapInArrow(scan, StructType([docs.schema["id"], StructField("at", LongType()), StructField("words", longs), StructField("keys", longs)]))


def _candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(id, item, at, words, item_words): windows of the texts that share a key with an item."""
    lengths = items.groupBy("size_class").agg(F.max(F.size("words")).alias("longest"), F.min(F.size("words")).alias("shortest")).collect()
    # Three-word runs that must be left of the shortest item in each class after the allowed edits.
    sizes = [(r[0], r[1], max(1, min(n - 2 - 3 * _allowed(n) for n in range(r[2], r[1] + 1)))) for r in lengths]
    maps = [_bit_map(items.select(x.alias("hash"))) for x in (F.explode("runs"), F.element_at("runs", 1), F.explode("keys"))]
    windows = _windows(docs, *maps, sizes).checkpoint()
    keys = items.select("item", F.explode("keys").alias("key"))
    pairs = windows.select("id", "at", F.explode("keys").alias("key")).join(keys, "key").select("id", "at", "item").distinct()
    pairs = pairs.join(windows.select("id", "at", "words").dropDuplicates(["id", "at"]), ["id", "at"])
    return pairs.join(items.select("item", F.col("words").alias("item_words")).distinct(), "item").select("id", "item", "at", "words", "item_words")


def _edits(items: list[np.ndarray], texts: list[np.ndarray], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """Least edits that turn each item into a stretch of its text, and where that stretch ends; it begins anywhere or at 0."""
    sizes, width = np.array([len(x) for x in items]), max(map(len, texts))
    # Different fillers: past an end, nothing is equal.
    item = np.full((len(items), sizes.max()), 2, np.int64)
    text = np.full((len(items), width), 4, np.int64)
    for i, (a, b) in enumerate(zip(items, texts)):
        item[i, : len(a)], text[i, : len(b)] = a, b
    along = np.arange(width + 1)
    cost = np.zeros((len(items), width + 1), np.int64) if anywhere else np.repeat(along[None], len(items), axis=0)
    last = np.zeros_like(cost)
    for i in range(item.shape[1]):
        best = cost + 1
        best[:, 1:] = np.minimum(best[:, 1:], cost[:, :-1] + (item[:, i : i + 1] != text))
        cost = np.minimum.accumulate(best - along, axis=1) + along
        ended = sizes == i + 1
        last[ended] = cost[ended]
    return last.min(axis=1), last.argmin(axis=1)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """(``id_col``, ``item_col``, word_start, word_end, edits) of every passage within SHARE edits per word of an item."""
    docs = docs.select(text_row(F.col(id_col), F.col(text_col)).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = _prepared(items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))).checkpoint()
    runs = items.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]
    scans = max(1, math.ceil(runs / RUNS_PER_SCAN))
    part = F.pmod(F.xxhash64("words"), F.lit(scans))
    pairs = reduce(DataFrame.unionAll, [_candidates(docs, items.where(part == i) if scans > 1 else items) for i in range(scans)])

    def verify(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                arrays = [[np.array(x, np.int64) for x in batch.column(c).to_pylist()] for c in ("item_words", "words")]
                edits, ends = _edits(*arrays, anywhere=True)
                good = np.flatnonzero([e <= _allowed(len(x)) for e, x in zip(edits, arrays[0])])
                if len(good):
                    # The passage's start is where the reversed item ends in the reversed text.
                    _, length = _edits([arrays[0][i][::-1] for i in good], [arrays[1][i][: ends[i]][::-1] for i in good], anywhere=False)
                    end = batch.column("at").to_numpy()[good] + ends[good]
                    rows = pa.array(good)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(rows), batch.column("item").take(rows), pa.array(end - length), pa.array(end), pa.array(edits[good])],
                        ["id", "item", "word_start", "word_end", "edits"],
                    )

    found = pairs.mapInArrow(verify, StructType([
        docs.schema["id"], items.schema["item"], *(StructField(c, LongType()) for c in ("word_start", "word_end", "edits")),
    ]))
    return found.withColumn("id", F.col("id.id")).distinct().withColumnsRenamed({"id": id_col, "item": item_col})
