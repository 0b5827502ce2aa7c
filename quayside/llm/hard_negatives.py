"""Hard negatives by exact search in packed R-trees of integer vectors.

An anchor's positives are the rows of its own label that score highest against
it. For each positive, the hard negatives are the best rows of other labels
whose score lies in a window just below the positive's.

Vectors are packed by sort-tile-recursion: Spark sorts them into slabs by one
coordinate and into tiles of bounded size by the next, and each tile is packed
on along the other coordinates. The boxes around its vectors give an interval
for every inner product. A best-first queue leaves out boxes that lie outside
all score windows or strictly below the k-th best found. Anchors and tiles meet
in blocks of bounded size; no task or broadcast grows with the table.

Defined results: rows take no part if their label or vector is null, if the
vector holds a null or non-finite component, has another length than most, or a
squared length of 2^46 or more after scaling (scores would not be exact). A row
is never compared with rows of its own id. Ties go to the smaller id. Equal
anchors count once; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = float(1 << 46)
BLOCK_VALUES = 1 << 20  # components in a tile, or in a block of anchors
LEAF = 256  # vectors in a leaf
FAN = 8  # boxes in an inner node
ASK = "id long, row long, place int"


def _pack(vectors: np.ndarray, rows: np.ndarray, size: int, dims: list[int]) -> list[np.ndarray]:
    """``rows`` in groups of at most ``size`` that lie close together: slabs by the first coordinate, each cut on by the others."""
    groups = ceil(len(rows) / size)
    if groups <= 1:
        return [rows]
    slabs = ceil(groups ** (1 / len(dims)))
    in_slab = ceil(groups / slabs) * size
    rows = rows[np.argsort(vectors[rows, dims[0]], kind="stable")]
    return [g for i in range(0, len(rows), in_slab) for g in _pack(vectors, rows[i : i + in_slab], size, dims[1:] or dims)]


class _Tree:
    """Boxes around groups of vectors, and boxes around those, up to one root."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        dims = [*range(2, vectors.shape[1]), *range(min(2, vectors.shape[1]))]  # the tile is narrow in the first two
        self.leaves = [(vectors[g], ids[g], labels[g]) for g in _pack(vectors, np.arange(len(ids)), LEAF, dims)]
        low = np.array([v.min(axis=0) for v, _, _ in self.leaves])
        high = np.array([v.max(axis=0) for v, _, _ in self.leaves])
        self.nodes = []  # (level below's first node, low corners, high corners)
        names = np.arange(len(self.leaves)) - len(self.leaves)  # leaves have negative names
        while True:
            groups = _pack(low, np.arange(len(low)), FAN, dims) if len(low) > 1 else [np.array([0])]
            start = len(self.nodes)
            self.nodes += [(names[g], low[g], high[g]) for g in groups]
            if len(groups) == 1:
                break
            low, high = np.array([low[g].min(axis=0) for g in groups]), np.array([high[g].max(axis=0) for g in groups])
            names = np.arange(start, len(self.nodes))

    def best(self, vector: np.ndarray, own_id: int, label: int, same_label: bool, lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the ``k`` best rows for each score window from ``lows`` to ``highs``."""
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(lows)
        least, top = lows.copy(), highs.max()  # what a row must reach for each window
        queue = [(-np.inf, len(self.nodes) - 1)]
        while queue and -queue[0][0] >= least.min():
            name = heapq.heappop(queue)[1]
            if name >= 0:
                names, low, high = self.nodes[name]
                most, fewest = high @ up + low @ down, low @ up + high @ down
                for i in np.flatnonzero((most >= least.min()) & (fewest <= top)):
                    heapq.heappush(queue, (-most[i], int(names[i])))
                continue
            vectors, ids, labels = self.leaves[name]
            scores = vectors @ vector
            near = np.flatnonzero((scores >= least.min()) & (scores <= top) & ((labels == label) == same_label) & (ids != own_id))
            for w in range(len(lows)) if len(near) else ():
                fits = near[(scores[near] >= least[w]) & (scores[near] <= highs[w])]
                if len(fits):
                    own, values = np.append(found[w][0], ids[fits]), np.append(found[w][1], scores[fits])
                    order = np.lexsort((own, -values))[:k]
                    found[w] = own[order], values[order]
                    if len(order) == k:
                        least[w] = max(lows[w], values[order[-1]])
        return found


def _integers(table: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column, scale: int) -> DataFrame:
    """The rows that can take part, with whole-numbered vectors."""
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    return (
        table.where(sound & (F.size(vector) > 0) & F.col(label_col).isNotNull())
        .select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("scaled"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        )
        .where(length < LONGEST).select("id", "label", F.col("scaled").cast("array<int>").alias("vector"), "anchor")
    )


def _tiles(rows: DataFrame, count: int, tile_rows: int) -> DataFrame:
    """``rows`` with the number of their ``tile``: slabs of like first coordinates, each cut by the second one.

    Spark's sampled splitters make the tiles about equal; the id in their order
    also cuts groups of equal vectors.
    """
    slabs = ceil(ceil(count / tile_rows) ** 0.5)
    first, second = F.col("vector")[0], F.element_at("vector", F.least(F.lit(2), F.size("vector")))
    cuts = rows.agg(F.percentile_approx(first, [i / slabs for i in range(1, slabs)])).first()[0] if slabs > 1 else []
    slab = sum((F.when(first > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = rows.select("id", "label", "vector", slab.alias("slab"), second.alias("second"))
    ranges = placed.repartitionByRange(max(1, ceil(count / tile_rows)), "slab", "second", "id")
    return ranges.select("id", "label", "vector", F.spark_partition_id().alias("tile")).checkpoint()


def _search(tiles: DataFrame, asked: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """(id, row, place, found, score): each anchor's ``k`` best rows for each of its score windows."""

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        stack = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(float)
        columns = [[np.zeros(0, np.int64)] for _ in range(5)]
        if asked.num_rows and held.num_rows:
            tree = _Tree(stack(held), held["id"].to_numpy(), held["label"].to_numpy())
            keys = (asked[c].to_pylist() for c in ("id", "row", "label", "lows", "highs"))
            for vector, own_id, row, label, lows, highs in zip(stack(asked), *keys):
                for place, (ids, scores) in enumerate(tree.best(vector, own_id, label, same_label, np.array(lows), np.array(highs), k)):
                    for column, values in zip(columns, (own_id, row, place, ids, scores)):
                        column.append(np.broadcast_to(values, len(ids)).astype(np.int64))
        names = ["id", "row", "place", "found", "score"]
        found = pa.table(dict(zip(names, map(np.concatenate, columns))))
        return found.set_column(2, "place", found["place"].cast(pa.int32()))

    last_tile = tiles.agg(F.coalesce(F.max("tile"), F.lit(0))).first()[0]
    held = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.select(*(F.col(c).alias(c) for c in asked.columns), F.pmod("row", F.lit(blocks)).cast("int").alias("block"))
    asked = asked.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(last_tile))))
    found = asked.groupBy("tile", "block").cogroup(held.groupBy("tile", "block")).applyInArrow(search, f"{ASK}, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "row", "place").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    table: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column,
    positives: int = 5, negatives: int = 5, window_percent: tuple[int, int] = (80, 100), scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    For each anchor row and each of its ``positives`` best rows of the same
    label: up to ``negatives`` rows of other labels, best first, whose score is
    within ``window_percent`` of the positive's. A score is the inner product
    of the vectors' components, each multiplied by ``scale`` and rounded down.
    """
    rows = _integers(table, id_col, vector_col, label_col, is_anchor, scale).checkpoint()
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dims, count = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    rows = rows.where(F.size("vector") == dims)
    block_rows = max(1, BLOCK_VALUES // dims)
    tiles = _tiles(rows, count, block_rows)
    anchors = rows.where("anchor").select("id", "label", "vector", F.xxhash64("id", "label", "vector").alias("row")).dropDuplicates(["id", "row"])
    blocks = max(1, ceil(anchors.count() / block_rows))

    anywhere = [F.array(F.lit(end)).alias(name) for name, end in (("lows", -float("inf")), ("highs", float("inf")))]
    best = _search(tiles, anchors.select("*", *anywhere), blocks, positives, same_label=True)
    best = best.select("id", "row", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("place")).checkpoint()
    low, high = window_percent
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"].cast("double"))
    windows = best.groupBy("id", "row").agg(in_order.alias("scores")).select(
        "id", "row", F.transform("scores", lambda s: F.ceil(s * low / 100).cast("double")).alias("lows"),
        F.transform("scores", lambda s: F.floor(s * high / 100).cast("double")).alias("highs"),
    )
    found = _search(tiles, anchors.join(windows, ["id", "row"]), blocks, negatives, same_label=False)
    return found.join(best, ["id", "row", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
