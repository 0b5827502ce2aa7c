"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Vectors are centred, rotated at random and kept as the signs of their
coordinates, packed into bits, with two correction scalars. An inner product
with a query is estimated from the bits; its error bound tells which vectors
can still be among the nearest, and only those are compared exactly.

Queries and vectors are cut into blocks of bounded size. Each task holds one
pair of blocks and passes on the nearest vectors of its block, so no task or
broadcast grows with the table.

Defined results: vectors that are null, of another length than most, zero, or
hold null or non-finite components take no part; ties go to the smaller id;
rows that share an id each count; a query never finds rows with its own id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
QUERY_BLOCK = 2048
PAIRS = 1 << 16  # exact comparisons made at once


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) > 0) & sound & F.exists(vector, lambda x: x != 0)


def _codes(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated residuals, the residuals' lengths, and how well the signs point along them."""
    rest = (vectors - centre) @ turn
    length = np.linalg.norm(rest, axis=1)
    fit = np.abs(rest).sum(axis=1) / np.maximum(length, 1e-30) / np.sqrt(rest.shape[1])
    return np.packbits(rest > 0, axis=1), length, np.where(length > 1e-30, fit, 1.0)


def _products(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Exact inner products of the given pairs, each summed in the same order."""
    parts = (slice(i, i + PAIRS) for i in range(0, len(row), PAIRS))
    return np.concatenate([np.zeros(0)] + [np.einsum("ij,ij->i", queries[row[part]], vectors[column[part]]) for part in parts])


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: tuple, centre, turn, k: int, sigmas: float):
    """For one pair of blocks: (query id, id, inner product) of each query's ``k`` nearest in the block."""
    packed, length, fit = codes
    size, n = vectors.shape[1], len(ids)
    signs = (np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    scaled = (signs * (length / fit)[:, None].astype(np.float32)).T
    # The part of the query across the code errs like a random direction in the remaining dimensions.
    spread = length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * (sigmas / np.sqrt(max(size - 1, 1))) + 1e-5 * (1 + length)
    first = min(n, 4 * k)
    out = []
    for start in range(0, len(queries), 256):
        own, own_ids = queries[start : start + 256], query_ids[start : start + 256]
        rough = (own @ turn).astype(np.float32) @ scaled + (own @ centre).astype(np.float32)[:, None]
        rough[own_ids[:, None] == ids] = -np.inf
        # The k-th best of the vectors that look nearest is what all others must be able to reach.
        near = np.argpartition(rough, n - first, axis=1)[:, n - first :]
        exact = _products(own, vectors, np.repeat(np.arange(len(own)), first), near.ravel()).reshape(near.shape)
        exact[np.take_along_axis(rough, near, axis=1) == -np.inf] = -np.inf
        least = np.partition(exact, first - k, axis=1)[:, first - k] if first > k else np.full(len(own), -np.inf)
        norm = np.linalg.norm(own, axis=1)
        rough_or_better = rough + np.outer(norm, spread).astype(np.float32)
        row, column = np.nonzero((rough_or_better >= least[:, None].astype(np.float32)) & (rough > -np.inf))
        exact = _products(own, vectors, row, column)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((own_ids[row[best]], ids[column[best]], exact[best]))
    return [np.concatenate(x) for x in zip(*out)]


def nearest(table: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20, sigmas: float = 2.5, seed: int = 0) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of largest inner product for each query row.

    ``sigmas`` widens the error bound: at 2.5, fewer than one true neighbour in
    a hundred is missed.
    """
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
    ).where(_usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, id long, score double"
    if not sizes:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    size = sizes["size"]
    rows = rows.where(F.size("vector") == size)
    centre = np.array(rows.agg(*(F.avg(F.element_at("vector", i + 1)) for i in range(size))).first(), float)
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]

    n, n_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = -(-n // BLOCK), max(1, -(-n_queries // QUERY_BLOCK))

    def pack(batches):
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, size)
            packed, length, fit = _codes(flat, centre, turn)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array([x.tobytes() for x in packed], pa.binary()), pa.array(length), pa.array(fit)],
                ["id", "vector", "code", "length", "fit"],
            )

    spread = lambda count: F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")
    indexed = rows.select("id", "vector").mapInArrow(pack, "id long, vector array<double>, code binary, length double, fit double")
    vectors = indexed.withColumn("block", spread(blocks)).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = rows.where("query").select("id", "vector", spread(query_blocks).alias("query_block"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (asked.num_rows and held.num_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        stack = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, size)
        packed = np.frombuffer(b"".join(held["code"].to_pylist()), np.uint8).reshape(held.num_rows, -1)
        codes = packed, held["length"].to_numpy(), held["fit"].to_numpy()
        found = _search(stack(asked), asked["id"].to_numpy(), stack(held), held["id"].to_numpy(), codes, centre, turn, k, sigmas)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    found = queries.groupBy("block", "query_block").cogroup(vectors.groupBy("block", "query_block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
