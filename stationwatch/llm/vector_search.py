"""Exact search for the vectors with the largest inner products.

A vector is summed up by the means and deviations of its segments, first of 4
long ones, then of 16 short ones. The distance between two such summaries is
never above the distance between the vectors, and as summaries keep a vector's
length, their inner product is never below that of the vectors. So most rows are
ruled out by the coarse summaries, some by the finer ones, and only the products
of the rest are worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.llm.tables import stored
from stationwatch.session import ship_package

SEGMENTS = (4, 16)
SCALE = 256
# Queries travel to the tasks in blocks of this size, however many there are.
BLOCK_BYTES = 32 << 20
# One row in so many is searched first. A query's k-th best of these is a floor for all others.
FIRST_ROWS = 64
TILE = (1024, 4096)  # queries and rows compared at once
EXACT = 2.0**53  # doubles hold all integers below
LONG = (-(2**63), 2**63 - 1)
HITS = "query_row long, query_id long, vec_id long, score long"


def whole_numbers(vectors: pa.Array, dim: int) -> np.ndarray:
    """floor(SCALE * x) of each component, short vectors filled up with zeros."""
    held = np.zeros((len(vectors), dim))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    held[np.arange(dim) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return held


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, weighted so that lengths are kept."""
    width = -(-vectors.shape[1] // segments) or 1
    parts = np.pad(vectors, ((0, 0), (0, width * segments - vectors.shape[1]))).reshape(len(vectors), segments, width)
    return np.hstack([parts.mean(axis=2), parts.std(axis=2)]) * width**0.5


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products as integers; those beyond 64 bits become the nearest long."""
    if np.abs(a).sum(axis=1).max(initial=0) * np.abs(b).max(initial=0) < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, *LONG).astype(np.int64)


class Search:
    """The best `k` rows so far of each query in a block."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, floors: np.ndarray, k: int):
        self.rows, self.vectors, self.k = rows, vectors, k
        self.floors = floors.copy()
        self.summaries = [summary(vectors, n) for n in SEGMENTS]
        self.best = {at: np.zeros((3, 0), np.int64) for at in range(0, len(rows), TILE[0])}

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(rows), TILE[1]):
            part = slice(start, start + TILE[1])
            summaries = [summary(vectors[part], n) for n in SEGMENTS]
            for at in self.best:
                self.compare(at, rows[part], ids[part], vectors[part], summaries)

    def compare(self, at: int, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, summaries: list[np.ndarray]) -> None:
        queries, left = np.arange(at, min(at + TILE[0], len(self.rows))), np.arange(len(rows))
        for own, other in zip(self.summaries, summaries, strict=True):
            most = own[queries] @ other[left].T
            live = most + 1e-9 * np.abs(most) + 1e-3 >= self.floors[queries, None]
            queries, left = queries[live.any(axis=1)], left[live.any(axis=0)]
        if not len(queries) or not len(left):
            return
        scores = products(self.vectors[queries], vectors[left])
        other = self.rows[queries, None] != rows[left]
        least = self.floors[queries]
        if len(left) > self.k + 1:  # a query may meet itself
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        q, x = np.nonzero(other & (scores >= least[:, None]))
        if len(q):
            found = np.hstack([self.best[at], [queries[q], scores[q, x], ids[left[x]]]])
            found = found[:, np.lexsort((found[2], ~found[1], found[0]))]
            first = np.searchsorted(found[0], found[0])
            place = np.arange(found.shape[1]) - first
            self.best[at] = found = found[:, place < self.k]
            last = found[:, place[place < self.k] == self.k - 1]
            self.floors[last[0]] = np.maximum(self.floors[last[0]], last[1])


def best_rows(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(rows: DataFrame, queries: pa.Table, floors: np.ndarray, dim: int, k: int) -> DataFrame:
    """What each task finds for one block of queries."""
    sent = rows.sparkSession.sparkContext.broadcast((
        queries["row"].to_numpy(), queries["vec_id"].to_numpy(), whole_numbers(queries["embedding"].combine_chunks(), dim), floors
    ))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_rows, query_ids, vectors, floors = sent.value
        search = Search(query_rows, vectors, floors, k)
        for b in batches:
            search.add(b["row"].to_numpy(), b["vec_id"].to_numpy(), whole_numbers(b["embedding"], dim))
        for query, score, vec_id in search.best.values():
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (query_rows[query], query_ids[query], vec_id, score)], ["query_row", "query_id", "vec_id", "score"]
            )

    return rows.mapInArrow(run, HITS)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The `k` rows of `vectors` (vec_id, embedding) with the largest inner
    products for each row that `is_query` chooses, among all rows but itself.

    Components count as floor(256 x). Rows that are null or hold a null, NaN or
    infinite component take no part; a shorter vector is filled up with zeros,
    an empty one scores 0. Equal scores go by the smaller vec_id. Rows that
    repeat are rows of their own, so a copy is found like any other row. Rows
    without a vec_id take no part. Products beyond 64 bits count as the nearest long.

    Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, dim = rows.agg(F.count_if("is_query"), F.max(F.size("embedding"))).first()
    blocks = -(-n * (dim or 1) * 8 // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("row"), F.lit(max(blocks, 1)))
    first = rows.where(F.pmod(F.xxhash64(F.lit(1), "row"), F.lit(FIRST_ROWS)) == 0)
    found = spark.createDataFrame([], HITS)
    for i in range(blocks):
        queries = rows.where(F.col("is_query") & (block == i)).select("row", "vec_id", "embedding").orderBy("row").toArrow()
        floors = np.full(len(queries), float(LONG[0]))
        early = best_rows(search_block(first, queries, floors, dim, k), k).where(F.col("rank") == k).select("query_row", "score").toArrow()
        floors[np.searchsorted(queries["row"].to_numpy(), early["query_row"].to_numpy())] = early["score"].to_numpy()
        found = found.union(stored(search_block(rows, queries, floors, dim, k), "vector-hits"))
    return best_rows(found, k).select("query_id", "rank", "vec_id", "score")
