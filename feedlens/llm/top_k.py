"""Exact search for the vectors with the highest inner products.

Fagin's threshold algorithm: candidates stand in a list for each dimension, sorted by what
they add to the score.  The lists are read from the top, every vector met is scored in
full, and reading stops when nothing further down can beat the k-th result so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to all executors at a time, and candidates that have lists of their own.
QUERY_BLOCK, LIST_BLOCK = 4096, 4096
#: Entries read from every list at first; twice as many each further time.
FIRST_STEP = 64


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing last components are zero."""
    flat, counts = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = np.zeros((len(counts), width), np.int64)
    found[row[place < width], place[place < width]] = flat[place < width]
    return found


class Lists:
    """Some candidates with their lists: for each dimension, rows from the smallest to the largest component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, query: np.ndarray, own: int, scores: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of earlier results and these candidates, without the query's own row."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen, depth, step = np.zeros(n, bool), 0, FIRST_STEP
        while depth < n:
            bound = self.sorted[n - 1 - depth, up] @ query[up] + self.sorted[depth, down] @ query[down]
            if len(scores) == k and bound < scores[-1]:
                break
            met = np.zeros(n, bool)
            met[self.order[max(0, n - depth - step):n - depth, up]] = True
            met[self.order[depth:depth + step, down]] = True
            if not len(up) + len(down):
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            found = self.vectors[new] @ query
            if len(scores) == k:
                new, found = new[found >= scores[-1]], found[found >= scores[-1]]
            new, found = new[self.ids[new] != own], found[self.ids[new] != own]
            scores, ids = np.r_[scores, found], np.r_[ids, self.ids[new]]
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            depth, step = depth + step, step * 2
        return scores, ids


def _searcher(query_ids: np.ndarray, queries: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, queries.dtype), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), queries.shape[1])
            for low in range(0, len(ids), LIST_BLOCK):
                lists = Lists(ids[low:low + LIST_BLOCK], vectors[low:low + LIST_BLOCK].astype(queries.dtype))
                best = [lists.search(q, own, *found, k) for q, own, found in zip(queries, query_ids, best)]
        counts = [len(ids) for _, ids in best]
        if sum(counts):
            yield pa.RecordBatch.from_pydict({
                "query_id": pa.array(np.repeat(query_ids, counts)), "id": pa.array(np.concatenate([i for _, i in best])),
                "score": pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))})
    return search


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id",
                vector: str = "vector") -> DataFrame:
    """For each query its ``k`` best candidates: query_id, rank (from 1), ``key`` and score.

    Both tables have a bigint key and an array<bigint> vector.  Equal scores are ranked by
    key; a row is never its own result.  Of vectors of different lengths, the shorter one
    goes on with zeros.  Vectors that are null or hold a null take no part.  Queries are
    searched for block by block, each block over all candidates; its result is stored before
    the next one is fetched, so only one block is in memory.
    """
    whole = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & F.col(key).isNotNull()
    candidates, queries = (df.where(whole).select(key, vector) for df in (candidates, queries))
    found = candidates.sparkSession.createDataFrame([], "query_id bigint, id bigint, score bigint")
    largest = candidates.agg(F.max(F.array_max(F.transform(vector, F.abs)))).first()[0] or 0
    for block in _blocks(queries):
        width = max(len(v) for _, v in block)
        ids, rows = np.array([i for i, _ in block], np.int64), np.zeros((len(block), width), np.int64)
        for row, (_, v) in zip(rows, block):
            row[:len(v)] = v
        exact = width * float(largest) * float(np.abs(rows).max(initial=0)) < 2 ** 53
        search = _searcher(ids, rows.astype(np.float64) if exact else rows, k)
        found = found.unionByName(
            candidates.mapInArrow(search, "query_id bigint, id bigint, score bigint").checkpoint())
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[int]]]]:
    block = []
    for row in queries.toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == QUERY_BLOCK:
            yield block
            block = []
    if block:
        yield block
