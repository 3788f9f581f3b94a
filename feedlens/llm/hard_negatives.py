"""Finds hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Similarity is the inner product.  Similar anchors form a cluster and share one list of the
candidates.  It is sorted by what an anchor of the cluster could reach at most: with the angle t
between candidate and centre, and no anchor further than w from the centre, that is the product
of both lengths and cos(t - w).  Each anchor walks the list until this bound shows that nothing
further down can belong to its result, which is therefore exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .top_k import QUERY_BLOCK

#: Candidates that are sorted into lists at a time.
LIST_ROWS = 8192
#: Entries of a list that an anchor reads at first; twice as many each further time.
FIRST_STEP = 256
_ROUNDS = 5


class Cluster(NamedTuple):
    members: np.ndarray
    centre: np.ndarray
    widest: float


class Anchors(NamedTuple):
    """A block of anchors, in clusters."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    clusters: list[Cluster]


class Wanted(NamedTuple):
    """Results to search for: the anchor of each, the scores it may have, and what it is kept with."""
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    positive: np.ndarray
    score: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def clustered(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Groups anchors by direction, a few rounds of k-means on the sphere."""
    units = _unit(vectors.astype(float))
    centres = units[np.linspace(0, len(units) - 1, max(1, int(len(units) ** 0.5 / 2))).astype(int)]
    for _ in range(_ROUNDS):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _unit(sums)
    nearest = (units @ centres.T).argmax(1)
    clusters = []
    for i, centre in enumerate(centres):
        members = np.flatnonzero(nearest == i)
        if len(members):
            clusters.append(Cluster(members, centre, float(np.arccos(np.clip(units[members] @ centre, -1, 1)).max())))
    return Anchors(ids, labels, vectors, np.linalg.norm(vectors.astype(float), axis=1), clusters)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _search(anchors: Anchors, wanted: Wanted, k: int, same: bool):
    """A task's share of the search: the k best of its candidates for each wanted result.

    Candidates have the anchor's label if ``same``, else another."""
    width = anchors.vectors.shape[1]
    own = [np.flatnonzero(wanted.anchor == a) for a in range(len(anchors.ids))]

    def walk(a: int, best: list, ids, labels, vectors, bound) -> None:
        bound, depth, step = bound * anchors.lengths[a], 0, FIRST_STEP
        while depth < len(ids):
            wants = [w for w in own[a] if bound[depth] >= wanted.low[w]
                     and (len(best[w][0]) < k or bound[depth] >= best[w][0][-1])]
            if not wants:
                return
            part = slice(depth, depth + step)
            fit = ((labels[part] == anchors.labels[a]) == same) & (ids[part] != anchors.ids[a])
            scores, found = (vectors[part] @ anchors.vectors[a])[fit], ids[part][fit]
            for w in wants:
                scores_w, ids_w = best[w]
                least = max(wanted.low[w], scores_w[-1]) if len(scores_w) == k else wanted.low[w]
                take = (scores >= least) & (scores <= wanted.high[w])
                if take.any():
                    scores_w, ids_w = np.r_[scores_w, scores[take]], np.r_[ids_w, found[take]]
                    order = np.lexsort((ids_w, -scores_w))[:k]
                    best[w] = scores_w[order], ids_w[order]
            depth, step = depth + step, step * 2

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(wanted.anchor)
        for batch in batches:
            all_ids, all_labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            matrix = _matrix(batch.column(2), width).astype(anchors.vectors.dtype)
            for low in range(0, len(all_ids), LIST_ROWS):
                part = slice(low, low + LIST_ROWS)
                ids, labels, vectors = all_ids[part], all_labels[part], matrix[part]
                lengths, units = np.linalg.norm(vectors.astype(float), axis=1), _unit(vectors.astype(float))
                for cluster in anchors.clusters:
                    angle = np.arccos(np.clip(units @ cluster.centre, -1, 1)) - cluster.widest
                    bound = lengths * (np.cos(np.maximum(angle, 0)) + 1e-6)  # more than rounding can take off
                    order = np.argsort(-bound)
                    listed = ids[order], labels[order], vectors[order], bound[order]
                    for a in cluster.members:
                        walk(a, best, *listed)
        counts = [len(ids) for _, ids in best]
        if sum(counts):
            want = np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_pydict({
                "want": pa.array(want), "anchor_id": pa.array(anchors.ids[wanted.anchor[want]]),
                "positive_id": pa.array(wanted.positive[want]), "id": pa.array(np.concatenate([i for _, i in best])),
                "positive_score": pa.array(wanted.score[want]),
                "score": pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))})
    return search


_FOUND = "want bigint, anchor_id bigint, positive_id bigint, id bigint, positive_score bigint, score bigint"


def _best(candidates: DataFrame, anchors: Anchors, wanted: Wanted, k: int, same: bool) -> DataFrame:
    ranked = F.row_number().over(Window.partitionBy("want").orderBy(F.desc("score"), "id"))
    found = candidates.mapInArrow(_search(anchors, wanted, k, same), _FOUND)
    return found.withColumn("rank", ranked).where(F.col("rank") <= k)


def _blocks(anchors: DataFrame, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    block = []
    for row in anchors.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            yield _arrays(block, width)
            block = []
    if block:
        yield _arrays(block, width)


def _arrays(block: list, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.array([r[0] for r in block], np.int64), np.array([r[1] for r in block], np.int64),
            np.array([r[2] for r in block], np.int64).reshape(-1, width))


def hard_negatives(anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, key: str = "vec_id", label: str = "label",
                   vector: str = "vector") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within reach of the positive.

    Both tables have a bigint key, an integer label and an array<bigint> vector.  Positives are
    an anchor's ``positives`` best other rows of its label; negatives have another label and a
    score between ``least`` and ``most`` percent of the positive's.  Equal scores are ranked by
    key.  Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows with a null key or label, and vectors that are null or hold a null, take no part;
    shorter vectors go on with zeros.  A repeated row counts as often as it occurs, but rows
    with the anchor's key are never its results.  Anchors are searched for in blocks, and each
    block's result is stored before the next block is fetched.
    """
    whole = F.forall(vector, lambda x: x.isNotNull()) & F.col(key).isNotNull() & F.col(label).isNotNull()
    candidates, anchors = (df.where(whole).select(key, F.col(label).cast("bigint").alias("label"), vector)
                           for df in (candidates, anchors))
    sizes = [df.agg(F.max(F.size(vector)), F.max(F.array_max(F.transform(vector, F.abs)))).first()
             for df in (candidates, anchors)]
    width = max(1, *(s[0] or 0 for s in sizes))
    exact = width * float(sizes[0][1] or 0) * float(sizes[1][1] or 0) < 2 ** 53
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(vector))
    candidates, anchors = (df.select(key, "label", F.concat(vector, zeros)) for df in (candidates, anchors))
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    found = candidates.sparkSession.createDataFrame([], columns)
    for ids, labels, vectors in _blocks(anchors, width):
        block, n = clustered(ids, labels, vectors.astype(float) if exact else vectors), len(ids)
        any_score = Wanted(np.arange(n), np.full(n, -np.inf), np.full(n, np.inf), ids, np.zeros(n, np.int64))
        rows = _best(candidates, block, any_score, positives, same=True).select("want", "id", "score").collect()
        anchor, positive, score = np.array([tuple(r) for r in rows], np.int64).reshape(-1, 3).T
        reach = Wanted(anchor, -(-least * score // 100), most * score // 100, positive, score)
        found = found.unionByName(_best(candidates, block, reach, negatives, same=False).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).checkpoint())
    return found
