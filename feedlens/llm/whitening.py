"""Whitens vectors: uncorrelated components of variance 1, from exact covariances.

Covariances come from variances alone, by polarisation: var(a + b) - var(a) - var(b) is twice
the covariance of a and b.  Vectors hold whole numbers, so the squares of all dimensions and of
all sums of two dimensions add up without rounding, however far the values lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_location

#: Rows squared at a time, and the centred values up to which 64 bits hold a sum of their squares.
_ROWS, _SMALL = 512, 1 << 25
_EXACT = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """What ``fit_whitening`` has found about the distinct vectors.

    n of them; the whole part of each dimension's mean, and what the sum exceeds n times that
    by; components as rows, with their variances; the share of all variance that each explains;
    the largest deviation of the whitened vectors' covariance from the identity.
    """
    n: int
    centre: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _rows(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    whole = vectors.flatten().to_numpy().reshape(-1, width)
    return (whole[i:i + _ROWS] for i in range(0, len(whole), _ROWS))


def _exact(values: np.ndarray) -> np.ndarray:
    """The values, as Python's unbounded integers if squares of them could overflow."""
    return values if np.abs(values).max(initial=0) < _SMALL else values.astype(object)


def _summed(rows: DataFrame, add, size: int, kind: str) -> np.ndarray:
    """Adds up arrays of ``size`` numbers that ``add`` makes of some vectors, over the whole table."""
    arrow = _EXACT if kind == "decimal(38,0)" else pa.float64()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object if arrow == _EXACT else float)
        for batch in batches:
            for part in add(batch.column(0)):
                total += part
        values = [Decimal(int(v)) for v in total] if arrow == _EXACT else total
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(size)), "value": pa.array(values, arrow)})

    sums = np.zeros(size, object)
    for r in rows.mapInArrow(task, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value")).collect():
        sums[r[0]] = int(r[1]) if arrow == _EXACT else r[1]
    return sums


def fit_whitening(rows: DataFrame, vector: str = "vector", components: int = 16) -> Whitening:
    """Finds the leading components of the distinct vectors of an array<bigint> column.

    Vectors that are null or hold a null take no part; shorter ones go on with zeros.  There are
    fewer components than asked for if the vectors vary in fewer directions.
    """
    rows = rows.select(F.col(vector).alias("v")).where(F.forall("v", lambda x: x.isNotNull()))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    none = np.zeros(0)
    if not width:
        return Whitening(rows.distinct().count(), none, none, np.zeros((0, 0)), none, none, 0.0)
    folder = new_location(rows.sparkSession, "vectors")
    rows.select(F.concat("v", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("v"))).alias("v")) \
        .distinct().write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    n = rows.count()

    def plain(vectors: pa.Array) -> Iterator[np.ndarray]:
        for x in _rows(vectors, width):  # in halves, as sums of large numbers could overflow
            yield (x >> 32).sum(0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(0)

    sums = _summed(rows, plain, width, "decimal(38,0)")
    centre, excess = (np.array([int(f(s, n)) for s in sums]) for f in (lambda s, n: s // n, lambda s, n: s % n))
    first, second = np.triu_indices(width)

    def squares(vectors: pa.Array) -> Iterator[np.ndarray]:
        for x in _rows(vectors, width):
            x = _exact(x - centre)
            yield np.concatenate([np.r_[(own := x[:, i]) @ own, ((own[:, None] + x[:, i + 1:]) ** 2).sum(0)]
                                  for i in range(width)])

    # Centred on the whole part of the mean; the rest of the mean is taken off exactly here.
    found = _summed(rows, squares, len(first), "decimal(38,0)")
    over = np.where(first == second, excess[first], excess[first] + excess[second]).astype(object)
    spread = np.zeros((width, width), object)
    spread[first, second] = n * found - over ** 2
    own = np.diag(spread)
    twice = np.triu(spread - own[:, None] - own[None, :], 1)
    twice = twice + twice.T + np.diag(2 * own)
    covariance = np.array([[int(v) / (2 * n * n) for v in line] for line in twice])
    variances, directions = np.linalg.eigh(covariance)
    trace = int(own.sum()) / (n * n)
    leading = np.argsort(-variances, kind="stable")[:components]
    leading = leading[variances[leading] > width * np.finfo(float).eps * trace]
    model = Whitening(n, centre, excess, directions[:, leading].T, variances[leading], variances[leading] / (trace or 1), 0.0)

    def products(vectors: pa.Array) -> Iterator[np.ndarray]:
        for x in _rows(vectors, width):
            z = _projected(x, model)
            yield np.r_[(z.T @ z).ravel(), z.sum(0)]

    k = len(leading)
    sums = _summed(rows, products, k * k + k, "double").astype(float) / n
    error = sums[:k * k].reshape(k, k) - np.outer(sums[k * k:], sums[k * k:]) - np.eye(k)
    return model._replace(identity_error=float(np.abs(error).max(initial=0)))


def _projected(x: np.ndarray, model: Whitening) -> np.ndarray:
    return ((x - model.centre) - model.excess / model.n) @ model.components.T / np.sqrt(model.variances)


def whiten(rows: DataFrame, model: Whitening, vector: str = "vector", result: str = "whitened") -> DataFrame:
    """Adds a struct ``result``: components array<double>, and deviation decimal(38,0).

    deviation is the exact sum over the dimensions of (n * x - sum of x)^2, or null beyond 38
    digits.  The result is null where the vector is null, holds a null or is too long for the model.
    """
    shared, width = rows.sparkSession.sparkContext.broadcast(model), len(model.centre)

    @F.arrow_udf("struct<components: array<double>, deviation: decimal(38,0)>")
    def project(vectors: pa.Array) -> pa.Array:
        m, components, deviations = shared.value, [], []
        for x in _rows(vectors, width) if width else ():
            components.append(_projected(x, m))
            c = _exact(x - m.centre)
            excess = m.excess if m.n < _SMALL else m.excess.astype(object)
            # (n c - excess)^2, summed over the dimensions
            found = m.n ** 2 * (c * c).sum(1).astype(object) - 2 * m.n * (c * excess).sum(1).astype(object) + int(
                (m.excess.astype(object) ** 2).sum())
            deviations += [Decimal(int(v)) if v < 10 ** 38 else None for v in found]
        flat = np.concatenate([*components, np.zeros((0, len(m.variances)))])
        edges = np.arange(len(vectors) + 1, dtype=np.int32) * flat.shape[1]
        deviations = deviations or [Decimal(0)] * len(vectors)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(edges), pa.array(flat.ravel())),
                                           pa.array(deviations, _EXACT)], ["components", "deviation"])

    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull()) & (F.size(vector) <= width), F.lit(False))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width))
    padded = F.when(usable, F.slice(F.concat(vector, zeros), 1, width) if width else F.col(vector)).otherwise(zeros)
    return rows.withColumn(result, F.when(usable, project(padded)))
