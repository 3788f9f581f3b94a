"""Scores texts for toxicity with a linear classifier over character n-grams.

The features of a text are the n-grams it holds, each scaled by the log ratio of its naive
Bayes frequencies in toxic and other texts; logistic regression weighs them.  N-grams are
taken over lower-cased UTF-8 bytes, with a space for everything outside words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample
from .text_arrays import Slice, distinct, join_parts, ngrams, slices

TRAINING_ROWS = 20_000
SIZES = (4, 5, 6)
SLOT_BITS = 20
#: An n-gram is a feature if so many training texts of one class hold it, and if its
#: frequencies in the classes differ by so much (as a log ratio).
LEAST_TEXTS, LEAST_RATIO = 5, 1.5


def held_slots(part: Slice, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of each n-gram that the texts of a slice hold, once for each text.

    wanted: a flag for each slot; others are left out.
    """
    keys = []
    for size in SIZES:
        slot = (ngrams(part, size) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at = np.flatnonzero(wanted[slot]) if wanted is not None else np.arange(len(slot))
        text = np.searchsorted(part.bounds, at, "right") - 1
        whole = at + size <= part.bounds[text + 1]
        keys.append(distinct(text[whole] << SLOT_BITS | slot[at[whole]]))
    keys = distinct(join_parts(keys, np.int64))
    return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)


class ToxicityModel:
    """A bias, and a weight for each slot; zero for n-grams that are no features."""

    def __init__(self, bias: float, weights: np.ndarray):
        self.bias, self.weights, self.wanted = bias, weights, weights != 0

    def scores(self, part: Slice) -> np.ndarray:
        text, slot = held_slots(part, self.wanted)
        sums = np.bincount(text, self.weights[slot], len(part.bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a partition of text and label: how many texts of each class hold each slot."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for part in slices(batch.column(0)):
            text, slot = held_slots(part)
            is_toxic = toxic[part.row + text] == 1
            counts[1] += np.bincount(slot[is_toxic], minlength=1 << SLOT_BITS)
            counts[0] += np.bincount(slot[~is_toxic], minlength=1 << SLOT_BITS)
    slots = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_pydict({"slot": pa.array(slots.astype(np.int32)),
                                      "toxic": pa.array(counts[1][slots]), "other": pa.array(counts[0][slots])})


def train_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic",
                         key: str = "doc_id", most: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from a sample of about ``most`` texts labelled 1 (toxic) or 0.

    Rows without a label are left out; a null text is empty.  If the sample has one class
    only, every text scores by the smoothed share of that class.
    """
    rows = bounded_sample(labelled.where(F.col(label).isin(0, 1)), key, most).select(
        F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).persist()
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    counted = (rows.mapInArrow(_count_texts, "slot int, toxic bigint, other bigint").groupBy("slot")
               .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where(F.greatest("toxic", "other") >= LEAST_TEXTS).toArrow())
    slot, toxic, other = (counted[c].to_numpy() for c in ("slot", "toxic", "other"))
    ratio = np.log((toxic + 1) / (n.get(1, 0) + 2)) - np.log((other + 1) / (n.get(0, 0) + 2))
    strong = np.abs(ratio) >= LEAST_RATIO
    weights = np.zeros(1 << SLOT_BITS)
    if len(n) < 2 or not strong.any():
        rows.unpersist()
        return ToxicityModel(float(np.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1))), weights)
    slot, ratio = np.sort(slot[strong]), ratio[strong][np.argsort(slot[strong])]
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[slot] = True

    @F.arrow_udf("array<int>")
    def features(column: pa.Array) -> pa.Array:
        found = []
        for part in slices(column):
            text, own = held_slots(part, wanted)
            found += np.split(np.searchsorted(slot, own).astype(np.int32),
                              np.searchsorted(text, np.arange(1, len(part.bounds) - 1)))
        return pa.array(found, pa.list_(pa.int32()))

    vector = F.udf(lambda held: Vectors.sparse(len(ratio), held, ratio[held]), VectorUDT())
    fitted = LogisticRegression(featuresCol="features", regParam=1e-4, standardization=False, maxIter=100).fit(
        rows.select("label", features("text").alias("held")).select("label", vector("held").alias("features")))
    rows.unpersist()
    weights[slot] = fitted.coefficients.toArray() * ratio
    return ToxicityModel(float(fitted.intercept), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", result: str = "score") -> DataFrame:
    """Adds a column ``result`` from 0 to 1, higher for texts that are more likely toxic.

    A null text scores as an empty one.  A column of the name ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(join_parts([shared.value.scores(part) for part in slices(column)], np.float64))

    return docs.withColumn(result, score(F.col(text)))
