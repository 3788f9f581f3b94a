"""Removes passages that a document with a smaller id holds too, word for word.

A passage is a run of at least fifty words.  Every text is cut into blocks of 25 words from
its start, and these blocks are the index; each run of fifty words holds a whole one of them.
Every run of 25 words of every text is looked up in the index, and hits in several documents
are extended to all runs of fifty words around them.  Successive runs of fifty words that
also start in an earlier document make up the longest passages that repeat.

Both steps deal packed fingerprints into buckets by their first bits.  A task settles first
what it can see to repeat among its own texts, and sends one of several equal fingerprints to
the bucket, so that no bucket grows with the number of copies of a passage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import UNSPACED, Slice, Words, mix, slices, words

PASSAGE_WORDS = 50
#: Runs of words whose fingerprints one bucket holds, and that a task compares at a time.
BUCKET_RUNS, PART_RUNS = 1 << 21, 1 << 20
#: A part is closed from so many texts on, too.
PART_TEXTS = 1 << 14


def runs(found: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every run of ``size`` words that lies in one text."""
    n = max(0, len(found.hash) - size + 1)
    value = np.zeros(n, np.uint64)
    for i, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)):
        value += found.hash[i:i + n] * factor
    first = np.flatnonzero(found.text[:n] == found.text[size - 1:]) if n else np.zeros(0, np.int64)
    return first, mix(value[first])


def _numbers(found: Words) -> np.ndarray:
    """The place of each word in its text."""
    begins = np.flatnonzero(np.diff(found.text, prepend=-1))
    return np.arange(len(found.text)) - np.repeat(begins, np.diff(begins, append=len(found.text)))


def _planes(values: np.ndarray) -> bytes:
    """Values with their bytes of equal rank together, which compresses better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(packed: bytes, dtype: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(dtype.itemsize, -1).T).view(dtype).ravel()


class Runs:
    """Some runs of words: the texts that hold them (id and row), which one each is in, and columns of numbers.

    Runs stand in the order of the texts."""

    def __init__(self, texts: np.ndarray, owner: np.ndarray, *columns: np.ndarray):
        self.texts, self.owner, self.columns = texts, owner, columns

    def __getitem__(self, which: np.ndarray) -> Runs:
        return Runs(self.texts, self.owner[which], *(c[which] for c in self.columns))

    @staticmethod
    def joined(parts: list[Runs]) -> Runs:
        before = np.cumsum([0, *(len(p.texts) for p in parts)])
        return Runs(np.concatenate([p.texts for p in parts]), np.concatenate([p.owner + n for p, n in zip(parts, before)]),
                    *(np.concatenate(c) for c in zip(*(p.columns for p in parts))))

    def packed(self, bucket: int, settled: bool) -> pa.RecordBatch:
        """A row for a bucket; ``settled`` runs are known to belong to the result."""
        new = np.diff(self.owner, prepend=-1) != 0
        row = {"bucket": bucket, "settled": settled, "texts": _planes(self.texts[self.owner[new]].ravel()),
               "owner": _planes((np.cumsum(new) - 1).astype(np.uint32)),
               "columns": [_planes(c) for c in self.columns], "kinds": [c.dtype.str for c in self.columns]}
        return pa.RecordBatch.from_pylist([row], _PACKED_ARROW)

    @staticmethod
    def unpacked(row: dict) -> Runs:
        return Runs(_from_planes(row["texts"], np.dtype(np.int64)).reshape(-1, 2), _from_planes(row["owner"], np.dtype(np.uint32)),
                    *(_from_planes(c, np.dtype(kind)) for c, kind in zip(row["columns"], row["kinds"])))

    def numbers(self, by_text: bool) -> pa.Table:
        """The last column's numbers, in a row for each text or for each run."""
        own, numbers = self.owner, self.columns[-1].view(np.int32)
        begins = np.flatnonzero(np.diff(own, prepend=-1)) if by_text else np.arange(len(own))
        edges = np.append(begins, len(own)).astype(np.int32)
        ids, rows = self.texts[own[edges[:-1]]].T
        return pa.Table.from_arrays([pa.array(ids), pa.array(rows), pa.ListArray.from_arrays(pa.array(edges), pa.array(numbers))],
                                    ["id", "row", "found"])


_PACKED = "bucket int, settled boolean, texts binary, owner binary, columns array<binary>, kinds array<string>"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("texts", pa.binary()), ("owner", pa.binary()),
                           ("columns", pa.list_(pa.binary())), ("kinds", pa.list_(pa.string()))])


def _grouped(*keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal keys begins in an order that brings them together, and its size."""
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    begins = np.flatnonzero(new)
    return begins, np.diff(begins, append=len(order))


class Index:
    """First step: which runs are a block of some text, and are in several.  Columns: block, value."""

    @staticmethod
    def settle(found: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Runs that several texts of a part hold, which count as found, and one of each to ask for."""
        block, value = found.columns
        order = np.argsort(value)
        begins, sizes = _grouped(value, order=order)
        block[order[begins]] = np.maximum.reduceat(block[order], begins)
        owner = found.owner[order]
        several = np.minimum.reduceat(owner, begins) < np.maximum.reduceat(owner, begins)
        return order[np.repeat(several, sizes)], order[begins]

    @staticmethod
    def answer(found: Runs) -> np.ndarray:
        block, value = found.columns
        order = np.argsort(value)
        begins, sizes = _grouped(value, order=order)
        return order[np.repeat((sizes > 1) & (np.maximum.reduceat(block[order], begins) > 0), sizes)]


class Passages:
    """Second step: which runs a text with a smaller id holds too.  Columns: two fingerprints, start."""

    @staticmethod
    def settle(found: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Runs for which that text is in the same part, and those of each run's first text to ask for."""
        a, b, _ = found.columns
        ids = found.texts[found.owner, 0]
        order = np.lexsort((ids, b, a))
        begins, sizes = _grouped(a, b, order=order)
        later = ids[order] > np.repeat(ids[order[begins]], sizes)
        return order[later], order[~later]

    @staticmethod
    def answer(found: Runs) -> np.ndarray:
        return Passages.settle(found)[0]


def _thinned(settle: Callable, passage: int) -> Callable:
    """Leaves out settled runs whose words are covered by others: of successive ones, most."""
    def thinned(found: Runs) -> tuple[np.ndarray, np.ndarray]:
        settled, asked = settle(found)
        settled = np.sort(settled)
        start, owner = found.columns[-1][settled].astype(np.int64), found.owner[settled]
        new = np.ones(len(settled) + 1, bool)
        new[1:-1] = (np.diff(start) != 1) | (np.diff(owner) != 0)
        begins = np.flatnonzero(new[:-1])
        place = np.arange(len(settled)) - np.repeat(begins, np.diff(begins, append=len(settled)))
        return settled[(place % passage == 0) | new[1:]], asked
    return thinned


def _ask(parts: Iterator[Runs], settle: Callable, key: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Settles what it can within each part of some texts' runs, and deals the rest by the column ``key``."""
    def deal(found: Runs) -> Iterator[pa.RecordBatch]:
        settled, asked = (np.sort(which) for which in settle(found))
        bucket = (found.columns[key] >> np.uint64(64 - bits)).astype(np.int32)
        if key == 1:  # a bucket's values differ enough in the next 32 bits
            found = Runs(found.texts, found.owner, found.columns[0],
                         (found.columns[1] >> np.uint64(32 - bits)).astype(np.uint32))
        if len(settled):  # any bucket passes these on
            yield Runs(found.texts, found.owner, found.columns[-1])[settled].packed(int(bucket[settled[0]]), True)
        asked = asked[np.argsort(bucket[asked], kind="stable")]
        edges = np.append(np.flatnonzero(np.diff(bucket[asked], prepend=-1)), len(asked))
        for a, b in zip(edges, edges[1:]):
            yield found[asked[a:b]].packed(int(bucket[asked[a]]), False)

    held: list[Runs] = []
    for part in parts:
        if len(part.owner):
            held.append(part)
        if sum(len(p.owner) for p in held) >= PART_RUNS or sum(len(p.texts) for p in held) >= PART_TEXTS:
            yield from deal(Runs.joined(held))
            held = []
    if held:
        yield from deal(Runs.joined(held))


def _answer(answer: Callable) -> Callable[[pa.Table], pa.Table]:
    def bucket(requests: pa.Table) -> pa.Table:
        tables, asked = [], []
        for row in requests.to_pylist():
            found = Runs.unpacked(row)
            if row["settled"]:
                tables.append(found.numbers(by_text=True))
            else:
                asked.append(found)
        if asked:
            found = Runs.joined(asked)
            tables.append(found[answer(found)].numbers(by_text=False))
        return pa.concat_tables(tables)
    return bucket


def _found(requests: DataFrame, step: type) -> DataFrame:
    """The numbers found for each text, as an array of arrays."""
    answers = requests.groupBy("bucket").applyInArrow(_answer(step.answer), "id bigint, row bigint, found array<int>")
    return answers.groupBy("id", "row").agg(F.collect_list("found").alias("found"))


def _of_texts(found: Words, first: np.ndarray, part: Slice, batch: pa.RecordBatch, *columns: np.ndarray) -> Runs:
    """Runs of a slice, from their first words; the batch's first columns are id and row."""
    text, owner = np.unique(found.text[first], return_inverse=True)
    names = np.stack([batch.column(i).fill_null(0).to_numpy()[part.row + text] for i in (0, 1)], axis=1)
    return Runs(names, owner.astype(np.int32), *columns)


def _blocks(bits: int, size: int):
    """Asks for all runs of ``size`` words."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
        for batch in batches:
            for part in slices(batch.column(2), lower=False):
                found = words(part, UNSPACED)
                first, value = runs(found, size)
                block = (_numbers(found)[first] % size == 0).astype(np.uint8)
                yield _of_texts(found, first, part, batch, block, value)
    return lambda batches: _ask(parts(batches), Index.settle, 1, bits)


def _around(bits: int, size: int, passage: int):
    """Asks for all runs of ``passage`` words around the hits of each text."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
        for batch in batches:
            for part in slices(batch.column(2), lower=False):
                found = words(part, UNSPACED)
                first, value = runs(found, size)
                hits = batch.column(3).slice(part.row, len(part.bounds) - 1).flatten().flatten().to_numpy()
                at = first[np.isin((value >> np.uint64(32 - bits)).astype(np.uint32).view(np.int32), hits)]
                near = np.zeros(len(found.hash), bool)
                for back in range(passage - size + 1):
                    near[at[at >= back] - back] = True
                first, a = runs(found, passage)
                _, b = runs(found, passage, seed=1)
                near = near[first]
                first, a, b = first[near], a[near], b[near].astype(np.uint32)
                yield _of_texts(found, first, part, batch, a, b, _numbers(found)[first].astype(np.uint32))
    return lambda batches: _ask(parts(batches), _thinned(Passages.settle, passage), 0, bits)


def _spans(passage: int):
    def spans(starts: pa.Array) -> pa.Array:
        """Words covered by the runs that start at the given ones, as spans that do not touch."""
        found = []
        for own in starts:
            own = np.unique(own.values.flatten().to_numpy())
            new = np.flatnonzero(np.r_[True, np.diff(own) > passage])
            found.append([{"first": a, "last": b + passage} for a, b in
                          zip(own[new].tolist(), own[np.append(new[1:], len(own)) - 1].tolist())])
        return pa.array(found, pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}.items())))
    return F.arrow_udf(spans, "array<struct<first: int, last: int>>")


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The words of each text outside its spans."""
    n_words, n_removed, kept = [], [], []
    for text, own in zip(texts.cast(pa.large_binary()), spans):
        parts = (text.as_py() or b"").split()
        n_words.append(len(parts))
        for span in reversed(own.as_py() or ()):
            del parts[span["first"]:span["last"]]
        n_removed.append(n_words[-1] - len(parts))
        kept.append(b" ".join(parts))
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["n_words", "n_removed", "text"])


def _spans_of(texts: DataFrame, passage: int) -> DataFrame:
    """Spans of words of each text (id, row, text) that a text with a smaller id holds too."""
    size = (passage + 1) // 2
    long = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= 2 * passage - 1)).select("id", "row", "text")
    letters = long.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    bits = max(1, min(24, math.ceil(math.log2(max(1, letters / 6 / BUCKET_RUNS)))))
    hits = _found(long.mapInArrow(_blocks(bits, size), _PACKED), Index)
    around = texts.join(hits.hint("merge"), ["id", "row"], "left").select(
        "id", "row", F.when(F.col("found").isNotNull(), F.col("text")).alias("text"), "found")
    starts = _found(around.mapInArrow(_around(bits, size, passage), _PACKED), Passages)
    return starts.select("id", "row", _spans(passage)("found").alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS,
                   result: str = "kept") -> DataFrame:
    """Adds a struct ``result`` of n_words, n_removed and text: the words that stay, joined by spaces.

    Words are separated by ASCII white space and compared as they stand.  A word goes if a run
    of ``passage`` words around it also starts in a document with a smaller key, a whole number;
    what is left of texts plays no part in this.  A null text has no words.  Rows with a null key
    lose nothing and take nothing from others; rows that share a key take nothing from each other.
    """
    unique = docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").isEmpty()
    # Tells texts apart that share a key.
    row = F.lit(0).cast("bigint") if unique else F.xxhash64(text)
    others = {c: f"_{i}" for i, c in enumerate(docs.columns) if c.lower() not in (key.lower(), text.lower(), result.lower())}
    texts = docs.select(F.col(key).cast("bigint").alias("id"), row.alias("row"), F.col(text).alias("text"),
                        *(F.col(c).alias(alias) for c, alias in others.items()))
    # Both joins are of one kind and take in all texts, so Spark shuffles these once for both
    # where there are no other columns.
    joined = texts.join(_spans_of(texts, passage).hint("merge"), ["id", "row"], "left")
    without = F.arrow_udf(_without, "struct<n_words: bigint, n_removed: bigint, text: string>")
    own = {key.lower(): F.col("id").cast(docs.select(key).schema[0].dataType), text.lower(): F.col("text")}
    return joined.select(*(own.get(c.lower(), F.col(others.get(c, "id"))).alias(c) for c in docs.columns
                           if c.lower() != result.lower()), without("text", "spans").alias(result))
