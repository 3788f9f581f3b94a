"""Packs tokenized documents into training sequences of a fixed length.

Bin packing by linear grouping, after Fernandez de la Vega and Lueker.  Lengths are whole
numbers up to the capacity, so the plan is made from how often each occurs, whatever the
number of documents: long pieces are put in groups of equal size and rounded up to the
longest of their group; configurations of these few sizes fill most sequences; the actual
pieces take their places; and short pieces go where they fit best.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import default_vocabulary, encoder

CAPACITY = 1024
END_OF_TEXT = 2
#: Pieces longer than this share of the capacity are grouped; so many groups at most.
LONG_SHARE, GROUPS = 0.1, 256


class Run(NamedTuple):
    """Pieces of one length, by rank, that take the same offset in consecutive sequences."""
    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class _Plan:
    """Runs so far, and the sequences with room left, as (first, count, used) by room."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.rank = dict(counts), dict.fromkeys(counts, 0)
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.room: dict[int, list[tuple[int, int, int]]] = {}

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        if count:
            self.runs.append(Run(length, self.rank[length], count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def leave(self, first: int, count: int, used: int) -> None:
        if count and used < self.capacity:
            self.room.setdefault(self.capacity - used, []).append((first, count, used))


def _group(lengths: list[int], counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Groups of about equal numbers of pieces, longest first: lists of [length, count]."""
    if len(lengths) <= groups:
        return [[[n, counts[n]]] for n in lengths]
    most = -(-sum(counts[n] for n in lengths) // groups)
    found, room = [[]], most
    for n in lengths:
        left = counts[n]
        while left:
            if not room:
                found.append([])
                room = most
            take = min(left, room)
            found[-1].append([n, take])
            left, room = left - take, room - take
    return found


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The configuration with a piece of group ``first`` that fills most: how many of each group."""
    room = capacity - sizes[first]
    reached, steps = 1, []
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            steps.append((g, reached))
            reached |= (reached << sizes[g]) & ((1 << room + 1) - 1)
            if reached >> room:
                break
        if reached >> room:
            break
    fill, chosen = reached.bit_length() - 1, {first: 1}
    for g, before in reversed(steps):
        if not before >> fill & 1:
            chosen[g] = chosen.get(g, 0) + 1
            fill -= sizes[g]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Where the pieces go, given how many there are of each length from 1 to the capacity."""
    plan = _Plan({n: c for n, c in counts.items() if c}, capacity)
    long = sorted((n for n in plan.left if n > LONG_SHARE * capacity), reverse=True)
    grouped = _group(long, plan.left, groups)
    sizes, left = [own[0][0] for own in grouped if own], [sum(c for _, c in own) for own in grouped if own]
    for first in range(len(sizes)):
        while left[first]:
            chosen = _fullest(sizes, left, first, capacity)
            times = min(left[g] // n for g, n in chosen.items())
            for g, n in chosen.items():
                left[g] -= n * times
            _substitute(plan, grouped, chosen, times)
    for length in sorted((n for n in plan.left if plan.left[n]), reverse=True):
        _best_fit(plan, length)
    return plan.runs


def _substitute(plan: _Plan, grouped: list[list[list[int]]], chosen: dict[int, int], times: int) -> None:
    """Gives the places of a configuration to actual pieces of its groups."""
    while times:
        step, pieces = times, []
        for g, n in chosen.items():
            own = grouped[g]
            if own[0][1] >= n:  # sequences in a row that hold the same lengths
                step = min(step, own[0][1] // n)
                pieces += [(g, own[0][0])] * n
            else:
                step, at = 1, 0
                for length, count in own:
                    take = min(count, n - at)
                    pieces += [(g, length)] * take
                    at += take
                    if at == n:
                        break
        first, used = plan.open(step), 0
        for g, length in pieces:
            plan.put(length, step, first, used)
            used += length
            next(x for x in grouped[g] if x[0] == length)[1] -= step
        for g in chosen:
            grouped[g] = [x for x in grouped[g] if x[1]]
        plan.leave(first, step, used)
        times -= step


def _best_fit(plan: _Plan, length: int) -> None:
    """Puts all pieces of a length into the sequences that they fill most, then into new ones."""
    fitting = [room for room in plan.room if room >= length]
    heapq.heapify(fitting)
    while plan.left[length]:
        if fitting:
            room = heapq.heappop(fitting)
            places = plan.room.pop(room)
        else:
            room, n = plan.capacity, -(-plan.left[length] // (plan.capacity // length))
            places = [(plan.open(n), n, 0)]
        for first, count, used in places:
            each = min(room // length, plan.left[length])
            full = min(count, plan.left[length] // each) if each else 0
            for i in range(each):
                plan.put(length, full, first, used + i * length)
            plan.leave(first, full, used + each * length)
            first, count = first + full, count - full
            if count and 0 < plan.left[length] < each:  # the last pieces
                n = plan.left[length]
                for i in range(n):
                    plan.put(length, 1, first, used + i * length)
                plan.leave(first, 1, used + n * length)
                first, count = first + 1, count - 1
            plan.leave(first, count, used)


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 end_id: int = END_OF_TEXT, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document: ``key``, piece (from 0), start, length and ids_crc32.

    A document is its ids and ``end_id``; a null text is empty.  One longer than the capacity is
    cut into full pieces after a first one that may be shorter.  vocabulary: the tokenizer's
    file, at the same path on all executors.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(column: pa.Array) -> pa.Array:
        found = []
        for ids in encoder(path).encode_column(column):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            first = len(ids) % capacity or capacity
            edges = [0, *range(first, len(ids) + 1, capacity)]
            found.append([{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                          for a, b in zip(edges, edges[1:])])
        return pa.array(found, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "ids_crc32")])))

    return docs.select(F.col(key), cut(F.col(text)).alias("_pieces")).select(
        key, F.posexplode("_pieces").alias("piece", "_cut")).select(key, "piece", "_cut.*")


def _number(length_at: int, capacity: int):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the partition, and each row's place among those of its length in the partition."""
        seen, block = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column(length_at).to_numpy()
            order = np.argsort(length, kind="stable")
            begins = np.searchsorted(length[order], length[order])
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - begins
            place += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), block)), pa.array(place)],
                [*batch.schema.names, "_block", "_place"])
    return number


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Adds sequence_id and offset: where each piece lies.  Every sequence is filled from 0 without gaps.

    pieces: rows with a column ``length`` (bigint) from 1 to the capacity, as of ``token_pieces``.
    What reaches Spark's driver is one count for each length.
    """
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    numbered = pieces.mapInArrow(_number(pieces.columns.index("length"), capacity),
                                 f"{schema}, _block bigint, _place bigint").checkpoint()
    counts = numbered.groupBy("_block", "length").agg(F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("length").orderBy("_block")) - F.col("_n")).drop("_n")
    runs = sorted(plan_sequences({r["length"]: r["n"] for r in numbered.groupBy("length").agg(
        F.count("*").alias("n")).collect()}, capacity, groups))
    table = np.array(runs, np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def locate(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy()
        run = table[np.searchsorted(keys, length.to_numpy() << 48 | rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])],
                                          ["sequence_id", "offset"])

    placed = numbered.join(before, ["_block", "length"]).withColumn(
        "_at", locate("length", F.col("_before") + F.col("_place")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")
