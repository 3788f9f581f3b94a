"""Finds passages of benchmark items in documents, to keep test data out of training.

The search is a multi-pattern search after Wu and Manber over words.  Every window of
consecutive words of an item is a pattern.  A shift table over pairs of words tells how
far the search may jump; where it may not, the pair selects the patterns that end in it,
and comparing them word by word confirms an occurrence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import Slice, Words, join_parts, mix, slices, words

WINDOW_WORDS = 13
SHIFT_BITS = 18
#: Items are searched for in blocks of at most this much text, each sent to all executors.
BLOCK_BYTES = 16 << 20
#: Each run of so many words is searched by a cursor of its own, all moving at once.
LANE_WORDS = 512

HITS = "struct<n_words: bigint, spans: array<bigint>, items: array<string>>"


class Patterns:
    """All windows of one length: shift table, and windows ordered by their last words."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        """windows: a row of word fingerprints each; items: the place of its item."""
        self.length = windows.shape[1]
        order = np.lexsort((items, *windows.T))
        windows, items = windows[order], items[order]
        new = np.r_[True, (windows[1:] != windows[:-1]).any(axis=1)]
        suffix = _block(windows[new], self.length - 1)
        by_suffix = np.argsort(suffix, kind="stable")
        self.windows, self.suffix = windows[new][by_suffix], suffix[by_suffix]
        ends = np.r_[np.flatnonzero(new)[1:], len(new)]
        self.items = [items[a:b] for a, b in zip(np.flatnonzero(new)[by_suffix], ends[by_suffix])]
        self.shift = np.full(1 << SHIFT_BITS, max(1, self.length - 1), np.int64)
        for at in range(min(1, self.length - 1), self.length):
            slot = _slot(_block(self.windows, at))
            self.shift[slot] = np.minimum(self.shift[slot], self.length - 1 - at)

    def search(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of each occurrence in a run of words."""
        n, m = len(found), self.length
        lanes = np.arange(0, max(0, n - m + 1), LANE_WORDS)
        cursor, stop = lanes + m - 1, np.minimum(lanes + LANE_WORDS, n - m + 1) + m - 1
        ends = []
        while len(cursor):
            block = _pair(found, cursor) if m > 1 else mix(found[cursor])
            jump = self.shift[_slot(block)]
            ends.append(cursor[jump == 0])
            cursor = cursor + np.maximum(jump, 1)
            cursor, stop = cursor[cursor < stop], stop[cursor < stop]
        ends = join_parts(ends, np.int64)
        suffix = _pair(found, ends) if m > 1 else mix(found[ends])
        low, high = (np.searchsorted(self.suffix, suffix, side) for side in ("left", "right"))
        starts, patterns = [], []
        while (low < high).any():  # the next pattern of every bucket that has one
            ends, low, high = ends[low < high], low[low < high], high[low < high]
            same = np.ones(len(ends), bool)
            for i in range(m):
                same &= found[ends - i] == self.windows[low, m - 1 - i]
            starts.append(ends[same] - m + 1)
            patterns.append(low[same])
            low = low + 1
        return join_parts(starts, np.int64), join_parts(patterns, np.int64)


def _pair(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(found[at - 1] * np.uint64(3) + found[at])


def _block(windows: np.ndarray, at: int) -> np.ndarray:
    """The pair of words that ends at a place of each window; of one-word windows, the word."""
    if windows.shape[1] == 1:
        return mix(windows[:, 0])
    return mix(windows[:, at - 1] * np.uint64(3) + windows[:, at])


def _slot(block: np.ndarray) -> np.ndarray:
    return (block >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def compile_patterns(texts: list[str], window: int) -> list[Patterns]:
    """The windows of all items by length; an item of fewer words than a window is one window."""
    by_length: dict[int, tuple[list, list]] = {}
    for part in slices(pa.array(texts, pa.string())):
        found = words(part)
        for text in np.unique(found.text):
            own = found.hash[found.text == text]
            size = min(window, len(own))
            rows, items = by_length.setdefault(size, ([], []))
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
            items.append(np.full(len(own) - size + 1, part.row + text))
    return [Patterns(np.concatenate(rows), np.concatenate(items)) for rows, items in by_length.values()]


def _search_slice(part: Slice, patterns: list[Patterns], ids: list[str | None],
                  before: list[dict | None]) -> list[dict]:
    """What each text of a slice holds, with what earlier blocks of items found in it."""
    found: Words = words(part)
    first = np.searchsorted(found.text, np.arange(len(part.bounds)))
    rows = [{"n_words": int(n), "spans": (old or {}).get("spans", []), "items": (old or {}).get("items", [])}
            for n, old in zip(np.diff(first), before)]
    starts, ends, items = [], [], {}
    for group in patterns:
        at, which = group.search(found.hash)
        inside = found.text[at] == found.text[at + group.length - 1]
        at, which = at[inside], which[inside]
        starts.append(at)
        ends.append(at + group.length)
        for text, pattern in np.unique(np.column_stack([found.text[at], which]), axis=0):
            items.setdefault(int(text), set()).update(group.items[pattern].tolist())
    starts, ends = join_parts(starts, np.int64), join_parts(ends, np.int64)
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    for text, own in items.items():
        mine = slice(*np.searchsorted(starts, first[text:text + 2]))
        old = np.array(rows[text]["spans"], np.int64).reshape(-1, 2)
        spans = np.concatenate([old, np.column_stack([starts[mine], ends[mine]]) - first[text]])
        rows[text]["spans"] = _merge(spans).ravel().tolist()
        rows[text]["items"] = sorted({ids[i] for i in own} - {None} | set(rows[text]["items"]))
    return rows


def _merge(spans: np.ndarray) -> np.ndarray:
    """Joins spans that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    starts, ends = spans[:, 0], np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, starts[1:] > ends[:-1]]
    return np.column_stack([starts[new], ends[np.r_[new[1:], True]]])


def _searcher(texts: list[str], ids: list[str | None], window: int):
    compiled: list[list[Patterns]] = []

    @F.arrow_udf(HITS)
    def search(column: pa.Array, before: pa.Array) -> pa.Array:
        if not compiled:
            compiled.append(compile_patterns(texts, window))
        rows, before = [], before.to_pylist()
        for part in slices(column):
            rows += _search_slice(part, compiled[0], ids, before[part.row:part.row + len(part.bounds) - 1])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())),
                                         ("items", pa.list_(pa.string()))]))
    return search


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list, bool]]:
    """Texts and ids of the items, in blocks of bounded size, and whether more follow; one empty block if none."""
    texts, ids, size = [], [], 0
    for key, value in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        if size >= BLOCK_BYTES:
            yield texts, ids, True
            texts, ids, size = [], [], 0
        texts.append(value)
        ids.append(key)
        size += len(value or "")
    yield texts, ids, False


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            window: int = WINDOW_WORDS, result: str = "benchmark_hits") -> DataFrame:
    """Adds a struct column ``result``: the passages of benchmark items in each text.

    Its fields: n_words; spans, first word and word after the last of each passage, one
    after the other; items, ids of the items found, as text and sorted.  A null or empty
    text has no words.  Items without words are never found; passages of items without an
    id count, but no id is listed.  Items are searched for block by block; the documents are
    stored with what was found before the next block is fetched, so only one block is in
    memory.  A column of the name ``result`` is replaced.
    """
    hits, stored = F.lit(None).cast(HITS), f"hits_{uuid.uuid4().hex}"
    for texts, ids, more in _item_blocks(items, item_id, item_text):
        hits = _searcher(texts, ids, window)(F.col(text), hits)
        if more:
            docs = docs.withColumn(stored, hits).checkpoint()
            hits = F.col(stored)
    return docs.withColumn(result, hits).drop(stored)


def contamination(hits: str = "benchmark_hits", least_share: float = 0.05) -> dict[str, Column]:
    """Columns that judge a document by its passages: n_words, n_hit (words inside any
    passage), n_items, and contaminated (any hit, and at least ``least_share`` of the words)."""
    spans = F.col(f"{hits}.spans")
    n_words = F.col(f"{hits}.n_words")
    n_hit = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                        F.lit(0).cast("bigint"), lambda total, x: total + x)
    return {"n_words": n_words, "n_hit": n_hit, "n_items": F.size(f"{hits}.items").cast("bigint"),
            "contaminated": (n_hit > 0) & (n_hit >= F.lit(least_share) * n_words)}
