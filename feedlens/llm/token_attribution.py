"""Counts the tokens of each section of a document, as the whole document is tokenized.

Tokenizing sections on their own would give other tokens at their edges.  Here a document
is encoded once, and each token is counted for the section that its characters lie in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import default_vocabulary, encoder


@F.arrow_udf(T.ArrayType(T.LongType()))
def line_starts(column: pa.Array) -> pa.Array:
    """The first character of each line; a line ends with its newline.  A null text has no lines."""
    found = []
    for text in column.to_pylist():
        lines = (text or "").split("\n")
        ends = np.cumsum([len(line) + 1 for line in lines])
        found.append(None if text is None else [0, *ends[:-1].tolist()])
    return pa.array(found, pa.list_(pa.int64()))


def token_spans(ids: np.ndarray, token_bytes: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First character, and character after the last, of each token.

    A token that holds only a part of a character spans the whole of it.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    leads = (data & 0xC0) != 0x80
    upto = np.r_[0, np.cumsum(leads)]
    ends = np.cumsum(token_bytes[ids])
    begins = ends - token_bytes[ids]
    return upto[begins] - ~leads[begins], upto[ends]


def count_by_section(start: np.ndarray, end: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens of each section.

    A token that crosses a boundary counts for the section with most of its characters, and
    of equals for the first.  Characters before the first section belong to none.
    """
    first = np.searchsorted(sections, start, "right") - 1
    last = np.searchsorted(sections, end - 1, "right") - 1
    for i in np.flatnonzero(first != last):
        own = np.arange(first[i], last[i] + 1)
        edges = np.clip(np.r_[np.where(own < 0, 0, sections[own]), end[i]], start[i], end[i])
        first[i] = own[np.argmax(np.diff(edges))]
    return np.bincount(first[first >= 0], minlength=len(sections))


def section_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", starts: str | None = None,
                   vocabulary: str | None = None) -> DataFrame:
    """One row per section: ``key``, section (from 0), start_char and n_tokens.

    starts: a column with the first character of each section, in ascending order; if
    missing, sections are lines.  vocabulary: the tokenizer's file, at the same path on all
    executors.  An empty text is one section without tokens; a null text, or one without
    sections, gives no row.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("array<bigint>")
    def count(column: pa.Array, sections: pa.Array) -> pa.Array:
        bpe, found = encoder(path), []
        for text, ids, own in zip(column, bpe.encode_column(column), sections):
            text, own = text.as_py(), own.as_py()
            if text is None or own is None:
                found.append(None)
                continue
            spans = token_spans(ids, bpe.token_bytes, text) if len(ids) else (np.zeros(0, int),) * 2
            found.append(count_by_section(*spans, np.array(own, np.int64)))
        return pa.array(found, pa.list_(pa.int64()))

    rows = docs.select(F.col(key), F.col(text).alias("_text"),
                       (F.col(starts).cast("array<bigint>") if starts else line_starts(F.col(text))).alias("_starts"))
    counted = rows.select(key, "_starts", count("_text", "_starts").alias("_tokens"))
    return counted.select(key, F.posexplode(F.arrays_zip("_starts", "_tokens")).alias("section", "_found")).select(
        key, "section", F.col("_found._starts").alias("start_char"), F.col("_found._tokens").alias("n_tokens"))
