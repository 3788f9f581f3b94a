"""Byte-pair token ids of whole texts, fast on texts with repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from .text_arrays import Slice, distinct, gather_spans, slices, span_hashes

VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary's pre-tokenizer splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED_BYTES = 2 << 20
SLOT_BITS = 20

#: Bytes that can end, and begin, a character other than white space.
_ENDS_VISIBLE, _BEGINS_VISIBLE = np.ones((2, 256), bool)
_ENDS_VISIBLE[:33] = _BEGINS_VISIBLE[:33] = False
_ENDS_VISIBLE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
_BEGINS_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with the vocabulary in a tokenizer file (byte-level BPE).

    Control strings such as ``<|endoftext|>`` get their own id.  A space or newline between two
    characters that are not white space always begins a token.  Texts are cut there, and of
    equal parts in a slice only one is encoded.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.token_bytes[i] = len(token)

    def _ids(self, data: np.ndarray) -> np.ndarray:
        return self.encoding.encode_to_numpy(data.tobytes().decode(), allowed_special="all").astype(np.uint32)

    def encode_slice(self, part: Slice) -> list[np.ndarray]:
        """The ids of each text of a slice (as it is, not in lower case)."""
        data, bounds = part.data, part.bounds
        cuts = _safe_cuts(data)
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        start = distinct(np.r_[cuts, bounds[filled]])
        end = np.r_[start[1:], len(data)][:len(start)]
        # Next to others, these could make other tokens: first parts of texts, and those that end in white space.
        alone = ~_visible_end(data, end - 1)
        alone[np.searchsorted(start, bounds[filled])] = True
        alone = np.flatnonzero(alone)
        value = span_hashes(data, start, end)
        slot = (value >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        latest = np.zeros(1 << SLOT_BITS, np.int64)
        latest[slot] = np.arange(len(start))
        same = latest[slot]
        same = np.where((value[same] == value) & (end - start == end[same] - start[same]), same, np.arange(len(start)))
        same[alone] = alone
        chosen = np.zeros(len(start), bool)
        chosen[same] = True
        chosen[alone] = False
        chosen = np.flatnonzero(chosen)
        pieces = [self._ids(data[a:b]) for a, b in zip(start[alone], end[alone])]
        pieces.append(self._ids(gather_spans(data, start[chosen], end[chosen])))
        ids = np.concatenate(pieces)
        edges = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(
            np.r_[end[alone] - start[alone], end[chosen] - start[chosen]])) + 1
        begins, ends, order = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), np.r_[alone, chosen]
        begins[order], ends[order] = np.r_[0, edges[:-1]][:len(order)], edges
        begins, ends = begins[same], ends[same]
        upto = np.r_[0, np.cumsum(ends - begins)][np.searchsorted(start, bounds)]
        return np.split(gather_spans(ids, begins, ends), upto[1:-1])

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column; a null text is empty."""
        for part in slices(column, ENCODED_BYTES, lower=False):
            yield from self.encode_slice(part)


def _visible_end(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the characters that end at some bytes are surely not white space."""
    return _ENDS_VISIBLE[data[at]] | ((data[at - 1] == 0xC3) & (data[at] > 127) & (at > 0))


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Where a single space or newline stands between characters that are surely not white space."""
    at = np.flatnonzero((data[1:-1] == 32) | (data[1:-1] == 10)) + 1
    return at[_visible_end(data, at - 1) & _BEGINS_VISIBLE[data[at + 1]]]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one for each Python process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
