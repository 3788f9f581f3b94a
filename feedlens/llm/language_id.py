"""Predicts the language of texts, word first.

A known word counts by how frequent it is in each language.  An unseen word falls back to
its character n-grams: the longest that are known, else shorter ones, down to single
characters.  N-grams are taken over UTF-8 bytes inside a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample
from .text_arrays import Slice, ngrams, slices, words

TRAINING_ROWS = 20_000
LONGEST_NGRAM = 5
SLOT_BITS = 18
#: A word is known if the sample has it so often.
LEAST_WORD_COUNT = 3
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies by language: of known words, and of n-grams in slots by their hash."""

    def __init__(self, languages: list[str], words: np.ndarray, word_counts: np.ndarray,
                 ngram_counts: dict[int, np.ndarray]):
        """words: sorted fingerprints; counts: a row for each word or slot, a column for each language."""
        self.languages, self.words = languages, words
        self.word_logs = self._logs(word_counts)
        self.ngram_logs = {size: self._logs(n) for size, n in ngram_counts.items()}
        self.ngram_known = {size: n.any(axis=1) for size, n in ngram_counts.items()}

    @staticmethod
    def _logs(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.1) / (counts + 0.1).sum(axis=0)).astype(np.float32)

    def scores(self, part: Slice) -> np.ndarray:
        """Log likelihood of each language, up to a constant, for each text of a slice."""
        found = words(part)
        place = np.minimum(np.searchsorted(self.words, found.hash), max(0, len(self.words) - 1))
        seen = self.words[place] == found.hash if len(self.words) else np.zeros(len(place), bool)
        by_word = np.zeros((len(place), len(self.languages)), np.float32)
        by_word[seen] = self.word_logs[place[seen]]
        open_words = np.flatnonzero(~seen)
        for size in range(LONGEST_NGRAM, 0, -1):
            word, gram = word_ngrams(part, found.start[open_words], found.end[open_words], size)
            usable = self.ngram_known[size][gram]
            word, gram = word[usable], gram[usable]
            n = np.bincount(word, minlength=len(open_words))
            for i in range(len(self.languages)):
                total = np.bincount(word, self.ngram_logs[size][gram, i], len(open_words))
                by_word[open_words, i] = total / np.maximum(n, 1)
            open_words = open_words[n == 0]
        n_texts = len(part.bounds) - 1
        return np.column_stack([np.bincount(found.text, by_word[:, i], n_texts)
                                for i in range(len(self.languages))])


def word_ngrams(part: Slice, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word and slot of each n-gram inside some words of a slice."""
    counts = np.maximum(end - start - size + 1, 0)
    word = np.repeat(np.arange(len(start)), counts)
    place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + start[word]
    if not len(word):
        return word, word
    return word, (ngrams(part, size)[place] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the words (size 0, by fingerprint) and n-grams (by slot) of texts by language."""
    ngram_counts: dict[tuple[int, str], np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for part in slices(batch.column(0)):
            found = words(part)
            own = languages[part.row + found.text]
            for language in set(own):
                mine = own == language
                yield _counted(0, language, *np.unique(found.hash[mine], return_counts=True))
                for size in range(1, LONGEST_NGRAM + 1):
                    _, slot = word_ngrams(part, found.start[mine], found.end[mine], size)
                    n = np.bincount(slot, minlength=1 << SLOT_BITS)
                    ngram_counts[size, language] = ngram_counts.get((size, language), 0) + n
    for (size, language), n in ngram_counts.items():
        yield _counted(size, language, np.flatnonzero(n), n[n > 0])


def _counted(size: int, language: str, term: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "size": pa.array(np.full(len(term), size, np.int32)), "term": pa.array(term.astype(np.int64)),
        "language": pa.array([language] * len(term), pa.string()), "n": pa.array(n.astype(np.int64))})


def train_language_model(docs: DataFrame, text: str = "text", language: str = "lang",
                         key: str = "doc_id", most: int = TRAINING_ROWS) -> LanguageModel:
    """Learns from a sample of about ``most`` documents that have a language."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    terms = (bounded_sample(labelled, key, most).select(text, language)
             .mapInArrow(_count_terms, "size int, term bigint, language string, n bigint")
             .groupBy("size", "term", "language").agg(F.sum("n").alias("n")))
    by_language = terms.groupBy("size", "term").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("counts"))
    counted = (by_language.where((F.col("size") > 0) | (F.col("n") >= LEAST_WORD_COUNT))
               .select("size", "term", F.explode("counts").alias("language", "n")).toArrow())
    languages = sorted(set(counted["language"].to_pylist()))
    size, term, n = (counted[c].to_numpy() for c in ("size", "term", "n"))
    column = np.array([languages.index(x) for x in counted["language"].to_pylist()], np.int64)
    known, place = np.unique(term[size == 0].view(np.uint64), return_inverse=True)
    word_counts = np.zeros((len(known), len(languages)), np.float32)
    word_counts[place, column[size == 0]] = n[size == 0]
    ngram_counts = {}
    for length in range(1, LONGEST_NGRAM + 1):
        ngram_counts[length] = np.zeros((1 << SLOT_BITS, len(languages)), np.float32)
        ngram_counts[length][term[size == length], column[size == length]] = n[size == length]
    return LanguageModel(languages, known, word_counts, ngram_counts)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                     result: str = "language") -> DataFrame:
    """Adds a struct column ``result``: lang_pred, and score, its probability from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model has learned no language.  Of equally likely languages the first by name is taken.
    A column of the name ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        best, score = [], []
        for part in slices(column) if shared.value.languages else ():
            likely = shared.value.scores(part)
            chance = np.exp(likely - likely.max(axis=1, keepdims=True))
            best.append(chance.argmax(axis=1))
            score.append(1 / chance.sum(axis=1))
        if not best:
            return pa.array([(UNKNOWN, 0.0)] * len(column), pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(result, predict(F.col(text))).withColumn(
        result, F.when(has_letter, F.col(result)).otherwise(unknown))
