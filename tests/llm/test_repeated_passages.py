"""Repeated passages against a plain search for all runs of words.  All texts are made up."""

import functools
import random

import pytest

from feedlens.llm import repeated_passages, text_arrays


def _plain(rows, size):
    """Words that stay, from the documents' runs of words compared with each other."""
    starts = {}
    for key, text in rows:
        parts = (text or "").encode().split()
        for i in range(len(parts) - size + 1):
            if key is not None:
                starts.setdefault(tuple(parts[i:i + size]), set()).add(key)
    found = []
    for key, text in rows:
        parts = (text or "").encode().split()
        gone = set()
        for i in range(len(parts) - size + 1):
            if key is not None and min(starts[tuple(parts[i:i + size])]) < key:
                gone |= set(range(i, i + size))
        kept = b" ".join(p for i, p in enumerate(parts) if i not in gone).decode()
        found.append((key, len(parts), len(gone), kept))
    return found


@pytest.mark.parametrize("size", [6, 7, 50])
def test_equals_plain_search(spark, size):
    draw = random.Random(size)
    word = lambda: draw.choice(["a", "été", "漢字", "don't", "\x1c", "x y", *map(str, range(30))])
    shared = [[word() for _ in range(draw.randint(size - 1, 4 * size))] for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [p for _ in range(3) for p in (*[word() for _ in range(draw.randint(0, size))], *draw.choice(shared))]
        rows.append((i, draw.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(70, None), (71, ""), (72, " \n "), (None, rows[0][1]), (0, rows[5][1]), rows[7], (73, "same " * 200), (74, "same " * 99)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id bigint, text string, row int")
    got = repeated_passages.remove_repeats(docs.repartition(5), passage=size)
    assert got.columns == ["doc_id", "text", "row", "kept"]
    got = [(r["doc_id"], *r["kept"]) for r in got.collect()]
    assert sorted(got, key=repr) == sorted(_plain(rows, size), key=repr)


def test_copies_beyond_one_part(spark, monkeypatch):
    """A passage in most texts, with parts so small that buckets have to bring them together."""
    monkeypatch.setattr(repeated_passages, "PART_TEXTS", 3)
    monkeypatch.setattr(repeated_passages, "slices", functools.partial(text_arrays.slices, size=1))
    passage = " ".join(f"w{i}" for i in range(80))
    rows = [(i, f"{i} {passage} {i} {passage}" if i % 3 else " ".join(f"{i}-{j}" for j in range(60))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = {r["doc_id"]: r["kept"]["n_removed"] for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == {i: 160 if i % 3 and i > 1 else 0 for i in range(50)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeated_passages.remove_repeats(docs).count() == 0
