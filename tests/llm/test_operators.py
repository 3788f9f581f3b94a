"""Operators for training text against brute force, exact round trips and odd rows.

All texts, conversations and pages here are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm import (bpe, chat_format, decontamination, language_id, near_duplicates, packing, quality,
                          token_attribution, top_k, toxicity, warc)

WORDS = ["alpha", "beta", "gamma", "delta", "été", "漢字", "x1", "don't", "end."]


def _text(n, seed):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(5000)], k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, "one two three"), (2, None), (3, ""), (4, "  \n\n "), (5, "12 34"), (6, _text(30_000, 1)), (6, "six"),
            (None, "no id"), (8, "one two three")]
    return spark.createDataFrame([(i, t, "en", 0) for i, t in rows], "doc_id bigint, text string, lang string, score int")


def test_encoder_equals_tokenizer():
    parts = [*WORDS, " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", "\x1c", "\x00", "<|endoftext|>", "🙂", "à"]
    texts = ["".join(random.Random(i).choices(parts, k=i % 13)) for i in range(3000)]
    path = bpe.default_vocabulary()
    import pyarrow as pa
    whole = Tokenizer.from_file(path)
    for text, ids in zip(texts, bpe.encoder(path).encode_column(pa.array(texts))):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_near_duplicates(spark, odd_docs):
    base = _text(200, 2).split()
    near = " ".join([*base[:100], "changed", *base[101:]])
    rows = [(11, " ".join(base)), (12, near), (13, " ".join(base).upper()), (14, _text(200, 3)), (15, " ".join(base[:60]))]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = [(r["doc_id"], r["class_id"]) for r in near_duplicates.near_duplicates(docs).collect()]
    assert len(got) == 14
    assert {(11, 11), (12, 11), (13, 11), (14, 14), (15, 15), (1, 1), (8, 1), (2, 2), (3, 3), (4, 4), (None, None)} <= set(got)


def test_near_duplicates_among_pages_of_one_template(spark):
    """Pages 2i and 2i + 1 also share the first words after the template; that alone makes them near copies."""
    rows = [(i, f"{_text(1000, 1)} {_text(10, 1000 + i // 2)} {_text(32, 2000 + i)}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(120)}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_quality_rules_separate_shouting(spark, odd_docs):
    rows = [(i, _text(40, i) if i % 2 else _text(40, i).upper() + "!!", i % 2) for i in range(200)]
    model = quality.train_quality_model(spark.createDataFrame(rows, "doc_id bigint, text string, quality int"))
    fresh = spark.createDataFrame([(1, _text(50, 999)), (0, _text(50, 998).upper() + "!!")], "good int, text string")
    assert all((r["score"] > 0.5) == bool(r["good"]) for r in quality.score_quality(fresh, model).collect())
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd_docs, model).collect())


def test_toxicity_finds_marked_words(spark, odd_docs):
    rows = [(i, _text(40, i) + (" grobnikly" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    fresh = spark.createDataFrame([(1, _text(50, 999) + " GROBNIK"), (0, _text(50, 998))], "toxic int, text string")
    assert all((r["score"] > 0.5) == bool(r["toxic"]) for r in toxicity.score_toxicity(fresh, model).collect())
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd_docs, model).collect())


def test_languages(spark, odd_docs):
    rows = [(i, " ".join(random.Random(i).choices(["the", "and", "thing", "which"] if i % 2 else ["der", "und", "nicht", "schon"], k=20)),
             "en" if i % 2 else "de") for i in range(100)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    fresh = spark.createDataFrame([("en", "the things"), ("de", "schonst"), ("und", "12 !"), ("und", None), ("und", "")],
                                  "want string, text string")
    assert all(r["language"]["lang_pred"] == r["want"] for r in language_id.predict_language(fresh, model).collect())
    assert language_id.predict_language(odd_docs, model).count() == 9


def test_section_tokens_add_up(spark, odd_docs):
    got = token_attribution.section_tokens(odd_docs).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    whole = Tokenizer.from_file(bpe.default_vocabulary())
    want = {}
    for r in odd_docs.where("text is not null").collect():
        want[r["doc_id"]] = want.get(r["doc_id"], 0) + len(whole.encode(r["text"], add_special_tokens=False).ids)
    assert {r["doc_id"]: r["n"] for r in got} == want


def test_crossing_tokens_go_to_the_larger_part():
    start, end = np.array([0, 2, 5]), np.array([2, 5, 7])
    assert token_attribution.count_by_section(start, end, np.array([0, 3, 6])).tolist() == [1, 2, 0]


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    draw, capacity = random.Random(seed), 64
    counts = {n: draw.randint(0, 50) for n in draw.sample(range(1, 65), draw.choice([1, 5, 64]))}
    used, ranks = {}, {}
    for length, rank, count, sequence, offset in packing.plan_sequences(counts, capacity, groups=8):
        for i in range(count):
            used.setdefault(sequence + i, []).append((offset, length))
            ranks.setdefault(length, []).append(rank + i)
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(n * c for n, c in counts.items())
    assert len(used) <= 1.25 * total / capacity + 2 or min((n for n in counts if counts[n]), default=64) > capacity // 3


def test_packing_odd_documents(spark, odd_docs):
    rows = packing.pack(packing.token_pieces(odd_docs)).collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3, 4, 5, 6, 8, None}
    assert all(r["offset"] + r["length"] <= 1024 for r in rows)


def test_chat_round_trip(spark):
    hard = ["\\### a: b </turn>\n", "", "\\s\\h", "###</turn>", "x\\"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant", "a: b", None, "assistant"], hard))]
    rows += [(2, 0, "user", "hi"), (2, 1, "assistant", None), (3, None, "user", "x")]
    made = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r["conv_id"]: r for r in made.select("conv_id", "valid", chat_format.learned_text().alias("learned"),
                                                chat_format.read_turns(chat_format.formatted_text()).alias("turns")).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [(r or "", t) for _, _, r, t in rows[:5]]
    assert got[1]["learned"] == "x\\" and {k: r["valid"] for k, r in got.items()} == {1: False, 2: True, 3: False}


def test_archives_round_trip(spark, tmp_path):
    long = "é\r\n0\r\n\r\nWARC/1.1\r\n" * 5000
    pages = [(1, "http://a.example/ b", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"file://{tmp_path}/a", segment_chars=7000)
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert len(got) == 5 and all(r["whole"] for r in got.values())
    assert bytes(got["<urn:page:1>"]["payload"]).decode() == long
    assert got["<urn:page:2>"]["refers_to"] == "<urn:page:1>" and got["<urn:page:2>"]["record_type"] == "revisit"
    assert bytes(got["<urn:page:3>"]["payload"]) == b"" and bytes(got["<urn:page:5>"]["payload"]) == b"short"


def test_cut_off_chunks_are_not_whole():
    assert warc.decode_http(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nab") == (b"ab", False)


def test_benchmark_windows_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)  # several blocks of items
    draw = random.Random(4)
    items = [(i, " ".join(draw.choices("abc", k=n))) for i, n in enumerate([1, 2, 5, 9, 20])] + [(9, None), (10, "!"), (None, "q r")]
    docs = [(i, " ".join(draw.choices("abcd", k=n))) for i, n in enumerate([0, 1, 3, 40, 700])] + [(7, None), (8, "Q-r")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"), window=4)
    judged = decontamination.contamination()
    for row in found.select("text", "benchmark_hits", judged["n_hit"].alias("n_hit")).collect():
        words, hit, ids = (row["text"] or "").lower().replace("-", " ").split(), set(), set()
        for i, text in items:
            own = [w for w in (text or "").split() if w != "!"]
            for a in range(len(own) - min(4, len(own)) + 1 if own else 0):
                window = own[a:a + 4]
                for b in range(len(words) - len(window) + 1):
                    if words[b:b + len(window)] == window:
                        hit |= set(range(b, b + len(window)))
                        ids |= {str(i)} - {"None"}
        assert (row["benchmark_hits"]["n_words"], row["n_hit"], row["benchmark_hits"]["items"]) == (len(words), len(hit), sorted(ids))


def test_top_k_against_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.integers(-4, 5, (400, 6)))] + [(900, None), (901, [1, None]), (902, [3])]
    rows = spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")
    got = top_k.exact_top_k(rows.where("vec_id % 50 = 0 or vec_id = 902"), rows, 5).collect()
    whole = {i: np.array((v + [0] * 6)[:6]) for i, v in vectors if v and None not in v}
    for q in [*range(0, 400, 50), 902]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(best)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_block_of_queries_is_in_memory(spark, monkeypatch):
    rows = spark.createDataFrame([(i, [i % 7, i % 5]) for i in range(40)], "vec_id bigint, vector array<bigint>")
    want = sorted(top_k.exact_top_k(rows, rows, 3).collect())
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 9)
    found = top_k.exact_top_k(rows, rows, 3)
    assert "MapInArrow" not in _plan(found)
    assert sorted(found.collect()) == want


def test_one_block_of_benchmark_items_is_in_memory(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "x")], "doc_id int, text string")
    items = spark.createDataFrame(list(enumerate(["a b c d e f", "c d e f g h", "x", "q r s t u v"])), "item_id int, text string")
    found = decontamination.find_benchmark_passages(docs, items, window=4)
    assert _plan(found).count("search(") == 1
    assert found.columns == ["doc_id", "text", "benchmark_hits"]
    assert {r["doc_id"]: r["benchmark_hits"]["items"] for r in found.collect()} == {1: ["0", "1"], 2: ["2"]}
