"""Near-duplicate groups against a comparison of all pairs.  All texts are made up."""

import math
import random
from collections import Counter

from feedlens.llm import near_duplicates


def _shingles(text):
    parts = text.split()
    return Counter(tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4)))


def test_equals_comparison_of_all_pairs(spark):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(30):
        base = draw.choices(words, k=draw.randint(60, 300))
        for _ in range(draw.randint(1, 7)):
            copy = list(base)
            for _ in range(draw.randint(0, len(base) // 40)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), " ".join(copy)))
    sets = [_shingles(text) for _, text in rows]
    texts = {text: _shingles(text) for _, text in rows}.values()
    weight = {x: 1 + math.log(len(texts) / n) / 2 for x, n in Counter(x for own in texts for x in own).items()}
    total = lambda found: sum(n * weight[x] for x, n in found.items())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if total(sets[i] & sets[j]) >= 0.8 * total(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) > 30


def test_text_that_several_pages_share_weighs_less_than_their_own(spark):
    """A tenth and less of the texts share a passage; a text that is stored often still counts once."""
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    passage, copied = text(400), text(200).split()
    edited = [f"new{i}" if i in (50, 100, 150) else word for i, word in enumerate(copied)]
    texts = [f"{passage} {text(40)}" for _ in range(10)] + [text(30) for _ in range(200)]
    texts += [" ".join(copied)] * 100 + [" ".join(edited)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: min(i, 210) for i in range(311)}
