"""Related phrases and trending hashtags against plain computations.  All posts are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from feedlens.operators.phrases import related_phrases
from feedlens.operators.trends import trending_hashtags

T0 = dt.datetime(2026, 3, 2)


def test_phrases(spark):
    rnd = random.Random(3)
    words = ["new", "york", "the", "sky", "blue", "Is", "old"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(0, 6)) + rnd.choice([[], ["new", "york"]])) for _ in range(200)]
    texts += ["new  york https://x.y/1", "NEW york https://x.y/2", ""]
    got = related_phrases(spark.createDataFrame([(1, t) for t in texts], "run_id long, text string"),
                          spark.createDataFrame([("the",), ("The",)], "word string")).orderBy("rank").collect()

    distinct = {" ".join(w for w in t.lower().split() if not w.startswith("https://")) for t in texts}
    pairs = Counter(p for t in distinct for p in set(zip(t.split(), t.split()[1:])))
    first, second, n = Counter(), Counter(), sum(pairs.values())
    for (a, b), k in pairs.items():
        first[a] += k
        second[b] += k
    scored = []
    for (a, b), k in pairs.items():
        r, c = first[a], second[b]
        cells = [(k, r, c), (r - k, r, n - c), (c - k, n - r, c), (n - r - c + k, n - r, n - c)]
        ratio = 2 * sum(x * math.log(x * n / (row * column)) for x, row, column in cells if x)
        if "the" not in (a, b) and k > 1 and k * n > r * c:
            scored.append((-round(ratio, 6), f"{a} {b}", k))
    want = sorted(scored)[:9]
    assert [(r.phrase, r.texts) for r in got] == [(phrase, k) for _, phrase, k in want]
    assert [r.llr for r in got] == pytest.approx([-s for s, _, _ in want], abs=2e-6)
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1)) and got[0].phrase == "new york"


def test_trends(spark):
    rnd = random.Random(4)
    tags = ["#a", "#B", "#b", "#c", "#d", "x"]
    posts = [(i, T0 + dt.timedelta(hours=rnd.choice([*range(30), 70, 71]), minutes=rnd.randrange(60)), rnd.randrange(12),
              " ".join(rnd.choices(tags, k=2))) for i in range(600)] + [(900, None, 1, "#a"), (901, T0, 1, None)]
    got = trending_hashtags(spark.createDataFrame(posts, "post_id long, ts timestamp, user_id long, text string"), k=2).collect()

    everyone, holders = defaultdict(set), defaultdict(set)
    for _, ts, user, text in posts:
        if ts and text:
            hour = int((ts - T0).total_seconds() // 3600)
            everyone[hour].add(user)
            for tag in text.lower().split():
                if tag.startswith("#"):
                    holders[tag, hour].add(user)
    want = {}
    for hour in everyone:
        before = range(hour - 24, hour)
        base, scored = sum(len(everyone.get(h, ())) for h in before), []
        for tag, h in list(holders):
            if h == hour and base:
                usual = sum(len(holders.get((tag, b), ())) for b in before) * len(everyone[hour]) / base
                score = round((len(holders[tag, h]) - usual) / math.sqrt(usual + 1), 6)
                if score > 0:
                    scored.append((-score, tag, len(holders[tag, h]), usual))
        for rank, (score, tag, authors, usual) in enumerate(sorted(scored)[:2], 1):
            want[T0 + dt.timedelta(hours=hour), rank] = (tag, authors, pytest.approx(usual), pytest.approx(-score))
    assert {(r.hour_start, r["rank"]): (r.hashtag, r.authors, r.expected, r.score) for r in got} == want and len(want) > 20
