"""Bursts in a run's volume against trying every division of short runs."""

import datetime as dt
import itertools
import math
import random

from feedlens.operators.bursts import volume_bursts

START = dt.datetime(2026, 3, 2)


def _cheapest(posts):
    """All bursts (first, last) of the cheapest division, found by trying them all."""
    mean, best = sum(posts) / len(posts), None
    for states in itertools.product([0, 1], repeat=len(posts)):
        opened = [i for i, s in enumerate(states) if s and not (i and states[i - 1])]
        cost = sum(mean - n * math.log(2) for n, s in zip(posts, states) if s) + len(opened) * math.log(len(posts))
        if best is None or (cost, sum(states)) < best[0]:
            ends = [i for i, s in enumerate(states) if s and not (i + 1 < len(states) and states[i + 1])]
            best = (cost, sum(states)), list(zip(opened, ends))
    return best[1]


def test_bursts_are_the_cheapest_division(spark):
    rnd = random.Random(5)
    runs = [[0, 9, 0, 8, 0, 0, 0, 0, 0, 1], [3], [0, 0, 0, 7], [2, 2, 2, 2]]
    for _ in range(60):
        quiet = rnd.choice([0, 0, 1, 3])
        posts = [rnd.choice([0, quiet, quiet, quiet, 4, 9, 14]) for _ in range(rnd.randint(1, 11))]
        runs.append([*posts, 1])
    start = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    rows = [(run, start, 60_000_000, i, n) for run, posts in enumerate(runs) for i, n in enumerate(posts) if n]
    got = volume_bursts(spark.createDataFrame(
        rows, "run_id long, from_us long, window_us long, window_index long, posts long")).collect()
    minute = lambda m: START + dt.timedelta(minutes=m)
    want = {(run, minute(a), minute(b + 1), sum(posts[a:b + 1])) for run, posts in enumerate(runs) for a, b in _cheapest(posts)}
    assert {(r.run_id, r.burst_start, r.burst_end, r.posts) for r in got} == want
    assert len(got) == len(want) > 20
    for r in got:
        length = (r.burst_end - r.burst_start).seconds / 60
        mean = sum(runs[r.run_id]) / len(runs[r.run_id])
        assert math.isclose(r.weight, r.posts * math.log(2) - mean * length, abs_tol=1e-9)


def test_no_posts_no_bursts(spark):
    none = spark.createDataFrame([], "run_id long, from_us long, window_us long, window_index long, posts long")
    assert volume_bursts(none).count() == 0
