"""Run settings, word matching, windows and rankings on a small made-up feed."""

import datetime as dt
import random
from collections import Counter

import pytest

from feedlens.functions.settings import parse_run_settings, valid_runs
from feedlens.operators import terms, tracking, volume

RUNS = "run_id bigint, keyword string, batch_interval string, window_time string, " \
       "process_times string, started_at timestamp, languages string"
POSTS = "post_id bigint, ts timestamp, received_at timestamp, user_id bigint, " \
        "user_name string, lang string, text string"
DAY = dt.datetime(2024, 1, 1)


def _t(sec):
    return DAY + dt.timedelta(seconds=sec)


@pytest.fixture
def feed(spark):
    rows = [
        (1, _t(5), _t(6), 1, "Ann", "en", "Love #Game #Fun!"),
        (2, _t(30), _t(31), 2, "Bo", "en", "game is fun #fun #win"),
        (3, _t(59), _t(60), 1, "Ann", "en", "GAME over #lose"),
        (4, _t(60), _t(61), 1, "Ann", "en", "#game #win #win"),
        (5, _t(70), _t(71), 3, "Cy", "fr", "game #fun"),
        (6, _t(80), _t(81), 4, "Di", "en", "endgame #fun"),
        (7, _t(190), _t(191), 2, "Bo", "en", "game, none left #fun"),
        (7, _t(190), _t(999), 2, "Bo", "en", "game, none left #fun"),  # a repeated delivery
    ]
    return spark.createDataFrame(rows, POSTS)


def _runs(spark, window="60", slide="60", times="4"):
    return valid_runs(spark.createDataFrame(
        [(1, " #Game ", slide, window, times, DAY, "en")], RUNS))


def test_settings_problems(spark):
    rows = [(1, "a", "60", "60", "2", DAY, "en, fr,"), (2, "a", "sixty", "60", "2", DAY, "en"),
            (3, "a", "60", "90", "2", DAY, "en"), (4, " # ", "60", "60", "2", DAY, "en"),
            (5, "C++", " 60 ", "120", "3", DAY, "en")]
    got = {r.run_id: r for r in parse_run_settings(spark.createDataFrame(rows, RUNS)).collect()}
    assert got[1].problem is None and got[1].languages == ["en", "fr"]
    assert got[2].problem == "not_integer" and got[2].observe_to == DAY + dt.timedelta(seconds=120)
    assert got[3].problem == "slide_not_divisor"
    assert got[4].problem == "empty_word"
    assert got[5].word == "c++" and got[5].observe_to == DAY + dt.timedelta(seconds=360)


def test_whole_word_matching(spark):
    posts = spark.createDataFrame(
        [(1, "I love C++ a lot"), (2, "c++17 rocks"), (3, "#c++!"), (4, "abc++"), (5, None),
         (6, "word's here"), (7, "endword"), (8, "word_x"), (9, "word17"), (10, "(WORD)")],
        "post_id bigint, text string")
    runs = valid_runs(spark.createDataFrame(
        [(1, "C++", "60", "60", "1", DAY, "en"), (2, "#word", "60", "60", "1", DAY, "en")], RUNS))
    got = sorted(tuple(r) for r in tracking.filter_tracked(posts, runs).collect())
    assert got == [(1, 1), (1, 3), (2, 6), (2, 10)]


def test_windows_and_authors(spark, feed):
    rp = tracking.run_posts(feed, _runs(spark))
    assert rp.count() == 5
    got = {(r.window_start.minute, r.posts, r.authors)
           for r in volume.window_volume(rp).collect()}
    assert got == {(0, 3, 2), (1, 1, 1), (3, 1, 1)}
    tl = [r.n for r in volume.volume_timeline(rp, _runs(spark)).orderBy("window_start").collect()]
    assert tl == [3, 1, 0, 1]
    tot = volume.total_authors(rp, _runs(spark)).first()
    assert (tot.author_windows, tot.distinct_authors) == (4, 2)


def test_related_terms(spark, feed):
    runs = _runs(spark)
    rp = tracking.run_posts(feed, runs)
    stop = spark.createDataFrame([("is",), ("over",)], "word string")
    kw = terms.window_top(terms.term_counts(terms.run_keyword_tokens(rp, stop)))
    ht = terms.window_top(terms.term_counts(terms.run_hashtag_tokens(rp)))
    ranks = terms.tag_kind(kw, "keyword").unionByName(terms.tag_kind(ht, "hashtag"))
    merged = terms.merge_term_counts(terms.exclude_tracked_term(ranks, runs))
    hashtags = [(r.hashtag, r["count"]) for r in
                terms.related_terms(merged, "hashtag", "hashtag").orderBy("rank").collect()]
    assert hashtags == [("#fun", 3), ("#win", 3), ("#lose", 1)]
    keywords = [(r.keyword, r["count"]) for r in
                terms.related_terms(merged, "keyword", "keyword").orderBy("rank").collect()]
    assert keywords == [("fun", 4), ("win", 3), ("left", 1), ("lose", 1), ("love", 1), ("none", 1)]
    ht1 = terms.window_top(terms.term_counts(terms.run_hashtag_tokens(rp)), 1)
    merged1 = terms.merge_term_counts(terms.exclude_tracked_term(terms.tag_kind(ht1, "hashtag"), runs))
    assert [(r.hashtag, r["count"]) for r in
            terms.related_terms(merged1, "hashtag", "hashtag").orderBy("rank").collect()] == \
        [("#fun", 3), ("#win", 2)]


def test_running_leaderboard_ends_at_related(spark, feed):
    runs = _runs(spark)
    rp = tracking.run_posts(feed, runs)
    ht = terms.window_top(terms.term_counts(terms.run_hashtag_tokens(rp)))
    excl = terms.exclude_tracked_term(terms.tag_kind(ht, "hashtag"), runs)
    board = terms.running_related(excl, runs)
    last = [(r.hashtag, r["count"]) for r in board.where("step = 3").orderBy("rank").collect()]
    assert last == [("#fun", 3), ("#win", 3), ("#lose", 1)]
    assert board.where("step = 2").count() == 3  # an empty window repeats the board


def test_running_leaderboard_equals_adding_up(spark):
    pick, lengths = random.Random(2), {1: 37, 2: 1, 3: 64}
    counts = [(run, step, f"#{tag}", pick.randint(1, 5)) for run, steps in lengths.items()
              for step in range(steps) for tag in range(40) if pick.random() < 0.1]
    want = set()
    for run, steps in lengths.items():
        totals = Counter()
        for step in range(steps):
            for _, _, tag, n in (c for c in counts if c[:2] == (run, step)):
                totals[tag] += n
            best = sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:9]
            want |= {(run, step, rank, *x) for rank, x in enumerate(best, 1)}
    windows = spark.createDataFrame(counts, "run_id bigint, step bigint, term string, n bigint").selectExpr(
        "run_id", "timestamp_seconds(60 * step) AS window_start", "term", "n")
    runs = spark.createDataFrame([(r, 0, 60_000_000, n) for r, n in lengths.items()],
                                 "run_id bigint, from_us bigint, window_us bigint, windows bigint")
    assert {tuple(r) for r in terms.running_related(windows, runs).collect()} == want
