"""Author sessions are the same for any order of posts and any stops.  All posts are made up for the tests."""

import datetime as dt
import random
import tempfile

import pytest

from feedlens import jobs
from feedlens.sources.tables import FEED_POSTS, TRACKING_RUNS, stream_table
from feedlens.streaming import changes

T0 = dt.datetime(2026, 3, 2, 12)
at = lambda minute: T0 + dt.timedelta(minutes=minute)


def _post(number, minute, user, received=None, text="sky"):
    return number, at(minute), at(minute if received is None else received), user, "ann", "en", text


POSTS = [
    _post(1, 0, 7), _post(2, 30, 7), _post(3, 60.5, 7),            # half an hour goes on, more does not
    _post(4, 0, 8), _post(5, 50, 8), _post(6, 25, 8, 900),         # a late post joins two sessions
    _post(7, 5, 9, 6), _post(7, 5, 10, 5), _post(8, 5, 11, text="sea"),  # the earlier delivery names the author
    _post(9, 0, 12), _post(9, 0, 12, 3), _post(10, 0, 12)]
WANT = {(7, at(0), at(30), 2), (7, at(60.5), at(60.5), 1), (8, at(0), at(50), 3), (10, at(5), at(5), 1), (12, at(0), at(0), 2)}


@pytest.mark.parametrize("seed", [0, 1])
def test_sessions(spark, seed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "sky", "600", "600", "30", T0, "en")], TRACKING_RUNS).write.parquet(
        f"{folder}/tracking_runs.parquet")
    order = random.Random(seed).sample(POSTS, len(POSTS)) if seed else POSTS
    for part in (order[:5], order[5:]):
        spark.createDataFrame(part, FEED_POSTS).coalesce(1).write.mode("append").parquet(f"{folder}/feed_posts.parquet")
        found = jobs.author_sessions(spark, folder)
    rows = [(r.user_id, r.session_start, r.session_end, r.posts) for r in found.collect()]
    assert set(rows) == WANT and len(rows) == len(WANT)


def test_posts_are_followed_without_python(spark):
    """Python, called for each post, takes minutes for what Spark itself does in seconds."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(POSTS, FEED_POSTS).write.parquet(f"{folder}/feed_posts.parquet")
    stream = changes.post_changes(changes.post_events(stream_table(spark, folder, "feed_posts")))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan
