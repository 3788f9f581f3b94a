"""Repost trees against following every post by itself."""

import random
from collections import Counter

from feedlens.operators.reposts import repost_trees


def _trace(parents):
    """What repost_trees returns, found step by step."""
    parents = dict(parents)
    for post in list(parents):
        seen = []
        while post is not None and post not in seen:
            seen.append(post)
            post = parents.get(post)
        if post is not None:  # seen ends in a circle that starts at post
            parents[min(seen[seen.index(post):])] = None
    rows = {}
    for post in parents:
        root, depth = post, 0
        while parents.get(root) is not None:
            root, depth = parents[root], depth + 1
        rows[post] = (parents[post], root, depth)
    size = Counter(root for _, root, _ in rows.values())
    return {post: (*row, size[row[1]]) for post, row in rows.items()}


def _compare(spark, parents):
    got = repost_trees(spark.createDataFrame(list(parents.items()), "post_id long, parent_id long")).collect()
    assert len(got) == len(parents)
    assert {r.post_id: (r.parent_id, r.root_id, r.depth, r.tree_posts) for r in got} == _trace(parents)


def test_chains_circles_and_missing_parents(spark):
    chain = {i: i + 1 for i in range(100, 170)} | {170: None}
    circles = {1: 1, 2: 1, 3: 4, 4: 5, 5: 3, 6: 4, 7: 6, 8: 7, 20: 21, 21: 20}
    missing = {30: 999, 31: 30, 32: 999, 40: None}
    _compare(spark, chain | circles | missing)


def test_random_reposts(spark):
    rnd = random.Random(8)
    _compare(spark, {i: rnd.choice([None, rnd.randrange(330), rnd.randrange(20)]) for i in range(300)})


def test_no_reposts(spark):
    _compare(spark, {1: None, 2: None})
    assert repost_trees(spark.createDataFrame([], "post_id long, parent_id long")).count() == 0
