"""Traces reposts back to the posts that started them.

Only reposts that were themselves reposted are followed step by step; all others take the result of
their parent.  Following is done by pointer jumping: in every round a post takes over how far its
current target has come, so a chain of a million reposts needs twenty rounds.  A post that was
reposted very often makes a hot join key on one side only, which Spark splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _jump(moving: DataFrame, among: DataFrame) -> DataFrame:
    """Each post moves on to the target of its target; ``ended`` once that is no repost to follow."""
    ahead = among.select(F.col("post_id").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"),
                         F.col("lowest").alias("low"), F.col("ended").alias("stops"))
    return moving.join(ahead, "target", "left").select(
        "post_id", F.coalesce("next", "target").alias("target"),
        (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.least("lowest", "low").alias("lowest"),
        F.coalesce("stops", F.lit(True)).alias("ended"))


def _follow(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follows links (post_id, parent_id) to their ends.

    Returns (post_id, target, steps, ...) of those that end, and of those that run in a circle."""
    state = links.select("post_id", F.col("parent_id").alias("target"), F.lit(1).cast("bigint").alias("steps"),
                         F.col("post_id").alias("lowest"), F.lit(False).alias("ended")).checkpoint()
    left = state.count()
    while left:
        moved = _jump(state.where("NOT ended"), state)
        state = state.where("ended").unionByName(moved).checkpoint()
        before, left = left, state.where("NOT ended").count()
        # As long as a chain with an end is being followed, some post on it arrives in every round.
        if left == before:
            break
    return state.where("ended"), state.where("NOT ended")


def _smallest_of_circles(circling: DataFrame) -> DataFrame:
    """The smallest post_id of each circle, given posts in circles or leading into one."""
    posts, steps = circling.count(), circling.agg(F.min("steps")).first()[0]
    while steps < posts:
        circling = _jump(circling, circling).checkpoint()
        steps *= 2
    # After that many steps every target lies on a circle, and has seen all of it.
    on_circle = circling.select(F.col("target").alias("post_id")).distinct()
    return circling.join(on_circle, "post_id", "left_semi").select(F.col("lowest").alias("post_id")).distinct()


def repost_trees(posts: DataFrame) -> DataFrame:
    """(post_id, parent_id, root_id, depth, tree_posts) for every post.

    posts: post_id (unique) and parent_id, the post that it repeats or null.  A parent need not be
    among the posts; it is a root then.  Where reposts form a circle, the post with the smallest id
    counts as the original."""
    posts = posts.select("post_id", "parent_id").checkpoint()
    links = posts.where("parent_id IS NOT NULL")
    reposted = links.select(F.col("parent_id").alias("post_id")).distinct()
    links = links.join(reposted, "post_id", "left_semi").select("post_id", "parent_id").checkpoint()
    found, circling = _follow(links)
    originals = circling.select("post_id").limit(0)
    if not circling.isEmpty():
        originals = _smallest_of_circles(circling).checkpoint()
        opened = links.join(circling, "post_id", "left_semi").join(originals, "post_id", "left_anti")
        found = found.unionByName(_follow(opened)[0])

    marked = posts.join(originals.withColumn("original", F.lit(True)), "post_id", "left").withColumn(
        "parent_id", F.when(F.col("original").isNull(), F.col("parent_id")))
    reposts = marked.where("parent_id IS NOT NULL").join(
        found.select(F.col("post_id").alias("parent_id"), "target", "steps"), "parent_id", "left").select(
        "post_id", "parent_id", F.coalesce("target", "parent_id").alias("root_id"),
        (F.coalesce("steps", F.lit(0)) + 1).cast("bigint").alias("depth"))
    traced = marked.where("parent_id IS NULL").select(
        "post_id", "parent_id", F.col("post_id").alias("root_id"), F.lit(0).cast("bigint").alias("depth")).unionByName(reposts)
    return traced.join(traced.groupBy("root_id").agg(F.count(F.lit(1)).alias("tree_posts")), "root_id").select(
        "post_id", "parent_id", "root_id", "depth", "tree_posts")
