"""Groups documents that are exact or near copies of each other.

Texts are compared as weighted sets of shingles (runs of five words), each weighing its
count times its inverse document frequency.  Improved consistent weighted sampling (Ioffe)
draws samples that two texts share as often as their weighted Jaccard similarity says;
texts that share a band of samples are compared in full, and links of at least 0.8 make
groups.  Members of a band are compared with the one that shares most bands with others,
not all with each other; further rounds compare members of different groups with the next
ones, as long as that finds links.  What is then left in bands of several groups is compared
wherever rare shingles allow a link, so every link between texts that share a band is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizes import small_side
from .text_arrays import Slice, distinct, mix, shingles, slices, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share a band with a chance of 99.8 %, 1 - (1 - 0.8^6)^20; of 0.5, 27 %.
BANDS, BAND_SAMPLES = 20, 6
#: Document frequencies are counted in so many slots, which other shingles fill evenly.
SLOT_BITS = 18
#: Samples are drawn with inverse document frequencies rounded to powers of this; texts are compared with exact ones.
WEIGHT_STEP = 1.25
#: Members of a band that a further round compares with all others of the band.
CENTRES = 4
#: Rows of band members, links and pairs for each task.
TASK_ROWS = 20_000

_DRAWS = 1 << 16


class Sampler:
    """Weights of shingles, and consistent samples of weighted sets.

    The random variables of a shingle are drawn from a table by its hash.  The samples of
    shingles that a text has once are worked out beforehand for every rounded weight.
    """

    def __init__(self, weights: np.ndarray):
        """weights: inverse document frequency by slot, at least 1."""
        self.weights = weights
        self.level = np.rint(np.log(weights) / np.log(WEIGHT_STEP)).astype(np.uint8)
        draws = np.random.default_rng(1)
        self.r, self.c = draws.gamma(2, size=(2, _DRAWS))
        self.beta = draws.random(_DRAWS)
        self.factors = (mix(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)

    def _samples(self, draw: np.ndarray, log_weight: np.ndarray | float) -> np.ndarray:
        """The rank of a draw in the high half of 64 bits, and what tells apart its samples in the low half."""
        r, beta = self.r[draw], self.beta[draw]
        t = np.floor(log_weight / r + beta)
        bits = (np.log(self.c[draw]) - r * (t - beta) - r).astype(np.float32).view(np.uint32)
        bits = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))  # sort as the numbers do
        return bits.astype(np.uint64) << np.uint64(32) | (t.astype(np.int64) * 0x9E3779B1).astype(np.uint32)

    @cached_property
    def _single(self) -> np.ndarray:
        """Samples by rounded weight and draw.  Made where texts are sampled, as they are too large to send."""
        draw = np.arange(_DRAWS)
        return np.concatenate([self._samples(draw, i * np.log(WEIGHT_STEP)) for i in range(int(self.level.max()) + 1)])

    @staticmethod
    def _counted(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, shingle and count of each distinct shingle of a slice, in this order."""
        text, value = shingles(words(part), SHINGLE_WORDS)
        keys, counts = np.unique(text.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32), return_counts=True)
        return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts

    def weighted_set(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, shingle and weight of each distinct shingle of a slice, in this order."""
        text, shingle, counts = self._counted(part)
        return text, shingle, counts * self.weights[shingle >> (32 - SLOT_BITS)]

    def bands(self, part: Slice) -> list[np.ndarray | None]:
        """The bands of each text of a slice; none for a text without words."""
        text, shingle, counts = self._counted(part)
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        found: list[np.ndarray | None] = [None] * (len(part.bounds) - 1)
        if not len(text):
            return found
        level, names = self.level[shingle >> (32 - SLOT_BITS)].astype(np.uint32), shingle.astype(np.uint64)
        row, repeated = level * np.uint32(_DRAWS), np.flatnonzero(counts > 1)
        log_weight = np.log(counts[repeated]) + level[repeated] * np.log(WEIGHT_STEP)
        bands = np.zeros((len(begins), BANDS), np.uint64)
        for i, factor in enumerate(self.factors):
            draw = (shingle * factor) >> np.uint32(16)
            sample = self._single[row + draw]
            if len(repeated):
                sample[repeated] = self._samples(draw[repeated], log_weight)
            drawn = np.minimum.reduceat(sample ^ names, begins) & np.uint64(0xFFFFFFFF)
            bands[:, i // BAND_SAMPLES] = mix(bands[:, i // BAND_SAMPLES] + drawn + np.uint64(i))
        for at, own in zip(text[begins], bands.view(np.int64)):
            found[at] = own
        return found


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a partition each slot of shingles occurs; slot -1 counts the texts with words.

    The second column says how much a row counts."""
    counts, texts = np.zeros(1 << SLOT_BITS), 0.0
    for batch in batches:
        shares = batch.column(1).to_numpy()
        for part in slices(batch.column(0)):
            share = shares[part.row:part.row + len(part.bounds) - 1]
            text, value = shingles(words(part), SHINGLE_WORDS)
            keys = distinct(text.astype(np.uint64) << np.uint64(SLOT_BITS) | value >> np.uint64(64 - SLOT_BITS))
            text = (keys >> np.uint64(SLOT_BITS)).astype(np.int64)
            counts += np.bincount((keys & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64), share[text], 1 << SLOT_BITS)
            texts += share[distinct(text)].sum()
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(np.r_[-1, slots].astype(np.int32)),
                                      "n": pa.array(np.r_[texts, counts[slots]])})


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of each slot of shingles, 1 + ln(texts / texts with the shingle) / 2.

    Equal texts count once.  What other shingles usually add to a slot is taken off, so in large
    tables the rarest shingles all count as if they stood in one text.
    """
    rows = docs.select(F.col(text).alias("text"), F.unhex(F.md5(text)).alias("digest"))
    copies = rows.groupBy("digest").agg((1 / F.count("*")).alias("share")).where("share < 1").checkpoint()
    counts = rows.join(small_side(copies), "digest", "left").select("text", F.coalesce("share", F.lit(1.0)).alias("share")).mapInArrow(
        _count_slots, "slot int, n double").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slots, n = counts["slot"].to_numpy(), counts["n"].to_numpy()
    found = np.zeros(1 << SLOT_BITS)
    found[slots[slots >= 0]] = n[slots >= 0]
    others = np.median(found)
    total = max(1.0, n[slots < 0].sum())
    return 1 + np.log(total / np.clip(found - others - 3 * np.sqrt(others), 1, total)) / 2


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a packed set, in order, and their weights."""
    return np.frombuffer(packed, np.uint32, len(packed) // 8), np.frombuffer(packed, np.float32, offset=len(packed) // 2)


def _similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed sets."""
    (x, wx), (y, wy) = _unpacked(a), _unpacked(b)
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    same = y[at] == x
    shared = float(np.minimum(wx[same], wy[at[same]]).sum())
    return shared / (float(wx.sum()) + float(wy.sum()) - shared)


def _count_set_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of the packed sets of a partition fall into each slot."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            np.add.at(counts, _unpacked(packed.as_py())[0] >> (32 - SLOT_BITS), 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(slots.astype(np.int32)), "n": pa.array(counts[slots])})


def possible_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of sets of different groups, as centre and doc, with all that are at least so similar.

    sets: columns doc, root (its group) and set.  Shingles are sorted from rare to common.  What
    two sets have in common weighs no more than the rest of either from their first common
    shingle on, and in similar sets at least similarity / (1 + similarity) of both weights.
    """
    slots = sets.select("set").mapInArrow(_count_set_slots, "slot int, n bigint").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    frequency = sets.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf("array<struct<shingle: bigint, rest: double, weight: double>>")
    def rarest(column: pa.Array) -> pa.Array:
        found = []
        for packed in column:
            shingle, weight = _unpacked(packed.as_py())
            order = np.lexsort((shingle, frequency.value[shingle >> (32 - SLOT_BITS)]))
            rest = np.cumsum(weight[order][::-1], dtype=np.float64)[::-1]
            n = int((rest >= similarity * rest[0]).sum())
            found.append([{"shingle": x, "rest": y, "weight": rest[0]} for x, y in zip(shingle[order[:n]].tolist(), rest)])
        return pa.array(found, pa.list_(pa.struct(
            {"shingle": pa.int64(), "rest": pa.float64(), "weight": pa.float64()}.items())))

    least_share = similarity / (1 + similarity)
    firsts = sets.select("doc", "root", F.inline(rarest("set"))).checkpoint()
    # Groups are paired before their members, as a large group would else be joined with itself.
    groups = firsts.groupBy("shingle", "root").agg(F.max("rest").alias("rest"), F.min("weight").alias("weight"))
    others = groups.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("root", "rest", "weight")))
    may_link = F.least("rest", "other_rest") >= least_share * (F.col("weight") + F.col("other_weight"))
    apart = groups.join(others, "shingle").where((F.col("root") < F.col("other_root")) & may_link).select(
        "shingle", "root", "other_root")
    others = firsts.select("shingle", F.col("doc").alias("centre"),
                           *(F.col(c).alias(f"other_{c}") for c in ("root", "rest", "weight")))
    return apart.join(firsts, ["shingle", "root"]).join(others, ["shingle", "other_root"]).where(may_link).select(
        "centre", "doc")


def connected(links: DataFrame, parts: int) -> DataFrame:
    """The group of each linked node: rows of node and root, the smallest node of its group.

    links: columns a and b, worked on in so many parts.  Every round links the neighbours of a node to the smallest of
    them, until only links to roots are left.
    """
    links, before = links.select("a", "b").coalesce(parts), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
        moved = both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = moved.where("a != b").coalesce(parts).distinct().coalesce(parts).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key`` and class_id, the smallest key of its group.

    Equal texts are one group, and only one of them is compared with other texts.  A null
    text, or one without words, is a group of its own, whatever others there are; texts of
    fewer than five words are compared as wholes.  Rows with a null key keep a null class_id.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sampler = docs.sparkSession.sparkContext.broadcast(Sampler(shingle_weights(rows)))

    @F.arrow_udf("array<bigint>")
    def bands(column: pa.Array) -> pa.Array:
        found = [own for part in slices(column) for own in sampler.value.bands(part)]
        return pa.array(found, pa.list_(pa.int64()))

    @F.arrow_udf("binary")
    def packed_set(column: pa.Array) -> pa.Array:
        found = []
        for part in slices(column):
            text, shingle, weight = sampler.value.weighted_set(part)
            edges = np.searchsorted(text, np.arange(len(part.bounds)))
            found += [shingle[a:b].tobytes() + weight[a:b].astype(np.float32).tobytes()
                      for a, b in zip(edges, edges[1:])]
        return pa.array(found, pa.binary())

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_similarity(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    sketched = rows.select("id", F.unhex(F.md5("text")).alias("digest"), bands("text").alias("bands")).checkpoint()
    distinct = sketched.where("bands is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("doc"), F.first("bands").alias("bands"))
    banded = distinct.select("doc", F.posexplode("bands").alias("band", "value")).select(
        "doc", F.xxhash64("band", "value").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "band").checkpoint()
    # Later tables are no larger, and mostly small: a shuffle writes files for each part, however few rows it has.
    parts = members.count() // TASK_ROWS + 1
    members = members.coalesce(parts)
    # What most others were copied from shares the most, so it stands in the centre of its bands.
    ties = members.groupBy("doc").agg(F.sum("n").alias("ties"))
    members = members.select("band", "doc").join(ties, "doc").coalesce(parts).withColumn(
        "standing", F.struct("ties", "doc"))
    centres = members.groupBy("band").agg(F.max("standing").alias("centre"))
    members = members.join(centres, "band").where("standing != centre").select(
        "band", "doc", "standing", F.col("centre.doc").alias("centre")).coalesce(parts).checkpoint()
    pairs = members.select("centre", "doc")
    wanted = pairs.select(F.explode(F.array("centre", "doc")).alias("id")).distinct()
    sets = rows.join(wanted, "id", "left_semi").select("id", packed_set("text").alias("set")) \
        .dropDuplicates(["id"]).checkpoint()

    def compare(pairs: DataFrame) -> DataFrame:
        pairs = pairs.coalesce(parts).distinct().coalesce(parts).checkpoint()
        # Later rounds compare few documents: only their sets are shuffled.
        a, b = (sets.join(small_side(pairs.select(F.col(c).alias("id")).distinct()), "id", "left_semi").select(
            F.col("id").alias(c), F.col("set").alias(f"{c}_set")) for c in ("centre", "doc"))
        return pairs.join(b, "doc").coalesce(parts).join(a, "centre").coalesce(parts).select(
            "centre", "doc", (1 - compared("centre_set", "doc_set")).alias("distance")).checkpoint()

    def links(distances: DataFrame) -> DataFrame:
        return distances.where(F.col("distance") <= reach).select(F.col("centre").alias("a"), F.col("doc").alias("b"))

    def joined(found: DataFrame) -> DataFrame:
        return connected(found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))), parts)

    def mixed(members: DataFrame) -> DataFrame:
        """Members of bands that hold several groups."""
        several = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return members.join(several.select("band"), "band", "left_semi")

    reach = 1 - similarity + 1e-6
    distances = compare(pairs)
    roots = connected(links(distances), parts)
    # The distance is a metric: a member linked to the centre can only be linked to the others if
    # the nearest of these is no further from the centre than both distances together.
    members = members.join(distances, ["centre", "doc"]).coalesce(parts)
    others = members.where(F.col("distance") > reach).groupBy("band").agg(F.min("distance").alias("nearest"))
    members = members.join(others, "band").where(
        (F.col("distance") > reach) | (F.col("distance") + reach >= F.col("nearest")))
    members = members.select("band", "doc", "standing").coalesce(parts)
    while True:  # over bands with members of different groups, until a round finds no new link
        grouped = members.join(roots, F.col("doc") == F.col("node"), "left").select(
            "band", "doc", "standing", F.coalesce("root", "doc").alias("root")).coalesce(parts)
        members = mixed(grouped).withColumn(
            "place", F.row_number().over(Window.partitionBy("band").orderBy(F.desc("standing")))).coalesce(parts).checkpoint()
        centres = members.where(F.col("place") <= CENTRES).select(
            "band", F.col("doc").alias("centre"), F.col("root").alias("centre_root"), F.col("place").alias("centre_place"))
        pairs = members.join(centres, "band").where(
            "place > centre_place and root != centre_root").select("centre", "doc")
        found = links(compare(pairs))
        members = members.where(F.col("place") > CENTRES)
        if found.isEmpty():
            break
        roots = joined(found)
        members = members.select("band", "doc", "standing")
    left = mixed(members).select("doc", "root").coalesce(parts).distinct().coalesce(parts)
    left = left.join(sets, F.col("doc") == F.col("id")).select("doc", "root", "set").coalesce(parts).checkpoint()
    if not left.isEmpty():
        found = links(compare(possible_links(left, 1 - reach)))
        if not found.isEmpty():
            roots = joined(found)
    classes = distinct.join(roots, F.col("doc") == F.col("node"), "left").select(
        F.col("digest").alias("text_digest"), F.coalesce("root", "doc").alias("class_id"))
    alone = F.when(F.col("bands").isNotNull(), F.col("digest"))
    return sketched.join(classes, alone == F.col("text_digest"), "left").select(
        F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))
