"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes a session, the documents its predecessor kept, and the folder of the
stored tables.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontamination, jobs, language_id, near_duplicates, packing, quality, samples
from feedlens.session import shared_root


def _whole(docs: DataFrame) -> DataFrame:
    """Documents as one struct column, which no added column can clash with."""
    return docs.select(F.struct("*").alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    model = quality.train_quality_model(jobs.labelled(docs, jobs.table(spark, sf_dir, "labels"), "quality"))
    scored = quality.score_quality(_whole(docs), model, text="doc.text", result="score")
    return scored.where(F.col("score") >= jobs.LEAST_QUALITY).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents without a letter, and all if no language was learned.

    A text in a language that was not learned counts as the most similar learned one, and stays.
    """
    jobs.bound_batches(spark)
    model = language_id.train_language_model(docs.where(samples.fold("doc_id", 4) != 2))
    found = language_id.predict_language(_whole(docs), model, text="doc.text", result="language")
    return found.where(F.col("language.lang_pred") != language_id.UNKNOWN).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of exact or near copies: that of the smallest id, if any has one.

    Ids can be null or repeat, so rows are told apart by id and text; of equal rows one is kept.
    """
    jobs.bound_batches(spark)
    row = F.xxhash64("doc_id", "text")
    named = docs.select(row.alias("row"), "doc_id", "text")
    rows = named.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).join(
        near_duplicates.near_duplicates(named, "row").distinct(), "row").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "n"))
    kept = rows.groupBy("class_id").agg(first.alias("kept")).select("kept.*")
    copies = rows.join(kept, "row", "left_anti").select("row")
    repeated = kept.where("n > 1").select("row").checkpoint()
    docs = _whole(docs).withColumn("row", F.xxhash64("doc.doc_id", "doc.text")).join(copies, "row", "left_anti")
    if not repeated.isEmpty():
        once = docs.join(repeated, "row", "left_semi").groupBy("row").agg(F.first("doc").alias("doc"))
        docs = docs.join(repeated, "row", "left_anti").unionByName(once)
    return docs.select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more are passages of benchmark items."""
    found = decontamination.find_benchmark_passages(
        _whole(docs), jobs.table(spark, sf_dir, "benchmark"), text="doc.text")
    return found.where(~decontamination.contamination()["contaminated"]).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into training sequences."""
    jobs.bound_batches(spark)
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents; each stage's result is stored as Parquet."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
