"""Applies the operators of this package to stored tables.

Each function takes a session and the folder of the tables (``<folder>/<table>.parquet``)
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, language_id, near_duplicates, packing, quality, repeated_passages, samples,
               token_attribution, top_k, toxicity, whitening)

#: A document passes as good from this score on, and as toxic from that.
LEAST_QUALITY, LEAST_TOXICITY = 0.3, 0.5


def bound_batches(spark: SparkSession) -> None:
    """Texts can be long: Spark is to send Python workers a few megabytes at a time, not 10,000 texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group of its exact and near copies."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """A bounded sample of documents to learn a label from, out of the four of five that serve for it."""
    chosen = labels.where(F.col(label).isNotNull() & (samples.fold("doc_id", 5) != 0)).select("doc_id", label)
    chosen = samples.bounded_sample(chosen, "doc_id", quality.TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from 0 to 1; held_out marks those never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality_model(labelled(docs, table(spark, folder, "labels"), "quality"))
    return quality.score_quality(docs, model).select(
        "doc_id", (samples.fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document, with the document tokenized as a whole."""
    return token_attribution.section_tokens(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity from 0 to 1; held_out marks those never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity_model(labelled(docs, table(spark, folder, "labels"), "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (samples.fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of benchmark items, and of which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, table(spark, folder, "benchmark")).drop("text")
    judged = decontamination.contamination()
    items = F.sha2(F.array_join("benchmark_hits.items", ","), 256)
    return found.select("doc_id", *[c.alias(n) for n, c in judged.items()], items.alias("items_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; held_out marks those never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = language_id.train_language_model(
        table(spark, folder, "documents").where(samples.fold("doc_id", 4) != 2))
    found = language_id.predict_language(docs, model)
    return found.select("doc_id", (samples.fold("doc_id", 4) == 2).alias("held_out"), "language.*")


def vectors(spark: SparkSession, folder: str, steps: int) -> DataFrame:
    """The table of embeddings with components as whole numbers of 1/steps, as ``vector``.

    Rows whose embedding is null or holds null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table(spark, folder, "embeddings").where(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner products for every fiftieth vector, in steps of 1/256."""
    rows = vectors(spark, folder, 256)
    return top_k.exact_top_k(rows.where("vec_id % 50 = 0"), rows, 5)


def whitened_components(rows: DataFrame) -> DataFrame:
    """Each vector's 16 leading components, uncorrelated and of variance 1: one row for each.

    rows: vec_id and vector, an array<bigint>.
    """
    model = whitening.fit_whitening(rows)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitening.whiten(rows, model).select(
        "vec_id", F.lit(model.n).cast("bigint").alias("n"), F.col("whitened.deviation").try_cast("bigint").alias("deviation"),
        F.posexplode("whitened.components").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 50 words or more that an earlier one holds too."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))
