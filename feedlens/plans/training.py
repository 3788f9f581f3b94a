"""The training job: labelled corpus to a saved sentiment model.

Parses the corpus (counting rejected lines by reason), splits it with the seeded
md5 rule, fits the hashed TF-IDF + Naive Bayes pipeline on the training rows,
measures hold-out accuracy and saves the whole pipeline (tokeniser, hashing,
training IDF, likelihoods) so scoring jobs load it instead of refitting.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import sentiment
from ..sources.corpus import corpus_reject_counts, labelled_documents


def accuracy_report(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """(test_rows, correct, accuracy) on the hold-out rows."""
    test = docs.where(~F.col("is_train"))
    pred = sentiment.predict(model, test, ["line_no", "label"])
    return pred.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.count_if(F.col("prediction") == F.col("label")).alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows")))


def train_and_save(lines: DataFrame, location: str) -> tuple[str, DataFrame]:
    """Fit on the training rows and save the whole pipeline below ``location``, and beside it
    (``corpus_lines``) how many lines were usable or rejected, by reason.

    Returns (path of the model, labelled documents)."""
    docs = labelled_documents(lines)
    model = sentiment.fit_sentiment_model(docs.where("is_train"))
    corpus_reject_counts(lines).write.mode("overwrite").parquet(f"{location}/corpus_lines")
    model.write().overwrite().save(f"{location}/model")
    return f"{location}/model", docs


def training_summary(lines: DataFrame, location: str) -> tuple[DataFrame, str]:
    """The whole training job.  Returns (summary, path of the model)."""
    path, docs = train_and_save(lines, location)
    model = PipelineModel.load(path)
    pred = sentiment.predict(model, docs, ["line_no", "label", "is_train"])
    test = ~F.col("is_train")
    summary = pred.agg(
        F.count_if("is_train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & (F.col("label") == 1)).alias("test_positive"),
        F.count_if(test & (F.col("prediction") == F.col("label"))).alias("correct"),
    ).select("train_rows", "test_rows", "test_positive",
             F.try_divide(F.col("correct").cast("double"), F.col("test_rows")).alias("accuracy"))
    return summary, path
