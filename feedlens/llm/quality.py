"""Scores texts for quality with a sparse ensemble of rules.

Shallow decision trees over statistics of the text propose rules: every path from a root to
a node is a conjunction of thresholds.  Lasso logistic regression keeps the few that matter,
and these become one Spark column expression.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample

TRAINING_ROWS = 20_000
TREES, DEPTH, LASSO = 20, 3, 1e-3

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "!#$%&*+<=>@^_|~"


class Rule(NamedTuple):
    """Holds where every condition does: statistic, whether it must be above, threshold."""
    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self, stats: Column) -> Column:
        holds = F.lit(True)
        for name, above, value in self.conditions:
            holds &= stats[name] > value if above else stats[name] <= value
        return holds


class QualityModel(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...]


def text_statistics(text: str) -> Column:
    """A struct of statistics; those of a null text are those of an empty one."""
    t = F.coalesce(F.col(text), F.lit(""))
    tokens = F.split(t, r"\s+")
    n_chars, n_tokens = F.length(t), F.size(tokens)
    without = lambda chars: n_chars - F.length(F.translate(t, chars, ""))
    share = lambda x, of: x / F.greatest(of, F.lit(1))
    return F.struct(
        n_tokens.cast("double").alias("tokens"),
        share(n_chars, n_tokens).alias("token_length"),
        share(F.size(F.array_distinct(tokens)), n_tokens).alias("distinct_tokens"),
        share(without(UPPER), n_chars).alias("upper"),
        share(without("0123456789"), n_chars).alias("digits"),
        share(without(SYMBOLS), n_chars).alias("symbols"),
        share(without(".,;:?"), n_tokens).alias("punctuation"),
        share(without("\n"), n_tokens).alias("lines"))


def tree_rules(described: str, names: list[str]) -> set[Rule]:
    """Every path of the trees, from Spark's description of them, as a rule."""
    found, path = set(), []
    for line in described.splitlines():
        depth = len(line) - len(line.lstrip())
        if m := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(m[1])], m[2] == ">", float(m[3]))))
            found.add(Rule(tuple(sorted({step[1] for step in path}))))
    return found


def train_quality_model(labelled: DataFrame, text: str = "text", label: str = "quality",
                        key: str = "doc_id", most: int = TRAINING_ROWS) -> QualityModel:
    """Learns from a sample of about ``most`` texts labelled 1 (good) or 0.

    Rows without a label are left out.  If the sample has one class only, there are no rules
    and every text scores by the smoothed share of that class.
    """
    rows = bounded_sample(labelled.where(F.col(label).isin(0, 1)), key, most).select(
        F.col(label).cast("int").alias("label"), text_statistics(text).alias("stats")).persist()
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(n) < 2:
        rows.unpersist()
        return QualityModel(math.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1)), ())
    names = rows.schema["stats"].dataType.names
    stats = rows.select("label", array_to_vector(F.array(*[f"stats.{n}" for n in names])).alias("features"))
    trees = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1,
                                   featureSubsetStrategy="onethird").fit(stats)
    rules = sorted(tree_rules(trees.toDebugString, names))
    held = F.array(*[r.column(F.col("stats")).cast("double") for r in rules])
    fitted = LogisticRegression(labelCol="label", regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(
        rows.select("label", array_to_vector(held).alias("features")))
    rows.unpersist()
    weights = fitted.coefficients.toArray()
    return QualityModel(float(fitted.intercept), tuple(
        r._replace(weight=float(w)) for r, w in zip(rules, weights) if w))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", result: str = "score") -> DataFrame:
    """Adds a column ``result`` from 0 to 1, higher for texts that are more likely good.

    A null text scores as an empty one.  A column of the name ``result`` is replaced.
    """
    def score(stats: Column) -> Column:
        total = F.lit(model.intercept)
        for rule in model.rules:
            total += F.when(rule.column(stats), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    # A lambda's variable is worked out once a row; a column of statistics would be worked out
    # again for every condition of every rule when a filter on the score is pushed down.
    return docs.withColumn(result, F.transform(F.array(text_statistics(text)), score)[0])
