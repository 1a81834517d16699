"""Gradient-boosted trees that estimate the probability that a candidate span is PII.

The trees are trained with Spark ML and compiled to a column expression, so spans are scored within their
document's row without shuffling any text.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from rotorwatch.llm.pii_candidates import features, find_candidates
from rotorwatch.llm.rows import bounded_sample, sanitise_text
from rotorwatch.sources.folders import (
    get_latest_version,
    materialize,
    publish_version,
    new_work_path,
)
from rotorwatch.sources.tables import create_small_dataframe

# Maximum number of labelled texts used for training. One in four is held out for calibration.
MAX_TRAINING_TEXTS = 100_000
HOLDOUT_MODULUS = 4

# A weighted leaf prediction, or (feature index, threshold, left subtree, right subtree). Values <= threshold go left.
Tree = float | tuple


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble whose summed output (the margin) is converted to a probability by Platt scaling (Platt, 1999)."""

    trees: tuple[Tree, ...]
    slope: float
    intercept: float

    def probability(self, feature_values: Column) -> Column:
        """Return the calibrated PII probability for a feature array."""

        def compile_tree(tree: Tree) -> Column:
            if isinstance(tree, float):
                return lit(tree)
            feature_index, threshold, left, right = tree
            return when(
                feature_values[feature_index] <= threshold, compile_tree(left)
            ).otherwise(compile_tree(right))

        return 1 / (
            1 + exp(-self.slope * sum(map(compile_tree, self.trees)) - self.intercept)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Publish the model as a new version in ``model_dir``."""
        row = json.dumps(self.trees), self.slope, self.intercept
        model_df = create_small_dataframe(
            spark, [row], "trees STRING, slope DOUBLE, intercept DOUBLE"
        )
        publish_version(spark, model_dir, model_df.write.parquet)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model version from ``model_dir``."""
        trees_json, slope, intercept = spark.read.parquet(
            get_latest_version(spark, model_dir)
        ).first()
        return cls(_as_tuples(json.loads(trees_json)), slope, intercept)


def _as_tuples(value: list | float) -> Tree:
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value


def _build_tree(nodes: Mapping[int, Row], weight: float, number: int = 0) -> Tree:
    node = nodes[number]
    if node.leftChild < 0:
        return weight * node.prediction
    subtrees = (
        _build_tree(nodes, weight, child) for child in (node.leftChild, node.rightChild)
    )
    return node.split.featureIndex, node.split.leftCategoriesOrThreshold[0], *subtrees


def _build_training_examples(labelled_df: DataFrame, max_texts: int) -> DataFrame:
    """Build training examples from the unvalidated candidates in a sample of texts.

    A candidate is positive if its overlap with a labelled span covers at least 95% of the longer of the two.
    """
    texts_df = labelled_df.select(
        sanitise_text("text").alias("text"), coalesce("spans", array()).alias("spans")
    )
    sample_df = bounded_sample(texts_df, max_texts, "text").withColumn(
        "lot", xxhash64("text")
    )
    candidates_df = materialize(sample_df).select(
        "lot", "spans", explode(find_candidates(col("text"))).alias("found")
    )
    start = col("found.start")
    end = col("found.end")

    def matches_candidate(span: Column) -> Column:
        overlap = least(end, span["end"]) - greatest(start, span["start"])
        return overlap >= 0.95 * greatest(end - start, span["end"] - span["start"])

    return candidates_df.filter("NOT found.proven").select(
        array_to_vector(features(col("found"))).alias("features"),
        coalesce(exists("spans", matches_candidate), lit(False))
        .cast("double")
        .alias("label"),
        (pmod("lot", lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
    )


def train_span_model(
    labelled_df: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    num_trees: int = 16,
    max_depth: int = 5,
) -> SpanModel:
    """Fit and calibrate a model on up to ``max_texts`` rows of ``text`` and labelled ``spans`` (``start``, ``end``)."""
    spark = labelled_df.sparkSession
    examples_df = materialize(_build_training_examples(labelled_df, max_texts))
    if examples_df.select("label", "held_out").distinct().count() < 4:
        raise ValueError(
            "too few labelled texts: both right and wrong proposals are needed to fit and to calibrate"
        )
    gbt_model = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.5, seed=0
    ).fit(examples_df.filter("NOT held_out"))

    margin = array_to_vector(array(vector_to_array("rawPrediction")[1])).alias(
        "features"
    )
    margins_df = gbt_model.transform(examples_df.filter("held_out")).select(
        margin, "label"
    )
    calibrator = LogisticRegression(maxIter=20, regParam=1e-3).fit(margins_df)

    model_dir = new_work_path(spark, "span-model")
    gbt_model.save(model_dir)
    nodes = [{} for _ in gbt_model.treeWeights]
    for row in spark.read.parquet(f"{model_dir}/data").collect():
        nodes[row.treeID][row.nodeData.id] = row.nodeData
    return SpanModel(
        tuple(map(_build_tree, nodes, gbt_model.treeWeights)),
        float(calibrator.coefficients[0]),
        calibrator.intercept,
    )
