"""Training for the core classifier that scores the live stream, plus shared training utilities."""

import pandas as pd
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, get, lit, when

from rotorwatch.domain import FEATURES, STATES
from rotorwatch.models.forest import LEAF, Forest, collect_nodes
from rotorwatch.operators.examples import (
    STATUS_OK,
    filter_invalid_lines,
    parse_lines,
    filter_valid_lines,
)
from rotorwatch.sources import folders
from rotorwatch.sources.text_files import read_text_folder

TREES = 10
CORE_DEPTH = 12
BINS = 32
SEED = 42


def prepare_examples(
    lines: DataFrame, rejects_folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse text lines and return the valid examples, materialized because training makes many passes.

    Invalid lines are written to ``rejects_folder``, if given, with their status, and fail the job if ``strict`` is set.
    """
    text_if_invalid = when(col("status") != STATUS_OK, col("line"))
    parsed_df = folders.materialize(
        parse_lines(lines).withColumn("line", text_if_invalid)
    )
    if rejects_folder:
        folders.write_part(filter_invalid_lines(parsed_df), rejects_folder)
    invalid_row = filter_invalid_lines(parsed_df).first() if strict else None
    if invalid_row:
        raise ValueError(
            f"invalid training line ({invalid_row.status}): {invalid_row.line!r}"
        )
    return filter_valid_lines(parsed_df)


def with_feature_vector(rows: DataFrame) -> DataFrame:
    """Add the six features as the vector column ``features``."""
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"
    ).transform(rows)


def require_examples(examples: DataFrame) -> None:
    """Raise ``ValueError`` if the training set is empty."""
    if examples.isEmpty():
        raise ValueError("there are no valid examples to train on")


def fit_classifier(
    examples: DataFrame,
    trees: int = TREES,
    max_depth: int = CORE_DEPTH,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Fit a random forest to ``label``, with all three states as classes even if the examples lack one."""
    require_examples(examples)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(STATES)}}
    label = col("label").cast("double").alias("label", metadata=label_metadata)
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=BINS,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    # Cache node IDs per row to avoid traversing from the roots at each level. The fitted trees are unchanged.
    classifier.setCacheNodeIds(True).setCheckpointInterval(-1)
    return classifier.fit(with_feature_vector(examples).select(label, "features"))


def export_forest_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> pd.DataFrame:
    """Return a fitted forest's nodes with binary-heap numbering and their training ``class_counts``."""
    model_path = folders.new_work_path(spark, "fitted-forest")
    model.save(model_path)
    nodes = collect_nodes(
        spark.read.parquet(f"{model_path}/data").select(
            col("treeID").cast("long").alias("tree_no"),
            "nodeData.id",
            col("nodeData.leftChild").alias("left"),
            col("nodeData.rightChild").alias("right"),
            col("nodeData.split.featureIndex").alias("feature_no"),
            coalesce(
                get("nodeData.split.leftCategoriesOrThreshold", 0), lit(0.0)
            ).alias("threshold"),
            col("nodeData.prediction").cast("int").alias("state"),
            col("nodeData.impurityStats").alias("class_counts"),
        )
    ).sort_values(["tree_no", "id"])

    # Spark lists a parent before its children, and the root first.
    heap_indexes = {}
    for node in nodes.itertuples():
        node_no = heap_indexes.setdefault((node.tree_no, node.id), 1)
        if node.feature_no != LEAF:
            heap_indexes[node.tree_no, node.left] = 2 * node_no
            heap_indexes[node.tree_no, node.right] = 2 * node_no + 1
    return nodes.assign(
        node_no=[heap_indexes[key] for key in zip(nodes["tree_no"], nodes["id"])]
    )


def fit_core_forest(
    examples: DataFrame,
    trees: int = TREES,
    max_depth: int = CORE_DEPTH,
    seed: int = SEED,
) -> Forest:
    """Fit the core classifier and return it as a ``Forest`` that scores by majority vote."""
    return Forest.from_nodes(
        export_forest_nodes(
            examples.sparkSession, fit_classifier(examples, trees, max_depth, seed)
        )
    )


def train_core(
    spark: SparkSession,
    text_folder: str,
    model_folder: str,
    rejects_folder: str | None = None,
    strict: bool = False,
) -> Forest:
    """Train the core classifier on a folder of labelled text and save it to ``model_folder`` for scoring."""
    forest = fit_core_forest(
        prepare_examples(read_text_folder(spark, text_folder), rejects_folder, strict)
    )
    forest.save(spark, model_folder)
    return forest


def success(prediction: str = "state") -> Column:
    """Return an accuracy aggregate: the fraction of rows whose prediction equals their ``label``."""
    return avg((col(prediction) == col("label")).cast("double"))
