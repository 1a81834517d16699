"""Classifier evaluation, tuning and promotion on labelled examples (``line_id``, ``label``, six features)."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rotorwatch.domain import FEATURES, STATES
from rotorwatch.models.forest import Forest
from rotorwatch.models.training import (
    SEED,
    export_forest_nodes,
    fit_classifier,
    fit_core_forest,
    success,
)
from rotorwatch.operators.grids import densify_counts
from rotorwatch.session import run_concurrently
from rotorwatch.sources import folders
from rotorwatch.sources.tables import create_small_dataframe

TRAIN, TEST = "train", "test"
NOTHING = "nothing"
SPLIT_BUCKETS = 1_000_000
COPIES_PER_RUN = 100_000
MAX_PARALLEL_FITS = 6
# Training caches a bootstrap weight and a node id per tree for every row, which takes a few hundred bytes per row.
FITTED_ROWS_PER_CORE = 1_000_000
PROMOTION_SCHEMA = "held_out_lines BIGINT, deployed_success DOUBLE, new_success DOUBLE, promoted BOOLEAN"
TUNING_SCHEMA = "max_depth INT, trees INT, fold INT, test_lines BIGINT, correct BIGINT, success DOUBLE, best BOOLEAN"


def assign_split(
    key: Column | str, train_fraction: float = 0.7, seed: int = SEED
) -> Column:
    """Assign rows to train or test by hashing the key, so the split is unaffected by row order or retries."""
    return when(
        pmod(xxhash64(lit(seed), key), lit(SPLIT_BUCKETS))
        < train_fraction * SPLIT_BUCKETS,
        TRAIN,
    ).otherwise(TEST)


def holdout_evaluation(
    examples: DataFrame, train_fraction: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Fit on the train split and return each example's split and predicted state, with test error and accuracy."""
    split_examples = examples.withColumn(
        "side", assign_split("line_id", train_fraction, seed)
    )
    forest = fit_core_forest(split_examples.filter(col("side") == TRAIN), seed=seed)
    scored = folders.materialize(
        forest.predict(split_examples).select("line_id", "label", "side", "state")
    )
    accuracy = lit(scored.filter(col("side") == TEST).agg(success()).first()[0]).cast(
        "double"
    )
    return scored.withColumns({"test_error": 1 - accuracy, "test_success": accuracy})


def _with_duplicate_index(examples: DataFrame) -> DataFrame:
    """Add a ``copy`` index that distinguishes duplicate rows, regardless of row order or the number of duplicates."""
    counts = examples.groupBy(examples.columns).count()
    chunks = counts.withColumn(
        "run", explode(sequence(lit(0), col("count") - 1, lit(COPIES_PER_RUN)))
    )
    indices = sequence("run", least("count", col("run") + COPIES_PER_RUN) - 1)
    return chunks.repartition(*examples.columns, "run").select(
        *examples.columns, explode(indices).alias("copy")
    )


def train_with_report(
    examples: DataFrame,
    model_folder: str,
    train_fraction: float = 0.7,
    seed: int = SEED,
) -> DataFrame:
    """Fit the core forest on a random split of examples with a ``file_name`` column, and save it with a report.

    Returns the report, which counts total ``lines``, held-out ``test_lines`` and ``correct`` test predictions
    per file and label. The split is deterministic for the same examples and seed, and requires no row ids.
    """
    split = assign_split(struct(*examples.columns, "copy"), train_fraction, seed)
    split_examples = folders.materialize(
        _with_duplicate_index(examples).withColumn("side", split)
    )
    forest = fit_core_forest(split_examples.filter(col("side") == TRAIN), seed=seed)
    is_test = col("side") == TEST
    aggregates = (
        count("*").alias("lines"),
        count_if(is_test).alias("test_lines"),
        count_if(is_test & (col("state") == col("label"))).alias("correct"),
    )
    counts = folders.materialize(
        forest.predict(split_examples).groupBy("file_name", "label").agg(*aggregates)
    )
    accuracy = lit(
        counts.agg(try_divide(F.sum("correct"), F.sum("test_lines"))).first()[0]
    ).cast("double")
    report = counts.withColumns({"test_error": 1 - accuracy, "test_success": accuracy})

    spark = examples.sparkSession
    forest.save(spark, model_folder)
    return folders.materialize(
        report, f"{model_folder}/report-{folders.count_versions(spark, model_folder)}"
    )


def _estimate_fit_parallelism(examples: DataFrame, num_folds: int) -> int:
    """Estimate how many fits can run concurrently without evicting each other's cached rows."""
    rows_per_fit = max(1, examples.count() * (num_folds - 1) // num_folds)
    row_capacity = (
        FITTED_ROWS_PER_CORE * examples.sparkSession.sparkContext.defaultParallelism
    )
    return max(1, min(MAX_PARALLEL_FITS, row_capacity // rows_per_fit))


def cross_validate(
    examples: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    num_folds: int,
) -> tuple[DataFrame, tuple[int, int]]:
    """Grid-search depth and tree count by k-fold cross-validation. Return fold metrics and the best (depth, trees)."""
    spark = examples.sparkSession

    def evaluate_fold(max_depth: int, num_trees: int, fold: int) -> tuple[int, int]:
        is_test = pmod("line_id", lit(num_folds)) == fold
        scored = fit_core_forest(
            examples.filter(~is_test), num_trees, max_depth
        ).predict(examples.filter(is_test))
        return tuple(
            scored.agg(count("*"), count_if(col("state") == col("label"))).first()
        )

    trials = sorted(product(depths, tree_counts, range(num_folds)))
    parallelism = _estimate_fit_parallelism(examples, num_folds)
    results = dict(
        zip(
            trials,
            run_concurrently(
                spark,
                *(partial(evaluate_fold, *trial) for trial in trials),
                at_once=parallelism,
            ),
        )
    )
    param_grid = sorted(product(depths, tree_counts))
    best_params = max(
        param_grid,
        key=lambda params: sum(results[*params, fold][1] for fold in range(num_folds)),
    )
    rows = [
        (
            *trial,
            total,
            correct,
            correct / total if total else None,
            trial[:2] == best_params,
        )
        for trial, (total, correct) in results.items()
    ]
    return create_small_dataframe(spark, rows, TUNING_SCHEMA), best_params


def promote_if_better(
    examples: DataFrame, is_test: Column, model_folder: str, log_folder: str
) -> DataFrame:
    """Fit a new core forest and save it to the model folder if it outperforms the deployed one on held-out examples.

    Both accuracies are appended to the log. Returns the held-out examples with both predictions.
    """
    spark = examples.sparkSession
    deployed = Forest.load(spark, model_folder)
    candidate = fit_core_forest(examples.filter(~is_test))
    scored = candidate.predict(
        deployed.predict(examples.filter(is_test), "deployed_state"), "new_state"
    )
    scored = folders.materialize(
        scored.select("line_id", "label", "deployed_state", "new_state")
    )
    accuracy_cols = map(success, ("deployed_state", "new_state"))
    test_count, deployed_accuracy, candidate_accuracy = scored.agg(
        count("*"), *accuracy_cols
    ).first()
    promoted = test_count > 0 and candidate_accuracy > deployed_accuracy
    if promoted:
        candidate.save(spark, model_folder, "deployed")
    record = create_small_dataframe(
        spark,
        [(test_count, deployed_accuracy, candidate_accuracy, promoted)],
        PROMOTION_SCHEMA,
    )
    folders.write_part(record, log_folder)
    return scored.withColumn("promoted", lit(promoted))


def confusion_matrix(examples: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Compute each forest's confusion matrix, with each cell's share of its true label and the overall accuracy."""
    scored = reduce(lambda df, name: forests[name].predict(df, name), forests, examples)
    counts = scored.unpivot("label", list(forests), "model_name", "state").withColumn(
        "lines", lit(1)
    )
    cells = densify_counts(counts, model_name=list(forests), label=STATES, state=STATES)
    model_window = Window.partitionBy("model_name")
    label_window = Window.partitionBy("model_name", "label")
    correct_count = F.sum(when(col("state") == col("label"), col("lines"))).over(
        model_window
    )
    return cells.withColumns(
        {
            "share_of_label": try_divide("lines", F.sum("lines").over(label_window)),
            "success": try_divide(correct_count, F.sum("lines").over(model_window)),
        }
    )


def count_node_visits(examples: DataFrame, forest: Forest) -> DataFrame:
    """Count the examples (``lines``) that visit each ``tree_no`` and ``node_no``. Unvisited nodes are omitted."""
    leaf_counts = (
        examples.select(inline(forest.leaves())).groupBy("tree_no", "node_no").count()
    )
    path_to_root = expr(
        "transform(sequence(0, length(bin(node_no)) - 1), up -> shiftright(node_no, up))"
    )
    visits = leaf_counts.select(
        "tree_no", explode(path_to_root).alias("node_no"), "count"
    )
    return visits.groupBy("tree_no", "node_no").agg(F.sum("count").alias("lines"))


def feature_importance(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit a new core forest and rank features by descending ``importance`` (normalised decrease in Gini impurity).

    Gini importance is measured on the training data. As a cross-check, ``success_loss`` is the drop in
    held-out accuracy (``test_success``) when the feature is replaced with its training mean.
    """
    spark = examples.sparkSession
    train, test = (
        examples.filter(assign_split("line_id", seed=seed) == split)
        for split in (TRAIN, TEST)
    )
    model = fit_classifier(train, seed=seed)
    forest = Forest.from_nodes(export_forest_nodes(spark, model))
    means = train.agg(*map(avg, FEATURES)).first()
    ablated = test.withColumn("pinned", explode(lit([NOTHING, *FEATURES]))).withColumns(
        {
            name: when(col("pinned") == name, mean).otherwise(col(name))
            for name, mean in zip(FEATURES, means)
        }
    )
    accuracies = dict(
        forest.predict(ablated).groupBy("pinned").agg(success()).collect()
    )

    importances = model.featureImportances.toArray()
    rows = [
        (
            FEATURES[feature_index],
            rank,
            float(importances[feature_index]),
            int((forest.feature_no == feature_index).sum()),
            accuracies.get(NOTHING),
            (
                accuracies[NOTHING] - accuracies[FEATURES[feature_index]]
                if accuracies
                else None
            ),
        )
        for rank, feature_index in enumerate(
            np.argsort(-importances, kind="stable"), start=1
        )
    ]
    schema = "feature STRING, place INT, importance DOUBLE, splits BIGINT, test_success DOUBLE, success_loss DOUBLE"
    return create_small_dataframe(spark, rows, schema)
