"""Jobs that train, evaluate and publish models, and profile their training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from rotorwatch.domain import FEATURES, ROTOR_LOCK
from rotorwatch.functions.metrics import feature_columns
from rotorwatch.models import drift, evaluation, gateway, lifetime
from rotorwatch.models.forest import NODE_COLUMNS, VOTE_COLUMNS, Forest
from rotorwatch.models.training import (
    fit_core_forest,
    prepare_examples,
    success,
    train_core,
)
from rotorwatch.operators.examples import STATUS_OK, parse_lines
from rotorwatch.operators.readings import get_complete_samples, samples
from rotorwatch.plans.inputs import (
    DEPLOYED,
    load_labelled_examples,
    load_alert_history,
    load_saved_forest,
    materialize_examples,
)
from rotorwatch.session import run_concurrently
from rotorwatch.sources import folders
from rotorwatch.sources.tables import load, ensure_min_partitions
from rotorwatch.sources.text_files import read_text_folder, write_text_folder

MAX_DEPTH_GRID = (5, 8, 12)
NUM_TREES_GRID = (10, 20)
NUM_FOLDS = 3


def _stage_training_text(spark: SparkSession, sf_dir: str) -> str:
    text_folder = folders.new_work_path(spark, "text")
    write_text_folder(load(spark, sf_dir, "training_lines"), text_folder)
    return text_folder


def parse_training_lines(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Parse labelled text files into an examples table, and write invalid lines with their rejection reason."""
    output_folder = home or folders.new_work_path(spark, "examples")
    parsed_df = parse_lines(
        read_text_folder(spark, _stage_training_text(spark, sf_dir))
    )
    target_table = when(col("status") == STATUS_OK, "examples").otherwise("rejects")
    return folders.write_partitioned_by_table(
        parsed_df, target_table, f"{output_folder}/parsed"
    )


def training_label_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class balance of the training data and each sensor's statistics per motor state."""
    return drift.profile_labels(load_labelled_examples(spark, sf_dir))


def train_core_model(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train the core classifier from text files, save it, and score the examples with the reloaded model."""
    output_folder = home or folders.new_work_path(spark, "core-model")
    train_core(
        spark,
        _stage_training_text(spark, sf_dir),
        f"{output_folder}/model",
        f"{output_folder}/rejects",
    )
    scored_df = Forest.load(spark, f"{output_folder}/model").with_votes(
        load_labelled_examples(spark, sf_dir)
    )
    return scored_df.select("line_id", "label", *VOTE_COLUMNS, "state")


def train_core_with_report(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train and save the core classifier on 70% of the training text, and report its errors on the holdout set."""
    output_folder = home or folders.new_work_path(spark, "reported-model")
    examples_df = prepare_examples(
        read_text_folder(spark, _stage_training_text(spark, sf_dir)),
        f"{output_folder}/rejects",
    )
    return evaluation.train_with_report(examples_df, f"{output_folder}/model")


def train_gateway_model(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train the lightweight gateway classifier from text files, and map its predictions back to the labels."""
    output_folder = home or folders.new_work_path(spark, "gateway-model")
    lines_df = read_text_folder(spark, _stage_training_text(spark, sf_dir))
    model = gateway.train_gateway(
        lines_df, f"{output_folder}/model", f"{output_folder}/rejects"
    )
    return gateway.apply_gateway(model, load_labelled_examples(spark, sf_dir)).select(
        "line_id",
        col("label").cast("string"),
        col("label_index").cast("int"),
        col("predicted_index").cast("int"),
        "predicted_label",
    )


def publish_gateway_model(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train the gateway classifier and publish it as a single PMML record for on-device scoring."""
    output_folder = home or folders.new_work_path(spark, "gateway-release")
    lines_df = ensure_min_partitions(load(spark, sf_dir, "training_lines"))
    gateway.release_gateway(
        lines_df,
        f"{output_folder}/outbox",
        f"{output_folder}/rejects",
        show=False,
        publish=True,
    )
    return folders.read_parts(spark, f"{output_folder}/outbox", gateway.RECORD_SCHEMA)


def evaluate_core_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the core classifier's error on a random 30% holdout of the labelled examples."""
    return evaluation.holdout_evaluation(materialize_examples(spark, sf_dir))


def export_core_forest(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train the core classifier, export it as a node table for the scoring jobs, and count the examples per node."""
    output_folder = home or folders.new_work_path(spark, "core-export")
    examples_df = materialize_examples(spark, sf_dir)
    forest = fit_core_forest(examples_df)
    forest.save(spark, f"{output_folder}/model")
    nodes_df = spark.read.parquet(
        folders.get_latest_version(spark, f"{output_folder}/model")
    )
    node_counts_df = nodes_df.join(
        evaluation.count_node_visits(examples_df, forest),
        ["tree_no", "node_no"],
        "left",
    )
    return node_counts_df.select(
        *NODE_COLUMNS, coalesce("lines", lit(0)).alias("lines")
    )


def tune_core_forest(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Tune the core forest's depth and tree count by three-fold cross-validation, then refit and save the best."""
    output_folder = home or folders.new_work_path(spark, "tuned-model")
    examples_df = materialize_examples(spark, sf_dir)
    results_df, (max_depth, num_trees) = evaluation.cross_validate(
        examples_df, MAX_DEPTH_GRID, NUM_TREES_GRID, NUM_FOLDS
    )
    fit_core_forest(examples_df, num_trees, max_depth).save(
        spark, f"{output_folder}/model"
    )
    return results_df


def retrain_and_promote(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Retrain the core classifier, and promote it only if it outperforms the deployed model on the holdout set."""
    output_folder = home or folders.new_work_path(spark, "promotion")
    if not folders.count_versions(spark, f"{output_folder}/model"):
        load_saved_forest(spark, sf_dir).save(spark, f"{output_folder}/model", DEPLOYED)
    is_holdout = pmod("line_id", lit(10)) >= 7
    return evaluation.promote_if_better(
        materialize_examples(spark, sf_dir),
        is_holdout,
        f"{output_folder}/model",
        f"{output_folder}/log",
    )


def core_vs_gateway_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the core and gateway models' predictions on the archived payloads."""
    examples_df = materialize_examples(spark, sf_dir)
    core_model, gateway_model = run_concurrently(
        spark,
        lambda: fit_core_forest(examples_df),
        lambda: gateway.fit_gateway_pipeline(examples_df),
    )

    def score_with_both_models(df: DataFrame) -> DataFrame:
        return gateway.apply_gateway(
            gateway_model, core_model.predict(df, "core_state")
        )

    core_success, gateway_success = (
        score_with_both_models(examples_df)
        .agg(success("core_state"), success("gateway_state"))
        .first()
    )
    scored_df = score_with_both_models(
        load(spark, sf_dir, "payload_archive").select(
            "payload_id", "motor_id", *feature_columns()
        )
    )
    return scored_df.select(
        "payload_id",
        "motor_id",
        "core_state",
        "gateway_state",
        (col("core_state") == col("gateway_state")).alias("agree"),
        lit(core_success).alias("core_success"),
        lit(gateway_success).alias("gateway_success"),
    )


def core_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the six sensors by feature importance in a newly trained core forest."""
    return evaluation.feature_importance(materialize_examples(spark, sf_dir))


def learn_time_to_failure(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train a model on the time from each sample to the next alert, and predict time to failure for every sample."""
    output_folder = home or folders.new_work_path(spark, "lifetime-model")
    samples_df = samples(load(spark, sf_dir, "telemetry"))
    return lifetime.train_and_predict(
        samples_df, load_alert_history(spark, sf_dir), f"{output_folder}/lifetime_model"
    ).drop(*FEATURES)


def learn_time_to_rotor_lock(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train a model on the rotor locks in the long-term wear data, and predict each sample's time to the next one."""
    output_folder = home or folders.new_work_path(spark, "wear-model")
    rotor_locks_df = load_alert_history(spark, sf_dir, "wear_alerts").filter(
        col("state") == ROTOR_LOCK
    )
    samples_df = samples(load(spark, sf_dir, "wear_telemetry"))
    return lifetime.train_and_predict(
        samples_df, rotor_locks_df, f"{output_folder}/lifetime_model"
    ).drop(*FEATURES)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily drift of live sensor values from the training data, to detect when retraining is needed."""
    examples_df = prepare_examples(load(spark, sf_dir, "training_lines"))
    return drift.population_stability(
        examples_df, load(spark, sf_dir, "payload_archive")
    )


def distance_from_healthy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each complete sample's Mahalanobis distance from healthy training data, to detect unknown faults."""
    complete_samples_df = get_complete_samples(load(spark, sf_dir, "telemetry"))
    return drift.with_mahalanobis_distance(
        complete_samples_df, load_labelled_examples(spark, sf_dir)
    ).drop(*FEATURES)
