"""Jobs that score data with the saved forest models."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.models import evaluation, scoring
from rotorwatch.plans.inputs import (
    CANDIDATE,
    DEPLOYED,
    load_labelled_examples,
    load_saved_forest,
)
from rotorwatch.sources.tables import load


def score_payloads(
    spark: SparkSession, sf_dir: str, lifetime_model: str | None = None
) -> DataFrame:
    """Classify every archived payload with the deployed forest and estimate the time to failure."""
    payloads = load(spark, sf_dir, "payload_archive")
    forest = load_saved_forest(spark, sf_dir)
    return scoring.payload_verdicts(
        payloads,
        forest,
        "payload_id",
        "motor_id",
        "millis",
        lifetime_model=lifetime_model,
    )


def motors_due_for_service(
    spark: SparkSession, sf_dir: str, lifetime_model: str | None = None
) -> DataFrame:
    """Return each motor's latest state, expected failure time and location, for maintenance crews."""
    return scoring.service_schedule(
        load(spark, sf_dir, "payload_archive"),
        load_saved_forest(spark, sf_dir),
        lifetime_model,
    )


def backtest_alerts_on_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the deployed forest on the stored readings and return the resulting alerts and recoveries."""
    return scoring.backtest(
        load(spark, sf_dir, "telemetry"), load_saved_forest(spark, sf_dir)
    )


def faults_hidden_by_batching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the predicted faults that are missed because only the latest payload in each batch is scored."""
    return scoring.count_masked_faults(
        load(spark, sf_dir, "payload_archive"), load_saved_forest(spark, sf_dir)
    )


def compare_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the candidate forest in shadow mode and compare its states and alerts with the deployed one per motor."""
    deployed, candidate = (
        load_saved_forest(spark, sf_dir, name) for name in (DEPLOYED, CANDIDATE)
    )
    return scoring.shadow_run(
        load(spark, sf_dir, "payload_archive"), deployed, candidate
    )


def sensor_dropout_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how the deployed forest's predictions change when one sensor fails and is scored as zero."""
    return scoring.dropout_impact(
        load(spark, sf_dir, "payload_archive"), load_saved_forest(spark, sf_dir)
    )


def saved_model_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate both saved forests on the labelled examples: confusion matrix, recall and accuracy."""
    forests = {
        name: load_saved_forest(spark, sf_dir, name) for name in (DEPLOYED, CANDIDATE)
    }
    return evaluation.confusion_matrix(load_labelled_examples(spark, sf_dir), forests)
