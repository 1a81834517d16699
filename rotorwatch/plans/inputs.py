"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.functions.metrics import prune_metric_fields
from rotorwatch.models.forest import Forest
from rotorwatch.models.training import prepare_examples
from rotorwatch.operators.alerts import extract_alerts
from rotorwatch.operators.batches import get_batch_states
from rotorwatch.operators.examples import parse_lines, filter_valid_lines
from rotorwatch.sources.tables import load, ensure_min_partitions

DEPLOYED, CANDIDATE = "deployed", "candidate"


def load_saved_forest(
    spark: SparkSession, sf_dir: str, model_name: str = DEPLOYED
) -> Forest:
    """Load a saved forest classifier by name."""
    return Forest.from_table(load(spark, sf_dir, "saved_forests"), model_name)


def load_sensor_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the archived payloads, pruning the fields that neither storage nor scoring reads."""
    return (
        load(spark, sf_dir, "payload_archive")
        .drop("gps", "body")
        .withColumn("metrics", prune_metric_fields())
    )


def load_labelled_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lazily parse the valid training lines, for jobs that read them once."""
    return filter_valid_lines(parse_lines(load(spark, sf_dir, "training_lines")))


def materialize_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and materialize the valid training lines, for jobs that read them repeatedly."""
    return prepare_examples(
        ensure_min_partitions(load(spark, sf_dir, "training_lines"))
    )


def load_gateway_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the state that the gateways predicted for each motor and batch."""
    return get_batch_states(load(spark, sf_dir, "gateway_predictions"))


def load_alert_history(
    spark: SparkSession, sf_dir: str, table_name: str = "alert_log"
) -> DataFrame:
    """Load alerts from the well-formed messages in a log table, without deduplicating them."""
    return extract_alerts(load(spark, sf_dir, table_name))
