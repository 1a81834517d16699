"""Deduplicate payloads and predictions to the latest record per motor in each three-second batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from rotorwatch.domain import FEATURES, STATES
from rotorwatch.functions.clock import to_batch_id, device_time
from rotorwatch.functions.metrics import feature_columns


def get_latest_per_batch(
    df: DataFrame, tiebreak_col: str, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` from the latest row per motor and arrival batch, by device time and then ``tiebreak_col``.

    Additional ``aggregates`` are computed over all rows in the group. Rows with a null ``motor_id`` are dropped.
    """
    latest = max_by(struct(*columns), struct(device_time(), tiebreak_col)).alias(
        "newest"
    )
    grouped = df.filter(col("motor_id").isNotNull()).groupBy(
        "motor_id", to_batch_id().alias("batch_id")
    )
    return grouped.agg(latest, *aggregates).select("*", "newest.*").drop("newest")


def get_latest_features(payloads: DataFrame, tiebreak_col: str) -> DataFrame:
    """Return the six features of the latest payload per motor and batch."""
    features_df = payloads.select(
        "motor_id", "arrival_ms", "millis", tiebreak_col, *feature_columns()
    )
    return get_latest_per_batch(features_df, tiebreak_col, FEATURES)


def prediction_rejection_reason() -> Column:
    """Return the reason a prediction is invalid, or null if it is valid."""
    return (
        when(col("motor_id").isNull(), "no_motor")
        .when(col("state").isNull(), "no_state")
        .when(~col("state").isin(*STATES), "unknown_state")
    )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions with a non-null ``motor_id`` and a known state."""
    return predictions.filter(col("motor_id").isNotNull() & col("state").isin(*STATES))


def filter_invalid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the invalid predictions with their rejection ``reason``."""
    return predictions.withColumn("reason", prediction_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_batch_states(predictions: DataFrame) -> DataFrame:
    """Return the latest valid predicted ``state`` per motor and batch, breaking ties by highest severity."""
    return get_latest_per_batch(
        filter_valid_predictions(predictions), "state", ["state"]
    )
