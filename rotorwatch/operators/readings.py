"""Flattened readings in the telemetry table's format: one row per motor, metric and millisecond."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, posexplode, struct, when

from rotorwatch.domain import FEATURES, READING_KEY
from rotorwatch.functions.columns import is_finite
from rotorwatch.functions.metrics import prune_metric_fields, stored_metric_value


def flatten(payloads: DataFrame, message_id_col: str) -> DataFrame:
    """Explode each payload into one reading per metric, keeping the columns needed to sort by arrival."""
    exploded = payloads.select(
        "arrival_ms",
        message_id_col,
        "motor_id",
        "millis",
        posexplode(prune_metric_fields()).alias("metric_pos", "listed"),
    )
    return exploded.withColumns(
        {"metric": col("listed.name"), "value": stored_metric_value(col("listed"))}
    ).drop("listed")


def has_key() -> Column:
    """Check that a payload or reading has the non-null motor ID and timestamp required by the table's key."""
    return col("motor_id").isNotNull() & col("millis").isNotNull()


def arrival_order_columns(message_id_col: str) -> list[str]:
    """Return the columns that sort readings by arrival, then by position within the payload."""
    return ["arrival_ms", message_id_col, "metric_pos"]


def deduplicate_keep_first(readings: DataFrame, message_id_col: str) -> DataFrame:
    """Deduplicate readings by key, keeping the value that arrived first."""
    value = min_by("value", struct(*arrival_order_columns(message_id_col)))
    return readings.filter(has_key()).groupBy(*READING_KEY).agg(value.alias("value"))


def deduplicate_keep_last(readings: DataFrame, message_id_col: str) -> DataFrame:
    """Deduplicate readings by key, keeping the value that arrived last."""
    value = max_by("value", struct(*arrival_order_columns(message_id_col)))
    return readings.filter(has_key()).groupBy(*READING_KEY).agg(value.alias("value"))


def filter_finite_features(
    telemetry: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the finite readings of the given features."""
    return telemetry.filter(col("metric").isin(*features) & is_finite("value"))


def samples(telemetry: DataFrame) -> DataFrame:
    """Pivot to one row per motor and millisecond, with the six features as DOUBLE columns (null if missing)."""
    feature_cols = (
        F.max(when(col("metric") == name, col("value"))).cast("double").alias(name)
        for name in FEATURES
    )
    return telemetry.groupBy("motor_id", "millis").agg(*feature_cols)


def get_complete_samples(telemetry: DataFrame) -> DataFrame:
    """Return the samples that have a finite value for every feature."""
    return samples(filter_finite_features(telemetry)).dropna(subset=list(FEATURES))
