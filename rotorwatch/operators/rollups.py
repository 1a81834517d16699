"""Exact hourly and daily rollups of stored readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_pop,
    struct,
    when,
)

from rotorwatch.domain import DAY_MS, HOUR_MS, SERIES_KEY
from rotorwatch.functions.clock import floor_to
from rotorwatch.functions.columns import is_finite


def value_statistics(value: Column | str) -> list[Column]:
    """Return the ``min_value``, ``max_value`` and ``mean_value`` aggregate expressions."""
    return [
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
    ]


def population_stddev(value: Column | str) -> Column:
    """Return the population stddev, forced to 0 for constant input since merging partial aggregates adds rounding error."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def hourly_rollup(telemetry: DataFrame) -> DataFrame:
    """Count readings per series and hour, and compute statistics over the finite values."""
    finite_value = when(is_finite("value"), col("value"))
    return telemetry.groupBy(
        *SERIES_KEY, floor_to("millis", HOUR_MS).alias("hour_ms")
    ).agg(
        count("*").alias("readings"),
        count(finite_value).alias("finite_readings"),
        *value_statistics(finite_value),
        population_stddev(finite_value).alias("stddev_value"),
        max_by(finite_value, when(is_finite("value"), col("millis"))).alias(
            "latest_value"
        ),
    )


def compute_daily_totals(telemetry: DataFrame) -> DataFrame:
    """Compute partial aggregates per series and day that can be merged with others for the same day."""
    finite_value = when(is_finite("value"), col("value"))
    return telemetry.groupBy(
        *SERIES_KEY, floor_to("millis", DAY_MS).alias("day_ms")
    ).agg(
        count("*").alias("readings"),
        count(finite_value).alias("finite_readings"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.sum(finite_value).alias("value_sum"),
    )


def rank_daily_peaks(readings: DataFrame, top_n: int) -> DataFrame:
    """Return the top N motors per day and metric by peak of their finite readings, breaking ties by earliest peak."""
    peaks = readings.groupBy(
        floor_to("millis", DAY_MS).alias("day_ms"), "metric", "motor_id"
    ).agg(
        F.max("value").alias("peak_value"),
        min_by("millis", struct(-col("value"), "millis")).alias("peak_millis"),
    )
    # Spark also applies the rank limit before the shuffle, so no task receives the whole fleet for a day.
    rank_window = Window.partitionBy("day_ms", "metric").orderBy(
        desc("peak_value"), "peak_millis", "motor_id"
    )
    ranked = peaks.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        "day_ms", "metric", "place", "motor_id", "peak_value", "peak_millis"
    )


def find_hot_series(telemetry: DataFrame, min_fraction: float) -> DataFrame:
    """Return the series that account for at least ``min_fraction`` of all readings.

    Counts are exact. Each task shuffles one partial count per series, which costs no more than a sketch would.
    """
    total = telemetry.count()
    series_counts = telemetry.groupBy(*SERIES_KEY).agg(count("*").alias("readings"))
    hot_series = series_counts.filter(col("readings") / max(total, 1) >= min_fraction)
    return hot_series.withColumn("total_readings", lit(total).cast("long"))
