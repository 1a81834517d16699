"""Approximate quantiles and distinct counts from mergeable, bounded-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from rotorwatch.domain import DAY_MS, SERIES_KEY
from rotorwatch.functions.clock import floor_to
from rotorwatch.functions.columns import integer_array, is_finite
from rotorwatch.operators.readings import has_key

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2^14 registers per HyperLogLog sketch: 16 kB, with a standard error of 0.8%.
DISTINCT_PRECISION = 14
DISTINCT_COUNTS = {
    "motors": ("motor_id",),
    "series": SERIES_KEY,
    "samples": ("motor_id", "millis"),
}


def _approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_daily_quantiles(telemetry: DataFrame) -> DataFrame:
    """Compute the fleet-wide count and approximate p01, p50, p95 and p99 of finite values per metric and day."""
    grouped = telemetry.filter(is_finite("value")).groupBy(
        "metric", floor_to("millis", DAY_MS).alias("day_ms")
    )
    probabilities = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return grouped.agg(
        count("*").alias("readings"), *_approx_quantiles("value", probabilities)
    )


def estimate_arrival_delays(payloads: DataFrame) -> DataFrame:
    """Summarise payload arrival delays per motor. A negative delay means the motor's clock is ahead."""
    delays = payloads.filter(has_key()).withColumn(
        "delay", col("arrival_ms") - col("millis")
    )
    return delays.groupBy("motor_id").agg(
        count("*").alias("payloads"),
        count_if(col("delay") < 0).alias("clock_ahead"),
        F.max("delay").alias("max_ms"),
        *_approx_quantiles("delay", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}),
    )


def daily_activity(telemetry: DataFrame) -> DataFrame:
    """Compute each day's reading count and HyperLogLog sketches of its distinct motors, series and samples."""
    hashes = {name: xxhash64(*key) for name, key in DISTINCT_COUNTS.items()}
    sketches = (
        hll_sketch_agg(key_hash, DISTINCT_PRECISION).alias(name)
        for name, key_hash in hashes.items()
    )
    return telemetry.groupBy(floor_to("millis", DAY_MS).alias("day_ms")).agg(
        count("*").alias("readings"), *sketches
    )


def estimate_trailing_activity(
    daily_sketches: DataFrame, span_days: Sequence[int]
) -> DataFrame:
    """Estimate activity over the trailing windows of ``span_days`` calendar days that end on each input day."""
    exploded = daily_sketches.withColumn(
        "span_days", explode(integer_array(span_days).cast("array<int>"))
    ).withColumn(
        "days_later", explode(sequence(lit(0), col("span_days").cast("long") - 1))
    )
    return (
        exploded.groupBy(
            (col("day_ms") + col("days_later") * DAY_MS).alias("day_ms"), "span_days"
        )
        .agg(
            F.min("days_later").alias("days_later"),
            F.sum("readings").alias("readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNTS
            ),
        )
        .filter(col("days_later") == 0)
        .drop("days_later")
    )
