"""Motor sensor profiles: statistics by reported state and before alerts, correlations and wear trends."""

from collections.abc import Callable
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    explode,
    first,
    greatest,
    inline,
    last,
    least,
    lit,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from rotorwatch.domain import DAY_MS, FEATURES, MINUTE_MS, SECOND_MS, SERIES_KEY
from rotorwatch.functions.clock import floor_div, shift_time
from rotorwatch.functions.columns import is_finite
from rotorwatch.operators.batches import filter_valid_predictions
from rotorwatch.operators.ranks import get_values_at_ranks
from rotorwatch.operators.readings import filter_finite_features, samples
from rotorwatch.operators.rollups import value_statistics
from rotorwatch.operators.slopes import compute_median_slopes
from rotorwatch.operators.trailing import TrailingWindow
from rotorwatch.sources.folders import materialize

UNKNOWN_STATE = -1
STATE_BLOCK_MS = 10 * MINUTE_MS
PROFILE_AGGREGATES = {
    "mean": avg,
    "variance": var_pop,
    "least": F.min,
    "greatest": F.max,
}


def with_reported_state(
    readings: DataFrame, predictions: DataFrame, max_age_ms: int
) -> DataFrame:
    """Add the motor's latest predicted ``state`` to each reading, or -1 if there is none within ``max_age_ms``.

    This as-of join unions readings and predictions and sorts them within time blocks. Each prediction is
    replicated to the later blocks in which it is still valid.
    """
    reported_states = (
        filter_valid_predictions(predictions)
        .filter(col("millis").isNotNull())
        .groupBy("motor_id", "millis")
        .agg(F.max("state").alias("reported"))
    )
    blocks = sequence(
        floor_div("millis", STATE_BLOCK_MS),
        floor_div(col("millis") + max_age_ms, STATE_BLOCK_MS),
    )
    combined = readings.withColumn(
        "block", floor_div("millis", STATE_BLOCK_MS)
    ).unionByName(
        reported_states.withColumn("block", explode(blocks)), allowMissingColumns=True
    )
    asof_window = (
        Window.partitionBy("motor_id", "block")
        .orderBy("millis", asc_nulls_last("reported"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    age_ms = col("millis") - F.max(
        when(col("reported").isNotNull(), col("millis"))
    ).over(asof_window)
    state = when(
        age_ms <= max_age_ms, last("reported", ignorenulls=True).over(asof_window)
    ).otherwise(UNKNOWN_STATE)
    return (
        combined.withColumn("state", state)
        .filter(col("reported").isNull())
        .select(*readings.columns, "state")
    )


def profile_by_state(
    telemetry: DataFrame, predictions: DataFrame, max_age_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Compute statistics per motor, feature and gateway-reported state."""
    labelled = with_reported_state(
        filter_finite_features(telemetry), predictions, max_age_ms
    )
    return labelled.groupBy(*SERIES_KEY, "state").agg(
        F.count("*").alias("readings"), *value_statistics("value")
    )


def _filter_to_alert_slots(
    readings: DataFrame, slotted_alerts: DataFrame, window: TrailingWindow
) -> DataFrame:
    """Keep readings and their replicas in slots where the motor has an alert. Readings are joined once, unsorted."""
    source_slots = (
        slotted_alerts.select("motor_id", col("slot").alias("asked"))
        .withColumn("slot", explode(array(col("asked") - 1, "asked")))
        .groupBy("motor_id", "slot")
        .agg(F.min("asked").alias("first_asked"), F.max("asked").alias("last_asked"))
    )
    candidates = window.place(readings, col("millis")).join(
        source_slots.hint("shuffle_hash"), ["motor_id", "slot"]
    )
    is_alert_slot = col("slot").between(col("first_asked"), col("last_asked"))
    return (
        window.with_echoes(candidates, "millis")
        .filter(is_alert_slot)
        .drop("first_asked", "last_asked")
    )


def profile_before_alerts(
    telemetry: DataFrame, alerts: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute statistics per distinct alert and feature over the trailing window that ends at the alert."""
    window = TrailingWindow(SERIES_KEY, window_ms)
    slotted_alerts = window.place(
        alerts.select("motor_id", "alert_ms", "state").distinct(),
        shift_time("alert_ms", 1),
    )
    combined = _filter_to_alert_slots(
        filter_finite_features(telemetry), slotted_alerts, window
    ).unionByName(
        slotted_alerts.withColumn("metric", explode(lit(list(FEATURES)))),
        allowMissingColumns=True,
    )
    combined = window.dealt(
        combined, 2 * telemetry.count() + len(FEATURES) * alerts.count()
    )
    count = window.sum(lit(1))
    older_half_latest, _ = window.halves(partial(first, ignorenulls=True), "value")
    _, newer_half_latest = window.halves(partial(last, ignorenulls=True), "value")
    profiles = combined.select(
        "motor_id",
        "alert_ms",
        "state",
        "metric",
        count.alias("readings"),
        least(*window.halves(F.min, "value")).alias("min_value"),
        greatest(*window.halves(F.max, "value")).alias("max_value"),
        try_divide(window.sum("value"), count).alias("mean_value"),
        coalesce(newer_half_latest, older_half_latest).alias("latest_value"),
    )
    return profiles.filter(col("alert_ms").isNotNull())


def compute_correlations(telemetry: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per motor and feature pair, over the samples where both are finite.

    Moments are computed once per combination of finite features, of which there are at most 64. For each
    pair, the moments of all combinations that contain both features are then pooled.
    """
    pairs = list(combinations(FEATURES, 2))
    finite_samples = samples(
        telemetry.withColumn("value", when(is_finite("value"), col("value")))
    )
    finite_mask = sum(
        col(name).isNotNull().cast("int") * (1 << index)
        for index, name in enumerate(FEATURES)
    )
    moments = finite_samples.groupBy("motor_id", finite_mask).agg(
        F.count("*").alias("n"),
        *(
            struct(
                *(agg(name).alias(stat) for stat, agg in PROFILE_AGGREGATES.items())
            ).alias(name)
            for name in FEATURES
        ),
        *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )

    def build_pair_struct(a: str, b: str) -> Column:
        part = struct(
            "n",
            col(a).alias("a"),
            col(b).alias("b"),
            col(f"{a}_{b}").alias("covariance"),
        )
        part_or_null = when(col(f"{a}_{b}").isNotNull(), part)
        return struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            part_or_null.alias("part"),
        )

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            "parts", lit(0.0), lambda acc, part: acc + part["n"] * term(part)
        )

    def mean_delta(part: Column, side: str) -> Column:
        return part[side]["mean"] - col(f"mean_{side}")

    def root_sum_squares(side: str) -> Column:
        has_variance = array_min(f"parts.{side}.least") < array_max(
            f"parts.{side}.greatest"
        )
        return when(
            has_variance,
            sqrt(
                weighted_sum(
                    lambda part: part[side]["variance"] + mean_delta(part, side) ** 2
                )
            ),
        )

    sample_count = F.sum("part.n")
    pooled = (
        moments.select(
            "motor_id", inline(array(*(build_pair_struct(a, b) for a, b in pairs)))
        )
        .groupBy("motor_id", "feature_a", "feature_b")
        .agg(
            coalesce(sample_count, lit(0)).alias("samples"),
            collect_list("part").alias("parts"),
            *(
                (F.sum(col("part.n") * col(f"part.{side}.mean")) / sample_count).alias(
                    f"mean_{side}"
                )
                for side in "ab"
            ),
        )
    )
    co_moment = weighted_sum(
        lambda part: part["covariance"] + mean_delta(part, "a") * mean_delta(part, "b")
    )
    correlations = pooled.withColumn(
        "r", try_divide(co_moment, root_sum_squares("a") * root_sum_squares("b"))
    )
    clamped = when(F.abs("r") > 1, signum("r")).otherwise(col("r"))
    return correlations.select(
        "motor_id", "feature_a", "feature_b", "samples", clamped.alias("correlation")
    )


def _median_ranks(count: Column) -> list[Column]:
    return [floor_div(count + 1, 2), floor_div(count, 2) + 1]


def compute_wear_trend(telemetry: DataFrame, metric: str = "vibration") -> DataFrame:
    """Compute, for each motor, the median of a metric's daily medians and their Theil-Sen slope per day."""
    values = filter_finite_features(telemetry, [metric]).select(
        "motor_id",
        floor_div("millis", DAY_MS).alias("day"),
        col("value").cast("double"),
    )
    middle_values = get_values_at_ranks(
        values, ["motor_id", "day"], _median_ranks, bands_per_octave=16
    )
    daily_medians = materialize(
        middle_values.groupBy("motor_id", "day").agg(avg("value").alias("level"))
    )
    middle_medians = get_values_at_ranks(
        daily_medians.withColumnRenamed("level", "value"),
        ["motor_id"],
        _median_ranks,
        16,
    )
    motor_medians = middle_medians.groupBy("motor_id").agg(
        avg("value").alias("median_level")
    )
    slopes = compute_median_slopes(daily_medians.toDF("key", "x", "y")).toDF(
        "motor_id", "slope_per_day"
    )
    day_counts = daily_medians.groupBy("motor_id").agg(F.count("*").alias("days"))
    return day_counts.join(motor_medians, "motor_id").join(slopes, "motor_id", "left")
