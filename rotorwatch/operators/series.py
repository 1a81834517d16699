"""Time series operators for sensor data: resampling, smoothing, anomaly detection, sessionization and stuck sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from rotorwatch.domain import (
    BATCH_MS,
    DAY_MS,
    FEATURES,
    HOUR_MS,
    MINUTE_MS,
    READING_KEY,
    SERIES_KEY,
)
from rotorwatch.functions.clock import floor_div
from rotorwatch.functions.columns import is_finite
from rotorwatch.operators.ordered import Fold, collapse_runs, fold_blocks, pack_blocks
from rotorwatch.operators.readings import filter_finite_features
from rotorwatch.operators.trailing import TrailingWindow

STEPS_PER_BLOCK = 10_000

# Blocks are smoothed in memory. A series has at most one reading per millisecond, so a block holds under a million.
SMOOTHING_BLOCK_MS = 15 * MINUTE_MS
SMOOTHING_BLOCKS_PER_GROUP = 4096


def resample(
    telemetry: DataFrame, step_ms: int = BATCH_MS, max_fill_steps: int = 10
) -> DataFrame:
    """Resample each motor's features to a regular grid, forward-filling finite values for up to ``max_fill_steps``.

    Readings are first reduced to the latest per step. Steps near the end of a block are replicated into the
    next block, so that each block can be forward-filled independently.
    """
    latest_values = (
        max_by("value", when(col("metric") == name, col("millis"))).alias(name)
        for name in FEATURES
    )
    step = floor_div(col("millis") - 1, step_ms) + 1
    steps = (
        filter_finite_features(telemetry)
        .groupBy("motor_id", step.alias("step"))
        .agg(*latest_values)
    )

    expiry_step = col("step") + max_fill_steps - 1
    block_ids = sequence(
        floor_div("step", STEPS_PER_BLOCK), floor_div(expiry_step, STEPS_PER_BLOCK)
    )
    block_window = Window.partitionBy("motor_id", "block").orderBy("step")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    block_start = col("block") * STEPS_PER_BLOCK
    filled = steps.withColumn("block", explode(block_ids)).select(
        "motor_id",
        greatest("step", block_start).alias("first"),
        least(
            expiry_step,
            lead("step").over(block_window) - 1,
            block_start + STEPS_PER_BLOCK - 1,
        ).alias("last"),
        *(
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in FEATURES
        ),
        *(
            F.max(when(col(name).isNotNull(), expiry_step))
            .over(running_window)
            .alias(f"{name}_until")
            for name in FEATURES
        ),
    )
    grid = filled.filter(col("first") <= col("last")).withColumn(
        "step", explode(sequence("first", "last"))
    )
    unexpired_values = (
        when(col("step") <= col(f"{name}_until"), col(name)).alias(name)
        for name in FEATURES
    )
    return grid.select(
        "motor_id", (col("step") * step_ms).alias("grid_ms"), *unexpired_values
    )


def smooth(telemetry: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Return each finite reading with its series' exponential moving average (EMA), using smoothing factor ``alpha``.

    The EMA is linear in its initial value. Each block is summarised by its final EMA when seeded with its own
    first value; any other seed shifts that result by the difference, decayed over the length of the block.
    """

    def update_ema(ema: Column, reading: Column) -> Column:
        value = reading["value"].cast("double")
        return coalesce(ema + alpha * (value - ema), value)

    def build_summary(first: Column, end: Column, decay: Column) -> Column:
        return struct(first.alias("first"), end.alias("end"), decay.alias("decay"))

    def summarise_block(readings: Column) -> Column:
        first = readings[0]["value"].cast("double")
        return build_summary(
            first,
            aggregate(readings, first, update_ema),
            F.pow(lit(1 - alpha), size(readings)),
        )

    def apply_summary(ema: Column, summary: Column) -> Column:
        return coalesce(
            summary["end"] + summary["decay"] * (ema - summary["first"]), summary["end"]
        )

    def merge_summaries(earlier: Column, later: Column) -> Column:
        return build_summary(
            earlier["first"],
            apply_summary(earlier["end"], later),
            earlier["decay"] * later["decay"],
        )

    finite_readings = telemetry.filter(is_finite("value")).select(*READING_KEY, "value")
    blocks = pack_blocks(
        finite_readings, SERIES_KEY, "millis", floor_div("millis", SMOOTHING_BLOCK_MS)
    )
    fold = Fold(update_ema, summarise_block, apply_summary, merge_summaries)
    smoothed = fold_blocks(
        blocks, SERIES_KEY, lit(None).cast("double"), fold, [SMOOTHING_BLOCKS_PER_GROUP]
    )
    return smoothed.select(*READING_KEY, "value", col("after").alias("smoothed"))


def detect_anomalies(
    telemetry: DataFrame,
    span_ms: int = MINUTE_MS,
    min_readings: int = 10,
    max_z: float = 4.0,
) -> DataFrame:
    """Return the finite readings whose absolute z-score against their series' trailing window exceeds ``max_z``."""
    window = TrailingWindow(SERIES_KEY, span_ms)
    partial_stats = {
        f"{side}_{name}": coalesce(partial_stat, lit(0))
        for name, agg_func in {
            "count": F.count,
            "mean": avg,
            "variance": var_pop,
        }.items()
        for side, partial_stat in zip(
            ("older", "newer"), window.halves(agg_func, "value")
        )
    }
    readings = window.with_echoes(telemetry.filter(is_finite("value")), "millis")
    with_stats = window.dealt(readings, 2 * telemetry.count()).withColumns(
        partial_stats
    )

    # Merge the partial sums of squares as in Chan, Golub and LeVeque (1983) to avoid catastrophic cancellation.
    older_count = col("older_count")
    newer_count = col("newer_count")
    count = older_count + newer_count
    mean = try_divide(
        older_count * col("older_mean") + newer_count * col("newer_mean"), count
    )
    between_sum_sq = try_divide(
        F.pow(col("newer_mean") - col("older_mean"), 2) * older_count * newer_count,
        count,
    )
    total_sum_sq = (
        older_count * col("older_variance")
        + newer_count * col("newer_variance")
        + between_sum_sq
    )
    z_score = try_divide(col("value") - mean, sqrt(try_divide(total_sum_sq, count - 1)))
    return with_stats.filter(
        ~col("echo") & (count >= min_readings) & (F.abs(z_score) > max_z)
    ).select(
        *READING_KEY,
        "value",
        count.alias("baseline_readings"),
        mean.alias("baseline_mean"),
        z_score.alias("z_score"),
    )


def sessionize(telemetry: DataFrame, max_gap_ms: int = MINUTE_MS) -> DataFrame:
    """Split each motor's readings into sessions at gaps over ``max_gap_ms``, and report the gap before each session."""
    # A slot of max_gap_ms cannot contain a session break, so only one aggregated row per slot needs sorting.
    slots = telemetry.groupBy(
        "motor_id", floor_div("millis", max_gap_ms).alias("slot")
    ).agg(
        F.min("millis").alias("start_ms"),
        F.max("millis").alias("end_ms"),
        count_distinct("millis").alias("samples"),
        F.count("*").alias("readings"),
    )
    sessions = collapse_runs(
        slots,
        ["motor_id"],
        floor_div("start_ms", DAY_MS),
        lambda previous: col("start_ms") - previous("end_ms") <= max_gap_ms,
        {"samples": F.sum, "readings": F.sum},
    )
    gap_before = (col("start_ms") - col("previous_end_ms")).alias("silence_before_ms")
    return sessions.select(
        "motor_id", "start_ms", "end_ms", "samples", "readings", gap_before
    )


def find_stuck_runs(telemetry: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings in which a feature has the same finite value."""
    intervals = telemetry.filter(col("metric").isin(*FEATURES)).select(
        *SERIES_KEY,
        col("millis").alias("start_ms"),
        col("millis").alias("end_ms"),
        lit(1).alias("readings"),
        when(is_finite("value"), col("value")).alias("value"),
    )
    runs = collapse_runs(
        intervals,
        SERIES_KEY,
        floor_div("start_ms", HOUR_MS),
        lambda previous: col("value") == previous("value"),
        {"readings": F.sum, "value": F.max},
        keep=(col("readings") >= min_readings) & col("value").isNotNull(),
    )
    return runs.select(*SERIES_KEY, "start_ms", "end_ms", "readings", "value")
