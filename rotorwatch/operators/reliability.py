"""Reliability reports on motor state histories. Each expects one ``state`` per ``motor_id`` and ``batch_id``."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from rotorwatch.domain import (
    BAD_POWER_SUPPLY,
    BATCH_MS,
    FAULTS,
    HEALTHY,
    HOUR_MS,
    ROTOR_LOCK,
    STATES,
)
from rotorwatch.functions.clock import batch_end_ms, device_time, floor_div
from rotorwatch.functions.columns import array_scan
from rotorwatch.operators.batches import get_latest_per_batch, filter_valid_predictions
from rotorwatch.operators.debounce import (
    BATCHES_PER_DAY,
    debounce,
    debounce_per_threshold,
    debounce_resumed,
)
from rotorwatch.operators.grids import densify_counts
from rotorwatch.operators.latch import CLEAR, RAISE, Latch
from rotorwatch.operators.lookup import salted_left_join
from rotorwatch.operators.ordered import with_preceding_aggregates


def _when_transition(transition: str, value_col: str = "batch_id") -> Column:
    """Return ``value_col`` for rows with the given transition, and null otherwise."""
    return when(col("transition") == transition, col(value_col))


def build_alert_episodes(states: DataFrame) -> DataFrame:
    """Return one row per alert: when it was raised and cleared, and how many faults it suppressed while open."""
    is_suppressed = col("transition").isNull()
    return (
        debounce(states)
        .filter(col("scheduled") | (col("transition") == CLEAR))
        .groupBy("motor_id", "episode_no")
        .agg(
            F.max(_when_transition(RAISE, "state")).alias("state"),
            F.max(_when_transition(RAISE)).alias("raised_batch"),
            F.max(_when_transition(CLEAR)).alias("cleared_batch"),
            count_if(is_suppressed & (col("state") == BAD_POWER_SUPPLY)).alias(
                "suppressed_power"
            ),
            count_if(is_suppressed & (col("state") == ROTOR_LOCK)).alias(
                "suppressed_locks"
            ),
        )
    )


def status(states: DataFrame) -> DataFrame:
    """Return each motor's final latch state and latest alert."""
    return (
        debounce(states)
        .groupBy("motor_id")
        .agg(
            *(max_by(name, "batch_id").alias(name) for name in Latch._fields),
            max_by("state", _when_transition(RAISE)).alias("last_alert_state"),
            batch_end_ms(F.max(_when_transition(RAISE))).alias("last_alert_ms"),
        )
    )


def compute_reliability_metrics(states: DataFrame) -> DataFrame:
    """Compute each motor's alert counts by fault, mean time to recovery and mean time between alerts."""
    n_raises = count(_when_transition(RAISE))
    n_clears = count(_when_transition(CLEAR))
    # Raises and clears alternate, so the sums pair up once the last raise is excluded if it is still open.
    cleared_raise_sum = F.sum(_when_transition(RAISE)) - when(
        n_raises > n_clears, F.max(_when_transition(RAISE))
    ).otherwise(0)
    raise_span = F.max(_when_transition(RAISE)) - F.min(_when_transition(RAISE))
    return (
        debounce(states)
        .groupBy("motor_id")
        .agg(
            count("*").alias("batches"),
            count_if(_when_transition(RAISE, "state") == BAD_POWER_SUPPLY).alias(
                "power_alerts"
            ),
            count_if(_when_transition(RAISE, "state") == ROTOR_LOCK).alias(
                "lock_alerts"
            ),
            try_divide(
                (F.sum(_when_transition(CLEAR)) - cleared_raise_sum) * BATCH_MS,
                n_clears,
            ).alias("mean_recovery_ms"),
            try_divide(raise_span * BATCH_MS, n_raises - 1).alias("mean_between_ms"),
        )
    )


def sweep_thresholds(states: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count fleet-wide alerts, alerted motors and open alerts for each debounce threshold and fault."""
    raised_fault = _when_transition(RAISE, "state")
    open_fault = max_by("state", "batch_id")
    fault_counts = [
        struct(
            lit(fault).alias("state"),
            count_if(raised_fault == fault).alias("alerts"),
            (count_if(raised_fault == fault) > 0).cast("long").alias("motors"),
            (open_fault == fault).cast("long").alias("still_open"),
        )
        for fault in FAULTS
    ]
    counts_by_motor = (
        debounce_per_threshold(states, thresholds)
        .filter(col("transition").isNotNull())
        .groupBy("threshold", "motor_id")
        .agg(array(*fault_counts).alias("faults"))
    )
    return densify_counts(
        counts_by_motor.select("threshold", inline("faults")),
        threshold=thresholds,
        state=list(FAULTS),
    )


def advance_snapshots(predictions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Resume each motor's latch from its latest snapshot and apply the predictions that arrived since.

    Returns new snapshots with this run's ``raises`` and ``clears``. ``saved_ms`` is a high-water mark at the
    end of the motor's last batch, so reprocessing the same predictions does not count them twice.
    """
    latest_snapshots = (
        snapshots.filter(col("motor_id").isNotNull())
        .groupBy("motor_id")
        .agg(
            F.max("saved_ms").alias("saved_ms"),
            *(max_by(name, "saved_ms").alias(name) for name in Latch._fields),
        )
    )
    # Deduplicate to one row per motor and millisecond, so salting by hour bounds a motor's rows per join task.
    deduplicated = (
        filter_valid_predictions(predictions)
        .groupBy("motor_id", "arrival_ms")
        .agg(F.max(struct(device_time().alias("millis"), "state")).alias("newest"))
        .select(
            "motor_id",
            "arrival_ms",
            "newest.*",
            floor_div("arrival_ms", HOUR_MS).alias("hour"),
        )
    )
    unprocessed = salted_left_join(
        deduplicated, latest_snapshots, "motor_id", "hour"
    ).filter(col("saved_ms").isNull() | (col("arrival_ms") >= col("saved_ms")))
    debounced = debounce_resumed(
        get_latest_per_batch(unprocessed, "state", ["state", *Latch._fields])
    )
    history = debounced.withColumn("saved_ms", batch_end_ms()).unionByName(
        latest_snapshots, allowMissingColumns=True
    )
    return history.groupBy("motor_id").agg(
        F.max("saved_ms").alias("saved_ms"),
        *(max_by(name, "saved_ms").alias(name) for name in Latch._fields),
        count(_when_transition(RAISE)).alias("raises"),
        count(_when_transition(CLEAR)).alias("clears"),
    )


def estimate_lock_risk(states: DataFrame, max_horizon: int) -> DataFrame:
    """Estimate the probability of a rotor lock within 1 to ``max_horizon`` batches, using a Markov chain per motor.

    Transition counts use Laplace (add-one) smoothing, so no transition has zero probability.
    """
    day = floor_div("batch_id", BATCHES_PER_DAY)
    transitions = with_preceding_aggregates(
        states,
        ["motor_id"],
        "batch_id",
        day,
        previous=(F.max, struct("batch_id", "state")),
    )
    running_states = (HEALTHY, BAD_POWER_SUPPLY)

    def transition_prob(source: int, target: int) -> Column:
        is_from_source = col("previous.state") == source
        return (count_if(is_from_source & (col("state") == target)) + 1) / (
            count_if(is_from_source) + len(STATES)
        )

    matrices = transitions.groupBy("motor_id").agg(
        max_by("state", "batch_id").alias("latest_state"),
        *(
            transition_prob(source, target).alias(f"from_{source}_to_{target}")
            for source, target in product(STATES, STATES)
        ),
    )

    def step(probs: Column, _: Column) -> Column:
        """Advance the state distribution by one batch, treating rotor lock as an absorbing state."""
        next_probs = [
            sum(
                probs[source] * col(f"from_{source}_to_{target}")
                for source in running_states
            )
            for target in STATES
        ]
        next_probs[ROTOR_LOCK] += probs[ROTOR_LOCK]
        return array(*next_probs)

    matrix_rows = (
        array(*(f"from_{source}_to_{target}" for target in STATES)) for source in STATES
    )
    one_step_probs = get(array(*matrix_rows), "latest_state")
    distributions = F.slice(
        array_scan(sequence(lit(1), lit(max_horizon)), one_step_probs, step),
        1,
        max_horizon,
    )
    return matrices.select(
        "motor_id", "latest_state", posexplode(distributions).alias("place", "mass")
    ).select(
        "motor_id",
        (col("place") + 1).alias("horizon"),
        "latest_state",
        least(col("mass")[ROTOR_LOCK], lit(1.0)).alias("risk"),
    )
