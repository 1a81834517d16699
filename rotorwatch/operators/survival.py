"""Kaplan-Meier estimates of motor survival after an alert, accounting for right-censored observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log1p,
    struct,
    try_subtract,
    when,
)

from rotorwatch.domain import HOUR_MS, ROTOR_LOCK
from rotorwatch.functions.clock import floor_div
from rotorwatch.operators.ordered import with_preceding_aggregates
from rotorwatch.sources.folders import materialize

MAX_DURATION_MS = (1 << 63) - 1


def compute_time_to_lock(alerts: DataFrame) -> DataFrame:
    """Return each distinct alert's ``state``, the ``elapsed_ms`` to its motor's next rotor lock, and a ``failed`` flag.

    An alert with no later lock is right-censored at the fleet's last alert, and ``failed`` is false.
    """
    distinct_alerts = materialize(
        alerts.select("motor_id", "alert_ms", "state").distinct()
    )
    observation_end = lit(distinct_alerts.agg(F.max("alert_ms")).first()[0]).cast(
        "long"
    )
    # Sort by descending time so the next lock is a preceding row. A simultaneous lock sorts last and is excluded.
    reversed_time = bitwise_not("alert_ms")
    lock_ms = when(col("state") == ROTOR_LOCK, col("alert_ms"))
    with_sort_key = distinct_alerts.withColumn("order", struct(reversed_time, "state"))
    with_next_lock = with_preceding_aggregates(
        with_sort_key,
        ["motor_id"],
        "order",
        floor_div(reversed_time, HOUR_MS),
        lock_ms=(F.min, lock_ms),
    )
    elapsed = coalesce(
        try_subtract(coalesce("lock_ms", observation_end), "alert_ms"),
        lit(MAX_DURATION_MS),
    )
    return with_next_lock.select(
        "state", elapsed.alias("elapsed_ms"), col("lock_ms").isNotNull().alias("failed")
    )


def estimate_survival_curves(durations: DataFrame) -> DataFrame:
    """Estimate ``survival`` per state and duration, with ``at_risk``, ``failures`` and censored (``cut_off``) counts."""
    outcome_counts = count_if("failed").alias("failures"), count_if(
        ~col("failed")
    ).alias("cut_off")
    event_table = materialize(
        durations.groupBy("state", "elapsed_ms").agg(*outcome_counts)
    )

    exit_count = col("failures") + col("cut_off")
    negated_elapsed = -col("elapsed_ms")
    with_sort_key = event_table.withColumn("order", negated_elapsed)
    with_later_exits = with_preceding_aggregates(
        with_sort_key,
        ["state"],
        "order",
        floor_div(negated_elapsed, HOUR_MS),
        longer=(F.sum, exit_count),
    )
    at_risk = (exit_count + coalesce("longer", lit(0))).alias("at_risk")
    risk_table = materialize(
        with_later_exits.select("state", "elapsed_ms", at_risk, "failures", "cut_off")
    )

    # Sum the logarithms as decimals: the result is order-independent, which keeps the curve non-increasing.
    # The whole risk set can fail only at the last step, where the logarithm is null and survival is 0.
    log_factor = log1p(-col("failures") / col("at_risk")).cast("decimal(28, 24)")
    with_log_sums = with_preceding_aggregates(
        risk_table,
        ["state"],
        "elapsed_ms",
        floor_div("elapsed_ms", HOUR_MS),
        before=(F.sum, log_factor),
    )
    log_survival = coalesce("before", lit(0)).cast("decimal(28, 24)") + log_factor
    return with_log_sums.select(
        *risk_table.columns, coalesce(exp(log_survival), lit(0.0)).alias("survival")
    )
