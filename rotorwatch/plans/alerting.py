"""Jobs that debounce the motor states predicted by edge gateways."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rotorwatch.operators import reliability
from rotorwatch.operators.batches import get_batch_states, filter_invalid_predictions
from rotorwatch.operators.debounce import debounce
from rotorwatch.plans.inputs import load_gateway_states
from rotorwatch.sources.folders import materialize, new_work_path, write_part
from rotorwatch.sources.outbox import open_outbox, post_alerts
from rotorwatch.sources.tables import load

SWEPT_THRESHOLDS = range(1, 9)
RISK_HORIZONS = 20


def alert_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all debounced raise and clear transitions in the stored history, as a backfill of the streaming output."""
    transitions = debounce(load_gateway_states(spark, sf_dir)).filter(
        col("transition").isNotNull()
    )
    return transitions.select("motor_id", "batch_id", "transition", "state")


def fault_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return debounced fault episodes, counting the rotor locks and power faults suppressed by each open alert."""
    return reliability.build_alert_episodes(load_gateway_states(spark, sf_dir))


def motor_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each motor's final debounce state: open-alert flag, last counted state, state count and last alert."""
    return reliability.status(load_gateway_states(spark, sf_dir))


def resume_from_snapshots(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Resume debouncing from state snapshots so that open alerts are not raised again, and save new snapshots."""
    output_dir = home or new_work_path(spark, "snapshots")
    updated_snapshots = reliability.advance_snapshots(
        load(spark, sf_dir, "gateway_predictions"),
        load(spark, sf_dir, "scheduler_snapshots"),
    )
    return materialize(updated_snapshots, f"{output_dir}/snapshots").drop("saved_ms")


def alert_outbox(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Write a JSON maintenance event to an outbox for each debounced fault, addressed to the motor's topic."""
    output_dir = home or new_work_path(spark, "outbox")
    predictions = load(spark, sf_dir, "gateway_predictions")
    write_part(filter_invalid_predictions(predictions), f"{output_dir}/ignored")
    outbox = open_outbox(spark, f"{output_dir}/outbox")
    post_alerts(outbox, debounce(get_batch_states(predictions)))
    return outbox.read().select(
        "motor_id", "batch_id", "topic", "payload", "qos", "retained"
    )


def motor_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each motor's alert counts by fault type, mean time to recovery and mean time between alerts."""
    return reliability.compute_reliability_metrics(load_gateway_states(spark, sf_dir))


def debounce_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the alerts the fleet would raise at each debounce threshold from 1 to 8, to tune the default of 4."""
    return reliability.sweep_thresholds(
        load_gateway_states(spark, sf_dir), SWEPT_THRESHOLDS
    )


def rotor_lock_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each motor's probability of a predicted rotor lock within its next 1 to 20 batches."""
    return reliability.estimate_lock_risk(
        load_gateway_states(spark, sf_dir), RISK_HORIZONS
    )
