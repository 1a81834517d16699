"""Maintenance planning and diagnostic jobs based on the log of published alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rotorwatch.domain import BAD_POWER_SUPPLY, SECOND_MS
from rotorwatch.functions.clock import floor_div
from rotorwatch.operators import alerts
from rotorwatch.operators.coincidence import find_coincidence_groups
from rotorwatch.operators.profiles import profile_before_alerts
from rotorwatch.operators.survival import estimate_survival_curves, compute_time_to_lock
from rotorwatch.plans.inputs import load_alert_history
from rotorwatch.sources.folders import materialize, new_work_path, write_part
from rotorwatch.sources.tables import load

COINCIDENCE_SLOT_MS = 10 * SECOND_MS
MIN_COINCIDENCES_PER_LINK = 3


def parse_alert_log(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Parse the published JSON alerts into a typed, deduplicated table and quarantine malformed messages."""
    output_dir = home or new_work_path(spark, "alert-log")
    parsed = alerts.parse_messages(load(spark, sf_dir, "alert_log"))
    write_part(alerts.filter_malformed_messages(parsed), f"{output_dir}/quarantine")
    deduplicated = (
        alerts.filter_valid_messages(parsed)
        .groupBy(*alerts.ALERT_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    return materialize(deduplicated, f"{output_dir}/alerts")


def readings_before_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the motor's six sensors over the minute before each alert, to support triage."""
    return profile_before_alerts(
        load(spark, sf_dir, "telemetry"), load_alert_history(spark, sf_dir)
    )


def merge_maintenance_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each motor's overlapping maintenance windows into single visits."""
    return alerts.merge_windows(materialize(load_alert_history(spark, sf_dir)))


def maintenance_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the motors concurrently scheduled for maintenance over time, for crew capacity planning."""
    return alerts.count_concurrent_visits(merge_maintenance_windows(spark, sf_dir))


def shared_supply_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group motors whose power alerts repeatedly co-occur, which suggests a shared faulty supply line."""
    power_alerts = load_alert_history(spark, sf_dir).filter(
        col("state") == BAD_POWER_SUPPLY
    )
    alert_slots = power_alerts.select(
        "motor_id", floor_div("alert_ms", COINCIDENCE_SLOT_MS).alias("slot")
    )
    return find_coincidence_groups(alert_slots, MIN_COINCIDENCES_PER_LINK)


def survival_after_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate motor survival curves after a power alert or a rotor lock, for setting service intervals."""
    return estimate_survival_curves(
        compute_time_to_lock(load_alert_history(spark, sf_dir, "wear_alerts"))
    )
