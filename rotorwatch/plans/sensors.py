"""Jobs that analyse the stored sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.models.modes import fit_modes
from rotorwatch.operators import profiles, rollups, series, sketches
from rotorwatch.operators.readings import get_complete_samples, filter_finite_features
from rotorwatch.sources.folders import materialize, new_work_path, write_part
from rotorwatch.sources.tables import load

PEAK_METRICS = ("current", "temp", "noise", "vibration")
PEAK_TOP_N = 10
ACTIVITY_SPAN_DAYS = (1, 7)
HOT_SERIES_SHARE = 0.005
NUM_OPERATING_MODES = 5


def hourly_metric_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize hourly aggregates per motor and metric for dashboards."""
    return materialize(
        rollups.hourly_rollup(load(spark, sf_dir, "telemetry")),
        new_work_path(spark, "hourly-rollup"),
    )


def resample_motor_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each motor's six sensors onto a 3-second grid, forward-filling values less than 30 seconds old."""
    return series.resample(load(spark, sf_dir, "telemetry"))


def rolling_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings more than four standard deviations from their series' mean over the preceding minute."""
    return series.detect_anomalies(load(spark, sf_dir, "telemetry"))


def reporting_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each motor's readings and report the gaps between sessions."""
    return series.sessionize(load(spark, sf_dir, "telemetry"))


def stuck_sensor_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect stuck sensors by finding runs of ten or more identical readings of a classifier feature."""
    return series.find_stuck_runs(load(spark, sf_dir, "telemetry"))


def smooth_sensor_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply exponential smoothing to each series to separate gradual trends from noise."""
    return series.smooth(load(spark, sf_dir, "telemetry"))


def sensor_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of each motor's six sensors to identify redundant or miswired ones."""
    return profiles.compute_correlations(load(spark, sf_dir, "telemetry"))


def vibration_wear_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each motor's vibration trend with a Theil-Sen slope, which is robust to spikes and short faults."""
    return profiles.compute_wear_trend(load(spark, sf_dir, "telemetry"))


def sensor_profile_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each motor's sensor readings by the latest gateway-reported state as of each reading."""
    return profiles.profile_by_state(
        load(spark, sf_dir, "telemetry"), load(spark, sf_dir, "gateway_predictions")
    )


def daily_peak_motors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top ten motors by daily peak for each of current, temperature, noise and vibration."""
    return rollups.rank_daily_peaks(
        filter_finite_features(load(spark, sf_dir, "telemetry"), PEAK_METRICS),
        PEAK_TOP_N,
    )


def approx_metric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate fleet-wide daily quantiles per metric, for setting normal ranges and alarm thresholds."""
    return sketches.estimate_daily_quantiles(load(spark, sf_dir, "telemetry"))


def approx_active_motors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct motors, series and samples per day and trailing week from materialized daily sketches."""
    daily_sketches = materialize(
        sketches.daily_activity(load(spark, sf_dir, "telemetry")),
        new_work_path(spark, "daily-activity"),
    )
    return sketches.estimate_trailing_activity(daily_sketches, ACTIVITY_SPAN_DAYS)


def approx_hot_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the high-volume series (hot keys) that skew the telemetry table's hash buckets."""
    return rollups.find_hot_series(load(spark, sf_dir, "telemetry"), HOT_SERIES_SHARE)


def operating_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the fleet's samples into five operating modes, write the centroids, and assign each sample a mode."""
    work_dir = new_work_path(spark, "modes")
    samples = materialize(
        get_complete_samples(load(spark, sf_dir, "telemetry")), f"{work_dir}/samples"
    )
    modes = fit_modes(samples, NUM_OPERATING_MODES)
    write_part(modes.centre_table(spark).coalesce(1), f"{work_dir}/centres")
    return modes.assign(samples).select("motor_id", "millis", "mode_no", "distance")
