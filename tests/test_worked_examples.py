"""Test jobs against small, hand-calculated examples and verify their required side outputs."""

import math

import pytest

from rotorwatch.domain import FEATURES
from rotorwatch.plans import alerting, maintenance, sensors, storage, streams, training
from rotorwatch.sources import folders
from tests.support.odd_fleet import make_alert_row, build_small_forests
from tests.support.tables import assert_same_rows


def test_rotor_lock_risk(spark, tables_of):
    predictions = [
        ("m", 3000 * batch_id, 0, state) for batch_id, state in enumerate([0, 0, 1, 0])
    ]
    result_df = alerting.rotor_lock_risk(
        spark, tables_of(gateway_predictions=predictions)
    )
    risks = {row.horizon: row.risk for row in result_df.collect()}
    # Transition probabilities are 2/5, 2/5 and 1/5 from state 0, and 2/4, 1/4 and 1/4 from state 1.
    assert len(risks) == 20 and [risks[1], risks[2]] == pytest.approx(
        [1 / 5, 1 / 5 + 2 / 5 * 1 / 5 + 2 / 5 * 1 / 4]
    )


def test_feature_drift(spark, tables_of):
    lines = [
        (value, "file", f"0 t u {' '.join([f'k:{value}'] * 6)}")
        for value in range(1, 11)
    ]
    metric_lists = [
        [{"name": "temp", "type": "DOUBLE", "double_value": value}]
        for value in (2.0, math.nan)
    ]
    payloads = [
        (payload_id, 5, "m", 5, None, metrics, None)
        for payload_id, metrics in enumerate(metric_lists)
    ]
    result_df = training.feature_drift(
        spark, tables_of(training_lines=lines, payload_archive=payloads)
    )
    psi = 2 * (2 / 12 - 1 / 10) * math.log(20 / 12) + 8 * (1 / 12 - 1 / 10) * math.log(
        10 / 12
    )
    expected = [
        (0, "temp", bin_index, 1, int(bin_index in (1, 9)), psi)
        for bin_index in range(10)
    ]
    assert_same_rows(result_df.filter("feature = 'temp'").collect(), expected)


def test_maintenance_load(spark, tables_of):
    bookings = [("a", 0, 10), ("a", 5, 20), ("b", 15, 30), ("c", 30, 40), ("a", 50, 60)]
    alert_rows = [
        make_alert_row(motor_id, 0, start=start, end=end)
        for motor_id, start, end in bookings
    ]
    result_df = maintenance.maintenance_load(spark, tables_of(alert_log=alert_rows))
    assert_same_rows(
        result_df.collect(), [(0, 15, 1), (15, 20, 2), (20, 40, 1), (50, 60, 1)]
    )


def test_sensor_correlations(spark, tables_of):
    series = {
        "speed": [1.0, 2.0, 3.0, math.nan],
        "voltage": [1.0, 3.0, 2.0, 9.0],
        "temp": [5.0, 5.0, 5.0],
    }
    rows = [
        (millis, "m", metric, value)
        for metric, values in series.items()
        for millis, value in enumerate(values)
    ]
    correlations = {
        row[1:3]: row[3:]
        for row in sensors.sensor_correlations(
            spark, tables_of(telemetry=rows)
        ).collect()
    }
    assert len(correlations) == 15 and correlations[
        "speed", "voltage"
    ] == pytest.approx((3, 0.5))
    assert correlations["speed", "temp"] == (3, None) and correlations[
        "speed", "noise"
    ] == (0, None)


def test_resample_motor_signals(spark, tables_of):
    rows = [
        (3000, "m", "temp", 1.0),
        (6001, "m", "temp", 2.0),
        (8000, "m", "temp", math.nan),
        (1, "m", "speed", 7.0),
    ]
    result_df = sensors.resample_motor_signals(spark, tables_of(telemetry=rows))
    assert result_df.columns == ["motor_id", "grid_ms", *FEATURES]
    grid = range(3000, 36_001, 3000)
    expected = [
        (grid_ms, 7.0 if grid_ms <= 30_000 else None, 1.0 if grid_ms <= 6000 else 2.0)
        for grid_ms in grid
    ]
    assert_same_rows(result_df.select("grid_ms", "speed", "temp").collect(), expected)


def test_survival_after_alerts(spark, tables_of):
    alerts = [
        ("a", 0, 1),
        ("a", 0, 1),
        ("a", 10, 1),
        ("a", 10, 2),
        ("a", 40, 2),
        ("b", 20, 1),
        ("b", 30, 1),
    ]
    result_df = maintenance.survival_after_alerts(
        spark, tables_of(wear_alerts=[make_alert_row(*alert) for alert in alerts])
    )
    expected_power_alert_rows = [
        (1, 10, 4, 1, 1, 0.75),
        (1, 20, 2, 0, 1, 0.75),
        (1, 30, 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        result_df.collect(),
        [*expected_power_alert_rows, (2, 0, 2, 0, 1, 1.0), (2, 30, 1, 1, 0, 0.0)],
    )


def test_alert_stream_quarantines_undecodable_messages(spark, tables_of, tmp_path):
    # The malformed payload is synthetic test data.
    tables_dir = tables_of(
        ingest_messages=[(1, 5, "m", b"\xff"), (2, 6, "m", b"")],
        saved_forests=build_small_forests(),
    )
    streams.maintenance_alert_stream(spark, tables_dir, home=str(tmp_path))
    quarantined_df = folders.read_parts(
        spark,
        f"{tmp_path}/quarantine",
        "msg_offset BIGINT, payload BINARY, error STRING",
    )
    assert quarantined_df.collect() == [(1, b"\xff", "bad_protobuf")]


def test_upsert_quarantines_readings_with_null_keys(spark, tables_of, tmp_path):
    metrics = [{"name": "temp", "type": "FLOAT", "float_value": 2.0}]
    keys = [("m", 1), (None, 1), ("m", None)]
    payloads = [
        (payload_id, 5, *key, None, metrics, None)
        for payload_id, key in enumerate(keys)
    ]
    storage.upsert_telemetry(
        spark, tables_of(payload_archive=payloads), home=str(tmp_path)
    )
    assert_same_rows(
        folders.read_parts(
            spark, f"{tmp_path}/null_keys", "payload_id BIGINT"
        ).collect(),
        [(1,), (2,)],
    )


def test_parse_alert_log_quarantines_malformed_messages(spark, tables_of, tmp_path):
    # The malformed message is synthetic test data.
    tables_dir = tables_of(alert_log=[make_alert_row("a", 5), ("a/alerts", "{")])
    assert (
        maintenance.parse_alert_log(spark, tables_dir, home=str(tmp_path)).count() == 1
    )
    quarantined_df = folders.read_parts(
        spark, f"{tmp_path}/quarantine", "payload STRING, reason STRING"
    )
    assert quarantined_df.collect() == [("{", "not_an_event")]
