"""Check jobs that read raw messages against reference SQL over the same messages, decoded independently."""

from functools import cache

import pyarrow as pa
import pytest

from rotorwatch.plans import payloads, storage, streams
from rotorwatch.plans.shared_sql import (
    debounced,
    deduplicated_readings,
    floor_to,
    latest_payloads,
    scored,
)
from tests.support import wire
from tests.support.tables import make_arrow_table, assert_matches_sql, connect

READINGS_SQL = deduplicated_readings("decoded")
DEBOUNCE_STEPS_SQL = debounced(scored(latest_payloads("decoded")))
ALL_MESSAGES_SQL = """
    SELECT m.*, coalesce(encoding, 'undecodable') AS encoding, millis, gps, metrics, body
    FROM ingest_messages m LEFT JOIN decoded ON payload_id = msg_offset"""
FLEET_REPORT_SQL = f"""
    SELECT motor_id, coalesce(any_value(stored), 0) AS stored_readings,
           count(*) FILTER (transition = 'raise') AS alerts, arg_max(scheduled, step) AS scheduled,
           max((batch_id + 1) * 3000) FILTER (transition = 'raise') AS last_alert_ms
    FROM ({DEBOUNCE_STEPS_SQL}) LEFT JOIN (SELECT motor_id, count(*) AS stored FROM ({READINGS_SQL}) GROUP BY ALL) USING (motor_id)
    GROUP BY motor_id"""

EXPECTED_SQL = {
    payloads.decode_payloads: f"""
        SELECT msg_offset, motor_id, encoding, millis, len(metrics)::INT AS metric_count,
               octet_length(body)::INT AS body_bytes, gps.latitude, gps.longitude, gps.altitude, gps.dilution,
               gps.heading, gps.speed AS gps_speed, gps.fix_ms, gps.satellites, gps.status AS gps_status
        FROM ({ALL_MESSAGES_SQL})""",
    payloads.decode_typed_metrics: """
        SELECT payload_id AS msg_offset, (generate_subscripts(metrics, 1) - 1)::INT AS metric_pos, motor_id, millis,
               unnest(metrics, recursive := true)
        FROM decoded""",
    storage.reconcile_topic_with_table: f"""
        SELECT motor_id, {floor_to("millis", 86400000)} AS day_ms,
               count(*) FILTER (sent AND stored AND a.value IS NOT DISTINCT FROM b.value) AS matching,
               count(*) FILTER (sent AND stored AND a.value IS DISTINCT FROM b.value) AS differing,
               count(*) FILTER (stored IS NULL) AS only_topic, count(*) FILTER (sent IS NULL) AS only_table
        FROM (SELECT *, true AS sent FROM ({READINGS_SQL})) a
        FULL JOIN (SELECT *, true AS stored FROM telemetry) b USING (motor_id, metric, millis)
        GROUP BY ALL""",
    streams.ingest_telemetry_stream: READINGS_SQL,
    streams.resume_ingest_after_stop: f"""
        SELECT * FROM telemetry
        UNION ALL SELECT * FROM ({READINGS_SQL}) ANTI JOIN telemetry USING (motor_id, metric, millis)""",
    streams.maintenance_alert_stream: f"""
        SELECT motor_id, batch_id, state, motor_id || '/alerts' AS topic, (batch_id + 1) * 3000 AS alert_ms,
               alert_ms + if(state = 1, 14400000, 0) AS start_ms, alert_ms + if(state = 1, 18000000, 7200000) AS end_ms
        FROM ({DEBOUNCE_STEPS_SQL}) WHERE transition = 'raise'""",
    streams.monitor_fleet_with_restart: FLEET_REPORT_SQL,
    streams.live_monitoring_service: f"SELECT *, alerts AS delivered_alerts FROM ({FLEET_REPORT_SQL})",
    streams.stream_ingest_health: f"""
        SELECT {floor_to("arrival_ms", 3600000)} AS hour_ms, count(*) AS messages,
               coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
               count(*) FILTER (motor_id IS NULL) AS keyless, count(*) FILTER (encoding = 'gzip') AS gzipped,
               count(*) FILTER (encoding = 'plain') AS plain, count(*) FILTER (encoding = 'undecodable') AS undecodable,
               count(metrics) - count(millis) AS timeless, count(*) FILTER (arrival_ms - millis > 60000) AS late,
               coalesce(sum(len(metrics)), 0)::BIGINT AS metrics
        FROM ({ALL_MESSAGES_SQL}) GROUP BY 1""",
}


@cache
def connect_decoded(folder):
    """Return a DuckDB connection with the input tables plus the decoded messages in the payload archive schema."""
    connection = connect(folder)
    rows = []
    for offset, arrival_ms, motor_id, raw_payload in connection.sql(
        "SELECT * FROM ingest_messages"
    ).fetchall():
        encoding, payload = wire.decode(raw_payload)
        if payload is not None:
            rows.append(
                dict(
                    payload,
                    payload_id=offset,
                    arrival_ms=arrival_ms,
                    motor_id=motor_id,
                    encoding=encoding,
                )
            )
    encodings = pa.array([row["encoding"] for row in rows], pa.string())
    connection.from_arrow(
        make_arrow_table("payload_archive", rows).append_column("encoding", encodings)
    ).to_table("decoded")
    return connection


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(
    run_on_each, sample_tables, odd_tables, empty_tables, job
):
    sample_result, edge_case_result, empty_result = run_on_each(
        job, sample_tables, odd_tables, empty_tables
    )
    assert (
        assert_matches_sql(
            sample_result, connect_decoded(sample_tables), EXPECTED_SQL[job]
        )
        > 0
    )
    assert (
        assert_matches_sql(
            edge_case_result, connect_decoded(odd_tables), EXPECTED_SQL[job]
        )
        > 0
    )
    assert (
        assert_matches_sql(
            empty_result, connect_decoded(empty_tables), EXPECTED_SQL[job]
        )
        == 0
    )


def test_stream_is_scored_with_newly_trained_model_and_debounced(spark, odd_tables):
    predictions_df = streams.train_deploy_and_alert(spark, odd_tables)
    connection = connect_decoded(odd_tables)
    connection.register("verdicts", predictions_df.toArrow())
    scored_sql = f"""
        SELECT p.*, state, training_success
        FROM ({latest_payloads("decoded")}) p LEFT JOIN verdicts USING (motor_id, batch_id)"""
    expected_sql = f"""
        SELECT motor_id, batch_id, payload_id AS msg_offset, state, transition, training_success
        FROM ({debounced(scored_sql)})"""
    assert_matches_sql(predictions_df, connection, expected_sql)
    assert predictions_df.first().training_success >= 0.95
    assert predictions_df.filter("transition = 'raise'").count() > 10
