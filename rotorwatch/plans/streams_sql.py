"""What those jobs of :mod:`rotorwatch.plans.streams` return that decode nothing, in DuckDB SQL."""

from rotorwatch.plans import alerting_sql
from rotorwatch.plans.shared_sql import (
    DISTINCT_ALERTS,
    FEATURE_LIST,
    WELL_FORMED_MESSAGES,
    debounced,
    deduplicated_readings,
    floor_to,
    latest_payloads,
    scored,
)

DELIVER_ALERTS = f"""
SELECT DISTINCT topic, payload, strlen(payload)::INT AS payload_bytes, 0 AS qos, false AS retained
FROM ({WELL_FORMED_MESSAGES})
"""

STREAM_DEBOUNCE_WITH_RESTART = alerting_sql.ALERT_TRANSITIONS

STREAM_MOTOR_STATUS = f"""
WITH last_messages AS MATERIALIZED (
    SELECT motor_id, arg_max(topic, batch_id) AS last_topic, arg_max(payload, batch_id) AS last_payload
    FROM ({alerting_sql.ALERT_OUTBOX}) GROUP BY motor_id
)
SELECT motor_id, scheduled, last_state, state_count, last_topic, last_payload
FROM ({alerting_sql.MOTOR_STATUS}) LEFT JOIN last_messages USING (motor_id)
"""

_PAYLOADS_WITH_MODEL = f"""
    SELECT *, if(arrival_ms < 1741910400000, 'deployed', 'candidate') AS model_name FROM ({latest_payloads()})"""

STREAM_MODEL_SWAP = f"""
SELECT motor_id, batch_id, transition, state, model_name
FROM ({debounced(scored(_PAYLOADS_WITH_MODEL, "model_name"))}) WHERE flipped
"""

STREAM_CURRENT_READINGS = f"""
SELECT motor_id, metric, millis, value
FROM (SELECT *, 0 AS turn FROM telemetry UNION ALL BY NAME SELECT *, 1 AS turn FROM ({deduplicated_readings()}))
QUALIFY row_number() OVER (PARTITION BY motor_id, metric ORDER BY millis DESC, turn) = 1
"""

STREAM_MINUTE_STATS = f"""
WITH accepted AS (SELECT * FROM payload_archive WHERE abs(millis - arrival_ms) <= 600000)
SELECT motor_id, metric, {floor_to("millis", 60000)} AS minute_ms, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value::DOUBLE) AS mean_value
FROM ({deduplicated_readings("accepted")}) WHERE isfinite(value) AND list_contains({FEATURE_LIST}, metric)
GROUP BY ALL
"""

STREAM_SILENT_MOTORS = """
SELECT motor_id, arrival_ms AS last_seen_ms, arrival_ms + 60000 AS noticed_ms,
       lead(arrival_ms) OVER (PARTITION BY motor_id ORDER BY arrival_ms) AS resumed_ms
FROM (SELECT DISTINCT motor_id, arrival_ms FROM ingest_messages WHERE motor_id IS NOT NULL)
QUALIFY coalesce(resumed_ms, (SELECT max(arrival_ms) FROM ingest_messages)) > noticed_ms
"""

STREAM_DROP_REDELIVERIES = """
SELECT msg_offset, arrival_ms, motor_id, payload FROM ingest_messages
WINDOW copies AS (PARTITION BY motor_id, payload ORDER BY arrival_ms, msg_offset)
QUALIFY coalesce(arrival_ms - lag(arrival_ms) OVER copies > 600000, true)
"""

STREAM_CONFIRM_ALERTS = f"""
SELECT a.motor_id, alert_ms, a.state, count(p.state) AS predictions, count(*) FILTER (p.state = a.state) AS agreeing,
       CASE WHEN predictions = 0 THEN 'no_data' WHEN agreeing >= 4 THEN 'confirmed' ELSE 'unconfirmed' END AS verdict
FROM (SELECT DISTINCT motor_id, alert_ms, state FROM ({DISTINCT_ALERTS})) a
LEFT JOIN (SELECT DISTINCT * FROM gateway_predictions WHERE state IN (0, 1, 2)) p
  ON p.motor_id = a.motor_id AND alert_ms BETWEEN arrival_ms - 30000 AND arrival_ms + 30000
GROUP BY a.motor_id, alert_ms, a.state
"""
