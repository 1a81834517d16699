"""What the jobs of :mod:`rotorwatch.plans.scoring` return, in DuckDB SQL."""

from rotorwatch.domain import FEATURES
from rotorwatch.plans.shared_sql import (
    ARRIVAL_BATCH,
    FEATURE_LIST,
    PAYLOAD_FEATURES,
    VALID_LINES,
    debounced,
    floor_div,
    latest_payloads,
    scored,
)

_PAYLOADS = f"SELECT payload_id, motor_id, millis, {ARRIVAL_BATCH} AS batch_id, {PAYLOAD_FEATURES} FROM payload_archive"
_TIME_TO_FAILURE = "[2592000000, 14400000, 0][state + 1]"

SCORE_PAYLOADS = f"""
SELECT payload_id, motor_id, millis, votes_0, votes_1, votes_2, state, {_TIME_TO_FAILURE} AS ttf_ms
FROM ({scored(_PAYLOADS)})
"""

_LATEST_PAYLOADS = f"SELECT * FROM ({latest_payloads()}) QUALIFY batch_id = max(batch_id) OVER (PARTITION BY motor_id)"

MOTORS_DUE_FOR_SERVICE = f"""
WITH positions AS (
    SELECT motor_id, gps.latitude, gps.longitude FROM payload_archive WHERE gps.status = 4
    QUALIFY row_number() OVER (PARTITION BY motor_id ORDER BY arrival_ms DESC, payload_id DESC) = 1
)
SELECT motor_id, payload_id, state, {_TIME_TO_FAILURE} AS ttf_ms, (batch_id + 1) * 3000 + ttf_ms AS due_ms,
       latitude, longitude
FROM ({scored(_LATEST_PAYLOADS)}) LEFT JOIN positions USING (motor_id)
"""

_SAMPLE_FEATURES = ", ".join(
    f"coalesce(max(value::DOUBLE) FILTER (metric = '{name}'), 0) AS \"{name}\""
    for name in FEATURES
)
_LATEST_SAMPLES = f"""
    SELECT motor_id, millis, {floor_div("millis", 3000)} AS batch_id, {_SAMPLE_FEATURES}
    FROM telemetry GROUP BY motor_id, millis QUALIFY millis = max(millis) OVER (PARTITION BY motor_id, batch_id)"""

BACKTEST_ALERTS_ON_HISTORY = f"""
SELECT motor_id, batch_id, millis, transition, state FROM ({debounced(scored(_LATEST_SAMPLES))}) WHERE flipped
"""

FAULTS_HIDDEN_BY_BATCHING = f"""
WITH batches AS (
    SELECT motor_id, count(*) AS payloads, count(*) FILTER (state > 0) AS faults,
           first(state ORDER BY coalesce(millis, 0) DESC, payload_id DESC) AS newest
    FROM ({scored(_PAYLOADS)}) WHERE motor_id IS NOT NULL GROUP BY motor_id, batch_id
)
SELECT motor_id, sum(payloads)::BIGINT AS payloads, count(*) AS batches, sum(faults)::BIGINT AS fault_payloads,
       count(*) FILTER (newest > 0) AS seen_batches, count(*) FILTER (newest = 0 AND faults > 0) AS hidden_batches
FROM batches GROUP BY motor_id
"""

_BATCHES_PER_MODEL = f"""
    SELECT * REPLACE ({{'id': motor_id, 'model': model_name}} AS motor_id)
    FROM (SELECT *, unnest(['deployed', 'candidate']) AS model_name FROM ({latest_payloads()}))"""

COMPARE_SAVED_MODELS = f"""
WITH steps AS MATERIALIZED (
    SELECT * REPLACE (motor_id.id AS motor_id) FROM ({debounced(scored(_BATCHES_PER_MODEL, "model_name"))})
)
SELECT motor_id, count(*) AS batches, count(*) FILTER (d.state <> c.state) AS differing_batches,
       count(*) FILTER (d.transition = 'raise') AS deployed_alerts,
       count(*) FILTER (c.transition = 'raise') AS candidate_alerts,
       count(*) FILTER (d.transition = 'raise' AND c.transition = 'raise' AND d.state = c.state) AS shared_alerts
FROM steps d JOIN steps c USING (motor_id, batch_id)
WHERE d.model_name = 'deployed' AND c.model_name = 'candidate'
GROUP BY motor_id
"""

_ZEROED_FEATURES = ", ".join(
    f'if(feature = \'{name}\', 0, "{name}") AS "{name}"' for name in FEATURES
)
_SENSOR_DROPOUT_PAYLOADS = f"""
    SELECT motor_id, feature, state AS state_with, {_ZEROED_FEATURES}
    FROM (SELECT *, unnest({FEATURE_LIST}) AS feature FROM ({scored(_PAYLOADS)}))"""

SENSOR_DROPOUT_IMPACT = f"""
SELECT f.feature, a.state, b.state AS state_without, count(s.state) AS payloads, count(DISTINCT motor_id) AS motors
FROM (unnest({FEATURE_LIST}) f(feature) JOIN unnest([0, 1, 2]) a(state) ON true JOIN unnest([0, 1, 2]) b(state) ON true)
LEFT JOIN ({scored(_SENSOR_DROPOUT_PAYLOADS)}) s ON s.feature = f.feature AND s.state_with = a.state AND s.state = b.state
GROUP BY ALL
"""

_LINES_PER_MODEL = (
    f"SELECT *, unnest(['deployed', 'candidate']) AS model_name FROM ({VALID_LINES})"
)

SAVED_MODEL_CONFUSION = f"""
WITH cells AS (
    SELECT model_name, label, state, count(line_id) AS lines
    FROM (
        SELECT unnest(['deployed', 'candidate']) AS model_name, (cell // 3)::INT AS label, (cell % 3)::INT AS state
        FROM range(9) r(cell)
    )
    LEFT JOIN ({scored(_LINES_PER_MODEL, "model_name")}) USING (model_name, label, state)
    GROUP BY ALL
)
SELECT *, lines / nullif(sum(lines) OVER (PARTITION BY model_name, label), 0) AS share_of_label,
       sum(lines) FILTER (label = state) OVER model / nullif(sum(lines) OVER model, 0) AS success
FROM cells WINDOW model AS (PARTITION BY model_name)
"""
