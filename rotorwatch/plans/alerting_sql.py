"""What the jobs of :mod:`rotorwatch.plans.alerting` return, in DuckDB SQL."""

from rotorwatch.plans.shared_sql import debounced, batch_states

_DEBOUNCED_STATES = debounced(batch_states())

ALERT_TRANSITIONS = f"SELECT motor_id, batch_id, transition, state FROM ({_DEBOUNCED_STATES}) WHERE flipped"

FAULT_EPISODES = f"""
WITH steps AS MATERIALIZED ({_DEBOUNCED_STATES}),
raises AS (
    SELECT motor_id, state, batch_id AS raised_batch,
           lead(batch_id) OVER (PARTITION BY motor_id ORDER BY batch_id) AS cleared_batch
    FROM steps WHERE flipped QUALIFY transition = 'raise'
)
SELECT r.motor_id, row_number() OVER (PARTITION BY r.motor_id ORDER BY raised_batch) AS episode_no, r.state,
       raised_batch, cleared_batch, count(*) FILTER (s.state = 1) AS suppressed_power,
       count(*) FILTER (s.state = 2) AS suppressed_locks
FROM raises r LEFT JOIN steps s
  ON s.motor_id = r.motor_id AND s.batch_id > raised_batch AND s.batch_id < coalesce(cleared_batch, 1::BIGINT << 62)
GROUP BY r.motor_id, r.state, raised_batch, cleared_batch
"""

MOTOR_STATUS = f"""
SELECT motor_id, arg_max(scheduled, step) AS scheduled, arg_max(last_state, step) AS last_state,
       arg_max(state_count, step) AS state_count,
       arg_max(state, step) FILTER (transition = 'raise') AS last_alert_state,
       max((batch_id + 1) * 3000) FILTER (transition = 'raise') AS last_alert_ms
FROM ({_DEBOUNCED_STATES}) GROUP BY motor_id
"""

_RESUMED_START = (
    "coalesce(was_scheduled, false), coalesce(was_state, 0), coalesce(was_count, 0)"
)

RESUME_FROM_SNAPSHOTS = f"""
WITH latest AS (
    SELECT motor_id, saved_ms, scheduled AS was_scheduled, last_state AS was_state, state_count AS was_count
    FROM scheduler_snapshots WHERE motor_id IS NOT NULL QUALIFY saved_ms = max(saved_ms) OVER (PARTITION BY motor_id)
),
unseen AS (
    SELECT * FROM gateway_predictions LEFT JOIN latest USING (motor_id) WHERE saved_ms IS NULL OR arrival_ms >= saved_ms
),
finals AS (
    SELECT motor_id, arg_max(scheduled, step) AS scheduled, arg_max(last_state, step) AS last_state,
           arg_max(state_count, step) AS state_count, count(*) FILTER (transition = 'raise') AS raises,
           count(*) FILTER (transition = 'clear') AS clears
    FROM ({debounced(batch_states("unseen"), start=_RESUMED_START)}) GROUP BY motor_id
)
SELECT motor_id, coalesce(scheduled, was_scheduled) AS scheduled, coalesce(last_state, was_state) AS last_state,
       coalesce(state_count, was_count) AS state_count, coalesce(raises, 0) AS raises, coalesce(clears, 0) AS clears
FROM finals FULL JOIN latest USING (motor_id)
"""

ALERT_OUTBOX = f"""
SELECT motor_id, batch_id, motor_id || '/alerts' AS topic,
       '{{"id":"D846E916-FA87-4ACE-97A6-D0C91C5116C6","description":"Maintenance Required","timestamp":' || alert_ms
       || ',"type":"maintenance","details":{{"reason":"Predictive Maintenance Alert: Machine predicted in state '
       || if(state = 1, 'BAD_POWER_SUPPLY with impending', 'ROTOR_LOCK with immediate') || ' failure.","start":'
       || (alert_ms + if(state = 1, 14400000, 0)) || ',"end":' || (alert_ms + if(state = 1, 18000000, 7200000))
       || '}}}}' AS payload,
       0 AS qos, false AS retained
FROM (SELECT *, (batch_id + 1) * 3000 AS alert_ms FROM ({_DEBOUNCED_STATES}) WHERE transition = 'raise')
"""

MOTOR_RELIABILITY = f"""
WITH steps AS MATERIALIZED ({_DEBOUNCED_STATES}),
raises AS (
    SELECT motor_id, state, (lead(batch_id) OVER flips - batch_id) * 3000 AS recovery_ms,
           (lead(batch_id, 2) OVER flips - batch_id) * 3000 AS between_ms
    FROM steps WHERE flipped WINDOW flips AS (PARTITION BY motor_id ORDER BY batch_id) QUALIFY transition = 'raise'
)
SELECT motor_id, batches, count(*) FILTER (state = 1) AS power_alerts, count(*) FILTER (state = 2) AS lock_alerts,
       avg(recovery_ms) AS mean_recovery_ms, avg(between_ms) AS mean_between_ms
FROM (SELECT motor_id, count(*) AS batches FROM steps GROUP BY motor_id) LEFT JOIN raises USING (motor_id)
GROUP BY ALL
"""

_TRANSITIONS_PER_THRESHOLD = " UNION ALL ".join(
    f"SELECT {threshold} AS threshold, * FROM ({debounced(batch_states(), threshold)}) WHERE flipped"
    for threshold in range(1, 9)
)

DEBOUNCE_THRESHOLD_SWEEP = f"""
WITH flips AS (
    SELECT *, step = max(step) OVER (PARTITION BY threshold, motor_id) AS is_last FROM ({_TRANSITIONS_PER_THRESHOLD})
)
SELECT threshold, state, count(motor_id) AS alerts, count(DISTINCT motor_id) AS motors,
       count(*) FILTER (is_last) AS still_open
FROM (SELECT threshold::INT AS threshold, unnest([1, 2]) AS state FROM range(1, 9) r(threshold))
LEFT JOIN flips USING (threshold, state)
GROUP BY ALL
"""

_TRANSITION_PROBABILITIES = ", ".join(
    f"(count(*) FILTER (previous = {from_state} AND state = {to_state}) + 1) / (count(*) FILTER (previous = {from_state}) + 3)"
    for from_state in range(3)
    for to_state in range(3)
)

ROTOR_LOCK_RISK = f"""
WITH RECURSIVE chains AS (
    SELECT motor_id, arg_max(state, batch_id) AS latest_state, [{_TRANSITION_PROBABILITIES}] AS p
    FROM (SELECT *, lag(state) OVER (PARTITION BY motor_id ORDER BY batch_id) AS previous FROM ({batch_states()}))
    GROUP BY motor_id
),
unlocked(motor_id, horizon, latest_state, p, healthy, underpowered) AS (
    SELECT motor_id, 1, latest_state, p, p[3 * latest_state + 1], p[3 * latest_state + 2] FROM chains
    UNION ALL
    SELECT motor_id, horizon + 1, latest_state, p, healthy * p[1] + underpowered * p[4],
           healthy * p[2] + underpowered * p[5]
    FROM unlocked WHERE horizon < 20
)
SELECT motor_id, horizon, latest_state, 1 - healthy - underpowered AS risk FROM unlocked
"""
