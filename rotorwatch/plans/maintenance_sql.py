"""What the jobs of :mod:`rotorwatch.plans.maintenance` return, in DuckDB SQL."""

from rotorwatch.plans.shared_sql import (
    DISTINCT_ALERTS,
    FEATURE_LIST,
    FINITE_FEATURES,
    WELL_FORMED_MESSAGES,
    floor_div,
    well_formed_messages,
)

PARSE_ALERT_LOG = f"""
SELECT motor_id, alert_ms, state, start_ms, end_ms, count(*) AS copies FROM ({WELL_FORMED_MESSAGES}) GROUP BY ALL
"""

READINGS_BEFORE_ALERTS = f"""
WITH asked AS (
    SELECT *, unnest({FEATURE_LIST}) AS metric FROM (SELECT DISTINCT motor_id, alert_ms, state FROM ({DISTINCT_ALERTS}))
)
SELECT a.motor_id, alert_ms, state, a.metric, count(value) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value::DOUBLE) AS mean_value, arg_max(value, millis) AS latest_value
FROM asked a LEFT JOIN ({FINITE_FEATURES}) t
  ON t.motor_id = a.motor_id AND t.metric = a.metric AND millis + 60000 > alert_ms AND millis <= alert_ms
GROUP BY ALL
"""

MERGE_MAINTENANCE_WINDOWS = f"""
WITH marked AS (
    SELECT *, coalesce(start_ms > max(end_ms) OVER earlier, true) AS opens FROM ({DISTINCT_ALERTS})
    WINDOW earlier AS (PARTITION BY motor_id ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT motor_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS alerts, max(state) AS worst_state,
       min(alert_ms) AS first_alert_ms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY motor_id ORDER BY start_ms) AS visit FROM marked)
GROUP BY motor_id, visit
"""

MAINTENANCE_LOAD = f"""
WITH alerts AS ({DISTINCT_ALERTS}),
levels AS (
    SELECT moment, count(DISTINCT motor_id) AS motors
    FROM (SELECT DISTINCT unnest([start_ms, end_ms]) AS moment FROM alerts)
    LEFT JOIN alerts ON start_ms <= moment AND moment < end_ms
    GROUP BY moment
),
changes AS (SELECT * FROM levels QUALIFY motors IS DISTINCT FROM lag(motors) OVER (ORDER BY moment))
SELECT moment AS from_ms, lead(moment) OVER (ORDER BY moment) AS to_ms, motors FROM changes QUALIFY motors > 0
"""

SHARED_SUPPLY_GROUPS = f"""
WITH RECURSIVE slots AS (
    SELECT DISTINCT motor_id, {floor_div("alert_ms::HUGEINT", 10000)} AS slot FROM ({DISTINCT_ALERTS}) WHERE state = 1
),
linked AS (
    SELECT a.motor_id, b.motor_id AS partner FROM slots a JOIN slots b USING (slot)
    WHERE a.motor_id <> b.motor_id GROUP BY ALL HAVING count(*) >= 3
),
reached(motor_id, other) AS (
    SELECT motor_id, motor_id FROM slots
    UNION
    SELECT r.motor_id, l.partner FROM reached r JOIN linked l ON l.motor_id = r.other
)
SELECT motor_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.motor_id = r.motor_id) AS links
FROM reached r GROUP BY motor_id
"""

SURVIVAL_AFTER_ALERTS = f"""
WITH alerts AS (SELECT DISTINCT motor_id, alert_ms, state FROM ({well_formed_messages("wear_alerts")})),
waits AS (
    SELECT a.state, lock.alert_ms IS NOT NULL AS failed,
           least(coalesce(lock.alert_ms, (SELECT max(alert_ms) FROM alerts))::HUGEINT - a.alert_ms,
                 9223372036854775807)::BIGINT AS elapsed_ms
    FROM alerts a ASOF LEFT JOIN (FROM alerts WHERE state = 2) lock
      ON lock.motor_id = a.motor_id AND a.alert_ms < lock.alert_ms
),
steps AS (
    SELECT state, elapsed_ms, (sum(count(*)) OVER (PARTITION BY state ORDER BY elapsed_ms DESC))::BIGINT AS at_risk,
           count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS cut_off
    FROM waits GROUP BY state, elapsed_ms
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY state ORDER BY elapsed_ms) AS survival FROM steps
"""
