"""What the jobs of :mod:`rotorwatch.plans.payloads` return, in DuckDB SQL."""

from rotorwatch.domain import FEATURES
from rotorwatch.plans.shared_sql import (
    ARRIVAL_BATCH,
    FEATURE_LIST,
    PAYLOAD_FEATURES,
    cast_to_float,
    readings,
    sent_value,
    stored_value,
)

FLATTEN_METRICS = f"SELECT * EXCLUDE (arrival_ms) FROM ({readings()})"

PIVOT_FEATURES = f"""
SELECT payload_id, motor_id, millis, {PAYLOAD_FEATURES},
       (6 - list_count([{", ".join(map(sent_value, FEATURES))}]))::INT AS defaulted
FROM payload_archive
"""

NEWEST_PAYLOAD_PER_BATCH = f"""
WITH chosen AS (
    SELECT motor_id, {ARRIVAL_BATCH} AS batch_id, payload_id, millis,
           count(*) OVER (PARTITION BY motor_id, batch_id) AS payloads
    FROM payload_archive WHERE motor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY motor_id, batch_id ORDER BY coalesce(millis, 0) DESC, payload_id DESC) = 1
)
SELECT *, max(coalesce(millis, 0)) OVER (PARTITION BY motor_id ORDER BY batch_id) > coalesce(millis, 0) AS stale
FROM chosen
"""

METRIC_CATALOG = f"""
SELECT m.name AS name, m.type AS type, count(*) AS occurrences, count(DISTINCT payload_id) AS payloads,
       count(DISTINCT motor_id) AS motors, count(*) - count({stored_value("m")}) AS stored_null,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
       list_contains({FEATURE_LIST}, m.name) AS scored
FROM (SELECT *, unnest(metrics) AS m FROM payload_archive)
GROUP BY ALL
"""

STORED_VS_SCORED_AUDIT = f"""
WITH named AS (
    SELECT motor_id, feature, list_filter(metrics, lambda m: m.name = feature) AS found
    FROM (SELECT *, unnest({FEATURE_LIST}) AS feature FROM payload_archive WHERE motor_id IS NOT NULL)
),
classed AS (
    SELECT motor_id, feature,
           CASE WHEN len(found) = 0 THEN 'missing' WHEN found[-1].double_value IS NULL THEN 'zeroed'
                WHEN ({stored_value("found[1]")}) IS DISTINCT FROM {cast_to_float("found[-1].double_value")} THEN 'differing'
                ELSE 'agreeing' END AS fate
    FROM named
)
SELECT motor_id, feature, count(*) FILTER (fate = 'missing') AS missing, count(*) FILTER (fate = 'zeroed') AS zeroed,
       count(*) FILTER (fate = 'differing') AS differing, count(*) FILTER (fate = 'agreeing') AS agreeing
FROM classed GROUP BY ALL
"""
