"""What the jobs of :mod:`rotorwatch.plans.storage` return, in DuckDB SQL."""

from rotorwatch.plans.shared_sql import deduplicated_readings, floor_to, readings

INSERT_UNIQUE_READINGS = f"""
SELECT payload_id, metric_pos, motor_id, metric, millis, r.value,
       CASE WHEN motor_id IS NULL OR millis IS NULL THEN 'null_key' WHEN t.stored THEN 'already_stored'
            WHEN row_number() OVER (
                PARTITION BY motor_id, metric, millis ORDER BY arrival_ms, payload_id, metric_pos
            ) > 1
            THEN 'repeat' ELSE 'inserted' END AS outcome
FROM ({readings()}) r LEFT JOIN (SELECT *, true AS stored FROM telemetry) t USING (motor_id, metric, millis)
"""

UPSERT_TELEMETRY = f"""
WITH incoming AS (
    SELECT * FROM ({readings()}) WHERE motor_id IS NOT NULL AND millis IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY motor_id, metric, millis ORDER BY arrival_ms DESC, payload_id DESC, metric_pos DESC
    ) = 1
)
SELECT millis, motor_id, metric, if(i.payload_id IS NULL, t.value, i.value) AS value,
       CASE WHEN t.stored IS NULL THEN 'inserted'
            WHEN i.payload_id IS NOT NULL AND i.value IS DISTINCT FROM t.value THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT *, true AS stored FROM telemetry) t FULL JOIN incoming i USING (motor_id, metric, millis)
"""

EXPIRE_AND_COMPACT_TELEMETRY = """
SELECT motor_id, metric, count(*) FILTER (live) AS live_readings, count(*) FILTER (NOT live) AS archived_readings,
       min(millis) FILTER (live) AS first_live_millis, max(millis) FILTER (NOT live) AS last_archived_millis
FROM (SELECT *, millis >= 1741392000000 AS live FROM telemetry)
GROUP BY ALL
"""

REFRESH_DAILY_ROLLUP = f"""
WITH merged AS (
    SELECT *, false AS is_new FROM telemetry
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ({deduplicated_readings()}) ANTI JOIN telemetry USING (motor_id, metric, millis)
)
SELECT motor_id, metric, {floor_to("millis", 86400000)} AS day_ms, count(*) AS readings,
       count(*) FILTER (is_new) AS new_readings, min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value, avg(value::DOUBLE) FILTER (isfinite(value)) AS mean_value
FROM merged GROUP BY ALL
"""
