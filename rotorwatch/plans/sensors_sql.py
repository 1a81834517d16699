"""What the jobs of :mod:`rotorwatch.plans.sensors` return, in DuckDB SQL."""

from itertools import combinations

from rotorwatch.domain import FEATURES
from rotorwatch.plans.shared_sql import (
    FEATURE_LIST,
    FINITE_FEATURES,
    floor_div,
    floor_to,
)

HOURLY_METRIC_ROLLUP = f"""
SELECT motor_id, metric, {floor_to("millis", 3600000)} AS hour_ms, count(*) AS readings, count(v) AS finite_readings,
       min(v) AS min_value, max(v) AS max_value, avg(v::DOUBLE) AS mean_value,
       if(min(v) = max(v), 0, stddev_pop(v::DOUBLE)) AS stddev_value, arg_max(v, millis) AS latest_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS v FROM telemetry)
GROUP BY ALL
"""

_LATEST_VALUES = ", ".join(
    f"arg_max(value, millis) FILTER (metric = '{name}') AS \"{name}\""
    for name in FEATURES
)

RESAMPLE_MOTOR_SIGNALS = f"""
SELECT motor_id, grid_ms, {_LATEST_VALUES}
FROM (SELECT *, {floor_to("millis", 3000)} + 3000 * unnest(range(11)) AS grid_ms FROM ({FINITE_FEATURES}))
WHERE grid_ms - 30000 < millis AND millis <= grid_ms
GROUP BY ALL
"""

ROLLING_ANOMALIES = """
SELECT motor_id, metric, millis, value, count(*) OVER baseline AS baseline_readings,
       avg(value::DOUBLE) OVER baseline AS baseline_mean,
       (value::DOUBLE - baseline_mean) / stddev_samp(value::DOUBLE) OVER baseline AS z_score
FROM telemetry WHERE isfinite(value)
WINDOW baseline AS (PARTITION BY motor_id, metric ORDER BY millis RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_readings >= 10 AND min(value) OVER baseline < max(value) OVER baseline AND abs(z_score) > 4
"""

REPORTING_SESSIONS = """
WITH steps AS (
    SELECT motor_id, millis, count(*) AS readings,
           millis - lag(millis) OVER (PARTITION BY motor_id ORDER BY millis) AS step
    FROM telemetry GROUP BY motor_id, millis
)
SELECT motor_id, min(millis) AS start_ms, max(millis) AS end_ms, count(*) AS samples, sum(readings)::BIGINT AS readings,
       max(step) FILTER (step > 60000) AS silence_before_ms
FROM (SELECT *, count(*) FILTER (step > 60000) OVER (PARTITION BY motor_id ORDER BY millis) AS session FROM steps)
GROUP BY motor_id, session
"""

STUCK_SENSOR_RUNS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY motor_id, metric ORDER BY millis)
            - row_number() OVER (PARTITION BY motor_id, metric, value ORDER BY millis) AS run
    FROM telemetry WHERE list_contains({FEATURE_LIST}, metric)
)
SELECT motor_id, metric, min(millis) AS start_ms, max(millis) AS end_ms, count(*) AS readings, value
FROM numbered WHERE isfinite(value) GROUP BY motor_id, metric, value, run HAVING count(*) >= 10
"""

SMOOTH_SENSOR_SERIES = """
SELECT motor_id, metric, millis, value,
       list_reduce(list(value::DOUBLE) OVER so_far, lambda level, reading: 0.2 * reading + 0.8 * level) AS smoothed
FROM telemetry WHERE isfinite(value)
WINDOW so_far AS (PARTITION BY motor_id, metric ORDER BY millis)
"""

SENSOR_CORRELATIONS = f"""
WITH pairs AS (
    SELECT motor_id, pair[1] AS feature_a, pair[2] AS feature_b
    FROM (SELECT DISTINCT motor_id, unnest({[list(pair) for pair in combinations(FEATURES, 2)]}) AS pair FROM telemetry)
),
together AS (
    SELECT motor_id, a.metric AS feature_a, b.metric AS feature_b, a.value::DOUBLE AS x, b.value::DOUBLE AS y
    FROM ({FINITE_FEATURES}) a JOIN ({FINITE_FEATURES}) b USING (motor_id, millis)
)
SELECT motor_id, feature_a, feature_b, count(x) AS samples,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN together USING (motor_id, feature_a, feature_b)
GROUP BY ALL
"""

VIBRATION_WEAR_TREND = f"""
WITH levels AS (
    SELECT motor_id, {floor_div("millis", 86400000)} AS day, median(value::DOUBLE) AS level
    FROM telemetry WHERE metric = 'vibration' AND isfinite(value) GROUP BY ALL
),
slopes AS (
    SELECT motor_id, median((b.level - a.level) / (b.day - a.day)) AS slope_per_day
    FROM levels a JOIN levels b USING (motor_id) WHERE a.day < b.day GROUP BY motor_id
)
SELECT motor_id, count(*) AS days, median(level) AS median_level, slope_per_day
FROM levels LEFT JOIN slopes USING (motor_id) GROUP BY ALL
"""

SENSOR_PROFILE_BY_STATE = f"""
WITH reported AS (
    SELECT motor_id, millis, max(state) AS state FROM gateway_predictions
    WHERE motor_id IS NOT NULL AND millis IS NOT NULL AND state IN (0, 1, 2) GROUP BY ALL
)
SELECT t.motor_id, metric, if(t.millis - p.millis <= 10000, p.state, -1) AS state, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value::DOUBLE) AS mean_value
FROM ({FINITE_FEATURES}) t ASOF LEFT JOIN reported p ON p.motor_id = t.motor_id AND t.millis >= p.millis
GROUP BY ALL
"""

DAILY_PEAK_MOTORS = f"""
WITH peaks AS (
    SELECT {floor_to("millis", 86400000)} AS day_ms, metric, motor_id, value AS peak_value, millis AS peak_millis
    FROM telemetry WHERE isfinite(value) AND metric IN ('current', 'temp', 'noise', 'vibration')
    QUALIFY row_number() OVER (PARTITION BY day_ms, metric, motor_id ORDER BY value DESC, millis) = 1
)
SELECT day_ms, metric,
       row_number() OVER (PARTITION BY day_ms, metric ORDER BY peak_value DESC, peak_millis, motor_id)::INT AS place,
       motor_id, peak_value, peak_millis
FROM peaks QUALIFY place <= 10
"""

APPROX_HOT_SERIES = """
SELECT motor_id, metric, count(*) AS readings, (SELECT count(*) FROM telemetry) AS total_readings
FROM telemetry GROUP BY motor_id, metric HAVING 200 * count(*) >= (SELECT count(*) FROM telemetry)
"""
