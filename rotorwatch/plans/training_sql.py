"""What those jobs of :mod:`rotorwatch.plans.training` return that fit no model, in DuckDB SQL."""

from rotorwatch.plans.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_LIST,
    PARSED_LINES,
    PAYLOAD_FEATURES,
    VALID_LINES,
    floor_to,
)

_UNPIVOT_FEATURES = (
    f"unnest({FEATURE_LIST}) AS feature, unnest([{FEATURE_COLUMNS}]) AS value"
)

PARSE_TRAINING_LINES = f"SELECT * EXCLUDE (line_id) FROM ({PARSED_LINES})"

TRAINING_LABEL_PROFILE = f"""
WITH lines AS (
    SELECT *, count(DISTINCT label) OVER (PARTITION BY {FEATURE_COLUMNS}) > 1 AS conflicts FROM ({VALID_LINES})
)
SELECT label, feature, (rank() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
       count(*) AS lines, count(*) / (SELECT count(*) FROM lines) AS share, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value,
       if(min(value) = max(value), 0, stddev_pop(value)) AS stddev_value,
       count(*) FILTER (conflicts) AS conflicting_lines
FROM (SELECT label, conflicts, {_UNPIVOT_FEATURES} FROM lines)
GROUP BY label, feature
"""

FEATURE_DRIFT = f"""
WITH trained AS (SELECT {_UNPIVOT_FEATURES} FROM ({VALID_LINES})),
live AS (
    SELECT {floor_to("arrival_ms", 86400000)} AS day_ms, {_UNPIVOT_FEATURES}
    FROM (SELECT arrival_ms, {PAYLOAD_FEATURES} FROM payload_archive)
),
cuts AS MATERIALIZED (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM trained GROUP BY feature)
),
binned AS (
    SELECT day_ms, feature, len(list_filter(cuts, lambda cut: cut < value))::INT AS bin, count(*) AS found
    FROM (SELECT * FROM live UNION ALL BY NAME SELECT * FROM trained) JOIN cuts USING (feature) GROUP BY ALL
),
cells AS (
    SELECT c.*, coalesce(t.found, 0) AS training_count, coalesce(l.found, 0) AS live_count,
           (training_count + 1) / (sum(training_count) OVER bins + 10) AS p,
           (live_count + 1) / (sum(live_count) OVER bins + 10) AS q
    FROM (SELECT DISTINCT day_ms, feature, unnest(range(10))::INT AS bin FROM binned WHERE day_ms IS NOT NULL) c
    LEFT JOIN binned t ON t.day_ms IS NULL AND t.feature = c.feature AND t.bin = c.bin
    LEFT JOIN binned l ON l.day_ms = c.day_ms AND l.feature = c.feature AND l.bin = c.bin
    WINDOW bins AS (PARTITION BY c.day_ms, c.feature)
)
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY day_ms, feature) AS psi FROM cells
"""
