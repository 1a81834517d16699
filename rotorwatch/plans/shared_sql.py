"""Shared SQL fragments and query builders for the ``*_sql`` modules.

Those modules define each job's expected output in plain DuckDB SQL over views named after the input tables.
The queries favour simplicity over scalability, and the tests use them as references for the Spark jobs.
"""

from rotorwatch.domain import FEATURES

FEATURE_LIST = repr(list(FEATURES))
FEATURE_COLUMNS = ", ".join(f'"{name}"' for name in FEATURES)
FINITE_FEATURES = f"SELECT * FROM telemetry WHERE isfinite(value) AND list_contains({FEATURE_LIST}, metric)"


def floor_div(value: str, divisor: int) -> str:
    """Return SQL for integer division that rounds towards negative infinity."""
    return (
        f"(({value} - ((({value}) % {divisor}) + {divisor}) % {divisor}) // {divisor})"
    )


def floor_to(value: str, width: int) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``width``."""
    return f"({floor_div(value, width)} * {width})"


def cast_to_float(double: str) -> str:
    """Return SQL that casts a DOUBLE to FLOAT, overflowing to infinity."""
    return f"coalesce(try_cast({double} AS FLOAT), ({double} * 'inf'::DOUBLE)::FLOAT)"


def stored_value(metric: str) -> str:
    """Return SQL for a metric's FLOAT value as stored in the telemetry table."""
    return f"CASE WHEN {metric}.type = 'DOUBLE' THEN {cast_to_float(f'{metric}.double_value')} ELSE {metric}.float_value END"


def sent_value(name: str) -> str:
    """Return SQL for the ``double_value`` field of a payload's last metric with the given name."""
    return f"list_filter(metrics, lambda m: m.name = '{name}')[-1].double_value"


PAYLOAD_FEATURES = ", ".join(
    f'coalesce({sent_value(name)}, 0) AS "{name}"' for name in FEATURES
)
ARRIVAL_BATCH = floor_div("arrival_ms", 3000)


def readings(payloads: str = "payload_archive") -> str:
    """Return SQL that flattens each payload into one row per metric."""
    return f"""
    SELECT payload_id, arrival_ms, (place - 1)::INT AS metric_pos, motor_id, m.name AS metric, millis,
           {stored_value("m")} AS value
    FROM (SELECT *, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS place FROM {payloads})"""


def deduplicated_readings(payloads: str = "payload_archive") -> str:
    """Return SQL that drops null keys and deduplicates readings by key, keeping the first arrival."""
    return f"""
    SELECT millis, motor_id, metric, value FROM ({readings(payloads)})
    WHERE motor_id IS NOT NULL AND millis IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY motor_id, metric, millis ORDER BY arrival_ms, payload_id, metric_pos) = 1"""


def latest_payloads(payloads: str = "payload_archive") -> str:
    """Return SQL that extracts the features of the latest payload per motor and batch."""
    return f"""
    SELECT motor_id, {ARRIVAL_BATCH} AS batch_id, payload_id, arrival_ms, millis, {PAYLOAD_FEATURES}
    FROM {payloads} WHERE motor_id IS NOT NULL
    WINDOW newest_first AS (PARTITION BY motor_id, batch_id ORDER BY coalesce(millis, 0) DESC, payload_id DESC)
    QUALIFY row_number() OVER newest_first = 1"""


def batch_states(predictions: str = "gateway_predictions") -> str:
    """Return SQL that selects the latest valid prediction per motor and batch, breaking ties by highest state."""
    return f"""
    SELECT *, {ARRIVAL_BATCH} AS batch_id FROM {predictions} WHERE motor_id IS NOT NULL AND state IN (0, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY motor_id, batch_id ORDER BY coalesce(millis, 0) DESC, state DESC) = 1"""


def scored(rows: str, model: str = "'deployed'") -> str:
    """Return SQL that adds votes and a predicted state to feature rows, using the saved forest named by ``model``."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({rows})),
    walk(row_no, x, model, tree_no, node_no) AS (
        SELECT row_no, [{FEATURE_COLUMNS}], {model}, unnest(range(10)), 1::BIGINT FROM inputs
        UNION ALL
        SELECT row_no, x, model, w.tree_no, 2 * w.node_no + (NOT x[n.feature_no + 1] <= n.threshold)::INT
        FROM walk w JOIN saved_forests n ON (n.model_name, n.tree_no, n.node_no) = (model, w.tree_no, w.node_no)
        WHERE n.feature_no >= 0
    ),
    votes AS (
        SELECT row_no, count_if(state = 0)::INT AS votes_0, count_if(state = 1)::INT AS votes_1,
               count_if(state = 2)::INT AS votes_2
        FROM walk w JOIN saved_forests n ON (n.model_name, n.tree_no, n.node_no) = (model, w.tree_no, w.node_no)
        WHERE n.feature_no < 0 GROUP BY row_no
    )
    SELECT * EXCLUDE (row_no),
           CASE WHEN votes_0 >= greatest(votes_1, votes_2) THEN 0 WHEN votes_1 >= votes_2 THEN 1 ELSE 2 END AS state
    FROM inputs JOIN votes USING (row_no)"""


def debounced(states: str, threshold: int = 4, start: str = "false, 0, 0") -> str:
    """Return SQL that debounces each motor's states in batch order, adding the transition and resulting latch state."""
    is_skipped = "(s.state = 0) <> w.scheduled"
    is_transition = f"NOT ({is_skipped}) AND ({threshold} = 1 OR s.state = w.last_state AND w.state_count = {threshold - 1})"
    return f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY motor_id ORDER BY batch_id) AS step FROM ({states})
    ),
    latches(motor_id, step, scheduled, last_state, state_count, flipped) AS (
        SELECT motor_id, 0::BIGINT, {start}, false FROM steps WHERE step = 1
        UNION ALL
        SELECT s.motor_id, s.step, w.scheduled <> ({is_transition}),
               CASE WHEN {is_skipped} THEN w.last_state ELSE s.state END,
               CASE WHEN {is_skipped} THEN w.state_count WHEN s.state <> w.last_state THEN 1
                    ELSE least(w.state_count + 1, {threshold - 1}) END,
               {is_transition}
        FROM latches w JOIN steps s ON s.motor_id = w.motor_id AND s.step = w.step + 1
    )
    SELECT *, CASE WHEN flipped THEN if(scheduled, 'raise', 'clear') END AS transition
    FROM steps JOIN latches USING (motor_id, step)"""


def _json_integer(path: str) -> str:
    is_integer = f"json_type(body, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(body ->> '{path}' AS BIGINT) END"


def well_formed_messages(alert_log: str) -> str:
    """Return SQL that selects the well-formed messages in an alert log, with their parsed fields."""
    return f"""
    SELECT topic, payload, topic[:-8] AS motor_id, alert_ms, if(contains(reason, 'ROTOR_LOCK'), 2, 1) AS state,
           start_ms, end_ms
    FROM (
        SELECT *, {_json_integer("$.timestamp")} AS alert_ms, {_json_integer("$.details.start")} AS start_ms,
               {_json_integer("$.details.end")} AS end_ms,
               CASE WHEN json_type(body, '$.details.reason') = 'VARCHAR' THEN body ->> '$.details.reason' END AS reason
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM {alert_log})
    )
    WHERE ends_with(topic, '/alerts') AND alert_ms IS NOT NULL AND start_ms < end_ms
      AND contains(reason, 'BAD_POWER_SUPPLY') <> contains(reason, 'ROTOR_LOCK')"""


WELL_FORMED_MESSAGES = well_formed_messages("alert_log")
DISTINCT_ALERTS = f"SELECT DISTINCT motor_id, alert_ms, state, start_ms, end_ms FROM ({WELL_FORMED_MESSAGES})"


def _parse_finite_double(text: str) -> str:
    is_number = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_number} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


_VALID_FEATURES = ", ".join(
    f"if(status = 'ok', x[{index}], NULL) AS \"{name}\""
    for index, name in enumerate(FEATURES, 1)
)

PARSED_LINES = f"""
    SELECT line_id, file_name, line,
           CASE WHEN len(tokens) < 9 THEN 'too_few_tokens' WHEN coalesce(y, -1) NOT IN (0, 1, 2) THEN 'bad_label'
                WHEN list_count(x) < 6 THEN 'bad_value' ELSE 'ok' END AS status,
           if(status = 'ok', y, NULL)::INT AS label, {_VALID_FEATURES}
    FROM (
        SELECT *, {_parse_finite_double("tokens[1]")} AS y,
               list_transform(tokens[4:9], lambda token: {_parse_finite_double("string_split(token, ':')[2]")}) AS x
        FROM (SELECT *, string_split(line, ' ') AS tokens FROM training_lines)
    )"""

VALID_LINES = f"SELECT line_id, label, {FEATURE_COLUMNS} FROM ({PARSED_LINES}) WHERE status = 'ok'"
