"""Build outgoing alert messages, parse published ones, and schedule the resulting maintenance visits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from rotorwatch.domain import FAULTS, HOUR_MS
from rotorwatch.functions import events
from rotorwatch.functions.clock import batch_end_ms, floor_div
from rotorwatch.functions.columns import evaluate_once
from rotorwatch.operators.latch import RAISE
from rotorwatch.operators.ordered import collapse_runs, with_preceding_aggregates

ALERT_COLUMNS = ("motor_id", "alert_ms", "state", "start_ms", "end_ms")

# The values are read as VARIANT, so that their JSON types can be checked rather than coerced.
EVENT_SCHEMA = "STRUCT<timestamp: VARIANT, details: STRUCT<reason: VARIANT, start: VARIANT, end: VARIANT>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_outbox_messages(debounced_df: DataFrame) -> DataFrame:
    """Build the maintenance window and alert message for each raise transition in the debounced states."""
    return (
        debounced_df.filter(col("transition") == RAISE)
        .select("motor_id", "batch_id", "state", batch_end_ms().alias("alert_ms"))
        .withColumn("start_ms", col("alert_ms") + events.time_to_failure_ms())
        .withColumn("end_ms", col("start_ms") + events.repair_ms())
        .withColumns(
            {
                "topic": events.alert_topic(),
                "payload": events.event_json(),
                "qos": lit(events.QOS),
                "retained": lit(events.RETAINED),
            }
        )
    )


def _json_value(value: Column, sql_type: str) -> Column:
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``topic`` and ``payload`` into alert columns, with the rejection reason in ``defect`` if invalid."""
    # The JSON parser ignores trailing content after the first value. To detect it, wrap the payload in an
    # array and append a sentinel: the payload is a single complete value only if the sentinel comes second.
    sentinel = xxhash64("payload")
    wrapped = concat(
        lit("["), "payload", lit(',{"timestamp":'), sentinel.cast("string"), lit("}]")
    )
    parsed_df = messages.select(
        "*",
        evaluate_once(
            from_json(wrapped, f"ARRAY<{EVENT_SCHEMA}>", STRICT_JSON_OPTIONS).alias(
                "json"
            )
        ),
    )
    event = get("json", 0)
    fields_df = parsed_df.select(
        *messages.columns,
        evaluate_once(
            (_json_value(get("json", 1)["timestamp"], "BIGINT") == sentinel).alias(
                "whole"
            ),
            _json_value(event["details"]["reason"], "STRING").alias("reason"),
            _json_value(event["timestamp"], "BIGINT").alias("alert_ms"),
            _json_value(event["details"]["start"], "BIGINT").alias("start_ms"),
            _json_value(event["details"]["end"], "BIGINT").alias("end_ms"),
        ),
    )
    matched_states = [
        when(col("reason").contains(fault.name), state)
        for state, fault in FAULTS.items()
    ]
    state = when(
        least(*matched_states) == greatest(*matched_states), least(*matched_states)
    )
    rejection_reason = (
        when(
            ~coalesce(col("topic").endswith(events.TOPIC_SUFFIX), lit(False)),
            "not_an_alert_topic",
        )
        .when(col("payload").isNull(), "no_payload")
        .when(~coalesce("whole", lit(False)), "not_an_event")
        .when(
            col("alert_ms").isNull()
            | col("start_ms").isNull()
            | col("end_ms").isNull(),
            "missing_time",
        )
        .when(col("start_ms") >= col("end_ms"), "empty_window")
        .when(state.isNull(), "no_single_fault")
    )
    motor_id = left("topic", length("topic") - len(events.TOPIC_SUFFIX))
    return fields_df.withColumns(
        {"motor_id": motor_id, "state": state, "defect": rejection_reason}
    ).drop("whole", "reason")


def filter_valid_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed messages that contain a valid alert."""
    return parsed_df.filter(col("defect").isNull()).drop("defect")


def filter_malformed_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the raw topic and payload of each malformed message, with the rejection ``reason``."""
    return parsed_df.filter(col("defect").isNotNull()).select(
        "topic", "payload", col("defect").alias("reason")
    )


def extract_alerts(messages: DataFrame) -> DataFrame:
    """Extract the alert from every well-formed message, without deduplicating."""
    return filter_valid_messages(parse_messages(messages)).select(*ALERT_COLUMNS)


def merge_windows(alerts: DataFrame) -> DataFrame:
    """Merge each motor's overlapping or adjacent maintenance windows into visits. Duplicate alerts count once."""
    aggregations = {
        "alerts": F.sum,
        "worst_state": F.max,
        "first_alert_ms": F.min,
        "opens_visit": F.max,
    }
    hour_bucket = floor_div("start_ms", HOUR_MS)
    windows_df = (
        alerts.distinct()
        .groupBy("motor_id", "start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            count("*").alias("alerts"),
            F.max("state").alias("worst_state"),
            F.min("alert_ms").alias("first_alert_ms"),
        )
    )
    windows_df = with_preceding_aggregates(
        windows_df,
        ["motor_id"],
        "start_ms",
        hour_bucket,
        booked_until=(F.max, "end_ms"),
    )
    windows_df = windows_df.withColumn(
        "opens_visit", coalesce(col("start_ms") > col("booked_until"), lit(True))
    )
    visits_df = collapse_runs(
        windows_df,
        ["motor_id"],
        hour_bucket,
        lambda _: ~col("opens_visit"),
        aggregations,
    )
    return visits_df.select(
        "motor_id", "start_ms", "end_ms", "alerts", "worst_state", "first_alert_ms"
    )


def count_concurrent_visits(visits: DataFrame) -> DataFrame:
    """Return maximal intervals (``from_ms``, ``to_ms``) with a constant, positive number of ``motors`` in a visit."""
    endpoints = array(
        struct(col("start_ms").alias("to_ms"), lit(1).alias("change")),
        struct(col("end_ms").alias("to_ms"), lit(-1).alias("change")),
    )
    deltas_df = (
        visits.select(inline(endpoints))
        .groupBy("to_ms")
        .agg(F.sum("change").alias("change"))
    )
    intervals_df = with_preceding_aggregates(
        deltas_df.filter(col("change") != 0),
        [],
        "to_ms",
        floor_div("to_ms", HOUR_MS),
        from_ms=(F.max, "to_ms"),
        motors=(F.sum, "change"),
    )
    return intervals_df.filter(col("motors") > 0).select("from_ms", "to_ms", "motors")
