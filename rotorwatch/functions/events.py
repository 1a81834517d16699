"""Column expressions for maintenance events: scheduling and the JSON alert message."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, struct, to_json

from rotorwatch.domain import FAULTS, TIME_TO_FAILURE_MS
from rotorwatch.functions.columns import lookup_or_fail

# Constant parts of an alert message. Subscribers depend on these values.
EVENT_ID = "D846E916-FA87-4ACE-97A6-D0C91C5116C6"
EVENT_DESCRIPTION = "Maintenance Required"
EVENT_TYPE = "maintenance"
EVENT_REASON = "Predictive Maintenance Alert: Machine predicted in state {name} with {urgency} failure."
TOPIC_SUFFIX = "/alerts"
QOS = 0
RETAINED = False


def time_to_failure_ms(state: Column | str = "state") -> Column:
    """Return the expected time to failure for a motor state."""
    return lookup_or_fail(state, TIME_TO_FAILURE_MS, "time to failure").cast("long")


def repair_ms(state: Column | str = "state") -> Column:
    """Return the scheduled repair duration for a fault state."""
    return lookup_or_fail(
        state, {code: fault.repair_ms for code, fault in FAULTS.items()}, "repair time"
    )


def alert_topic(motor_id: Column | str = "motor_id") -> Column:
    """Return the topic that a motor's alerts are published to."""
    return concat(motor_id, lit(TOPIC_SUFFIX))


def event_json() -> Column:
    """Build the JSON alert message from ``state``, ``alert_ms``, ``start_ms`` and ``end_ms``."""
    reasons = {
        code: EVENT_REASON.format(name=fault.name, urgency=fault.urgency)
        for code, fault in FAULTS.items()
    }
    details = struct(
        lookup_or_fail("state", reasons, "alert text").alias("reason"),
        col("start_ms").alias("start"),
        col("end_ms").alias("end"),
    )
    return to_json(
        struct(
            lit(EVENT_ID).alias("id"),
            lit(EVENT_DESCRIPTION).alias("description"),
            col("alert_ms").alias("timestamp"),
            lit(EVENT_TYPE).alias("type"),
            details.alias("details"),
        )
    )
