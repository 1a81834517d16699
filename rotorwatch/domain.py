"""Domain constants shared by all jobs: sensors, motor states, time units and the maintenance policy."""

from typing import NamedTuple

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Sensors used as classifier inputs, in feature index order.
FEATURES = ("speed", "voltage", "current", "temp", "noise", "vibration")

SERIES_KEY = ("motor_id", "metric")
READING_KEY = (*SERIES_KEY, "millis")

HEALTHY = 0
BAD_POWER_SUPPLY = 1
ROTOR_LOCK = 2
STATES = (HEALTHY, BAD_POWER_SUPPLY, ROTOR_LOCK)

# Batch interval. Each motor is classified once per batch.
BATCH_MS = 3 * SECOND_MS

# Number of identical predictions required to raise or clear an alert.
DEBOUNCE_THRESHOLD = 4

# Expected time to failure for each motor state.
TIME_TO_FAILURE_MS = {
    HEALTHY: 30 * DAY_MS,
    BAD_POWER_SUPPLY: 4 * HOUR_MS,
    ROTOR_LOCK: 0,
}


class Fault(NamedTuple):
    """A fault's alert wording and scheduled repair duration."""

    name: str
    urgency: str
    repair_ms: int


FAULTS = {
    BAD_POWER_SUPPLY: Fault("BAD_POWER_SUPPLY", "impending", HOUR_MS),
    ROTOR_LOCK: Fault("ROTOR_LOCK", "immediate", 2 * HOUR_MS),
}
