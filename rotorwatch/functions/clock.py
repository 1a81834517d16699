"""Arithmetic on epoch milliseconds. Results stay BIGINT and round down, including for times before 1970."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, greatest, least, lit, pmod

from rotorwatch.domain import BATCH_MS
from rotorwatch.functions.columns import as_column

TIME_BOUND_MS = 1 << 62


def floor_to(value: Column | str, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return as_column(value) - pmod(value, lit(width))


def floor_div(value: Column | str, width: int) -> Column:
    """Floor-divide ``value`` by ``width``, giving the index of the interval that contains it."""
    value = as_column(value)
    return call_function("div", value, lit(width)) - (value % width < 0).cast("long")


def shift_time(time: Column | str, offset_ms: int) -> Column:
    """Add a small offset to a timestamp, clamping out-of-range timestamps first to prevent overflow."""
    return least(greatest(time, lit(-TIME_BOUND_MS)), lit(TIME_BOUND_MS)) + offset_ms


def to_batch_id(time: Column | str = "arrival_ms") -> Column:
    """Return the id of the three-second batch that contains a timestamp."""
    return floor_div(time, BATCH_MS)


def batch_end_ms(batch_id: Column | str = "batch_id") -> Column:
    """Return the end time of a batch, which is when its prediction takes effect."""
    return (as_column(batch_id) + 1) * BATCH_MS


def device_time() -> Column:
    """Return the device timestamp used to select the latest payload, treating null as 0."""
    return coalesce("millis", lit(0))
