"""Detection of motors that have stopped sending messages, which fault alerts cannot catch."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, when
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.domain import MINUTE_MS
from rotorwatch.functions.clock import floor_div
from rotorwatch.streaming import queries
from rotorwatch.streaming.motor_state import (
    STATE_SETTINGS,
    StepResult,
    reduce_by_key,
    is_timer_expired,
    run_per_motor,
)

SILENT, RESUMED = "silent", "resumed"
EVENT_FIELDS = "last_seen_ms BIGINT, event STRING, at_ms BIGINT"
STATE_FIELDS = "last_seen_ms BIGINT, noticed BOOLEAN"


def _aggregate_arrivals_by_slot(arrivals: pa.Table) -> pa.Table:
    """Keep only the first and last arrival per motor and slot, as no gap within a slot can exceed the timeout."""
    bounds = arrivals.group_by(["motor_id", "slot"], use_threads=False).aggregate(
        [("first", "min"), ("last", "max")]
    )
    return bounds.rename_columns({"first_min": "first", "last_max": "last"}).select(
        arrivals.column_names
    )


def watch_motor(
    limit_ms: int, saved: tuple | None, stretches: list[tuple], watermark_ms: int
) -> StepResult:
    """Emit a motor's new ``silent`` and ``resumed`` events, and set the timer for its next timeout."""
    last_seen, is_silent = saved or (stretches[0][0], False)
    events = []
    for first, last in stretches:
        if last <= last_seen:
            continue
        if first - last_seen > limit_ms and not is_silent:
            events.append((last_seen, SILENT, last_seen + limit_ms))
            is_silent = True
        if is_silent:
            events.append((last_seen, RESUMED, first))
        last_seen, is_silent = last, False

    deadline_ms = last_seen + limit_ms
    if not is_silent and is_timer_expired(deadline_ms, watermark_ms):
        events.append((last_seen, SILENT, deadline_ms))
        is_silent = True
    return StepResult(
        (last_seen, is_silent), events, None if is_silent else deadline_ms
    )


def start_silence_watch(
    messages: DataFrame,
    event_folder: str,
    checkpoint: str,
    interval: str | None = None,
    limit_ms: int = MINUTE_MS,
    lateness_ms: int = 0,
) -> StreamingQuery:
    """Write an event when a motor has been ``silent`` for over ``limit_ms``, and another when it has ``resumed``.

    Timeouts use event time, which messages without a motor ID also advance. The watermark is delayed by
    ``lateness_ms`` to allow for lagging partitions.
    """
    arrivals = messages.filter(~queries.is_end_of_input(messages)).select(
        "motor_id",
        floor_div("arrival_ms", limit_ms).alias("slot"),
        col("arrival_ms").alias("first"),
        col("arrival_ms").alias("last"),
    )
    arrival_ranges = reduce_by_key(
        arrivals, ["motor_id", "slot"], _aggregate_arrivals_by_slot
    ).drop("slot")
    step = partial(watch_motor, limit_ms)
    events = run_per_motor(
        arrival_ranges, array_max("last"), lateness_ms, step, STATE_FIELDS, EVENT_FIELDS
    )
    return queries.start_parquet_sink(
        events, event_folder, checkpoint, interval, STATE_SETTINGS
    )


def read_silences(spark: SparkSession, event_folder: str) -> DataFrame:
    """Read the events as one row per silent period, with its detection time and resume time (null if ongoing)."""
    events = queries.read_parquet_sink(
        spark, event_folder, f"motor_id STRING, {EVENT_FIELDS}"
    )
    aliases = {SILENT: "noticed_ms", RESUMED: "resumed_ms"}
    columns = (
        F.max(when(col("event") == event, col("at_ms"))).alias(name)
        for event, name in aliases.items()
    )
    return events.groupBy("motor_id", "last_seen_ms").agg(*columns)
