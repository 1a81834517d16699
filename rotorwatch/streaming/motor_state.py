"""Per-motor stateful stream processing.

Each motor has one entry and at most one timer in Spark's state store, so the cost of a micro-batch depends on
the motors in it, not on the fleet size. Rows are pre-aggregated before they are grouped by motor, which limits
a hot key to one row per time slot in the micro-batch. Spark serializes the rows of a stateful processor one
cell at a time, so each motor's input and output rows are packed into arrays.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, when
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from rotorwatch.session import ROCKSDB_STATE_STORE_PROVIDER, STATE_STORE_SETTING
from rotorwatch.streaming.queries import (
    END_OF_INPUT,
    MIN_EVENT_TIME_MS,
    MAX_EVENT_TIME_MS,
    event_time_column,
)

# Settings for queries with per-motor state: RocksDB indexes the timers and checkpoints only the changes.
STATE_SETTINGS = {
    STATE_STORE_SETTING: ROCKSDB_STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STATE_NAME = "motor"

REDUCE_BUFFER_ROWS = 1_000_000
SCALAR_COLUMNS = ("motor_id", END_OF_INPUT)


class StepResult(NamedTuple):
    """The result of a step for one motor: its new state, the rows to emit, and the time of its next timer."""

    state: tuple
    emitted: Sequence[tuple]
    alarm_ms: int | None


# A step takes a motor's saved state (initially None), its new rows in ascending order, and the watermark.
Step = Callable[[tuple | None, list[tuple], int], StepResult]


def is_timer_expired(time_ms: int, watermark_ms: int) -> bool:
    """Return whether the watermark has passed a timer set for ``time_ms``."""
    return _clamp_event_time(time_ms) < watermark_ms


def _clamp_event_time(time_ms: int) -> int:
    return min(max(time_ms, MIN_EVENT_TIME_MS), MAX_EVENT_TIME_MS)


def _reduce_partition(
    reduce: Callable[[pa.Table], pa.Table], chunks: Iterator[pa.RecordBatch]
):
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += chunk.num_rows
        if row_count >= REDUCE_BUFFER_ROWS:
            yield from reduce(pa.Table.from_batches(buffer)).to_batches()
            buffer, row_count = [], 0
    if row_count:
        yield from reduce(pa.Table.from_batches(buffer)).to_batches()


def _collect_by_motor(
    reduce: Callable[[pa.Table], pa.Table], rows: pa.Table
) -> pa.Table:
    value_columns = [name for name in rows.column_names if name != "motor_id"]
    aggs = [
        (name, "max" if name in SCALAR_COLUMNS else "list") for name in value_columns
    ]
    grouped = reduce(rows).group_by("motor_id", use_threads=False).aggregate(aggs)
    return grouped.rename_columns(
        {f"{name}_{func}": name for name, func in aggs}
    ).select(rows.column_names)


def reduce_by_key(
    stream: DataFrame, keys: Sequence[str], reduce: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Reduce each micro-batch to about one row per key. ``reduce`` must be safe to reapply to its own output.

    It runs before and after a shuffle to emulate an aggregation, which Spark disallows before a stateful processor.
    Each task returns a motor's reduced rows as a single row, with the value columns as parallel arrays.
    """
    fields = [
        (
            field
            if field.name in SCALAR_COLUMNS
            else StructField(field.name, ArrayType(field.dataType))
        )
        for field in stream.schema
    ]
    shuffled = stream.mapInArrow(
        partial(_reduce_partition, reduce), stream.schema
    ).repartition(*keys)
    return shuffled.mapInArrow(
        partial(_reduce_partition, partial(_collect_by_motor, reduce)),
        StructType(fields),
    )


class _MotorProcessor(StatefulProcessor):
    """Runs the step function for a motor and updates its state and timer from the result."""

    def __init__(self, step: Step, input_columns: list[str], state: StructType):
        self.step = step
        self.inputs = input_columns
        self.state_schema = state

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.state = handle, handle.getValueState(
            STATE_NAME, self.state_schema
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        flattened = (
            item for row in rows for item in zip(*(row[name] for name in self.inputs))
        )
        return self._advance(key, sorted(flattened), timerValues)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        return self._advance(key, [], timerValues)

    def _advance(
        self, key: tuple, rows: list[tuple], timer_values: TimerValues
    ) -> Iterator[Row]:
        old_timer, *saved_state = self.state.get() or (None,)
        result = self.step(
            tuple(saved_state) or None, rows, timer_values.getCurrentWatermarkInMs()
        )
        new_timer = (
            None if result.alarm_ms is None else _clamp_event_time(result.alarm_ms) + 1
        )
        self.state.update((new_timer, *result.state))
        # Spark deletes an expired timer automatically.
        if rows and old_timer and old_timer != new_timer:
            self.handle.deleteTimer(old_timer)
        if new_timer and new_timer != old_timer:
            self.handle.registerTimer(new_timer)
        return iter([Row(motor_id=key[0], emitted=result.emitted)])


def _with_watermark_keeping_late_rows(
    stream: DataFrame, time_ms: Column | str, delay_ms: int
) -> DataFrame:
    """Add a watermark without letting Spark drop late rows.

    Each row advances the watermark with its event time. If it has a motor ID, a copy with a null event time
    is passed downstream.
    """
    event_time = event_time_column(stream, time_ms)
    event_times = when(col("motor_id").isNull(), array(event_time)).otherwise(
        array(event_time, lit(None))
    )
    exploded = stream.withColumn("clock", explode(event_times))
    return (
        exploded.drop(END_OF_INPUT)
        .withWatermark("clock", f"{delay_ms} milliseconds")
        .filter(col("clock").isNull())
    )


def run_per_motor(
    stream: DataFrame,
    time_ms: Column | str,
    delay_ms: int,
    step: Step,
    state_fields: str,
    output_fields: str,
) -> DataFrame:
    """Call ``step`` for every motor with new rows, however late, or an expired timer; return the emitted rows.

    The stream must come from :func:`reduce_by_key` and have no nulls in its arrays. The output columns are
    ``motor_id`` followed by ``output_fields``. The watermark is the maximum ``time_ms`` minus ``delay_ms``;
    rows without a motor ID only advance it. Start the query that writes the result with ``STATE_SETTINGS``.
    """
    input_columns = [name for name in stream.columns if name not in SCALAR_COLUMNS]
    processor = _MotorProcessor(
        step, input_columns, StructType.fromDDL(f"timer_ms BIGINT, {state_fields}")
    )
    schema = StructType.fromDDL(
        f"motor_id STRING, emitted ARRAY<STRUCT<{output_fields}>>"
    )
    by_motor = _with_watermark_keeping_late_rows(stream, time_ms, delay_ms).groupBy(
        "motor_id"
    )
    return by_motor.transformWithState(processor, schema, "Append", "EventTime").select(
        "motor_id", inline("emitted")
    )


def read_motor_states(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read every motor's state from the checkpoint of a running or stopped query."""
    entries = (
        spark.read.format("statestore")
        .option("stateVarName", STATE_NAME)
        .load(checkpoint)
    )
    return entries.select("key.*", "value.*")
