"""Helpers for starting streaming queries and managing event time and watermarks."""

import json
import threading
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorwatch.functions.columns import evaluate_once
from rotorwatch.session import cached, temporary_settings
from rotorwatch.sources import folders

# A query copies the session's settings on startup, so only one thread may start a query at a time.
QUERY_START_LOCK = threading.RLock()

# Reason code for a row that arrived after the watermark had passed its event time.
BEHIND_WATERMARK = "behind_watermark"

# A bounded stream, such as a replay, signals its end with marker rows that have only this column set.
END_OF_INPUT = "end_of_input"

# Watermarks support times from 1970 to the year 9999. Event times are clamped to a narrower range
# so that the end-of-input marker is later than all of them.
MIN_EVENT_TIME_MS = 1
MAX_EVENT_TIME_MS = 200_000_000_000_000
END_OF_INPUT_TIME_MS = 250_000_000_000_000


def is_end_of_input(stream: DataFrame) -> Column:
    """Return whether a row is an end-of-input marker."""
    return (
        col(END_OF_INPUT).isNotNull() if END_OF_INPUT in stream.columns else lit(False)
    )


def event_time_column(stream: DataFrame, time_ms: Column | str) -> Column:
    """Convert ``time_ms`` to a clamped timestamp for watermarking. End-of-input markers sort after all data."""
    clamped = least(greatest(time_ms, lit(MIN_EVENT_TIME_MS)), lit(MAX_EVENT_TIME_MS))
    return timestamp_millis(
        when(is_end_of_input(stream), END_OF_INPUT_TIME_MS).otherwise(clamped)
    )


def with_event_time_watermark(
    stream: DataFrame, time_ms: Column | str, delay_ms: int
) -> DataFrame:
    """Add the watermarked column ``clock``. End-of-input markers advance the watermark and are then dropped."""
    timestamped = stream.withColumn("clock", event_time_column(stream, time_ms)).drop(
        END_OF_INPUT
    )
    # Filter on the event-time column, as any other predicate would be pushed down below the watermark.
    is_data = col("clock") < timestamp_millis(lit(END_OF_INPUT_TIME_MS))
    return timestamped.withWatermark("clock", f"{delay_ms} milliseconds").filter(
        is_data
    )


def select_keeping_end_marker(stream: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns, plus the end-of-input column if present."""
    return stream.select(
        *columns, *(name for name in stream.columns if name == END_OF_INPUT)
    )


def filter_keeping_end_marker(stream: DataFrame, condition: Column) -> DataFrame:
    """Filter rows, preserving end-of-input markers."""
    return stream.filter(condition | is_end_of_input(stream))


def drop_end_marker(stream: DataFrame) -> DataFrame:
    """Drop the end-of-input marker rows and column."""
    return stream.filter(~is_end_of_input(stream)).drop(END_OF_INPUT)


def is_behind_watermark(
    batch: DataFrame, time_ms: Column | str, checkpoint: str, part_name: str
) -> Column:
    """Return whether an aggregation dropped a row as late, based on the previous micro-batch's watermark."""
    _, batch_id = parse_part_name(part_name)
    if not batch_id:
        return lit(False)
    metadata = folders.read_small_file(
        batch.sparkSession, f"{checkpoint}/offsets/{batch_id - 1}"
    ).splitlines()[1]
    return (
        unix_millis(event_time_column(batch, time_ms))
        <= json.loads(metadata)["batchWatermarkMs"]
    )


def parse_part_name(part_name: str) -> tuple[str, int]:
    """Split a micro-batch's part name into its query prefix and batch ID."""
    query_prefix, _, batch_id = part_name.rpartition("-")
    return query_prefix, int(batch_id)


def with_shared_shuffle(stream: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a stream so that the branches of a query reuse one shuffle instead of recomputing it."""
    shuffled = stream.repartition(
        stream.sparkSession.sparkContext.defaultParallelism, partition_col
    )
    return shuffled.select(evaluate_once(*map(col, stream.columns)))


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    settings: Mapping | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    with QUERY_START_LOCK, temporary_settings(spark, settings or {}):
        return (writer.trigger(processingTime=interval) if interval else writer).start()


def start_parquet_sink(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics. ``settings`` apply only to this query."""
    writer = stream.writeStream.format("parquet").option("path", folder)
    return _start(stream.sparkSession, writer, checkpoint, interval, settings)


def read_parquet_sink(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows that :func:`start_parquet_sink` has committed to a folder."""
    return spark.read.schema(schema).parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``handler(batch, part_name)`` for each micro-batch, caching the batch so it is computed only once.

    ``part_name`` identifies the micro-batch. It is stable when the batch is retried after a crash and unique
    across queries, so it can be used for idempotent writes.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch):
            # State is committed only if the whole batch is materialized, even when a retry has nothing to write.
            batch.count()
            handler(batch, f"batch-{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(stream.sparkSession, writer, checkpoint, interval, settings)


def start_multi_stream_foreach_batch(
    branches: Sequence[DataFrame],
    handler: Callable[..., None],
    checkpoint: str,
    interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Run :func:`start_foreach_batch` on several streams in one query.

    ``handler`` receives one DataFrame per stream, followed by ``part_name``.
    """
    tagged = (
        stream.withColumn("branch", lit(index)) for index, stream in enumerate(branches)
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    columns = [stream.columns for stream in branches]

    def split_batch(batch: DataFrame, part_name: str) -> None:
        handler(
            *(
                batch.filter(f"branch = {index}").select(names)
                for index, names in enumerate(columns)
            ),
            part_name,
        )

    return start_foreach_batch(unioned, split_batch, checkpoint, interval, **options)
