"""Deduplication of redelivered messages in the raw stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.domain import MINUTE_MS
from rotorwatch.functions.clock import floor_div, floor_to
from rotorwatch.sources import folders
from rotorwatch.streaming import queries

REDELIVERY_WINDOW_MS = 10 * MINUTE_MS


def _message_digest() -> Column:
    """Return the deduplication key: a null-safe SHA-256 digest of ``motor_id`` and ``payload``."""
    hashes = (
        coalesce(sha2(col(name).cast("binary"), 256), lit("null"))
        for name in ("motor_id", "payload")
    )
    return unhex(sha2(concat(*hashes), 256))


def _deduplicate_messages(messages: DataFrame, within_ms: int) -> DataFrame:
    """Return ``digest``, ``arrival_ms`` and ``msg_offset`` of messages with no duplicate in the prior ``within_ms``.

    Intended for update mode. Each duplicate extends the window, which ``dropDuplicatesWithinWatermark`` cannot
    express, so time is bucketed into slots of ``within_ms``. Only the first occurrence in a slot is kept, and
    only if the last one in the previous slot is outside the window. Both are aggregates, so bursts of duplicates
    are reduced before the shuffle, the state holds only digests and times, and the watermark evicts old slots.
    """
    exploded = messages.withColumn("echo", explode(array(lit(0), lit(1))))
    bucketed = exploded.withColumn(
        "slot", floor_div("arrival_ms", within_ms) + col("echo")
    )
    is_current_slot = col("echo") == 0
    first_arrivals = (
        queries.with_event_time_watermark(
            bucketed, col("slot") * within_ms, 2 * within_ms + 1
        )
        .groupBy("clock", "slot", "digest")
        .agg(
            F.min(when(is_current_slot, struct("arrival_ms", "msg_offset"))).alias(
                "first"
            ),
            F.max(when(~is_current_slot, col("arrival_ms"))).alias("previous_ms"),
        )
    )
    outside_window = col("previous_ms").isNull() | (
        col("first.arrival_ms") - col("previous_ms") > within_ms
    )
    return first_arrivals.filter(outside_window).select("digest", "first.*")


def start_dropping_redeliveries(
    messages: DataFrame,
    folder: str,
    late_folder: str,
    checkpoint: str,
    interval: str | None = None,
    within_ms: int = REDELIVERY_WINDOW_MS,
) -> StreamingQuery:
    """Deduplicate messages and append them to a folder in the micro-batch they arrive in.

    A message is dropped if a duplicate precedes it by ``within_ms`` or less. One that is more than ``within_ms``
    late may arrive after the state of its duplicates was evicted. It is then kept without deduplication and
    also written to ``late_folder``.
    """
    hashed = messages.withColumn("digest", _message_digest())

    def write_batch(originals: DataFrame, batch: DataFrame, part_name: str) -> None:
        is_late = queries.is_behind_watermark(
            batch, floor_to("arrival_ms", within_ms), checkpoint, part_name
        )
        late = batch.filter(is_late).drop("digest")
        deduplicated = (
            batch.filter(~is_late)
            .join(originals, originals.columns, "semi")
            .select(late.columns)
        )
        folders.write_part(deduplicated.union(late), folder, part_name)
        folders.write_part_if_nonempty(
            late.withColumn("reason", lit(queries.BEHIND_WATERMARK)),
            late_folder,
            part_name,
        )

    branches = _deduplicate_messages(hashed, within_ms), queries.drop_end_marker(hashed)
    return queries.start_multi_stream_foreach_batch(
        branches, write_batch, checkpoint, interval, output_mode="update"
    )
