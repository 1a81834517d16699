"""Validate streaming alerts against gateway predictions in the surrounding time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.domain import DEBOUNCE_THRESHOLD, FAULTS, MINUTE_MS, SECOND_MS
from rotorwatch.functions.clock import shift_time
from rotorwatch.operators.batches import prediction_rejection_reason
from rotorwatch.operators.trailing import TrailingWindow
from rotorwatch.sources import folders
from rotorwatch.streaming import queries

MATCH_WINDOW_MS = 30 * SECOND_MS
ALLOWED_LATENESS_MS = 5 * MINUTE_MS
VERDICT_SCHEMA = "motor_id STRING, alert_ms BIGINT, state INT, predictions BIGINT, agreeing BIGINT, verdict STRING"


def _evaluate_alerts(
    slots_df: DataFrame, window: TrailingWindow, min_agreeing: int
) -> DataFrame:
    """Return a verdict for each alert in the finalized time slots, using rolling counts of nearby predictions."""
    counts_df = slots_df.groupBy(
        "motor_id", "slot", "at_ms", "echo", "alert_ms", "state"
    ).agg(F.count("*").alias("rows"))
    state = col("state")
    counts_by_fault = {
        fault: window.sum(when(state == fault, col("rows"))) for fault in FAULTS
    }
    agreeing_count = coalesce(
        *(when(state == fault, count) for fault, count in counts_by_fault.items())
    )
    verdict = (
        when(col("predictions") == 0, "no_data")
        .when(col("agreeing") >= min_agreeing, "confirmed")
        .otherwise("unconfirmed")
    )
    return (
        window.dealt(counts_df, slots_df.count())
        .withColumns({"predictions": window.sum("rows"), "agreeing": agreeing_count})
        .filter(col("alert_ms").isNotNull())
        .select(
            "motor_id",
            "alert_ms",
            "state",
            "predictions",
            "agreeing",
            verdict.alias("verdict"),
        )
    )


def start_confirmation(
    alerts: DataFrame,
    predictions: DataFrame,
    verdict_folder: str,
    late_folder: str,
    checkpoint: str,
    interval: str | None = None,
    reach_ms: int = MATCH_WINDOW_MS,
    min_agreeing: int = DEBOUNCE_THRESHOLD,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> StreamingQuery:
    """For each distinct alert, write the number of distinct predictions within ``reach_ms`` and how many agree.

    A stream-stream join would emit a row for every matching alert and prediction. Instead, a single stateful
    aggregation deduplicates both streams and buffers them until their time slot closes. Only predictions advance
    the watermark, because alerts are rare and have untrusted sender timestamps. Either stream may lag by up to
    ``lateness_ms``; later rows are written to ``late_folder``.
    """
    window = TrailingWindow(["motor_id"], 2 * reach_ms + 1)
    alerts = queries.drop_end_marker(alerts).select("motor_id", "alert_ms", "state")
    alert_slots_df = window.place(alerts, shift_time("alert_ms", reach_ms + 1))
    prediction_slots_df = window.with_echoes(
        queries.filter_keeping_end_marker(
            predictions, prediction_rejection_reason().isNull()
        ),
        "arrival_ms",
    )
    # Replicated (``echo``) rows are one slot ahead of the stream, and the watermark advances in whole slots.
    slot_start = col("slot") * window.span_ms
    delay_ms = 2 * window.span_ms + lateness_ms
    combined_df = queries.with_event_time_watermark(
        prediction_slots_df, slot_start, delay_ms
    ).unionByName(
        alert_slots_df.withColumn(
            "clock", queries.event_time_column(alert_slots_df, slot_start)
        ),
        allowMissingColumns=True,
    )
    finalized_df = combined_df.groupBy(
        "clock", "motor_id", "slot", "at_ms", "echo", "alert_ms", "state", "millis"
    ).count()
    arrivals_df = (
        queries.drop_end_marker(prediction_slots_df)
        .filter(~col("echo"))
        .unionByName(alert_slots_df, allowMissingColumns=True)
    )

    def process_batch(
        slots_df: DataFrame, incoming_df: DataFrame, part_name: str
    ) -> None:
        if not slots_df.filter(col("alert_ms").isNotNull()).isEmpty():
            folders.write_part(
                _evaluate_alerts(slots_df, window, min_agreeing),
                verdict_folder,
                part_name,
            )
        late_df = incoming_df.filter(
            queries.is_behind_watermark(incoming_df, slot_start, checkpoint, part_name)
        )
        rejected_df = late_df.drop("echo", "at_ms", "slot").withColumn(
            "reason", lit(queries.BEHIND_WATERMARK)
        )
        folders.write_part_if_nonempty(rejected_df, late_folder, part_name)

    return queries.start_multi_stream_foreach_batch(
        [finalized_df, arrivals_df], process_batch, checkpoint, interval
    )
