"""Streaming jobs that run to completion over a replay of the stored tables and return their written output."""

from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, octet_length, xxhash64
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.domain import READING_KEY
from rotorwatch.models.forest import Forest
from rotorwatch.models.training import fit_core_forest, success
from rotorwatch.operators.alerts import extract_alerts
from rotorwatch.plans.inputs import (
    CANDIDATE,
    DEPLOYED,
    load_alert_history,
    load_saved_forest,
    load_sensor_payloads,
    materialize_examples,
)
from rotorwatch.session import run_concurrently
from rotorwatch.sources import folders
from rotorwatch.sources.broker import Broker, RecordingClient
from rotorwatch.sources.outbox import open_outbox
from rotorwatch.sources.tables import SCHEMAS, load
from rotorwatch.sources.telemetry_table import copy_telemetry, open_telemetry
from rotorwatch.streaming import alerting, confirmation, dashboards, monitor, silence
from rotorwatch.streaming.delivery import open_receipts, start_delivery
from rotorwatch.streaming.ingest import start_ingest
from rotorwatch.streaming.redeliveries import start_dropping_redeliveries
from rotorwatch.streaming.replay import Replay, replay_by_arrival

# Switch to the candidate model at the start of 14 March 2025.
MODEL_SWAP_MS = 1_741_910_400_000


class PlannedCrash(Exception):
    """Raised between a batch write and its checkpoint commit to test stream recovery."""


def _crash() -> None:
    raise PlannedCrash


def ingest_telemetry_stream(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Decode the stream of motor messages into an empty telemetry table, one row per reading."""
    work_dir = home or folders.new_work_path(spark, "ingest")
    replay = replay_by_arrival(
        load(spark, sf_dir, "ingest_messages"), f"{work_dir}/topic"
    )
    table = open_telemetry(spark, f"{work_dir}/telemetry")
    replay.play(
        lambda: start_ingest(
            replay.stream(), table, f"{work_dir}/rejects", f"{work_dir}/checkpoint"
        )
    )
    return table.read()


def resume_ingest_after_stop(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Ingest into a copy of the populated table, crash between a write and its checkpoint commit, and resume."""
    work_dir = home or folders.new_work_path(spark, "ingest-recovery")
    replay, table = run_concurrently(
        spark,
        lambda: replay_by_arrival(
            load(spark, sf_dir, "ingest_messages"), f"{work_dir}/topic"
        ),
        lambda: copy_telemetry(
            load(spark, sf_dir, "telemetry"), f"{work_dir}/telemetry"
        ),
    )
    start_query = partial(
        start_ingest,
        replay.stream(),
        table,
        f"{work_dir}/rejects",
        f"{work_dir}/checkpoint",
    )
    try:
        replay.play(partial(start_query, after_batch=_crash))
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise
    replay.play(start_query)
    return table.read()


def _run_alerting_replay(
    replay: Replay, forest: Forest, sink: alerting.AlertSink, folder: str
) -> None:
    quarantine = partial(alerting.quarantine, f"{folder}/quarantine")
    replay.play(
        lambda: alerting.start_alerting(
            replay.stream(), forest, sink, quarantine, f"{folder}/checkpoint"
        )
    )


def maintenance_alert_stream(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Score each motor's latest message per batch with the deployed forest, debounce, and write alerts to an outbox."""
    work_dir = home or folders.new_work_path(spark, "alert-stream")
    replay = replay_by_arrival(
        load(spark, sf_dir, "ingest_messages"), f"{work_dir}/topic", closing=True
    )
    outbox = open_outbox(spark, f"{work_dir}/outbox")
    _run_alerting_replay(
        replay,
        load_saved_forest(spark, sf_dir),
        alerting.AlertSink(outbox, f"{work_dir}/late"),
        work_dir,
    )
    return outbox.read().select(
        "motor_id", "batch_id", "state", "topic", "alert_ms", "start_ms", "end_ms"
    )


def _prepare_monitor_replay(
    spark: SparkSession, sf_dir: str, folder: str
) -> tuple[Replay, monitor.Locations]:
    locations = monitor.Locations.below(folder)
    load_saved_forest(spark, sf_dir).save(spark, locations.model, DEPLOYED)
    return (
        replay_by_arrival(
            load(spark, sf_dir, "ingest_messages"), f"{folder}/topic", closing=True
        ),
        locations,
    )


def monitor_fleet_with_restart(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Run ingestion and alerting together, restart midway, and report the output for each motor."""
    work_dir = home or folders.new_work_path(spark, "monitor")
    replay, locations = _prepare_monitor_replay(spark, sf_dir, work_dir)
    start_monitor = partial(
        monitor.start_monitoring, replay.stream(), locations, interval=None
    )
    replay.play(start_monitor, until=replay.midway())
    replay.play(start_monitor)
    return monitor.fleet_report(spark, locations)


def live_monitoring_service(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Simulate the live service, including its 3-second trigger and broker client, and report on each motor.

    Replayed messages replace the topic, and a recording client replaces the broker. To run continuously on
    Kafka, see ``python -m rotorwatch monitor``.
    """
    work_dir = home or folders.new_work_path(spark, "service")
    replay, locations = _prepare_monitor_replay(spark, sf_dir, work_dir)
    broker = Broker(RecordingClient, folders.qualify_path(spark, f"{work_dir}/broker"))
    replay.play(lambda: monitor.start_monitoring(replay.stream(), locations, broker))
    received = RecordingClient.recorded(spark, broker.address).select(
        "topic", col("payload").cast("string")
    )
    delivered_counts = (
        extract_alerts(received)
        .groupBy("motor_id")
        .agg(count("*").alias("delivered_alerts"))
    )
    return (
        monitor.fleet_report(spark, locations)
        .join(delivered_counts, "motor_id", "left")
        .fillna(0, "delivered_alerts")
    )


def train_deploy_and_alert(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Train the core model on labelled text, save and reload it, and generate alerts from the message stream."""
    work_dir = home or folders.new_work_path(spark, "train-and-alert")
    examples = materialize_examples(spark, sf_dir)
    fit_core_forest(examples).save(spark, f"{work_dir}/model")
    forest = Forest.load(spark, f"{work_dir}/model")

    replay = replay_by_arrival(
        load(spark, sf_dir, "ingest_messages"), f"{work_dir}/topic", closing=True
    )
    sink = alerting.AlertSink(
        open_outbox(spark, f"{work_dir}/outbox"), f"{work_dir}/verdicts", keep_all=True
    )
    _run_alerting_replay(replay, forest, sink, work_dir)
    return folders.read_parts(
        spark, f"{work_dir}/verdicts", alerting.VERDICT_SCHEMA
    ).select(
        "motor_id",
        "batch_id",
        col("tie_break").alias("msg_offset"),
        "state",
        "transition",
        lit(forest.predict(examples).agg(success()).first()[0]).alias(
            "training_success"
        ),
    )


def deliver_alerts(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Publish each distinct well-formed alert message once through a broker client and return the recorded messages."""
    work_dir = home or folders.new_work_path(spark, "delivery")
    replay = Replay(
        {"alerts": (load(spark, sf_dir, "alert_log"), xxhash64("topic"))},
        f"{work_dir}/outgoing",
    )
    broker = Broker(RecordingClient, folders.qualify_path(spark, f"{work_dir}/broker"))
    receipts = open_receipts(spark, f"{work_dir}/receipts")
    quarantine_path = f"{work_dir}/quarantine"
    checkpoint_path = f"{work_dir}/checkpoint"
    replay.play(
        lambda: start_delivery(
            replay.stream(), broker, receipts, quarantine_path, checkpoint_path
        )
    )
    return RecordingClient.recorded(spark, broker.address).select(
        "topic",
        col("payload").cast("string"),
        octet_length("payload").alias("payload_bytes"),
        col("qos").cast("int"),
        "retained",
    )


def stream_debounce_with_restart(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Debounce the gateway prediction stream into raise and clear transitions, preserving state across a restart."""
    work_dir = home or folders.new_work_path(spark, "debounce")
    replay = replay_by_arrival(
        load(spark, sf_dir, "gateway_predictions"), f"{work_dir}/topic", closing=True
    )
    verdicts = alerting.debounce_stream(replay.stream(), "state")
    start_query = partial(
        alerting.start_transitions,
        verdicts,
        f"{work_dir}/transitions",
        f"{work_dir}/checkpoint",
    )
    replay.play(start_query, until=replay.midway())
    replay.play(start_query)
    transitions = alerting.read_transitions(spark, f"{work_dir}/transitions")
    return transitions.select("motor_id", "batch_id", "transition", "state")


def stream_motor_status(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Return each motor's latch and count from the alert stream's state store, with its last outbox message."""
    work_dir = home or folders.new_work_path(spark, "stream-status")
    replay = replay_by_arrival(
        load(spark, sf_dir, "gateway_predictions"), f"{work_dir}/topic", closing=True
    )
    outbox = open_outbox(spark, f"{work_dir}/outbox")
    checkpoint_path = f"{work_dir}/checkpoint"
    verdicts = alerting.debounce_stream(replay.stream(), "state")
    replay.play(
        lambda: alerting.start_outbox(
            verdicts, alerting.AlertSink(outbox, f"{work_dir}/late"), checkpoint_path
        )
    )
    return alerting.read_status(outbox, checkpoint_path)


def stream_model_swap(
    spark: SparkSession,
    sf_dir: str,
    swap_ms: int = MODEL_SWAP_MS,
    home: str | None = None,
) -> DataFrame:
    """Restart the alert stream with the candidate model without losing debounce counts or re-raising open alerts."""
    work_dir = home or folders.new_work_path(spark, "model-swap")
    replay = replay_by_arrival(
        load_sensor_payloads(spark, sf_dir),
        f"{work_dir}/topic",
        extra_cuts=[swap_ms],
        closing=True,
    )

    def start_query(model_name: str) -> StreamingQuery:
        states = alerting.score_payloads(
            replay.stream(), load_saved_forest(spark, sf_dir, model_name), "payload_id"
        )
        verdicts = alerting.debounce_stream(states, "payload_id", model_name)
        return alerting.start_transitions(
            verdicts, f"{work_dir}/transitions", f"{work_dir}/checkpoint"
        )

    replay.play(partial(start_query, DEPLOYED), until=replay.before(swap_ms))
    replay.play(partial(start_query, CANDIDATE))
    transitions = alerting.read_transitions(spark, f"{work_dir}/transitions")
    return transitions.select(
        "motor_id", "batch_id", "transition", "state", "model_name"
    )


def stream_current_readings(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert each sensor's latest reading from the stream, without letting late messages overwrite newer values."""
    work_dir = home or folders.new_work_path(spark, "current-readings")
    table = dashboards.current_readings_table(spark, f"{work_dir}/current")
    table.replace(dashboards.get_latest_readings(load(spark, sf_dir, "telemetry")))
    replay = replay_by_arrival(load_sensor_payloads(spark, sf_dir), f"{work_dir}/topic")
    replay.play(
        lambda: dashboards.start_current_readings(
            replay.stream(), table, f"{work_dir}/checkpoint"
        )
    )
    return table.read().select(*READING_KEY, "value")


def stream_minute_stats(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Aggregate readings in one-minute event-time windows, quarantining messages that arrive too late or too early."""
    work_dir = home or folders.new_work_path(spark, "minute-stats")
    replay = replay_by_arrival(
        load(spark, sf_dir, "payload_archive"), f"{work_dir}/topic", closing=True
    )
    output_paths = (f"{work_dir}/{name}" for name in ("stats", "rejects", "checkpoint"))
    replay.play(partial(dashboards.start_minute_stats, replay.stream(), *output_paths))
    return folders.read_parts(
        spark, f"{work_dir}/stats", dashboards.MINUTE_STATS_SCHEMA
    )


def stream_silent_motors(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Emit an event when a motor sends no messages for over a minute, and another when it resumes."""
    work_dir = home or folders.new_work_path(spark, "silence")
    arrivals = load(spark, sf_dir, "ingest_messages").select("motor_id", "arrival_ms")
    replay = replay_by_arrival(arrivals, f"{work_dir}/topic", closing=True)
    replay.play(
        lambda: silence.start_silence_watch(
            replay.stream(), f"{work_dir}/events", f"{work_dir}/checkpoint"
        )
    )
    return silence.read_silences(spark, f"{work_dir}/events")


def stream_drop_redeliveries(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Deduplicate the raw stream so that a redelivered sample cannot count twice towards an alert."""
    work_dir = home or folders.new_work_path(spark, "redeliveries")
    replay = replay_by_arrival(
        load(spark, sf_dir, "ingest_messages"), f"{work_dir}/topic"
    )
    output_paths = (f"{work_dir}/{name}" for name in ("kept", "late", "checkpoint"))
    replay.play(partial(start_dropping_redeliveries, replay.stream(), *output_paths))
    return folders.read_parts(spark, f"{work_dir}/kept", SCHEMAS["ingest_messages"])


def stream_ingest_health(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Track hourly ingest volume and data quality: encodings, malformed messages, missing keys and late arrivals."""
    work_dir = home or folders.new_work_path(spark, "ingest-health")
    table = dashboards.ingest_health_table(spark, f"{work_dir}/health")
    replay = replay_by_arrival(
        load(spark, sf_dir, "ingest_messages"), f"{work_dir}/topic"
    )
    replay.play(
        lambda: dashboards.start_ingest_health(
            replay.stream(), table, f"{work_dir}/checkpoint"
        )
    )
    return table.read()


def stream_confirm_alerts(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Match the alert stream against the gateway prediction stream to determine which alerts the gateways confirm."""
    work_dir = home or folders.new_work_path(spark, "confirmation")
    tables = {
        "alerts": (folders.materialize(load_alert_history(spark, sf_dir)), "alert_ms"),
        "predictions": (load(spark, sf_dir, "gateway_predictions"), "arrival_ms"),
    }
    replay = Replay(tables, f"{work_dir}/topics", closing=True)
    streams = map(replay.stream, tables)
    output_paths = (f"{work_dir}/{name}" for name in ("verdicts", "late", "checkpoint"))
    replay.play(partial(confirmation.start_confirmation, *streams, *output_paths))
    return folders.read_parts(
        spark, f"{work_dir}/verdicts", confirmation.VERDICT_SCHEMA
    )
