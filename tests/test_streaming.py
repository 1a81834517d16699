import logging
import random
import sys
from functools import partial

import pytest
from rotorwatch.plans import streams, streams_sql
from rotorwatch.session import (
    ROCKSDB_STATE_STORE_PROVIDER,
    STATE_STORE_SETTING,
    run_concurrently,
    temporary_settings,
)
from rotorwatch.sources import folders
from rotorwatch.sources.tables import SCHEMAS, load, create_small_dataframe
from rotorwatch.streaming import confirmation, dashboards, queries, replay, silence
from rotorwatch.streaming.redeliveries import start_dropping_redeliveries
from rotorwatch.streaming.replay import Replay, replay_by_arrival
from tests.support import wire
from tests.support.odd_fleet import MIDNIGHTS
from tests.support.tables import assert_matches_sql, assert_same_rows, connect
from tests.test_plans_that_decode import EXPECTED_SQL, connect_decoded

# Dummy password used only for testing.
PASSWORD = "not-a-real-password"


@pytest.fixture
def many_cuts(monkeypatch):
    """Split every replay during peak traffic, within batches and between consecutive milliseconds."""
    rng = random.Random(8)
    boundaries = [
        midnight + 1000 * rng.randint(-80, 80)
        for midnight in MIDNIGHTS
        for _ in range(2)
    ]
    monkeypatch.setattr(
        replay,
        "even_cuts",
        lambda *_: [
            *boundaries,
            boundaries[-1] + 1,
            boundaries[-1] + 2,
            MIDNIGHTS[2] + 500_000,
        ],
    )


def test_results_are_independent_of_micro_batch_boundaries(
    spark, odd_tables, many_cuts
):
    sql_by_name = {
        name: sql
        for name, sql in vars(streams_sql).items()
        if name.startswith("STREAM_")
    }
    sql_by_job = {
        getattr(streams, name.lower()): sql for name, sql in sql_by_name.items()
    }
    sql_by_job |= {
        job: EXPECTED_SQL[job]
        for job in (streams.monitor_fleet_with_restart, streams.stream_ingest_health)
    }
    results = run_concurrently(
        spark, *(partial(job, spark, odd_tables) for job in sql_by_job)
    )
    for result_df, sql in zip(results, sql_by_job.values(), strict=True):
        assert_matches_sql(result_df, connect_decoded(odd_tables), sql)


def test_large_table_is_replayed_in_bounded_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "SLICE_ROWS_PER_CORE", 100)
    batch_size = 100 * spark.sparkContext.defaultParallelism
    batches = []
    topic = replay_by_arrival(
        spark.range(5 * batch_size).selectExpr("id * id AS arrival_ms"),
        f"{tmp_path}/topic",
    )

    def collect_batch(batch_df, part_name):
        batches.append(sorted(row.arrival_ms for row in batch_df.collect()))

    topic.play(
        lambda: queries.start_foreach_batch(
            topic.stream(), collect_batch, f"{tmp_path}/cp"
        )
    )
    assert sum(batches, []) == [i * i for i in range(5 * batch_size)]
    assert len(batches) == 5 and max(map(len, batches)) < 1.05 * batch_size


def test_supports_rocksdb_state_store(spark, odd_tables):
    with temporary_settings(spark, {STATE_STORE_SETTING: ROCKSDB_STATE_STORE_PROVIDER}):
        status_df = streams.stream_motor_status(spark, odd_tables)
        assert_matches_sql(
            status_df, connect(odd_tables), streams_sql.STREAM_MOTOR_STATUS
        )


def make_message_replay(spark, base_dir, rows, **options):
    messages_df = create_small_dataframe(
        spark,
        [(offset, *row) for offset, row in enumerate(rows)],
        SCHEMAS["ingest_messages"],
    )
    return replay_by_arrival(messages_df, f"{base_dir}/topic", **options)


def temp(millis, *values):
    metrics = [
        {"name": "temp", "type": "DOUBLE", "double_value": value} for value in values
    ]
    return wire.encode({"millis": millis, "metrics": metrics})


def crash():
    raise RuntimeError("power cut")


def make_paths(base_dir, *names):
    return [f"{base_dir}/{name}" for name in names]


def replay_micro_batches(spark, base_dir, schema, *batches, **options):
    """Create a replay with one micro-batch per list of rows, regardless of their timestamps."""
    df = create_small_dataframe(
        spark,
        [(batch_id, *row) for batch_id, rows in enumerate(batches) for row in rows],
        f"turn INT, {schema}",
    )
    return Replay(
        {"rows": (df, "turn")},
        f"{base_dir}/topic",
        cuts=range(1, len(batches)),
        **options,
    )


def count_state_rows(spark, checkpoint_path):
    return spark.read.format("statestore").load(checkpoint_path).count()


def test_silence_is_detected_before_motor_resumes_reporting(spark, tmp_path):
    rows = [
        (1000, "gone", b""),
        (1001, "just in time", b""),
        (61_001, None, None),
        (61_001, "just in time", b""),
    ]
    rows += [(61_002, None, None), (90_000, "gone", None)]
    topic = make_message_replay(spark, tmp_path, rows, cuts=[61_002, 90_000])
    start_query = partial(
        silence.start_silence_watch,
        topic.stream(),
        f"{tmp_path}/events",
        f"{tmp_path}/cp",
    )
    topic.play(start_query, until=2)
    assert silence.read_silences(spark, f"{tmp_path}/events").collect() == [
        ("gone", 1000, 61_000, None)
    ]
    topic.play(start_query)
    assert silence.read_silences(spark, f"{tmp_path}/events").collect() == [
        ("gone", 1000, 61_000, 90_000)
    ]


def test_trailing_silence_must_exceed_timeout(spark, tables_of):
    tables_dir = tables_of(
        ingest_messages=[
            (0, 999, "silent", None),
            (1, 1000, "not yet", None),
            (2, 61_000, None, None),
        ]
    )
    assert streams.stream_silent_motors(spark, tables_dir).collect() == [
        ("silent", 999, 60_999, None)
    ]


def test_deduplication_state_is_refreshed_by_redeliveries_and_expires(spark, tmp_path):
    arrival_times = [0, 600_000, 1_200_000, 1_800_001, 9_000_000, 9_000_001]
    rows = [(arrival_ms, "m", b"x") for arrival_ms in arrival_times] + [
        (0, "m", b""),
        (1, "m", None),
        (2, "m", None),
        (3, None, None),
    ]
    topic = make_message_replay(spark, tmp_path, rows, cuts=[2, *arrival_times[1:]])
    topic.play(
        lambda: start_dropping_redeliveries(
            topic.stream(), *make_paths(tmp_path, "kept", "late", "cp")
        )
    )
    deduplicated_df = folders.read_parts(
        spark, f"{tmp_path}/kept", SCHEMAS["ingest_messages"]
    )
    assert sorted(row.msg_offset for row in deduplicated_df.collect()) == [
        0,
        3,
        4,
        6,
        7,
        9,
    ]
    assert count_state_rows(spark, f"{tmp_path}/cp") == 2


def test_all_messages_from_lagging_partition_are_retained_and_counted(spark, tmp_path):
    day_ms = 86_400_000
    batches = (
        [(0, day_ms, "m", b"a")],
        [(1, day_ms + 1, "m", b"a")],
        [(2, 5, "m", b"b"), (3, day_ms - 500_000, "m", b"c")],
    )
    topic = replay_micro_batches(spark, tmp_path, SCHEMAS["ingest_messages"], *batches)
    health_table = dashboards.ingest_health_table(spark, f"{tmp_path}/health")
    topic.play(
        lambda: [
            start_dropping_redeliveries(
                topic.stream(), *make_paths(tmp_path, "kept", "late", "cp")
            ),
            dashboards.start_ingest_health(
                topic.stream(), health_table, f"{tmp_path}/health-cp"
            ),
        ]
    )
    assert_same_rows(
        folders.read_parts(spark, f"{tmp_path}/kept", "msg_offset BIGINT").collect(),
        [(0,), (2,), (3,)],
    )
    late_df = folders.read_parts(
        spark, f"{tmp_path}/late", "msg_offset BIGINT, reason STRING"
    )
    assert late_df.collect() == [(2, "behind_watermark")]
    assert dict(health_table.read().select("hour_ms", "messages").collect()) == {
        0: 1,
        day_ms - 3_600_000: 1,
        day_ms: 2,
    }


def test_incremental_aggregate_table_writes_deltas_and_compacts_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dashboards, "MAX_PARTS", 3)
    schema = "key INT, total BIGINT"
    table = dashboards.IncrementalAggregateTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").sum("total").toDF("key", "total"),
    )
    assert table.read().isEmpty()
    table.replace(
        create_small_dataframe(spark, [(key, 0) for key in range(100)], schema)
    )
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.add(
            create_small_dataframe(spark, [(7, 1)], schema), f"batch-query-{batch_id}"
        )
    assert dict(table.read().collect()) == dict.fromkeys(range(100), 0) | {7: 4}
    assert {path.name for path in tmp_path.glob("version-2/[bm]*")} == {
        "batch-query-2",
        "batch-query-3",
        "merged",
    }
    assert spark.read.parquet(f"{tmp_path}/version-2/batch-query-3").count() == 1


def test_late_payload_for_finalized_minute_window_is_rejected(spark, tmp_path):
    metrics = [{"name": "temp", "type": "FLOAT", "float_value": 2.0}]
    # The watermark stops exactly at the start of the third payload's minute window.
    timestamps_by_batch = [[6_000_000], [6_000_001], [4_799_999, 4_800_000]]
    batches = [
        [(millis, millis, "m", millis, None, metrics, None) for millis in timestamps]
        for timestamps in timestamps_by_batch
    ]
    topic = replay_micro_batches(
        spark, tmp_path, SCHEMAS["payload_archive"], *batches, closing=True
    )
    topic.play(
        lambda: dashboards.start_minute_stats(
            topic.stream(), *make_paths(tmp_path, "stats", "rejects", "cp")
        )
    )
    stats_df = folders.read_parts(
        spark, f"{tmp_path}/stats", "minute_ms BIGINT, readings BIGINT"
    )
    assert dict(stats_df.collect()) == {4_800_000: 1, 6_000_000: 2}
    rejects_df = folders.read_parts(
        spark, f"{tmp_path}/rejects", "payload_id BIGINT, reason STRING"
    )
    assert rejects_df.collect() == [(4_799_999, "behind_watermark")]


def test_minute_window_is_emitted_and_evicted_while_stream_runs(
    spark, tmp_path, tables_of
):
    metrics = [{"name": "temp", "type": "FLOAT", "float_value": 2.0}]
    timestamps = [
        (60_000, 60_000),
        (61_000, 661_001),
        (62_000, None),
        (5_000_000, 5_000_000),
        (5_001_000, 4_400_999),
    ]
    payloads = [
        (payload_id, arrival_ms, "m", millis, None, metrics, None)
        for payload_id, (arrival_ms, millis) in enumerate(timestamps)
    ]
    payloads_df = load(spark, tables_of(payload_archive=payloads), "payload_archive")
    topic = replay_by_arrival(payloads_df, f"{tmp_path}/topic", cuts=[5_001_000])
    stats_path, rejects_path, checkpoint_path = (
        f"{tmp_path}/{name}" for name in ("stats", "rejects", "cp")
    )
    topic.play(
        lambda: dashboards.start_minute_stats(
            topic.stream(), stats_path, rejects_path, checkpoint_path
        )
    )
    assert spark.read.parquet(f"{stats_path}/batch-*").collect() == [
        ("m", "temp", 60_000, 1, 2.0, 2.0, 2.0)
    ]
    rejects_df = folders.read_parts(
        spark, rejects_path, "payload_id BIGINT, reason STRING"
    )
    assert_same_rows(
        rejects_df.collect(), [(1, "too_early"), (2, "no_time"), (4, "too_late")]
    )
    assert (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(checkpoint_path)
        .count()
        == 1
    )


def test_predictions_trigger_alert_verdict_without_further_alerts(spark, tmp_path):
    alerts = [
        (0, "m", 100_000, 1),
        (0, "m", 10**14, 1),
        (4, "m", 3_400_000, 1),
        (4, "m", 200_000, 1),
    ]
    nearby_predictions = [
        (0, "m", millis, None, 1)
        for millis in (69_999, 70_000, 99_000, 129_000, 130_000, 130_001)
    ]
    healthy_predictions = [
        (millis // 1_200_000 + 1, "m", millis, None, 0)
        for millis in range(300_000, 7_200_000, 3000)
    ]
    predictions = [
        *nearby_predictions,
        *healthy_predictions,
        (5, "m", 100_001, None, 1),
    ]
    tables = {
        "alerts": (
            create_small_dataframe(
                spark, alerts, "turn INT, motor_id STRING, alert_ms BIGINT, state INT"
            ),
            "turn",
        ),
        "predictions": (
            create_small_dataframe(
                spark, predictions, f"turn INT, {SCHEMAS['gateway_predictions']}"
            ),
            "turn",
        ),
    }
    topics = Replay(tables, f"{tmp_path}/topics", cuts=range(1, 7))
    start_query = partial(
        confirmation.start_confirmation,
        *map(topics.stream, tables),
        *make_paths(tmp_path, "out", "late", "cp"),
    )
    read_verdicts = partial(
        folders.read_parts, spark, f"{tmp_path}/out", confirmation.VERDICT_SCHEMA
    )
    topics.play(start_query, until=1)
    assert read_verdicts().isEmpty()
    topics.play(start_query)
    expected = [
        ("m", 100_000, 1, 4, 4, "confirmed"),
        ("m", 3_400_000, 1, 20, 0, "unconfirmed"),
    ]
    assert sorted(read_verdicts().collect()) == expected
    late_df = folders.read_parts(
        spark, f"{tmp_path}/late", "alert_ms BIGINT, arrival_ms BIGINT"
    )
    assert_same_rows(late_df.collect(), [(200_000, None), (None, 100_001)])
    # The state store covers the last micro-batch plus the allowed lateness, with two rows per prediction.
    assert count_state_rows(spark, f"{tmp_path}/cp") < 2 * (1_200_000 + 500_000) // 3000
