from datetime import UTC, datetime
from unittest.mock import MagicMock, call

import pytest

from rotorwatch import cli
from rotorwatch.models.forest import Forest
from rotorwatch.plans.catalog import JOBS
from rotorwatch.sources import kafka
from rotorwatch.sources.tables import load, create_small_dataframe
from rotorwatch.sources.text_files import write_text_folder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda *_: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_writes_output_and_fails_if_path_exists(spark, odd_tables, tmp_path):
    command = [
        "run",
        "pivot_features",
        "--tables",
        odd_tables,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(command)
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == load(spark, odd_tables, "payload_archive").count()
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


def test_creates_table_and_trains_models(spark, tiny_tables, tmp_path, capsys):
    write_text_folder(load(spark, tiny_tables, "training_lines"), f"{tmp_path}/text")
    cli.main(["create-table", "--database", "plant", "--folder", f"{tmp_path}/plant"])
    cli.main(
        ["train-core", "--text", f"{tmp_path}/text", "--model", f"{tmp_path}/model"]
    )
    cli.main(
        [
            "train-core",
            "--text",
            f"{tmp_path}/text",
            "--model",
            f"{tmp_path}/model",
            "--holdout",
        ]
    )
    cli.main(
        [
            "train-gateway",
            "--text",
            f"{tmp_path}/text",
            "--no-print",
            "--outbox",
            f"{tmp_path}/outbox",
        ]
    )
    assert spark.table("plant.telemetry").isEmpty()
    assert set(Forest.load(spark, f"{tmp_path}/model").tree_no) == set(range(10))
    assert spark.read.parquet(f"{tmp_path}/model/report-2").first().test_success >= 0.85
    assert (
        spark.read.parquet(f"{tmp_path}/outbox/*").first().document.startswith("<PMML")
    )
    assert "<PMML" not in capsys.readouterr().out


def test_arrival_time_falls_back_to_now_without_valid_broker_timestamp(spark):
    past = datetime(2025, 3, 1, tzinfo=UTC)
    future = datetime(2999, 1, 1, tzinfo=UTC)
    timestamp_cases = [
        (past, 1),
        (past, 0),
        (future, 0),
        (future, 1),
        (None, -1),
        (datetime.fromtimestamp(0, UTC), 1),
    ]
    schema = "offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, timestampType INT"
    records_df = create_small_dataframe(
        spark,
        [(offset, b"m", b"", *case) for offset, case in enumerate(timestamp_cases)],
        schema,
    )
    broker_time, *fallback_times = (
        row.arrival_ms / 1000 for row in kafka.records_to_messages(records_df).collect()
    )
    assert broker_time == past.timestamp() and fallback_times == pytest.approx(
        [datetime.now(UTC).timestamp()] * 5, abs=60
    )


def test_writes_model_record_to_kafka_with_topic_and_null_key(spark, monkeypatch):
    writer = MagicMock()
    monkeypatch.setattr(type(spark.range(0)), "write", property(writer))
    record_df = create_small_dataframe(
        spark,
        [("model", None, "<PMML/>")],
        "topic STRING, record_key STRING, document STRING",
    )
    kafka.write_model_record(record_df, "kafka:9092")
    assert writer.call_args.args[0].first().asDict() == {
        "topic": "model",
        "key": None,
        "value": "<PMML/>",
    }
    expected = (
        call.format("kafka").option("kafka.bootstrap.servers", "kafka:9092").save()
    )
    assert writer.return_value.mock_calls == expected.call_list()
