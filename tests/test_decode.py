import gzip
from math import inf

import pytest
from rotorwatch.operators.readings import flatten
from rotorwatch.sources import kafka
from rotorwatch.sources.payload_archive import write_decoded
from rotorwatch.sources.tables import SCHEMAS, load, create_small_dataframe
from tests.support import wire

TEMP_AT_1000 = bytes.fromhex("08e807c2b802110a0474656d70100019000000000000f83f")

# The malformed payloads are synthetic test data.
CASES = {
    "plain": (TEMP_AT_1000, "plain", None),
    "gzipped": (gzip.compress(TEMP_AT_1000), "gzip", None),
    "two gzip members": (
        gzip.compress(TEMP_AT_1000[:5]) + gzip.compress(TEMP_AT_1000[5:]),
        "gzip",
        None,
    ),
    "zero bytes": (b"", "plain", None),
    "gzipped zero bytes": (gzip.compress(b""), "gzip", None),
    "extension field": (
        TEMP_AT_1000 + wire.encode_varint(99 * 8) + b"\x01",
        "plain",
        None,
    ),
    "null": (None, "undecodable", "no_payload"),
    "cut": (TEMP_AT_1000[:9], "undecodable", "bad_protobuf"),
    "gzipped twice": (
        gzip.compress(gzip.compress(TEMP_AT_1000)),
        "undecodable",
        "bad_protobuf",
    ),
    "gzip header only": (bytes.fromhex("1f8b0000"), "undecodable", "bad_gzip"),
    "wrong checksum": (
        gzip.compress(TEMP_AT_1000)[:-8] + bytes(8),
        "undecodable",
        "bad_gzip",
    ),
    "no type": (
        bytes.fromhex("08e807c2b802060a0474656d70"),
        "undecodable",
        "missing_required_field",
    ),
    "unknown type": (
        bytes.fromhex("c2b802050a01611009"),
        "undecodable",
        "missing_required_field",
    ),
    "no longitude": (
        wire.encode({"gps": {"latitude": 1.0}}),
        "undecodable",
        "missing_required_field",
    ),
}


def messages(spark, payloads):
    rows = [
        (offset, 0, name, data) for offset, (name, data) in enumerate(payloads.items())
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["ingest_messages"])


@pytest.fixture
def cases(spark):
    return messages(spark, {name: case[0] for name, case in CASES.items()})


def test_archive_and_quarantine_are_separate_tables(spark, cases, tmp_path):
    write_decoded(cases, f"{tmp_path}/out")
    quarantined_payloads = {
        row.motor_id: row.payload
        for row in spark.read.parquet(f"{tmp_path}/out/table=quarantine").collect()
    }
    assert quarantined_payloads == {
        name: data for name, (data, _, error) in CASES.items() if error
    }
    assert spark.read.parquet(f"{tmp_path}/out/table=archive").count() == len(
        CASES
    ) - len(quarantined_payloads)


def speed(metric_type, **value_fields):
    return {"name": "speed", "type": metric_type, **value_fields}


def test_converts_kafka_records_to_messages(spark):
    records_df = create_small_dataframe(
        spark,
        [(b"m\xc3\xbc", b"x", 7), (None, None, 8)],
        "key BINARY, value BINARY, offset BIGINT",
    )
    messages_df = kafka.records_to_messages(
        records_df.selectExpr(
            "*", "timestamp_millis(1234) AS timestamp", "1 AS timestampType"
        )
    )
    assert (
        messages_df.dtypes
        == create_small_dataframe(spark, [], SCHEMAS["ingest_messages"]).dtypes
    )
    assert [tuple(row) for row in messages_df.collect()] == [
        (7, 1234, "mü", b"x"),
        (8, 1234, None, None),
    ]
