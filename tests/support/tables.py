"""Helpers for writing input tables, querying them with DuckDB, and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
FLOAT = pa.float32()
TEXT = pa.string()
GPS_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ("latitude", "longitude", "altitude", "dilution", "heading", "speed"),
            DOUBLE,
        ),
        "fix_ms": LONG,
        "satellites": INT,
        "status": INT,
    }
)
METRIC_TYPE = pa.struct(
    {
        "name": TEXT,
        "type": TEXT,
        "double_value": DOUBLE,
        "float_value": FLOAT,
        "long_value": LONG,
        "int_value": INT,
        "bool_value": pa.bool_(),
        "string_value": TEXT,
        "bytes_value": pa.binary(),
    }
)
TABLE_SCHEMAS = {
    "ingest_messages": {
        "msg_offset": LONG,
        "arrival_ms": LONG,
        "motor_id": TEXT,
        "payload": pa.binary(),
    },
    "payload_archive": {
        "payload_id": LONG,
        "arrival_ms": LONG,
        "motor_id": TEXT,
        "millis": LONG,
        "gps": GPS_TYPE,
        "metrics": pa.list_(METRIC_TYPE),
        "body": pa.binary(),
    },
    "telemetry": {"millis": LONG, "motor_id": TEXT, "metric": TEXT, "value": FLOAT},
    "training_lines": {"line_id": LONG, "file_name": TEXT, "line": TEXT},
    "gateway_predictions": {
        "motor_id": TEXT,
        "arrival_ms": LONG,
        "millis": LONG,
        "state": INT,
    },
    "scheduler_snapshots": {
        "motor_id": TEXT,
        "saved_ms": LONG,
        "scheduled": pa.bool_(),
        "last_state": INT,
        "state_count": INT,
    },
    "alert_log": {"topic": TEXT, "payload": TEXT},
    "saved_forests": {
        "model_name": TEXT,
        "tree_no": LONG,
        "node_no": LONG,
        "feature_no": INT,
        "threshold": DOUBLE,
        "state": INT,
    },
}
TABLE_SCHEMAS |= {
    "wear_telemetry": TABLE_SCHEMAS["telemetry"],
    "wear_alerts": TABLE_SCHEMAS["alert_log"],
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples or dicts, using the schema of the named input table."""
    records = [
        row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[table_name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder: Path, **rows) -> str:
    for table_name in TABLE_SCHEMAS:
        parquet.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def connect(folder):
    """Return a DuckDB connection with every input table loaded."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.from_arrow(
            parquet.read_table(f"{folder}/{table_name}.parquet")
        ).to_table(table_name)
    return connection


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isnan(left)
            and math.isnan(right)
            or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, connection, sql):
    """Assert that a DataFrame or Arrow table matches a DuckDB query's schema and rows, and return the row count."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connection.sql(sql)
    type_aliases = {
        "VARCHAR": "string",
        "INTEGER": "int32",
        "BIGINT": "int64",
        "BLOB": "binary",
    }
    expected_types = [
        pa.type_for_alias(type_aliases.get(str(dtype), str(dtype)))
        for dtype in expected.types
    ]
    assert [(field.name, field.type) for field in table.schema] == list(
        zip(expected.columns, expected_types)
    )
    rows = expected.fetchall()
    assert_same_rows(zip(*table.to_pydict().values()), rows)
    return len(rows)
