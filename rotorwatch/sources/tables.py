"""The input tables and their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GPS_SCHEMA = (
    "STRUCT<latitude: DOUBLE, longitude: DOUBLE, altitude: DOUBLE, dilution: DOUBLE, heading: DOUBLE, "
    "speed: DOUBLE, fix_ms: BIGINT, satellites: INT, status: INT>"
)
METRIC_SCHEMA = (
    "STRUCT<name: STRING, type: STRING, double_value: DOUBLE, float_value: FLOAT, long_value: BIGINT, "
    "int_value: INT, bool_value: BOOLEAN, string_value: STRING, bytes_value: BINARY>"
)

SCHEMAS = {
    "ingest_messages": "msg_offset BIGINT, arrival_ms BIGINT, motor_id STRING, payload BINARY",
    "payload_archive": (
        "payload_id BIGINT, arrival_ms BIGINT, motor_id STRING, millis BIGINT, "
        f"gps {GPS_SCHEMA}, metrics ARRAY<{METRIC_SCHEMA}>, body BINARY"
    ),
    "telemetry": "millis BIGINT, motor_id STRING, metric STRING, value FLOAT",
    "training_lines": "line_id BIGINT, file_name STRING, line STRING",
    "gateway_predictions": "motor_id STRING, arrival_ms BIGINT, millis BIGINT, state INT",
    "scheduler_snapshots": "motor_id STRING, saved_ms BIGINT, scheduled BOOLEAN, last_state INT, state_count INT",
    "alert_log": "topic STRING, payload STRING",
    "saved_forests": "model_name STRING, tree_no BIGINT, node_no BIGINT, feature_no INT, threshold DOUBLE, state INT",
}
SCHEMAS |= {"wear_telemetry": SCHEMAS["telemetry"], "wear_alerts": SCHEMAS["alert_log"]}


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<folder>/<table_name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions, so that expensive per-row work uses every core.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
