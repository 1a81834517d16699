"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    make_valid_utf8,
    unix_millis,
    when,
)

INGEST_TOPIC = "ingest"
MODEL_TOPIC = "model"

# The ``timestampType`` of a record whose timestamp was set by the broker rather than the producer.
LOG_APPEND_TIME = 1


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``ingest_messages`` schema.

    Arrival time is the broker timestamp if valid, otherwise the processing time. It is never in the future,
    and producers cannot influence batch assignment. Offsets are ordered only within a partition, which is
    sufficient because a motor's messages share a key.
    """
    now_ms = unix_millis(current_timestamp())
    timestamp_ms = unix_millis("timestamp")
    is_valid_broker_time = (
        col("timestampType") == LOG_APPEND_TIME
    ) & timestamp_ms.between(1, now_ms)
    return records_df.select(
        col("offset").alias("msg_offset"),
        when(is_valid_broker_time, timestamp_ms).otherwise(now_ms).alias("arrival_ms"),
        make_valid_utf8(col("key").cast("string")).alias("motor_id"),
        col("value").alias("payload"),
    )


def read_messages(
    spark: SparkSession,
    brokers: str,
    topic: str = INGEST_TOPIC,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read motor messages from Kafka as a streaming DataFrame.

    Reads use every core, even for a single-partition topic, and a backlog is processed in bounded micro-batches.
    If the topic uses ``LogAppendTime``, a backlog produces the same alerts as live traffic would have.
    """
    parallelism = spark.sparkContext.defaultParallelism
    reader_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "minPartitions": str(parallelism),
        "maxOffsetsPerTrigger": str(50_000 * parallelism),
        **(options or {}),
    }
    return records_to_messages(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def write_model_record(record_df: DataFrame, brokers: str) -> None:
    """Write a (``topic``, ``record_key``, ``document``) row to its Kafka topic."""
    kafka_df = record_df.select(
        "topic", col("record_key").alias("key"), col("document").alias("value")
    )
    kafka_df.write.format("kafka").option("kafka.bootstrap.servers", brokers).save()
