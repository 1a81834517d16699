"""Decode and archive raw messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rotorwatch.operators.decode import decode
from rotorwatch.sources.folders import write_partitioned_by_table

ARCHIVE, QUARANTINE = "archive", "quarantine"


def write_decoded(messages_df: DataFrame, folder: str) -> DataFrame:
    """Decode messages, write them to a new folder in a single pass, and return the written rows.

    Nested payloads are written to ``<folder>/table=archive``. Undecodable messages are written to
    ``<folder>/table=quarantine`` with their raw bytes and error. Each is a separate Parquet table.
    """
    is_decoded = col("error").isNull()
    decoded_df = decode(messages_df).withColumns(
        {
            "metrics": when(is_decoded, col("metrics")),
            "payload": when(~is_decoded, col("payload")),
        }
    )
    return write_partitioned_by_table(
        decoded_df, when(is_decoded, ARCHIVE).otherwise(QUARANTINE), folder
    )
