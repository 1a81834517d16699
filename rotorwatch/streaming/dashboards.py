"""Dashboard tables maintained by streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    octet_length,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.domain import FEATURES, HOUR_MS, MINUTE_MS, SERIES_KEY
from rotorwatch.functions.clock import floor_to
from rotorwatch.functions.columns import is_finite
from rotorwatch.functions.metrics import feature_views, prune_metric_fields
from rotorwatch.operators.decode import GZIP, PLAIN, UNDECODABLE, decode
from rotorwatch.operators.readings import arrival_order_columns, flatten, has_key
from rotorwatch.operators.rollups import value_statistics
from rotorwatch.sources import folders
from rotorwatch.sources.tables import SCHEMAS
from rotorwatch.streaming import queries

CLOCK_TOLERANCE_MS = 10 * MINUTE_MS
LATE_AFTER_MS = MINUTE_MS

MINUTE_STATS_SCHEMA = (
    "motor_id STRING, metric STRING, minute_ms BIGINT, readings BIGINT, "
    "min_value FLOAT, max_value FLOAT, mean_value DOUBLE"
)
CANDIDATE_READINGS_SCHEMA = (
    f"{SCHEMAS['telemetry']}, arrival_ms BIGINT, payload_id BIGINT, metric_pos INT"
)
HEALTH_COUNTS = (
    "messages",
    "payload_bytes",
    "keyless",
    "gzipped",
    "plain",
    "undecodable",
    "timeless",
    "late",
    "metrics",
)

# Parts are compacted into one after this many micro-batches.
MAX_PARTS = 200


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A merge-on-read table. Each micro-batch appends a partial aggregate, and readers ``merge`` the parts."""

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by publishing ``rows`` as a new version."""
        folders.publish_version(
            self.spark, self.folder, lambda path: rows.write.parquet(f"{path}/merged")
        )

    def add(self, rows: DataFrame, part_name: str) -> None:
        """Append a micro-batch's partial aggregate, unless an earlier attempt already wrote it."""
        if not folders.count_versions(self.spark, self.folder):
            folders.publish_empty_version(self.spark, self.folder)
        _, batch_id = queries.parse_part_name(part_name)
        if batch_id % MAX_PARTS == MAX_PARTS - 1 and not folders.exists(
            self.spark, f"{self._current()}/{part_name}"
        ):
            self.replace(self.read())
        folders.write_part(self.merge(rows), self._current(), part_name)

    def read(self) -> DataFrame:
        """Read and merge the parts of the current version."""
        return self.merge(folders.read_parts(self.spark, self._current(), self.schema))

    def _current(self) -> str:
        return (
            f"{self.folder}/version-{folders.count_versions(self.spark, self.folder)}"
        )


def get_latest_readings(telemetry: DataFrame) -> DataFrame:
    """Return the latest reading for each series."""
    return telemetry.groupBy(*SERIES_KEY).agg(
        F.max("millis").alias("millis"), max_by("value", "millis").alias("value")
    )


def _merge_current_readings(readings: DataFrame) -> DataFrame:
    # Seed rows have a null arrival time, so they sort first and win ties on device time.
    sort_key = struct(bitwise_not("millis"), *arrival_order_columns("payload_id"))
    latest_reading = min_by(
        struct("millis", "value", *arrival_order_columns("payload_id")), sort_key
    )
    return (
        readings.groupBy(*SERIES_KEY)
        .agg(latest_reading.alias("winner"))
        .select(*SERIES_KEY, "winner.*")
    )


def current_readings_table(
    spark: SparkSession, folder: str
) -> IncrementalAggregateTable:
    """Return the table of latest readings per series. Only a strictly later device time replaces a reading."""
    return IncrementalAggregateTable(
        spark, folder, CANDIDATE_READINGS_SCHEMA, _merge_current_readings
    )


def start_current_readings(
    payloads: DataFrame,
    table: IncrementalAggregateTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps a :func:`current_readings_table` up to date."""
    metrics = prune_metric_fields().alias("metrics")
    valid_df = payloads.filter(has_key()).select(
        "payload_id", "arrival_ms", "motor_id", "millis", metrics
    )
    return queries.start_foreach_batch(
        flatten(valid_df, "payload_id"), table.add, checkpoint, interval
    )


def timestamp_rejection_reason(tolerance_ms: int = CLOCK_TOLERANCE_MS) -> Column:
    """Return a payload's rejection reason, or null if it has a motor ID and a device time within tolerance."""
    return (
        when(col("motor_id").isNull(), "no_motor")
        .when(col("millis").isNull(), "no_time")
        .when(col("millis") < col("arrival_ms") - tolerance_ms, "too_late")
        .when(col("millis") > col("arrival_ms") + tolerance_ms, "too_early")
    )


def start_minute_stats(
    payloads: DataFrame,
    stats_folder: str,
    rejects_folder: str,
    checkpoint: str,
    interval: str | None = None,
    tolerance_ms: int = CLOCK_TOLERANCE_MS,
) -> StreamingQuery:
    """Write per-sensor statistics for each minute of device time once the watermark has passed that minute.

    The state store holds the first value of each feature per sample, and evicts a minute's samples together.
    Payloads whose clock skew exceeds the tolerance, or that arrive after their minute was written, are written
    to ``rejects_folder`` with a reason.
    """
    valid_df = queries.filter_keeping_end_marker(
        payloads, timestamp_rejection_reason(tolerance_ms).isNull()
    )
    bucketed_df = valid_df.select(
        "*",
        floor_to("millis", MINUTE_MS).alias("minute_ms"),
        feature_views().alias("views"),
    )
    views = {name: col("views")[index] for index, name in enumerate(FEATURES)}
    arrival_order = struct("arrival_ms", "payload_id")
    first_values = (
        min_by(view["stored"], when(view["present"], arrival_order)).alias(name)
        for name, view in views.items()
    )
    # Accepted device clocks can differ from each other by up to twice the tolerance.
    stats_df = (
        queries.with_event_time_watermark(
            bucketed_df, "minute_ms", 2 * tolerance_ms + MINUTE_MS
        )
        .groupBy("clock", "minute_ms", "motor_id", "millis")
        .agg(*first_values)
        .unpivot(["clock", "minute_ms", "motor_id"], list(FEATURES), "metric", "value")
        .filter(is_finite("value"))
        .groupBy("clock", *SERIES_KEY, "minute_ms")
        .agg(count("*").alias("readings"), *value_statistics("value"))
        .drop("clock")
    )

    def process_batch(
        finalized_df: DataFrame, incoming_df: DataFrame, part_name: str
    ) -> None:
        is_late = queries.is_behind_watermark(
            incoming_df, floor_to("millis", MINUTE_MS), checkpoint, part_name
        )
        reason = coalesce(
            timestamp_rejection_reason(tolerance_ms),
            when(is_late, queries.BEHIND_WATERMARK),
        )
        folders.write_part_if_nonempty(finalized_df, stats_folder, part_name)
        folders.write_part_if_nonempty(
            incoming_df.withColumn("reason", reason).filter(reason.isNotNull()),
            rejects_folder,
            part_name,
        )

    return queries.start_multi_stream_foreach_batch(
        [stats_df, queries.drop_end_marker(payloads)],
        process_batch,
        checkpoint,
        interval,
    )


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_ms").agg(
        *(F.sum(name).alias(name) for name in HEALTH_COUNTS)
    )


def ingest_health_table(spark: SparkSession, folder: str) -> IncrementalAggregateTable:
    """Return the table of hourly message volume and data quality counts, including the current hour."""
    schema = ", ".join(f"{name} BIGINT" for name in ("hour_ms", *HEALTH_COUNTS))
    return IncrementalAggregateTable(spark, folder, schema, _sum_by_hour)


def start_ingest_health(
    messages: DataFrame,
    table: IncrementalAggregateTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep an :func:`ingest_health_table` up to date. The query is stateless, so late messages are always counted."""
    encoding = col("encoding")
    count_exprs = {
        "messages": lit(1),
        "payload_bytes": octet_length("payload"),
        "keyless": col("motor_id").isNull(),
        "gzipped": encoding == GZIP,
        "plain": encoding == PLAIN,
        "undecodable": encoding == UNDECODABLE,
        "timeless": (encoding != UNDECODABLE) & col("millis").isNull(),
        "late": col("millis") < col("arrival_ms") - LATE_AFTER_MS,
        "metrics": size("metrics"),
    }
    message_counts_df = decode(
        messages, frozenset({"millis", "metrics", "type"})
    ).select(
        floor_to("arrival_ms", HOUR_MS).alias("hour_ms"),
        *(
            coalesce(expr.cast("long"), lit(0)).alias(name)
            for name, expr in count_exprs.items()
        ),
    )
    return queries.start_foreach_batch(
        message_counts_df, table.add, checkpoint, interval
    )
