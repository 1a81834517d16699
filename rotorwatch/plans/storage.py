"""Jobs that create and maintain the telemetry table: backfills, upserts, reconciliation, retention and rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod

from rotorwatch.domain import READING_KEY, SERIES_KEY
from rotorwatch.operators.audits import reconcile
from rotorwatch.operators.decode import STORAGE_FIELDS, decodable, decode
from rotorwatch.operators.readings import (
    deduplicate_keep_first,
    flatten,
    has_key,
    deduplicate_keep_last,
)
from rotorwatch.session import run_concurrently
from rotorwatch.sources import telemetry_table
from rotorwatch.sources.daily_rollup import DailyRollup
from rotorwatch.sources.folders import materialize, new_work_path, write_part
from rotorwatch.sources.tables import load, ensure_min_partitions

DATABASE = "motor_telemetry"

# Archive readings from before 8 March 2025.
RETENTION_CUTOFF_MS = 1_741_392_000_000
NUM_APPENDS = 3


def create_telemetry_table(
    spark: SparkSession, sf_dir: str, database: str = DATABASE, home: str | None = None
) -> DataFrame:
    """Recreate the telemetry database and table (nine hash buckets), load the history, and return its series."""
    work_dir = home or new_work_path(spark, "database")
    history = load(spark, sf_dir, "telemetry")
    telemetry_table.check_keys(history)
    table = telemetry_table.recreate_database(spark, database, f"{work_dir}/database")
    table.append(history)
    return materialize(telemetry_table.bucketed_series(table))


def insert_unique_readings(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Backfill archived payloads into a copy of the telemetry table and return each reading's insert outcome."""
    work_dir = home or new_work_path(spark, "backfill")
    table = telemetry_table.copy_telemetry(
        load(spark, sf_dir, "telemetry"), f"{work_dir}/telemetry"
    )
    report = telemetry_table.backfill(
        table,
        load(spark, sf_dir, "payload_archive"),
        "payload_id",
        f"{work_dir}/report",
    )
    return report.select("payload_id", "metric_pos", *READING_KEY, "value", "outcome")


def upsert_telemetry(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert archived payloads into a copy of the telemetry table, keeping the latest arrival per key."""
    work_dir = home or new_work_path(spark, "upsert")
    readings = flatten(load(spark, sf_dir, "payload_archive"), "payload_id")
    table, _ = run_concurrently(
        spark,
        lambda: telemetry_table.copy_telemetry(
            load(spark, sf_dir, "telemetry"), f"{work_dir}/telemetry"
        ),
        lambda: write_part(readings.filter(~has_key()), f"{work_dir}/null_keys"),
    )
    changes = telemetry_table.merge_readings(
        table, deduplicate_keep_last(readings, "payload_id"), f"{work_dir}/changes"
    )
    merged = table.read().join(changes.drop("value"), list(READING_KEY), "left")
    return merged.select(
        *table.columns, coalesce("action", lit("unchanged")).alias("action")
    )


def reconcile_topic_with_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the raw topic with the table, reporting missing, mismatched and table-only rows per motor and day."""
    payloads = decodable(
        decode(
            ensure_min_partitions(load(spark, sf_dir, "ingest_messages")),
            STORAGE_FIELDS,
        )
    )
    return reconcile(
        deduplicate_keep_first(flatten(payloads, "msg_offset"), "msg_offset"),
        load(spark, sf_dir, "telemetry"),
    )


def expire_and_compact_telemetry(
    spark: SparkSession,
    sf_dir: str,
    cutoff_ms: int = RETENTION_CUTOFF_MS,
    home: str | None = None,
) -> DataFrame:
    """Archive expired readings from a copy of the telemetry table, compact the rest, and count both per series."""
    work_dir = home or new_work_path(spark, "retention")
    live, archive = (
        telemetry_table.open_telemetry(spark, f"{work_dir}/{name}")
        for name in ("live", "archive")
    )
    # Split the rows across several appends to simulate the small files that micro-batches leave for each day.
    history = load(spark, sf_dir, "telemetry")
    for append_index in range(NUM_APPENDS):
        live.append(
            history.filter(pmod(F.hash(*READING_KEY), lit(NUM_APPENDS)) == append_index)
        )
    telemetry_table.expire_and_compact(live, archive, cutoff_ms)

    all_readings = (
        live.read()
        .withColumnRenamed("millis", "live")
        .unionByName(
            archive.read().withColumnRenamed("millis", "archived"),
            allowMissingColumns=True,
        )
    )
    return all_readings.groupBy(*SERIES_KEY).agg(
        count("live").alias("live_readings"),
        count("archived").alias("archived_readings"),
        F.min("live").alias("first_live_millis"),
        F.max("archived").alias("last_archived_millis"),
    )


def refresh_daily_rollup(
    spark: SparkSession, sf_dir: str, home: str | None = None
) -> DataFrame:
    """Build the daily rollup from stored readings, then merge in archived payloads without double counting."""
    work_dir = home or new_work_path(spark, "daily-rollup")
    history = load(spark, sf_dir, "telemetry")
    rollup = DailyRollup(spark, f"{work_dir}/rollup")
    deduplicated = deduplicate_keep_first(
        flatten(load(spark, sf_dir, "payload_archive"), "payload_id"), "payload_id"
    )
    incoming, _ = run_concurrently(
        spark, lambda: materialize(deduplicated), lambda: rollup.build(history)
    )
    rollup.refresh(incoming, history)
    return rollup.read()
