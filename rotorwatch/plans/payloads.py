"""Jobs that decode motor messages and inspect their payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, octet_length, posexplode

from rotorwatch.domain import READING_KEY
from rotorwatch.operators import audits, sketches
from rotorwatch.operators.decode import METRIC_FIELDS, decodable, decode
from rotorwatch.operators.readings import flatten
from rotorwatch.sources.folders import new_work_path
from rotorwatch.sources.payload_archive import write_decoded
from rotorwatch.sources.tables import load, ensure_min_partitions


def decode_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode and archive raw messages, quarantine undecodable ones, and return each message's header and GPS fields."""
    decoded = write_decoded(
        ensure_min_partitions(load(spark, sf_dir, "ingest_messages")),
        new_work_path(spark, "decoded"),
    )
    headers = decoded.select(
        "msg_offset",
        "motor_id",
        "encoding",
        "millis",
        array_size("metrics.type").alias("metric_count"),
        octet_length("body").alias("body_bytes"),
        "gps.*",
    )
    return headers.withColumnsRenamed({"speed": "gps_speed", "status": "gps_status"})


def decode_typed_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every metric in the raw messages with all seven typed value fields, including those stored as null."""
    payloads = decodable(
        decode(
            ensure_min_partitions(load(spark, sf_dir, "ingest_messages")), METRIC_FIELDS
        )
    )
    exploded = payloads.select("*", posexplode("metrics").alias("metric_pos", "metric"))
    return exploded.select("msg_offset", "metric_pos", "motor_id", "millis", "metric.*")


def flatten_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each archived payload into one reading per metric, with the FLOAT value that would be stored."""
    readings = flatten(load(spark, sf_dir, "payload_archive"), "payload_id")
    return readings.select("payload_id", "metric_pos", *READING_KEY, "value")


def pivot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each archived payload into a row of the six classifier features."""
    return audits.extract_payload_features(
        load(spark, sf_dir, "payload_archive"), "payload_id", "motor_id", "millis"
    )


def newest_payload_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the payload to score for each motor and three-second batch, and flag it if it is stale."""
    return audits.select_scored_payloads(load(spark, sf_dir, "payload_archive"))


def metric_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the metric names and types that the fleet sends, and count the values that would be stored as null."""
    return audits.build_metric_catalog(load(spark, sf_dir, "payload_archive"))


def stored_vs_scored_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each motor for features that default to zero in scoring or whose stored and scored values differ."""
    return audits.audit_feature_consistency(load(spark, sf_dir, "payload_archive"))


def approx_arrival_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each motor's message arrival delays, for setting late-data thresholds and detecting clock skew."""
    return sketches.estimate_arrival_delays(load(spark, sf_dir, "payload_archive"))
