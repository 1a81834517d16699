"""Data quality audits for values lost or altered between the motors, the telemetry table and the classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from rotorwatch.domain import DAY_MS, FEATURES, READING_KEY
from rotorwatch.functions.clock import device_time, floor_div, floor_to
from rotorwatch.functions.metrics import (
    feature_views,
    last_double_value,
    prune_metric_fields,
    stored_metric_value,
)
from rotorwatch.operators.batches import get_latest_per_batch
from rotorwatch.operators.debounce import BATCHES_PER_DAY
from rotorwatch.operators.ordered import with_preceding_aggregates

FEATURE_AUDIT_OUTCOMES = ("missing", "zeroed", "differing", "agreeing")


def extract_payload_features(payloads: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract each payload's six features, filling missing values with 0 and counting them in ``defaulted``."""
    raw_df = payloads.select(
        *keep_cols, *(last_double_value(name).alias(name) for name in FEATURES)
    )
    null_count = sum(col(name).isNull().cast("int") for name in FEATURES)
    features = (coalesce(name, lit(0.0)).alias(name) for name in FEATURES)
    return raw_df.select(*keep_cols, *features, null_count.alias("defaulted"))


def select_scored_payloads(payloads: DataFrame) -> DataFrame:
    """Select the payload scored for each motor and batch, flagged ``stale`` if an earlier batch had a newer one."""
    latest_df = get_latest_per_batch(
        payloads, "payload_id", ["payload_id", "millis"], count("*").alias("payloads")
    )
    day_bucket = floor_div("batch_id", BATCHES_PER_DAY)
    running_max_df = with_preceding_aggregates(
        latest_df,
        ["motor_id"],
        "batch_id",
        day_bucket,
        newest_before=(F.max, device_time()),
    )
    is_stale = coalesce(col("newest_before") > device_time(), lit(False))
    return running_max_df.select(
        "motor_id",
        "batch_id",
        "payload_id",
        "millis",
        "payloads",
        is_stale.alias("stale"),
    )


def build_metric_catalog(payloads: DataFrame) -> DataFrame:
    """Profile each metric name and type: usage counts, arrival time range and how often it would be stored as null."""
    metrics_df = payloads.select(
        "motor_id", "arrival_ms", prune_metric_fields().alias("all")
    )

    def build_entry(metric: Column, occurrences: int, is_stored_null: Column) -> Column:
        key_fields = (metric["name"].alias("name"), metric["type"].alias("type"))
        return struct(
            *key_fields,
            lit(occurrences).alias("occurrences"),
            is_stored_null.alias("lost")
        )

    # Deduplicate (name, type) pairs within each row, so payloads can be counted without shuffling their IDs.
    occurrence_entries = transform(
        "all",
        lambda metric: build_entry(metric, 1, stored_metric_value(metric).isNull()),
    )
    distinct_entries = array_distinct(
        transform("all", lambda metric: build_entry(metric, 0, lit(False)))
    )
    return (
        metrics_df.select(
            "motor_id",
            "arrival_ms",
            inline(concat(occurrence_entries, distinct_entries)),
        )
        .groupBy("name", "type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_if(col("occurrences") == 0).alias("payloads"),
            count_distinct("motor_id").alias("motors"),
            count_if("lost").alias("stored_null"),
            F.min("arrival_ms").alias("first_arrival_ms"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
        .withColumn("scored", col("name").isin(*FEATURES))
    )


def audit_feature_consistency(payloads: DataFrame) -> DataFrame:
    """Count payloads per motor and feature by outcome: missing, scored as 0, stored differently, or matching."""
    outcome = (
        when(~col("present"), "missing")
        .when(col("scored").isNull(), "zeroed")
        .when(col("stored") == col("scored").cast("float"), "agreeing")
        .otherwise("differing")
    )
    features_df = payloads.filter(col("motor_id").isNotNull()).select(
        "motor_id", inline(feature_views())
    )
    counts = (
        count_if(col("fate") == name).alias(name) for name in FEATURE_AUDIT_OUTCOMES
    )
    return (
        features_df.withColumn("fate", outcome)
        .groupBy("motor_id", "feature")
        .agg(*counts)
    )


def reconcile(topic_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Reconcile two sets of uniquely keyed readings per motor and day. Null equals null, and NaN equals NaN."""
    sent_df = topic_df.select(
        *READING_KEY, col("value").alias("sent"), lit(True).alias("in_topic")
    )
    stored_df = table_df.select(
        *READING_KEY, col("value").alias("stored"), lit(True).alias("in_table")
    )
    in_both = col("in_topic") & col("in_table")
    values_match = col("sent").eqNullSafe(col("stored"))
    return (
        sent_df.join(stored_df, list(READING_KEY), "full")
        .groupBy("motor_id", floor_to("millis", DAY_MS).alias("day_ms"))
        .agg(
            count_if(in_both & values_match).alias("matching"),
            count_if(in_both & ~values_match).alias("differing"),
            count_if(col("in_table").isNull()).alias("only_topic"),
            count_if(col("in_topic").isNull()).alias("only_table"),
        )
    )
