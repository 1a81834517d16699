"""Score payloads and stored readings with saved forests, and analyse the predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from rotorwatch.domain import FEATURES, HEALTHY, STATES
from rotorwatch.functions.clock import batch_end_ms, to_batch_id, device_time
from rotorwatch.functions.metrics import feature_columns
from rotorwatch.models.forest import Forest
from rotorwatch.models.lifetime import with_time_to_failure
from rotorwatch.operators.batches import get_latest_features, get_latest_per_batch
from rotorwatch.operators.debounce import debounce
from rotorwatch.operators.grids import densify_counts
from rotorwatch.operators.latch import RAISE
from rotorwatch.operators.readings import samples

VALID_GPS_FIX = 4
DEVICE_DAYS_PER_GROUP = 4096


def payload_verdicts(
    payloads: DataFrame,
    forest: Forest,
    *keep_cols: str,
    lifetime_model: str | None = None
) -> DataFrame:
    """Return each payload's votes, ``state`` and time to failure ``ttf_ms`` (from the state or ``lifetime_model``)."""
    scored_df = forest.with_votes(payloads.select(*keep_cols, *feature_columns()))
    return with_time_to_failure(scored_df, lifetime_model).drop(*FEATURES)


def service_schedule(
    payloads: DataFrame, forest: Forest, lifetime_model: str | None = None
) -> DataFrame:
    """Return each motor's state from its latest payload, expected failure time and last valid GPS position."""
    features_df = payloads.filter(col("motor_id").isNotNull()).select(
        "*", *feature_columns()
    )
    gps_sort_key = when(
        col("gps.status") == VALID_GPS_FIX, struct("arrival_ms", "payload_id")
    )
    latest_df = features_df.groupBy("motor_id").agg(
        F.max(to_batch_id()).alias("batch_id"),
        max_by(
            struct("payload_id", *FEATURES),
            struct(to_batch_id(), device_time(), "payload_id"),
        ).alias("newest"),
        max_by(struct("gps.latitude", "gps.longitude"), gps_sort_key).alias("position"),
    )
    scored_df = forest.predict(
        latest_df.select("motor_id", "batch_id", "newest.*", "position.*")
    )
    return with_time_to_failure(scored_df, lifetime_model).select(
        "motor_id",
        "payload_id",
        "state",
        "ttf_ms",
        (batch_end_ms() + col("ttf_ms")).alias("due_ms"),
        "latitude",
        "longitude",
    )


def backtest(telemetry: DataFrame, forest: Forest) -> DataFrame:
    """Return the raise and clear transitions a forest would have emitted on stored readings, batched by device time."""
    latest_features = (
        coalesce(max_by(name, "millis"), lit(0.0)).alias(name) for name in FEATURES
    )
    batches = samples(telemetry).groupBy(
        "motor_id", to_batch_id("millis").alias("batch_id")
    )
    states_df = forest.predict(
        batches.agg(F.max("millis").alias("millis"), *latest_features)
    ).drop(*FEATURES)
    transitions_df = debounce(states_df, fan_ins=[DEVICE_DAYS_PER_GROUP]).filter(
        col("transition").isNotNull()
    )
    return transitions_df.select(
        "motor_id", "batch_id", "millis", "transition", "state"
    )


def count_masked_faults(payloads: DataFrame, forest: Forest) -> DataFrame:
    """Count, per motor, the batches with a detected fault and those where a later healthy payload masks one."""
    scored_df = forest.predict(
        payloads.select(
            "motor_id", "arrival_ms", "millis", "payload_id", *feature_columns()
        )
    )
    is_fault = col("state") != HEALTHY
    batches_df = get_latest_per_batch(
        scored_df,
        "payload_id",
        ["state"],
        count("*").alias("payloads"),
        count_if(is_fault).alias("faults"),
    )
    return batches_df.groupBy("motor_id").agg(
        F.sum("payloads").alias("payloads"),
        count("*").alias("batches"),
        F.sum("faults").alias("fault_payloads"),
        count_if(is_fault).alias("seen_batches"),
        count_if(~is_fault & (col("faults") > 0)).alias("hidden_batches"),
    )


def shadow_run(payloads: DataFrame, deployed: Forest, candidate: Forest) -> DataFrame:
    """Compare two forests' predicted states and debounced alerts on the same payloads, per motor."""
    scored_df = candidate.predict(
        deployed.predict(get_latest_features(payloads, "payload_id"), "deployed"),
        "candidate",
    )
    states_df = scored_df.withColumn(
        "differs", col("deployed") != col("candidate")
    ).unpivot(
        ["motor_id", "batch_id", "differs"], ["deployed", "candidate"], "model", "state"
    )
    is_raise = col("transition") == RAISE
    is_deployed = col("model") == "deployed"
    # Group raises by batch so they can be matched across models; a motor's other rows aggregate into one group.
    counts_df = (
        debounce(states_df, ["motor_id", "model"])
        .groupBy("motor_id", when(is_raise, col("batch_id")))
        .agg(
            count_if(is_deployed).alias("batches"),
            count_if(is_deployed & col("differs")).alias("differing_batches"),
            count_if(is_raise & is_deployed).alias("deployed_alerts"),
            count_if(is_raise & ~is_deployed).alias("candidate_alerts"),
            (count_if(is_raise & ~col("differs")) == 2)
            .cast("long")
            .alias("shared_alerts"),
        )
    )
    return counts_df.groupBy("motor_id").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[2:])
    )


def dropout_impact(payloads: DataFrame, forest: Forest) -> DataFrame:
    """Set each feature to 0 in turn, and count payloads and motors by original and resulting predicted state."""
    scored_df = forest.predict(payloads.select("motor_id", *feature_columns()))
    zeroed_df = scored_df.withColumn(
        "feature", explode(lit(list(FEATURES)))
    ).withColumns(
        {
            name: when(col("feature") == name, 0.0).otherwise(col(name))
            for name in FEATURES
        }
    )
    counts_df = (
        forest.predict(zeroed_df, "state_without")
        .groupBy("feature", "state", "state_without")
        .agg(count("*").alias("payloads"), count_distinct("motor_id").alias("motors"))
    )
    return densify_counts(
        counts_df, feature=FEATURES, state=STATES, state_without=STATES
    )
