"""Time-to-failure regression, trained on sensor history and subsequent alerts."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expm1, lit, log1p, rint, struct, when

from rotorwatch.domain import FEATURES, HOUR_MS
from rotorwatch.functions.clock import floor_div, shift_time
from rotorwatch.functions.columns import is_finite
from rotorwatch.functions.events import time_to_failure_ms
from rotorwatch.models.evaluation import TEST, TRAIN, assign_split
from rotorwatch.models.training import BINS, SEED, TREES
from rotorwatch.operators.ordered import with_preceding_aggregates
from rotorwatch.sources import folders

LIFETIME_DEPTH = 6
MIN_SAMPLES_PER_LEAF = 20


def with_time_to_alert(samples: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``observed_ttf_ms``, the time from a sample to its motor's next alert, or null if there is none yet."""
    # Negate timestamps to reverse the sort order, so that the next alert is among the preceding rows.
    alert_times = alerts.select(
        "motor_id", shift_time("alert_ms", 0).alias("alert_ms")
    ).distinct()
    alert_times = alert_times.withColumn("countdown", -1 - col("alert_ms"))
    events = samples.withColumn("countdown", -col("millis")).unionByName(
        alert_times, allowMissingColumns=True
    )
    events = events.withColumn(
        "order", struct("countdown", col("alert_ms").isNotNull())
    )
    hour_bucket = floor_div("countdown", HOUR_MS)
    with_next_alert = with_preceding_aggregates(
        events, ["motor_id"], "order", hour_bucket, next_ms=(F.min, "alert_ms")
    )
    observed_ttf = (col("next_ms") - col("millis")).alias("observed_ttf_ms")
    return with_next_alert.filter(col("alert_ms").isNull()).select(
        *samples.columns, observed_ttf
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector, imputing null and non-finite values with 0."""
    values = (when(is_finite(name), col(name)).otherwise(0.0) for name in FEATURES)
    return df.withColumn("features", array_to_vector(array(*values)))


def fit_lifetime_model(
    examples: DataFrame, seed: int = SEED
) -> RandomForestRegressionModel:
    """Fit a random forest regressor on ``observed_ttf_ms``, log-transformed because it spans seconds to weeks."""
    regressor = RandomForestRegressor(
        numTrees=TREES,
        maxDepth=LIFETIME_DEPTH,
        maxBins=BINS,
        minInstancesPerNode=MIN_SAMPLES_PER_LEAF,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return regressor.fit(
        _with_feature_vector(examples).select(
            log1p("observed_ttf_ms").alias("label"), "features"
        )
    )


def with_predicted_ttf(
    model: RandomForestRegressionModel, samples: DataFrame
) -> DataFrame:
    """Add the model's ``predicted_ttf_ms`` to rows of the six features."""
    predicted_ttf = rint(expm1("prediction")).cast("long").alias("predicted_ttf_ms")
    return model.transform(_with_feature_vector(samples)).select(
        *samples.columns, predicted_ttf
    )


def with_time_to_failure(
    scored: DataFrame, model_folder: str | None = None
) -> DataFrame:
    """Add ``ttf_ms`` to scored rows, using a model saved by :func:`train_and_predict` or a fixed time per state."""
    if not model_folder:
        return scored.withColumn("ttf_ms", time_to_failure_ms())
    model = RandomForestRegressionModel.load(
        folders.get_latest_version(scored.sparkSession, model_folder)
    )
    return with_predicted_ttf(model, scored).withColumnRenamed(
        "predicted_ttf_ms", "ttf_ms"
    )


def train_and_predict(
    samples: DataFrame, alerts: DataFrame, model_folder: str, seed: int = SEED
) -> DataFrame:
    """Fit and save a time-to-failure model, and return every sample with its prediction.

    Consecutive samples are nearly identical, so the train/test split (``side``) is by motor to avoid leakage.
    Right-censored samples (no subsequent alert yet) are scored but excluded from training, which biases the model
    towards earlier failure. ``test_error`` is the log-scale mean absolute error on the test split, and
    ``baseline_error`` is the same metric for always predicting the train split's geometric mean. If there are
    no training samples, predictions and errors are null.
    """
    split = assign_split("motor_id", seed=seed)
    labelled = folders.materialize(
        with_time_to_alert(samples, alerts).withColumn("side", split)
    )
    log_ttf = log1p("observed_ttf_ms")
    train = labelled.filter((col("side") == TRAIN) & log_ttf.isNotNull())
    mean_log_ttf = train.agg(avg(log_ttf)).first()[0]
    if mean_log_ttf is None:
        scored = labelled.withColumn("predicted_ttf_ms", lit(None).cast("long"))
    else:
        model = fit_lifetime_model(train, seed)
        folders.publish_version(samples.sparkSession, model_folder, model.save)
        scored = with_predicted_ttf(model, labelled)
    log_preds = {
        "test_error": log1p("predicted_ttf_ms"),
        "baseline_error": lit(mean_log_ttf).cast("double"),
    }
    errors = scored.filter(col("side") == TEST).agg(
        *(avg(F.abs(pred - log_ttf)) for pred in log_preds.values())
    )
    return scored.withColumns(
        {
            name: lit(error).cast("double")
            for name, error in zip(log_preds, errors.first())
        }
    )
