"""Profiling of the labelled examples and drift detection on live data."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    collect_list,
    count,
    count_if,
    covar_samp,
    desc,
    explode,
    expr,
    lit,
    log,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_element_at,
)

from rotorwatch.domain import DAY_MS, FEATURES, HEALTHY, STATES
from rotorwatch.functions.clock import floor_div, floor_to
from rotorwatch.functions.columns import integer_array
from rotorwatch.functions.metrics import feature_columns
from rotorwatch.operators.ranks import get_values_at_ranks
from rotorwatch.operators.rollups import population_stddev, value_statistics

DRIFT_BINS = 10

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
SINGULARITY_TOLERANCE = 1e-12


def profile_labels(examples: DataFrame) -> DataFrame:
    """Return the class share, feature statistics and count of rows with conflicting labels, per label and feature."""
    values = examples.unpivot("label", list(FEATURES), "feature", "value")
    stats = values.groupBy("label", "feature").agg(
        count("*").alias("lines"),
        *value_statistics("value"),
        population_stddev("value").alias("stddev_value"),
    )
    label_counts = F.array(*(count_if(F.col("label") == label) for label in STATES))
    conflicts = (
        examples.groupBy(*FEATURES)
        .agg(label_counts.alias("per_label"), count("*").alias("lines"))
        .filter(array_max("per_label") < F.col("lines"))
        .select(posexplode("per_label").alias("label", "lines"))
        .groupBy("label")
        .agg(F.sum("lines").alias("conflicting_lines"))
    )
    feature_window = Window.partitionBy("feature")
    return stats.join(conflicts, "label", "left").select(
        "label",
        "feature",
        (row_number().over(feature_window.orderBy(desc("lines"), "label")) - 1).alias(
            "label_index"
        ),
        "lines",
        (F.col("lines") / F.sum("lines").over(feature_window)).alias("share"),
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
        coalesce("conflicting_lines", lit(0)).alias("conflicting_lines"),
    )


def _compute_decile_boundaries(examples: DataFrame) -> dict[str, list[float]]:
    def get_decile_ranks(row_count: Column) -> list[Column]:
        return [
            floor_div(decile * row_count + DRIFT_BINS - 1, DRIFT_BINS)
            for decile in range(1, DRIFT_BINS)
        ]

    values = examples.unpivot([], list(FEATURES), "feature", "value")
    boundary_rows = get_values_at_ranks(
        values, ["feature"], get_decile_ranks, bands_per_octave=4096
    ).collect()
    return {
        name: sorted(row.value for row in boundary_rows if row.feature == name)
        for name in FEATURES
    }


def population_stability(examples: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compute bin counts and the population stability index (PSI) per arrival day and feature.

    The ten bins are defined by the exact deciles of the examples.
    """
    edges = _compute_decile_boundaries(examples)
    # Spark orders NaN above every number, which puts it into the last bin.
    bins = (
        expr(" + ".join(["0", *(f"int(`{name}` > {edge!r}D)" for edge in edges[name])]))
        for name in FEATURES
    )
    cell = explode(
        F.array(*(index * DRIFT_BINS + bin_no for index, bin_no in enumerate(bins)))
    ).alias("cell")
    num_cells = len(FEATURES) * DRIFT_BINS
    train_counts = dict(examples.select(cell).groupBy("cell").count().collect())
    num_examples = sum(train_counts.values()) // len(FEATURES)

    daily_counts = (
        payloads.filter(lit(num_examples > 0))
        .select(floor_to("arrival_ms", DAY_MS).alias("day_ms"), *feature_columns())
        .select("day_ms", cell)
        .groupBy("day_ms", "cell")
        .count()
        .groupBy("day_ms")
        .agg(map_from_entries(collect_list(struct("cell", "count"))).alias("live"))
    )
    bin_counts = daily_counts.withColumn(
        "cell", explode(sequence(lit(0), lit(num_cells - 1)))
    ).select(
        "day_ms",
        lit(list(FEATURES))[floor_div("cell", DRIFT_BINS)].alias("feature"),
        (F.col("cell") % DRIFT_BINS).alias("bin"),
        integer_array(train_counts.get(index, 0) for index in range(num_cells))[
            F.col("cell")
        ].alias("training_count"),
        coalesce(try_element_at("live", "cell"), lit(0)).alias("live_count"),
    )
    day_feature_window = Window.partitionBy("day_ms", "feature")
    expected = (F.col("training_count") + 1) / (num_examples + DRIFT_BINS)
    observed = (F.col("live_count") + 1) / (
        F.sum("live_count").over(day_feature_window) + DRIFT_BINS
    )
    psi_terms = bin_counts.withColumn(
        "psi", (observed - expected) * log(observed / expected)
    )
    return psi_terms.withColumn("psi", F.sum("psi").over(day_feature_window))


def _fit_healthy_baseline(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return the healthy examples' means, standard deviations, and the whitening matrix for their z-scores."""
    num_features = len(FEATURES)
    feature_pairs = list(combinations_with_replacement(FEATURES, 2))
    row_count, means, covariances, has_variance = (
        examples.filter(F.col("label") == HEALTHY)
        .agg(
            count("*"),
            F.array(*map(avg, FEATURES)),
            F.array(*(covar_samp(a, b) for a, b in feature_pairs)),
            F.array(*(F.min(name) < F.max(name) for name in FEATURES)),
        )
        .first()
    )
    if row_count <= num_features or not all(has_variance):
        return None
    covariance = np.zeros((num_features, num_features))
    covariance[np.triu_indices(num_features)] = covariance.T[
        np.triu_indices(num_features)
    ] = covariances
    stddevs = np.sqrt(np.diag(covariance))
    with np.errstate(all="ignore"):
        correlation = covariance / np.outer(stddevs, stddevs)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < SINGULARITY_TOLERANCE
    ):
        return None
    return np.array(means), stddevs, np.linalg.inv(np.linalg.cholesky(correlation))


def with_mahalanobis_distance(samples: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the Mahalanobis ``distance`` from the healthy examples, and the feature with the largest absolute z-score.

    Both are null if the covariance matrix of the healthy examples is singular.
    """
    baseline = _fit_healthy_baseline(examples)
    if baseline is None:
        null = lit(None)
        return samples.withColumns(
            {"distance": null.cast("double"), "worst_feature": null.cast("string")}
        )
    means, stddevs, whitening = (array.tolist() for array in baseline)
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / sd
        for name, mean, sd in zip(FEATURES, means, stddevs)
    }
    whitened = (
        expr(" + ".join(f"{weight!r}D * {col}" for weight, col in zip(row, z_scores)))
        for row in whitening
    )
    abs_z_scores = F.array(*map(F.abs, z_scores))
    metrics = {
        "distance": sqrt(sum(component * component for component in whitened)),
        "worst_feature": lit(list(FEATURES))[
            array_position(abs_z_scores, array_max(abs_z_scores)) - 1
        ],
    }
    return samples.withColumns(z_scores).withColumns(metrics).drop(*z_scores)
