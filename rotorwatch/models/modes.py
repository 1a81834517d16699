"""Operating modes: k-means clusters of the standardised features."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    max_by,
    sqrt,
    stddev_pop,
)

from rotorwatch.domain import FEATURES
from rotorwatch.models.training import SEED
from rotorwatch.sources.tables import create_small_dataframe

# K-means stops once no centre moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 100

CENTRE_SCHEMA = (
    f"mode_no INT, samples BIGINT, {', '.join(f'`{name}` DOUBLE' for name in FEATURES)}"
)


def _squared_distance(centre: np.ndarray, weights: np.ndarray) -> Column:
    dimensions = zip(FEATURES, centre.tolist(), weights.tolist())
    terms = (
        f"((`{name}` - {coordinate!r}D) * {weight!r}D)"
        for name, coordinate, weight in dimensions
    )
    return expr(" + ".join(f"{term} * {term}" for term in terms))


def _distances(centres: np.ndarray, weights: np.ndarray) -> Column:
    return array(*(_squared_distance(centre, weights) for centre in centres)).cast(
        "array<double>"
    )


def _nearest_centre_index(centres: np.ndarray, weights: np.ndarray) -> Column:
    distances = _distances(centres, weights)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


@dataclass(frozen=True, eq=False)
class Modes:
    """A fitted clustering in sensor units. ``weights`` are the scale factors that standardise each feature.

    Samples are assigned to the nearest point in ``anchors``. Modes are numbered by descending size, and
    ``anchor_of_mode`` maps each to its anchor index. ``centres`` and ``sizes`` hold each mode's mean and sample count.
    """

    weights: np.ndarray
    anchors: np.ndarray
    anchor_of_mode: list[int]
    centres: np.ndarray
    sizes: list[int]

    def assign(self, samples: DataFrame) -> DataFrame:
        """Add each sample's ``mode_no`` and its ``distance`` from that mode's centre."""
        anchor_ids = lit(self.anchor_of_mode).cast("array<int>")
        mode_no = (
            array_position(
                anchor_ids, _nearest_centre_index(self.anchors, self.weights)
            )
            - 1
        ).cast("int")
        distance = sqrt(get(_distances(self.centres, self.weights), "mode_no"))
        return samples.withColumn("mode_no", mode_no).withColumn("distance", distance)

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return the sample count and centre of each mode."""
        modes = enumerate(zip(self.sizes, self.centres.tolist()))
        return create_small_dataframe(
            spark,
            [(mode_no, size, *centre) for mode_no, (size, centre) in modes],
            CENTRE_SCHEMA,
        )


def _summarise_clusters(
    samples: DataFrame, anchors: np.ndarray, weights: np.ndarray
) -> Modes:
    stats_df = samples.groupBy(_nearest_centre_index(anchors, weights)).agg(
        count("*"), array(*map(avg, FEATURES))
    )
    anchor_ids, sizes, centres = zip(
        *sorted(stats_df.collect(), key=lambda row: (-row[1], row[0]))
    )
    return Modes(weights, anchors, list(anchor_ids), np.array(centres), list(sizes))


def fit_modes(samples: DataFrame, num_modes: int, seed: int = SEED) -> Modes:
    """Cluster rows of six finite features into ``num_modes`` modes, or fewer if there are too few distinct rows."""
    num_samples, means, stddevs, varying_mask = samples.agg(
        count("*"),
        array(*map(avg, FEATURES)),
        array(*map(stddev_pop, FEATURES)),
        array(*(F.min(name) < F.max(name) for name in FEATURES)),
    ).first()
    if not num_samples:
        empty_centres = np.empty((0, len(FEATURES)))
        return Modes(np.zeros(len(FEATURES)), empty_centres, [], empty_centres, [])
    weights = [
        1 / stddev if is_varying else 0.0
        for stddev, is_varying in zip(stddevs, varying_mask)
    ]
    standardised = array(
        *(
            (col(name) - mean) * weight
            for name, mean, weight in zip(FEATURES, means, weights)
        )
    )
    kmeans = KMeans(
        k=num_modes, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    )
    scaled_centres = kmeans.fit(
        samples.select(array_to_vector(standardised).alias("features"))
    ).clusterCenters()
    modes = _summarise_clusters(
        samples, np.array(means) + np.array(scaled_centres) * stddevs, np.array(weights)
    )

    # With many duplicate samples, k-means can return too few clusters. Seed a new one from the farthest sample.
    for _ in range(2 * num_modes):
        if len(modes.sizes) == num_modes:
            break
        min_squared_distance = array_min(_distances(modes.centres, modes.weights))
        farthest_sample = samples.agg(
            max_by(array(*FEATURES), min_squared_distance)
        ).first()[0]
        expanded_modes = _summarise_clusters(
            samples, np.vstack([modes.centres, farthest_sample]), modes.weights
        )
        if expanded_modes.sizes == modes.sizes:
            break
        modes = expanded_modes
    return modes
