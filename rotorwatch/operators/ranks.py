"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    posexplode,
    signum,
)

# Strict lower bound on log2 of any positive DOUBLE.
LOWEST_OCTAVE = -1100


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    get_ranks: Callable[[Column], Sequence[Column]],
    bands_per_octave: int,
) -> DataFrame:
    """Find each key's finite ``value`` at the 1-based ranks ``get_ranks(n)``, where n is the key's row count.

    Returns the keys, ``rank_no`` (the rank's index in that list) and the value. Duplicate values are first
    aggregated into counts. A histogram over logarithmic bands then locates the band containing each rank, and
    only that band is sorted, so no task processes all of a key's values.
    """
    value_counts = df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    magnitude = floor((log2(F.abs("value")) - LOWEST_OCTAVE) * bands_per_octave)
    value_counts = value_counts.withColumn(
        "band", coalesce(signum("value").cast("long") * magnitude, lit(0))
    )

    key_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "total": F.sum("size").over(key_window),
                "up_to": F.sum("size").over(key_window.orderBy("band")),
            }
        )
    )
    target_bands = (
        histogram.select(
            "*", posexplode(array(*get_ranks(col("total")))).alias("rank_no", "rank")
        )
        .withColumn("rank_in_band", col("rank") - col("up_to") + col("size"))
        .filter(col("rank_in_band").between(1, col("size")))
        .select(*keys, "band", "rank_no", "rank_in_band")
    )
    band_window = Window.partitionBy(*keys, "band", "rank_no").orderBy("value")
    return (
        value_counts.join(target_bands, [*keys, "band"])
        .withColumn("up_to", F.sum("copies").over(band_window))
        .filter(
            col("rank_in_band").between(col("up_to") - col("copies") + 1, col("up_to"))
        )
        .select(*keys, "rank_no", "value")
    )
