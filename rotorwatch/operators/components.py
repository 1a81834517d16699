"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from rotorwatch.operators.lookup import salted_left_join
from rotorwatch.sources.folders import materialize

# Maximum number of tasks that a high-degree node's edges are salted across.
HUB_SALT_BUCKETS = 256


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``parent``, the smallest lower-ID neighbour of each edge's ``endpoint_col`` node."""
    parents_df = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("parent")
    )
    salted_df = edges.withColumn(
        "salt", pmod(xxhash64("high", "low"), lit(HUB_SALT_BUCKETS))
    )
    return salted_left_join(salted_df, parents_df, endpoint_col, "salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-ID neighbours to its parent."""
    return (
        _with_parent(edges, "low")
        .select("high", coalesce("parent", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's lower-ID neighbours to its parent."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        _with_parent(edges, "high")
        .select(child.alias("high"), col("parent").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the minimum node in its component."""
    oriented_df = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    stars_df = materialize(oriented_df.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(stars_df):
        stars_df = materialize(_small_star(_large_star(stars_df)))
    return stars_df.select(col("high").alias("node"), col("low").alias("root"))
