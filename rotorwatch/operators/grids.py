"""Dense count tables, with a row for every combination of dimension values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit


def densify_counts(counts: DataFrame, **dimensions: Sequence) -> DataFrame:
    """Group by ``dimensions`` and sum the other columns, zero-filling missing combinations of the given values."""
    grid = counts.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in counts.columns
        if name not in dimensions
    )
    return (
        counts.unionByName(grid, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(*totals)
    )
