"""A persisted daily rollup, updated incrementally with new and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from rotorwatch.domain import READING_KEY, SERIES_KEY
from rotorwatch.operators.rollups import compute_daily_totals
from rotorwatch.sources.keyed_table import KeyedTable, Layout, day_of
from rotorwatch.sources.telemetry_table import Extent, open_telemetry

TOTALS_LAYOUT = Layout(
    "motor_id STRING, metric STRING, day_ms BIGINT, is_new BOOLEAN, readings BIGINT, finite_readings BIGINT, "
    "min_value FLOAT, max_value FLOAT, value_sum DOUBLE",
    (*SERIES_KEY, "day_ms", "is_new"),
    "day",
    day_of("day_ms"),
)


class DailyRollup:
    """Daily totals per series: one row for the historical readings, and one for the readings merged since.

    Merged readings are stored in a separate keyed table. This makes refreshes idempotent, and lets a retry
    of an interrupted refresh find the days whose totals are stale.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.totals = KeyedTable.open(spark, f"{location}/totals", TOTALS_LAYOUT)
        self.merged = open_telemetry(spark, f"{location}/merged")

    def build(self, history_df: DataFrame) -> None:
        """Build the initial daily totals from historical readings."""
        self.totals.insert_missing(
            compute_daily_totals(history_df).withColumn("is_new", lit(False))
        )

    def refresh(self, incoming_df: DataFrame, history_df: DataFrame) -> None:
        """Merge incoming readings, one per key, skipping those already in the history or previously merged.

        Only the day partitions with new readings are rewritten.
        """
        extent = Extent.of(incoming_df, lit(1))
        self.merged.insert_missing(
            incoming_df.join(extent.narrow(history_df), list(READING_KEY), "left_anti")
        )

        days = extent.days
        merged_counts_df = self.merged.read(days).select(
            self.merged.partition_of_row().alias("day"), lit(1).alias("readings")
        )
        negated_totals_df = (
            self.totals.read(days)
            .filter("is_new")
            .select(self.totals.partition_of_row(), -col("readings"))
        )
        count_diffs = (
            merged_counts_df.union(negated_totals_df)
            .groupBy("day")
            .sum("readings")
            .collect()
        )
        stale_days = [day for day, diff in count_diffs if diff]

        new_totals_df = compute_daily_totals(self.merged.read(stale_days)).withColumn(
            "is_new", lit(True)
        )
        self.totals.replace(
            stale_days,
            self.totals.read(stale_days)
            .filter(~col("is_new"))
            .unionByName(new_totals_df),
        )

    def read(self) -> DataFrame:
        """Return one row per series and day, combining historical and merged readings."""
        return (
            self.totals.read()
            .groupBy(*SERIES_KEY, "day_ms")
            .agg(
                F.sum("readings").alias("readings"),
                F.sum(when(col("is_new"), col("readings")).otherwise(0)).alias(
                    "new_readings"
                ),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                try_divide(F.sum("value_sum"), F.sum("finite_readings")).alias(
                    "mean_value"
                ),
            )
        )
