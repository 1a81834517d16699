"""Trailing time window aggregates whose per-row cost is independent of the number of rows in the window.

Time is bucketed into slots of the window length, so ``[t - span, t)`` covers a prefix of t's slot and a
suffix of the previous one. Each reading is duplicated one span later (flagged ``echo``), which puts both
parts in the same slot, where each is a running aggregate. No self-join or subtraction is needed.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, when

from rotorwatch.functions.clock import floor_div
from rotorwatch.functions.columns import as_column
from rotorwatch.session import get_max_shuffle_partitions

# A task sorts its rows once for each of the window's two parts, using about 400 bytes per row in total.
ROWS_PER_TASK = 500_000


class TrailingWindow:
    """A window over the ``span_ms`` milliseconds before a timestamp, partitioned by ``keys``."""

    def __init__(self, keys: Sequence[str], span_ms: int):
        self.keys = keys
        self.span_ms = span_ms

    def place(self, rows: DataFrame, window_end: Column) -> DataFrame:
        """Add the exclusive end of each row's window as ``at_ms``, and the ``slot`` that contains it."""
        return rows.withColumn("at_ms", window_end).withColumn(
            "slot", floor_div("at_ms", self.span_ms)
        )

    def with_echoes(self, readings: DataFrame, time_col: str) -> DataFrame:
        """Emit each reading twice: at its own timestamp, and ``span_ms`` later with ``echo`` set to true."""
        duplicated = readings.withColumn("echo", explode(array(lit(False), lit(True))))
        return self.place(
            duplicated, col(time_col) + when(col("echo"), self.span_ms).otherwise(0)
        )

    def dealt(self, rows: DataFrame, max_rows: int) -> DataFrame:
        """Repartition by keys and ``slot``, with enough partitions to keep tasks small for up to ``max_rows`` rows.

        Spark would size the partitions by shuffle bytes, which are only a twentieth of the memory the sorts use.
        """
        spark = rows.sparkSession
        num_partitions = min(
            math.ceil(max_rows / ROWS_PER_TASK), get_max_shuffle_partitions(spark)
        )
        return rows.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism),
            *self.keys,
            "slot",
        )

    def halves(
        self, agg_func: Callable[[Column], Column], value: Column | str
    ) -> tuple[Column, Column]:
        """Aggregate ``value`` separately over the older (in reverse time order) and newer parts of each row's window."""
        slot_window = Window.partitionBy(*self.keys, "slot")
        # Break timestamp ties to include a shifted copy (window start) and exclude an original reading (window end).
        older_window = slot_window.orderBy(desc("at_ms"), desc("echo")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        newer_window = slot_window.orderBy("at_ms", "echo").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            agg_func(when(col("echo"), as_column(value))).over(older_window),
            agg_func(when(~col("echo"), as_column(value))).over(newer_window),
        )

    def sum(self, value: Column | str) -> Column:
        """Return the sum of ``value`` over each row's window, or 0 if the window is empty."""
        older_sum, newer_sum = self.halves(F.sum, value)
        return coalesce(older_sum, lit(0)) + coalesce(newer_sum, lit(0))
