"""Time-ordered replay of stored tables into streaming jobs, for backfills and test runs.

The rows are written once, partitioned into time slices. The slices are then moved one by one into a folder that
the job reads as a file stream, so each becomes a micro-batch that is processed in parallel by all executors.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rotorwatch.functions.columns import as_column
from rotorwatch.session import temporary_settings
from rotorwatch.sources import folders
from rotorwatch.sources.tables import ensure_min_partitions
from rotorwatch.streaming.queries import END_OF_INPUT, QUERY_START_LOCK

MIN_SLICES = 2
SLICE_ROWS_PER_CORE = 250_000
SLICE_ROWS_PER_STATE_PARTITION = 25_000
POLL_SECONDS = 0.03


def even_cuts(times: DataFrame, rows: int) -> list[int]:
    """Return cut points that split a single-column table of times into slices of roughly equal, bounded size."""
    n_slices = max(
        MIN_SLICES,
        -(
            -rows
            // (
                SLICE_ROWS_PER_CORE * times.sparkSession.sparkContext.defaultParallelism
            )
        ),
    )
    quantiles = [index / n_slices for index in range(1, n_slices)]
    return (
        times.agg(percentile_approx(times[0], quantiles, 100 * n_slices)).first()[0]
        or []
    )


def _slice_index(time_col: Column, cuts: Sequence[int], first: int = 0) -> Column:
    """Build a binary search expression that counts the cut points at or before a time."""
    if not cuts:
        return lit(first)
    mid = len(cuts) // 2
    upper_index = _slice_index(time_col, cuts[mid + 1 :], first + mid + 1)
    return when(
        time_col < cuts[mid], _slice_index(time_col, cuts[:mid], first)
    ).otherwise(upper_index)


class Replay:
    """Replays one or more named tables, each with its own time column, as synchronized streams.

    A new slice starts at each of the ``cuts``. With ``closing``, the streams end with an end-of-input marker
    that lets jobs finalize the batches and windows that would otherwise stay open.
    """

    def __init__(
        self,
        tables: Mapping[str, tuple[DataFrame, Column | str]],
        folder: str,
        cuts: Sequence[int] | None = None,
        extra_cuts: Sequence[int] = (),
        closing: bool = False,
    ):
        times = reduce(
            DataFrame.union, (df.select(time_col) for df, time_col in tables.values())
        )
        row_count = times.count()
        self.spark = times.sparkSession
        self.folder = folder
        self.cuts = sorted(
            {*(even_cuts(times, row_count) if cuts is None else cuts), *extra_cuts}
        )
        self.data_slices = len(self.cuts) + 1
        self.slices = self.data_slices + closing
        self.slice_rows = row_count // self.data_slices
        self.released = 0
        self.schemas = {
            name: self._stage(name, df, time_col, closing)
            for name, (df, time_col) in tables.items()
        }
        self.arrivals = dict.fromkeys(tables, 0)

    def _stage(
        self, name: str, rows: DataFrame, time_col: Column | str, closing: bool
    ) -> StructType:
        sliced = ensure_min_partitions(
            rows.withColumn("slice", _slice_index(as_column(time_col), self.cuts))
        )
        if closing:
            # The marker in the last data slice advances the watermark; the next triggers the batch that applies it.
            markers = self.spark.range(self.slices - 2, self.slices, numPartitions=1)
            markers = markers.select(
                col("id").cast("int").alias("slice"), lit(True).alias(END_OF_INPUT)
            )
            sliced = sliced.unionByName(markers, allowMissingColumns=True)
        sliced.write.partitionBy("slice").parquet(f"{self.folder}/{name}/waiting")
        folders.make_folder(self.spark, f"{self.folder}/{name}/arrived")
        return sliced.drop("slice").schema

    def stream(self, name: str | None = None) -> DataFrame:
        """Return the streaming DataFrame for the named table, defaulting to the first."""
        name = name or next(iter(self.schemas))
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(self.schemas[name]).options(**options)
        return reader.parquet(f"{self.folder}/{name}/arrived")

    def midway(self) -> int:
        """Return the number of slices in the first half of the replay."""
        return max(1, self.data_slices // 2)

    def before(self, cut: int) -> int:
        """Return the number of slices before the given cut point."""
        return self.cuts.index(cut) + 1

    def play(
        self,
        start: Callable[[], StreamingQuery | Sequence[StreamingQuery]],
        until: int | None = None,
    ) -> None:
        """Start a job, replay the remaining slices (or only those before ``until``), and stop it.

        A later call continues with the next slice, and a checkpointed job resumes where it stopped.
        """
        with QUERY_START_LOCK, temporary_settings(self.spark, self._settings()):
            started = start()
        queries = started if isinstance(started, Sequence) else [started]
        try:
            if self.released:
                for query in queries:
                    query.processAllAvailable()
            while self.released < (self.slices if until is None else until):
                for name in self._release():
                    for query in queries:
                        self._await(query, name)
        finally:
            for query in queries:
                query.stop()

    def _settings(self) -> dict[str, str]:
        # AQE does not coalesce state partitions, and each one writes files in every micro-batch.
        target_partitions = 1 + self.slice_rows // SLICE_ROWS_PER_STATE_PARTITION
        max_partitions = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            self.spark.sparkContext.defaultParallelism,
        )
        return {
            "spark.sql.shuffle.partitions": str(min(target_partitions, max_partitions)),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }

    def _release(self) -> list[str]:
        """Move the next slice into the source folders and return the names of the tables with rows in it."""
        staged_paths = {
            name: f"{self.folder}/{name}/waiting/slice={self.released}"
            for name in self.schemas
        }
        nonempty_tables = [
            name
            for name, path in staged_paths.items()
            if folders.exists(self.spark, path)
        ]
        for name in nonempty_tables:
            folders.rename(
                self.spark,
                staged_paths[name],
                f"{self.folder}/{name}/arrived/slice-{self.released}",
            )
            self.arrivals[name] += 1
        self.released += 1
        return nonempty_tables

    def _await(self, query: StreamingQuery, name: str) -> None:
        """Block until a query has committed all released slices of a table, propagating any query failure.

        ``processAllAvailable`` is racy here: it can return based on a file listing from just before a slice arrived.
        """
        while self._is_busy(query) or self._lags(query, name):
            if query.awaitTermination(POLL_SECONDS):
                raise RuntimeError("the query was stopped before the replay had ended")

    @staticmethod
    def _is_busy(query: StreamingQuery) -> bool:
        status = query.status
        return status["isTriggerActive"] and status["isDataAvailable"]

    def _lags(self, query: StreamingQuery, name: str) -> bool:
        progress = query.lastProgress
        if progress is None:
            return True
        sources = json.loads(progress.json)["sources"]
        offsets = [
            source["endOffset"]
            for source in sources
            if source["description"].endswith(f"/{name}/arrived]")
        ]
        return any(
            not offset or offset["logOffset"] + 1 < self.arrivals[name]
            for offset in offsets
        )


def replay_by_arrival(rows: DataFrame, folder: str, **options) -> Replay:
    """Create a replay of a single table, ordered by ``arrival_ms``."""
    return Replay({"rows": (rows, "arrival_ms")}, folder, **options)
