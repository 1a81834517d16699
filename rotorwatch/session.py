"""Spark session helpers for configuration, caching and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    # Recording the Python call site of every column expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch uses more generated classes than the default codegen cache holds, and all queries can share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# On a local disk, the default manager spawns several processes for every checkpoint file that it renames.
LOCAL_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def cluster_session(app_name: str = "rotorwatch") -> SparkSession:
    """Return a session for the master set by ``spark-submit``, with RocksDB as the default state store."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS)
        .getOrCreate()
    )
    if not spark.sparkContext.getConf().contains(STATE_STORE_SETTING):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    return spark


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # Sample datasets are small, and would otherwise be read and aggregated by a single core.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.checkpointFileManagerClass": LOCAL_CHECKPOINT_MANAGER,
    }
    builder = SparkSession.builder.appName("rotorwatch")
    return builder.config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()


def get_max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of partitions to use for a shuffle.

    Above Spark's bypass merge threshold every map task buffers all its rows, so the threshold is exceeded
    only if ``spark.sql.shuffle.partitions`` is higher.
    """
    bypass_threshold = spark.sparkContext.getConf().get(
        "spark.shuffle.sort.bypassMergeThreshold", "200"
    )
    return max(
        int(bypass_threshold), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_once: int = 32
) -> list:
    """Run independent steps on up to ``at_once`` threads, and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
