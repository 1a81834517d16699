"""Helpers for folders on the cluster's shared file system.

Nothing here deletes or overwrites data. Output is written to a hidden staging path and then renamed, so
writes are atomic and a retry after a crash reuses the committed result. Like streaming checkpoints,
this requires a file system with atomic renames.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rotorwatch.sources.tables import create_small_dataframe

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate results. Only local sessions fall back to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rotorwatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/rotorwatch/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising ``FileExistsError`` if the target already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numbers ``n`` for which ``<folder>/<prefix><n>`` exists, in ascending order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def publish(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Atomically write ``<folder>/<name>`` with ``write_fn`` unless it already exists, and return its path."""
    target_path = f"{folder}/{name}"
    if not exists(spark, target_path):
        staging_path = f"{folder}/_staging/{uuid.uuid4().hex}"
        write_fn(staging_path)
        rename(spark, staging_path, target_path)
    return target_path


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's published versions, oldest first."""
    return [
        f"{folder}/version-{version}"
        for version in list_numeric_suffixes(spark, folder, "version-")
    ]


def read_marker(spark: SparkSession, folder: str, name: str, default: int) -> int:
    """Return the value last stored for ``name`` by :func:`write_marker`, or ``default`` if there is none."""
    return max(
        list_numeric_suffixes(spark, f"{folder}/_marks", f"{name}-"), default=default
    )


def write_marker(spark: SparkSession, folder: str, name: str, value: int) -> None:
    """Store an integer marker in a folder. Updates rename the marker, so it uses a single directory entry."""
    previous_value = read_marker(spark, folder, name, -1)
    if previous_value < 0:
        make_folder(spark, f"{folder}/_marks/{name}-{value}")
    elif previous_value != value:
        rename(
            spark,
            f"{folder}/_marks/{name}-{previous_value}",
            f"{folder}/_marks/{name}-{value}",
        )


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read an entire file into a string on the driver."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def count_versions(spark: SparkSession, folder: str) -> int:
    """Return the number of versions ever published in a folder, without listing them."""
    version = read_marker(spark, folder, "version", 0)
    while exists(spark, f"{folder}/version-{version + 1}"):
        version += 1
    return version


def get_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of a folder's latest version."""
    version = count_versions(spark, folder)
    if not version:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return f"{folder}/version-{version}"


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Publish the folder's next version with ``write_fn`` and return its path. Earlier versions are retained."""
    version = count_versions(spark, folder) + 1
    path = publish(spark, folder, f"version-{version}", write_fn)
    write_marker(spark, folder, "version", version)
    return path


def publish_empty_version(spark: SparkSession, folder: str) -> str:
    """Publish an empty folder as the next version and return its path."""
    return publish_version(spark, folder, lambda path: make_folder(spark, path))


def write_part(df: DataFrame, folder: str, part_name: str | None = None) -> str:
    """Write a new part to an append-only Parquet folder. The write is idempotent if ``part_name`` is given."""
    return publish(
        df.sparkSession,
        folder,
        part_name or f"run-{uuid.uuid4().hex}",
        df.write.parquet,
    )


def write_part_if_nonempty(df: DataFrame, folder: str, part_name: str) -> None:
    """Call :func:`write_part` unless the DataFrame is empty."""
    if not df.isEmpty():
        write_part(df, folder, part_name)


def read_parts(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read all parts written by :func:`write_part`, or return an empty DataFrame if the folder is missing."""
    if not exists(spark, folder):
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    )


def write_partitioned_by_table(df: DataFrame, table: Column, folder: str) -> DataFrame:
    """Write rows to new Parquet tables at ``<folder>/table=<table>`` in a single pass, and read them all back."""
    df.withColumn("table", table).write.partitionBy("table").parquet(folder)
    return read_parts(df.sparkSession, folder, df.schema)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back, to truncate lineage and survive executor loss."""
    folder = folder or new_work_path(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
