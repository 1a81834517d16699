"""Read and write folders of labelled text files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    replace,
    row_number,
    sha2,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from rotorwatch.functions.clock import floor_div
from rotorwatch.sources import folders

LINE_IDS_PER_RANGE = 20_000
CHUNKS_PER_CORE = 2
FILE_PARTITION_PREFIX = "file_name="
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Non-matching names may be unsafe as folder names. They are hashed, and the alias table maps hashes back to names.
PORTABLE_NAME_PATTERN = r"\A(?!.*_COPYING_)[A-Za-z0-9_.-]{1,60}\z"
ALIAS_TABLE_PATH = "_aliases/table"


def write_text_folder(lines_df: DataFrame, folder: str) -> None:
    """Write (``line_id``, ``file_name``, ``line``) rows as text, partitioned by file name.

    Files are split into chunks, each in line order, so that a large file is not written by a single task.
    """
    is_portable = col("file_name").rlike(PORTABLE_NAME_PATTERN)
    name_hash = sha2("file_name", 256)
    num_chunks = CHUNKS_PER_CORE * lines_df.sparkSession.sparkContext.defaultParallelism
    partition_cols = {
        "file_name": when(is_portable, col("file_name")).otherwise(name_hash),
        "piece": pmod(
            xxhash64(floor_div("line_id", LINE_IDS_PER_RANGE)), lit(num_chunks)
        ),
    }
    # Readers strip a file's leading byte order mark, so prepend an extra one if the first line starts with one.
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_id")) == 1
    )
    bom_prefix = when(
        is_first & col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines_df.withColumns(partition_cols).select(
        *partition_cols, concat(bom_prefix, "line")
    ).write.partitionBy(*partition_cols).text(folder)

    aliases_df = lines_df.filter(~is_portable).select(
        name_hash.alias("alias"), col("file_name").alias("real_name")
    )
    if not aliases_df.isEmpty():
        aliases_df.distinct().write.parquet(f"{folder}/{ALIAS_TABLE_PATH}")


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder of plain or chunked text files as (``file_name``, ``line``) rows."""
    text_df = spark.read.option("recursiveFileLookup", "true").text(folder)
    grandparent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -3), "/", 1
    )
    base_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    file_name = when(
        grandparent_dir.startswith(FILE_PARTITION_PREFIX),
        substring_index(grandparent_dir, "=", -1),
    ).otherwise(base_name)
    lines_df = text_df.select(file_name.alias("file_name"), col("value").alias("line"))
    if folders.exists(spark, f"{folder}/{ALIAS_TABLE_PATH}"):
        joined_df = lines_df.join(
            spark.read.parquet(f"{folder}/{ALIAS_TABLE_PATH}"),
            col("file_name") == col("alias"),
            "left",
        )
        lines_df = joined_df.select(
            coalesce("real_name", "file_name").alias("file_name"), "line"
        )

    # Spark packs small files into tasks by file count, so a scan with a single wave of tasks can be heavily skewed.
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism)
        if text_df.rdd.getNumPartitions() <= parallelism
        else lines_df
    )
