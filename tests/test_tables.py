import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql.functions import raise_error
from rotorwatch.plans import storage
from rotorwatch.sources import folders
from rotorwatch.sources.tables import SCHEMAS, load, create_small_dataframe
from tests.support.tables import assert_matches_sql, assert_same_rows, connect

DAY_MS = 86_400_000
MONDAY, TUESDAY, WEDNESDAY = (day * DAY_MS for day in (20_150, 20_151, 20_152))
HISTORY = [
    (MONDAY, "a", "temp", 1.0),
    (TUESDAY, "a", "temp", 2.0),
    (TUESDAY + 9, "b", "temp", None),
    (-5, "", "", 3.0),
]


def readings(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["telemetry"])


def list_files_by_day(table):
    files = (
        table.spark.table(table.name)
        .select("day", "_metadata.file_path")
        .distinct()
        .collect()
    )
    return {
        day: {path for file_day, path in files if file_day == day} for day, _ in files
    }


def list_parquet_files(base_dir):
    return {path for path in Path(base_dir).rglob("*.parquet") if path.is_file()}


def test_work_paths_are_unique_and_under_shared_directory(spark):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or folders.get_shared_folder(spark)
    assert folders.new_work_path(spark, "x").startswith(shared_dir)
    assert folders.new_work_path(spark, "x") != folders.new_work_path(spark, "x")


def test_write_part_is_idempotent_and_atomic(spark, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        folders.write_part(
            spark.range(1).select(raise_error("disk full").cast("long")),
            str(tmp_path),
            "one",
        )
    for start in (0, 10):
        folders.write_part(spark.range(start, start + 2), str(tmp_path), "one")
    assert_same_rows(
        folders.read_parts(spark, str(tmp_path), "id BIGINT").collect(), [(0,), (1,)]
    )


def test_create_telemetry_table_buckets_by_series_and_overwrites_existing_data(
    spark, odd_tables, sample_tables
):
    storage.create_telemetry_table(spark, sample_tables)
    summary_df = storage.create_telemetry_table(spark, odd_tables)
    expected_sql = """
        SELECT motor_id, metric, count(*) AS readings, count(*) - count(value) AS null_values,
               min(millis) AS first_millis, max(millis) AS last_millis
        FROM telemetry GROUP BY ALL"""
    assert_matches_sql(summary_df.drop("bucket"), connect(odd_tables), expected_sql)
    assert summary_df.filter("bucket != pmod(hash(motor_id, metric), 9)").isEmpty()
    assert summary_df.select("bucket").distinct().count() == 9


@pytest.mark.parametrize(
    "row", [HISTORY[0], (None, "a", "temp", 1.0), (1, None, "temp", 1.0)]
)
def test_create_telemetry_table_rejects_duplicate_or_null_keys(spark, tables_of, row):
    with pytest.raises(ValueError, match="complete and unique"):
        storage.create_telemetry_table(spark, tables_of(telemetry=[*HISTORY, row]))


def make_payloads_at(spark, timestamps):
    rows = [(millis, [("temp",)]) for millis in timestamps]
    return create_small_dataframe(
        spark, rows, "millis BIGINT, metrics ARRAY<STRUCT<name: STRING>>"
    )


def test_latest_version_is_found_after_crash_before_marker_is_written(spark, tmp_path):
    for _ in range(3):
        folders.publish_empty_version(spark, str(tmp_path))
    folders.make_folder(spark, f"{tmp_path}/version-4")
    assert folders.get_latest_version(spark, str(tmp_path)).endswith("version-4")
    assert [path.name for path in tmp_path.glob("_marks/*")] == ["version-3"]
