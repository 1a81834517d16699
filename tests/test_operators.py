"""Check that the skew-handling operators match simple single-machine reference implementations."""

import random
import statistics
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from rotorwatch.functions.clock import floor_div, floor_to
from rotorwatch.functions.columns import array_scan
from rotorwatch.functions.events import time_to_failure_ms
from rotorwatch.operators import coincidence, profiles, series, slopes, trailing
from rotorwatch.operators.components import find_connected_components
from rotorwatch.operators.lookup import salted_left_join
from rotorwatch.operators.ordered import with_preceding_aggregates
from rotorwatch.operators.ranks import get_values_at_ranks
from rotorwatch.operators.trailing import TrailingWindow
from rotorwatch.sources.tables import SCHEMAS, create_small_dataframe
from tests.support.tables import assert_same_rows


def test_floor_div_and_floor_to_round_timestamps_down(spark):
    timestamps = [-(2**62), -3001, -3000, -1, 0, 2999, 3000, 2**62 + 1]
    df = create_small_dataframe(spark, [(ts,) for ts in timestamps], "t BIGINT")
    actual = df.select(floor_div("t", 3000), floor_to("t", 3000)).collect()
    assert actual == [(ts // 3000, ts // 3000 * 3000) for ts in timestamps]


def test_time_to_failure_raises_for_unknown_state(spark):
    assert [
        row[0] for row in spark.range(3).select(time_to_failure_ms("id")).collect()
    ] == [2592000000, 14400000, 0]
    with pytest.raises(Exception, match="no time to failure for 3"):
        spark.range(4).select(time_to_failure_ms("id")).collect()


def test_array_scan_accumulates_across_chunks(spark):
    arrays_df = spark.range(1, 70).select(sequence(lit(1), "id").alias("items"))
    running_sums = array_scan(col("items"), lit(0).cast("long"), lambda acc, x: acc + x)
    for items, sums in arrays_df.select("items", running_sums).collect():
        assert sums == [sum(items[:count]) for count in range(len(items) + 1)]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_match_native_window(spark, keys):
    df = spark.range(-200, 200).select(
        "id", (col("id") % 3).alias("key"), (F.hash("id") % 50).alias("value")
    )
    df = df.filter(F.hash("id", "key") % 4 == 0).withColumn(
        "value", when(col("value") > -20, col("value"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_aggregates(
        df,
        keys,
        "id",
        floor_div("id", 25),
        total=(F.sum, "value"),
        top=(F.max, "value"),
    )
    expected_df = df.select(
        "*",
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_trailing_window_includes_start_and_excludes_end(spark):
    timestamps = random.Random(1).sample(range(-40, 40), 35)
    window = TrailingWindow([], 7)
    values_df = create_small_dataframe(
        spark, [(ts, 1 << ts % 40) for ts in timestamps], "t BIGINT, v BIGINT"
    )
    readings_df = window.with_echoes(values_df, "t")
    union_df = readings_df.unionByName(
        window.place(spark.range(-50, 50), col("id")), allowMissingColumns=True
    )
    actual_df = union_df.select("id", window.sum("v")).filter(col("id").isNotNull())
    expected = [
        (end, sum(1 << ts % 40 for ts in timestamps if end - 7 <= ts < end))
        for end in range(-50, 50)
    ]
    assert_same_rows(actual_df.collect(), expected)


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("minutes", [100, 400])
def test_trailing_window_partition_size_stays_bounded_as_history_grows(
    spark, monkeypatch, minutes
):
    monkeypatch.setattr(trailing, "ROWS_PER_TASK", 1200)
    rows = [
        (1000 * second, "a", "temp", 99.0 if second % 60 == 30 else second % 2)
        for second in range(60 * minutes)
    ]
    telemetry_df = create_small_dataframe(spark, rows, SCHEMAS["telemetry"])
    alerts_df = spark.range(minutes).selectExpr(
        "'a' AS motor_id", "id * 60000 + 59000 AS alert_ms", "1 AS state"
    )

    profiles_df = profiles.profile_before_alerts(telemetry_df, alerts_df).filter(
        "readings > 0"
    )
    assert [row[3:] for row in profiles_df.collect()] == [
        ("temp", 60, 0.0, 99.0, 129 / 60, 1.0)
    ] * minutes
    for per_minute_df in (profiles_df, series.detect_anomalies(telemetry_df)):
        partition_sizes = count_rows_per_partition(per_minute_df)
        assert sum(partition_sizes) == minutes and max(partition_sizes) <= 25


def test_values_at_ranks_handles_duplicates_mixed_signs_and_extremes(spark):
    rng = random.Random(2)
    groups = {
        "one": [7.5],
        "repeats": [1.0] * 90 + [rng.random() for _ in range(30)],
        "signs": [rng.gauss(0, 1) for _ in range(99)] + [0.0, -0.0],
        "extremes": [1.7e308, -1.7e308, 5e-324, -5e-324, 0.0, 1.0],
    }
    df = create_small_dataframe(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key STRING, value DOUBLE",
    )
    actual_df = get_values_at_ranks(
        df, ["key"], lambda n: [lit(1), floor_div(n + 1, 2), floor_div(n + 2, 3), n], 2
    )
    expected = {
        (key, rank_index): sorted(values)[rank - 1]
        for key, values in groups.items()
        for rank_index, rank in enumerate(
            [1, (len(values) + 1) // 2, (len(values) + 2) // 3, len(values)]
        )
    }
    assert {
        (key, rank_index): value for key, rank_index, value in actual_df.collect()
    } == expected


def test_salted_left_join_matches_native_left_join(spark):
    df = spark.range(60).selectExpr("id", "nullif(id, 0) % 4 AS key", "id % 7 AS salt")
    lookup_df = spark.range(2, 9).select(
        col("id").alias("key"), (col("id") * 10).alias("fact")
    )
    actual_df = salted_left_join(df, lookup_df, "key", "salt").select("id", "fact")
    assert_same_rows(
        actual_df.collect(),
        df.join(lookup_df, "key", "left").select("id", "fact").collect(),
    )


def test_median_slope_matches_brute_force_pairwise_median(spark, monkeypatch):
    monkeypatch.setattr(slopes, "POINTS_PER_BLOCK", 9)
    monkeypatch.setattr(slopes, "QUANTILES_PER_TILE", 5)
    rng = random.Random(6)
    samplers = (
        rng.random,
        lambda: float(rng.randrange(3)),
        lambda: rng.uniform(-1, 1) * 2.0 ** rng.randint(-127, 127),
    )
    points_by_key = {
        key: [
            (x, samplers[key % 3]())
            for x in sorted(rng.sample(range(-40, 30_000), 1 + key // 2))
        ]
        for key in range(120)
    }
    rows = [(key, *point) for key, points in points_by_key.items() for point in points]
    actual = dict(
        slopes.compute_median_slopes(
            create_small_dataframe(spark, rows, "key INT, x BIGINT, y DOUBLE")
        ).collect()
    )
    assert actual == {
        key: statistics.median(
            (y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)
        )
        for key, points in points_by_key.items()
        if len(points) > 1
    }


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(4).sample(range(300), 300)
    star = [(999, leaf) for leaf in range(500, 600)]
    cycle = [(700, 701), (701, 702), (702, 700)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, (8, 8)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]
    actual_df = find_connected_components(
        create_small_dataframe(spark, edges, "a INT, b INT")
    )
    assert_same_rows(actual_df.collect(), [*expected, (701, 700), (702, 700)])


def reference_groups(slots, min_shared):
    neighbors = {
        a: {b for b in slots if b != a and len(slots[a] & slots[b]) >= min_shared}
        for a in slots
    }
    rows = []
    for motor in slots:
        group = {motor}
        while (
            expanded := group.union(*(neighbors[member] for member in group))
        ) != group:
            group = expanded
        rows.append((motor, min(group), len(group), len(neighbors[motor])))
    return rows


@pytest.mark.parametrize("crowd", [1, 5, 1000])
def test_coincidence_groups_are_independent_of_hot_slot_threshold(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(coincidence, "COHORTS_PER_TILE", 4)
    monkeypatch.setattr(coincidence, "SLOTS_PER_PRODUCT", 3)
    rng = random.Random(5)
    slots = {f"m{i:02}": {-1 - i} for i in range(70)}
    for slot, size in enumerate([50, 30, 25, 20, 8, 7] + [2, 3, 4, 5] * 12):
        start = rng.randrange(len(slots) - size - 3)
        for motor in rng.sample(list(slots)[start : start + size + 3], size):
            slots[motor].add(slot)
    rows = [(motor, slot) for motor in slots for slot in slots[motor]]
    events_df = create_small_dataframe(spark, 2 * rows, "motor_id STRING, slot BIGINT")
    assert_same_rows(
        coincidence.find_coincidence_groups(events_df, 3, crowd).collect(),
        reference_groups(slots, 3),
    )


def test_tile_input_size_scales_linearly_with_hot_slots(spark):
    def count_tile_entries(num_slots):
        rng = random.Random(num_slots)
        slot_samples = (
            sorted(rng.sample(range(num_slots), num_slots // 2)) for _ in range(60)
        )
        rows = [
            (f"m{motor}", 1, [(50, slot) for slot in slots])
            for motor, slots in enumerate(slot_samples)
        ]
        cohorts_df = create_small_dataframe(
            spark,
            rows,
            "motor_id STRING, motors BIGINT, crowds ARRAY<STRUCT<size: INT, slot: INT>>",
        )
        return (
            coincidence.build_tile_pairs(cohorts_df, 3)
            .agg(F.sum(F.size("slots")))
            .first()[0]
        )

    assert count_tile_entries(1000) == 2 * count_tile_entries(500) == 60 * 500


def test_fleet_wide_outages_avoid_pairwise_explosion(spark):
    num_motors = 200_000
    events_df = spark.range(num_motors).select(
        format_string("m%06d", "id").alias("motor_id"),
        expr("explode(array(-1, -2, -3, id)) AS slot"),
    )
    groups_df = (
        coincidence.find_coincidence_groups(events_df, 3)
        .groupBy("group_id", "group_size", "links")
        .count()
    )
    assert groups_df.collect() == [("m000000", num_motors, num_motors - 1, num_motors)]


def test_extreme_outlier_does_not_degrade_later_baseline_precision(spark):
    values = [3e38] + [1e7 + i % 2 for i in range(80)] + [1e7 + 4]
    rows = [(1000 * i, "m", "temp", value) for i, value in enumerate(values)]
    (anomaly,) = series.detect_anomalies(
        create_small_dataframe(spark, rows, SCHEMAS["telemetry"])
    ).collect()
    baseline = values[-61:-1]
    assert anomaly.z_score == pytest.approx(
        (values[-1] - statistics.mean(baseline)) / statistics.stdev(baseline)
    )


def test_smoothing_preserves_constant_series_exactly(spark):
    rows = [(400_000 * i, "m", "temp", 41.1) for i in range(-20, 60)]
    assert (
        series.smooth(create_small_dataframe(spark, rows, SCHEMAS["telemetry"]))
        .filter("smoothed != value")
        .isEmpty()
    )


def test_stuck_runs_and_sessions_span_multiple_time_blocks(spark):
    num_steps = 5000
    rows = [(60_000 * step, "m", "temp", 1.0) for step in range(num_steps)]
    readings_df = create_small_dataframe(spark, rows, SCHEMAS["telemetry"])
    last_ms = (num_steps - 1) * 60_000
    assert series.find_stuck_runs(readings_df).collect() == [
        ("m", "temp", 0, last_ms, num_steps, 1.0)
    ]
    assert series.sessionize(readings_df).collect() == [
        ("m", 0, last_ms, num_steps, num_steps, None)
    ]
