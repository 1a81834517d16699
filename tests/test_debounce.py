import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from rotorwatch.operators import reliability
from rotorwatch.operators.debounce import (
    BATCHES_PER_DAY,
    debounce,
    debounce_per_threshold,
)
from rotorwatch.operators.latch import Latch
from rotorwatch.sources.tables import load, create_small_dataframe
from tests.support.tables import assert_same_rows

STATE_SCHEMA = "motor_id STRING, batch_id BIGINT, state INT"

# Maps each state sequence (one digit per batch) to its 1-based transition positions and final latch state.
TRACES = {
    "0000": ([], (False, 0, 0)),
    "111": ([], (False, 1, 3)),
    "1111": ([4], (True, 1, 3)),
    "2222": ([4], (True, 2, 3)),
    "1010101": ([7], (True, 1, 3)),
    "11121111": ([8], (True, 1, 3)),
    "12121212": ([], (False, 2, 1)),
    "11112222": ([4], (True, 1, 3)),
    "11110000": ([4, 8], (False, 0, 3)),
    "11110101010": ([4, 11], (False, 0, 3)),
    "11110001111": ([4], (True, 0, 3)),
    "111100002222": ([4, 8, 12], (True, 2, 3)),
}


def reference_alert_transitions(states, threshold=4):
    """Return the indices where an alert is raised or cleared, based on qualifying states since the last transition."""
    transitions, qualifying_states = [], []
    for index, state in enumerate(states):
        if (state == 0) == (len(transitions) % 2 == 1):
            qualifying_states.append(state)
            if qualifying_states[-threshold:] == [state] * threshold:
                transitions = [*transitions, index]
                qualifying_states = []
    return transitions


def test_debounce_matches_known_traces(spark):
    rows = [
        (trace, batch_id, int(digit))
        for trace in TRACES
        for batch_id, digit in enumerate(trace, 1)
    ]
    debounced_rows = (
        debounce(create_small_dataframe(spark, rows, STATE_SCHEMA))
        .orderBy("batch_id")
        .collect()
    )
    for trace, (expected_transitions, expected_latch) in TRACES.items():
        trace_rows = [row for row in debounced_rows if row.motor_id == trace]
        assert [
            row.batch_id for row in trace_rows if row.transition
        ] == expected_transitions
        assert (
            trace_rows[-1].scheduled,
            trace_rows[-1].last_state,
            trace_rows[-1].state_count,
        ) == expected_latch


def test_counts_carry_across_blocks_for_every_threshold(spark):
    rng, rows, expected = random.Random(3), [], []
    for motor_id, batch_gaps in {
        "dense": [1],
        "daily": [BATCHES_PER_DAY],
        "mixed": [1, 1, 2, 9000],
    }.items():
        states = [
            state
            for _ in range(150)
            for state in [rng.randrange(3)] * rng.choice([1, 1, 2, 3, 4, 12])
        ]
        batch_ids = [-300]
        for _ in states[1:]:
            batch_ids.append(batch_ids[-1] + rng.choice(batch_gaps))
        rows += [(motor_id, *pair) for pair in zip(batch_ids, states)]
        for threshold in (1, 2, 4, 7):
            transitions = enumerate(reference_alert_transitions(states, threshold))
            expected += [
                (
                    motor_id,
                    threshold,
                    batch_ids[index],
                    ("raise", "clear")[n % 2],
                    n // 2 + 1,
                )
                for n, index in transitions
            ]
    rng.shuffle(rows)
    actual_df = debounce_per_threshold(
        create_small_dataframe(spark, rows, STATE_SCHEMA), (1, 2, 4, 7)
    ).filter(col("transition").isNotNull())
    assert_same_rows(
        actual_df.select(
            "motor_id", "threshold", "batch_id", "transition", "episode_no"
        ).collect(),
        expected,
    )


def test_handles_days_with_no_missing_batches(spark):
    num_batches = 3 * BATCHES_PER_DAY
    state_col = when(col("id") < BATCHES_PER_DAY, 0).otherwise(floor(col("id") / 4) % 2)
    states_df = (
        spark.range(num_batches)
        .select(lit("m"), "id", state_col)
        .toDF("motor_id", "batch_id", "state")
    )
    assert debounce(states_df).agg(F.max("episode_no"), count("*")).first() == (
        2 * BATCHES_PER_DAY // 8,
        num_batches,
    )


def test_unknown_state_raises_error(spark):
    with pytest.raises(Exception, match="unknown motor state"):
        debounce(create_small_dataframe(spark, [("m", 1, 3)], STATE_SCHEMA)).collect()


def test_incremental_snapshots_match_full_recompute(spark, odd_tables):
    predictions_df, snapshots_df = (
        load(spark, odd_tables, name)
        for name in ("gateway_predictions", "scheduler_snapshots")
    )
    snapshots_df = snapshots_df.filter("saved_ms < 1000000")
    full_run_df = reliability.advance_snapshots(predictions_df, snapshots_df)
    first_run_df = reliability.advance_snapshots(
        predictions_df.filter("arrival_ms < 1741824000000"), snapshots_df
    )
    first_run_df = create_small_dataframe(
        spark, first_run_df.collect(), first_run_df.schema
    )
    second_run_df = reliability.advance_snapshots(predictions_df, first_run_df)
    assert_same_rows(
        second_run_df.drop("raises", "clears").collect(),
        full_run_df.drop("raises", "clears").collect(),
    )
    assert (
        first_run_df.union(second_run_df).agg(F.sum("raises")).first()[0]
        == full_run_df.agg(F.sum("raises")).first()[0]
    )


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5))
def test_latch_transitions_match_reference(states, threshold):
    latch, transitions = Latch(), []
    for index, state in enumerate(states):
        previous_latch = latch
        latch = latch.after(state, threshold)
        transitions += [index] * (previous_latch.scheduled != latch.scheduled)
    assert transitions == reference_alert_transitions(states, threshold)
