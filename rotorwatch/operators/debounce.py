"""Batch debouncing of stored motor state histories.

Which states are counted depends on the latch, which in turn depends on all earlier states, so this is a
sequential fold that no window function can express. The latch's state space is small, however, so each
motor-day is evaluated from every possible initial latch, and composing the results gives each day's actual
initial latch. A task holds at most one motor-day (28,800 states) or one summary per day. Everything runs in
the JVM, using a transition table generated from :class:`Latch`.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    raise_error,
    regexp_replace,
    sequence,
    shiftright,
    split,
    transform,
    when,
)

from rotorwatch.domain import BATCH_MS, DAY_MS, DEBOUNCE_THRESHOLD, STATES
from rotorwatch.functions.clock import floor_div
from rotorwatch.functions.columns import integer_array, let
from rotorwatch.operators.latch import CLEAR, RAISE, Latch
from rotorwatch.operators.ordered import Fold, fold_blocks, pack_blocks

BATCHES_PER_DAY = DAY_MS // BATCH_MS

# The fold state is packed into one BIGINT: the latch index in the low bits, the raise count in the high bits.
LATCH_BITS = 16


def _enumerate_latch_states(threshold: int, resumed: bool) -> list[Latch]:
    """Return all reachable latch states, with the default first. A resumed run may start from any state."""
    latches = (
        [Latch(*values) for values in product((False, True), STATES, range(threshold))]
        if resumed
        else [Latch()]
    )
    # Breadth-first search: the list is extended during iteration until no new latch state is found.
    for latch in latches:
        latches.extend(
            sorted(
                {latch.after(state, threshold) for state in STATES}.difference(latches)
            )
        )
    return latches


class _LatchTransitionTable:
    """Indexed latch states for one or more thresholds, with their transitions as column expressions."""

    def __init__(self, thresholds: Sequence[int], resumed: bool):
        if min(thresholds) < 1:
            raise ValueError("a debounce threshold must be at least 1")
        self.thresholds = thresholds
        self.entries = [
            (t, latch)
            for t in thresholds
            for latch in _enumerate_latch_states(t, resumed)
        ]
        if len(self.entries) > 1 << LATCH_BITS:
            raise ValueError("the debounce thresholds are too high")
        entry_index = {entry: index for index, entry in enumerate(self.entries)}
        deltas = []
        for (threshold, latch), state in product(self.entries, STATES):
            target = latch.after(state, threshold)
            is_raise = target.scheduled and not latch.scheduled
            deltas.append(
                entry_index[threshold, target]
                - entry_index[threshold, latch]
                + (is_raise << LATCH_BITS)
            )
        self.moves = integer_array(deltas)

    def _by_threshold(self, selector: Callable[[Iterable[int]], int]) -> Column:
        """Return the latch index that ``selector`` picks among those for the row's ``threshold``."""
        indices = [
            selector(
                index
                for index, entry in enumerate(self.entries)
                if entry[0] == threshold
            )
            for threshold in self.thresholds
        ]
        return map_from_arrays(integer_array(self.thresholds), integer_array(indices))[
            col("threshold")
        ]

    def fresh(self) -> Column:
        """Return the initial fold state for a motor with no history."""
        return self._by_threshold(min)

    @staticmethod
    def number(fold_state: Column) -> Column:
        """Extract the latch index from a fold state."""
        return fold_state.bitwiseAND((1 << LATCH_BITS) - 1)

    def field(self, fold_state: Column, name: str) -> Column:
        """Look up the named latch field for a fold state."""
        values = integer_array(getattr(latch, name) for _, latch in self.entries)
        return values[self.number(fold_state)].cast(
            "boolean" if name == "scheduled" else "int"
        )

    def fold(self) -> Fold:
        """Build a fold whose block summary maps each latch of a threshold to its final latch and raise count."""

        def transition(fold_state: Column, state: Column) -> Column:
            return (
                fold_state + self.moves[self.number(fold_state) * len(STATES) + state]
            )

        def step(fold_state: Column, item: Column) -> Column:
            return transition(fold_state, item["state"])

        def summarise(items: Column) -> Column:
            # Truncate long runs: repeating a state more than the threshold cannot change any latch.
            long_run_pattern = "|".join(
                f"({state}{{{max(self.thresholds)}}}){state}+" for state in STATES
            )
            digits = regexp_replace(
                array_join(items["state"].cast("array<string>"), ""),
                long_run_pattern,
                "$1$2$3",
            )
            truncated = split(digits, "").cast("array<int>")
            starts = sequence(self.fresh(), self._by_threshold(max))
            return let(
                truncated,
                lambda states: transform(
                    starts, lambda start: aggregate(states, start, transition)
                ),
            )

        def advance(fold_state: Column, summary: Column) -> Column:
            return (
                fold_state
                - self.number(fold_state)
                + summary[self.number(fold_state) - self.fresh()]
            )

        def chain(first: Column, second: Column) -> Column:
            return transform(first, lambda end_state: advance(end_state, second))

        return Fold(step, summarise, advance, chain)


def _saved_latch_index(threshold: int) -> Column:
    """Validate the row's saved latch columns and return their index among the latch states of a resumed run."""
    scheduled, last_state, state_count = (
        coalesce(col(name).cast("long"), lit(0)) for name in Latch._fields
    )
    index = (scheduled * len(STATES) + last_state) * threshold + state_count
    is_valid = last_state.isin(*STATES) & state_count.between(0, threshold - 1)
    return when(is_valid, index).otherwise(
        raise_error("a saved latch does not fit the debounce threshold")
    )


def _debounce(
    states: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[int],
    resumed: bool,
    fan_ins: Sequence[int] = (),
) -> DataFrame:
    table = _LatchTransitionTable(thresholds, resumed)
    valid_state = when(col("state").isin(*STATES), col("state")).otherwise(
        raise_error("unknown motor state")
    )
    blocks = pack_blocks(
        states.withColumn("state", valid_state),
        keys,
        "batch_id",
        floor_div("batch_id", BATCHES_PER_DAY),
    )
    blocks = blocks.withColumn(
        "threshold", explode(integer_array(thresholds).cast("array<int>"))
    )
    initial_state = col("start") if resumed else table.fresh()
    folded = fold_blocks(
        blocks, [*keys, "threshold"], initial_state, table.fold(), fan_ins
    )

    latch_cols = {name: table.field(col("after"), name) for name in Latch._fields}
    is_transition = latch_cols["scheduled"] != table.field(col("before"), "scheduled")
    alert_cols = {
        "transition": when(
            is_transition, when(latch_cols["scheduled"], RAISE).otherwise(CLEAR)
        ),
        "episode_no": shiftright("after", LATCH_BITS),
    }
    return folded.withColumns({**alert_cols, **latch_cols}).drop("before", "after")


def debounce(
    states: DataFrame,
    keys: Sequence[str] = ("motor_id",),
    threshold: int = DEBOUNCE_THRESHOLD,
    fan_ins: Sequence[int] = (),
) -> DataFrame:
    """Apply the latch to the ``state`` column. Expects one row per non-null key and ``batch_id``.

    Returns every row with its ``transition`` (raise, clear or null), ``episode_no`` (the running count of
    raises, including this row) and the three updated latch fields. ``fan_ins`` groups daily blocks as in
    :func:`fold_blocks`; use it when batch IDs come from a clock that may spread them over any number of days.
    """
    return _debounce(states, keys, [threshold], resumed=False, fan_ins=fan_ins).drop(
        "threshold"
    )


def debounce_resumed(
    states: DataFrame, threshold: int = DEBOUNCE_THRESHOLD
) -> DataFrame:
    """Like :func:`debounce`, but resume each motor from its saved latch columns, using defaults for nulls."""
    initialised = states.withColumn("start", _saved_latch_index(threshold)).drop(
        *Latch._fields
    )
    return _debounce(
        initialised, ["motor_id", "start"], [threshold], resumed=True
    ).drop("threshold", "start")


def debounce_per_threshold(states: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Like :func:`debounce`, but evaluate each ``threshold`` in a list, shuffling the states only once."""
    return _debounce(states, ["motor_id"], thresholds, resumed=False)
