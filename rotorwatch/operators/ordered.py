"""Order-dependent operators for histories that are too large for one task.

A window partitioned only by motor would send a high-volume motor's entire history to a single task. These
operators instead split each history into blocks, process the blocks in parallel, and pass only a small
summary of each block to the per-motor step that combines them. ``block_expr`` must be monotonically
non-decreasing in the sort order, such as a timestamp truncated to the hour.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from rotorwatch.functions.clock import floor_div
from rotorwatch.functions.columns import as_column, array_scan

Aggregate = Callable[[str], Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_expr: Column,
    **agg_specs: tuple[Aggregate, Column | str]
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key; they are null for a key's first row.

    Each spec is ``name=(agg_func, value)``. The function must be able to re-aggregate its own partial
    results, as ``sum``, ``min`` and ``max`` can.
    """
    df = df.withColumns(
        {
            "block": block_expr,
            **{name: as_column(value) for name, (_, value) in agg_specs.items()},
        }
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in agg_specs.items()}

    def accumulate(
        input_df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {
                name: agg_expr.over(preceding_window)
                for name, agg_expr in agg_exprs.items()
            }
        )

    summaries = df.groupBy(*keys, "block").agg(
        *(agg_expr.alias(name) for name, agg_expr in agg_exprs.items())
    )
    # Seed each block with a row aggregating all earlier blocks. It sorts first because its order column is null.
    seed_rows = accumulate(summaries, keys, "block")
    combined = df.unionByName(seed_rows, allowMissingColumns=True)
    return (
        accumulate(combined, [*keys, "block"], order_col)
        .filter(col(order_col).isNotNull())
        .drop("block")
    )


class Fold(NamedTuple):
    """A left fold that can apply a whole block from its summary, without reading its items.

    ``step(state, item)`` folds in one item. ``summarise(items)`` captures the effect of a whole block,
    such that ``advance(state, summary)`` equals folding its items from ``state``. ``chain(first, second)``
    composes the summaries of two consecutive blocks.
    """

    step: Callable[[Column, Column], Column]
    summarise: Callable[[Column], Column]
    advance: Callable[[Column, Column], Column]
    chain: Callable[[Column, Column], Column]


def pack_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, block_expr: Column
) -> DataFrame:
    """Return one row per key and block, collecting the other columns into the sorted array ``items``.

    ``order_col`` must be unique within a key, so that the block width bounds the array length.
    """
    item = struct(
        order_col, *(name for name in df.columns if name not in (*keys, order_col))
    )
    # A nullable block would get a filter in only one of the fold's two passes, preventing shuffle reuse.
    block_expr = coalesce(block_expr, lit(0))
    return df.groupBy(*keys, block_expr.alias("block")).agg(
        sort_array(collect_list(item)).alias("items")
    )


def _scan(
    blocks: DataFrame,
    keys: Sequence[str],
    initial_state: Column,
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Explode ``items`` into rows with the fold state ``before`` and ``after`` each item."""
    scanned = blocks.withColumn("states", array_scan(col("items"), initial_state, step))
    steps = arrays_zip(
        "items",
        F.slice("states", 1, size("items")).alias("before"),
        F.slice("states", 2, size("items")).alias("after"),
    )
    return scanned.select(*keys, inline(steps)).select(
        *keys, "items.*", "before", "after"
    )


def fold_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    initial_state: Column,
    fold: Fold,
    fan_ins: Sequence[int] = (),
) -> DataFrame:
    """Fold each key's packed rows in order from ``initial_state``, which may depend on the keys.

    Returns each row with the fold state ``before`` and ``after`` it. A key's summaries are collected into one
    array. For small blocks, each entry of ``fan_ins`` first groups that many blocks into a parent block.
    """

    def apply_summary(state: Column, block: Column) -> Column:
        return fold.advance(state, block["summary"])

    def chain_summaries(items: Column) -> Column:
        return aggregate(
            F.slice(items["summary"], 2, size(items)), items[0]["summary"], fold.chain
        )

    summaries = blocks.select(
        *keys,
        col("block").alias("number"),
        fold.summarise(col("items")).alias("summary"),
    )
    if fan_ins:
        parents = pack_blocks(
            summaries, keys, "number", floor_div("number", fan_ins[0])
        )
        states = fold_blocks(
            parents,
            keys,
            initial_state,
            fold._replace(step=apply_summary, summarise=chain_summaries),
            fan_ins[1:],
        )
    else:
        states = _scan(
            pack_blocks(summaries, keys, "number", lit(0)),
            keys,
            initial_state,
            apply_summary,
        )
    states = states.select(
        *keys, col("number").alias("block"), col("before").alias("entry")
    )
    return _scan(
        blocks.join(states.hint("shuffle_hash"), [*keys, "block"]),
        keys,
        col("entry"),
        fold.step,
    )


def collapse_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    block_expr: Column,
    merge_condition: Callable[[Callable[[str], Column]], Column],
    agg_funcs: Mapping[str, Aggregate],
    keep: Column | None = None,
) -> DataFrame:
    """Merge each key's consecutive intervals (``start_ms``, ``end_ms``) into runs. Starts must be unique per key.

    ``merge_condition(previous)`` tests whether an interval extends the previous one, whose columns are read
    with ``previous(name)``; it must also hold for intervals that are already merged. ``agg_funcs`` maps the
    other columns to their aggregate functions. Each run gets ``previous_end_ms``, the end of the preceding
    interval, and only runs that satisfy ``keep`` are returned.
    """
    keep = lit(True) if keep is None else keep
    agg_funcs = {
        "start_ms": F.min,
        "end_ms": F.max,
        "opens_block": F.max,
        "closes_block": F.max,
        **agg_funcs,
    }
    block_window = Window.partitionBy(*keys, "block").orderBy("start_ms")
    extends_previous = merge_condition(lambda name: lag(name).over(block_window))
    previous_end = lag("end_ms").over(block_window)
    is_boundary = col("opens_block") | col("closes_block")

    def merge_intervals(
        df: DataFrame, should_merge: Column, **extra_cols: Column
    ) -> DataFrame:
        run_no = count_if("opens_run").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_singleton = col("opens_run") & lead("opens_run", default=True).over(
            block_window
        )
        return (
            df.withColumns(
                {**extra_cols, "opens_run": ~coalesce(should_merge, lit(False))}
            )
            .withColumns({"run_no": run_no, "alone": is_singleton})
            .filter(~col("alone") | is_boundary | keep)
            .groupBy(*keys, "block", "run_no")
            .agg(
                F.max(when(col("opens_run"), col("previous_end_ms"))).alias(
                    "previous_end_ms"
                ),
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
            )
        )

    partial_runs = merge_intervals(
        intervals.withColumn("block", block_expr),
        extends_previous,
        previous_end_ms=previous_end,
        opens_block=previous_end.isNull(),
        closes_block=lead("end_ms").over(block_window).isNull(),
    )
    # Only a block's first and last partial runs can cross a block boundary, so only they are merged per key.
    runs = merge_intervals(
        partial_runs.filter(is_boundary | keep).withColumn(
            "block", when(~is_boundary, col("block"))
        ),
        col("opens_block") & extends_previous,
        previous_end_ms=coalesce("previous_end_ms", previous_end),
    )
    return runs.filter(keep).drop("block", "run_no", "opens_block", "closes_block")
