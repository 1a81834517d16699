"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    flatten,
    inline,
    lit,
    raise_error,
    sequence,
    size,
    struct,
    transform,
    when,
)

SCAN_CHUNK = 32


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input gives null."""
    return F.abs(value) < float("inf")


def integer_array(values: Iterable[int]) -> Column:
    """Build an ARRAY<BIGINT> literal in a single call, regardless of its length."""
    return expr(f"array({', '.join(f'{int(value)}L' for value in values)})")


def lookup_or_fail(
    key: Column | str, mapping: Mapping[int, object], value_name: str
) -> Column:
    """Look up ``key`` in a small mapping. An unknown key fails the job instead of returning null."""
    key = as_column(key)
    key_error = raise_error(
        concat_ws(" ", lit(f"no {value_name} for"), key.cast("string"))
    )
    return coalesce(
        *(when(key == map_key, lit(value)) for map_key, value in mapping.items()),
        key_error,
    )


def evaluate_once(*columns: Column) -> Column:
    """Project named columns so that downstream filters reuse them instead of recomputing them.

    Catalyst inlines a projected expression into every predicate that it pushes down, which multiplies the
    cost of parsing. A generator blocks predicate pushdown.
    """
    return inline(array(struct(*columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_scan(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by the accumulator after each item (a prefix scan). ``items`` must be non-empty.

    Appending to an array copies it, so results are accumulated in small chunks and flattened at the end.
    """

    def last(values: Column) -> Column:
        return element_at(values, -1)

    def append_chunk(chunks: Column, chunk_start: Column) -> Column:
        values = aggregate(
            F.slice(items, chunk_start, SCAN_CHUNK),
            array(last(last(chunks))),
            lambda acc, item: array_append(acc, merge(last(acc), item)),
        )
        return array_append(chunks, F.slice(values, 2, SCAN_CHUNK))

    chunk_starts = sequence(lit(1), size(items), lit(SCAN_CHUNK))
    return flatten(aggregate(chunk_starts, array(array(initial)), append_chunk))
