"""Extract values from a payload's metrics array.

Storage and scoring read a metric differently. Storage follows the type tag and narrows to FLOAT; scoring
reads ``double_value`` regardless of the tag, and defaults to 0 when it is missing.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from rotorwatch.domain import FEATURES
from rotorwatch.functions.columns import let


def stored_metric_value(metric: Column) -> Column:
    """Return the value stored in the telemetry table, or null if the metric is not floating-point."""
    return when(
        metric["type"] == "DOUBLE", metric["double_value"].cast("float")
    ).otherwise(metric["float_value"])


def prune_metric_fields() -> Column:
    """Select only the metric fields that storage and scoring use, so that scans can prune the rest."""
    return arrays_zip(
        *(
            col(f"metrics.{name}")
            for name in ("name", "type", "double_value", "float_value")
        )
    )


def feature_views() -> Column:
    """Return one struct per ``feature``, with a ``present`` flag and its ``stored`` and ``scored`` values.

    If several metrics share a name, the first is stored in the table and the last is used for scoring.
    """

    def build_view(name: Column, matches: Column) -> Column:
        return struct(
            name.alias("feature"),
            (size(matches) > 0).alias("present"),
            stored_metric_value(get(matches, 0)).alias("stored"),
            try_element_at(matches, lit(-1))["double_value"].alias("scored"),
        )

    def build_views(metrics: Column) -> Column:
        return transform(
            lit(list(FEATURES)),
            lambda name: let(
                F.filter(metrics, lambda metric: metric["name"] == name),
                partial(build_view, name),
            ),
        )

    return let(prune_metric_fields(), build_views)


def last_double_value(name: str) -> Column:
    """Return ``double_value`` of the last metric with this name, or null if the metric or value is missing."""
    position_from_end = array_position(reverse("metrics.name"), name)
    return get(
        "metrics.double_value", (size("metrics.name") - position_from_end).cast("int")
    )


def feature_columns() -> list[Column]:
    """Return the six classifier input columns for a payload."""
    return [
        coalesce(last_double_value(name), lit(0.0)).alias(name) for name in FEATURES
    ]
