"""Detect and redact personally identifiable information (PII) in a single pass inside the JVM.

Generators produce candidate spans, gradient-boosted trees score them on format and context, and the calibrated
probabilities are compared with per-kind thresholds. Spans validated by format alone, such as an email address
or a card number with a valid checksum, are always selected.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    col,
    concat,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from rotorwatch.functions.columns import evaluate_once, let, array_scan
from rotorwatch.llm.pii_candidates import (
    CANDIDATE_GENERATORS,
    features,
    find_candidates,
)
from rotorwatch.llm.pii_model import SpanModel
from rotorwatch.llm.rows import wrap_rows, unwrap_rows, sanitise_text

VALIDATED_KINDS = tuple(
    generator.proven_kind for generator in CANDIDATE_GENERATORS if generator.proven_kind
)

# Minimum probability for selecting a span of each kind. Lower where false negatives are more costly.
THRESHOLDS = {
    "mailbox": 0.5,
    "host": 0.6,
    "account": 0.35,
    "telephone": 0.5,
    "identity": 0.35,
    "secret": 0.35,
}


def _select_spans(
    candidates: Column, model: SpanModel, thresholds: Mapping[str, float]
) -> Column:
    """Return the candidates that are validated or meet their probability threshold.

    Spans are sorted by start offset, with ties ordered longest and most specific first.
    """
    kinds = lit([generator.kind for generator in CANDIDATE_GENERATORS])
    validated_kinds = lit(
        [generator.proven_kind or "" for generator in CANDIDATE_GENERATORS]
    )
    min_probabilities = lit(
        [float(thresholds[generator.kind]) for generator in CANDIDATE_GENERATORS]
    )

    def score_span(span: Column) -> Column:
        generator = span["generator"]
        is_validated = span["proven"]
        return struct(
            span["start"].alias("start"),
            struct(-span["end"], ~is_validated, -generator).alias("rank"),
            *(
                span[name].alias(name)
                for name in ("end", "byte_start", "byte_end", "proven", "generator")
            ),
            when(is_validated, validated_kinds[generator])
            .otherwise(kinds[generator])
            .alias("kind"),
            when(is_validated, 1.0)
            .otherwise(let(features(span), model.probability))
            .alias("probability"),
        )

    def is_selected(span: Column) -> Column:
        return span["proven"] | (
            span["probability"] >= min_probabilities[span["generator"]]
        )

    return sort_array(F.filter(transform(candidates, score_span), is_selected))


def _with_previous_max_end(spans: Column) -> Column:
    """Add ``reached`` to each sorted span: the maximum end byte offset of all preceding spans."""

    def add_max_end(max_ends: Column) -> Column:
        return transform(
            spans, lambda span, index: span.withField("reached", max_ends[index])
        )

    return let(
        array_scan(
            array_append(spans["byte_end"], 0), lit(0), lambda acc, x: greatest(acc, x)
        ),
        add_max_end,
    )


def _wrap_with_spans(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float], text_col: str
) -> DataFrame:
    wrapped_df = wrap_rows(docs, sanitise_text(text_col).alias("text"))
    selected_spans = _select_spans(
        find_candidates(col("text")), model, THRESHOLDS | dict(thresholds)
    )
    return wrapped_df.select(
        "row",
        "text",
        evaluate_once(let(selected_spans, _with_previous_max_end).alias("spans")),
    )


def find_pii_spans(
    docs: DataFrame,
    model: SpanModel,
    thresholds: Mapping[str, float] = THRESHOLDS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans``: an array of (``kind``, ``start``, ``end``, ``probability``, ``proven``), sorted by start.

    Offsets are in code points, with exclusive ends. Validated spans have a kind from ``VALIDATED_KINDS`` and are
    always included, even if they overlap. Model-scored spans have a kind from ``THRESHOLDS`` and are omitted if
    another span contains them.

    Texts are not truncated; null and empty texts have no spans. Rows are processed independently, including
    duplicates. Other columns are preserved, but an existing ``pii_spans`` column is replaced. Empty input
    produces an empty result.
    """

    def select_output_fields(span: Column) -> Column:
        return struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "probability", "proven")
            )
        )

    output_spans = F.filter(
        "spans", lambda span: span["proven"] | (span["byte_end"] > span["reached"])
    )
    return unwrap_rows(
        _wrap_with_spans(docs, model, thresholds, text_col),
        pii_spans=transform(output_spans, select_output_fields),
    )


def redact(
    docs: DataFrame,
    model: SpanModel,
    thresholds: Mapping[str, float] = THRESHOLDS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span detected by :func:`find_pii_spans` with a tag such as ``[EMAIL]``, keeping all rows.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including nulls, are unchanged.
    """

    def replace_spans(text_bytes: Column) -> Column:
        def build_tagged_segment(span: Column) -> Column:
            prefix = substring(
                text_bytes, span["reached"] + 1, span["byte_start"] - span["reached"]
            ).cast("string")
            return concat(prefix, lit("["), upper(span["kind"]), lit("]"))

        leading_spans = F.filter(
            "spans", lambda span: span["byte_start"] >= span["reached"]
        )
        suffix = substring(
            text_bytes, array_max("spans.byte_end") + 1, length(text_bytes)
        ).cast("string")
        return concat(
            array_join(transform(leading_spans, build_tagged_segment), ""), suffix
        )

    redacted = when(size("spans") == 0, col("row")[text_col]).otherwise(
        let(col("text").cast("binary"), replace_spans)
    )
    return unwrap_rows(
        _wrap_with_spans(docs, model, thresholds, text_col), **{text_col: redacted}
    )
