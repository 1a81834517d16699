"""Exact substring deduplication using a suffix array partitioned across the cluster.

1. Suffixes are bucketed by their first ``min_length`` bytes, so every longest common prefix (LCP) interval of
   at least that depth falls in a single bucket. Adjacent suffixes are grouped into an excerpt.
2. Only hashes are shuffled at first. An excerpt that is alone in its bucket has no match and is pruned, and
   identical excerpts are deduplicated. Bytes are fetched only for the remaining excerpts.
3. Each task builds an enhanced suffix array over its buckets and scans it for maximal repeats.
4. A bucket with too many distinct excerpts, such as at the boundary of a very common passage, is split again
   using longer anchors. At the last level the anchor is the whole window, so no bucket can remain oversized.

Repeats of ``min_words`` words are found by the same search, using word hashes as symbols.

Offsets are zero-based UTF-8 byte positions, and ends are exclusive. Matches never cross document boundaries.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    min_by,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rotorwatch.functions.columns import let
from rotorwatch.llm import excerpts
from rotorwatch.llm.arrays import (
    binary_array,
    byte_view,
    sizes_to_offsets,
    run_starts,
    slices,
    rebatch_by_key,
)
from rotorwatch.llm.rows import (
    DOCUMENT_KEY,
    wrap_rows,
    document_key,
    salt,
    salted_join,
    unwrap_rows,
    sanitise_text,
)
from rotorwatch.llm.suffix_array import SuffixArray
from rotorwatch.sources.folders import materialize

MIN_LENGTH = 400
ANCHOR_BYTES = 64

# A bucket is split again if its distinct excerpts exceed this count or could exceed this size in bytes.
BUCKET_EXCERPTS = 512
BUCKET_BYTES = 1 << 20

# Tasks process this much text at a time so that their arrays fit in the CPU cache.
SLICE_BYTES = 64 << 10

# Maximum length of a UTF-8 character in bytes, and the range of its continuation bytes.
MAX_UTF8_CHAR_BYTES = 4
UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"

# Word delimiters, and the size of the batches within which each distinct word is hashed only once.
WHITE_SPACE = " \t\n\v\f\r"
HASH_BATCH_BYTES = 1 << 20

# Symbol dtypes, the units of comparison and length in a search: bytes or word hashes.
BYTE = np.dtype(np.uint8)
WORD = np.dtype(np.uint32)

EXCERPT_KEY = ["bucket", "digest"]
TEXT_SCHEMA = "owner LONG, version LONG, copied BOOLEAN, bytes BINARY"
EXCERPT_RANGE_SCHEMA = "owner LONG, version LONG, copied BOOLEAN, start INT, size INT, bucket LONG, digest LONG, echoed BOOLEAN"
SPAN_SCHEMA = "bucket LONG, digest LONG, start LONG, end LONG, repeat_id LONG"

# Converts a task's rows to ``TEXT_SCHEMA``, dropping those that are too short to contain a repeat.
Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class SpanExtractor(NamedTuple):
    """Callbacks to ``read`` spans (text, start, end, repeat id) from a suffix array and ``combine`` them per text."""

    read: Callable[[SuffixArray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
    combine: Callable[[DataFrame], DataFrame]


def _symbol_view(
    texts: pa.Array, symbol_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(texts)
    return data.view(symbol_dtype), offsets // symbol_dtype.itemsize


def _digests(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    raw, starts, sizes = data.tobytes(), starts * data.itemsize, sizes * data.itemsize
    digests = [
        xxhash.xxh3_64_intdigest(raw[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _extract_covered_spans(
    suffixes: SuffixArray, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    text_idx, start, end = suffixes.covered()
    return text_idx, start, end, np.zeros_like(start)


def _extract_occurrences(
    suffixes: SuffixArray, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    text_idx, start, end, repeat_offsets = suffixes.occurrences()
    first_idx = repeat_offsets[:-1]
    repeat_ids = _digests(
        data, offsets[text_idx[first_idx]] + start[first_idx], (end - start)[first_idx]
    )
    return text_idx, start, end, np.repeat(repeat_ids, np.diff(repeat_offsets))


def _merge_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans within each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn("run", count_if("opens").over(window)).groupBy(
        *keys, "run"
    )
    return runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
    )


COVERAGE_EXTRACTOR = SpanExtractor(
    _extract_covered_spans,
    lambda spans: _merge_overlapping_spans(
        spans, DOCUMENT_KEY, lit(0).alias("repeat_id")
    ).drop("run"),
)
OCCURRENCE_EXTRACTOR = SpanExtractor(_extract_occurrences, lambda spans: spans)


def _bucket_sizes(salted: DataFrame) -> DataFrame:
    """Count the ``rows`` in each bucket, replicating the count for each salt in that bucket."""
    sizes = salted.groupBy("bucket").agg(
        count("*").alias("rows"), collect_set("salt").alias("salts")
    )
    return sizes.select("bucket", "rows", explode("salts").alias("salt"))


def _find_candidate_excerpts(
    texts: DataFrame,
    symbol_dtype: np.dtype,
    min_length: int,
    anchors_per_window: int,
    encode: Encoder | None,
) -> DataFrame:
    """Return the ranges of excerpts that may contain a repeat, without their bytes."""

    def split_into_excerpts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Encode inline: a separate step would start a second Python worker per task, which the executor keeps alive.
        for batch in filter(len, encode(batches) if encode else batches):
            range_batches = []
            for chunk in map(batch.__getitem__, slices(batch["bytes"], SLICE_BYTES)):
                data, offsets = _symbol_view(chunk["bytes"], symbol_dtype)
                ranges = excerpts.cut(data, offsets, min_length, anchors_per_window)
                columns = {
                    name: chunk[name].take(ranges.text)
                    for name in [*DOCUMENT_KEY, "copied"]
                }
                columns |= {
                    "start": ranges.start.astype(np.int32),
                    "size": ranges.size.astype(np.int32),
                }
                digest = _digests(
                    data, offsets[ranges.text] + ranges.start, ranges.size
                )
                columns |= {
                    "bucket": ranges.bucket,
                    "digest": digest,
                    "echoed": ranges.echoed,
                }
                range_batches.append(pa.record_batch(columns))
            yield pa.concat_batches(range_batches)

    excerpt_ranges = materialize(
        texts.mapInArrow(split_into_excerpts, EXCERPT_RANGE_SCHEMA)
    ).select("*", salt(*DOCUMENT_KEY))
    is_known_candidate = col("copied") | col("echoed")
    shared_buckets = _bucket_sizes(excerpt_ranges).filter("rows > 1")
    matched = excerpt_ranges.filter(~is_known_candidate).join(
        shared_buckets.hint("shuffle_hash"), ["bucket", "salt"], "semi"
    )
    return materialize(
        matched.unionByName(excerpt_ranges.filter(is_known_candidate)).drop(
            "salt", "echoed"
        )
    )


def _deduplicate_excerpts(
    texts: DataFrame, symbol_dtype: np.dtype, cuts: DataFrame, bucket_excerpts: float
) -> DataFrame:
    """Deduplicate excerpts, fetch their ``bytes``, and flag duplicates (``copied``) and oversized buckets (``crowded``)."""
    first_location = F.min(struct(*DOCUMENT_KEY, "start", "size")).alias("place")
    distinct_excerpts = cuts.groupBy(EXCERPT_KEY).agg(
        first_location, (bool_or("copied") | (count("*") > 1)).alias("copied")
    )
    distinct_excerpts = materialize(distinct_excerpts.select("*", salt("digest")))
    oversized_buckets = _bucket_sizes(distinct_excerpts).filter(
        col("rows") > bucket_excerpts
    )
    is_oversized = col("rows").isNotNull().alias("crowded")
    flagged = distinct_excerpts.join(
        oversized_buckets, ["bucket", "salt"], "left"
    ).select("*", "place.*", is_oversized)

    ranges_to_fetch = collect_list(
        struct(*EXCERPT_KEY, "copied", "crowded", "start", "size")
    ).alias("wanted")
    ranges_by_doc = flagged.groupBy(DOCUMENT_KEY).agg(ranges_to_fetch)
    fetched = texts.join(ranges_by_doc.hint("shuffle_hash"), DOCUMENT_KEY).select(
        "bytes", inline("wanted")
    )
    excerpt_bytes = expr(
        f"substring(bytes, start * {symbol_dtype.itemsize} + 1, size * {symbol_dtype.itemsize})"
    ).alias("bytes")
    return materialize(fetched.select(*EXCERPT_KEY, "copied", excerpt_bytes, "crowded"))


def _scan_buckets(
    distinct_excerpts: DataFrame,
    symbol_dtype: np.dtype,
    min_length: int,
    extractor: SpanExtractor,
) -> DataFrame:
    """Build suffix arrays over complete buckets and return the repeated spans in each excerpt."""
    read_spans = extractor.read

    def scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            bucket_starts = run_starts(batch["bucket"].to_numpy())
            for chunk in map(
                batch.__getitem__, slices(batch["bytes"], SLICE_BYTES, bucket_starts)
            ):
                data, offsets = _symbol_view(chunk["bytes"], symbol_dtype)
                suffixes = SuffixArray.build(
                    data,
                    offsets,
                    chunk["copied"].to_numpy(zero_copy_only=False),
                    min_length,
                )
                text_idx, start, end, repeat_id = read_spans(suffixes, data, offsets)
                keys = {name: chunk[name].take(text_idx) for name in EXCERPT_KEY}
                yield pa.record_batch(
                    keys | {"start": start, "end": end, "repeat_id": repeat_id}
                )

    return (
        distinct_excerpts.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(scan_buckets, SPAN_SCHEMA)
    )


def _search_repeats(
    texts: DataFrame,
    symbol_dtype: np.dtype,
    min_length: int,
    levels: Sequence[int],
    bucket_excerpts: int,
    extractor: SpanExtractor,
    encode: Encoder | None = None,
) -> DataFrame:
    """Find repeated spans, recursively splitting oversized buckets.

    ``texts`` must match ``TEXT_SCHEMA`` unless ``encode`` converts it. ``levels`` lists the anchors per window
    for each level of recursion.
    """
    anchors_per_window, *remaining_levels = levels
    candidates = _find_candidate_excerpts(
        texts, symbol_dtype, min_length, anchors_per_window, encode
    )
    encoded = texts.mapInArrow(encode, TEXT_SCHEMA) if encode else texts
    distinct_excerpts = _deduplicate_excerpts(
        encoded,
        symbol_dtype,
        candidates,
        bucket_excerpts if remaining_levels else math.inf,
    )
    spans = _scan_buckets(
        distinct_excerpts.filter("NOT crowded").drop("crowded"),
        symbol_dtype,
        min_length,
        extractor,
    )
    oversized = (
        distinct_excerpts.filter("crowded").drop("crowded").toDF(*encoded.columns)
    )
    if not oversized.isEmpty():
        spans = spans.union(
            _search_repeats(
                oversized,
                symbol_dtype,
                min_length,
                remaining_levels,
                bucket_excerpts,
                extractor,
            )
        )
    locations = candidates.select(
        *EXCERPT_KEY, *DOCUMENT_KEY, col("start").alias("shift")
    )
    doc_spans = salted_join(locations, spans, EXCERPT_KEY, DOCUMENT_KEY, "inner")
    return extractor.combine(
        doc_spans.selectExpr(
            *DOCUMENT_KEY, "start + shift AS start", "end + shift AS end", "repeat_id"
        )
    )


def _prepare_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    content = col(text_col).cast("binary").alias("bytes")
    return docs.select(
        *document_key(id_col, text_col), lit(False).alias("copied"), content
    )


def _find_spans(
    texts: DataFrame,
    symbol_dtype: np.dtype,
    min_length: int,
    bucket_excerpts: int,
    extractor: SpanExtractor,
    encode: Encoder | None = None,
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    max_anchors = (
        min_length
        - min(ANCHOR_BYTES // symbol_dtype.itemsize, math.ceil(min_length / 2))
        + 1
    )
    levels = sorted({max_anchors, math.isqrt(max_anchors), 1}, reverse=True)
    min_bytes = min_length * symbol_dtype.itemsize
    bucket_excerpts = min(bucket_excerpts, BUCKET_BYTES // (2 * min_bytes))
    eligible_texts = texts if encode else texts.filter(length("bytes") >= min_bytes)
    return _search_repeats(
        eligible_texts,
        symbol_dtype,
        min_length,
        levels,
        bucket_excerpts,
        extractor,
        encode,
    )


def _hash_words(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its word hashes in ``bytes``, dropping rows with fewer than ``min_words`` words."""
    for batch in filter(len, batches):
        hashed_chunks = []
        for texts in map(
            batch["text"].__getitem__, slices(batch["text"], HASH_BATCH_BYTES)
        ):
            tokens = pc.ascii_split_whitespace(texts)
            # Leading or trailing whitespace produces an empty token.
            is_word = pc.binary_length(tokens.values).to_numpy() > 0
            dict_encoded = tokens.values.cast(pa.binary()).dictionary_encode()
            hashes = np.fromiter(
                map(zlib.crc32, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
                WORD,
            )
            offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
            hashed_chunks.append(
                binary_array(hashes[dict_encoded.indices.to_numpy()[is_word]], offsets)
            )
        encoded = batch.drop_columns("text").append_column(
            "bytes", pa.concat_arrays(hashed_chunks)
        )
        yield encoded.filter(
            pc.binary_length(encoded["bytes"]).to_numpy() >= min_words * WORD.itemsize
        )


def _find_repeated_word_runs(
    texts: DataFrame, min_words: int, bucket_excerpts: int
) -> DataFrame:
    """Find the maximal runs covered by repeats of at least ``min_words`` words. ``start`` and ``end`` are word offsets."""
    sanitised = texts.withColumn("text", sanitise_text("bytes")).drop("bytes")
    runs = _find_spans(
        sanitised,
        WORD,
        min_words,
        bucket_excerpts,
        COVERAGE_EXTRACTOR,
        partial(_hash_words, min_words),
    )
    return runs.drop("repeat_id")


def find_repeat_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    bucket_excerpts: int = BUCKET_EXCERPTS,
) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``, ``end``) of each maximal repeat, with its ``repeat_id``.

    A repeat longer than an excerpt is found as overlapping fragments, which are merged when they occur at the
    same locations. A repeat whose middle or end also occurs elsewhere is therefore returned as several
    overlapping groups, as is long periodic text. Null ids are reported as -1, and a duplicated row has its
    occurrences reported twice. Other edge cases are handled as in :func:`with_repeated_spans`.
    """
    fragments = materialize(
        _find_spans(
            _prepare_texts(docs, id_col, text_col),
            BYTE,
            min_length,
            bucket_excerpts,
            OCCURRENCE_EXTRACTOR,
        )
    )
    first_occurrences = fragments.groupBy("repeat_id").agg(
        F.min(struct(*DOCUMENT_KEY, "start", "end")).alias("first")
    )
    with_first_occurrence = salted_join(
        fragments, first_occurrences, ["repeat_id"], DOCUMENT_KEY, "inner"
    )
    location_hash = xxhash64(*DOCUMENT_KEY, col("start") - col("first.start")).cast(
        "decimal(38, 0)"
    )
    signatures = (
        with_first_occurrence.groupBy("repeat_id", "first")
        .agg(F.sum(location_hash).alias("places"))
        .select("*", "first.*")
    )
    merged_repeats = _merge_overlapping_spans(
        signatures,
        [*DOCUMENT_KEY, "places"],
        min_by("repeat_id", "start").alias("repeat_id"),
    )
    lengths = merged_repeats.selectExpr("repeat_id", "end - start AS length")
    occurrences = salted_join(fragments, lengths, ["repeat_id"], DOCUMENT_KEY, "inner")
    return occurrences.selectExpr(
        "repeat_id", "owner AS doc_id", "start", "start + length AS end"
    )


def with_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    bucket_excerpts: int = BUCKET_EXCERPTS,
    min_words: int | None = None,
    words_col: str | None = None,
) -> DataFrame:
    """Add ``repeated_spans``, a sorted array of the maximal byte ranges (``start``, ``end``) covered by repeats.

    A repeat is a substring of ``min_length`` bytes that also occurs at another position, including within the
    same text. Every occurrence is marked. Texts are never truncated; null, empty and shorter texts have no spans.
    Duplicate rows count as repeats of each other, and ids may be null or non-unique. Other columns are preserved
    unless they share a name with an output column. Empty input returns an empty result.

    If ``min_words`` is set, a sequence of that many words that occurs elsewhere also counts as a repeat, regardless
    of the byte length of the sequence or its text. Words are split on ASCII whitespace and compared by 32-bit hash.
    If ``words_col`` is also set, these repeats are returned in that column instead, as ranges of word offsets.
    """
    if words_col is not None and min_words is None:
        raise ValueError("words_col needs min_words")
    rows = _wrap_with_spans(
        docs, id_col, text_col, min_length, bucket_excerpts, min_words
    )
    if words_col is None:
        return unwrap_rows(rows, repeated_spans=col("spans"))
    return unwrap_rows(
        rows, repeated_spans=col("byte_runs"), **{words_col: col("word_runs")}
    )


def _with_span_array(rows: DataFrame, name: str, runs: DataFrame) -> DataFrame:
    """Add a column containing each document's spans (``start``, ``end``) as a sorted array."""
    spans_by_doc = runs.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias(name)
    )
    joined = rows.join(
        materialize(spans_by_doc).hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    return joined.withColumn(name, coalesce(name, array()))


def _merge_byte_and_word_spans(
    content: bytes, spans: list[dict], word_runs: list[dict]
) -> list[dict]:
    """Convert word runs to byte offsets and merge them with the byte spans into maximal ranges."""
    if not word_runs:
        return spans
    is_whitespace = np.isin(
        np.frombuffer(content, np.uint8), list(WHITE_SPACE.encode())
    )
    word_starts, word_ends = (
        np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
        .reshape(-1, 2)
        .T
    )
    converted_spans = [
        {"start": word_starts[run["start"]], "end": word_ends[run["end"] - 1]}
        for run in word_runs
    ]
    merged = []
    for span in sorted(spans + converted_spans, key=itemgetter("start")):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _wrap_with_spans(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    min_length: int,
    bucket_excerpts: int,
    min_words: int | None,
) -> DataFrame:
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = _prepare_texts(docs, id_col, text_col)
    rows = wrap_rows(docs, *document_key(id_col, text_col))
    rows = _with_span_array(
        rows,
        "spans",
        _find_spans(texts, BYTE, min_length, bucket_excerpts, COVERAGE_EXTRACTOR),
    )
    if min_words is None:
        return rows

    @arrow_udf("ARRAY<STRUCT<start LONG, end LONG>>")
    def merge_spans(
        contents: pa.Array, spans: pa.Array, word_runs: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    _merge_byte_and_word_spans,
                    contents.to_pylist(),
                    spans.to_pylist(),
                    word_runs.to_pylist(),
                )
            ),
            spans.type,
        )

    rows = _with_span_array(
        rows, "word_runs", _find_repeated_word_runs(texts, min_words, bucket_excerpts)
    )
    content = when(F.size("word_runs") > 0, col("row")[text_col].cast("binary"))
    return rows.withColumnRenamed("spans", "byte_runs").withColumn(
        "spans", merge_spans(content, "byte_runs", "word_runs")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may be invalid UTF-8. Spans may overlap."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content).cast("long"))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def remaining_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of a text outside its ``repeated_spans``. Null text is treated as empty."""
    return let(
        coalesce(text, lit("")).cast("binary"),
        lambda content: _remove_spans(content, spans),
    ).cast("binary")


def _align_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Expand spans so that they start and end on UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = (
            offset + step * distance for distance in range(MAX_UTF8_CHAR_BYTES)
        )
        boundaries = (
            when(~substring(content, pos + 1, 1).between(*UTF8_CONTINUATION_RANGE), pos)
            for pos in candidates
        )
        return coalesce(*boundaries, offset)

    def expand_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        )

    return transform(spans, expand_span)


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from each text, keeping every row.

    Partially covered characters are removed entirely, so the result is valid UTF-8. Texts without repeats,
    including nulls, are unchanged. A text that consists entirely of repeats becomes empty.
    """
    rows = _wrap_with_spans(
        docs, id_col, text_col, min_length, BUCKET_EXCERPTS, min_words
    )
    text = col("row")[text_col]
    spans = col("spans")
    remaining_text = let(
        text.cast("binary"),
        lambda content: _remove_spans(
            content, _align_to_char_boundaries(content, spans)
        ),
    )
    return unwrap_rows(
        rows,
        **{
            text_col: when(F.size(spans) == 0, text).otherwise(
                make_valid_utf8(remaining_text)
            )
        },
    )
