"""Pack tokenised documents into fixed-length sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector, which is randomly projected to a few dimensions.
Documents are range-partitioned and sorted by the Hilbert key of that point, then concatenated into a single
token stream that is split into sequences. Only the last sequence needs padding.

Token ids are stored as BINARY, four little-endian bytes each, to match the training shard format.
"""

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rotorwatch.functions.columns import integer_array
from rotorwatch.llm.arrays import binary_array, byte_view, sizes_to_offsets, slices
from rotorwatch.llm.hilbert import hilbert_keys
from rotorwatch.llm.rows import sanitise_text
from rotorwatch.llm.words import SLICE_BYTES, WordCache
from rotorwatch.sources.folders import materialize

SEQUENCE_LENGTH = 1024
ID_BYTES = 4
WORDS_PER_CALL = 256

FEATURE_BITS = 9
DIMENSIONS = 4
BITS_PER_DIMENSION = 15

# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
FEATURE_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a Hilbert key per document, where ``offsets`` marks the document boundaries in ``ids``."""
    n_docs = len(offsets) - 1
    n_features = 1 << FEATURE_BITS
    buckets = np.repeat(np.arange(n_docs) * n_features, np.diff(offsets))
    buckets += ids.astype(np.uint32) * FEATURE_HASH_MULTIPLIER >> 32 - FEATURE_BITS
    vectors = np.sqrt(
        np.bincount(buckets, minlength=n_docs * n_features).reshape(n_docs, n_features)
    )
    projection = np.random.default_rng(0).standard_normal((n_features, DIMENSIONS))
    points = vectors @ projection / np.sqrt(np.maximum(1, np.diff(offsets)))[:, None]
    # Projected unit vectors are roughly normally distributed, so the logistic function spreads them over the grid.
    quantiles = 1 / (1 + np.exp(-1.7 * points))
    return hilbert_keys(
        (quantiles * ((1 << BITS_PER_DIMENSION) - 1)).astype(np.int64),
        BITS_PER_DIMENSION,
    )


def _supports_word_encoding(config: dict) -> bool:
    """Return whether tokens are unmodified byte spans of the text and whitespace after a word starts a new token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _concat_word_chunks(words: list[str]) -> Iterator[str]:
    """Concatenate words into short chunks in which each word still starts a new token, as in its source text."""
    start = 0
    for i in range(1, len(words)):
        if (
            i - start == WORDS_PER_CALL
            or words[i][0] not in " \n"
            or words[i - 1][-1].isspace()
        ):
            yield "".join(words[start:i])
            start = i
    yield "".join(words[start:])


def _build_word_cache(tokenizer_json: str, by_word: bool) -> WordCache:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )
    # The tokenizer's merge cache is only freed when the thread that filled it exits, and a worker's main thread
    # is reused across tasks. Use a dedicated thread that exits when the word cache is released.
    thread_pool = ThreadPoolExecutor(1)

    def encode_text(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def encode_texts(texts: list[str]) -> pa.Array:
        return pa.array(
            thread_pool.submit(list, map(encode_text, texts)).result(),
            pa.list_(pa.uint32()),
        )

    def encode_words(words: list[str]) -> pa.Array:
        """Encode words in chunks to amortise per-call overhead, then split the ids per word by byte offset."""
        ids = encode_texts(list(_concat_word_chunks(words))).values
        word_offsets = byte_view(pa.array(words, pa.string()))[1]
        token_offsets = np.searchsorted(
            sizes_to_offsets(token_lengths[ids.to_numpy()]), word_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    return WordCache(encode_words if by_word else encode_texts, by_word)


def _tokenise_documents(
    texts_df: DataFrame, tokenizer_json: str, separator_id: int, id_type: np.dtype
) -> DataFrame:
    """Materialize each document's token ``ids``, token count and ``curve_key`` with a unique ``row`` id."""
    by_word = _supports_word_encoding(json.loads(tokenizer_json))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in batches:
            cache = cache or _build_word_cache(tokenizer_json, by_word)
            for chunk in map(batch.__getitem__, slices(batch["text"], SLICE_BYTES)):
                encoded = cache.ids(chunk["text"])
                ids = encoded.values.to_numpy()
                offsets = encoded.offsets.to_numpy()
                ids_with_separators = np.insert(ids, offsets[1:], separator_id).astype(
                    id_type
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "curve_key": curve_keys(ids, offsets),
                        "doc_tokens": np.diff(offsets).astype(np.int64) + 1,
                        "ids": binary_array(
                            ids_with_separators, offsets + np.arange(len(offsets))
                        ),
                    }
                )

    tokens_df = texts_df.mapInArrow(
        tokenise, "doc_id LONG, curve_key LONG, doc_tokens LONG, ids BINARY"
    )
    return materialize(tokens_df.withColumn("row", monotonically_increasing_id()))


def _running_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        offsets = total + sizes_to_offsets(batch["doc_tokens"].to_numpy())
        total = offsets[-1]
        yield batch.select(["row", "doc_tokens"]).append_column(
            "before", pa.array(offsets[:-1])
        )


def _compute_token_offsets(tokens_df: DataFrame) -> DataFrame:
    """Compute each ``row``'s global token offset in Hilbert order, collecting only one total per partition."""
    sort_cols = ["curve_key", "doc_id", "row"]
    sorted_df = (
        tokens_df.select(*sort_cols, "doc_tokens")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    local_offsets_df = sorted_df.mapInArrow(
        _running_total, "row LONG, doc_tokens LONG, before LONG"
    )
    # Range partition boundaries are sampled, so materialize the partitions before deriving anything from them.
    partitioned_df = materialize(
        local_offsets_df.withColumn("range", spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range").sum("doc_tokens").collect())
    starts = sizes_to_offsets(
        np.array(
            [totals.get(partition, 0) for partition in range(max(totals, default=0))]
        )
    )
    return partitioned_df.select(
        "row", (integer_array(starts)[col("range")] + col("before")).alias("position")
    )


def _upcast_token_ids(df: DataFrame, id_type: np.dtype) -> DataFrame:
    """Upcast ``ids`` to uint32. They are stored and shuffled in the smallest dtype that fits them."""

    def upcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, slices(batch["ids"], SLICE_BYTES)):
                data, offsets = byte_view(chunk["ids"])
                upcast_ids = binary_array(
                    data.view(id_type).astype("<u4"), offsets // id_type.itemsize
                )
                yield chunk.set_column(
                    chunk.schema.get_field_index("ids"), "ids", upcast_ids
                )

    return df.mapInArrow(upcast, df.schema)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    Each document is encoded with the given ``tokenizers`` file and followed by ``separator_id``, for a total of
    ``doc_tokens`` tokens. A segment's ``ids`` hold ``length`` of those tokens from index ``start``, and are placed
    at ``offset`` in ``sequence_id``. Every token is in exactly one segment, and a long document spans as many
    sequences as it needs.

    A null or empty text yields only the separator. Special token strings are encoded as plain text. Duplicate rows
    are each packed, document ids may be null, and Hilbert key ties are broken by document id. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    texts_df = docs_df.select(
        col(id_col).cast("long").alias("doc_id"), sanitise_text(text_col).alias("text")
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.min_scalar_type(
        max(separator_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    tokens_df = _tokenise_documents(texts_df, tokenizer_json, separator_id, id_type)
    positioned_df = _upcast_token_ids(
        tokens_df.join(_compute_token_offsets(tokens_df).hint("shuffle_hash"), "row"),
        id_type,
    )
    seq_ids_expr = f"sequence(position DIV {sequence_length}, (position + doc_tokens - 1) DIV {sequence_length})"
    position = col("position")
    seq_start = col("sequence_id") * sequence_length
    seg_start = greatest(position, seq_start)
    start = seg_start - position
    length = (
        least(position + col("doc_tokens"), seq_start + sequence_length) - seg_start
    )
    return positioned_df.withColumn("sequence_id", explode(expr(seq_ids_expr))).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring("ids", ID_BYTES * start + 1, ID_BYTES * length).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (seg_start - seq_start).alias("offset"),
        "curve_key",
    )


def with_checksums(segments_df: DataFrame) -> DataFrame:
    """Select each packed segment's layout and ids, adding a CRC-32 checksum so readers can verify the ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    segments_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens``, and its segments' ``doc_ids`` and ``offsets``."""
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        ID_BYTES * sequence_length,
        lit(padding_id.to_bytes(ID_BYTES, "little")),
    )
    sequences_df = segments_df.groupBy("sequence_id").agg(
        sorted_segments, F.sum("length").alias("n_tokens")
    )
    layout_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", *layout_cols
    )
