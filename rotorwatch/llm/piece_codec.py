"""SentencePiece encoding and decoding.

Encoding uses Viterbi search over an automaton that reads each character once. At each position, the output links
enumerate the pieces ending there, and each is a candidate for that position's best score. The best path is then
recovered by backtracking.
"""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from rotorwatch.llm.arrays import slices
from rotorwatch.llm.pieces import (
    CONTROL,
    NO_PIECE,
    NORMAL,
    UNKNOWN,
    Automaton,
    MergeRule,
    Vocabulary,
    iter_with_common_prefix,
)
from rotorwatch.llm.rows import wrap_rows, unwrap_rows, sanitise_text
from rotorwatch.llm.words import SLICE_BYTES, WordCache

# Matches the lone surrogates that ``surrogateescape`` produces for invalid UTF-8 bytes.
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def _build_word_encoder(vocabulary: Vocabulary) -> Callable[[list[str]], pa.Array]:
    automaton = Automaton.build(vocabulary)
    step, matches = automaton.step, automaton.matches
    is_unigram = not vocabulary.merged
    can_follow = MergeRule(vocabulary)
    byte_ids = vocabulary.byte_ids()
    unknown_id = vocabulary.kinds.index(UNKNOWN)

    def backtrack(word: str, paths: list[tuple]) -> list[int]:
        ids, end = [], len(word)
        while end:
            _, _, length, piece_id = paths[end]
            end -= length
            if piece_id != NO_PIECE:
                ids.append(piece_id)
            elif byte_ids:
                ids += [byte_ids[byte] for byte in reversed(word[end].encode())]
            elif ids[-1:] != [unknown_id]:
                ids.append(unknown_id)
        return ids[::-1]

    def encode_words(words: list[str]) -> pa.Array:
        encoded = [None] * len(words)
        # One entry per position: (automaton state, best score, last piece length, last piece id).
        paths = [(0, 0.0, 0, NO_PIECE)]
        for index, word, prefix_length in iter_with_common_prefix(words):
            del paths[prefix_length + 1 :]
            state = paths[-1][0]
            for character in word[prefix_length:]:
                state = step(state, character)
                match, best = matches[state], None
                while match:
                    length, score, piece_id, match = match
                    _, prev_score, _, prev_id = paths[-length]
                    # Longer pieces come first and win ties, as in SentencePiece. BPE merges allow only one candidate.
                    if (best is None or prev_score + score > best[1]) and (
                        is_unigram or can_follow[prev_id, piece_id]
                    ):
                        best = state, prev_score + score, length, piece_id
                        if not is_unigram:
                            break
                paths.append(best)
            encoded[index] = backtrack(word, paths)
        return pa.array(encoded, pa.list_(pa.int32()))

    return encode_words


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub("\ufffd", data.decode(errors="surrogateescape"))


def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    kinds = np.array(vocabulary.kinds)
    overrides = {UNKNOWN: vocabulary.unknown_surface, CONTROL: ""}
    surfaces = [
        overrides.get(kind, piece).encode()
        for piece, kind in zip(vocabulary.pieces, vocabulary.kinds)
    ]
    for byte, piece_id in enumerate(vocabulary.byte_ids()):
        surfaces[piece_id] = bytes([byte])
    surfaces, unknown_id = np.array(surfaces, object), vocabulary.kinds.index(UNKNOWN)

    def decode_ids(ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(kinds)), ids, unknown_id)
        parts = surfaces[ids].tolist()
        if vocabulary.dummy_prefix or vocabulary.trims_spaces:
            for i in np.flatnonzero(kinds[ids] != CONTROL):
                if kinds[ids[i]] == NORMAL:
                    parts[i] = parts[i].removeprefix(b" ")
                if parts[i] or not vocabulary.trims_spaces:
                    break
        # A multi-byte character cannot span a control piece.
        boundaries = [0, *np.flatnonzero(kinds[ids] == CONTROL).tolist(), len(ids)]
        return "".join(
            _decode_utf8(b"".join(parts[start:end]))
            for start, end in pairwise(boundaries)
        )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        end_offsets = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        return pa.array(
            [decode_ids(row) for row in np.split(ids, end_offsets)[:-1]], pa.string()
        )

    return decode_batch


def _encode_slices(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Encode each batch in slices, yielding ``(texts, ids)`` per slice."""
    cache = None
    for texts in batches:
        cache = cache or WordCache(
            _build_word_encoder(vocabulary), vocabulary.splits_at_spaces()
        )
        for span in slices(texts, SLICE_BYTES):
            yield texts[span], cache.ids(vocabulary.normalized(texts[span]))


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without BOS or EOS tokens.

    Null and empty texts yield an empty array. Out-of-vocabulary characters fall back to byte pieces or, if the
    model has none, to one unknown piece per consecutive run. Rows are encoded independently, without
    deduplication. An existing ``ids`` column is overwritten and other columns are preserved. Empty input returns
    an empty DataFrame.
    """

    @arrow_udf("array<int>")
    def viterbi_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (ids for _, ids in _encode_slices(batches, vocabulary))

    return docs_df.withColumn("ids", viterbi_encode(sanitise_text(text_col)))


def encode_and_verify(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode as in :func:`encode` and, in the same pass, add ``round_trip``: whether the ids decode to the text."""

    @arrow_udf("ids ARRAY<INT>, round_trip BOOLEAN")
    def viterbi_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = _build_decoder(vocabulary)
        for texts, ids in _encode_slices(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, pc.equal(decode_batch(ids), texts)], ["ids", "round_trip"]
            )

    wrapped_df = wrap_rows(
        docs_df, viterbi_round_trip(sanitise_text(text_col)).alias("encoded")
    )
    return unwrap_rows(
        wrapped_df, ids=col("encoded.ids"), round_trip=col("encoded.round_trip")
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` column. Ids from :func:`encode` decode to the normalised text.

    A null or empty array yields an empty string. Control pieces are skipped, and null or out-of-range ids decode
    as the unknown piece. Duplicate rows, other columns and empty input are handled as in :func:`encode`.
    """

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_decoder(vocabulary), batches)

    return df.withColumn("decoded", decode_pieces(ids_col))
