"""Count SentencePiece tokens without materializing them.

A Viterbi forward pass over the automaton's matches tracks the best score and its token count at each position.
It needs no backpointers or backtracking.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rotorwatch.llm.arrays import sizes_to_offsets, slices
from rotorwatch.llm.pieces import (
    NO_PIECE,
    Automaton,
    MergeRule,
    Vocabulary,
    iter_with_common_prefix,
)
from rotorwatch.llm.rows import sanitise_text
from rotorwatch.llm.words import SLICE_BYTES, WordCache


def _build_word_counter(vocabulary: Vocabulary) -> Callable[[list[str]], pa.Array]:
    automaton = Automaton.build(vocabulary)
    step, matches = automaton.step, automaton.matches
    is_unigram = not vocabulary.merged
    can_follow = MergeRule(vocabulary)
    has_byte_fallback = bool(vocabulary.byte_ids())

    def count_word_tokens(words: list[str]) -> pa.Array:
        counts = [0] * len(words)
        # Per position: the automaton state, and the best path's score, token count and last piece.
        paths = [(0, 0.0, 0, NO_PIECE)]
        for word_idx, word, prefix_length in iter_with_common_prefix(words):
            del paths[prefix_length + 1 :]
            state = paths[-1][0]
            for character in word[prefix_length:]:
                state = step(state, character)
                match, best = matches[state], None
                while match:
                    length, score, piece, match = match
                    _, prev_score, n_tokens, prev_piece = paths[-length]
                    # Longer pieces come first and win ties, as in the tokenizer. BPE merges allow only one candidate.
                    if (best is None or prev_score + score > best[1]) and (
                        is_unigram or can_follow[prev_piece, piece]
                    ):
                        if piece != NO_PIECE:
                            n_tokens += 1
                        elif has_byte_fallback:
                            n_tokens += len(character.encode())
                        elif prev_piece != NO_PIECE or not n_tokens:
                            n_tokens += 1
                        best = state, prev_score + score, n_tokens, piece
                        if not is_unigram:
                            break
                paths.append(best)
            counts[word_idx] = paths[-1][2]
        return pa.array(counts, pa.int64())

    return count_word_tokens


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. An out-of-vocabulary character counts as one token per UTF-8 byte;
    without byte fallback, each run of such characters counts as one token. Rows are counted independently,
    including duplicates. Other columns are preserved, except that an existing ``n_tokens`` column is replaced.
    Empty input returns an empty result.
    """

    @arrow_udf("long")
    def viterbi_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = None
        for texts in batches:
            cache = cache or WordCache(
                _build_word_counter(vocabulary), vocabulary.splits_at_spaces()
            )
            for text_slice in slices(texts, SLICE_BYTES):
                tokens_per_word, offsets = cache(
                    vocabulary.normalized(texts[text_slice])
                )
                yield pa.array(
                    np.diff(sizes_to_offsets(tokens_per_word.to_numpy())[offsets])
                )

    return docs.withColumn("n_tokens", viterbi_count(sanitise_text(text_col)))
