"""A SentencePiece vocabulary and an Aho-Corasick automaton that finds the pieces ending at each position.

The matches form the edges of a lattice. In a unigram model, every edge is valid and the highest-scoring path is
chosen. In a byte-pair encoding (BPE) model, an edge is valid only if merging would keep its piece separate from
the preceding one. The only remaining path is the BPE segmentation, so the same search handles both model types.

Scores are accumulated in double precision and reset for each word. SentencePiece uses single precision, so it
may choose a different unigram path when two scores differ by less than its rounding error.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# SentencePiece's space marker. This module replaces it with a literal space in both pieces and texts.
SPACE_MARK = "▁"

# Piece types, as numbered in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

# Sentinel id for the start of a sequence and for out-of-vocabulary characters.
NO_PIECE = -1

# The vocabulary is copied to every task, so its size is capped. Each task's pair cache is also bounded.
MAX_MODEL_BYTES = 64 << 20
PAIR_CACHE_SIZE = 1 << 19


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A model's pieces, scores and piece types, indexed by id, along with its normalization settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merged: bool
    dummy_prefix: bool
    trims_spaces: bool
    unknown_surface: str
    normalizing_model: bytes | None

    def byte_ids(self) -> list[int]:
        """Return the piece id for each byte value, or an empty list if the model has no byte fallback."""
        return sorted(
            (piece_id for piece_id, kind in enumerate(self.kinds) if kind == BYTE),
            key=self.pieces.__getitem__,
        )

    def splits_at_spaces(self) -> bool:
        """Return True if no piece or run of unknown characters can extend from a word into trailing whitespace."""
        if not self.byte_ids() and not {" ", "\n"} <= set(self.pieces):
            return False
        return not any(re.search("[^ \n][ \n]", piece) for piece in self.pieces)

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization to the texts."""
        if self.normalizing_model:
            normalize = SentencePieceProcessor(
                model_proto=self.normalizing_model
            ).normalize
            texts = pa.array(
                [normalize(text) for text in texts.to_pylist()], pa.string()
            )
        elif self.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a unigram or BPE ``.model`` file, rejecting models whose encoding cannot be reproduced exactly."""
    if Path(model_file).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"a model file may have {MAX_MODEL_BYTES} bytes at most")
    serialized = Path(model_file).read_bytes()
    model = ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    kinds = [piece.type for piece in model.pieces]
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if USER_DEFINED in kinds or UNUSED in kinds or trainer.treat_whitespace_as_suffix:
        raise ValueError(
            "user-defined pieces, unused pieces and spaces as suffixes are not supported"
        )
    needs_normalizer = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    return Vocabulary(
        pieces=[piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces],
        scores=[piece.score for piece in model.pieces],
        kinds=kinds,
        merged=trainer.model_type == TrainerSpec.BPE,
        dummy_prefix=normalizer.add_dummy_prefix,
        trims_spaces=normalizer.remove_extra_whitespaces,
        unknown_surface=trainer.unk_surface,
        normalizing_model=serialized if needs_normalizer else None,
    )


class MergeRule(dict):
    """A cache mapping each pair of piece ids to whether BPE splits their concatenation into the same two pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pieces = [*vocabulary.pieces, ""]
        entries = zip(vocabulary.pieces, vocabulary.scores, vocabulary.kinds)
        self._scores = {
            piece: score for piece, score, kind in entries if kind == NORMAL
        }

    def __missing__(self, pair: tuple[int, int]) -> bool:
        expected = [self._pieces[piece_id] for piece_id in pair if piece_id != NO_PIECE]
        symbols = list("".join(expected))
        get_score = self._scores.get
        neg_inf = float("-inf")
        scores = [get_score(left + right, neg_inf) for left, right in pairwise(symbols)]
        while (best_score := max(scores, default=neg_inf)) > neg_inf:
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], neg_inf
                )
            if index < len(scores):
                scores[index] = get_score(symbols[index] + symbols[index + 1], neg_inf)
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = symbols == expected
        return symbols == expected


@dataclass(frozen=True, eq=False)
class Automaton:
    """An Aho-Corasick automaton whose states are piece prefixes; state 0 is the root (empty prefix).

    ``matches[state]`` is the longest piece ending at that state, as (length, score, id, output link). The output
    link is the next shorter match in the same format, or None. The shortest match is always a single character,
    with the id ``NO_PIECE`` if it is out of vocabulary.
    """

    children: list[dict[str, int]]
    fallbacks: list[int]
    matches: list[tuple]

    @classmethod
    def build(cls, vocabulary: Vocabulary) -> Self:
        children, terminals = [{}], {}
        for piece_id, (text, score, kind) in enumerate(
            zip(vocabulary.pieces, vocabulary.scores, vocabulary.kinds)
        ):
            if kind == NORMAL:
                state = 0
                for character in text:
                    state = children[state].setdefault(character, len(children))
                    if state == len(children):
                        children.append({})
                terminals[state] = len(text), score, piece_id

        unknown_match = (
            1,
            min((score for _, score, _ in terminals.values()), default=0.0)
            - UNKNOWN_PENALTY,
            NO_PIECE,
            None,
        )
        automaton = cls(children, [0] * len(children), [unknown_match] * len(children))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for character, state in children[parent].items():
                fallback = (
                    automaton.step(automaton.fallbacks[parent], character)
                    if parent
                    else 0
                )
                output_link = automaton.matches[fallback]
                automaton.fallbacks[state] = fallback
                automaton.matches[state] = (
                    (*terminals[state], output_link if parent else None)
                    if state in terminals
                    else output_link
                )
                queue.append(state)
        return automaton

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming a character, following failure links as needed."""
        while state and character not in self.children[state]:
            state = self.fallbacks[state]
        return self.children[state].get(character, 0)


def iter_with_common_prefix(words: list[str]) -> Iterator[tuple[int, str, int]]:
    """Yield (original index, word, common prefix length) in sorted word order.

    The prefix is shared with the previous word, so a search can resume from the end of it.
    """
    previous = ""
    for index in sorted(range(len(words)), key=words.__getitem__):
        word = words[index]
        yield index, word, len(commonprefix((previous, word)))
        previous = word
