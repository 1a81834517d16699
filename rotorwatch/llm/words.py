"""Word-level encoding cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotorwatch.llm.arrays import binary_array, byte_view

# Bytes of text encoded per batch, and the per-task size limit for cached words and their encodings.
SLICE_BYTES = 2 << 20
CACHE_BYTES = 24 << 20

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline that definitely ends a word. Return the words and per-text offsets."""
    data, offsets = byte_view(texts)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    ends_word = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~np.isin(data[spaces - 2], WIDE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[ends_word]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Caches word encodings, calling ``encode`` on misses. If ``by_word`` is false, each text counts as one word."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], by_word: bool = True
    ) -> None:
        self._encode, self._by_word = encode, by_word
        self._forget()

    def _forget(self) -> None:
        self._words, self._encodings = pa.array([], pa.binary()), self._encode([])

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the encodings of all words in order, and each text's offset into them."""
        texts = texts.cast(pa.binary())
        words, offsets = (
            split_into_words(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        if self._words.nbytes + self._encodings.nbytes > CACHE_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        # Build the hash lookup on the batch's distinct words rather than on the much larger cache.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        new_encodings = self._encode(
            cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._encodings = pa.concat_arrays([self._encodings, new_encodings])
        pa.default_memory_pool().release_unused()
        return (
            self._encodings.take(cache_indices[dict_encoded.indices.to_numpy()]),
            offsets,
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Requires an encoder that returns a list of ids per word."""
        word_encodings, offsets = self(texts)
        return pa.ListArray.from_arrays(
            word_encodings.offsets.take(offsets), word_encodings.values
        )
