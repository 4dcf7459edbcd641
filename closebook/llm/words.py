"""Word splitting with dictionary encoding, so that each distinct word is processed only once."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.arrays import (
    lengths_to_bounds,
    strings_to_bytes,
    to_list_array,
    hash_strings,
    bytes_to_strings,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """The words in a batch: byte ranges, indices into ``spellings``, and word offsets per text."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    spellings: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Split non-null texts at runs of the ASCII characters in ``separators``."""
        data, text_bounds = strings_to_bytes(texts)
        in_word = ~build_byte_lookup(separators).take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = bytes_to_strings(
            data[in_word], lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(starts, ends, encoded.indices.to_numpy(), encoded.dictionary, bounds)

    def hashes(self, normalise: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Return a 64-bit hash of each normalised word."""
        return hash_strings(normalise(self.spellings))[self.codes]


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


class WordwiseEncoder:
    """Converts texts to token ids, encoding each distinct word once and caching the result.

    ``word_starts`` finds the byte offsets that no token crosses, and ``encode`` maps the strings
    between them to lists of ids. When the cache exceeds ``capacity`` words, the newer half, which
    holds the rarer words, is evicted.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.Array],
        capacity: int = 1_000_000,
    ) -> None:
        self._word_starts = word_starts
        self._encode = encode
        self._capacity = capacity
        self._known = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = strings_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_starts(data)] = is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = bytes_to_strings(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache = self._known
        cache_indices = np.full(len(words), -1)
        # Probe the small batch with the cached words to avoid building a hash table of the cache.
        matches = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_miss = cache_indices < 0
        if is_miss.any():
            misses = words.filter(is_miss)
            cache_indices[is_miss] = len(cache) + np.arange(len(misses))
            cache = pa.concat_tables(
                [cache, pa.table({"word": misses, "ids": self._encode(misses)})]
            )
        ids = cache["ids"].take(cache_indices).combine_chunks()
        if len(cache) > self._capacity or cache.nbytes > 64 * self._capacity:
            cache = cache[: self._capacity // 2]
            cache = cache.filter(pc.less(pc.binary_length(cache["word"]), 16))
        self._known = cache
        return ids
