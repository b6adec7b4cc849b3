"""Vectorized word splitting and n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tillstream.llm.tasks import (
    numbers,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, byte_strings), np.uint64, len(byte_strings))


class Words:
    """A batch of texts split on ASCII whitespace into one flat array of words.

    Text `i` has `counts[i]` words, starting at `offsets[i]`.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = numbers(pc.binary_length(word_lists.flatten())) > 0
        self.words = word_lists.flatten().filter(is_nonempty)
        self.offsets = lengths_to_offsets(is_nonempty)[numbers(word_lists.offsets)]
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary of distinct words and each word's index into it."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, numbers(encoded.indices)

    @cached_property
    def hashes(self) -> np.ndarray:
        distinct_words, indices = self.vocabulary
        return hash_strings(distinct_words)[indices]

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word. Some cross text boundaries."""
        padded = np.concatenate((self.hashes, np.zeros(length, np.uint64)))
        result = np.zeros(len(self.words), np.uint64)
        for offset in range(length):
            result += padded[offset : offset + len(result)]
            result *= _ODD_MULTIPLIER
        return result

    def phrase_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of `length` words that fit within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `indices` with single spaces into texts of `counts` words each."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), self.words.take(indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.words.type))
