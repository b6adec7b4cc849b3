"""Cheap heuristic labelling functions and model features for text quality, without word lists."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm import tasks
from tillstream.llm.tasks import numbers
from tillstream.llm.words import Words, hash_strings

GOOD, BAD = 1, -1
NUM_FEATURES = 1 << 16

# Matches a word with standard casing and punctuation, or a run of text in a caseless script.
_PLAIN_WORD_PATTERN = (
    r"""^[("'“„«¿¡]?\pL[\p{Ll}\pM\pN'’-]*[)"'”“»]?[.,;:?!]?$|^\PS*\p{Lo}\PS*$"""
)
_WORD_SHAPE_RULES = [
    (r"[\p{Ll}\p{Lo}\pM]+", "a"),
    (r"\p{Lu}\p{Lu}+", "AA"),
    (r"\p{Lu}", "A"),
    (r"\pN+", "0"),
]
# Added to the word count when computing ratios, so that very short texts don't get extreme scores.
_SMOOTHING_WORDS = 8
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class TextProfile:
    """Statistics for a batch of texts. Word properties are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)

    def count(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(tasks.lengths_to_offsets(mask)[self.words.offsets])

    def share(self, mask: np.ndarray) -> np.ndarray:
        return self.count(mask) / (self.words.counts + _SMOOTHING_WORDS)

    def matches(self, pattern: str) -> np.ndarray:
        vocabulary, indices = self.words.vocabulary
        return numbers(pc.match_substring_regex(vocabulary, pattern))[indices]

    @cached_property
    def plain(self) -> np.ndarray:
        """Mask of words that are formatted like ordinary prose and differ from the previous word."""
        return self.matches(_PLAIN_WORD_PATTERN) & ~self.stutters

    @cached_property
    def stutters(self) -> np.ndarray:
        """Mask of words that repeat the previous word."""
        return ~tasks.change_mask(self.words.vocabulary[1], self.words.owners)

    @cached_property
    def new_words(self) -> np.ndarray:
        return self._first_in_text(self.words.phrase_hashes(1))

    @cached_property
    def new_phrases(self) -> np.ndarray:
        """Mask of words that don't start a trigram seen earlier in the same text."""
        is_repeated = np.zeros(len(self.words.words), bool)
        trigram_starts = self.words.phrase_starts(3)
        is_repeated[trigram_starts] = ~self._first_in_text(self.words.phrase_hashes(3))[
            trigram_starts
        ]
        return ~is_repeated

    @cached_property
    def variety(self) -> np.ndarray:
        """Root type-token ratio (distinct / sqrt(total)), which is robust to length in prose."""
        return self.count(self.new_words) / np.sqrt(np.maximum(self.words.counts, 1))

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed feature frequencies as a sorted sparse COO matrix (rows, columns, values).

        Each word contributes its token, its shape, and its shape combined with repetition flags.
        """
        shapes, indices = self.words.vocabulary
        for pattern, replacement in _WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(
                shapes, pattern, replacement
            ).dictionary_encode()
            shapes, indices = shapes.dictionary, numbers(shapes.indices)[indices]
        shape_hashes = ~hash_strings(shapes)[indices]
        repetition_codes = (
            1 + self.new_words + 2 * self.new_phrases + 4 * self.stutters
        ).astype(np.uint64)
        hashes = np.array(
            [self.words.hashes, shape_hashes, shape_hashes + repetition_codes]
        ) * _HASH_MULTIPLIER >> np.uint64(32)
        flat_indices = (
            self.words.owners * NUM_FEATURES + hashes.astype(np.int64) % NUM_FEATURES
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows = flat_indices // NUM_FEATURES
        return (
            rows,
            flat_indices % NUM_FEATURES,
            counts / (self.words.counts[rows] + _SMOOTHING_WORDS),
        )

    def _first_in_text(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes + self.words.owners.astype(np.uint64) * _HASH_MULTIPLIER
        # Dictionary codes follow order of appearance, so each new key raises the running maximum.
        codes = numbers(pa.array(keys).dictionary_encode().indices)
        return tasks.change_mask(np.maximum.accumulate(codes))


def _has_sentences(text: TextProfile) -> np.ndarray:
    sentence_end_ratio = text.share(
        text.plain & text.new_phrases & text.matches(r"[.?!]$")
    )
    return (
        (sentence_end_ratio > 0.01)
        & (sentence_end_ratio < 0.35)
        & (text.share(text.plain) > 0.65)
    )


# Each labeller votes for its label where its predicate is true, and abstains otherwise.
LABELLERS: dict[str, tuple[int, Callable[[TextProfile], np.ndarray]]] = {
    "symbols": (BAD, lambda text: text.share(text.matches(r"[\pS#%&*@\\_]")) > 0.25),
    "punctuation_runs": (
        BAD,
        lambda text: text.share(text.matches("[[:punct:]]{2}")) > 0.25,
    ),
    "letterless_words": (BAD, lambda text: text.share(~text.matches(r"\pL")) > 0.3),
    "shouting": (
        BAD,
        lambda text: text.share(text.matches(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")) > 0.35,
    ),
    "odd_words": (BAD, lambda text: text.share(~text.plain) > 0.35),
    "stuttering": (BAD, lambda text: text.share(text.stutters) > 0.25),
    "repeated_phrases": (BAD, lambda text: text.share(~text.new_phrases) > 0.5),
    "tiny_vocabulary": (
        BAD,
        lambda text: (text.words.counts >= 20) & (text.variety < 2),
    ),
    "fresh_prose": (GOOD, lambda text: text.share(text.plain & text.new_phrases) > 0.6),
    "sentences": (GOOD, _has_sentences),
    "rich_vocabulary": (
        GOOD,
        lambda text: (text.variety > 5) & (text.share(text.plain) > 0.65),
    ),
}


def votes(texts: pa.Array) -> np.ndarray:
    """Return a bitmask for each text indicating which `LABELLERS` vote on it."""
    profile = TextProfile(texts)
    return sum(
        predicate(profile) * (1 << bit)
        for bit, (_, predicate) in enumerate(LABELLERS.values())
    )
