"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm.tasks import binary_array, get_string_buffers, numbers

ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_CACHE_BYTES = 80 << 20
# Words that the pre-tokenizer never splits, and special tokens that word splitting leaves intact.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_BRACKETED_TOKEN_PATTERN = re.compile(r"[<\[][|/\w]+[>\]]")
_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))


def broadcast_tokenizer(context: SparkContext, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file, defaulting to the byte-level BPE in `TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a tokenizer file, or set TOKENIZER_DIR for {_DEFAULT_TOKENIZER_FILE}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    return context.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Batch encoder that produces the same IDs as the tokenizer, without adding special tokens.

    A byte-level BPE never merges across word boundaries. For such tokenizers, texts are split into
    words, and each distinct word is encoded once and stored in a size-bounded cache.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.is_byte_level = _is_plain_byte_level(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.is_byte_level:
            is_boundary[1:-1] |= _find_word_boundaries(data, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = get_string_buffers(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token IDs of distinct words as bytes, encoding and caching any misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        indices = pc.index_in(self._known_words, words)
        cached_ids = self._known_ids.filter(indices.is_valid())
        hits = numbers(indices.drop_null())
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        encoded = self._encode_each(words.take(misses))
        self._known_words = pa.chunked_array(
            [*self._known_words.chunks, words.take(misses)]
        )
        self._known_ids = pa.chunked_array([*self._known_ids.chunks, encoded])
        order = np.argsort(np.concatenate((hits, misses)))
        return pa.concat_arrays([*cached_ids.chunks, encoded]).take(order)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode each entry. Single words use the tokenizer's model directly, for a 3x speedup."""
        data, offsets = get_string_buffers(words)
        raw = data.tobytes()
        tokenize = self.tokenizer.model.tokenize
        byte_level_text = raw.decode("latin-1").translate(_byte_level_alphabet())
        word_mask = numbers(
            pc.match_substring_regex(
                words.cast(pa.large_string()), _SINGLE_WORD_PATTERN
            )
        )
        ids, id_offsets = [], [0]
        for start, end, is_single_word in zip(
            offsets.tolist(), offsets[1:].tolist(), word_mask.tolist()
        ):
            if is_single_word and self.is_byte_level:
                ids += [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                ids += self.tokenizer.encode(
                    raw[start:end].decode(), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return binary_array(
            np.array(ids, ID_TYPE), np.array(id_offsets) * ID_TYPE.itemsize
        )

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.chunked_array([], pa.large_binary())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that all tasks on a worker share its cache."""
    return Encoder(definition)


@lru_cache(maxsize=1)
def _byte_level_alphabet() -> str:
    """Map each byte to its BPE character: itself if printable, else the next one above U+00FF."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 0xFF))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


def _find_word_boundaries(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Flag the adjacent byte pairs that the tokenizer is guaranteed to split, based on ASCII only.

    It splits before the first and the last whitespace character of a run, after the last one if it
    is a newline, and between a letter and punctuation.
    """
    visible = (data > 0x20) & (data < 0x7F)
    newline = data == 0x0A
    whitespace = newline | (data == 0x20)
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    last_whitespace = whitespace & np.append(letter[1:], False) & ~is_text_boundary[1:]
    return (
        (visible[:-1] & whitespace[1:])
        | last_whitespace[1:]
        | (last_whitespace & newline)[:-1]
        | (letter[:-1] & _PUNCTUATION[data[1:]])
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and all(
            _BRACKETED_TOKEN_PATTERN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", [])
        )
    )
