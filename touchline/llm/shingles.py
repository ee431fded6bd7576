"""Vectorized 64-bit hashing of words and shingles (word n-grams) for batches of texts.

A word is a lowercased sequence of letters and digits. Punctuation and whitespace are ignored.
"""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from touchline.llm.steps import sizes_to_offsets, concat_ranges

WORD_PATTERN = re.compile(r"[^\W_]+")

_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a permutation of 32-bit hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def words_of(text: str) -> list[bytes]:
    """Tokenize a text into lowercase words, one per ``WORD_PATTERN`` match.

    Replacing separators with spaces and splitting is faster than matching the words.
    """
    if text.isascii():
        return text.lower().encode().translate(_ASCII_SEPARATOR_TABLE).split()
    normalized = (
        _NON_ASCII_SEPARATOR.sub(" ", text).encode().translate(_ASCII_SEPARATOR_TABLE)
    )
    return normalized.decode().lower().encode().split()


def word_spans(text: str) -> np.ndarray:
    """Return the start and end UTF-8 byte offsets in ``text`` of each word from ``words_of``."""
    if not text.isascii():
        text = _NON_ASCII_SEPARATOR.sub(
            lambda match: " " * len(match[0].encode()), text
        )
    in_word = (
        np.frombuffer(text.encode().translate(_ASCII_SEPARATOR_TABLE), np.uint8) != 32
    )
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def hash_words(texts: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    offsets = sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    hashes = map(xxh3_64_intdigest, chain.from_iterable(texts))
    return np.fromiter(hashes, np.uint64, offsets[-1]), offsets


def hash_shingles(
    texts: Sequence[list[bytes]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``rolling_hashes`` for tokenized texts."""
    return rolling_hashes(*hash_words(texts), width)


def rolling_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and each text's offsets.

    A text shorter than ``width`` yields one shingle of all its words. A text without words yields
    none.
    """
    sizes = np.diff(offsets)
    counts = np.minimum(sizes, np.maximum(sizes - width + 1, 1))
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(offsets[1:], counts))

    # A shingle's polynomial hash is a difference of prefix sums, regardless of its width.
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), _HASH_BASE_INVERSE, np.uint64)
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ), sizes_to_offsets(counts)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
