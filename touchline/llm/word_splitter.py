r"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into words.

The words are the matches of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on its nearest neighbours, so all word starts can
be found by comparing shifted arrays. Words are returned as offsets into the batch's byte buffer.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import regex

# Letters and numbers added after Unicode 16, which byte-level BPE tokenizers treat as symbols.
NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_ESCAPES = regex.sub(
    r"\s*(\w+)\s*", lambda match: rf"\U{match[1]:0>8}", NEWER_UNICODE_RANGES
)
_LETTER, _NUMBER = (
    rf"[\p{{{category}}}--[{_NEWER_UNICODE_ESCAPES}]]" for category in "LN"
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SYMBOLS, _LETTERS, _NUMBERS, _BLANKS = range(4)


def _kinds() -> np.ndarray:
    """Build a lookup table from code point to character category."""
    characters = "".join(map(chr, range(0x110000)))
    categories = np.full(len(characters), _SYMBOLS, np.uint8)
    for category, pattern in {
        _LETTERS: _LETTER,
        _NUMBERS: _NUMBER,
        _BLANKS: r"\s",
    }.items():
        for match in regex.finditer(f"(?V1){pattern}+", characters):
            categories[slice(*match.span())] = category
    return categories


def _flag_word_starts(
    code_points: np.ndarray, categories: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Flag each word start, plus the end position. Words never cross an ``is_boundary`` position."""
    is_start = is_boundary.copy()
    is_start[1:-1] |= categories[1:] != categories[:-1]
    # Split off the last whitespace character before a word. A plain space is attached to the word.
    is_whitespace = categories == _BLANKS
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + len(contraction)] = False, True
    return is_start


class WordSplitter:
    """Splits texts into ``added_tokens`` (leftmost-longest match) and the words between them."""

    def __init__(self, added_tokens: Iterable[str] = ()):
        self._kinds = _kinds()
        tokens = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = (
            regex.compile(b"|".join(map(regex.escape, tokens))) if tokens else None
        )

    def edges(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return word and added-token boundary byte offsets for UTF-8 texts delimited by ``bounds``."""
        raw = data.tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        added_spans = np.searchsorted(offsets, self._added_spans(raw, bounds))
        is_boundary = np.zeros(len(offsets), bool)
        is_boundary[np.searchsorted(offsets, bounds)] = is_boundary[added_spans] = True
        is_start = _flag_word_starts(
            code_points, self._kinds.take(code_points), is_boundary
        )
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return offsets.compress(is_start)

    def _added_spans(self, raw: bytes, bounds: np.ndarray) -> np.ndarray:
        text_ranges = pairwise(bounds.tolist()) if self._added else ()
        spans = [
            match.span()
            for text_range in text_ranges
            for match in self._added.finditer(raw, *text_range)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)
