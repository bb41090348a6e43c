"""Normalization and pre-tokenization for a lowercasing, word-level BPE vocabulary."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from starmart.llm.arrays import to_binary_array, sizes_to_offsets, run_start_mask
from starmart.llm.words import decode_texts

# English contraction suffixes, each treated as one word including its apostrophe.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The pipeline steps this module implements, as they appear in a tokenizer file.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_OTHER, _SPACE, _LETTER, _ALONE = range(4)

# Surrogates never occur in the input, so surrogate n is a safe placeholder for special token n.
_SURROGATES = range(0xD800, 0xE000)

# The only letter that lowercases to two code points.
_DOTTED_CAPITAL_I = "İ"


class Splitter(NamedTuple):
    """Pre-tokenizer holding special tokens and each code point's class and lowercase offset."""

    kinds: np.ndarray
    case_shifts: np.ndarray
    special_tokens: pa.Array

    @classmethod
    def of(cls, special_tokens: Sequence[str]) -> Splitter:
        """Build a splitter that treats each special token as one word wherever it appears."""
        return cls(*_build_character_tables(), pa.array(special_tokens, pa.string()))

    @property
    def special_words(self) -> list[bytes]:
        """The placeholder word that ``split`` emits for each special token."""
        placeholders = _SURROGATES[: len(self.special_tokens)]
        return [
            chr(code_point).encode(errors="surrogatepass")
            for code_point in placeholders
        ]

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of normalized words and each text's offset into it."""
        normalized = self._composed(decode_texts(texts))
        chars = _code_points(" ".join([*normalized, " "]))
        chars = chars + self.case_shifts.take(chars, mode="clip")
        kinds = self.kinds.take(chars)
        is_word_start = run_start_mask(kinds) | (kinds == _ALONE)

        apostrophes = np.flatnonzero(is_word_start & (chars == ord("'")))
        for contraction in _CONTRACTIONS:
            positions = apostrophes[:, None] + np.arange(len(contraction))
            matches = apostrophes[
                (chars[positions] == _code_points(contraction)).all(axis=1)
            ]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )

        non_space = np.flatnonzero(kinds != _SPACE)
        word_starts = np.flatnonzero(is_word_start[non_space])
        data = np.frombuffer(
            _text(chars[non_space]).encode(errors="surrogatepass"), np.uint8
        )
        byte_starts = np.flatnonzero(data & 0xC0 != 0x80)[word_starts]
        text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in normalized]))
        words = to_binary_array(data, np.append(byte_starts, len(data)))
        return words, np.searchsorted(non_space[word_starts], text_starts)

    def _composed(self, texts: list[str]) -> list[str]:
        """Replace special tokens with placeholders and normalize the remaining text to NFC."""
        placeholders = dict(zip(self.special_tokens.to_pylist(), map(chr, _SURROGATES)))
        longest_first = sorted(placeholders, key=len, reverse=True)
        special_regex = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def normalize(part: str) -> str:
            if not unicodedata.is_normalized("NFC", part):
                part = normalizers.NFC().normalize_str(part)
            return part.replace(_DOTTED_CAPITAL_I, _DOTTED_CAPITAL_I.lower())

        return [
            "".join(
                placeholders.get(part) or normalize(part)
                for part in special_regex.split(text)
            )
            for text in texts
        ]


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build class and case tables via ``tokenizers``, whose Unicode version differs from Python's."""
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    shifts = np.zeros(len(kinds), np.int32)
    kinds[_SURROGATES] = _ALONE
    code_points = np.flatnonzero(kinds == _OTHER).astype(np.int32)
    for chunk in np.array_split(code_points[code_points != ord(_DOTTED_CAPITAL_I)], 32):
        text = _text(chunk)
        for kind, exclude in (
            (_SPACE, r"\S+"),
            (_LETTER, r"\P{L}+"),
            (_ALONE, r"\P{N}+"),
        ):
            kinds[
                _code_points(
                    normalizers.Replace(Regex(exclude), "").normalize_str(text)
                )
            ] = kind
        shifts[chunk] = (
            _code_points(normalizers.Lowercase().normalize_str(text)) - chunk
        )
    return kinds, shifts[: np.flatnonzero(shifts)[-1] + 2]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<i4")


def _text(code_points: np.ndarray) -> str:
    return (
        code_points.astype("<i4", copy=False)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
