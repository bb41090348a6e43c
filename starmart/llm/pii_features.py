"""Candidate segment generation and span-level feature extraction for PII detection."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from starmart.llm.pii_patterns import extract_digits, luhn_sum
from starmart.llm.semi_crf import Segments

MAX_ENTITY_TOKENS = 16

# Cased letters in all scripts. Unicode has none beyond its first two planes.
_UPPER = "".join(filter(str.isupper, map(chr, range(0x20000))))
_LOWER = "".join(filter(str.islower, map(chr, range(0x20000))))

# Regex character classes only use a lookup table for the BMP, so match all of plane 1 as a range.
_MAYBE_UPPER = "".join(char for char in _UPPER if char <= "￿") + "\U00010000-\U0001ffff"

# Every entity type contains or follows a trigger: a digit, one of "@=:", a bracketed "at", or two
# consecutive capitalised words. Text far from any trigger has no candidates.
_PII_TRIGGER = re.compile(
    rf"[0-9@=:\[({_MAYBE_UPPER}]"
    r"(?:(?<=[0-9])\w*+|(?<=[@=:])|(?<=[\[(])(?i:at)[\])]"
    rf"|(?<=[{_UPPER}])[{_LOWER}̀-ͯ]++[^\S\n]++(?=[{_UPPER}][{_LOWER}̀-ͯ.]))"
)

# The context window on each side of a trigger is the longer of: 48 characters extended to the end
# of the word, or the maximum entity length plus two tokens.
_CONTEXT_PATTERNS = (
    re.compile(r"(?s).{0,48}\w*+"),
    re.compile(rf"(?:[^\S\n]*+(?:\w++|\S)){{0,{MAX_ENTITY_TOKENS + 2}}}"),
)
_PASSAGE_TOKENS, _OVERLAP_TOKENS = 384, 96

# Longer passages bypass the token feature cache because their tokens may be very large.
_CACHED_CHARACTERS = 4096

_TOKEN = re.compile(r"\w+|\n|\S")
_PADDING = "\n"
_PADDING_TOKENS = 2

# Words kept verbatim in token shapes, and words allowed between a cue and its value.
_SPELLED_PUNCTUATION = ("at", "dot")
_LINKING_WORDS = ("is", "at", "on", "no", "number")

# Each segment is described by a bitmask of the token types it contains.
_TOKEN_TYPES = ("9", "a", "A", "Aa", "mixed", "at", "dot", *"@.-:+(/\n", "other")
_WORD_TYPE_MASK = (1 << _TOKEN_TYPES.index("@")) - 1


class Passage(NamedTuple):
    """A token-aligned text range, with flags for overlap with the previous and next passages."""

    start: int
    stop: int
    shares_start: bool = False
    shares_end: bool = False


def find_candidate_passages(text: str) -> Iterator[Passage]:
    """Yield ranges that may contain an entity, splitting long ones into overlapping passages."""
    for start, stop in _trigger_windows(text):
        overlaps_previous, token_starts = False, []
        for token in (
            _TOKEN.finditer(text, start, stop) if stop - start > _PASSAGE_TOKENS else ()
        ):
            token_starts.append(token.start())
            if len(token_starts) == _PASSAGE_TOKENS and token.end() < stop:
                yield Passage(start, token.end(), overlaps_previous, True)
                token_starts = token_starts[-_OVERLAP_TOKENS:]
                start, overlaps_previous = token_starts[0], True
        yield Passage(start, stop, overlaps_previous)


def _trigger_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield the context windows around PII triggers, merging adjacent or overlapping windows."""
    reversed_text, start, stop = text[::-1], 0, 0
    for trigger in _PII_TRIGGER.finditer(text):
        if trigger.start() > stop:
            next_start = len(text) - _context_end(
                reversed_text, len(text) - trigger.start()
            )
            if next_start > stop:
                if stop:
                    yield start, stop
                start = next_start
        stop = max(stop, _context_end(text, trigger.end()))
    if stop:
        yield start, stop


def _context_end(text: str, position: int) -> int:
    return max(pattern.match(text, position).end() for pattern in _CONTEXT_PATTERNS)


@dataclass(frozen=True)
class Candidates:
    """Candidate segments for a batch of passages: all single tokens and possible entity spans.

    ``features`` has one row of hashes per segment. ``tokens`` has character ranges per passage.
    """

    tokens: list[list[tuple[int, int]]]
    segments: Segments
    features: np.ndarray
    may_be_entity: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each passage."""
        return np.array([len(tokens) for tokens in self.tokens])

    @classmethod
    def of(cls, passages: Sequence[str]) -> Candidates:
        """Tokenize passages into words, numbers and single symbols, and build their segments."""
        padding = [(*_describe(_PADDING), 0)] * _PADDING_TOKENS
        rows, tokens = list(padding), []
        for passage in passages:
            matches = list(_TOKEN.finditer(passage))
            ends = {match.end() for match in matches}
            feature_fn = (
                _describe
                if len(passage) <= _CACHED_CHARACTERS
                else _describe.__wrapped__
            )
            rows += [
                (*feature_fn(match[0]), match.start() in ends) for match in matches
            ] + padding
            tokens.append([match.span() for match in matches])

        lengths = np.array([len(passage_tokens) for passage_tokens in tokens])
        seq_ids = segment_ids(lengths)
        starts = concat_ranges(0, lengths)
        first = (
            sizes_to_offsets(lengths + _PADDING_TOKENS)[seq_ids]
            + _PADDING_TOKENS
            + starts
        )
        parts = zip(*_grow_segments(np.array(rows, np.uint64).T, first))
        indices, sizes, features, may_be_entity = map(np.concatenate, parts)
        return cls(
            tokens,
            Segments(seq_ids[indices], starts[indices], sizes),
            features,
            may_be_entity,
        )


def _grow_segments(
    token_features: np.ndarray, first: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (indices into ``first``, sizes, features, entity mask) for each segment length."""
    word, shape, token_type, is_cue, digits, luhn, shifted_luhn, adjacent = (
        token_features
    )
    latest_cue_idx = np.maximum.accumulate(np.where(is_cue, np.arange(len(word)), 0))
    cue_idx = latest_cue_idx[first - 1]
    cue = word[cue_idx]
    prev_cue = word[latest_cue_idx[cue_idx - 1]]
    is_valid_start = (
        token_type[first]
        & (_WORD_TYPE_MASK | _token_type_bit("+") | _token_type_bit("("))
        > 0
    )
    left_context = _combine_hashes(
        shape[first - 1], adjacent[first], adjacent[first - 1] & adjacent[first]
    )

    pattern, type_mask, digit_count, space_count = np.zeros((4, len(first)), np.uint64)
    checksum = np.zeros((2, len(first)), np.uint64)
    for size in range(1, MAX_ENTITY_TOKENS + 1):
        last = np.minimum(first + size - 1, len(word) - 1 - _PADDING_TOKENS)
        has_space = (1 - adjacent[last]) * (size > 1)
        pattern = _combine_hashes(pattern, has_space, shape[last])
        type_mask = type_mask | token_type[last]
        digit_count = digit_count + digits[last]
        space_count = space_count + has_space
        is_valid_end = (token_type[last] & _WORD_TYPE_MASK > 0) & (
            last == first + size - 1
        )
        may_be_entity = (
            is_valid_start & is_valid_end & (type_mask & _token_type_bit(_PADDING) == 0)
        )

        # The Luhn sum is computed from the right, so track it for both even and odd digit counts.
        checksum = np.where(digits[last] % 2, checksum[::-1], checksum)
        checksum = checksum + np.stack([luhn[last], shifted_luhn[last]])
        number_shape = _combine_hashes(
            np.minimum(digit_count, 24), type_mask & _WORD_TYPE_MASK
        )
        right_context = _combine_hashes(
            shape[last + 1], adjacent[last + 1], adjacent[last + 1] & adjacent[last + 2]
        )
        boundaries = _combine_hashes(
            adjacent[first], adjacent[last + 1] & adjacent[last + 2]
        )
        features = (
            (pattern,),
            (pattern, boundaries),
            (type_mask,),
            (space_count,),
            (np.full_like(type_mask, size),),
            (type_mask & _WORD_TYPE_MASK, space_count),
            (np.minimum(digit_count, 24),),
            (type_mask, shape[first], shape[last]),
            (number_shape, (checksum[0] % 10 == 0) & (digit_count >= 12)),
            (number_shape, cue),
            (type_mask, cue),
            (cue,),
            (np.zeros_like(cue),),
            (cue, prev_cue),
            (word[first],),
            (left_context, token_type[first]),
            (right_context, token_type[last]),
        )
        indices = np.flatnonzero(may_be_entity | (size == 1))
        hashes = [
            _combine_hashes(*(part[indices] for part in parts)) + i
            for i, parts in enumerate(features)
        ]
        yield indices, np.full(len(indices), size), np.column_stack(
            hashes
        ), may_be_entity[indices]


def _combine_hashes(*columns: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined = combined * GOLDEN_RATIO_64 + column
    return mix64(combined)


def _token_type_bit(token_type: str) -> int:
    return 1 << _TOKEN_TYPES.index(token_type)


@lru_cache(maxsize=1 << 16)
def _describe(token: str) -> tuple[int, ...]:
    """Return a token's word hash, shape hash, type bit, cue flag, digit count and Luhn sums."""
    digits = extract_digits(token)
    word = token.lower()
    if word in _SPELLED_PUNCTUATION:
        token_type = shape = word
    elif digits == token:
        token_type = "9"
        shape = f"9 {min(len(token), 20)}"
        word = shape + token[0]
    elif digits or len(token) >= 16 and not (token[1:].islower() or token.isupper()):
        is_hex = re.fullmatch("[0-9a-f]+", word) is not None
        token_type = "mixed"
        shape = f"mixed {is_hex} {token.isupper()} {min(len(token).bit_length(), 6)}"
        word = re.sub("[0-9]", "9", token[:4])
    elif token[0].isalpha():
        token_type = shape = (
            "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        )
        word = word.rpartition("_")[2]
    else:
        token_type = token if token in _TOKEN_TYPES else "other"
        shape = token[0]
    is_cue = (
        token_type in ("9", "a", "A", "Aa", "mixed", _PADDING)
        and word not in _LINKING_WORDS
    )
    hashes = crc32(word.encode()), crc32(shape.encode())
    return (
        *hashes,
        _token_type_bit(token_type),
        is_cue,
        len(digits),
        luhn_sum(digits),
        luhn_sum(digits + "0"),
    )
