"""Vectorized hashing of words and word n-grams into 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from pairloom.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Words up to this many bytes use vectorized hashing in 8-byte blocks; longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs into fingerprints. ``second`` must already contain fingerprints."""
    return mix64(first.astype(np.uint64) * GOLDEN_GAMMA + second)


class Tokens(NamedTuple):
    """A ragged array of token fingerprints. The tokens of text ``i`` are ``keys[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def of(self, text_index: int) -> slice:
        """Return the slice of ``keys`` that holds the tokens of one text."""
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def per_text(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-token values by text, summing by default. A text without tokens gets 0."""
        totals = np.zeros(len(self.bounds) - 1)
        has_tokens = self.lengths > 0
        totals[has_tokens] = reducer.reduceat(
            values, self.bounds[:-1][has_tokens], dtype=np.float64
        )
        return totals

    def padded(self, key: np.uint64, before: int, after: np.ndarray | int) -> Tokens:
        """Pad the start and end of each text with copies of the token ``key``."""
        bounds = lengths_to_offsets(self.lengths + before + after)
        keys = np.full(bounds[-1], key, np.uint64)
        keys[
            np.arange(len(self.keys))
            + np.repeat(bounds[:-1] + before - self.bounds[:-1], self.lengths)
        ] = self.keys
        return Tokens(keys, bounds)

    def ngrams(self, n: int) -> Tokens:
        """Return the n-gram fingerprints of each text, in order. A text with fewer than ``n`` tokens has none."""
        num_windows = max(0, len(self.keys) - n + 1)
        keys = self.keys[:num_windows].copy()
        is_within_text = np.ones(len(self.keys), bool)
        lengths = self.lengths
        for offset in range(1, n):
            keys *= GOLDEN_GAMMA
            keys += self.keys[offset : offset + num_windows]
            is_within_text[self.bounds[1:][lengths >= offset] - offset] = False
        return Tokens(
            mix64(keys[is_within_text[:num_windows]]),
            lengths_to_offsets(np.maximum(lengths - n + 1, 0)),
        )

    def distinct(self) -> tuple[Tokens, np.ndarray]:
        """Return each text's distinct tokens in ascending order, and their counts within that text."""
        keys = self.keys.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            keys[start:end].sort()
        is_run_start = np.ones(len(keys) + 1, bool)
        is_run_start[1:-1] = keys[1:] != keys[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return Tokens(
            keys[run_starts[:-1]], np.searchsorted(run_starts, self.bounds)
        ), np.diff(run_starts)


def split_words(texts: Sequence[bytes], translation: bytes | None = None) -> Tokens:
    """Split each text on ASCII whitespace, like ``text.translate(translation).split()``, and hash the words."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation)
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    keys = combine(
        lengths, uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        keys[pending] = mix64(
            keys[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending.tolist():
        keys[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return Tokens(
        keys,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def make_lowercase_table(separators: bytes = b"") -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()
