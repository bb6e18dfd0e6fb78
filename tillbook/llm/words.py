"""Vectorized word tokenization and hashing, without a Python loop over the words."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed 64-bit bijection with pseudorandom output."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window. Cost is independent of ``window_size``."""
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return hashes[:0]
    powers = _hash_base_powers(len(hashes))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return _normalize_hash_offsets(
        prefix_sums[window_size:] - prefix_sums[:num_windows],
        slice(num_windows),
        powers,
    )


def is_visible(character: str) -> bool:
    """Return True for non-whitespace characters, to split words on whitespace only."""
    return not character.isspace()


def is_alphanumeric(character: str) -> bool:
    """Return True for Unicode letters, marks and numbers, to split words on punctuation too."""
    return unicodedata.category(character)[0] in "LMN"


class WordBatch(NamedTuple):
    """Word hashes and offsets for a batch of texts. Text ``n`` is at ``bounds[n]:bounds[n + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> Iterator[slice]:
        return (slice(*span) for span in pairwise(self.bounds.tolist()))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class CodePointBatch:
    """The concatenated code points of one or more texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.points = np.frombuffer(encoded, "<u4").astype(np.intp)
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._present = np.flatnonzero(np.bincount(self.points))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup = np.zeros(self._present[-1] + 1, dtype)
        lookup[self._present] = [
            func(chr(code_point)) for code_point in self._present.tolist()
        ]
        return lookup[self.points]

    def words(self, is_word_char: Callable[[str], bool]) -> WordBatch:
        """Tokenize into maximal runs matching ``is_word_char``. Hashes are case-insensitive."""
        values = self.map(
            lambda c: ord(c.lower()[0]) + 1 if is_word_char(c) else 0, np.uint64
        )
        word_boundaries = np.flatnonzero(np.diff(values != 0, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        powers = _hash_base_powers(len(values))
        values *= powers
        hashes = mix64(
            _normalize_hash_offsets(np.add.reduceat(values, starts), starts, powers)
        )
        bounds = np.searchsorted(starts, self.bounds)
        text_offsets = np.repeat(self.bounds[:-1], np.diff(bounds))
        return WordBatch(hashes, starts - text_offsets, ends - text_offsets, bounds)


def _hash_base_powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, GOLDEN_RATIO_64))


def _normalize_hash_offsets(
    sums: np.ndarray, starts: np.ndarray | slice, powers: np.ndarray
) -> np.ndarray:
    """Make sums of ``value * power`` position-independent by rebasing each to the first power."""
    return sums * powers[::-1][starts] * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
