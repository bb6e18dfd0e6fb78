"""Statistical tests of whether a token was drawn at random from its encoding's alphabet."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Alphabets used to encode keys, narrowest first.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Candidate minimum p-values for classifying a token as random. FDR control selects one of them.
P_VALUE_CUTOFFS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.25, 0.5)

_NUM_SIMULATED_TOKENS = 4000
# The distributions of the standardised statistics have converged by this token length.
_ASYMPTOTIC_LENGTH = 128


def infer_encoding(token: str) -> str:
    """Return the narrowest encoding that could have produced ``token``.

    Letter-only tokens are tested against base62: a long single-case key almost certainly contains
    a digit, whereas a long word never does.
    """
    if token.isalpha():
        return "base62"
    return next(
        name for name, alphabet in ALPHABETS.items() if not token.strip(alphabet)
    )


def chi_squared_statistic(
    symbols: np.ndarray, expected_probs: np.ndarray
) -> np.ndarray:
    """Return each row's standardised chi-squared statistic against ``expected_probs``."""
    (num_rows, length), num_categories = symbols.shape, len(expected_probs)
    flat_indices = (symbols + num_categories * np.arange(num_rows)[:, None]).ravel()
    observed = np.bincount(flat_indices, minlength=num_rows * num_categories).reshape(
        num_rows, num_categories
    )
    chi_squared = (
        (observed - length * expected_probs) ** 2 / (length * expected_probs)
    ).sum(axis=1)
    return (chi_squared - (num_categories - 1)) / math.sqrt(
        2 * max(num_categories - 1, 1)
    )


def runs_test_statistic(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return each row's standardised number of runs in either half of the alphabet."""
    num_pairs = symbols.shape[1] - 1
    transitions = np.diff(symbols >= alphabet_size // 2, axis=1).sum(axis=1)
    return (2 * transitions - num_pairs) / math.sqrt(num_pairs)


def serial_correlation(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return each row's standardised lag-1 autocorrelation."""
    z_scores = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return (z_scores[:, 1:] * z_scores[:, :-1]).sum(axis=1) / math.sqrt(
        symbols.shape[1] - 1
    )


class RandomnessTestBattery:
    """Combines the chi-squared, runs and serial correlation tests for an encoding into one p-value.

    Tokens are too short for the asymptotic distributions, and the tests are not independent, so the
    combined statistic is ranked against a Monte Carlo sample of random tokens of the same length.
    """

    def __init__(self, alphabet: str):
        self._size = len(alphabet)
        self._symbols = np.zeros(128, np.intp)
        self._symbols[list(alphabet.encode())] = np.arange(self._size)
        classes = [c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in alphabet]
        self._classes = np.unique(classes, return_inverse=True)[1]
        self._simulated: dict[int, np.ndarray] = {}

    def p_value(self, token: str) -> float:
        """Return the probability that a random token of this length is at least as extreme."""
        length = min(len(token), _ASYMPTOTIC_LENGTH)
        if length not in self._simulated:
            shape = _NUM_SIMULATED_TOKENS, length
            random_tokens = np.random.default_rng(length).integers(
                self._size, size=shape
            )
            self._simulated[length] = np.sort(self._pattern(random_tokens))
        symbols = self._symbols[np.frombuffer(token.encode(), np.uint8)]
        rank = bisect_left(self._simulated[length], self._pattern(symbols[None])[0])
        return 1 - rank / _NUM_SIMULATED_TOKENS

    def _pattern(self, symbols: np.ndarray) -> np.ndarray:
        symbol_chi2 = chi_squared_statistic(
            symbols, np.full(self._size, 1 / self._size)
        )
        # In short tokens, class counts (digits, capitals) are more informative than symbol counts.
        class_chi2 = chi_squared_statistic(
            self._classes[symbols], np.bincount(self._classes) / self._size
        )
        frequency_score = (
            np.maximum(symbol_chi2, 0) ** 2 + np.maximum(class_chi2, 0) ** 2
        )
        sequence_score = (
            runs_test_statistic(symbols, self._size) ** 2
            + serial_correlation(symbols, self._size) ** 2
        )
        return frequency_score + sequence_score


def select_fdr_cutoff(
    counts_by_cutoff: Sequence[int], false_discovery_rate: float
) -> float:
    """Return the lowest of ``P_VALUE_CUTOFFS`` that satisfies ``false_discovery_rate``.

    ``counts_by_cutoff`` counts the tokens with a p-value at or above each cutoff. Random tokens
    have uniform p-values while non-random ones cluster near zero, so the count at the highest
    cutoff estimates how many are random (Storey, 2002), and any excess at a lower cutoff is false
    positives. A missed key costs more than a false positive, so that count is raised by two
    standard errors.
    """
    estimated_random_count = (
        counts_by_cutoff[-1] + 2 * math.sqrt(counts_by_cutoff[-1]) + 2
    ) / (1 - P_VALUE_CUTOFFS[-1])
    return next(
        cutoff
        for cutoff, flagged_count in zip(P_VALUE_CUTOFFS, counts_by_cutoff)
        if estimated_random_count * (1 - cutoff)
        >= (1 - false_discovery_rate) * flagged_count
    )
