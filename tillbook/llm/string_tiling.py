"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from tillbook.llm.words import rolling_hashes

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start offsets in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Find non-overlapping matches between two arrays of token hashes, longest first.

    Matches may occur in any order and have at least ``min_match`` tokens. Ties in length are
    broken by the lowest pattern offset, then the lowest text offset.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(min(_INITIAL_SEARCH_LENGTH, len(pattern), len(text)), min_match)
    while True:
        matches = _find_maximal_matches(
            pattern, pattern_unmarked, text, text_unmarked, search_length
        )
        if not matches:
            if search_length == min_match or not pattern_unmarked.any():
                return tiles
            search_length = max(search_length // 2, min_match)
        for tile in sorted(matches, key=lambda match: (-match.length, match)):
            pattern_mask = pattern_unmarked[
                tile.in_pattern : tile.in_pattern + tile.length
            ]
            text_mask = text_unmarked[tile.in_text : tile.in_text + tile.length]
            if pattern_mask.all() and text_mask.all():
                pattern_mask[:] = text_mask[:] = False
                tiles.append(tile)
            elif (pattern_mask & text_mask).sum() >= search_length:
                # The unmarked part of this match may be longer than the next match, so rescan.
                break


def _find_maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    n: int,
) -> list[Tile]:
    """Find matches of at least ``n`` unmarked tokens that cannot be extended at either end."""
    pattern_starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_unmarked, n
    )
    text_starts, text_hashes = _hash_unmarked_windows(text, text_unmarked, n)
    order = np.argsort(text_hashes)
    low, high = (
        np.searchsorted(text_hashes, pattern_hashes, s, order)
        for s in ("left", "right")
    )
    matches = []
    for window in np.flatnonzero(high > low):
        p = int(pattern_starts[window])
        hits = text_starts[order[low[window] : high[window]]]
        if p and pattern_unmarked[p - 1]:
            extends_left = (
                (hits > 0)
                & text_unmarked[hits - 1]
                & (text[hits - 1] == pattern[p - 1])
            )
            hits = hits[~extends_left]
        for t in hits.tolist():
            max_length = min(len(pattern) - p, len(text) - t)
            p_span = slice(p, p + max_length)
            t_span = slice(t, t + max_length)
            is_match = (
                (pattern[p_span] == text[t_span])
                & pattern_unmarked[p_span]
                & text_unmarked[t_span]
            )
            if (
                length := max_length if is_match.all() else int(is_match.argmin())
            ) >= n:
                matches.append(Tile(p, t, length))
    return matches


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each ``n``-token window that overlaps no tile."""
    marked_counts = np.concatenate([[0], np.cumsum(~unmarked)])
    starts = np.flatnonzero(marked_counts[n:] == marked_counts[:-n])
    return starts, rolling_hashes(tokens, n)[starts]
