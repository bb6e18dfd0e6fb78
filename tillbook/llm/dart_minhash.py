"""DartMinHash signatures for weighted sets (Christiani, 2020).

Each element defines a weight-by-rank plane. Hashing generates points ("darts") on it, with a
Poisson-distributed count per unit cell and the same positions for every set. A dart hits a set if
it falls below the weight of its element. Each dart is assigned to one signature coordinate, which
keeps the minimum-rank hit. Two sets then agree in a coordinate with probability equal to their
weighted Jaccard similarity, independently of the other coordinates.

Only the first ``k log k`` darts matter for ``k`` coordinates, so a set of size ``n`` costs
``O(k log k + n)`` rather than ``O(k * n)``.
"""

import math
from itertools import count

import numpy as np

from tillbook.llm.words import GOLDEN_RATIO_64, mix64

# Poisson(1) CDF scaled to uint64: a cell whose hash exceeds the first n values gets n darts.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(14)]) * 2.0**64
).astype("u8")
# A dart's low bits select its coordinate; the remaining bits give its rank within its cell.
_COORDINATE_BITS = 20
_NO_DART_SENTINEL = np.iinfo(np.uint64).max
_MAX_MATRIX_CELLS = 1 << 22


def hash_unit_strips(elements: np.ndarray) -> np.ndarray:
    """Expand a multiset into hashed unit-weight strips, one per occurrence of each element.

    The Jaccard similarity of two strip sets equals the weighted Jaccard of their multisets.
    """
    sorted_elements = np.sort(elements)
    occurrence_idx = np.arange(len(sorted_elements)) - np.searchsorted(
        sorted_elements, sorted_elements
    )
    return mix64(sorted_elements + occurrence_idx.astype(np.uint64) * GOLDEN_RATIO_64)


def compute_minhash_signature(strips: np.ndarray, num_hashes: int) -> np.ndarray:
    """Return the minimum dart rank per coordinate over ``strips``, which must be non-empty."""
    signature = np.full(num_hashes, _NO_DART_SENTINEL, np.uint64)
    rank_step = math.ceil(num_hashes * (math.log(num_hashes) + 1) / len(strips))
    for start in count(0, rank_step):
        cell_ranks = np.arange(start, start + rank_step, dtype=np.uint64)
        cell_hashes = mix64(strips[:, None] + cell_ranks * GOLDEN_RATIO_64).ravel()
        dart_counts = np.searchsorted(_POISSON_CDF, cell_hashes)
        cell_idx = np.repeat(np.arange(len(cell_hashes)), dart_counts)
        dart_idx = np.cumsum(dart_counts)[cell_idx] - np.arange(len(cell_idx))
        darts = mix64(
            cell_hashes[cell_idx] + dart_idx.astype(np.uint64) * GOLDEN_RATIO_64
        )
        coordinates = (
            darts & ((1 << _COORDINATE_BITS) - 1)
        ) * num_hashes >> _COORDINATE_BITS
        dart_ranks = (
            cell_ranks[cell_idx % rank_step] << (64 - _COORDINATE_BITS)
            | darts >> _COORDINATE_BITS
        )
        np.minimum.at(signature, coordinates.astype(np.intp), dart_ranks)
        if signature.max() < _NO_DART_SENTINEL:
            return signature


def compute_band_keys(strips: np.ndarray, bands: int, band_size: int) -> np.ndarray:
    """Return one LSH key per band of ``band_size`` coordinates, or no keys for an empty set."""
    if not len(strips):
        return np.empty(0, np.int64)
    salted = (
        compute_minhash_signature(strips, bands * band_size)
        + np.arange(bands * band_size, dtype="u8") * GOLDEN_RATIO_64
    )
    return mix64(salted).reshape(bands, band_size).sum(axis=1).view(np.int64)


def pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Return the exact Jaccard similarity matrix for a bounded number of non-empty strip sets."""
    sizes = np.array([len(strips) for strips in sets])
    strips = np.concatenate(sets)
    order = np.argsort(strips)
    strips, set_ids = strips[order], np.repeat(np.arange(len(sets)), sizes)[order]
    is_repeat = np.concatenate([[False], strips[1:] == strips[:-1]])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersection = np.zeros((len(sets), len(sets)))
    chunk_width = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, sizes)
    return intersection / (sizes[:, None] + sizes - intersection)
