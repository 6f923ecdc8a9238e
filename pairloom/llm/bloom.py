"""A log-frequency Bloom filter (Talbot and Osborne, *Smoothed Bloom Filter Language Models*, 2007).

A key with count ``c`` has level ``1 + floor(log2 c)`` and is inserted once for each level up to its own.
A lookup probes successive levels until the first miss. Levels are never underestimated, and overestimating
by ``d`` requires ``d`` consecutive false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from pairloom.llm.words import GOLDEN_GAMMA, mix64

# All bits of an entry are in the same 64-bit cell, so each probe needs only one memory access.
_BITS_SET_PER_ENTRY = 5
_MAX_LEVEL = 63

# Estimated count per level: 0 for level 0, otherwise the geometric mean of the level's minimum and maximum counts.
LEVEL_COUNTS = np.sqrt(
    [0.0]
    + [2.0 ** (level - 1) * (2.0**level - 1) for level in range(1, _MAX_LEVEL + 1)]
)


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter sized for ``counts`` and return its cells. 12 bits per entry give about 1% false positives."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_entry // 64 + 1, np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level] + GOLDEN_GAMMA
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_cells_and_masks(keys, np.uint64(len(cells))))
    return cells


def probe_levels(
    filters: Sequence[np.ndarray], keys: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. ``keys[offsets[i]:offsets[i + 1]]`` are probed in ``filters[i]``."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    filter_sizes = np.array([len(cells) for cells in filters], np.uint64)
    for level in range(1, _MAX_LEVEL + 1):
        keys = keys + GOLDEN_GAMMA
        active_offsets = np.searchsorted(active_indices, offsets)
        cell_indices, masks = _cells_and_masks(
            keys, np.repeat(filter_sizes, np.diff(active_offsets))
        )
        filter_ranges = zip(filters, pairwise(active_offsets.tolist()))
        cell_values = np.concatenate(
            [
                cells[cell_indices[start:end]]
                for cells, (start, end) in filter_ranges
                if start < end
            ]
        )
        is_present = cell_values & masks == masks
        keys = keys[is_present]
        active_indices = active_indices[is_present]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _cells_and_masks(
    entries: np.ndarray, cell_count: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each entry."""
    hashes = mix64(entries)
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * cell_count >> np.uint64(32)).view(
        np.int64
    ), masks
