"""The log-frequency Bloom filter of Talbot and Osborne (2007), for 64-bit keys.

A count is quantised to a level on a logarithmic scale, and the key is inserted once for each level
up to its own. A lookup probes successive levels until the first miss, so it can only overestimate
the level, and each additional level of error is a hundred times less likely. All bits of an
insertion are in the same 64-bit cell, so a probe is a single memory access.
"""

from math import ceil

import numpy as np

from intakehouse.llm.batches import GOLDEN_GAMMA, mix64

# These settings give a false positive rate of about 1% per probe.
BITS_PER_INSERTION = 12
NUM_HASHES = 5
# Small enough for a batch's working arrays to fit in the CPU cache.
_MAX_BATCH_KEYS = 1 << 15

# The minimum count of each level: 0, 1, 2, 3, 4, 6, 8, 12, 18 and so on.
LEVEL_FLOORS = np.append(0, np.unique(np.ceil(1.5 ** np.arange(100))))
# The estimated count for each level: the geometric mean of its minimum and maximum counts.
LEVEL_COUNTS = np.sqrt(LEVEL_FLOORS * np.append(LEVEL_FLOORS[1:] - 1, LEVEL_FLOORS[-1]))

# Maps each 12-bit value to a bitmask with one bit set for each of its 6-bit halves.
_BIT_PAIRS = np.array(
    [1 << (n & 63) | 1 << (n >> 6) for n in range(1 << 12)], np.uint64
)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and counts, and return its cells."""
    levels = np.searchsorted(LEVEL_FLOORS, counts, "right") - 1
    cells = np.zeros(max(ceil(levels.sum() * BITS_PER_INSERTION / 64), 1), np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        reaches_level = levels >= level
        keys = keys[reaches_level]
        levels = levels[reaches_level]
        cell_idx, masks = _get_cell_and_mask(keys, level, np.uint64(len(cells)))
        np.bitwise_or.at(cells, cell_idx, masks)
    return cells


def estimate(
    cells: np.ndarray, first: np.ndarray, size: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate each key's count from its filter, which spans ``size`` cells at offset ``first``."""
    counts = np.empty(len(keys))
    for start in range(0, len(keys), _MAX_BATCH_KEYS):
        batch = slice(start, start + _MAX_BATCH_KEYS)
        counts[batch] = LEVEL_COUNTS[
            _lookup_levels(cells, first[batch], size[batch], keys[batch])
        ]
    return counts


def _lookup_levels(
    cells: np.ndarray, first: np.ndarray, size: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    size = size.astype(np.uint64)
    for level in range(1, len(LEVEL_FLOORS)):
        cell_idx, masks = _get_cell_and_mask(keys, level, size)
        hits = np.flatnonzero(cells[first + cell_idx] & masks == masks)
        if not len(hits):
            break
        active_idx = active_idx[hits]
        keys = keys[hits]
        first = first[hits]
        size = size[hits]
        levels[active_idx] = level
    return levels


def _get_cell_and_mask(
    keys: np.ndarray, level: int, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % (1 << 64)))
    mask_hashes = mix64(hashes)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(NUM_HASHES // 2):
        masks |= _BIT_PAIRS[(mask_hashes & 4095).view(np.int64)]
        mask_hashes >>= 12
    if NUM_HASHES % 2:
        masks |= np.uint64(1) << (mask_hashes & 63)
    return (hashes % size).view(np.int64), masks
