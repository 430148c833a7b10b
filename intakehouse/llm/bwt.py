"""Find duplicate windows in a block of text using its Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths come from the breadth-first interval expansion of Beller, Gog,
Ohlebusch and Schnattinger (2013). It finds them in increasing order, so it can stop at the window
length. Wider symbols, such as word ids, can be used instead of bytes throughout.
"""

import numpy as np

from intakehouse.llm.batches import find_run_starts, expand_group_indices


def compute_window_classes(text: np.ndarray, window_length: int) -> np.ndarray:
    """Return a class id per position. Ids are equal exactly when the windows starting there are.

    The text is treated as cyclic, so the last windows wrap around to the start.
    """
    suffix_array = sort_suffixes(text, window_length)
    classes = np.empty(len(text), np.int64)
    classes[suffix_array] = (
        np.cumsum(
            compute_lcp_array(text[suffix_array - 1], window_length) < window_length
        )
        - 1
    )
    return classes


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array by prefix doubling, sorted on at least ``depth`` bytes.

    Backward extension only needs suffixes sorted up to the length of the strings it matches.
    """
    index_bits = len(text).bit_length()
    indices = np.arange(len(text), dtype=np.uint64)
    rank = text.astype(np.uint64)
    num_ranks = int(text.max(initial=255)) + 1
    prefix_length = 1
    while True:
        rank = rank * np.uint64(num_ranks) + np.roll(rank, -prefix_length)
        num_ranks = num_ranks**2
        prefix_length = 2 * prefix_length
        if prefix_length < depth and num_ranks**2 << index_bits <= 1 << 64:
            continue
        if num_ranks << index_bits <= 1 << 64:
            # Sorting with the index packed into the low bits is several times faster than argsort.
            order = (
                np.sort(rank << index_bits | indices) & ((1 << index_bits) - 1)
            ).view(np.int64)
        else:
            order = np.argsort(rank)
        sorted_rank = rank[order]
        dense_rank = np.cumsum(
            np.append(False, sorted_rank[1:] != sorted_rank[:-1]), dtype=np.uint64
        )
        num_ranks = int(dense_rank[-1]) + 1
        if prefix_length >= depth or num_ranks == len(text):
            return order
        rank[order] = dense_rank


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level ``n`` contains intervals of suffixes with a common prefix of ``n`` bytes. Each is extended
    backwards by every BWT symbol within it. If an extension ends at a boundary whose LCP is unset,
    that LCP is ``n``, and only those extensions proceed to the next level.
    """
    size = len(bwt)
    starts = find_run_starts(bwt)
    stops = np.append(starts[1:], size)
    run_by_position, _ = expand_group_indices(stops - starts)
    lf_shift, prev_run, next_run = _link_runs(bwt[starts], starts, stops)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    left, right = np.array([0]), np.array([size])
    for level in range(max_lcp):
        first_run = run_by_position[left]
        last_run = run_by_position[right - 1]
        interval, offset = expand_group_indices(last_run - first_run + 1)
        run = first_run[interval] + offset
        # A symbol's extension spans from its first run in the interval to its last.
        left_indices = np.flatnonzero(prev_run[run] < run - offset)
        right_indices = np.flatnonzero(next_run[run] > last_run[interval])
        left_runs = run[left_indices]
        right_runs = run[right_indices]
        left = np.sort(
            np.maximum(starts[left_runs], left[interval[left_indices]])
            + lf_shift[left_runs]
        )
        right = np.sort(
            np.minimum(stops[right_runs], right[interval[right_indices]])
            + lf_shift[right_runs]
        )
        is_unset = lcp[right] == max_lcp
        left, right = left[is_unset], right[is_unset]
        if not len(left):
            break
        lcp[right] = level
    return lcp[:size]


def _link_runs(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    """Return each run's LF-mapping shift and the previous and next runs of the same symbol."""
    order = np.argsort(symbols, kind="stable")
    lf_shift = np.empty(len(order), np.int32)
    lf_shift[order] = np.cumsum((stops - starts)[order]) - stops[order]
    is_same_symbol = symbols[order[1:]] == symbols[order[:-1]]
    predecessors = order[:-1][is_same_symbol]
    successors = order[1:][is_same_symbol]
    prev_run, next_run = (
        np.full(len(order), sentinel, np.int32) for sentinel in (-1, len(order))
    )
    prev_run[successors], next_run[predecessors] = predecessors, successors
    return [lf_shift, prev_run, next_run]
