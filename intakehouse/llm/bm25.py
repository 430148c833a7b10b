"""A BM25 inverted index with block-max WAND search (Ding and Suel, SIGIR 2011).

Scores are normalized by each document's score against itself, so one threshold works for documents
of any length. The cursors of many queries advance in lockstep, which keeps the search vectorized.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from intakehouse.llm.batches import find_run_starts, expand_group_indices

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 16
# Tolerance on upper bounds, so that rounding errors cannot prune a document at the threshold.
_SCORE_TOLERANCE = 1e-6


class InvertedIndex(NamedTuple):
    """Concatenated posting lists, each terminated by a sentinel with document id ``size``.

    Attributes:
        size: The number of documents.
        terms: The sorted term hashes.
        term_max: The maximum impact in each term's posting list.
        postings: Ascending keys ``term_id * (size + 1) + doc_id``.
        impacts: Each posting's contribution to its document's score.
        block_last: The key of the last posting in each block.
        block_max: The maximum impact in each block.
    """

    size: int
    terms: np.ndarray
    term_max: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    block_last: np.ndarray
    block_max: np.ndarray


def build_index(
    documents: Sequence[np.ndarray], block_size: int = BLOCK_POSTINGS
) -> InvertedIndex:
    """Index one or more documents, each a non-empty array of term hashes."""
    num_docs = len(documents)
    doc_lengths = np.array([len(document) for document in documents])
    terms, term_ids = np.unique(np.concatenate(documents), return_inverse=True)
    keys, term_freqs = np.unique(
        term_ids * (num_docs + 1) + expand_group_indices(doc_lengths)[0],
        return_counts=True,
    )
    term_ids, doc_ids = np.divmod(keys, num_docs + 1)
    doc_freqs = np.bincount(term_ids)
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norms = K1 * (1 - B + B * doc_lengths / doc_lengths.mean())
    impacts = (
        idf[term_ids] * term_freqs * (K1 + 1) / (term_freqs + length_norms[doc_ids])
    )
    impacts /= np.bincount(doc_ids, impacts)[doc_ids]

    list_ends = np.cumsum(doc_freqs)
    keys = np.insert(keys, list_ends, np.arange(len(terms)) * (num_docs + 1) + num_docs)
    impacts = np.insert(impacts, list_ends, 0.0)
    _, offsets = expand_group_indices(doc_freqs + 1)
    block_starts = np.flatnonzero(offsets % block_size == 0)
    return InvertedIndex(
        size=num_docs,
        terms=terms,
        term_max=np.maximum.reduceat(impacts, np.flatnonzero(offsets == 0)),
        postings=keys,
        impacts=impacts,
        block_last=np.maximum.reduceat(keys, block_starts),
        block_max=np.maximum.reduceat(impacts, block_starts),
    )


def search(
    index: InvertedIndex, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    """Return every ``(query_id, doc_id, score)`` that scores at least the positive threshold.

    ``query_ids`` and ``term_ids`` are parallel arrays that list each query's terms as indices into
    ``index.terms``.
    """
    sentinel = index.size
    pairs = np.sort(query_ids * len(index.terms) + term_ids)
    query_ids, term_ids = np.divmod(pairs[find_run_starts(pairs)], len(index.terms))
    doc_ids = _seek(index, term_ids, 0)[1]
    hits = []
    while len(query_ids):
        order = np.argsort(query_ids * (sentinel + 1) + doc_ids, kind="stable")
        query_ids = query_ids[order]
        term_ids = term_ids[order]
        doc_ids = doc_ids[order]
        starts = find_run_starts(query_ids)
        groups, _ = expand_group_indices(np.diff(starts, append=len(query_ids)))

        # The pivot is the first document whose cumulative upper bound reaches the threshold.
        upper_bounds = np.cumsum(index.term_max[term_ids])
        upper_bounds -= (upper_bounds[starts] - index.term_max[term_ids[starts]])[
            groups
        ]
        pivots = np.minimum.reduceat(
            np.where(upper_bounds >= threshold - _SCORE_TOLERANCE, doc_ids, sentinel),
            starts,
        )
        is_leading = (doc_ids <= pivots[groups]) & (pivots[groups] < sentinel)
        lead_groups = groups[is_leading]
        lead_terms = term_ids[is_leading]

        # Score the pivot only if its block-max upper bound also reaches the threshold.
        base_keys = lead_terms * (sentinel + 1)
        blocks = np.searchsorted(index.block_last, base_keys + pivots[lead_groups])
        is_candidate = (
            np.bincount(lead_groups, index.block_max[blocks], len(starts))
            >= threshold - _SCORE_TOLERANCE
        )
        should_score = is_candidate[lead_groups]
        positions, found_docs = _seek(
            index, lead_terms[should_score], pivots[lead_groups[should_score]]
        )
        impacts = np.where(
            found_docs == pivots[lead_groups[should_score]],
            index.impacts[positions],
            0.0,
        )
        scores = np.bincount(lead_groups[should_score], impacts, len(starts))
        is_hit = scores >= threshold
        hits += zip(
            query_ids[starts[is_hit]].tolist(),
            pivots[is_hit].tolist(),
            scores[is_hit].tolist(),
        )

        # After a pruned pivot, nothing can qualify before the next block boundary or next cursor.
        skip_targets = np.minimum.reduceat(
            np.where(is_leading, sentinel, doc_ids), starts
        )
        np.minimum.at(
            skip_targets, lead_groups, index.block_last[blocks] - base_keys + 1
        )
        targets = np.where(is_candidate, pivots + 1, skip_targets)
        doc_ids[is_leading] = _seek(index, lead_terms, targets[lead_groups])[1]
        is_active = (doc_ids < sentinel) & (pivots[groups] < sentinel)
        query_ids = query_ids[is_active]
        term_ids = term_ids[is_active]
        doc_ids = doc_ids[is_active]
    return hits


def _seek(
    index: InvertedIndex, term_ids: np.ndarray, doc_ids: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and document id of each term's first posting at or after ``doc_ids``."""
    base_keys = term_ids * (index.size + 1)
    positions = np.searchsorted(index.postings, base_keys + doc_ids)
    return positions, index.postings[positions] - base_keys
