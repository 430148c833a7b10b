"""Tests for SimHash grouping against an all-pairs comparison. All texts are synthetic."""

from collections.abc import Iterable

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from intakehouse.llm import simhash
from intakehouse.llm.hamming_trie import find_spanning_edges
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    generate_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import to_multiset, get_final_plan, create_df


def compute_reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    majority_bits = [
        bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    ]
    return signed(sum(1 << bit for bit in majority_bits))


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    unsigned = np.array(fingerprints).view(np.uint64)
    index_pairs = np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    )
    return [(fingerprints[i], fingerprints[j]) for i, j in index_pairs]


def find_connected_components(
    nodes: list[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


@pytest.mark.parametrize(
    ("distance", "pair_rows"), [(0, 1_000), (3, 1_000), (3, 60), (5, 1_000)]
)
def test_trie_join_yields_same_components_as_all_pairs_comparison(
    spark, rng, distance, pair_rows
):
    def flip_random_bits(centre: int, bit_positions: range) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(0, distance + 2))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    sparse_clusters = [
        flip_random_bits(centre, range(64)) for centre in centres for _ in range(4)
    ]
    dense_cluster = [flip_random_bits(centres[2], range(64)) for _ in range(300)]
    fingerprints = sorted(set(map(signed, sparse_clusters + dense_cluster)))

    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = to_multiset(find_spanning_edges(fingerprints_df, distance, pair_rows))
    assert pair_rows < len(fingerprints) or edges.total() < (distance + 1) * len(
        fingerprints
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_edge_case_documents_and_keeps_one_per_group(spark, rng):
    original = generate_text(rng, 600)
    variants = [
        original.replace("ka", "KA"),
        *(f"{original} {generate_text(rng, 3)}" for _ in range(30)),
    ]
    docs = [
        *generate_edge_case_docs(rng),
        (None, original, None),
        (50, "a b", None),
        (51, "A\nb ", None),
    ]
    docs += [(doc_id, text, None) for doc_id, text in enumerate(variants)]
    fingerprints = [compute_reference_simhash(text) for _, text, _ in docs]
    groups = find_connected_components(fingerprints, find_close_pairs(fingerprints, 3))
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(group: frozenset) -> int | None:
        doc_ids = (
            doc[0]
            for doc, fingerprint in zip(docs, fingerprints)
            if fingerprint in group and doc[0] is not None
        )
        return min(doc_ids, default=None)

    docs_df = create_documents_df(spark, docs)
    assert to_multiset(simhash.near_duplicate_groups(docs_df)) == to_multiset(
        (doc[0], fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc, fingerprint in zip(docs, fingerprints)
    )
    deduplicated_rows = to_multiset(simhash.drop_near_duplicates(docs_df))
    assert deduplicated_rows <= to_multiset(docs_df)
    assert to_multiset(
        (row[0], groups[compute_reference_simhash(row[1])])
        for row in deduplicated_rows.elements()
    ) == to_multiset((get_min_doc_id(group), group) for group in set(groups.values()))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_texts_are_shuffled_once(spark, rng):
    plan = get_final_plan(
        simhash.drop_near_duplicates(
            create_documents_df(spark, generate_edge_case_docs(rng, long_words=9))
        )
    )
    text_subplan = plan[: plan.index("RoundRobinPartitioning")]
    assert text_subplan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
