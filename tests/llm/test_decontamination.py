"""Tests for benchmark item retrieval and match verification. Items and documents are synthetic."""

from collections import Counter
from math import log

import numpy as np
import pytest

from intakehouse.llm import bm25, queries
from intakehouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tests.llm.corpus import create_documents_df, generate_edge_case_docs, generate_text
from tests.support import to_multiset, connect_duckdb, create_df

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_postings", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_block_max_wand_matches_exhaustive_scoring(rng, threshold, block_postings):
    def sample_terms(max_terms: int) -> list[int]:
        return rng.choices(
            range(300), [1 / (n + 1) for n in range(300)], k=rng.randint(1, max_terms)
        )

    entries = [sample_terms(25) for _ in range(120)]
    passages = [set(sample_terms(150)) for _ in range(60)]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)

    def compute_bm25(passage: set, entry: list) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            log(1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (term_freq * 2.2 / (term_freq + length_norm))
            for term, term_freq in Counter(entry).items()
            if term in passage
        )

    normalised_scores = {
        (query_id, entry_id): compute_bm25(passage, entry)
        / compute_bm25(set(entry), entry)
        for query_id, passage in enumerate(passages)
        for entry_id, entry in enumerate(entries)
    }
    index = bm25.build_index([np.array(entry) for entry in entries], block_postings)
    query_ids, query_terms = np.array(
        [(n, t) for n, p in enumerate(passages) for t in p if t in doc_freqs]
    ).T
    hits = bm25.search(
        index, query_ids, np.searchsorted(index.terms, query_terms), threshold
    )
    expected = {
        pair: score for pair, score in normalised_scores.items() if score >= threshold
    }
    assert len(hits) == len(expected) > 0
    assert {hit[:2]: hit[2] for hit in hits} == pytest.approx(expected)


def test_splits_items_at_answer_label_or_last_sentence(spark):
    expected_splits = {
        "Why? Think. Answer: So. Yes.": ("Why? Think.", " So. Yes."),
        "One. Two?\nThree. ": ("One. Two?\n", "Three. "),
        "No more than 1.5.": ("No more than 1.5.", ""),
        None: ("", ""),
    }
    items_df = split_items(
        create_df(spark, "item_id bigint, text string", enumerate(expected_splits))
    )
    assert to_multiset(items_df, "question", "answer") == to_multiset(
        expected_splits.values()
    )


@pytest.mark.parametrize(
    "index_text_bytes", [3_000, 1 << 20], ids=["in parts", "at once"]
)
def test_finds_leaks_regardless_of_position_and_formatting(
    spark, rng, index_text_bytes
):
    items = [
        (item_id, generate_text(rng, 25), generate_text(rng, 15))
        for item_id in range(5)
    ]
    items += [
        (None, generate_text(rng, 400), None),
        (6, None, None),
        (7, "too short", ""),
        items[0],
    ]
    (_, question, answer), words = items[0], " ".join(items[1][1:]).split()
    leaks = {
        f"{generate_text(rng, 70_000)} {question} {answer}": (0, 1.0, 1.0),
        "“"
        + ",\n".join(question.title().replace("Ss", "ß").split())
        + "”": (0, 1.0, 0.0),
        " ".join([*words[:10], "edited", *words[11:]]): (1, 0.96, 1.0),
        items[5][1]: (None, 1.0, None),
        **{
            f"{generate_text(rng, n)} {' '.join(items[2][1:])} x": (2, 1.0, 1.0)
            for n in range(0, 140, 9)
        },
    }
    non_matching_texts = [" ".join(sorted(words)), " ".join(words[:8]), "too short"]
    clean_docs = generate_edge_case_docs(rng) + [
        (-1, text, None) for text in non_matching_texts
    ]
    docs_df = create_documents_df(
        spark, clean_docs + [(n, text, None) for n, text in enumerate(leaks)] * 2
    )

    items_df = create_df(spark, ITEMS_SCHEMA, items)
    config = MatchConfig(index_text_bytes=index_text_bytes)
    leaks_df = find_leaks(docs_df, items_df, config).drop("score")
    assert to_multiset(leaks_df) == to_multiset(
        [(n, *leak) for n, leak in enumerate(leaks.values())] * 2
    )
    assert to_multiset(drop_contaminated(docs_df, items_df, config)) == to_multiset(
        create_documents_df(spark, clean_docs)
    )


def test_empty_documents_or_items_produce_no_leaks(spark, rng):
    docs_df = create_documents_df(spark, generate_edge_case_docs(rng, 9))
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, generate_text(rng, 20), "")])
    assert find_leaks(docs_df.limit(0), items_df).isEmpty()
    assert find_leaks(docs_df, items_df.limit(0)).isEmpty()
    assert to_multiset(drop_contaminated(docs_df, items_df.limit(0))) == to_multiset(
        docs_df
    )


def test_finds_verbatim_benchmark_items_in_sample_corpus(spark, sample_dir):
    exact_match_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    actual = to_multiset(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
    )
    expected = to_multiset(connect_duckdb(sample_dir).sql(exact_match_sql).fetchall())
    assert expected and expected <= actual and actual.total() <= 1.1 * expected.total()
