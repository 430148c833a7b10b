"""Tests comparing the Bloom filter language model with exact counts. All texts are synthetic."""

from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from intakehouse.llm import frequency_bloom, language_model, queries
from intakehouse.llm.language_model import score_documents, train
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    generate_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import to_multiset, connect_duckdb

END_TOKEN = ""


def compute_reference_scores(
    train_docs: list, docs: list, order: int, prior: float
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = (END_TOKEN, *split_words(lower_ascii(text)), END_TOKEN)
        return [
            [tokens[stop - n : stop] for n in range(1, min(order, stop) + 1)]
            for stop in range(2, len(tokens) + 1)
        ]

    counts = Counter(
        ngram
        for doc in train_docs
        for ngrams in extract_ngrams(doc[1])
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    denominator = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    rows = []
    for doc_id, text, *_ in docs:
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            prob = (counts[unigram] + 0.5) / denominator
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in counts)
            base_score = base_score + log10(prob)
            for ngram in higher_order_ngrams:
                prob = (counts[ngram] + prior * prob) / (counts[ngram[:-1]] + prior)
            score += log10(prob)
        rows.append((doc_id, n_tokens, n_known, base_score, score))
    return rows


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: (row[0] is None, *(v or 0 for v in row[:4]))
    )


def test_bloom_filter_errors_are_rare_overestimates():
    keys = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    counts = np.append(1 + 20_000 // np.arange(1, 20_001), np.zeros(20_000, int))
    cells = frequency_bloom.build_filter(keys[:20_000], counts[:20_000])
    estimates = frequency_bloom.estimate(
        cells, 0 * counts, np.full(len(keys), len(cells)), keys
    )
    assert (estimates >= counts / 1.25).all() and np.mean(
        estimates > counts * 1.25
    ) < 0.02


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_reference_with_and_without_broadcast(spark, rng, order):
    phrases = [generate_text(rng, 4) for _ in range(30)]
    docs = generate_edge_case_docs(rng) + [
        (n, " ".join(rng.choices(phrases, k=20)), None) for n in range(60)
    ]
    model = train(
        create_documents_df(spark, docs[:-20]), order, prior=5, shard_text_bytes=100_000
    )
    actual = sort_rows(
        score_documents(create_documents_df(spark, docs), model).collect()
    )
    expected = sort_rows(compute_reference_scores(docs[:-20], docs, order, 5))
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:4] == pytest.approx(expected_row[:4]) and row[4] == pytest.approx(
            expected_row[4], rel=0.15
        )
    shuffle_scores_df = score_documents(
        create_documents_df(spark, docs), model, max_broadcast_bytes=0
    )
    assert model.shard_count > 1 and to_multiset(shuffle_scores_df) == to_multiset(
        actual
    )


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    model = train(empty_df)
    for max_broadcast_bytes in (-1, 0):
        scores_df = score_documents(
            create_documents_df(spark, [(1, "a b", None)]), model, max_broadcast_bytes
        )
        assert to_multiset(scores_df) == to_multiset([(1, 3, 0, 0.0, 0.0)])
        assert score_documents(empty_df, model, max_broadcast_bytes).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_sample_docs(spark, sample_dir):
    docs = (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    train_docs = [doc for doc in docs if crc32(str(doc[0]).encode()) % 5 != 1]
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if not row.held_out} == {
        doc_id for doc_id, _ in train_docs
    }
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    expected = sort_rows(compute_reference_scores(train_docs, docs, 1, 1))
    for row, expected_row in zip(sorted(rows), expected, strict=True):
        assert (row.doc_id, row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected_row[:4]
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_token_encoding_is_compact_and_round_trips(rng):
    words = generate_text(rng, 1_000).split()
    batch = pa.record_batch(
        {"doc_id": [1], "text": [" ".join(rng.choices(words, k=50_000))]}
    )
    ((_, tokens, _),), (encoded,) = language_model._tokenize_chunks(
        [batch]
    ), language_model._encode_chunks([batch])
    assert (
        language_model._decode_tokens(encoded.to_pylist()[0]).tolist()
        == tokens.tolist()
    )
    assert encoded.nbytes < 3 * len(tokens)


def test_lookup_deduplicates_ngrams_across_chunks_and_returns_one_byte_each(
    monkeypatch,
):
    keys = np.arange(2, 202, 2, dtype=np.uint64)
    probed_keys = []
    original_estimate = frequency_bloom.estimate

    def estimate_spy(*args: np.ndarray) -> np.ndarray:
        probed_keys.extend(args[-1])
        return original_estimate(*args)

    monkeypatch.setattr(frequency_bloom, "estimate", estimate_spy)
    cells = frequency_bloom.build_filter(keys, np.full(100, 3))
    requests = pa.table(
        {"shard": [0] * 50, "keys": [keys.tobytes()] * 50, "chunk": range(50)}
    )
    shard = pa.table({"cells": [cells.tobytes()], "words": [b""]})
    (levels,) = set(
        language_model._serve_lookup_requests(requests, shard)["levels"].to_pylist()
    )
    assert probed_keys == keys.tolist() and len(levels) == 100 and min(levels) == 3


@pytest.mark.parametrize(("size", "highest"), [(0, 1), (1, 1), (999, 50), (999, 2**64)])
def test_unique_with_inverse_distinguishes_keys_by_low_bits(size, highest):
    keys = np.tile(np.random.default_rng(0).integers(0, highest, size, np.uint64), 2)
    unique_keys, inverse = language_model._unique_with_inverse(keys)
    assert (
        unique_keys.tolist() == sorted(set(keys.tolist()))
        and (unique_keys[inverse] == keys).all()
    )
