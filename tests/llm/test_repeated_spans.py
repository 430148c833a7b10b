"""Tests for substring deduplication against brute-force window counts. All texts are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from intakehouse.llm import bwt, queries
from intakehouse.llm.repeated_spans import remove_repeats
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import to_multiset, connect_duckdb


def compute_reference_spans(docs: list, min_bytes: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in docs]
    counts = Counter(
        hash(data[i : i + min_bytes])
        for _, data in encoded_docs
        for i in window_offsets(data, min_bytes)
    )
    rows = []
    for doc_id, data in encoded_docs:
        keep_mask = np.ones(len(data), bool)
        for i in window_offsets(data, min_bytes):
            if counts[hash(data[i : i + min_bytes])] > 1:
                keep_mask[i : i + min_bytes] = False
        num_removed_spans = sum(
            not is_kept for is_kept, _ in groupby(keep_mask.tolist())
        )
        rows.append(
            (
                doc_id,
                len(data),
                num_removed_spans,
                bytes(compress(data, keep_mask.tolist())),
            )
        )
    return to_multiset(rows)


def window_offsets(data: bytes, window_size: int) -> range:
    return range(len(data) - window_size + 1)


def run_span_removal(spark, docs: list, *args: int) -> Counter:
    result_df = remove_repeats(create_documents_df(spark, docs), *args)
    return to_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    )


def compute_reference_passages(docs: list, min_words: int) -> Counter:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    counts = Counter(ngram for _, text, _ in docs for ngram in get_ngrams(text))
    rows = []
    for doc_id, text, _ in docs:
        tokens = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        keep_mask = np.ones(len(tokens), bool)
        for i, ngram in enumerate(get_ngrams(text)):
            if counts[ngram] > 1:
                keep_mask[i : i + min_words] = False
        num_removed_passages = sum(
            not is_kept for is_kept, _ in groupby(keep_mask.tolist())
        )
        rows.append(
            (
                doc_id,
                num_removed_passages,
                "".join(compress(tokens, keep_mask.tolist())),
            )
        )
    return to_multiset(rows)


def run_passage_removal(spark, docs: list, min_words: int, **kwargs: int) -> Counter:
    result_df = remove_repeats(
        create_documents_df(spark, docs), min_words=min_words, **kwargs
    )
    return to_multiset(
        result_df.selectExpr("doc_id", "size(passages)", "without_passages")
    )


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60), st.integers(1, 20)
)
def test_lcp_array_matches_reference_up_to_threshold(values, threshold):
    text = np.array(values, np.uint8)
    suffix_array = bwt.sort_suffixes(text, threshold)
    windows = [(values * (threshold + 1))[i : i + threshold] for i in suffix_array]
    assert windows == sorted(windows)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(windows, windows[1:]))]
    assert bwt.compute_lcp_array(text[suffix_array - 1], threshold).tolist() == expected


def test_span_removal_handles_edge_cases_and_boundary_lengths(spark, rng):
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefg", k=size)) for size in (400, 399)
    )
    passage = generate_text(rng, 9_000)
    periodic_text = "0123456789" * 41
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        periodic_text,
        ("uvwxyz" * 68)[3:],
    ]
    texts += [
        f"é{passage}è",
        generate_text(rng, 3_000) + f"©{passage}é",
        at_threshold[:200],
        at_threshold[200:],
    ]
    docs = [
        *generate_edge_case_docs(rng),
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
    ]
    assert run_span_removal(spark, docs) == compute_reference_spans(docs, 400)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_span_removal_handles_more_duplicates_than_fit_in_one_block(spark, rng):
    passage = generate_text(rng, 8)
    texts = [
        "".join(rng.choices("ab", k=9)) + passage + generate_text(rng, 5)
        for _ in range(200)
    ]
    docs = [(doc_id, text, None) for doc_id, text in enumerate(texts + texts[:1] * 100)]
    assert run_span_removal(spark, docs, 30, 500) == compute_reference_spans(docs, 30)


def test_span_removal_matches_reference_on_sample_corpus(spark, sample_dir):
    docs = (
        connect_duckdb(sample_dir)
        .sql("SELECT doc_id, text, source FROM documents")
        .fetchall()
    )
    assert run_span_removal(spark, docs) == compute_reference_spans(docs, 400)


def test_empty_input_returns_no_rows(spark):
    assert not run_span_removal(spark, [])
    assert not run_passage_removal(spark, [], 50)


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 256, 70_000]), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_window_classes_support_multibyte_symbols(values, window_size):
    classes = bwt.compute_window_classes(
        np.array(values, np.int32), window_size
    ).tolist()
    windows = [
        (values * (window_size + 1))[i : i + window_size] for i in range(len(values))
    ]
    assert list(map(classes.index, classes)) == list(map(windows.index, windows))


def test_summary_reports_fifty_word_passages_under_400_bytes(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{n}/{size}" for n in range(size)) for size in (50, 49)
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold} four",
        f"five {below_threshold}",
        f"six {below_threshold}",
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    passage_stats = [(1 + len(at_threshold), 1)] * 2 + [(0, 0)] * 2
    assert to_multiset(queries.repeat_removal(spark, str(tmp_path))) == to_multiset(
        (
            doc_id,
            len(text),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            *passage_stats[doc_id],
        )
        for doc_id, text in enumerate(texts)
    )


def test_passages_match_on_exact_words_ignoring_ascii_whitespace(spark, rng):
    passage, intra_doc_passage, short_passage, long_passage = (
        generate_text(rng, size) for size in (50, 60, 49, 40_000)
    )
    head, tail = (
        " ".join(half) for half in (passage.split()[:25], passage.split()[25:])
    )
    colliding_words = [
        word for word in map(str, range(2_000)) if crc32(word.encode()) % 256 == 0
    ]
    texts = [
        f"é {passage} è\n",
        " \t" + passage.replace(" ", "\r\n\x0b\x0c"),
        head,
        tail,
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", "\xa0", 1),
        passage.replace(" ", "\x1c", 1),
    ]
    texts += [
        f"{intra_doc_passage} and {intra_doc_passage}",
        long_passage,
        f"a {long_passage} b",
        *(f"{short_passage} {w}" for w in colliding_words),
    ]
    docs = [
        *generate_edge_case_docs(rng),
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
    ]
    assert len(colliding_words) > 1 and run_passage_removal(
        spark, docs, 50
    ) == compute_reference_passages(docs, 50)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_passage_removal_handles_more_duplicates_than_fit_in_one_block(spark, rng):
    passage = generate_text(rng, 12)
    texts = [
        " ".join([*rng.choices("ab", k=9), passage, generate_text(rng, 5)])
        for _ in range(200)
    ]
    docs = [(doc_id, text, None) for doc_id, text in enumerate(texts + texts[:1] * 100)]
    assert run_passage_removal(
        spark, docs, 12, block_bytes=500
    ) == compute_reference_passages(docs, 12)
