"""Tests for temperature-based source mixing. All documents are synthetic."""

from collections import Counter
from itertools import accumulate, groupby
from math import log

import pytest

from intakehouse.llm.mixing import MixConfig, mix_sources, compute_source_weights
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import to_multiset, get_final_plan, create_df

SIZES = {"web": 9_000, "books": 900, None: 100}


@pytest.fixture
def sized(spark):
    rows = (
        (0, None, *entry) for entry in (SIZES | {"empty": 0, "unknown": None}).items()
    )
    return create_df(spark, "doc_id bigint, text string, source string, size int", rows)


def test_selects_largest_exponent_that_meets_target_entropy(sized):
    rows = compute_source_weights(
        sized, MixConfig(target_entropy=0.8, max_epochs=99, tokens="size")
    ).collect()
    normalizer = sum(size ** rows[0].exponent for size in SIZES.values())
    expected = {
        source: size ** rows[0].exponent / normalizer for source, size in SIZES.items()
    }
    assert {row.source: row.weight for row in rows} == pytest.approx(expected)
    assert -sum(row.weight * log(row.weight) for row in rows) == pytest.approx(
        0.8 * log(3)
    )
    assert (
        compute_source_weights(sized, MixConfig(target_entropy=0.1, tokens="size"))
        .first()
        .exponent
        == 1
    )


def test_max_epochs_takes_precedence_over_entropy_and_token_targets(sized):
    rows = compute_source_weights(
        sized, MixConfig(target_entropy=1, max_epochs=3, tokens="size")
    ).collect()
    assert max(row.budget / row.source_tokens for row in rows) == 3
    with pytest.raises(ValueError, match="cannot give"):
        compute_source_weights(
            sized, MixConfig(max_epochs=3, total_tokens=30_001, tokens="size")
        )


def test_fills_each_source_token_budget_epoch_by_epoch(spark, rng):
    docs = generate_edge_case_docs(rng, long_words=20_000)
    docs += [
        (n, generate_text(rng, rng.randint(1, 40)), "big" if n % 9 else "small")
        for n in range(900)
    ]
    docs_df = create_documents_df(spark, docs)
    config = MixConfig(block_tokens=200)
    mixed_df = mix_sources(docs_df, config)
    sampled_rows = sorted(
        mixed_df.collect(), key=lambda row: (row.source or "", row.token_offset)
    )
    weights = {
        row.source: row for row in compute_source_weights(docs_df, config).collect()
    }
    assert {row.document for row in sampled_rows} == {"own"} and max(
        row.epoch for row in sampled_rows
    ) == 3

    for source, group in groupby(sampled_rows, key=lambda row: row.source):
        source_rows, eligible_docs = list(group), Counter(
            doc for doc in docs if doc[2] == source and split_words(doc[1])
        )
        token_counts = [len(split_words(row.text)) for row in source_rows]
        assert [row.token_offset for row in source_rows] == [
            0,
            *accumulate(token_counts),
        ][:-1]
        max_doc_tokens = max(len(split_words(text)) for _, text, _ in eligible_docs)
        assert abs(sum(token_counts) - weights[source].budget) <= max_doc_tokens / 2
        epochs = [
            [row[:3] for row in epoch_rows]
            for _, epoch_rows in groupby(source_rows, key=lambda r: r.epoch)
        ]
        assert all(Counter(epoch) == eligible_docs for epoch in epochs[:-1])
        assert Counter(epochs[-1]) <= eligible_docs
        assert source != "small" or epochs[0] != epochs[1]

    assert to_multiset(mix_sources(docs_df.repartition(7), config)) == to_multiset(
        sampled_rows
    )
    assert "Python" not in get_final_plan(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, [])).isEmpty()
