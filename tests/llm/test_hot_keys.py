"""Tests that salting spreads hot keys over tasks without changing results. Texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from intakehouse.llm import (
    hot_keys,
    language_model,
    line_frequency,
    mixing,
    repeated_spans,
    simhash,
    wrappers,
)
from intakehouse.operators.joins import lookup
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import to_multiset


@pytest.mark.parametrize("hot", ["100", "NULL"])
def test_salts_only_the_hot_key(spark, monkeypatch, as_on_a_cluster, hot):
    monkeypatch.setattr(hot_keys, "ROWS_PER_REPLICA", 100)
    skewed_df = spark.range(0, 3000, numPartitions=10).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 99) AS k"
    )
    lookup_df = spark.range(90).selectExpr(f"if(id = 0, {hot}, id) AS k", "id AS value")
    salted_df, replicated_df, join_keys = hot_keys.salt_hot_keys(
        skewed_df, lookup_df, ["k"]
    )
    key_counts = Counter(salted_df.select(join_keys).collect())
    assert (key_counts.total(), max(key_counts.values()), replicated_df.count()) == (
        3000,
        100,
        89 + 10,
    )
    assert to_multiset(
        hot_keys.salted_lookup(skewed_df, lookup_df, ["k"])
    ) == to_multiset(lookup(skewed_df, lookup_df, ["k"]))


def test_salts_largest_keys_and_preserves_rows_when_over_hot_key_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_REPLICA", 2)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 12)
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 99) AS k")
    lookup_df = spark.range(99).selectExpr("CAST(id AS int) AS k")
    assert hot_keys.salt_hot_keys(skewed_df, lookup_df, ["k"])[1].count() == 98 + 4
    assert to_multiset(
        hot_keys.salted_lookup(skewed_df, lookup_df, ["k"], "inner")
    ) == to_multiset(skewed_df)


def score_without_broadcast(docs: DataFrame) -> DataFrame:
    model = language_model.train(docs, shard_text_bytes=5_000)
    return language_model.score_documents(docs, model, max_broadcast_bytes=0)


def extract_from_pages(docs: DataFrame) -> DataFrame:
    html_expr = "'<nav>Home</nav><article><p>' || text || '</p></article>' AS html"
    return wrappers.extract_main_text(
        docs.selectExpr("doc_id AS page_id", "source AS url", html_expr)
    )


@pytest.mark.parametrize(
    "operator",
    [
        line_frequency.judge_documents,
        simhash.near_duplicate_groups,
        repeated_spans.remove_repeats,
        mixing.mix_sources,
        score_without_broadcast,
        extract_from_pages,
    ],
)
def test_salting_does_not_change_results(spark, rng, monkeypatch, operator):
    duplicate_text = generate_text(rng, 100)
    texts = [
        f"Welcome!\n{generate_text(rng, 100) if n % 3 else duplicate_text}"
        for n in range(45)
    ] + [None]
    docs = create_documents_df(
        spark, [(n, text, "web" if n % 4 else None) for n, text in enumerate(texts)]
    )
    unsalted_rows = sorted(operator(docs).toJSON().collect())
    monkeypatch.setattr(hot_keys, "ROWS_PER_REPLICA", 2)
    assert unsalted_rows and sorted(operator(docs).toJSON().collect()) == unsalted_rows
