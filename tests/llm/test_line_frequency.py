"""Tests for boilerplate line removal and document quality filtering. All texts are synthetic."""

import re
from collections import Counter

from intakehouse.llm import queries
from intakehouse.llm.line_frequency import (
    STATISTIC_COLUMNS,
    judge_documents,
    filter_documents,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import to_multiset, connect_duckdb, get_final_plan


def compute_reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    stats = (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
    )
    return (
        *stats,
        len(repeated_positions),
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


def test_statistics_match_reference_implementation(spark, rng):
    fragments = ["a ", "b ", "ab ", "\n", "\n", "<😀>\r", " "]
    texts = ("".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300))
    docs = generate_edge_case_docs(rng) + [
        (doc_id, text, str(doc_id)) for doc_id, text in enumerate(texts)
    ]
    result_df = judge_documents(create_documents_df(spark, docs))
    expected = (
        (
            doc_id,
            *compute_reference_statistics(text),
            not compute_reference_statistics(text)[-1],
        )
        for doc_id, text, _ in docs
    )
    assert to_multiset(
        result_df, "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept"
    ) == to_multiset(expected)
    assert "Python" not in get_final_plan(result_df)


def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(
    spark, rng
):
    footer = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 30)
    clean_docs = [(n, f"{generate_text(rng, 30)}\n---\n", None) for n in range(9)]
    boilerplate_docs = [
        (n, f"{text}\n{footer} ({n})!\n Page {n}", None) for n, text, _ in clean_docs
    ]
    low_content_docs = [
        (20 + n, f"PAGE\n{footer}\n{generate_text(rng, size)}", None)
        for n, size in enumerate((9, 13))
    ]
    other_host_docs = [
        (30 + n, f"{footer}\n{generate_text(rng, 3)}", "other") for n in range(10)
    ] * 2
    duplicate_docs = [(50 + n, duplicate_text, None) for n in range(30)]

    filtered_df = filter_documents(
        create_documents_df(
            spark,
            boilerplate_docs + low_content_docs + other_host_docs + duplicate_docs,
        )
    )
    assert to_multiset(filtered_df) == to_multiset(
        create_documents_df(spark, clean_docs + other_host_docs + duplicate_docs)
    )


def test_removes_frequent_line_regardless_of_host_size(spark, rng, as_on_a_cluster):
    footer = generate_text(rng, 8)
    quote = generate_text(rng, 8)
    texts = [
        generate_text(rng, 15) + (f"\n{quote}" if 5 <= n < 15 else "")
        for n in range(3_000)
    ]
    docs = [
        (n, f"{text}\n{footer}" if n < 11 else text, "web")
        for n, text in enumerate(texts)
    ]
    filtered_df = filter_documents(create_documents_df(spark, docs))
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(enumerate(texts))


def test_empty_input_returns_no_rows(spark):
    assert judge_documents(create_documents_df(spark, [])).isEmpty()


def test_line_quality_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(queries.LINE_QUALITY_SQL)
    result_df = queries.line_quality(spark, sample_dir)
    assert result_df.columns == expected.columns and to_multiset(
        result_df
    ) == to_multiset(expected.fetchall())
