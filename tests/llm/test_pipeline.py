"""End-to-end tests for the corpus pipeline. The documents and the credential are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_edge_case_docs, generate_text
from tests.support import to_multiset, create_df


@pytest.fixture
def folder(spark, tmp_path):
    def write_inputs(docs: list, benchmark_texts: list) -> str:
        create_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_df(
            spark, "item_id bigint, text string", enumerate(benchmark_texts)
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_inputs


def test_applies_all_stages_and_preserves_clean_documents(spark, rng, folder):
    benchmark_text = generate_text(rng, 30)
    long_text = generate_text(rng, 3_000)
    text_before_secret = generate_text(rng, 50)
    clean_docs = [(doc_id, generate_text(rng, 60), "web") for doc_id in range(12)] + [
        (12, long_text, "web")
    ]
    boilerplate_docs = [
        (doc_id, f"Welcome!\n{text}", source) for doc_id, text, source in clean_docs
    ]
    dirty_docs = [
        (20, "spam and eggs " * 20, "web"),
        (21, f"{long_text} more", "web"),
        (22, f"{generate_text(rng, 40)}\n{benchmark_text}", "web"),
        (23, f"{text_before_secret} password=made-up-for-the-test", "web"),
    ]
    edge_case_docs = [
        (doc_id, text, "web") for doc_id, text, _ in generate_edge_case_docs(rng)
    ]

    result_df = corpus_pipeline.run(
        spark,
        folder(boilerplate_docs + dirty_docs + edge_case_docs, [benchmark_text, None]),
    )
    valid_edge_case_docs = {
        doc for doc in edge_case_docs if len((doc[1] or "").split()) >= 10
    }
    expected = [
        *clean_docs,
        *valid_edge_case_docs,
        (23, f"{text_before_secret} password=[SECRET]", "web"),
    ]
    assert to_multiset(
        result_df, "doc_id", "text", "source", "n_chars", "document", "epoch"
    ) == to_multiset((*doc, len(doc[1]), "own", 0) for doc in expected)


def test_stages_preserve_schema_of_empty_corpus(spark, folder):
    data_dir = folder([], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.isEmpty() for df in stage_outputs)
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
