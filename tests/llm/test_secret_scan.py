"""Tests for secret detection and redaction. All credentials in this file are fake."""

import string
from hashlib import sha256

from intakehouse.llm import queries
from intakehouse.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import create_documents_df, generate_edge_case_docs
from tests.support import to_multiset, create_df

HEX = "0f" * 12
RANDOM = "q8Zr+1xVb/7KpW0dLs3Tn5Ym=="
ACCESS = "AKIA" + "X7" * 8
EXPECTED_FINDINGS = {
    f'😀 Token" = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    f"{HEX[1:]} {ACCESS[:-1]} passwd: short": [("random", HEX[1:])],
    f"id {ACCESS}.": [("access", ACCESS)],
    "secret: token: swallowed; API_KEY:abc.def": [("assign", "abc.def")],
    "toKen = notasciiletter, password\t= tabbed": [],
    f"use {RANDOM} here": [("random", RANDOM)],
    f"apikey={RANDOM}": [("assign", RANDOM)],
    f"sha256-{RANDOM} checksum: {RANDOM}": [],
    "123e4567-e89b-12d3-a456-426614174000 9E107D9D372BB6826BD81D3542A419D6": [],
    "getElementsByTagNameNS_v2 org/apache/spark/sql/Dataset 20240310T023000Z-0001": [],
    "XMLHttpRequestEventTarget Donaudampfschifffahrtsgesellschaft MAX_RECORDS_PER_BATCH": [],
}


def scan_texts(spark, texts) -> dict[str, list]:
    rows = find_secrets(
        create_documents_df(spark, ((0, text, None) for text in texts))
    ).collect()
    return {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in rows
    }


def test_detects_known_patterns_and_random_strings_but_ignores_digests_and_identifiers(
    spark,
):
    assert scan_texts(spark, EXPECTED_FINDINGS) == EXPECTED_FINDINGS


def test_detects_random_keys_of_unknown_format_with_high_recall(spark, rng):
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(500)]
    assert sum(map(bool, scan_texts(spark, keys).values())) >= 495


def test_redacts_all_secrets_and_preserves_clean_rows(spark, rng):
    clean_docs = generate_edge_case_docs(rng)
    docs_with_secrets = [(1, "é " * 100_000 + f"token={HEX} and {RANDOM}", None)]
    redacted_df = redact_secrets(
        create_documents_df(spark, clean_docs + docs_with_secrets)
    )
    expected = [(1, "é " * 100_000 + "token=[SECRET] and [SECRET]", None)]
    assert to_multiset(redacted_df) == to_multiset(
        create_documents_df(spark, clean_docs + expected)
    )
    assert set(to_multiset(find_secrets(redacted_df).selectExpr("size(secrets)"))) == {
        (0,)
    }
    assert find_secrets(create_documents_df(spark, [])).isEmpty()


def test_summary_sorts_spans_by_start_and_kind(spark, tmp_path):
    rows = [(1, f"😀 token={HEX} {RANDOM}"), (2, None)]
    create_df(spark, "doc_id bigint, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:2:32,hex:8:32"
    assert to_multiset(queries.secret_spans(spark, str(tmp_path))) == to_multiset(
        [
            (
                1,
                1,
                0,
                1,
                sha256(pattern_spans.encode()).hexdigest(),
                f"{pattern_spans},random:33:59",
                1,
            ),
            (2, 0, 0, 0, sha256().hexdigest(), "", 0),
        ]
    )


def test_assignment_span_starts_at_keyword_but_only_value_is_redacted(spark, tmp_path):
    docs_df = create_df(
        spark, "doc_id bigint, text string", [(1, f"{ACCESS} Secret' : '{HEX}'")]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "access:0:20,assign:21:56,hex:32:56"
    expected_summary = (1, 1, 1, 1, sha256(spans.encode()).hexdigest(), spans, 0)
    assert to_multiset(queries.secret_spans(spark, str(tmp_path))) == {
        expected_summary: 1
    }
    assert to_multiset(redact_secrets(docs_df), "text") == {
        ("[SECRET] Secret' : '[SECRET]'",): 1
    }
