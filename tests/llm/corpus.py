"""Synthetic test documents that cover the edge cases found in real corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """document text_hash key tie host line findings kept n_words fingerprint group found
    secrets redacted data start block draw budget weight epoch n_tokens notices licence score
    _rank _other_source _other_host""".split()

Doc = tuple[int | None, str | None, str | None]


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ßa", "né", "ru", "to", "Ve", "sh", "or", "un", "pa"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_edge_case_docs(rng: random.Random, long_words: int = 70_000) -> list[Doc]:
    """Generate documents with nulls, empty and long texts, a duplicate row and a reused ID."""
    duplicate_doc = (9_006, generate_text(rng, 90), "odd")
    return [
        (None, None, None),
        (None, generate_text(rng, 90), "odd"),
        (9_001, None, "odd"),
        (9_002, "", None),
        (9_003, " \t\r\n\x0b\x0c ", "odd"),
        (9_004, "ÉTÉ 😀 \x00 A b\x1c", "odd"),
        (9_005, generate_text(rng, long_words), None),
        duplicate_doc,
        duplicate_doc,
        (9_006, generate_text(rng, 90), "odd"),
        (2**40, "x" * 40_000, "odd"),
    ]


def create_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes all ``CONFLICTING_COLUMNS``."""
    df = create_df(
        spark, "doc_id bigint, text string, source string", docs
    ).repartition(3)
    return df.withColumns(
        {
            "n_chars": F.length("text"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own")),
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
