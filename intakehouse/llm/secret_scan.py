"""Detect credentials in text using known patterns and a token efficiency heuristic.

A BPE vocabulary encodes natural language and code with long tokens. A random string has no frequent
substrings and splits into tokens of one or two characters, regardless of which service issued it.
The scan is a single pass over the texts, with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from intakehouse.llm.documents import pack, unpack, unpack_edited
from intakehouse.llm.vocabulary import broadcast_ranks, encode, load_encoding

PLACEHOLDER = "[SECRET]"

_KEYWORD = r"(?i:password|passwd|secret|token|api_?key)"
# Maps each kind to its pattern (group 1 captures the secret) and the minimum secret length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(_KEYWORD + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Known false positives: strings that have low token efficiency but are not secrets.
_DIGEST_OR_ID = re.compile(r"""(?ix)
      (0x)? ([0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96}
             | [0-9a-f]{128})                           # MD5, SHA-1 and SHA-2 digests
    | (md5|sha1|sha256|sha384|sha512)-.+                # integrity attributes
    | (.*[/_-])? [0-9a-f]{8} (-[0-9a-f]{4}){3} -[0-9a-f]{12} (/.*)?     # UUIDs
    | (?-i: [0-7][0-9A-HJKMNP-TV-Z]{25})                # ULIDs
    | [0-9TZ+/_-]+                                      # numbers, dates and times
    """)
_DIGEST_LABEL = re.compile(
    r"(?i)\b(md5|sha-?\d+|h1|checksum|digest|etag|commit)\W{1,4}\Z"
)
_LABEL_LOOKBEHIND_CHARS = 16
# A name or path component: a word, acronym or camel case with optional trailing digits, or a number.
_NAME_PART = re.compile(r"([A-Z]++|[a-z]*+([A-Z]{1,5}[a-z]{2,}+)*+)\d*")
_NAME_SEPARATOR = re.compile("[+/_=-]")

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "match_start": pa.int64(),
    }
)
_FINDINGS = pa.struct({"secrets": pa.list_(_SPAN), "redacted": pa.string()})

Span = tuple[str, int, int, int]


@dataclass(frozen=True)
class TokenEfficiencyConfig:
    """Settings for classifying a string as random by its token efficiency.

    Attributes:
        vocabulary: Path to a tiktoken rank file; see ``vocabulary.broadcast_ranks`` for the default.
        min_length: Minimum length for a run of key characters to be tested.
        max_chars_per_token: Strings at or below this ratio count as random. Prose averages about
            4, hex about 1.7 and base64 about 1.4.
    """

    vocabulary: str | None = None
    min_length: int = 20
    max_chars_per_token: float = 2.0


def find_secrets(
    docs: DataFrame, config: TokenEfficiencyConfig = TokenEfficiencyConfig()
) -> DataFrame:
    """Add a ``secrets`` column of detected spans, replacing any existing column of that name.

    Each span has a ``kind`` (one of ``SECRET_KINDS``), a ``start`` and an exclusive ``end`` in code
    points. Spans are sorted by start and kind. For an assignment, the span covers the value and
    ``match_start`` is the offset of the keyword; for other kinds it equals ``start``. Spans from
    different patterns may overlap; a random string is reported unless they fully cover it. Null
    and empty texts have no spans. Rows are scanned independently, regardless of their ids, and
    empty input gives empty output.
    """
    return unpack(_scan_documents(docs, config), docs, "secrets")


def redact_secrets(
    docs: DataFrame, config: TokenEfficiencyConfig = TokenEfficiencyConfig()
) -> DataFrame:
    """Return all rows, with the spans that ``find_secrets`` reports replaced by ``PLACEHOLDER``."""
    return unpack_edited(_scan_documents(docs, config), docs, F.col("redacted"))


def _scan_documents(docs: DataFrame, config: TokenEfficiencyConfig) -> DataFrame:
    ranks = broadcast_ranks(docs.sparkSession, config.vocabulary)
    candidate_regex = re.compile(f"{_KEY_CHARACTER}{{{config.min_length},}}={{0,2}}")
    prefilter_pattern = "|".join(
        [
            candidate_regex.pattern,
            *(regex.pattern for regex, _ in SECRET_PATTERNS.values()),
        ]
    )

    @F.arrow_udf(from_arrow_type(_FINDINGS))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks.value)
        for texts in batches:
            findings = [([], None)] * len(texts)
            # Most texts match none of the patterns, so prefilter the batch in one linear pass.
            for row_index in np.flatnonzero(
                pc.match_substring_regex(texts, prefilter_pattern)
            ):
                text = texts[row_index].as_py()
                if spans := _find_secret_spans(
                    text, candidate_regex, encoding, config.max_chars_per_token
                ):
                    findings[row_index] = (spans, _redact(text, spans))
            yield pa.array(findings, _FINDINGS)

    return pack(docs).withColumn("found", scan("text")).select("*", "found.*")


def _find_secret_spans(
    text: str,
    candidate_regex: re.Pattern,
    encoding: tiktoken.Encoding,
    max_chars_per_token: float,
) -> list[Span]:
    spans = [
        (kind, *match.span(1), match.start())
        for kind, (regex, min_length) in SECRET_PATTERNS.items()
        for match in regex.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        covered[start:end] = True
    for match in candidate_regex.finditer(text):
        start, end = match.span()
        if covered[start:end].all() or _is_digest_or_identifier(match):
            continue
        if end - start <= max_chars_per_token * len(encode(encoding, match[0])):
            spans.append((RANDOM_KIND, start, end, start))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _is_digest_or_identifier(match: re.Match) -> bool:
    """Return whether the match is a digest or identifier, based on its format or preceding label."""
    start = match.start()
    return bool(
        all(map(_NAME_PART.fullmatch, _NAME_SEPARATOR.split(match[0])))
        or _DIGEST_OR_ID.fullmatch(match[0])
        or _DIGEST_LABEL.search(
            match.string, max(start - _LABEL_LOOKBEHIND_CHARS, 0), start
        )
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
