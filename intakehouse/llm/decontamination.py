"""Benchmark decontamination: find training documents that contain benchmark test items.

The items are indexed with BM25, the index is broadcast, and every passage of every document is run
as a query against it. Candidates that score above the threshold are then verified by word overlap.
The corpus is never shuffled. A benchmark too large for one broadcast is split into shards, with one
pass over the corpus per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from intakehouse.llm import bm25
from intakehouse.llm.batches import hash_ngrams, hash_words, slice_texts
from intakehouse.llm.documents import pack, unpack
from intakehouse.operators.joins import union_all
from intakehouse.sources.scratch import materialize

# Bytes of item text per broadcast index. The index itself is about ten times as large.
INDEX_TEXT_BYTES = 8 << 20
_MAX_BATCH_BYTES = 2 << 20

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]+"
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)

# (item id, word hashes of the question and answer, number of words in the question)
BenchmarkItem = tuple[int | None, np.ndarray, int]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for candidate retrieval and verification. Matching ignores case and punctuation.

    Attributes:
        term_words: Number of words per index term. Bigrams keep the posting lists short.
        entry_words: Longer items are split into index entries of at most this size. Passages are
            twice as long and overlap by half, so every copy of an entry lies within one passage.
        threshold: Minimum BM25 score of a passage, as a fraction of the entry's self-score.
        run_words: N-gram length for verification. An item's word matches if it is in an n-gram that
            also occurs in the document. Shorter items never match, as they could occur by chance.
        min_overlap: Minimum fraction of the question's words, or of the answer's, that must match.
        min_words: Minimum total number of matched words. Shorter items must match in full.
        index_text_bytes: See ``INDEX_TEXT_BYTES``.
    """

    term_words: int = 2
    entry_words: int = 64
    threshold: float = 0.25
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 10
    index_text_bytes: int = INDEX_TEXT_BYTES

    def __post_init__(self) -> None:
        if not (0 < self.term_words <= self.run_words and self.threshold > 0):
            raise ValueError(
                "terms must be no longer than runs, and the threshold positive"
            )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer is the text after the last "Answer:", falling back to the last sentence or line. A
    single-sentence item is treated as a question with an empty answer.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = (r"(?is)^(.*\S)\s+answer:", r"(?s)^(.*(?:[.?!]\s|\n))\s*+\S")
    prefixes = (
        F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")) for pattern in patterns
    )
    question = F.coalesce(*prefixes, text)
    remainder = F.substr(text, F.length(question) + 1)
    answer = F.regexp_replace(remainder, r"(?i)^\s+answer:", "")
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each row of ``docs`` and each benchmark item it contains.

    ``items`` must have an integer ``item_id``, a ``question`` and an ``answer``. The result has
    ``doc_id``, ``item_id``, the best passage's ``score`` from 0 to 1, and the fractions
    ``question_overlap`` and ``answer_overlap``, each of which is null if that part has no words.

    Null texts are treated as empty and never match. Null ids are passed through. Duplicate
    documents are each reported, while items are deduplicated. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    return union_all(
        materialize(pack(docs).select("doc_id", F.inline(leaks)))
        for leaks in _iter_search_columns(items, config)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would report and return the rest unchanged."""
    for shard_id, leaks in enumerate(_iter_search_columns(items, config)):
        packed = pack(materialize(docs) if shard_id else docs)
        docs = unpack(packed.where(F.size(leaks) == 0), docs)
    return docs


def _iter_search_columns(items: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield one expression per benchmark shard that finds its items in the ``text`` column."""
    text_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("bigint"), *text_cols).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat("question", "answer")) + 8)
    ).first()[0]
    shard_count = ceil((total_bytes or 1) / config.index_text_bytes)
    for shard_id in range(shard_count):
        yield _build_search_column(
            items.where(F.pmod(F.xxhash64(*items.columns), shard_count) == shard_id),
            config,
        )


def _build_search_column(items: DataFrame, config: MatchConfig) -> Column:
    table = items.toArrow()
    questions, answers = (
        _hash_words_per_text(table[name]) for name in ("question", "answer")
    )
    eligible_items: list[BenchmarkItem] = [
        (item_id, np.concatenate([question, answer]), len(question))
        for item_id, question, answer in zip(
            table["item_id"].to_pylist(), questions, answers
        )
        if len(question) + len(answer) >= config.run_words
    ]
    if not eligible_items:
        return F.array().cast(from_arrow_type(_LEAKS_TYPE))
    entries, item_indices = [], []
    for item_idx, (_, words, _) in enumerate(eligible_items):
        terms = hash_ngrams(words, config.term_words)
        item_entries = np.array_split(terms, ceil(len(terms) / config.entry_words))
        entries += item_entries
        item_indices += [item_idx] * len(item_entries)
    sc = items.sparkSession.sparkContext
    broadcast_index = sc.broadcast(
        (tuple(bm25.build_index(entries)), item_indices, eligible_items)
    )

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaked_items(texts: pa.Array) -> pa.Array:
        index, entry_to_item, all_items = broadcast_index.value
        leaks = []
        for row_slice in slice_texts(texts, _MAX_BATCH_BYTES):
            leaks += _find_batch_leaks(
                texts[row_slice],
                bm25.InvertedIndex(*index),
                entry_to_item,
                all_items,
                config,
            )
        return pa.array(leaks, _LEAKS_TYPE)

    return find_leaked_items("text")


def _find_batch_leaks(
    texts: pa.Array,
    index: bm25.InvertedIndex,
    entry_to_item: list[int],
    items: list[BenchmarkItem],
    config: MatchConfig,
) -> list[list[tuple]]:
    words, lengths = _hash_normalized_words(texts)
    ends = np.cumsum(lengths)
    best_scores: dict[tuple[int, int], float] = {}
    for row, entry, score in _retrieve_candidates(words, lengths, index, config):
        best_scores[row, entry_to_item[entry]] = max(
            score, best_scores.get((row, entry_to_item[entry]), 0.0)
        )
    leaks: list[list[tuple]] = [[] for _ in lengths]
    for row, candidates in groupby(
        sorted(best_scores), key=lambda candidate: candidate[0]
    ):
        doc_words = words[ends[row] - lengths[row] : ends[row]]
        doc_ngrams = set(hash_ngrams(doc_words, config.run_words).tolist())
        for _, item_idx in candidates:
            if overlaps := _verify_overlap(items[item_idx], doc_ngrams, config):
                leaks[row].append(
                    (
                        items[item_idx][0],
                        round(best_scores[row, item_idx], 9),
                        *overlaps,
                    )
                )
    return leaks


def _retrieve_candidates(
    words: np.ndarray,
    lengths: np.ndarray,
    index: bm25.InvertedIndex,
    config: MatchConfig,
) -> Iterator[tuple[int, int, float]]:
    """Query the index with every passage and yield (text index, entry, score) for each hit."""
    term_lookup = pc.index_in(
        pa.array(hash_ngrams(words, config.term_words)), pa.array(index.terms)
    )
    offsets = np.flatnonzero(term_lookup.is_valid())
    term_ids = term_lookup.drop_null().to_numpy()
    ends = np.cumsum(lengths)
    rows = np.searchsorted(ends, offsets, "right")
    in_bounds = offsets + config.term_words <= ends[rows]
    offsets = offsets[in_bounds]
    term_ids = term_ids[in_bounds]
    text_starts = (ends - lengths)[rows[in_bounds]]
    # A passage's id is its start offset. Each term is in two passages, except at a text's start.
    passage_starts = offsets - (offsets - text_starts) % config.entry_words
    passage_ids = np.concatenate(
        [passage_starts, np.maximum(passage_starts - config.entry_words, text_starts)]
    )
    for passage_id, entry, score in bm25.search(
        index, passage_ids, np.tile(term_ids, 2), config.threshold
    ):
        yield int(np.searchsorted(ends, passage_id, "right")), entry, score


def _verify_overlap(
    item: BenchmarkItem, doc_ngrams: set[int], config: MatchConfig
) -> list[float | None] | None:
    """Return the question and answer overlap with a document, or None if below the thresholds."""
    _, words, question_length = item
    ngram_matches = [
        ngram in doc_ngrams for ngram in hash_ngrams(words, config.run_words).tolist()
    ]
    word_matches = np.convolve(ngram_matches, np.ones(config.run_words)) > 0
    if word_matches.sum() < min(config.min_words, len(words)):
        return None
    overlaps = [
        part.mean() if len(part) else None
        for part in np.split(word_matches, [question_length])
    ]
    return (
        overlaps
        if max(overlap or 0 for overlap in overlaps) >= config.min_overlap
        else None
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, replace non-alphanumerics with spaces and apply ``hash_words``."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    normalized = [
        text.as_buffer().to_pybytes().translate(_ASCII_PUNCTUATION_TO_SPACE)
        for text in lowercased
    ]
    return hash_words(pa.array(normalized, pa.large_binary()).view(pa.large_string()))


def _hash_words_per_text(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words, lengths = _hash_normalized_words(texts.combine_chunks())
    return np.split(words, np.cumsum(lengths))[:-1]
