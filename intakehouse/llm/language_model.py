"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

A text is tokenized into words, with A-Z lowercased, followed by an end token, which also serves as
the context of the first word. Unigrams are counted exactly, by their 64-bit hash, and give the base
distribution. All higher-order n-grams in the corpus are stored in the filter, without pruning.

The model is sharded by hash, so no task builds more than a few megabytes of it. If the whole model
fits within the broadcast limit, scoring is a single pass with no shuffle. Otherwise, lookup requests
are shuffled to the shards, with the same results. Hot shards that nearly every text queries, such
as the one with the most frequent word, are replicated across several tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from intakehouse.llm import frequency_bloom
from intakehouse.llm.batches import (
    from_binary,
    hash_ngrams,
    hash_words,
    find_run_starts,
    iter_rows,
    slice_texts,
    to_binary,
)
from intakehouse.llm.documents import pack
from intakehouse.llm.hot_keys import salt_hot_keys
from intakehouse.llm.settings import (
    EARLY_SHUFFLE_CLEANUP,
    SMALL_PARQUET_BATCHES,
    SMALL_ARROW_BATCHES,
    using,
)
from intakehouse.operators.joins import union_all
from intakehouse.sources.scratch import materialize

MAX_BROADCAST_BYTES = 192 << 20
# Bytes of text per shard for a bigram model. Higher orders use proportionally more shards.
SHARD_TEXT_BYTES = 4 << 20
# Bytes of text that a task counts or scores at once. A chunk emits one entry per distinct n-gram.
_CHUNK_BYTES = 2 << 20
# Lookup requests are larger than their texts, so shuffle them in waves and free disk after each.
_NUM_WAVES = 4
_END_TOKEN_HASH = np.uint64(xxh64_intdigest(b""))
# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
_UNIGRAM_FLAG = np.uint64(1)

_COUNT_SCHEMA = "shard bigint, keys binary, n binary"
_SHARD_SCHEMA = "shard bigint, cells binary, words binary, counts binary, tokens bigint, bytes bigint"
_CHUNK_SCHEMA = "ids array<bigint>, words binary, codes binary, lengths binary"
_LOOKUP_REQUEST_SCHEMA = "shard bigint, keys binary, chunk bigint"
_LOOKUP_RESPONSE_SCHEMA = "shard bigint, chunk bigint, counts binary, levels binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# (document ids, token hashes, number of tokens per document)
Chunk = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting counts to smoothed probabilities.

    A token's base probability is ``(c + 0.5) / (N + 0.5 * (V + 1))``. Each further token of context
    ``h`` turns a probability ``p`` into ``(c(h, w) + prior * p) / (c(h) + prior)``, the Dirichlet
    smoothing of MacKay and Peto (1995).

    Attributes:
        order: Maximum n-gram length, in tokens.
        prior: The count at which a context has the same weight as the lower-order estimate.
        tokens: N, the number of training tokens.
        distinct_tokens: V, the vocabulary size.
    """

    order: int
    prior: float
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model of ``size`` bytes in ``shard_count`` shards. Empty shards are not stored."""

    smoothing: Smoothing
    shards: DataFrame
    shard_count: int
    size: int


def train(
    docs: DataFrame,
    order: int = 2,
    prior: float = 1000.0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> NgramModel:
    """Train on the ``text`` column. Nulls are treated as empty, and rows are not deduplicated."""
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    texts = pack(docs).select("doc_id", "text")
    text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    shard_count = ceil(text_bytes * max(order - 1, 1) / shard_text_bytes)
    counts = texts.mapInArrow(partial(_count_ngrams, order, shard_count), _COUNT_SCHEMA)
    spark = docs.sparkSession
    with using(spark, SMALL_ARROW_BATCHES), using(spark, EARLY_SHUFFLE_CLEANUP):
        shards = materialize(
            counts.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
    totals = shards.agg(
        F.sum("tokens"), F.sum(F.length("words")), F.sum("bytes")
    ).first()
    token_count, vocab_bytes, model_bytes = (total or 0 for total in totals)
    return NgramModel(
        Smoothing(order, prior, token_count, vocab_bytes // 8),
        shards,
        shard_count,
        model_bytes,
    )


def score_documents(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigrams
    only) and ``score``. A null or empty text is scored as just the end token. Null and duplicate ids
    are passed through, other columns are ignored, and an empty input gives an empty result. A model
    trained on an empty corpus scores every text as 0.
    """
    texts = pack(docs).select("doc_id", "text")
    if model.size <= max_broadcast_bytes:
        return _score_by_broadcast(texts, model)
    return _score_by_shuffle(texts, model)


def _score_by_broadcast(texts: DataFrame, model: NgramModel) -> DataFrame:
    smoothing = model.smoothing
    shard_count = model.shard_count
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(
        _concat_shards(
            ((row.shard, row) for row in model.shards.toLocalIterator()), shard_count
        )
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_counts(keys: np.ndarray) -> np.ndarray:
            return _lookup_counts(
                broadcast_tables.value, _get_shard_ids(keys, shard_count), keys
            )

        yield from (
            _score_chunk(chunk, smoothing, get_counts)
            for chunk in _tokenize_chunks(batches)
        )
        # Evict the cached value, or every idle worker keeps a copy. The next task reloads it from
        # the executor.
        vars(broadcast_tables).pop("_value", None)

    with using(texts.sparkSession, SMALL_ARROW_BATCHES):
        scores = materialize(texts.mapInArrow(score_batches, _SCORE_SCHEMA))
    broadcast_tables.destroy()
    return scores


def _score_by_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    spark = texts.sparkSession
    smoothing = model.smoothing
    shard_count = model.shard_count

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded_chunk in iter_rows(batches):
            keys = np.sort(
                np.concatenate(
                    _compute_ngram_keys(_decode_tokens(encoded_chunk), smoothing.order)
                )
            )
            requests = _partition_by_shard(
                shard_count, keys=keys[find_run_starts(keys)]
            )
            yield requests.append_column(
                "chunk", pa.repeat(encoded_chunk["chunk"], len(requests))
            )

    def score_from_responses(chunk_table: pa.Table, responses: pa.Table) -> pa.Table:
        (encoded_chunk,), responses = chunk_table.drop_columns(
            "ids"
        ).to_pylist(), responses.sort_by("shard")

        def get_counts(keys: np.ndarray) -> np.ndarray:
            counts = np.empty(len(keys))
            is_higher_order = keys & _UNIGRAM_FLAG == 0
            counts[is_higher_order] = frequency_bloom.LEVEL_COUNTS[
                from_binary(responses["levels"], np.uint8)
            ]
            counts[~is_higher_order] = from_binary(responses["counts"], np.float64)
            return counts

        lengths = np.frombuffer(encoded_chunk["lengths"], np.int64)
        chunk = (chunk_table["ids"][0].values, _decode_tokens(encoded_chunk), lengths)
        return pa.table(_score_chunk(chunk, smoothing, get_counts))

    def score_wave(chunks: DataFrame, chunk_count: int) -> DataFrame:
        requests = chunks.drop("ids", "lengths").mapInArrow(
            build_requests, _LOOKUP_REQUEST_SCHEMA
        )
        # A chunk sends at most one request per shard, so avoid building requests just to count them.
        sizes = (
            spark.range(0, shard_count, 1, 1)
            .toDF("shard")
            .withColumn("count", F.lit(chunk_count))
        )
        requests, shards, join_keys = salt_hot_keys(
            requests, model.shards, ["shard"], sizes
        )
        cogrouped = requests.groupBy(join_keys).cogroup(shards.groupBy(join_keys))
        responses = cogrouped.applyInArrow(
            _serve_lookup_requests, _LOOKUP_RESPONSE_SCHEMA
        ).groupBy("chunk")
        return materialize(
            chunks.groupBy("chunk")
            .cogroup(responses)
            .applyInArrow(score_from_responses, _SCORE_SCHEMA)
        )

    with (
        using(spark, SMALL_ARROW_BATCHES),
        using(spark, SMALL_PARQUET_BATCHES),
        using(spark, EARLY_SHUFFLE_CLEANUP),
    ):
        # Materialize the chunks with their ids so that the ids are stable across task retries.
        id_cols = {
            "chunk": F.monotonically_increasing_id(),
            "wave": F.spark_partition_id() % _NUM_WAVES,
        }
        chunks = materialize(
            texts.mapInArrow(_encode_chunks, _CHUNK_SCHEMA).withColumns(id_cols)
        )
        waves = chunks.groupBy("wave").count().collect() or [(0, 0)]
        return union_all(
            score_wave(chunks.filter(F.col("wave") == wave), chunk_count)
            for wave, chunk_count in waves
        )


def _encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, with its tokens dictionary-encoded."""
    for ids, tokens, lengths in _tokenize_chunks(batches):
        words, codes = _unique_with_inverse(tokens)
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                "words": [words.tobytes()],
                "codes": [codes.astype(np.min_scalar_type(len(words))).tobytes()],
                "lengths": [lengths.tobytes()],
            }
        )


def _decode_tokens(encoded_chunk: Mapping) -> np.ndarray:
    words = np.frombuffer(encoded_chunk["words"], np.uint64)
    return words[np.frombuffer(encoded_chunk["codes"], np.min_scalar_type(len(words)))]


def _serve_lookup_requests(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Return exact counts for unigrams and a one-byte filter level for each higher-order n-gram."""
    keys = from_binary(questions["keys"], np.uint64)
    # Deduplicate first: frequent n-grams take the most probes and are requested by every chunk.
    unique_keys, inverse = _unique_with_inverse(keys)
    tables = _concat_shards(enumerate(shard.to_pylist()), 1)
    counts = _lookup_counts(tables, np.zeros(len(unique_keys), np.int64), unique_keys)
    levels = np.searchsorted(frequency_bloom.LEVEL_COUNTS, counts).astype(np.uint8)
    keys_per_request = pc.binary_length(questions["keys"]).to_numpy() // keys.itemsize
    is_unigram = keys & _UNIGRAM_FLAG == _UNIGRAM_FLAG
    unigrams_per_request = np.add.reduceat(
        is_unigram, np.cumsum(keys_per_request) - keys_per_request, dtype=np.int64
    )
    return (
        questions.select(["shard", "chunk"])
        .append_column(
            "counts", to_binary(counts[inverse[is_unigram]], unigrams_per_request)
        )
        .append_column(
            "levels",
            to_binary(
                levels[inverse[~is_unigram]], keys_per_request - unigrams_per_request
            ),
        )
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them.

    Sorting values is much faster than ``argsort``, so each key's position is packed into its low
    bits. The few keys that differ only in those bits are fixed by a second sort of the nearly
    sorted result.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sort_idx = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[sort_idx]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        sort_idx = sort_idx[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[sort_idx]
    is_run_start = np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(keys)]
    inverse = np.empty(len(keys), np.int64)
    inverse[sort_idx] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], inverse


def _tokenize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], _CHUNK_BYTES):
            words, lengths = hash_words(pc.ascii_lower(batch["text"][row_slice]))
            yield batch["doc_id"][row_slice], np.insert(
                words, np.cumsum(lengths), _END_TOKEN_HASH
            ), lengths + 1


def _compute_ngram_keys(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram keys for each n from 1 to ``order``, right-aligned with ``tokens``."""
    padded = np.concatenate([np.full(order - 1, _END_TOKEN_HASH), tokens])
    return [
        padded | _UNIGRAM_FLAG,
        *(hash_ngrams(padded, n) & ~_UNIGRAM_FLAG for n in range(2, order + 1)),
    ]


def _max_ngram_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the length of the longest n-gram that ends at each token and stays within its text."""
    return np.arange(2, lengths.sum() + 2) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )


def _get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys are also sorted by shard id."""
    return ((keys >> 32) * np.uint64(shard_count) >> 32).view(np.int64)


def _partition_by_shard(shard_count: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with its slice of the sorted ``keys`` and of the other columns."""
    shard_ids = _get_shard_ids(columns["keys"], shard_count)
    starts = find_run_starts(shard_ids)
    sizes = np.diff(starts, append=len(shard_ids))
    binary_cols = {name: to_binary(values, sizes) for name, values in columns.items()}
    return pa.record_batch({"shard": shard_ids[starts], **binary_cols})


def _count_ngrams(
    order: int, shard_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tokens, lengths in _tokenize_chunks(batches):
        max_lengths = _max_ngram_lengths(lengths)
        valid_ngrams = [
            ngrams[-len(tokens) :][max_lengths >= n]
            for n, ngrams in enumerate(_compute_ngram_keys(tokens, order), 1)
        ]
        keys, counts = np.unique(np.concatenate(valid_ngrams), return_counts=True)
        yield _partition_by_shard(shard_count, keys=keys, n=counts.astype(np.uint32))


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, from_binary(batch["keys"], np.uint64))
        counts = np.append(counts, from_binary(batch["n"], np.uint32))
        sort_idx = np.argsort(keys)
        starts = find_run_starts(keys[sort_idx])
        keys = keys[sort_idx[starts]]
        counts = np.add.reduceat(counts[sort_idx], starts)
    is_unigram = keys & _UNIGRAM_FLAG == _UNIGRAM_FLAG
    arrays = {
        "cells": frequency_bloom.build_filter(keys[~is_unigram], counts[~is_unigram]),
        "words": keys[is_unigram],
        "counts": counts[is_unigram],
    }
    yield pa.record_batch(
        {
            "shard": [key[0].as_py()],
            **{name: [array.tobytes()] for name, array in arrays.items()},
            "tokens": [arrays["counts"].sum()],
            "bytes": [sum(array.nbytes for array in arrays.values())],
        }
    )


def _concat_shards(shards: Iterable[tuple[int, Mapping]], shard_count: int) -> tuple:
    """Build the tables for ``_lookup_counts`` from a stream of (id, shard) pairs in any order."""
    # Missing shards all point to the same empty cell.
    cells = bytearray(8)
    offsets = np.zeros(shard_count, int)
    sizes = np.ones(shard_count, int)
    vocabularies = {}
    for shard_id, shard in shards:
        offsets[shard_id], sizes[shard_id] = len(cells) // 8, len(shard["cells"]) // 8
        cells += shard["cells"]
        if shard["words"]:
            words, counts = (
                np.frombuffer(shard[name], np.uint64) for name in ("words", "counts")
            )
            vocabularies[shard_id] = words, counts.astype(
                np.min_scalar_type(counts.max())
            )
    return np.frombuffer(cells, np.uint64), offsets, sizes, vocabularies


def _lookup_counts(tables: tuple, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up counts for ascending keys: exact for unigrams, Bloom filter estimates otherwise."""
    cells, offsets, sizes, vocabularies = tables
    counts = np.zeros(len(keys))
    is_higher_order = keys & _UNIGRAM_FLAG == 0
    shard_ids = shard[is_higher_order]
    counts[is_higher_order] = frequency_bloom.estimate(
        cells, offsets[shard_ids], sizes[shard_ids], keys[is_higher_order]
    )
    unigram_idx = np.flatnonzero(~is_higher_order)
    for key_idx in np.split(unigram_idx, find_run_starts(shard[unigram_idx]))[1:]:
        if shard[key_idx[0]] in vocabularies:
            words, word_counts = vocabularies[shard[key_idx[0]]]
            vocab_idx = np.searchsorted(words[:-1], keys[key_idx])
            counts[key_idx] = np.where(
                words[vocab_idx] == keys[key_idx], word_counts[vocab_idx], 0
            )
    return counts


def _score_chunk(
    chunk: Chunk, smoothing: Smoothing, get_counts: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """Score a chunk, calling ``get_counts`` once with its distinct keys in ascending order."""
    ids, tokens, lengths = chunk
    ngrams = _compute_ngram_keys(tokens, smoothing.order)
    keys, inverse = _unique_with_inverse(np.concatenate(ngrams))
    counts_by_order = np.split(
        get_counts(keys)[inverse], np.cumsum([len(part) for part in ngrams[:-1]])
    )

    ngram_counts = unigram_counts = counts_by_order[0][-len(tokens) :]
    probs = base_probs = (unigram_counts + 0.5) / (
        smoothing.tokens + 0.5 * (smoothing.distinct_tokens + 1)
    )
    max_lengths = _max_ngram_lengths(lengths)
    for n in range(2, smoothing.order + 1):
        context_counts = np.where(
            max_lengths >= n, counts_by_order[n - 2][-len(tokens) - 1 : -1], 0
        )
        # An n-gram is never more frequent than its prefix or suffix, so capping its count corrects
        # many false positives.
        ngram_counts = np.minimum(
            counts_by_order[n - 1][-len(tokens) :],
            np.minimum(ngram_counts, context_counts),
        )
        probs = (ngram_counts + smoothing.prior * probs) / (
            context_counts + smoothing.prior
        )
    starts = np.cumsum(lengths) - lengths
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(base_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }
    )
