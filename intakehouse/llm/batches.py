"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(int(np.searchsorted(ends, max_end, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` of text to limit a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because any row may be large."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. The arrays must have the same length."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within it, given consecutive group sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into chunks of the given sizes and pack each into one binary value."""
    offsets = pa.array(np.append(0, np.cumsum(sizes)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of ``to_binary`` into a flat array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input that is sorted by integer keys so that no group spans multiple batches.

    Yields each table with its group boundaries, from 0 to the number of rows.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*pending, batch])
            bounds = find_run_starts(*(table[key].to_numpy() for key in keys))
            pending = table.slice(bounds[-1]).to_batches()
            if len(bounds) > 1:
                yield table.slice(0, bounds[-1]), bounds
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, table.num_rows])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words, in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh64_intdigest, vocabulary.to_numpy(False)), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    row_indices = word_lists.value_parent_indices().to_numpy()[is_word]
    return hashes[codes[is_word]], np.bincount(row_indices, minlength=len(texts))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each window of ``ngram_size`` consecutive word hashes."""
    ngram_hashes = word_hashes
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:])
    return ngram_hashes
