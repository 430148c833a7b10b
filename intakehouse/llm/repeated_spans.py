"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

The full suffix array never resides on one machine. It is built in blocks, after partitioning the
data so that potentially equal windows are co-located:

1. Each window gets an *anchor* (a minimizer): the minimum hash over its substrings of a third of
   its length. Equal windows have equal anchors, so windows with a unique anchor are pruned.
2. Each remaining anchor gets a *home*, one of the text regions that contain it, as its partition
   key. A duplicated passage has the same home throughout, so it is shuffled as one *segment*, and
   identical segments are deduplicated.
3. Each task finds the equal windows in a block of homes with ``bwt.compute_window_classes``.
4. A home that is too large for one block is split across several. Each block emits a hash per
   distinct window, and windows with matching hashes are compared in full.

Hashes are only used to select candidates, so the result is exact. The same steps handle byte and
word windows; positions and lengths are measured in the symbols of a ``text_units.Unit``.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.llm.batches import (
    GOLDEN_GAMMA,
    find_run_starts,
    slice_by_size,
    expand_group_indices,
    rebatch_by_group,
)
from intakehouse.llm.bwt import compute_window_classes
from intakehouse.llm.documents import ROW_KEY, let, pack
from intakehouse.llm.hot_keys import salted_lookup
from intakehouse.llm.settings import EARLY_SHUFFLE_CLEANUP, using
from intakehouse.llm.text_units import Bytes, Unit, Words
from intakehouse.operators.joins import lookup
from intakehouse.sources.scratch import materialize

MIN_BYTES = 400
# A repeat of this many words counts as a duplicated passage, even if it is shorter than MIN_BYTES.
PASSAGE_WORDS = 50
# Approximate input size of one suffix array.
BLOCK_BYTES = 1 << 19
# Number of windows per text region, which is also the maximum per segment.
_REGION_SIZE = 1 << 15
_MAX_BATCH_BYTES = 1 << 16
# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]*"

_ANCHOR_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, stop int, anchor bigint, copies int"
)
# Each row is a range of repeated windows in a segment or, if ``hash`` is set, one candidate window.
_SEARCH_RESULT_SCHEMA = (
    "segment binary, start bigint, stop bigint, hash bigint, repeated boolean"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including matches within one text, overlapping matches and matches
    in duplicate rows. Windows never span texts and are evaluated on the original input. The result
    doesn't depend on ``block_bytes``.

    Returns, for every row, its ``doc_id``, its UTF-8 text length ``n_bytes``, the maximal
    ``removed`` byte ranges (``start`` and exclusive ``stop``), and the ``kept`` bytes. ``kept`` is
    binary because a range may end inside a character. Null text is treated as empty, null and
    duplicate ids are preserved, other columns are ignored, and empty input gives empty output.

    If ``min_words`` is set, the same rule is also applied to windows of that many words, ignoring
    whitespace differences. This runs a second search and doesn't affect the columns above. It adds
    ``passages``, the maximal word ranges covered by such windows, and ``without_passages``, the
    text with those words and their leading whitespace removed.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    texts = pack(docs).select(*ROW_KEY, F.col("text").cast("binary").alias("data"))
    byte_ranges = _find_repeated_ranges(texts, Bytes(), min_bytes, block_bytes)
    annotated_texts = _with_ranges(
        texts.select(_row_key_struct(), "data"), byte_ranges, "removed"
    )
    output_columns = [
        "key.doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "removed",
        let(
            F.col("data"), lambda data: _remove_byte_ranges(data, F.col("removed"))
        ).alias("kept"),
    ]
    if min_words is not None:
        annotated_texts = _with_ranges(
            annotated_texts,
            _find_repeated_ranges(texts, Words(), min_words, block_bytes),
            "passages",
        )
        remaining_text = _remove_word_ranges(
            F.col("data").cast("string"), F.col("passages")
        )
        output_columns += ["passages", remaining_text.alias("without_passages")]
    return annotated_texts.select(*output_columns)


def _find_repeated_ranges(
    texts: DataFrame, unit: Unit, length: int, block_bytes: int
) -> DataFrame:
    """Return the sorted ``ranges`` covered by repeated windows, for each text that has any."""
    with using(texts.sparkSession, EARLY_SHUFFLE_CLEANUP):
        anchors = materialize(
            texts.mapInArrow(partial(_compute_anchors, unit, length), _ANCHOR_SCHEMA)
        )
        occurrences = materialize(
            _extract_segments(
                texts.select(_row_key_struct(), "data"), anchors, unit, length
            )
        )
        windows = _find_repeated_windows(occurrences, unit, length, block_bytes)
        covered_range = _range_struct(
            F.col("offset") + F.col("start"),
            F.col("offset") + F.col("stop") + (length - 1),
        )
        return materialize(
            salted_lookup(
                occurrences.select("key", "offset", "segment"),
                windows,
                ["segment"],
                "inner",
            )
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(covered_range)).alias("ranges"))
        )


def _with_ranges(
    keyed_texts: DataFrame, ranges_per_text: DataFrame, output_column: str
) -> DataFrame:
    merged_ranges = F.coalesce(_merge_ranges(F.col("ranges")), F.array())
    return _join_on_row_key(keyed_texts, ranges_per_text, "left").select(
        *keyed_texts.columns, merged_ranges.alias(output_column)
    )


def _extract_segments(
    keyed_texts: DataFrame, anchors: DataFrame, unit: Unit, length: int
) -> DataFrame:
    """Extract each span of consecutive windows with non-unique anchors and the same home."""
    region = F.floor(F.col("start") / _REGION_SIZE)
    anchor_homes = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.sum("copies").alias("count"),
            F.min(F.xxhash64(*ROW_KEY, region)).alias("home"),
        )
        .filter(F.col("count") > 1)
    )
    merge_key = F.struct("home", region.alias("region")).alias("lane")
    runs_per_text = (
        salted_lookup(anchors, anchor_homes, ["anchor"], "inner", sizes=anchor_homes)
        .groupBy(_row_key_struct())
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", merge_key))).alias(
                "runs"
            )
        )
    )

    def can_merge(run: Column, next_run: Column) -> Column:
        mergeable = (run["stop"] == next_run["start"]) & (
            run["lane"] == next_run["lane"]
        )
        return mergeable.eqNullSafe(True)

    def build_segment(symbols: Column, first_run: Column, last_run: Column) -> Column:
        size = last_run["stop"] - first_run["start"] + (length - 1)
        return F.struct(
            first_run["start"].alias("offset"),
            first_run["lane"]["home"].alias("home"),
            unit.cut(symbols, first_run["start"], size).alias("bytes"),
        )

    first_runs = F.filter("runs", lambda run, i: ~can_merge(F.get("runs", i - 1), run))
    last_runs = F.filter("runs", lambda run, i: ~can_merge(run, F.get("runs", i + 1)))
    # Every read of a binary column copies it, so read it once for all of its segments.
    segments = let(
        unit.symbols(F.col("data")),
        lambda symbols: F.zip_with(
            first_runs, last_runs, partial(build_segment, symbols)
        ),
    )
    return (
        _join_on_row_key(keyed_texts, runs_per_text, "inner")
        .select("key", F.inline(segments))
        .withColumn("segment", F.substring(F.unhex(F.sha2("bytes", 256)), 1, 16))
    )


def _find_repeated_windows(
    occurrences: DataFrame, unit: Unit, length: int, block_bytes: int
) -> DataFrame:
    """Return the ranges of repeated windows in each distinct ``segment``."""
    segments = materialize(
        occurrences.groupBy("segment", "home").agg(
            F.first("bytes").alias("bytes"), F.count("*").alias("copies")
        )
    )
    oversized_homes = materialize(
        segments.groupBy("home")
        .agg(F.ceil(F.sum(F.length("bytes")) / block_bytes).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("segment"), "parts")).alias("block")
    search_results = materialize(
        lookup(segments, oversized_homes, ["home"])
        .select(
            block_id, "segment", "bytes", "copies", F.isnotnull("parts").alias("dealt")
        )
        .repartition("block")
        .sortWithinPartitions("block", "segment")
        .mapInArrow(
            partial(_search_blocks, unit, length, block_bytes), _SEARCH_RESULT_SCHEMA
        )
    )
    within_block_repeats = search_results.filter(F.isnull("hash")).select(
        "segment", "start", "stop"
    )
    if oversized_homes.isEmpty():
        return within_block_repeats
    cross_block_candidates = search_results.filter(F.isnotnull("hash"))
    return within_block_repeats.union(
        _find_cross_block_repeats(cross_block_candidates, segments, unit, length)
    )


def _find_cross_block_repeats(
    windows: DataFrame, segments: DataFrame, unit: Unit, length: int
) -> DataFrame:
    """Return the windows that are unique within their block but have a duplicate in another."""

    def filter_duplicate_groups(df: DataFrame, key_column: str) -> DataFrame:
        has_unmarked_duplicates = (F.count("*") > 1) & ~F.bool_and("repeated")
        duplicate_keys = (
            df.groupBy(key_column)
            .agg(has_unmarked_duplicates.alias("matters"))
            .filter("matters")
        )
        return lookup(df, materialize(duplicate_keys), [key_column], "semi")

    def add_window_bytes(symbols: Column) -> Column:
        return F.transform(
            "windows",
            lambda window: window.withField(
                "window", unit.cut(symbols, window["start"], length)
            ),
        )

    candidates = materialize(
        filter_duplicate_groups(windows, "hash")
        .groupBy("segment")
        .agg(F.collect_list(F.struct("start", "stop", "repeated")).alias("windows"))
        .join(segments, "segment")
        .select(
            "segment", F.inline(let(unit.symbols(F.col("bytes")), add_window_bytes))
        )
    )
    return (
        filter_duplicate_groups(candidates, "window")
        .filter(~F.col("repeated"))
        .select("segment", "start", "stop")
    )


def _row_key_struct() -> Column:
    return F.struct(*ROW_KEY).alias("key")


def _join_on_row_key(
    keyed_texts: DataFrame, text_aggregates: DataFrame, how: str
) -> DataFrame:
    """Shuffle hash join, to avoid sorting texts or broadcasting data that grows with the corpus."""
    return keyed_texts.join(text_aggregates.hint("shuffle_hash"), "key", how)


def _range_struct(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and stops must be in ascending order."""

    def can_merge(span: Column, next_span: Column) -> Column:
        return (next_span["start"] <= span["stop"]).eqNullSafe(True)

    first_spans = F.filter(
        ranges, lambda span, i: ~can_merge(F.get(ranges, i - 1), span)
    )
    last_spans = F.filter(
        ranges, lambda span, i: ~can_merge(span, F.get(ranges, i + 1))
    )
    return F.zip_with(first_spans["start"], last_spans["stop"], _range_struct)


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    def slice_bytes(start: Column, stop: Column) -> Column:
        return F.substring(data, start + 1, stop - start).cast("string")

    starts = F.array_prepend(ranges["stop"], F.lit(0).cast("bigint"))
    stops = F.array_append(ranges["start"], F.length(data).cast("bigint"))
    # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
    return F.array_join(F.zip_with(starts, stops, slice_bytes), "").cast("binary")


def _remove_word_ranges(text: Column, ranges: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(ranges["stop"], F.lit(0).cast("bigint"))
        stops = F.array_append(ranges["start"], F.size(words).cast("bigint"))
        remaining_slices = F.zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return F.array_join(F.flatten(remaining_slices), "")

    spaced_words = F.regexp_extract_all(text, F.lit(_SPACED_WORD_PATTERN), 0)
    return F.when(
        F.size(ranges) > 0, let(spaced_words, join_remaining_words)
    ).otherwise(text)


class _RollingHash:
    """Computes polynomial hashes, modulo 2**64, of all substrings of a fixed length."""

    def __init__(self, length: int):
        self.length = length
        self._powers = self._inverses = np.empty(0, np.uint64)

    def of(self, text: np.ndarray) -> np.ndarray:
        if len(text) > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(
                    np.full(
                        2 * len(text),
                        pow(int(GOLDEN_GAMMA), exponent, 1 << 64),
                        np.uint64,
                    )
                )
                for exponent in (1, -1)
            )
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * self._powers[: len(text)], out=prefix_sums[1:])
        window_sums = prefix_sums[self.length :] - prefix_sums[: -self.length]
        return window_sums * self._inverses[: len(window_sums)]


def _compute_anchors(
    unit: Unit, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows in a text that share an anchor."""
    hasher = _RollingHash(max(length // 3, 1))
    for batch in batches:
        sketches = unit.sketch(batch["data"])
        window_counts = np.maximum(
            pc.binary_length(sketches).to_numpy() - (length - 1), 0
        )
        row_indices, region_indices = expand_group_indices(
            -(-window_counts // _REGION_SIZE)
        )
        offsets = region_indices * _REGION_SIZE
        sizes = np.minimum(window_counts[row_indices] - offsets, _REGION_SIZE) + (
            length - 1
        )
        views = {
            i: memoryview(sketches[i].as_buffer())
            for i in np.flatnonzero(window_counts)
        }
        anchor_runs = []
        for chunk in slice_by_size(sizes, _MAX_BATCH_BYTES):
            regions = zip(row_indices[chunk], offsets[chunk], sizes[chunk])
            region_data = b"".join(
                views[i][start : start + size] for i, start, size in regions
            )
            region, start, stop, *anchor_fields = _find_anchor_runs(
                region_data, sizes[chunk], length, hasher
            )
            base_offsets = offsets[chunk][region]
            anchor_runs.append(
                (
                    row_indices[chunk][region],
                    base_offsets + start,
                    base_offsets + stop,
                    *anchor_fields,
                )
            )
        if anchor_runs:
            source_rows, start, stop, anchor, copies = map(
                np.concatenate, zip(*anchor_runs)
            )
            start, stop, copies = (
                values.astype(np.int32) for values in (start, stop, copies)
            )
            keys = {name: batch[name].take(source_rows) for name in ROW_KEY}
            yield pa.record_batch(
                dict(keys, start=start, stop=stop, anchor=anchor, copies=copies)
            )


def _find_anchor_runs(
    region_data: bytes, sizes: np.ndarray, length: int, hasher: _RollingHash
) -> tuple[np.ndarray, ...]:
    """Return each run's region, start and stop in that region, anchor and anchor occurrence count."""
    hashes = hasher.of(np.frombuffer(region_data, np.uint8))
    # Pack the position into the low bits, so the minimum also gives the argmin (leftmost on ties).
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    hashes_per_window = length - hasher.length + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    region_starts = np.cumsum(sizes) - sizes
    region_stops = region_starts + sizes - (length - 1)
    bounds = np.unique(
        np.concatenate([find_run_starts(minimizers), region_starts, region_stops])
    )
    region = np.searchsorted(region_starts, bounds[:-1], "right") - 1
    in_region = bounds[:-1] < region_stops[region]
    region = region[in_region]
    start = bounds[:-1][in_region]
    stop = bounds[1:][in_region]
    anchor = hashes[minimizers[start] & position_mask].view(np.int64)
    # Periodic text repeats the same anchor at successive positions, so merge those runs.
    first = find_run_starts(region, anchor)
    copies = np.diff(first, append=len(anchor))
    base_offsets = region_starts[region[first]]
    last = first + copies - 1
    return (
        region[first],
        start[first] - base_offsets,
        stop[last] - base_offsets,
        anchor[first],
        copies,
    )


def _search_blocks(
    unit: Unit, length: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = _RollingHash(length)
    for table, bounds in rebatch_by_group(batches, ["block"]):
        block_sizes = np.add.reduceat(
            pc.binary_length(table["bytes"]).to_numpy(), bounds[:-1]
        )
        for block_slice in slice_by_size(block_sizes, block_bytes):
            segments = table[bounds[block_slice.start] : bounds[block_slice.stop]]
            yield from _search_block(segments, unit, hasher)


def _search_block(
    segments: pa.Table, unit: Unit, hasher: _RollingHash
) -> Iterator[pa.RecordBatch]:
    segment_data = segments["bytes"].combine_chunks()
    symbol_ids, sizes = unit.numbered(segment_data)
    row_indices, offsets = expand_group_indices(sizes - (hasher.length - 1))
    positions = (np.cumsum(sizes) - sizes)[row_indices] + offsets
    classes = compute_window_classes(symbol_ids, hasher.length)[positions]
    is_repeated = (
        np.bincount(classes, segments["copies"].to_numpy()[row_indices]) > 1
    )[classes]

    def build_result_batch(
        start_indices: np.ndarray, count: np.ndarray | int, hashes: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "segment": segments["segment"]
                .combine_chunks()
                .take(row_indices[start_indices]),
                "start": offsets[start_indices],
                "stop": offsets[start_indices] + count,
                "hash": hashes,
                "repeated": is_repeated[start_indices],
            }
        )

    run_starts = find_run_starts(row_indices, is_repeated)
    run_lengths = np.diff(run_starts, append=len(row_indices))[is_repeated[run_starts]]
    yield build_result_batch(
        run_starts[is_repeated[run_starts]],
        run_lengths,
        pa.nulls(len(run_lengths), pa.int64()),
    )
    if len(candidates := np.flatnonzero(segments["dealt"].to_numpy()[row_indices])):
        distinct_candidates = np.sort(
            candidates[np.unique(classes[candidates], return_index=True)[1]]
        )
        sketch = np.frombuffer(
            b"".join(unit.sketch(segment_data).to_pylist()), np.uint8
        )
        yield build_result_batch(
            distinct_candidates,
            1,
            pa.array(hasher.of(sketch)[positions[distinct_candidates]].view(np.int64)),
        )
