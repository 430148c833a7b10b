"""Quality filtering: remove per-host boilerplate lines and reject short or repetitive documents.

Uses only built-in Spark functions. Line hashes are counted and then joined to the frequent ones, so
each text is joined only to its own boilerplate, regardless of how much the host has. Texts are
shuffled at most once. Very common lines and heavily duplicated texts are salted to avoid skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.llm.documents import (
    WORD_PATTERN,
    get_passthrough_columns,
    let,
    evaluate_once,
    pack,
    unpack,
    unpack_edited,
    word_count,
    split_words,
)
from intakehouse.llm.hot_keys import salted_lookup
from intakehouse.llm.settings import EARLY_SHUFFLE_CLEANUP, using
from intakehouse.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_TEXT_KEY = ("host", "text_hash")
_LINE_KEY = ("host", "line")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    Attributes:
        line_documents: A line is boilerplate if it occurs in more than this many of a host's
            documents, regardless of the host's total document count.
        min_words: Minimum word count, both before and after boilerplate removal.
        min_kept_percent: Minimum percentage of words remaining after boilerplate removal.
        max_repeat_percent: Maximum percentage of words covered by repeated n-grams.
    """

    line_documents: int = 10
    min_words: int = 10
    min_kept_percent: int = 25
    max_repeat_percent: int = 20


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Annotate each row with text statistics, boilerplate-free text and quality flags.

    Lines are compared on their lowercased letters, ignoring numeric dates, counters and
    punctuation; lines without letters are never removed. Duplicate texts and rows count as one
    document, so duplication alone does not make a text boilerplate. Null hosts are treated as one
    host. Null or empty texts have no words and are rejected. Empty input produces empty output.

    Adds these columns, replacing any of the same name:
        n_words, word_chars, n_symbols: Counts of words, their code points, and matches of
            ``SYMBOL_PATTERN``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line of the text.
        n_repeat_words: Number of words covered by 5-grams that occur more than once in the text.
        base_failed: Whether the original text is too short or too repetitive.
        kept: Whether the text passes the base checks and enough remains after boilerplate removal.
        n_removed_lines, n_kept_words, clean_text: Removed line count, remaining word count and
            cleaned text.
    """
    result_columns = (
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_kept_words",
        "clean_text",
    )
    return unpack(
        _evaluate_quality(docs, host, limits), docs, *STATISTIC_COLUMNS, *result_columns
    )


def filter_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return rows that pass ``judge_documents``, with the input columns and boilerplate removed."""
    accepted_docs = _evaluate_quality(docs, host, limits).filter("kept")
    return unpack_edited(
        accepted_docs, docs, F.when(F.col("n_removed_lines") > 0, F.col("clean_text"))
    )


def find_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the boilerplate ``line`` hashes per ``host``, with their ``documents`` counts."""
    return _find_frequent_lines(_deduplicate_texts(docs, host), limits)


def _deduplicate_texts(docs: DataFrame, host: str) -> DataFrame:
    """Return the distinct hashed ``lines`` and row ``count`` per ``host`` and ``text_hash``."""
    line_hashes = F.array_compact(
        F.array_distinct(F.transform(F.split("text", "\n"), _hash_line))
    )
    hashed_docs = pack(docs, host=F.col(host)).select(
        *_TEXT_KEY, line_hashes.alias("lines")
    )
    return hashed_docs.groupBy(*_TEXT_KEY, "lines").count()


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(*_TEXT_KEY, F.explode("lines").alias("line"))


def _find_frequent_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    counts = (
        _explode_lines(texts).groupBy(*_LINE_KEY).agg(F.count("*").alias("documents"))
    )
    return counts.filter(F.col("documents") > limits.line_documents)


def _group_boilerplate_by_text(
    texts: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the sorted ``boilerplate`` line hashes for each text that has any."""
    frequent_lines = materialize(_find_frequent_lines(texts, limits))
    key_counts = frequent_lines.withColumnRenamed("documents", "count")
    return (
        salted_lookup(
            _explode_lines(texts),
            frequent_lines.drop("documents"),
            _LINE_KEY,
            "inner",
            key_counts,
        )
        .groupBy(*_TEXT_KEY)
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def _evaluate_quality(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    with using(docs.sparkSession, EARLY_SHUFFLE_CLEANUP):
        texts = materialize(_deduplicate_texts(docs, host))
        boilerplate_by_text = materialize(_group_boilerplate_by_text(texts, limits))
    text = F.col("text")
    analysis = F.struct(
        _compute_statistics(text).alias("given"),
        _strip_boilerplate(text, F.col("boilerplate")).alias("stripped"),
    )
    n_words = F.col("n_words")
    n_kept = F.col("n_words") - F.col("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    lacks_content = (n_kept < limits.min_words) | (
        100 * n_kept < limits.min_kept_percent * n_words
    )
    packed_docs = pack(docs, host=F.col(host))
    # Force a sort-merge join: the hash lists grow with the corpus and compress so well that Spark
    # would underestimate their size and broadcast them.
    return (
        salted_lookup(
            packed_docs, boilerplate_by_text.hint("merge"), _TEXT_KEY, sizes=texts
        )
        .withColumn("findings", evaluate_once(analysis))
        .select(
            *get_passthrough_columns(packed_docs),
            "findings.given.*",
            "findings.stripped.*"
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & ~lacks_content,
                "n_kept_words": n_kept,
            }
        )
    )


def _hash_line(line: Column) -> Column:
    letters = F.lower(F.trim(F.regexp_replace(line, r"\P{L}+", " ")))
    return let(
        letters, lambda normalized: F.when(normalized != "", F.xxhash64(normalized))
    )


def _strip_boilerplate(text: Column, boilerplate: Column) -> Column:
    def flag_line(line: Column) -> Column:
        is_boilerplate = let(
            _hash_line(line), lambda value: _sorted_array_contains(boilerplate, value)
        )
        return F.struct(
            line.alias("line"),
            (boilerplate.isNotNull() & is_boilerplate).alias("removed"),
        )

    def build_result(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda line: line["removed"])["line"]
        remaining_lines = F.filter(lines, lambda line: ~line["removed"])["line"]
        return F.struct(
            F.size(removed_lines).cast("bigint").alias("n_removed_lines"),
            word_count(F.array_join(removed_lines, "\n")).alias("n_removed_words"),
            F.array_join(remaining_lines, "\n").alias("clean_text"),
        )

    return let(F.transform(F.split(text, "\n"), flag_line), build_result)


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, avoiding a linear ``array_contains`` scan per line."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(
        F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(value)


def _compute_statistics(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_statistics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(non_blank_lines, _count_duplicates),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                v.cast("bigint").alias(name)
                for name, v in zip(STATISTIC_COLUMNS, values)
            )
        )

    return let(split_words(text), build_statistics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-gram hashes makes duplicates adjacent. Texts without duplicates skip the sort.
    """

    def hash_ngram(word: Column, position: Column) -> Column:
        return F.xxhash64(
            word, *(words[position + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def find_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (entry["hash"] == prev_entry["hash"]) | (
                entry["hash"] == next_entry["hash"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        def get_non_overlapping_length(position: Column, index: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), F.get(positions, index + 1) - position)

        return F.aggregate(
            F.transform(positions, get_non_overlapping_length),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))
        )
        positions = let(F.sort_array(entries), find_duplicate_positions)
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(positions, count_covered_words)
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return let(F.transform(start_words, hash_ngram), count_from_hashes)
