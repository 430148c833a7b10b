"""Temperature mixing: rebalance source token proportions and sample a matching training stream.

A source's weight is proportional to its token share raised to an exponent: 1 preserves the original
proportions, and 0 weights all sources equally. Uses only built-in Spark functions. Neither sources
nor blocks are collected to the driver, so there is no limit on their number.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from intakehouse.llm.documents import (
    ROW_KEY,
    evaluate_once,
    pack,
    tie_breaker,
    unpack,
    word_count,
)
from intakehouse.llm.hot_keys import salted_lookup
from intakehouse.operators.joins import lookup
from intakehouse.sources.scratch import materialize

# A single aggregation evaluates every midpoint that the next few bisection steps could need.
_BISECTIONS_PER_PASS = 6
_PASSES = 5
_ROUNDING_TOLERANCE = 1e-12
# Number of leading sort key bits used to bucket permuted blocks into ranges for cumulative sums.
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Training stream settings. Token counts default to word counts unless ``tokens`` is set.

    Attributes:
        target_entropy: Target entropy of the weights, as a fraction of the entropy of uniform
            weights. At 1, only ``max_epochs`` constrains the result.
        max_epochs: Maximum number of passes over a source. Takes priority over ``target_entropy``.
        total_tokens: Length of the stream in tokens. Defaults to the corpus size.
        block_tokens: Mean size in tokens of the document blocks that are permuted.
        seed: Seed for block assignment and permutation.
        source: Name of the source column. Null is treated as a source of its own.
        tokens: Name of an optional column with each row's token count.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    total_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 0
    source: str = "source"
    tokens: str | None = None


def compute_source_weights(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Compute ``source_tokens``, ``exponent``, ``weight`` and token ``budget`` per ``source``.

    The exponent is the largest up to 1 that reaches the target entropy, or else the smallest that
    keeps every source within ``max_epochs``. Sources without tokens are excluded.

    Raises:
        ValueError: If ``total_tokens`` exceeds ``max_epochs`` times the corpus size.
    """
    return _compute_weights(_pack_with_token_counts(docs, mix), mix)


def mix_sources(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Build the training stream, with one output row for each time a document is sampled.

    A source's documents are hashed into blocks. Each epoch permutes the blocks, and sampling stops
    at the budget from ``compute_source_weights``, to within half a document. No document repeats
    until all documents in its source have been sampled. The result is independent of partitioning.

    Rows without tokens, such as null or empty texts, are never sampled. Null ids, duplicate ids and
    duplicate rows are sampled normally. Empty input produces empty output.

    Adds these columns, replacing any of the same name:
        n_tokens, weight: The row's token count and its source's share of the stream.
        epoch: Number of times the row was previously sampled.
        progress: Relative start position of the row's block in the stream, from 0 to 1. Order by
            this, the source and ``token_offset`` to interleave the sources evenly.
        token_offset: Number of tokens sampled from the same source before this row.
    """
    packed_docs = _pack_with_token_counts(docs, mix)
    doc_sizes = materialize(packed_docs.select("source", "draw", "n_tokens"))
    weights = _compute_weights(doc_sizes, mix)
    source_counts = doc_sizes.groupBy("source").count()
    schedule = materialize(
        _schedule_blocks(
            _assign_blocks(doc_sizes, source_counts, weights, mix), weights, mix.seed
        )
    )

    block_window = Window.partitionBy("block").orderBy("draw", "tie")
    offset = F.col("block_offset") + F.col("offset_in_block")
    sampled_docs = (
        _assign_blocks(packed_docs, source_counts, weights, mix)
        .withColumn("offset_in_block", _exclusive_cumsum("n_tokens", block_window))
        .join(schedule, "block")
        .filter(2 * offset + F.col("n_tokens") <= 2 * F.col("budget"))
        .withColumns(
            {
                "token_offset": offset,
                "progress": F.col("block_offset") / F.col("budget"),
            }
        )
    )
    return unpack(
        sampled_docs, docs, "n_tokens", "weight", "epoch", "progress", "token_offset"
    )


def _pack_with_token_counts(docs: DataFrame, mix: MixConfig) -> DataFrame:
    token_count = (
        F.col(mix.tokens).cast("bigint") if mix.tokens else word_count(F.col("text"))
    )
    sampling_hash = F.xxhash64(*ROW_KEY, F.lit(mix.seed))
    return (
        pack(docs, source=F.col(mix.source), n_tokens=token_count, tie=tie_breaker())
        .withColumn("n_tokens", evaluate_once(F.col("n_tokens")))
        .filter(F.col("n_tokens") > 0)
        .withColumn("draw", sampling_hash)
    )


def _compute_weights(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    n_sources, corpus_tokens = sources.agg(F.count("*"), F.sum("source_tokens")).first()
    total_tokens = (
        (corpus_tokens or 0) if mix.total_tokens is None else mix.total_tokens
    )
    exponent, norm = 1.0, 1.0
    if n_sources:
        if total_tokens > mix.max_epochs * corpus_tokens:
            raise ValueError(
                f"{mix.max_epochs} epochs of {corpus_tokens} tokens cannot give {total_tokens}"
            )
        exponent, norm = _bisect_exponent(
            sources, mix.target_entropy * log(n_sources), total_tokens, mix.max_epochs
        )
    weight = F.pow("source_tokens", exponent) / norm
    budget = F.round(weight * total_tokens).cast("bigint")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _bisect_exponent(
    sources: DataFrame, target_entropy: float, total_tokens: int, max_epochs: float
) -> tuple[float, float]:
    """Find the exponent by bisection and return it with its normalization constant.

    Lowering the exponent increases both entropy and repetition.
    """

    def exceeds_max_epochs(point: Row) -> bool:
        return total_tokens * point.weight_per_token > max_epochs + _ROUNDING_TOLERANCE

    def is_lower_bound(point: Row) -> bool:
        return (
            point.entropy >= target_entropy - _ROUNDING_TOLERANCE
            or exceeds_max_epochs(point)
        )

    bracket = (0.0, 1.0)
    for _ in range(_PASSES):
        points = _evaluate_exponents(sources, *bracket)
        if is_lower_bound(points[-1]):
            return points[-1].exponent, points[-1].norm
        while len(points) > 2:
            middle = len(points) // 2
            points = (
                points[middle:]
                if is_lower_bound(points[middle])
                else points[: middle + 1]
            )
        low, high = points
        bracket = (low.exponent, high.exponent)
    best = high if exceeds_max_epochs(low) else low
    return best.exponent, best.norm


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Row]:
    """Return entropy and maximum per-token weight at evenly spaced, ascending exponents."""
    steps = 1 << _BISECTIONS_PER_PASS
    exponents = F.lit([low + (high - low) * step / steps for step in range(steps + 1)])
    raw_weight = F.pow("source_tokens", "exponent")
    norm = F.sum(raw_weight)
    return sorted(
        sources.withColumn("exponent", F.explode(exponents))
        .groupBy("exponent")
        .agg(
            norm.alias("norm"),
            (F.log(norm) - F.sum(raw_weight * F.log(raw_weight)) / norm).alias(
                "entropy"
            ),
            (F.max(raw_weight / F.col("source_tokens")) / norm).alias(
                "weight_per_token"
            ),
        )
        .collect()
    )


def _assign_blocks(
    df: DataFrame, source_counts: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    n_blocks = F.ceil(F.col("source_tokens") / mix.block_tokens).alias("blocks")
    block_key = F.struct("source", F.pmod("draw", "blocks").alias("number"))
    with_block_counts = salted_lookup(
        df, weights.select("source", n_blocks), ["source"], sizes=source_counts
    )
    return with_block_counts.withColumn("block", block_key)


def _schedule_blocks(doc_sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return each ``block`` and ``epoch`` that starts within budget, with its token offset."""
    blocks = doc_sizes.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"))
    last_epoch = F.floor((F.col("budget") - 1) / F.col("source_tokens"))
    block_epochs = materialize(
        lookup(blocks, weights.filter(F.col("budget") > 0), ["source"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn("order", F.xxhash64("block", "epoch", F.lit(seed)))
        .withColumn("range", F.shiftright("order", 64 - _RANGE_BITS))
    )
    # Use a two-level cumulative sum so that no single task processes all blocks of a large source.
    keys = ["source", "epoch", "range"]
    epoch_window = Window.partitionBy("source", "epoch").orderBy("range")
    range_window = Window.partitionBy(*keys).orderBy("order", "block")
    range_offsets = (
        block_epochs.groupBy(*keys)
        .agg(F.sum("size").alias("size"))
        .select(*keys, _exclusive_cumsum("size", epoch_window).alias("range_offset"))
    )
    epoch_offset = F.col("epoch") * F.col("source_tokens")
    offset = (
        epoch_offset + F.col("range_offset") + _exclusive_cumsum("size", range_window)
    )
    return (
        lookup(block_epochs, range_offsets, keys)
        .select("block", "epoch", "weight", "budget", offset.alias("block_offset"))
        .filter(F.col("block_offset") < F.col("budget"))
    )


def _exclusive_cumsum(column: str, window: Window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )
