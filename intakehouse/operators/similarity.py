"""An exact edit-distance self-join that avoids comparing all pairs within a block.

Texts are compared only if they share a signature, which any two texts within the edit threshold
are guaranteed to do. Segment signatures are tried first, because each text has few of them. Texts
with a hot segment are joined on deletion variants instead, which are more numerous but far more
selective. Long texts have too many variants, so their hot groups are split into tiles and compared
across many tasks.

Signatures are much larger than their texts, so a moderately sized block is sent to a single task
that generates and matches them locally. Only large or skewed blocks shuffle their signatures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.operators.joins import lookup, semi_join
from intakehouse.sources.scratch import materialize

# A segment signature is hot if more than this many texts in a block share it.
HOT_SIGNATURE_THRESHOLD = 16
# Texts longer than this have too many deletion variants.
LONG_TEXT_LENGTH = 64
# Rows per tile side when pairing rows that share a text, or long texts that share a segment.
TILE_ROWS = 1_000
# Target rows per task, and the maximum size of a block that is matched within a single task.
TASK_ROWS = 100_000

_SIDES = ("first", "second")


def similar_pairs(
    df: DataFrame,
    key: str,
    block: Sequence[str],
    text: str,
    max_edits: int,
    hot_threshold: int = HOT_SIGNATURE_THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return every pair of rows in the same block whose texts are at most ``max_edits`` apart.

    The key must be unique within a block. Rows with a null in the block or text are skipped.

    Returns:
        Columns ``id_a`` (the lower key), ``id_b`` (the higher key) and ``edits``.
    """
    df = materialize(
        df.dropna(subset=[*block, text]).select(
            F.struct(*block).alias("block"),
            F.col(text).alias("text"),
            F.col(key).alias("id"),
        )
    )
    # A hash collision only co-locates blocks; every pair is still checked for block equality.
    df = df.withColumn("block_hash", F.xxhash64("block"))
    skewed_blocks = _find_skewed_blocks(df, max_edits, tile_rows)
    num_partitions = max(
        df.count() // TASK_ROWS, df.sparkSession.sparkContext.defaultParallelism
    )
    if skewed_blocks.isEmpty():
        return _pairs_within_partitions(df, max_edits, num_partitions)
    regular, skewed = (
        lookup(df, skewed_blocks, ["block_hash"], how) for how in ("anti", "semi")
    )
    return _pairs_within_partitions(regular, max_edits, num_partitions).union(
        _pairs_across_partitions(skewed, max_edits, hot_threshold, tile_rows)
    )


def _find_skewed_blocks(df: DataFrame, max_edits: int, tile_rows: int) -> DataFrame:
    """Find blocks too large for one task, or in which over ``tile_rows`` rows share a segment."""
    size = F.col("count")
    sizes = materialize(
        df.groupBy("block_hash").count().filter(size > min(tile_rows, TASK_ROWS))
    )
    if sizes.isEmpty():
        return sizes.drop("count")
    midsize_df = lookup(df, sizes.filter(size <= TASK_ROWS), ["block_hash"], "semi")
    signature_counts = (
        _segment_signatures(midsize_df, max_edits, slack=0)
        .groupBy("block_hash", "signature")
        .count()
    )
    skewed = sizes.filter(size > TASK_ROWS).union(
        signature_counts.filter(size > tile_rows).drop("signature")
    )
    return materialize(skewed.select("block_hash").distinct())


def _pairs_within_partitions(
    df: DataFrame, max_edits: int, num_partitions: int
) -> DataFrame:
    """Find similar pairs with a single shuffle that keeps each block in one partition."""
    multi_row_blocks = (
        df.repartition(num_partitions, "block_hash")
        .withColumn("count", F.count("*").over(Window.partitionBy("block_hash")))
        .filter(F.col("count") > 1)
        .withColumn("sketch", _bigram_sketch())
    )
    is_index_segment = (F.col("shorter") == 0) & (F.col("shift") == 0)
    index_rows = F.collect_list(
        F.when(is_index_segment, F.struct("id", "block", "text", "sketch"))
    )
    row_id, other = F.col("id"), F.col("other")
    # Equal-length texts match in both directions, so keep only one.
    is_canonical = (other["id"] < row_id) | (
        (F.col("shorter") > 0) & (other["id"] != row_id)
    )
    passes_prefilter = (
        F.bit_count(F.col("sketch").bitwiseXOR(other["sketch"])) <= 4 * max_edits
    )
    edits = F.when(
        is_canonical & passes_prefilter, F.levenshtein("text", other["text"], max_edits)
    )
    return (
        _segment_signatures(multi_row_blocks, max_edits, slack=max_edits)
        .withColumn(
            "other", index_rows.over(Window.partitionBy("block_hash", "signature"))
        )
        .withColumn("other", F.explode(other))
        .filter((edits >= 0) & (F.col("block") == other["block"]))
        .select(
            F.least(row_id, other["id"]),
            F.greatest(row_id, other["id"]),
            edits,
            "block",
        )
        .toDF("id_a", "id_b", "edits", "block")
        .distinct()
        .drop("block")
    )


def _pairs_across_partitions(
    df: DataFrame, max_edits: int, hot_threshold: int, tile_rows: int
) -> DataFrame:
    """Find similar pairs in blocks of any size by joining on signatures."""
    multi_row_blocks = df.groupBy("block").count().filter(F.col("count") > 1)
    texts = materialize(
        lookup(df, multi_row_blocks, ["block"], "semi")
        .groupBy("block", "text")
        .count()
        .withColumn("text_no", F.monotonically_increasing_id())
        .withColumn("tiles", F.ceil(F.col("count") / tile_rows))
    )

    self_pairs = texts.filter(F.col("count") > 1).select("text_no", "text_no")
    pairs = _candidate_pairs(texts, max_edits, hot_threshold, tile_rows).union(
        self_pairs
    )
    for side in _SIDES:
        details = texts.select("text_no", F.struct("block", "text", "tiles"))
        pairs = lookup(pairs, details.toDF(f"{side}_no", side), [f"{side}_no"], "inner")
    matches = pairs.withColumn(
        "edits", F.levenshtein("first.text", "second.text", max_edits)
    ).filter((F.col("edits") >= 0) & (F.col("first.block") == F.col("second.block")))
    return _expand_to_row_pairs(matches, lookup(df, texts, ["block", "text"], "inner"))


def _candidate_pairs(
    texts: DataFrame, max_edits: int, hot_threshold: int, tile_rows: int
) -> DataFrame:
    """Return deduplicated ``text_no`` pairs of different texts that may be within ``max_edits``."""
    index = _segment_signatures(texts, max_edits, slack=0)
    probes = _segment_signatures(texts, max_edits, slack=max_edits)
    hot_signatures = materialize(
        index.groupBy(
            "signature", (F.length("text") > LONG_TEXT_LENGTH).alias("is_long")
        )
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > hot_threshold)
    )
    is_long = F.col("is_long")
    has_short, has_long = hot_signatures.agg(
        F.bool_or(~is_long), F.bool_or(is_long)
    ).first()
    rare_index = (
        lookup(index, hot_signatures, ["signature"], "anti")
        if has_short or has_long
        else index
    )
    pairs = _join_on_signature(rare_index, probes)
    if has_short:
        hot_probes = lookup(
            probes, hot_signatures.filter(~is_long), ["signature"], "semi"
        )
        variants = _deletion_signatures(
            semi_join(texts, hot_probes, ["text_no"]), max_edits
        )
        pairs = pairs.union(_join_on_signature(variants, variants))
    if has_long:
        tiles_per_side = F.ceil(F.col("holders") / tile_rows).alias("side")
        tile_grids = hot_signatures.filter(is_long).select("signature", tiles_per_side)
        pairs = pairs.union(
            _similar_pairs_by_tile(index, probes, tile_grids, max_edits)
        )
    return pairs.distinct()


def _similar_pairs_by_tile(
    index: DataFrame, probes: DataFrame, tile_grids: DataFrame, max_edits: int
) -> DataFrame:
    """Match each hot signature's texts on a square tile grid, filtering within each task."""
    join_keys = ["signature", "a_tile", "b_tile"]
    # A fixed partition count keeps adaptive execution from coalescing small but expensive tiles.
    num_partitions = index.sparkSession.sparkContext.defaultParallelism

    def partition_by_tile(texts: DataFrame, side: str, other_side: str) -> DataFrame:
        hot_texts = lookup(texts, tile_grids, ["signature"], "inner").withColumn(
            "sketch", _bigram_sketch()
        )
        tiled = hot_texts.select(
            "signature",
            F.col("text_no").alias(side),
            F.col("text").alias(f"{side}_text"),
            F.col("sketch").alias(f"{side}_sketch"),
            F.pmod(F.xxhash64("text_no"), "side").alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), F.col("side") - 1)).alias(
                f"{other_side}_tile"
            ),
        )
        return tiled.repartition(num_partitions, *join_keys)

    passes_prefilter = (
        F.bit_count(F.col("a_sketch").bitwiseXOR(F.col("b_sketch"))) <= 4 * max_edits
    )
    is_match = passes_prefilter & (F.levenshtein("a_text", "b_text", max_edits) > 0)
    # Equal-length texts match in both directions, so keep only one.
    is_canonical = (F.col("a") < F.col("b")) | (
        F.length("a_text") != F.length("b_text")
    )
    return (
        partition_by_tile(index, "a", "b")
        .join(partition_by_tile(probes, "b", "a").hint("merge"), join_keys)
        .filter(is_canonical & is_match)
        .select(
            F.least("a", "b").alias("first_no"), F.greatest("a", "b").alias("second_no")
        )
    )


def _bigram_sketch() -> Column:
    """Build a 64-bit sketch. Each bigram flips one bit, so an edit changes at most four bits."""

    def flip_bit(acc: Column, position: Column) -> Column:
        bit_index = F.pmod(F.hash(F.substring("text", position, 2)), 64)
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.length("text") - 1), F.lit(0).cast("bigint"), flip_bit
    )


def _segment_signatures(texts: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Generate signatures by splitting each text into ``max_edits + 1`` segments.

    At least one segment must then be unedited (Li et al., "Pass-Join", 2011). Zero slack gives the
    index signatures: the text's own segments. Positive slack gives the probe signatures: its
    substrings at every position to which a segment of an equal or shorter text could have shifted.
    """
    num_segments = max_edits + 1
    alignments = ", ".join(
        f"({segment}, {length_diff}, {shift})"
        for segment in range(num_segments)
        for length_diff in range(slack + 1)
        for shift in range(-slack, slack + 1)
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    )
    length = F.length("text") - F.col("shorter")
    start = F.floor(length * F.col("segment") / num_segments).cast("int")
    end = F.floor(length * (F.col("segment") + 1) / num_segments).cast("int")
    substring = F.col("text").substr(start + F.col("shift") + 1, end - start)
    return texts.selectExpr(
        "*", f"inline(array({alignments})) AS (segment, shorter, shift)"
    ).withColumn("signature", F.xxhash64("block", length, "segment", substring))


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for every way of deleting up to ``max_edits`` characters."""
    # Exploding the variants grows the data about 100x, so repartition first.
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    variants = texts.repartition(num_partitions, F.xxhash64("text_no")).select(
        "text_no", F.xxhash64("block").alias("block"), "text", F.lit(1).alias("at")
    )
    for _ in range(max_edits):
        # Deleting just past the end is a no-op, which keeps the variants with fewer deletions.
        positions = F.sequence(F.col("at"), F.length("text") + 1)
        variants = variants.withColumn("at", F.explode(positions)).withColumn(
            "text", F.overlay("text", F.lit(""), "at", F.lit(1))
        )
    return variants.withColumn("signature", F.xxhash64("block", "text"))


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    def select_side(texts: DataFrame, side: str) -> DataFrame:
        return texts.select("signature", F.col("text_no").alias(side))

    # Spark underestimates the size of exploded rows; the hint prevents a broadcast join.
    return (
        select_side(left, "a")
        .join(select_side(right, "b").hint("merge"), "signature")
        .filter(F.col("a") != F.col("b"))
        .select(
            F.least("a", "b").alias("first_no"), F.greatest("a", "b").alias("second_no")
        )
    )


def _expand_to_row_pairs(pairs: DataFrame, df: DataFrame) -> DataFrame:
    """Expand text pairs to row pairs, salting by tile to avoid skew from duplicate texts."""
    salted = df.select("text_no", F.pmod(F.xxhash64("id"), "tiles"), "id")
    for side in _SIDES:
        tiles = F.sequence(F.lit(0), F.col(side)["tiles"] - 1)
        pairs = pairs.withColumn(f"{side}_tile", F.explode(tiles))
    for side in _SIDES:
        join_keys = [f"{side}_no", f"{side}_tile"]
        pairs = lookup(
            pairs,
            salted.toDF(*join_keys, f"{side}_id").hint("merge"),
            join_keys,
            "inner",
        )
    return pairs.filter(
        (F.col("edits") > 0) | (F.col("first_id") < F.col("second_id"))
    ).select(
        F.least("first_id", "second_id").alias("id_a"),
        F.greatest("first_id", "second_id").alias("id_b"),
        "edits",
    )
