"""Co-occurrence counts for items that appear in the same list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of a list's items to expand into pairs from a single row.
ITEMS_PER_SLICE = 64


def cooccurring_pairs(
    items: DataFrame,
    list_keys: Sequence[str],
    item_col: str,
    slice_size: int = ITEMS_PER_SLICE,
) -> DataFrame:
    """Return co-occurring ``item`` and ``partner`` pairs, weighted by a partial count of ``lists``.

    ``items`` must be deduplicated within each list, so that list length is bounded by the number
    of distinct items. Identical lists are expanded once, and long lists are sliced across tasks.
    Sum ``lists`` immediately so that pairs are aggregated map-side instead of being shuffled.
    """
    lists = (
        items.groupBy(*list_keys)
        .agg(F.sort_array(F.collect_list(item_col)).alias("_items"))
        .filter(F.size("_items") > 1)
    )
    slice_starts = F.sequence(F.lit(1), F.size("_items"), F.lit(slice_size))
    return (
        lists.select("_items", F.explode(slice_starts).alias("_start"))
        .groupBy("_items", "_start")
        .agg(F.count("*").alias("lists"))
        .withColumn("item", F.explode(F.slice("_items", F.col("_start"), slice_size)))
        .select("item", F.explode("_items").alias("partner"), "lists")
        .filter(F.col("item") != F.col("partner"))
    )
