"""Parallel allocation of limited capacity in priority order (serial dictatorship).

Turns are partitioned into blocks. Each block is allocated independently, initially assuming that
earlier blocks used no capacity. Cumulative counts then give each block's remaining capacity, and
blocks that exceeded it are reallocated. Remaining capacity never increases, so the loop converges,
and the result is identical to a sequential allocation. Popular options do not cause skew because
only their counts are combined across blocks.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.operators.joins import lookup, semi_join, anti_join, union_all
from intakehouse.sources.scratch import materialize

TURNS_PER_BLOCK = 100_000

_BLOCK_KEYS = ["pool", "block"]
_OFFER_KEYS = [*_BLOCK_KEYS, "option"]


def allocate_in_turn(
    choices: DataFrame, capacities: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Assign each turn its highest-ranked option with remaining capacity, if any.

    Args:
        choices: Non-null columns ``pool``, ``turn``, ``option`` and ``choice_no``. Pools are
            allocated independently; within a pool, lower turns have priority.
        capacities: The capacity, in column ``places``, of each ``pool`` and ``option``.
        turns_per_block: Number of consecutive turns processed by one task.
    """
    columns = ["pool", "turn", "option", "choice_no"]
    choices = materialize(
        lookup(
            choices.select(*columns), capacities, ["pool", "option"], "inner"
        ).withColumn("block", F.expr(f"turn div {turns_per_block}"))
    )
    option_window = Window.partitionBy("pool", "option").orderBy("block")
    allocated_before = F.sum("taken").over(option_window) - F.col("taken")

    pending_offers = (
        choices.select(*_OFFER_KEYS, "places")
        .distinct()
        .withColumn("room", F.col("places"))
    )
    pending_choices = choices
    retained_usage = []
    attempts = []
    for attempt in count():
        allocations = materialize(
            _allocate_blocks(pending_choices.drop("places"), pending_offers)
        )
        attempts.append(allocations.withColumn("attempt", F.lit(attempt)))
        attempt_usage = pending_offers.join(
            allocations.groupBy(*_OFFER_KEYS).count(), _OFFER_KEYS, "left"
        ).select(
            *_OFFER_KEYS,
            "places",
            F.coalesce("count", F.lit(0)).alias("taken"),
            F.lit(attempt).alias("attempt"),
        )
        usage = materialize(
            union_all([attempt_usage, *retained_usage]).withColumn(
                "room", F.greatest(F.col("places") - allocated_before, F.lit(0))
            )
        )
        over_capacity = usage.where(F.col("taken") > F.col("room"))
        if over_capacity.isEmpty():
            return semi_join(
                union_all(attempts), usage, [*_BLOCK_KEYS, "attempt"]
            ).select(*columns)
        pending_offers = semi_join(usage, over_capacity, _BLOCK_KEYS)
        pending_choices = semi_join(choices, over_capacity, _BLOCK_KEYS)
        retained_usage = [anti_join(usage, over_capacity, _BLOCK_KEYS).drop("room")]


def _allocate_blocks(choices: DataFrame, offers: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this module.
    def allocate_block(choices_pdf, offers_pdf):
        remaining = dict(zip(offers_pdf["option"], offers_pdf["room"].tolist()))
        choices_pdf = choices_pdf.sort_values(["turn", "choice_no"])
        allocated_indices, last_allocated_turn = [], None
        for i, (turn, option) in enumerate(
            zip(choices_pdf["turn"].tolist(), choices_pdf["option"])
        ):
            if turn != last_allocated_turn and remaining[option] > 0:
                remaining[option] -= 1
                allocated_indices.append(i)
                last_allocated_turn = turn
        return choices_pdf.iloc[allocated_indices]

    capacities = offers.select(
        *(F.col(name).alias(name) for name in (*_OFFER_KEYS, "room"))
    )
    blocks = choices.groupBy(*_BLOCK_KEYS).cogroup(capacities.groupBy(*_BLOCK_KEYS))
    return blocks.applyInPandas(allocate_block, choices.schema)
