"""Compare generic operators with plain Python, using low thresholds to cover every code path."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from functools import cache
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending, descending
from intakehouse.operators import joins, multisets, ranking, similarity
from intakehouse.operators.allocation import allocate_in_turn
from intakehouse.operators.as_of import join_as_of
from intakehouse.operators.cooccurrence import cooccurring_pairs
from intakehouse.operators.graphs import connected_components
from intakehouse.operators.profiling import missing_value_drift
from intakehouse.operators.sampling import stratified_sample
from intakehouse.operators.similarity import similar_pairs
from intakehouse.operators.versions import Scd2Spec
from tests.support import to_multiset, get_final_plan, create_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rng() -> random.Random:
    return random.Random(0)


@pytest.fixture
def groups(rng) -> dict[str | None, list[int | None]]:
    """Return values by key in ascending order, with ties, nulls and one hot key."""
    sizes = {"hot": 200, None: 30, "few": 3, "one": 0}
    return {
        key: [*sorted(rng.choices(range(9), k=size)), None]
        for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups, rng):
    pairs = [(key, value) for key, values in groups.items() for value in values]
    return create_df(
        spark, "key string, value int", rng.sample(pairs, len(pairs))
    ).repartition(5)


def test_semi_and_anti_joins_are_null_safe(spark, rows):
    right_df = create_df(spark, "key string", [(None,), (None,), ("few",), ("absent",)])
    assert to_multiset(joins.semi_join(rows, right_df, ["key"]), "key") == {
        (None,): 31,
        ("few",): 4,
    }
    assert to_multiset(joins.anti_join(rows, right_df, ["key"]), "key") == {
        ("hot",): 201,
        ("one",): 1,
    }


def test_returns_top_n_rows_per_key(rows, groups):
    top_df = ranking.top_per_key(rows, ["key"], descending("value"), 2)
    assert to_multiset(top_df) == to_multiset(
        (key, value, rank)
        for key, values in groups.items()
        for rank, value in enumerate(values[::-1][:2], start=1)
    )


def test_marks_exactly_one_first_row_per_key(rows, groups):
    assert to_multiset(
        ranking.mark_first_per_key(rows, ["key"], ascending("value"), "first")
    ) == to_multiset(
        (key, value, i == 0)
        for key, values in groups.items()
        for i, value in enumerate(values)
    )


@pytest.mark.parametrize("hot_rows", [10, 1_000])
def test_ranks_match_with_and_without_skew_handling(rows, groups, hot_rows):
    assert to_multiset(
        ranking.rank_per_key(rows, ["key"], ascending("value"), "rank", hot_rows)
    ) == to_multiset(
        (key, value, rank)
        for key, values in groups.items()
        for rank, value in enumerate(values, start=1)
    )


@pytest.mark.parametrize("hot_rows", [10, 1_000])
def test_lag_and_lead_match_with_and_without_skew_handling(rows, groups, hot_rows):
    result = ranking.with_lag_and_lead(
        rows, ["key"], ascending("value"), F.col("value"), hot_rows
    )
    assert to_multiset(result) == to_multiset(
        (key, *row)
        for key, values in groups.items()
        for row in zip(values, [None, *values], [*values[1:], None])
    )


def test_applying_change_feed_reproduces_new_multiset(spark, rows, rng):
    changed_rows = [
        (rng.choice(["hot", "new", None]), rng.choice([0, 1, None])) for _ in range(99)
    ]
    new_df = create_df(spark, "key string, value int", [*changed_rows, ("one", None)])
    feed = multisets.change_feed(rows, new_df)
    assert to_multiset(feed.filter("change = 'added'").drop("change")) == to_multiset(
        new_df
    ) - to_multiset(rows)
    assert to_multiset(multisets.apply_changes(rows, feed, ["key"])) == to_multiset(
        new_df
    )


def test_repeat_rows_splits_large_counts_across_partitions(spark):
    counts_df = create_df(
        spark, "key string, n int", [("a", 100), ("b", 1), ("c", 0), ("d", None)]
    )
    repeated_df = multisets.repeat_rows(counts_df, "n", piece=7)
    assert to_multiset(repeated_df) == {("a",): 100, ("b",): 1}
    assert max(to_multiset(repeated_df.select(F.spark_partition_id())).values()) < 100


@pytest.mark.parametrize("slice_items", [2, 64])
def test_cooccurrence_counts_every_ordered_pair(spark, rng, slice_items):
    lists = [rng.sample(range(7), rng.randint(1, 7)) for _ in range(40)]
    items = [
        (list_id, item) for list_id, item_list in enumerate(lists) for item in item_list
    ]
    pairs_df = cooccurring_pairs(
        create_df(spark, "list int, n int", items), ["list"], "n", slice_items
    )
    expected = Counter(
        pair for item_list in lists for pair in permutations(item_list, 2)
    )
    totals_df = pairs_df.groupBy("item", "partner").sum("lists")
    assert to_multiset(totals_df) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize("short_history", [5, 1_000])
def test_as_of_join_finds_effective_version_in_short_and_long_histories(
    spark, rng, short_history
):
    days = [date(1969, 12, 10) + timedelta(n) for n in range(45)] + [date.min, date.max]
    versions = [
        (
            rng.choice([1, 1, 1, version_sk % 7]),
            rng.choice(days),
            version_sk,
            rng.choice([*days, None]),
        )
        for version_sk in range(50)
    ]
    lookups = [(key, day) for key in range(8) for day in days]

    def find_effective_version(key: int, day: date) -> int | None:
        matches = [
            v
            for v in versions
            if v[0] == key and v[1] <= day and (not v[3] or day < v[3])
        ]
        return max(matches)[2] if matches else None

    result = join_as_of(
        create_df(spark, "key int, day date", lookups),
        "day",
        create_df(
            spark, "key int, valid_from date, version_sk int, valid_to date", versions
        ),
        Scd2Spec(("key",), (), "valid_from"),
        [],
        short_history,
    )
    expected = ((key, day, find_effective_version(key, day)) for key, day in lookups)
    assert to_multiset(result, "key", "day", "version.version_sk") == to_multiset(
        expected
    )


def test_connected_components_handle_long_chains_and_large_stars(spark, rng):
    nodes = rng.sample(range(-50, 250), 300)
    chain = nodes[:130]
    star = nodes[130:297]
    pair = nodes[297:299]
    isolated = nodes[299]
    star_edges = ((star[0], node) for node in star)
    edges = [*pairwise(chain), *star_edges, pair, pair[::-1], (isolated, isolated)]
    assert to_multiset(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == to_multiset(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    )


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize(("crowd", "tile_rows"), [(0, 2), (4, 1_000), (1_000, 1_000)])
def test_similar_pairs_match_brute_force(spark, rng, crowd, tile_rows):
    def insert_random_chars(base: str) -> str:
        pos = rng.randint(0, len(base))
        return (
            base[:pos] + "".join(rng.choices("ab😀", k=rng.randint(0, 6))) + base[pos:]
        )

    names = [insert_random_chars("") for _ in range(90)] + [
        insert_random_chars("abcdef" * 10 + "gh") for _ in range(30)
    ]
    rows = [(i, rng.choice([1, 1, 2, None]), name) for i, name in enumerate(names)]
    people_df = create_df(
        spark, "id int, block int, name string", [*rows, (-1, 1, None)]
    )
    assert to_multiset(
        similar_pairs(people_df, "id", ["block"], "name", 2, crowd, tile_rows)
    ) == to_multiset(
        (a[0], b[0], edits(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] and a[1] == b[1] and edits(a[2], b[2]) <= 2
    )


@pytest.mark.parametrize("task_rows", [40, 1_000])
def test_only_oversized_blocks_shuffle_by_signature(spark, rng, monkeypatch, task_rows):
    monkeypatch.setattr(similarity, "TASK_ROWS", task_rows)
    rows = [
        (n, min(n % 4, 1), "".join(rng.choices("abc", k=rng.randint(0, 8))))
        for n in range(80)
    ]
    people_df = create_df(spark, "id int, block int, name string", rows)
    pairs_df = similar_pairs(people_df, "id", ["block"], "name", 2)
    assert ("hashpartitioning(signature" in get_final_plan(pairs_df)) == (
        task_rows < 60
    )
    assert to_multiset(pairs_df) == to_multiset(
        (a[0], b[0], edits(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and edits(a[2], b[2]) <= 2
    )


def test_large_block_of_long_names_uses_tiled_join(spark, rng, capsys):
    names = ["x" * 76 + "".join(rng.choices("abcdefgh", k=24)) for _ in range(2_000)]
    typos = [name[:80] + name[81:] for name in names[:10]] + [
        "yy" + n[2:] for n in names[10:20]
    ]
    rows = ((i, 1, name) for i, name in enumerate(names + typos))
    people_df = create_df(spark, "id int, block int, name string", rows)
    pairs_df = similar_pairs(people_df, "id", ["block"], "name", 2, tile_rows=250)
    assert to_multiset(pairs_df) == to_multiset(
        (n, 2_000 + n, 1 if n < 10 else 2) for n in range(20)
    )
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"hashpartitioning\(signature#\d+L, a_tile#\d+L, b_tile#\d+L", plan
    )


@pytest.mark.parametrize("block_turns", [9, 1_000])
def test_batched_allocation_matches_sequential_allocation(spark, rng, block_turns):
    capacities = {
        (pool, option): rng.randint(0, 12) for pool in (1, 2) for option in "abcd"
    }
    choices = [
        (pool, turn, option, choice_no)
        for pool in (1, 2)
        for turn in range(45)
        for choice_no, option in enumerate(
            rng.sample("abcde", rng.randint(1, 4)), start=1
        )
    ]
    remaining_capacity = Counter(capacities)
    expected = {}
    for pool, turn, option, choice_no in choices:
        if (pool, turn) not in expected and remaining_capacity[pool, option]:
            remaining_capacity[pool, option] -= 1
            expected[pool, turn] = (pool, turn, option, choice_no)

    capacity_rows = [(*option, count) for option, count in capacities.items()]
    result = allocate_in_turn(
        create_df(
            spark, "pool int, turn bigint, option string, choice_no int", choices
        ),
        create_df(spark, "pool int, option string, places bigint", capacity_rows),
        block_turns,
    )
    assert to_multiset(result) == to_multiset(expected.values())


def test_drift_requires_large_and_statistically_significant_change(spark):
    # (missing, populated) counts per load: baseline, small change, tiny sample and real drift.
    loads = [(0, 5_000), (200, 4_800), (1, 9), (40, 60)]
    rows = [
        (load, value)
        for load, (missing, populated) in enumerate(loads)
        for value in [" nil"] * missing + ["x"] * populated
    ]
    drift = missing_value_drift(
        create_df(spark, "load int, a string", rows), ["a"], ["NIL"], "load"
    )
    assert to_multiset(drift.filter("drifted"), "load", "missing_share") == to_multiset(
        [(3, 0.4)]
    )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1_001).withColumn(
        "stratum", F.when(F.col("id") > 0, F.col("id") % 2)
    )
    baseline, shuffled, reseeded = (
        to_multiset(
            stratified_sample(source_df, ["stratum"], "id", one_in=50, seed=seed)
        )
        for source_df, seed in ((df, 0), (df.repartition(3), 0), (df, 1))
    )
    assert baseline == shuffled != reseeded
    assert Counter(row[1:] for row in baseline) == {
        (0, 500): 10,
        (1, 500): 10,
        (None, 1): 1,
    }
