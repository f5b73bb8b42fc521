"""Test that generic operators match reference results and spread hot keys (a third or more of the rows) across tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lag, last, row_number, spark_partition_id

from placelake.operators import joins
from placelake.operators.components import connected_components
from placelake.operators.itemsets import find_frequent_itemsets
from placelake.operators.ranking import top_k
from placelake.operators.sequences import (
    join_as_of,
    add_lag_columns,
    merge_intervals,
    slice_groups,
)
from tests import by_hand
from tests.helpers import (
    NO_BROADCAST_CONF,
    at,
    make_df,
    sort_rows,
    get_executed_plan,
    collect_sorted,
    settings,
)

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows share a key and two thirds of those share a tick."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 999) AS key",
        "if(id % 3 > 0, 5, pmod(hash(id), 100)) AS tick",
        "if(pmod(hash(id, 1), 2000) = 0 OR id % 14 = 1, string(id), NULL) AS value",
    )


def test_add_lag_columns_matches_window_functions(skewed):
    window = Window.partitionBy("key").orderBy("tick", "id")
    expected = skewed.select(
        "*",
        last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lag("id").over(window),
        row_number().over(window),
    )
    actual = add_lag_columns(
        skewed,
        ["key"],
        ["tick", "id"],
        {"seen": col("value"), "previous": col("id")},
        number="n",
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_slices_stay_small_with_skewed_key_and_sort_column(skewed):
    slice_sizes = (
        slice_groups(skewed, ["key"], ["tick", "id"]).groupBy("key", "_slice").count()
    )
    assert max(size for (size,) in collect_sorted(slice_sizes, "count")) < NUM_ROWS / 8


def test_add_lag_columns_handles_empty_input(skewed):
    assert add_lag_columns(skewed.limit(0), ["key"], ["id"], number="n").count() == 0


def test_as_of_join_is_inclusive_and_breaks_ties_by_highest_id(spark):
    events = make_df(
        spark,
        "area int, ts timestamp_ntz, id int",
        [(1, at(-1), 1), (1, at(0), 2), (1, at(9), 3), (2, at(9), 4)],
    )
    states = make_df(
        spark,
        "area int, ts timestamp_ntz, run int",
        [(1, at(0), 8), (1, at(0), 7), (1, at(10), 9)],
    )
    matched = join_as_of(events, states, ["area"], "id", "run").select(
        "id", "state.run"
    )
    assert collect_sorted(matched) == [(1, None), (2, 8), (3, 8), (4, None)]


def test_merge_intervals_matches_sweep_line_reference(spark):
    rng = random.Random(4)
    intervals = [
        (
            rng.randrange(3),
            start := rng.randrange(0, 9000, 10),
            start + rng.choice([0, 0, 0, 20, 200]),
        )
        for _ in range(400)
    ]
    merged = []
    for key, start, end in sorted(intervals):
        if merged and merged[-1][0] == key and start - merged[-1][2] <= 30:
            merged[-1][2:] = max(end, merged[-1][2]), merged[-1][3] + 1
        else:
            merged.append([key, start, end, 1])
    df = make_df(
        spark,
        "key int, start_ts timestamp_ntz, end_ts timestamp_ntz, n int",
        [(k, at(a), at(b), 1) for k, a, b in intervals],
    )
    assert collect_sorted(merge_intervals(df, ["key"], 30, {"n": "sum"})) == [
        (k, at(a), at(b), n) for k, a, b, n in merged
    ]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_row_number_window(skewed, k):
    order_by = [desc("tick"), "id"]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    ).filter(f"n <= {k}")
    assert collect_sorted(top_k(skewed, order_by, k, ["key"])) == collect_sorted(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookup_joins_match_plain_join(spark, skewed, how):
    lookup = spark.range(1000).selectExpr("id % 500 AS key", "id AS found")
    expected = collect_sorted(skewed.join(lookup, "key", how))
    assert collect_sorted(joins.join_lookup(skewed, lookup, ["key"], how)) == expected
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted(joins.join_lookup(skewed, lookup, ["key"], how)) == expected
        )


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_bulky_lookup_uses_sort_merge_join_and_matches_plain_join(spark, skewed, how):
    lookup = spark.range(1000).selectExpr("id % 500 AS key", "id AS found")
    joined = joins.join_lookup(skewed, lookup, ["key"], how, bulky=True)
    assert "SortMergeJoin" in get_executed_plan(joined)
    assert collect_sorted(joined) == collect_sorted(skewed.join(lookup, "key", how))


@pytest.mark.parametrize(
    ("left", "right"), [("bigint", "int"), ("int", "double"), ("bigint", "string")]
)
def test_broadcast_and_salted_lookup_joins_coerce_join_key_types(
    spark, skewed, left, right
):
    df = skewed.selectExpr("id", f"{left}(key) AS key")
    lookup = spark.range(9).selectExpr(f"{right}(id) AS key")
    for conf in ({}, NO_BROADCAST_CONF):
        with settings(spark, conf):
            assert collect_sorted(
                joins.join_lookup(df, lookup, ["key"])
            ) == collect_sorted(df.join(lookup, "key"))


@pytest.mark.parametrize("value", ["{}", "array(struct({}))", "map(1, {})"])
def test_broadcast_limit_applies_to_uncompressed_lookup_size(spark, value):
    value_expr = value.format("repeat('x', 20000)")
    assert joins.MaterializedLookup(
        spark.range(10).selectExpr("id", f"{value_expr} AS value")
    ).fits_broadcast
    assert not joins.MaterializedLookup(
        spark.range(2000).selectExpr("id", f"{value_expr} AS value")
    ).fits_broadcast


def test_lookup_over_broadcast_limit_spreads_hot_key_across_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = joins.join_lookup(skewed, spark.range(999).toDF("key"), ["key"])
        assert "SortMergeJoin" in get_executed_plan(joined)
        partition_sizes = Counter(collect_sorted(joined.select(spark_partition_id())))
    assert (
        sum(partition_sizes.values()) == NUM_ROWS
        and max(partition_sizes.values()) < NUM_ROWS / 10
    )


@pytest.mark.parametrize("name_of", [int, str])
def test_connected_components_handles_chains_stars_and_random_edges_in_small_chunks(
    spark, name_of
):
    rng = random.Random(5)
    chain = rng.sample(range(3000), 3000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4000, 6000)),
        (7000, 7000),
        (4001, 5000),
    ]
    edges += [
        (rng.randrange(8000, 9000), rng.randrange(8000, 9000)) for _ in range(450)
    ]
    edges = [(name_of(a), name_of(b)) for a, b in edges]
    node_type = "bigint" if name_of is int else "string"
    labels = collect_sorted(
        connected_components(
            make_df(spark, f"a {node_type}, b {node_type}", edges), edges_per_chunk=500
        )
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == by_hand.reference_components(nodes, edges)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(6)
    baskets = [
        (group, rng.sample("abcdefghij", rng.randrange(7)), 4)
        for group in "xy"
        for _ in range(60)
    ]
    baskets += [("x", [f"rare {i}" for i in range(3000)] + ["a", "b"], 4)] * 3
    counts = Counter(
        (group, subset)
        for group, items, _ in baskets
        for size in (1, 2, 3)
        for subset in combinations(
            sorted(item for item in items if len(item) == 1), size
        )
    )
    actual = find_frequent_itemsets(
        make_df(spark, "shop string, items array<string>, needed int", baskets),
        "shop",
        3,
    )
    assert collect_sorted(actual) == sort_rows(
        (group, list(subset), n) for (group, subset), n in counts.items() if n >= 4
    )
