"""Test the generic operators against brute force on skewed data (a third of rows on one key)."""

import random
from bisect import bisect_left
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import (
    assert_same_rows,
    nulls_last,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import make_df
from tillhouse.operators import ordering
from tillhouse.operators.components import (
    build_edges_by_shared_columns,
    with_connected_components,
)
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.lookup import join_dimension

NUM_ROWS = 3_000


@pytest.fixture
def many_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_VALUES_PER_RANGE", 2 * NUM_ROWS // 12)


def make_skewed_rows(values: list) -> list[tuple]:
    """Return (value, serial number) pairs, with the first value in over a third of them."""
    rng = random.Random(0)
    return [
        (rng.choice(values) if serial % 3 else values[0], serial)
        for serial in range(NUM_ROWS)
    ]


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row["task"]
        for row in collect_dicts(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("long", [None, -(2**63), 2**63 - 1, *range(20)]),
        ("string", ["b", None, "", "a", "B", 'quote"\\', "nul\0", "\ufffd", "🐟"]),
        ("date", [date(2021, 5, 4), None, date.min, date(1582, 10, 10), date.max]),
        (
            "decimal(28, 6)",
            [Decimal("0E-6"), None, Decimal("-0.000001"), Decimal(10**21)],
        ),
    ],
)
def test_row_number_follows_sort_order_and_splits_hot_key(
    spark, many_ranges, kind, values
):
    pairs = make_skewed_rows(values)
    df = make_df(spark, pairs, f"value {kind}, serial int").repartition(5)
    numbered_df = ordering.with_row_number(df, "number", ["value"], ["serial"])
    expected = [
        (*pair, number) for number, pair in enumerate(sorted(pairs, key=nulls_last), 1)
    ]
    assert [tuple(row.values()) for row in collect_dicts(numbered_df)] == expected
    assert largest_task_share(numbered_df) < 0.2
    assert "SinglePartition" not in physical_plan(numbered_df)


@pytest.mark.parametrize("values", [[5, None, *range(40)], [None, 1, 2], [7]])
def test_ties_share_a_rank_even_across_ranges(spark, many_ranges, values):
    pairs = make_skewed_rows(values)
    df = make_df(spark, pairs, "value int, serial int")
    ranked_df = ordering.with_descending_rank(df, "rank", "value", ["serial"])

    def sort_key(value: int | None) -> tuple:
        return value is None, -(value or 0)

    sorted_keys = sorted(sort_key(value) for value, _ in pairs)
    expected = sorted(
        (bisect_left(sorted_keys, sort_key(value)) + 1, serial)
        for value, serial in pairs
    )
    assert [
        (row["rank"], row["serial"]) for row in collect_dicts(ranked_df)
    ] == expected
    assert largest_task_share(ranked_df) < 0.2


def test_running_totals_are_exact(spark, many_ranges):
    pairs = make_skewed_rows(
        [Decimal("0.000001"), None, Decimal("-3.5"), Decimal("999999999999.999999")]
    )
    df = make_df(spark, pairs, "amount decimal(18, 6), serial int").repartition(5)
    totals_df = ordering.with_running_total(df, "total", "amount", ["serial"])
    assert [row["total"] for row in collect_dicts(totals_df)] == list(
        accumulate(x or 0 for x, _ in pairs)
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_row_number_handles_empty_and_small_input(spark, count):
    numbered_df = ordering.with_row_number(spark.range(count), "number", ["id"])
    assert collect_sorted_tuples(numbered_df) == [(n, n + 1) for n in range(count)]


def test_first_row_ignores_input_order_and_applies_limit_before_shuffle(spark):
    input_rows = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "z"),
        (1, 6, "a"),
        (2, None, None),
    ]
    for rows in (input_rows, input_rows[::-1]):
        df = make_df(spark, rows, "key int, id int, text string").repartition(3)
        first_rows_df = first_row_per_key(df, ["key"], ["id", "text"])
        assert "1, Partial" in physical_plan(first_rows_df)
        assert collect_sorted_tuples(first_rows_df) == [(1, 5, "z"), (2, None, None)]


def test_lookup_broadcasts_only_dimensions_below_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    fact_df = session.range(100_000).withColumn("key", F.col("id") % 10)

    def get_join_plan(text_length: int) -> str:
        dim_df = (
            session.range(10).toDF("key").withColumn("text", F.lit("x" * text_length))
        )
        return physical_plan(join_dimension(fact_df, dim_df, ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(10_000)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_shuffled_lookup_distributes_hot_key_and_matches_plain_join(
    spark, how, hot_key
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 1_001)
    fact_df = session.range(20_000, numPartitions=16).withColumn("key", join_key)
    dim_df = session.range(900).toDF("key").withColumn("label", F.col("key") * 2)
    joined_df = join_dimension(fact_df, dim_df, ["key"], how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))
    assert largest_task_share(joined_df) < 0.33


def test_connected_components_resolve_long_chains(spark):
    rng = random.Random(0)
    nodes = list(range(-50, 850))
    rng.shuffle(nodes)
    chain = nodes[:200]
    clique = nodes[200:500]
    other_nodes = nodes[500:]
    linked_groups = [
        *zip(chain, chain[1:]),
        clique,
        *(rng.sample(other_nodes, 2) for _ in range(150)),
    ]

    components = {node: {node} for node in nodes}
    for members in linked_groups:
        merged = set().union(*(components[node] for node in members))
        components |= dict.fromkeys(merged, merged)

    memberships = [
        (node, group_id)
        for group_id, members in enumerate(linked_groups)
        for node in members
    ]
    edges_df = build_edges_by_shared_columns(
        make_df(spark, memberships, "node int, mark int"), "node", ["mark"]
    )
    assert edges_df.count() < len(memberships)
    result_df = with_connected_components(
        make_df(spark, zip(nodes), "node int"), "node", edges_df
    )
    expected = sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )
    assert (
        collect_sorted_tuples(result_df, "node", "component", "component_size")
        == expected
    )


def test_connected_components_do_not_stall_planning_over_many_iterations(spark):
    nodes_df = spark.range(70_000)
    edges_df = nodes_df.where("id > 0").selectExpr("id AS high", "id - 1 AS low")
    result_df = with_connected_components(nodes_df, "id", edges_df).select(
        "component", "component_size"
    )
    assert collect_sorted_tuples(result_df.distinct()) == [(0, 70_000)]


@pytest.mark.parametrize(("block", "min_groups"), [(128, 3), (4, 3), (4, 1)])
def test_frequent_pairs_are_exact_regardless_of_group_size(spark, block, min_groups):
    rng = random.Random(0)
    sizes = [60, 40, 40, 25, 12, 9, *rng.choices(range(1, 7), k=80)]
    groups = [sorted(rng.sample(range(-5, 55), size)) for size in sizes]
    counts = Counter(pair for items in groups for pair in combinations(items, 2))
    rows = [
        (basket_id, item) for basket_id, items in enumerate(groups) for item in items
    ]
    baskets_df = make_df(spark, rows, "basket int, product int")
    pairs_df = find_frequent_pairs(baskets_df, ["basket"], "product", min_groups, block)
    assert collect_sorted_tuples(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_groups
    )


def test_frequent_pairs_avoid_pair_explosion_for_single_large_group(spark):
    large_df = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("product")
    )
    small_df = make_df(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket int, product long"
    )
    assert collect_sorted_tuples(
        find_frequent_pairs(large_df.union(small_df), ["basket"], "product", 3)
    ) == [(5, 6, 3)]


@pytest.mark.parametrize("count", [0, 1, NUM_ROWS])
def test_with_next_returns_lead_value_across_ranges(spark, many_ranges, count):
    df = spark.range(count).selectExpr("id", "string(id) AS text").repartition(3)
    expected = [
        (n, str(n), str(n + 1) if n + 1 < count else None) for n in range(count)
    ]
    assert (
        collect_sorted_tuples(ordering.with_next(df, "next", "text", ["id"]))
        == expected
    )
