"""Compare distributed operators with brute-force results on skewed data (one key holds a third of the rows)."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import sort_rows, get_executed_plan, collect_sorted
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    prune_item_sets,
    frequent_items,
    frequent_pairs,
    frequent_subsets,
    build_item_sets,
)
from tillhouse.operators.groups import latest_per_key, top_per_group
from tillhouse.operators.lookup import join_dimension, with_match_flag
from tillhouse.operators.ordering import (
    ntile_from_position,
    with_ntiles_for_subset,
    with_row_number,
    with_running_total,
    with_ntiles,
)


def make_skewed_rows(spark, hot_key, num_rows=30_000):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 500)
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


def max_partition_share(df, partition_expr) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_expr.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    df = make_skewed_rows(spark, 7, 6000).union(make_skewed_rows(spark, None, 6000))
    dimension = spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key bigint, label string"
    )
    assert "_salt" in get_executed_plan(join_dimension(df, dimension, "key", how))
    assert collect_sorted(join_dimension(df, dimension, "key", how)) == collect_sorted(
        df.join(dimension, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [7, None])
def test_dimension_join_spreads_hot_key_across_partitions(spark, hot_key):
    df = make_skewed_rows(spark, hot_key)
    dimension = spark.range(500).select(
        F.col("id").alias("key"), F.lit("x").alias("label")
    )
    assert (
        max_partition_share(df.join(dimension, "key", "left"), F.spark_partition_id())
        > 1 / 3
    )
    assert (
        max_partition_share(
            join_dimension(df, dimension, "key"), F.spark_partition_id()
        )
        < 1 / 4
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_int_and_bigint_keys(spark):
    dimension = spark.createDataFrame([(7,)], "key int")
    assert (
        join_dimension(make_skewed_rows(spark, 7), dimension, "key", "inner").count()
        == 10_040
    )


def test_match_flag_avoids_shuffle_with_large_dimension(spark):
    df = spark.createDataFrame([(1,), (1,), (-5,), (None,)], "key bigint")
    flagged = with_match_flag(df, spark.range(2_000_000).toDF("key"), "key", "known")
    assert "Exchange hashpartitioning" not in get_executed_plan(flagged)
    assert collect_sorted(flagged) == [(-5, False), (1, True), (1, True), (None, False)]


def test_small_dimension_is_broadcast_without_shuffle(spark):
    plan = get_executed_plan(
        join_dimension(make_skewed_rows(spark, 7), spark.range(500).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_contiguous_and_ties_span_partitions(spark):
    df = make_skewed_rows(spark, 250).select("key")
    numbered = with_row_number(df, [F.desc("key")])
    expected = sorted((row.key for row in df.collect()), reverse=True)
    assert collect_sorted(numbered.select("position", "key")) == list(
        enumerate(expected, start=1)
    )
    assert (
        max_partition_share(
            spark.read.parquet(*numbered.inputFiles()), F.input_file_name()
        )
        < 1 / 4
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(1000).withColumn("amount", F.col("id") % 7 - 2)
    totals = list(accumulate(row_id % 7 - 2 for row_id in range(1000)))
    result = with_running_total(df, [F.asc("id")], "amount").drop("amount")
    assert collect_sorted(result) == [
        (row_id, row_id + 1, totals[row_id], totals[-1]) for row_id in range(1000)
    ]


def test_ntile_from_position_matches_window_ntile_for_each_size(spark):
    df = spark.range(1, 61).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("before")
    )
    ntile = F.ntile(5).over(Window.partitionBy("id").orderBy("before"))
    matches = df.select(
        (ntile_from_position(F.col("before"), F.col("id"), 5) == ntile).alias("agrees")
    )
    assert collect_sorted(matches.distinct()) == [(True,)]


@pytest.mark.usefixtures("as_if_large")
def test_distributed_ntiles_match_window_ntile(spark):
    df = make_skewed_rows(spark, None, 1003)
    measures = {"by_key": F.col("key"), "by_parity": -(F.col("id") % 2)}
    windows = {
        name: Window.orderBy(value.asc_nulls_last(), "id")
        for name, value in measures.items()
    }
    expected = df.withColumns(
        {name: F.ntile(5).over(window) for name, window in windows.items()}
    )
    assert collect_sorted(with_ntiles(df, "id", measures, 5)) == collect_sorted(
        expected
    )
    predicate = "id between 380 and 420"
    assert collect_sorted(
        with_ntiles_for_subset(df.filter(predicate), df, "id", measures, 5)
    ) == collect_sorted(expected.filter(predicate))


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, 9, "old"), (1, 2, 1, "tied"), (1, 2, 2, None)],
        ["key", "time", "id", "note"],
    )
    assert collect_sorted(latest_per_key(df, ["key"], ["time", "id"])) == [
        (1, 2, 2, None)
    ]


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(make_skewed_rows(spark, 7), ["key"], [F.desc("id")], 3)
    )
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("length", [1, 2, 63, 64, 400])
def test_as_of_join_finds_latest_effective_change(spark, length):
    start = date(2023, 1, 1)
    changes = [(1, start + timedelta(3 * step), step) for step in range(length)] + [
        (2, None, -1)
    ]
    changes += [(3, None, -1), (3, start, 5)] if length > 1 else []
    days = [None, *[start + timedelta(offset) for offset in range(-2, 3 * length + 2)]]
    rows = [(key, day) for key in (1, 2, 3, 4, None) for day in days]

    def get_effective_change(key, day):
        candidates = [
            (value, since)
            for k, since, value in changes
            if k == key and (not since or day and since <= day)
        ]
        return candidates[-1] if candidates else (None, None)

    result = join_as_of(
        spark.createDataFrame(rows, "key int, day date"),
        spark.createDataFrame(changes, "key int, since date, value int"),
        "key",
        day="day",
        since="since",
        value="value",
    )
    assert collect_sorted(result) == sort_rows(
        (*row, *get_effective_change(*row)) for row in rows
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(3).sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    ring = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted(result) == sorted(expected)


def run_gather_sets(spark, baskets, block_size):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [*items, items[0], None]
    ]
    df = spark.createDataFrame([*rows, (None, 1), (None, 2)], "number int, product int")
    return build_item_sets(df, ["number"], "product", block_size)


@pytest.mark.parametrize(("block_size", "min_sets"), [(100, 3), (4, 3), (4, 1)])
def test_pair_counts_are_exact_regardless_of_block_size(spark, block_size, min_sets):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 9, 30])) for _ in range(60)
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_sets = run_gather_sets(spark, baskets, block_size)
    assert item_sets.count == len(baskets)
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_sets
    )
    assert collect_sorted(frequent_pairs(item_sets, min_sets)) == expected
    assert (
        collect_sorted(
            frequent_pairs(
                prune_item_sets(item_sets, frequent_items(item_sets, min_sets)),
                min_sets,
            )
        )
        == expected
    )


def test_pruning_drops_infrequent_items_and_merges_identical_sets(spark):
    item_sets = run_gather_sets(
        spark, [[1, 2, 10], [1, 2, 11], [1, 12], [1, 2, *range(20, 60)]], 8
    )
    pruned = prune_item_sets(item_sets, frequent_items(item_sets, 3))
    assert collect_sorted(pruned.small) == [([1, 2], 2)]
    assert collect_sorted(pruned.large.select("item")) == [(1,), (2,)]


def test_large_item_sets_are_counted_without_enumerating_all_pairs(spark):
    baskets = [
        list(range(60_000)),
        list(range(2, 60_000)),
        [1, 2],
        [2, 3],
        [1, 5],
        [1, 5],
    ]
    assert collect_sorted(frequent_pairs(run_gather_sets(spark, baskets, 128), 3)) == [
        (1, 5, 3),
        (2, 3, 3),
    ]


def test_frequent_subsets_match_brute_force(spark):
    rng = random.Random(6)
    baskets = [rng.sample(range(12), rng.choice([1, 3, 8])) for _ in range(50)] + [
        list(range(100, 110))
    ]
    counts = Counter(
        subset
        for items in baskets
        for size in range(len(items))
        for subset in combinations(sorted(items), size + 1)
    )
    rows = frequent_subsets(run_gather_sets(spark, baskets, 4), 5).collect()
    assert {tuple(row.subset): row.sets for row in rows} == {
        s: n for s, n in counts.items() if n >= 5
    }


def test_frequent_subsets_handles_set_with_thousands_of_frequent_items(spark):
    baskets = [[item] for item in range(3000) for _ in range(2)] + [
        list(range(3000)),
        [1, 2],
        [1, 2],
    ]
    result = frequent_subsets(run_gather_sets(spark, baskets, 128), 3)
    assert result.count() == 3001
    assert collect_sorted(result.filter(F.size("subset") > 1)) == [([1, 2], 3)]
