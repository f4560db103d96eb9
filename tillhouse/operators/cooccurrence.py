"""Exact co-occurrence counts and frequent itemsets for item sets (such as baskets) of any size.

The number of pairs is quadratic in the set size, so a large set is neither collected into a single
row nor naively exploded into pairs:

* Items below the minimum support are pruned first, and sets that become identical are expanded once.
* A pair that co-occurs in ``m`` sets still co-occurs in at least one after each of its items defers
  its ``m - 1`` largest sets. Candidate pairs are generated only from the remainder, and the deferred
  sets are then probed for those candidates, so a single huge set is never expanded. This is prefix
  filtering, as in Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
* The remainder of a large set is split into blocks, and block pairs are distributed across the cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import union_by_name, top_per_group
from tillhouse.operators.lookup import join_dimension
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import IterationCheckpointer, materialize

BLOCK_SIZE = 128

_PAIR_COLUMNS = ["item_a", "item_b"]


@dataclass(frozen=True)
class ItemSets:
    """A collection of ``count`` item sets, split by size.

    ``small`` holds the sets up to ``block_size`` as rows of sorted ``items`` and their number of ``copies``.
    ``large`` holds the rest as one row per ``set_id`` and ``item``, with the set's input row count as
    ``weight``. It is None if there are no large sets.
    """

    count: int
    block_size: int
    small: DataFrame
    large: DataFrame | None


def build_item_sets(
    df: DataFrame, keys: Sequence[str], item_col: str, block_size: int = BLOCK_SIZE
) -> ItemSets:
    """Build the set of distinct items for each value of ``keys``, ignoring rows with a null key or item."""
    members = df.select(*keys, F.col(item_col).alias("item")).dropna()
    set_sizes = members.groupBy(*keys).agg(F.count("*").alias("weight"))
    # Group all small sets under a null id, so one pass both counts the sets and identifies the large ones.
    set_stats = materialize(
        set_sizes.groupBy(
            F.when(F.col("weight") > block_size, F.struct(*keys)).alias("set_id")
        ).agg(F.count("*").alias("sets"), F.max("weight").alias("weight"))
    )
    set_count, large_count = set_stats.agg(F.sum("sets"), F.count("set_id")).first()
    large_sets = None
    if large_count:
        members = members.withColumn("set_id", F.struct(*keys))
        large_sets = materialize(
            join_dimension(members, set_stats, "set_id", "inner")
            .select("set_id", "item", "weight")
            .distinct()
        )
        members = join_dimension(members, set_stats, "set_id", "left_anti")
    small_sets = members.groupBy(*keys).agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return ItemSets(
        set_count or 0,
        block_size,
        materialize(small_sets.select("items", F.lit(1).alias("copies"))),
        large_sets,
    )


def frequent_items(item_sets: ItemSets, min_support: int) -> DataFrame:
    """Return each ``item`` that occurs in at least ``min_support`` sets, with its support count as ``sets``."""
    items = item_sets.small.select(F.explode("items").alias("item"), "copies")
    if item_sets.large is not None:
        items = items.union(item_sets.large.select("item", F.lit(1)))
    return _count_support(items, ["item"]).filter(F.col("sets") >= min_support)


def prune_item_sets(item_sets: ItemSets, items_to_keep: DataFrame) -> ItemSets:
    """Restrict the sets to the ``item`` values in ``items_to_keep``, dropping small sets left with under two items."""
    numbered = materialize(
        item_sets.small.filter(F.size("items") > 1).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    small_sets = (
        join_dimension(
            numbered.select("number", "copies", F.explode("items").alias("item")),
            items_to_keep,
            "item",
            "left_semi",
        )
        .groupBy("number", "copies")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.sum("copies").alias("copies"))
    )
    large_sets = (
        None
        if item_sets.large is None
        else materialize(
            join_dimension(item_sets.large, items_to_keep, "item", "left_semi")
        )
    )
    return replace(item_sets, small=materialize(small_sets), large=large_sets)


def _count_support(
    occurrences: DataFrame, keys: Sequence[str] = _PAIR_COLUMNS
) -> DataFrame:
    return occurrences.groupBy(*keys).agg(F.sum("copies").alias("sets"))


def _explode_next_item(df: DataFrame, output_col: str) -> DataFrame:
    """Explode ``items`` into ``output_col``, leaving only the subsequent items in each row's ``items``."""
    exploded = df.select("*", F.posexplode("items").alias("place", output_col))
    return exploded.withColumn(
        "items", F.slice("items", F.col("place") + 2, F.size("items"))
    ).drop("place")


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    return _explode_next_item(blocks, "item_a").select(
        "item_a", F.explode("items").alias("item_b"), "copies"
    )


def _generate_pairs_blockwise(members: DataFrame, block_size: int) -> DataFrame:
    block_counts = members.groupBy("set_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = materialize(
        join_dimension(members, block_counts, "set_id", "inner")
        .groupBy("set_id", F.pmod(F.xxhash64("item"), "blocks").alias("block"))
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    single_copy = {"copies": F.lit(1)}
    # Use a left join: Spark underestimates the size of the exploded side and must not broadcast it.
    cross_block_pairs = (
        blocks.filter(F.col("block") > 0)
        .select(
            "set_id",
            F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"),
            "items",
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "set_id", "block")
        .join(blocks.withColumnRenamed("items", "others"), ["set_id", "block"], "left")
        .select(F.explode("items").alias("item"), "others")
        .select("item", F.explode("others").alias("other"))
        .select(
            F.least("item", "other").alias("item_a"),
            F.greatest("item", "other").alias("item_b"),
        )
    )
    return _generate_pairs_within_blocks(blocks.withColumns(single_copy)).unionByName(
        cross_block_pairs.withColumns(single_copy)
    )


def _probe_deferred_sets(
    pairs: DataFrame,
    deferred: DataFrame,
    item_col: str,
    members: DataFrame,
    other_item_col: str,
) -> DataFrame:
    """Emit each pair once per set deferred by its ``item_col`` that contains its ``other_item_col`` in ``members``."""
    probes = join_dimension(
        pairs, deferred.withColumnRenamed("item", item_col), item_col, "inner"
    )
    matches = probes.join(
        members.withColumnRenamed("item", other_item_col),
        ["set_id", other_item_col],
        "left_semi",
    )
    return matches.select(*_PAIR_COLUMNS, F.lit(1).alias("copies"))


def _prune_candidate_pairs(
    pairs: DataFrame, large_sets: DataFrame, min_support: int
) -> DataFrame:
    """Keep the pairs that could reach ``min_support``, using the smaller of their items' large-set counts as a bound."""
    large_set_counts = materialize(large_sets.groupBy("item").count())
    for item_col in _PAIR_COLUMNS:
        pairs = join_dimension(
            pairs, large_set_counts.toDF(item_col, f"large_{item_col}"), item_col
        ).fillna({f"large_{item_col}": 0})
    return pairs.filter(
        F.col("sets") + F.least("large_item_a", "large_item_b") >= min_support
    ).select(*_PAIR_COLUMNS, "sets")


def frequent_pairs(item_sets: ItemSets, min_support: int) -> DataFrame:
    """Return each pair ``item_a`` < ``item_b`` in at least ``min_support`` sets, with its support count as ``sets``."""
    if item_sets.large is None:
        return _count_support(_generate_pairs_within_blocks(item_sets.small)).filter(
            F.col("sets") >= min_support
        )

    largest_sets = top_per_group(
        item_sets.large, ["item"], [F.desc("weight"), F.asc("set_id")], min_support - 1
    )
    deferred = materialize(largest_sets.select("set_id", "item"))
    remaining = item_sets.large.join(deferred, ["set_id", "item"], "left_anti")
    partial_support = _count_support(
        _generate_pairs_within_blocks(item_sets.small).union(
            _generate_pairs_blockwise(remaining, item_sets.block_size)
        )
    )
    candidates = materialize(
        _prune_candidate_pairs(partial_support, item_sets.large, min_support)
    )
    deferred_by_a = _probe_deferred_sets(
        candidates, deferred, "item_a", item_sets.large, "item_b"
    )
    deferred_by_b_only = _probe_deferred_sets(
        candidates, deferred, "item_b", remaining, "item_a"
    )
    total_support = _count_support(
        union_by_name(
            [
                candidates.withColumnRenamed("sets", "copies"),
                deferred_by_a,
                deferred_by_b_only,
            ]
        )
    )
    return total_support.filter(F.col("sets") >= min_support)


def _extend_subsets(
    occurrences: DataFrame, pairs: DataFrame, large_sets: DataFrame | None
) -> DataFrame:
    """Extend each ``subset`` with every subsequent item of its set.

    An occurrence in a small set carries those ``items``. An occurrence in a large set has a ``set_id``
    instead, which is used to look up the items that form a frequent pair with the subset's last item.
    """
    extended = _explode_next_item(occurrences, "item")
    if large_sets is not None:
        large_occurrences = occurrences.filter(F.col("set_id").isNotNull()).withColumn(
            "item_a", F.element_at("subset", -1)
        )
        candidates = join_dimension(
            large_occurrences,
            pairs.select("item_a", F.col("item_b").alias("item")),
            "item_a",
            "inner",
        )
        extended = union_by_name(
            [extended, candidates.join(large_sets, ["set_id", "item"], "left_semi")]
        )
    return extended.withColumn(
        "subset", F.array_append("subset", F.col("item"))
    ).select(*occurrences.columns)


def frequent_subsets(item_sets: ItemSets, min_support: int) -> DataFrame:
    """Return each sorted ``subset``, of any size, that occurs in at least ``min_support`` sets, with its support count.

    The search is level-wise: each iteration extends only the frequent subsets, by one item.
    Spark's FP-growth is unsuitable because a single set with thousands of frequent items overflows its stack.
    """
    singletons = materialize(frequent_items(item_sets, min_support))
    item_sets = prune_item_sets(item_sets, singletons)
    pairs = materialize(frequent_pairs(item_sets, min_support))
    levels = [
        singletons.select(F.array("item").alias("subset"), "sets"),
        pairs.select(F.array(*_PAIR_COLUMNS).alias("subset"), "sets"),
    ]

    seeds = _explode_next_item(item_sets.small, "item")
    if item_sets.large is not None:
        seeds = union_by_name(
            [seeds, item_sets.large.select("set_id", "item", F.lit(1).alias("copies"))]
        )
    candidates = _extend_subsets(
        seeds.withColumn("subset", F.array("item")).drop("item"), pairs, item_sets.large
    )
    checkpointer = IterationCheckpointer()
    while not levels[-1].isEmpty():
        candidates = _extend_subsets(
            checkpointer.store(
                join_dimension(candidates, levels[-1], "subset", "left_semi")
            ),
            pairs,
            item_sets.large,
        )
        levels.append(
            materialize(
                _count_support(candidates, ["subset"]).filter(
                    F.col("sets") >= min_support
                )
            )
        )
    return union_by_name(levels)
