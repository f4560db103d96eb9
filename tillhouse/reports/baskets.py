"""Market basket analysis: products frequently bought together.

A basket is the set of products that share a customer, store and timestamp. Returns and rows with
a null in any of these fields are excluded.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import (
    ItemSets,
    prune_item_sets,
    frequent_items,
    frequent_pairs,
    frequent_subsets,
    build_item_sets,
)
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

BASKET_KEYS = ["customer_id", "store_id", "created_at"]


def _build_baskets(sales: DataFrame) -> ItemSets:
    return build_item_sets(
        sales.filter(F.col("quantity") > 0), BASKET_KEYS, "product_id"
    )


def basket_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets of any size, lower id first.

    ``confidence`` is the fraction of the first product's baskets that also contain the second. ``lift``
    is the ratio of observed co-occurrence to that expected if the products were independent.
    """
    baskets = _build_baskets(sales)
    products = materialize(frequent_items(baskets, min_baskets))
    pairs = frequent_pairs(prune_item_sets(baskets, products), min_baskets)
    pairs = materialize(pairs.toDF("product_a", "product_b", "baskets"))
    for side in "ab":
        pairs = join_dimension(
            pairs,
            products.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
            "inner",
        )
    confidence = F.col("baskets") / F.col("baskets_a")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * baskets.count / F.col("baskets_b")).alias("lift"),
    )


def frequent_itemsets(
    sales: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of any size that meet both the ``min_baskets`` count and the ``min_support`` fraction."""
    baskets = _build_baskets(sales)
    threshold = max(min_baskets, math.ceil(baskets.count * min_support))
    return frequent_subsets(baskets, threshold).select(
        F.array_join(F.col("subset").cast("array<string>"), ",").alias("product_ids"),
        F.size("subset").alias("set_size"),
        F.col("sets").alias("baskets"),
    )


def run_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with confidence and lift."""
    return basket_pairs(SourceTables(spark, data_dir).sales)


def run_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets that occur in at least five baskets and have at least 0.1% support."""
    return frequent_itemsets(SourceTables(spark, data_dir).sales)
