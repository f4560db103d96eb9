"""Product recommendations based on each customer's affinity for product ranges.

A range is one brand's products in one category. A customer's affinity for a range is the number of its
products that they have bought, plus a small prior proportional to the range's popularity. A product's
score is that affinity times its share of the range's buyers.

There is no need to score every customer-product pair. Within a range the ranking is the same for
everyone, and outside the customer's ranges it follows overall popularity. The top ``n`` unpurchased
products must therefore rank highly in a few product groups (the ``shelf`` column): one for each range
the customer bought from, and one for the whole catalogue. The cost is linear in the number of purchases.

Nearly every lookup needs only a group's top products (``head``), which fit in one row. Those candidates
are exploded and reduced to ``n`` within the customer's partition, so they are never shuffled individually.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import MID_YEAR
from tillhouse.operators.groups import union_by_name, top_per_group
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ordering import with_row_number
from tillhouse.session import fits_broadcast, scale_shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

# Weight of the popularity prior in a customer's affinity, as a pseudo-count of products bought.
PRIOR_PRODUCTS = 5.0

# Extra products kept in each group's head, to allow for those a customer has already bought.
_SPARE = 22

# Chunk size for scanning product rankings when a customer has bought much of the catalogue.
_STRETCH = 10_000

_CATALOGUE_GROUP_ID = 0
_PURCHASE_KEYS = ["customer_id", "product_id"]


def _get_distinct_purchases(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("quantity") > 0).select(*_PURCHASE_KEYS).dropna().distinct()
    )


def _explode_product_groups(df: DataFrame) -> DataFrame:
    """Explode each row into two product groups (``shelf``): its product's range and the whole catalogue."""
    return df.withColumn(
        "shelf", F.explode(F.array("range", F.lit(_CATALOGUE_GROUP_ID)))
    ).drop("range")


def _summarise_product_groups(slots: DataFrame, head_size: int) -> DataFrame:
    """Return each group's rank bounds, total buyers, and top products (``head``) with their ``head_buyers``."""
    totals = slots.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    sorted_products = F.sort_array(
        F.collect_list(F.struct("slot", "product_id", "buyers"))
    )
    top_products = (
        top_per_group(slots, ["shelf"], [F.asc("slot")], head_size)
        .groupBy("shelf")
        .agg(
            sorted_products["product_id"].alias("head"),
            sorted_products["buyers"].alias("head_buyers"),
        )
    )
    return totals.join(top_products, "shelf")


def _build_customer_preferences(purchases: DataFrame, groups: DataFrame) -> DataFrame:
    """Count the products ``bought`` per customer and group, and collect those in the group's head as ``taken``."""
    purchased_top_product = F.when(
        F.array_contains("head", F.col("product_id")), F.col("product_id")
    )
    # Drop the head arrays before the groupBy, which would otherwise sort and spill a copy per purchase.
    return (
        join_dimension(
            _explode_product_groups(purchases), groups.select("shelf", "head"), "shelf"
        )
        .select("customer_id", "shelf", purchased_top_product.alias("taken"))
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("bought"), F.collect_list("taken").alias("taken"))
    )


def _generate_popular_candidates(
    preferences: DataFrame,
    groups: DataFrame,
    score_per_buyer: Column,
    n: int,
    num_partitions: int,
) -> DataFrame:
    """Score at least the top ``n`` unpurchased products in each group's head, partitioned by customer."""
    head_slices = [
        F.slice(column, 1, F.size("taken") + n).alias(column)
        for column in ("head", "head_buyers")
    ]
    columns = [
        "customer_id",
        "taken",
        score_per_buyer.alias("score_per_buyer"),
        *head_slices,
    ]
    if fits_broadcast(groups):
        candidate_lists = (
            preferences.repartition(num_partitions, "customer_id")
            .join(groups, "shelf", "left")
            .select(*columns)
        )
    else:
        candidate_lists = (
            join_dimension(preferences, groups, "shelf")
            .select(*columns)
            .repartition(num_partitions, "customer_id")
        )
    return (
        candidate_lists.select(
            "*", F.posexplode_outer("head").alias("place", "product_id")
        )
        .filter(~F.array_contains("taken", F.col("product_id")))
        .select(
            *_PURCHASE_KEYS,
            (F.col("score_per_buyer") * F.get("head_buyers", "place")).alias("score"),
        )
    )


def _generate_candidates_by_rank(
    customer_groups: DataFrame,
    slots: DataFrame,
    score_per_buyer: Column,
    n: int,
    num_partitions: int,
) -> DataFrame:
    """Score the top ``bought + n`` products for each customer and group, including those already purchased."""
    chunks = (
        customer_groups.withColumn(
            "last_slot",
            F.least("last_slot", F.col("first_slot") + F.col("bought") + (n - 1)),
        )
        .select(
            "customer_id",
            score_per_buyer.alias("score_per_buyer"),
            F.explode(F.sequence("first_slot", "last_slot", F.lit(_STRETCH))).alias(
                "first_slot"
            ),
            "last_slot",
        )
        .repartition(num_partitions, "customer_id", "first_slot")
    )
    chunk_ranks = F.sequence(
        "first_slot", F.least("last_slot", F.col("first_slot") + (_STRETCH - 1))
    )
    # Use a left join, because Spark underestimates the exploded side and must not broadcast it.
    candidates = join_dimension(
        chunks.withColumn("slot", F.explode(chunk_ranks)), slots.drop("shelf"), "slot"
    )
    return candidates.select(
        *_PURCHASE_KEYS, (F.col("score_per_buyer") * F.col("buyers")).alias("score")
    )


def _select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    scored = candidates.groupBy(*_PURCHASE_KEYS).agg(F.max("score").alias("score"))
    return top_per_group(
        scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], n
    )


def recommend_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """For every buyer of a known product, recommend the top ``n`` products that only other customers have bought.

    ``position`` starts at 1, and ties are broken by ascending product id.
    """
    # xxhash64 skips nulls, so without the null flag the (category, brand) pairs (null, x) and (x, null) would collide.
    ranges = products.select(
        "product_id",
        F.xxhash64(F.isnull("category"), "category", "brand").alias("range"),
    )
    with scale_shuffle_partitions(sales) as num_partitions:
        purchases = materialize(
            join_dimension(
                _get_distinct_purchases(sales), ranges, "product_id", "inner"
            )
        )
        popularity = purchases.groupBy("product_id", "range").agg(
            F.count("*").alias("buyers")
        )
        rankings = with_row_number(
            _explode_product_groups(popularity),
            [F.asc("shelf"), F.desc("buyers"), F.asc("product_id")],
        )
        rankings = materialize(rankings.withColumnRenamed("position", "slot"))
        groups = materialize(_summarise_product_groups(rankings, n + _SPARE))
        preferences = materialize(_build_customer_preferences(purchases, groups))

        affinity = F.when(F.col("shelf") == _CATALOGUE_GROUP_ID, 0).otherwise(
            F.col("bought") / F.col("shelf_buyers")
        )
        score_per_buyer = affinity + PRIOR_PRODUCTS / F.lit(max(purchases.count(), 1))
        is_head_sufficient = F.size("taken") <= _SPARE
        popular_candidates = _generate_popular_candidates(
            preferences.filter(is_head_sufficient),
            groups,
            score_per_buyer,
            n,
            num_partitions,
        )
        fallback_candidates = _generate_candidates_by_rank(
            join_dimension(preferences.filter(~is_head_sufficient), groups, "shelf"),
            rankings,
            score_per_buyer,
            n,
            num_partitions,
        )
        recommendations = _select_top_candidates(
            union_by_name(
                [
                    _select_top_candidates(popular_candidates, n),
                    fallback_candidates.join(purchases, _PURCHASE_KEYS, "left_anti"),
                ]
            ),
            n,
        )
        return materialize(
            recommendations.select("customer_id", "position", "product_id")
        )


def product_recommendations(
    sales: DataFrame, products: DataFrame, cutoff: date, n: int = 10
) -> DataFrame:
    """Generate recommendations from sales before ``cutoff``, and flag whether each was ``bought_later``."""
    holdout = _get_distinct_purchases(
        sales.filter(F.col("sale_date") >= cutoff)
    ).withColumn("bought_later", F.lit(True))
    return (
        recommend_products(sales.filter(F.col("sale_date") < cutoff), products, n)
        .join(holdout, _PURCHASE_KEYS, "left")
        .select(
            "customer_id",
            "position",
            "product_id",
            F.col("bought_later").isNotNull().alias("bought_later"),
        )
    )


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommendations per customer as of mid-year, and whether each was bought afterwards."""
    source = SourceTables(spark, data_dir)
    return product_recommendations(source.sales, source.products, MID_YEAR)
