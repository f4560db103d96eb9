"""Product reports: best sellers, category rollups, return rates and ABC classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    TOTAL_AMOUNT_TYPE,
    amount_or_zero,
    percentage,
    total,
    sum_or_zero,
)
from tillhouse.operators.groups import union_by_name, top_per_group
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ordering import with_running_total
from tillhouse.sources.tables import SourceTables

# Labels for the subtotal rows.
ALL_CATEGORIES = "ALL CATEGORIES"
ALL_STORES = "ALL STORES"


def _top_product_names(
    sales: DataFrame, products: DataFrame, measure: str, n: int
) -> DataFrame:
    return (
        sales.groupBy("product_id")
        .agg(F.sum(measure).alias(measure))
        .join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum(measure).alias(measure))
        .orderBy(F.desc_nulls_first(measure), F.asc_nulls_last("product_name"))
        .limit(n)
    )


def top_products_by_quantity(
    sales: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` product names by units sold, net of returns.

    Products with the same name are combined, and ties are broken by name.
    """
    return _top_product_names(sales, products, "quantity", n).toDF(
        "product_name", "total_quantity_sold"
    )


def top_products_by_revenue(
    sales: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` product names by revenue.

    Products with the same name are combined, and ties are broken by name.
    """
    return _top_product_names(sales, products, "total_amount", n).select(
        "product_name",
        F.col("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_revenue"),
    )


def top_products_per_store(
    sales: DataFrame, stores: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` product names by revenue for each store name. Ties can yield more than ``n`` rows."""
    revenue = (
        sales.groupBy("store_id", "product_id")
        .agg(total("total_amount").alias("revenue"))
        .join(products.select("product_id", "product_name"), "product_id")
        .join(stores.select("store_id", "store_name"), "store_id")
        .groupBy("store_name", "product_name")
        .agg(total("revenue").alias("product_revenue"))
    )
    top_products = top_per_group(
        revenue,
        ["store_name"],
        [F.desc_nulls_first("product_revenue")],
        n,
        keep_ties=True,
    )
    sort_cols = [
        F.asc_nulls_last(column)
        for column in ("store_name", "position", "product_name")
    ]
    return top_products.orderBy(*sort_cols).drop("position")


def category_store_rollup(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Roll up units and revenue by category and store name, with category subtotals and a grand total.

    Totals sort last. A null category or store name gets the same label as a total but stays a separate row.
    """
    agg_exprs = [
        F.sum("quantity").alias("quantity"),
        total("total_amount").alias("total_amount"),
    ]
    rollup = (
        join_dimension(
            sales, products.select("product_id", "category"), "product_id", "inner"
        )
        .groupBy("category", "store_id")
        .agg(*agg_exprs)
        .join(stores.select("store_id", "store_name"), "store_id")
        .rollup("category", "store_name")
        .agg(F.grouping_id().alias("level"), *agg_exprs)
    )
    # Spark's rollup returns no rows for empty input, so add a placeholder to guarantee a grand total row.
    grand_total = sales.sparkSession.range(1, numPartitions=1).select(
        F.lit(0b11).alias("level")
    )
    return (
        union_by_name([rollup, grand_total])
        .groupBy("category", "store_name", "level")
        .agg(*agg_exprs)
        .orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("store_name"), "level")
        .select(
            F.coalesce("category", F.lit(ALL_CATEGORIES)).alias("category"),
            F.coalesce("store_name", F.lit(ALL_STORES)).alias("store_name"),
            F.col("quantity").alias("total_quantity_sold"),
            F.col("total_amount").alias("total_revenue"),
        )
    )


def return_rates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold, units returned, refunds and return rate per category and brand.

    Other reports are net of returns, which hides product lines with both high sales and high return rates.
    """
    quantity = F.col("quantity").cast("bigint")
    return (
        sales.groupBy("product_id")
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("units_sold"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("units_returned"),
            total(F.when(quantity < 0, -F.col("total_amount"))).alias("refunded"),
        )
        .join(products.select("product_id", "category", "brand"), "product_id")
        .groupBy("category", "brand")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("units_returned").alias("units_returned"),
            sum_or_zero("refunded").alias("refunded"),
        )
        .withColumn("return_pct", percentage("units_returned", "units_sold"))
    )


def product_abc_classes(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class based on the cumulative revenue share of higher-ranked products.

    The class is A if that share is below ``a_percent``, B if below ``b_percent``, and C otherwise.
    Products with zero or negative revenue get class D and a null position.
    """
    product_revenue = sales.groupBy("product_id").agg(
        total("total_amount").alias("revenue")
    )
    catalogue = (
        products.select("product_id")
        .join(product_revenue, "product_id", "left")
        .withColumn("revenue", amount_or_zero("revenue"))
        .withColumn("positive_revenue", F.greatest("revenue", F.lit(0)))
    )
    ranked = with_running_total(
        catalogue, [F.desc("revenue"), F.asc("product_id")], "positive_revenue"
    )
    has_revenue = F.col("revenue") > 0

    def is_below(percent: int) -> Column:
        preceding_revenue = (F.col("running_total") - F.col("revenue")).cast(
            TOTAL_AMOUNT_TYPE
        )
        return preceding_revenue * 100 < F.col("grand_total") * percent

    abc_class = (
        F.when(~has_revenue, "D")
        .when(is_below(a_percent), "A")
        .when(is_below(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        F.when(has_revenue, F.col("position")).alias("position"),
        F.when(has_revenue, F.col("running_total"))
        .cast(TOTAL_AMOUNT_TYPE)
        .alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def run_top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by units sold."""
    source = SourceTables(spark, data_dir)
    return top_products_by_quantity(source.sales, source.products)


def run_top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue."""
    source = SourceTables(spark, data_dir)
    return top_products_by_revenue(source.sales, source.products)


def run_top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top three products by revenue, including ties."""
    source = SourceTables(spark, data_dir)
    return top_products_per_store(source.sales, source.stores, source.products)


def run_category_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units and revenue by category and store, with subtotals."""
    source = SourceTables(spark, data_dir)
    return category_store_rollup(source.sales, source.products, source.stores)


def run_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates per category and brand."""
    source = SourceTables(spark, data_dir)
    return return_rates(source.sales, source.products)


def run_product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to all products by cumulative revenue share."""
    source = SourceTables(spark, data_dir)
    return product_abc_classes(source.sales, source.products)
