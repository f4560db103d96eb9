"""Derived sales measures: line total and profit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount, line_profit
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.groups import latest_per_key, union_by_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.schema import SALE_COLUMNS
from tillhouse.sources.tables import SourceTables


def line_total(sales_df: DataFrame, products_df: DataFrame | None = None) -> DataFrame:
    """Recompute ``total_amount`` as quantity times unit price, overwriting any existing value.

    If ``products_df`` is given, null prices are first filled from the product's list price and
    flagged in ``price_filled``. Only sales with a null price are joined.
    """
    if products_df is not None:
        has_price = F.col("unit_price").isNotNull()
        list_prices_df = products_df.select("product_id", "unit_price")
        filled_df = join_dimension(
            sales_df.filter(~has_price).drop("unit_price"), list_prices_df, "product_id"
        )
        priced_df = sales_df.filter(has_price).withColumn("price_filled", F.lit(False))
        sales_df = priced_df.unionByName(
            filled_df.withColumn("price_filled", has_price)
        )
    return sales_df.withColumn("total_amount", line_amount())


def profit_enrich(
    sales_df: DataFrame, products_df: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Set ``profit`` to the sale's ``total_amount`` minus quantity times the product's current unit cost.

    Discounts are ignored. Sales with no matching product are retained with a null profit. ``also``
    lists additional product columns to include from the same join.
    """
    sales_df = sales_df.drop("profit")
    joined_df = join_dimension(
        sales_df, products_df.select("product_id", "unit_cost", *also), "product_id"
    )
    return joined_df.select(*sales_df.columns, line_profit().alias("profit"), *also)


def profit_at_historic_cost(
    sales_df: DataFrame, products_df: DataFrame, cost_updates_df: DataFrame
) -> DataFrame:
    """Add the ``unit_cost`` as of each sale date, its effective date ``cost_since`` and the resulting ``profit``.

    Updates with a null cost are ignored, and the highest ``update_id`` per product and date is used.
    Sales that predate the first update or have no date fall back to the cost in ``products_df``.
    """
    valid_updates_df = cost_updates_df.filter(
        F.col("unit_cost").isNotNull() & F.col("effective_date").isNotNull()
    )
    daily_costs_df = latest_per_key(
        valid_updates_df, ["product_id", "effective_date"], ["update_id"]
    )
    costs_df = union_by_name(
        [
            daily_costs_df.withColumnRenamed("effective_date", "cost_since"),
            products_df.select("product_id", "unit_cost"),
        ]
    )
    joined_df = join_as_of(
        sales_df,
        costs_df,
        "product_id",
        day="sale_date",
        since="cost_since",
        value="unit_cost",
    )
    return joined_df.withColumn("profit", line_profit())


def run_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each sale's total, filling null prices from the product list price."""
    source = SourceTables(spark, data_dir)
    sales_df = source.sales.select(
        "transaction_id", "product_id", "quantity", "unit_price"
    )
    return line_total(sales_df, source.products)


def run_profit_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's profit using the current product cost."""
    source = SourceTables(spark, data_dir)
    return profit_enrich(source.sales.select(*SALE_COLUMNS), source.products)


def run_profit_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's profit using the product cost as of the sale date."""
    source = SourceTables(spark, data_dir)
    sales_df = source.sales.select(
        "transaction_id", "product_id", "sale_date", "quantity", "total_amount"
    )
    return profit_at_historic_cost(sales_df, source.products, source.cost_updates)
