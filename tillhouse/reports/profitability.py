"""Profitability reports: margins, promotion performance and revenue growth drivers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import TRADING_PERIOD
from tillhouse.etl.measures import profit_enrich
from tillhouse.functions.dates import Period, sale_month
from tillhouse.functions.money import percentage, ratio, total, sum_or_zero
from tillhouse.sources.layout import filter_sales_by_period
from tillhouse.sources.tables import SourceTables

MARGIN_BREAKDOWNS = ("category", "brand", "region")


def monthly_profit_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate row count, revenue and profit by month and region. ``sales`` must have a ``profit`` column."""
    return (
        sales.groupBy("store_id", sale_month())
        .agg(
            F.count("*").alias("rows"),
            total("total_amount").alias("revenue"),
            total("profit").alias("profit"),
        )
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy("sale_month", "region")
        .agg(
            F.sum("rows").alias("row_count"),
            total("revenue").alias("monthly_revenue"),
            total("profit").alias("monthly_profit"),
        )
    )


def profit_margin(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    by: Sequence[str] = MARGIN_BREAKDOWNS,
) -> DataFrame:
    """Compute revenue, profit at current costs, margin and loss-making sale count per value of each ``by`` column.

    ``by`` accepts ``region`` and string columns of ``products``. Sales with a null profit are excluded, and
    returns do not count as losses. Sales with no matching store are excluded only from the region breakdown.
    """
    product_cols = [name for name in by if name != "region"]
    is_loss = (F.col("quantity") > 0) & (F.col("profit") < 0)
    aggregated_sales = (
        profit_enrich(sales, products, also=product_cols)
        .groupBy(
            "store_id", *product_cols, F.col("profit").isNotNull().alias("has_profit")
        )
        .agg(
            total("total_amount").alias("revenue"),
            total("profit").alias("profit"),
            F.count_if(is_loss).alias("loss_rows"),
        )
        .filter(F.col("profit").isNotNull())
        .join(
            stores.select("store_id", "region", F.lit(True).alias("has_store")),
            "store_id",
            "left",
        )
    )
    return (
        aggregated_sales.unpivot(
            ["has_store", "revenue", "profit", "loss_rows"],
            list(by),
            "breakdown",
            "member",
        )
        .filter((F.col("breakdown") != "region") | F.col("has_store"))
        .groupBy("breakdown", "member")
        .agg(
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            percentage(F.sum("profit"), F.sum("revenue")).alias("margin_pct"),
            F.sum("loss_rows").alias("loss_rows"),
        )
    )


def promotion_performance(sales: DataFrame) -> DataFrame:
    """Compute orders, buyers, discount cost, net revenue and net profit per promotion.

    ``sales`` must have a ``profit`` column. A null promotion id represents non-promotional sales, and a
    null discount is treated as zero. Rows are pre-aggregated by promotion and customer, which spreads
    the heavily skewed null promotion key across all tasks.
    """
    discount = F.coalesce("discount_amount", F.lit(0))
    amounts = {
        "gross_revenue": F.col("total_amount"),
        "discount": discount,
        "net_revenue": F.col("total_amount") - discount,
        "net_profit": F.col("profit") - discount,
    }
    buyer_totals = sales.groupBy("promotion_id", "customer_id").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count("*").alias("orders"),
        *[F.sum(amount).alias(name) for name, amount in amounts.items()],
    )
    return buyer_totals.groupBy("promotion_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("buyers"),
        *[total(name).alias(name) for name in amounts],
    )


def revenue_growth_drivers(
    sales: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive effects.

    For a product sold in both years, the volume effect is the change in units times the prior year's
    average price, and the price effect is the remainder. Products sold in only one year contribute to
    the new or lost product effect. Returns and sales with a null amount are excluded.
    """
    is_current_year = F.year("sale_date") == year
    product_totals = (
        filter_sales_by_period(sales, Period(date(year - 1, 1, 1), date(year, 12, 31)))
        .filter((F.col("quantity") > 0) & F.col("total_amount").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(F.when(~is_current_year, F.col("quantity"))).alias("units_before"),
            F.sum(F.when(is_current_year, F.col("quantity"))).alias("units_after"),
            total(F.when(~is_current_year, F.col("total_amount"))).alias("before"),
            total(F.when(is_current_year, F.col("total_amount"))).alias("after"),
        )
    )
    prior_revenue = F.col("before")
    current_revenue = F.col("after")
    units_delta = F.col("units_after") - F.col("units_before")
    return (
        product_totals.withColumn(
            "volume", ratio(units_delta * prior_revenue, "units_before")
        )
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            sum_or_zero(prior_revenue).alias(f"revenue_{year - 1}"),
            sum_or_zero(current_revenue).alias(f"revenue_{year}"),
            sum_or_zero("volume").alias("volume_effect"),
            sum_or_zero(current_revenue - prior_revenue - F.col("volume")).alias(
                "price_effect"
            ),
            sum_or_zero(F.when(prior_revenue.isNull(), current_revenue)).alias(
                "new_product_effect"
            ),
            sum_or_zero(F.when(current_revenue.isNull(), -prior_revenue)).alias(
                "lost_product_effect"
            ),
        )
    )


def run_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit margins by category, brand and region."""
    source = SourceTables(spark, data_dir)
    return profit_margin(source.sales, source.products, source.stores)


def run_promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's sales and discount cost alongside non-promotional sales."""
    source = SourceTables(spark, data_dir)
    return promotion_performance(profit_enrich(source.sales, source.products))


def run_revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change for the last year of the trading period."""
    source = SourceTables(spark, data_dir)
    return revenue_growth_drivers(
        source.sales, source.products, TRADING_PERIOD.last.year
    )
