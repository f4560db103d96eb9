"""Revenue over time: totals, growth and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import sale_month
from tillhouse.functions.money import TOTAL_AMOUNT_TYPE, percent_change, ratio, total
from tillhouse.operators.groups import union_by_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

# Grouping columns for each growth breakdown.
GROWTH_BREAKDOWNS = {
    "region": ("region",),
    "category": ("category",),
    "both": ("region", "category"),
}


def revenue_by_region(sales: DataFrame, stores: DataFrame, grain: str) -> DataFrame:
    """Aggregate ``revenue`` by ``region`` and ``sale_date`` or ``sale_month``, excluding unknown stores."""
    return (
        sales.withColumn("sale_month", sale_month())
        .groupBy("store_id", grain)
        .agg(total("total_amount").alias("revenue"))
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy(grain, "region")
        .agg(total("revenue").alias("revenue"))
    )


def prior_year_value(amount_col: str, *partition_cols: str) -> Column:
    """Return ``amount_col`` for the ``sale_month`` twelve months earlier in the same window partition."""
    month_number = F.year("sale_month") * 12 + F.month("sale_month")
    return F.max(amount_col).over(
        Window.partitionBy(*partition_cols).orderBy(month_number).rangeBetween(-12, -12)
    )


def _running_total_in_region(amount_col: str, grain: str) -> Column:
    region_window = Window.partitionBy("region").orderBy(F.asc_nulls_last(grain))
    return F.sum(amount_col).over(region_window).cast(TOTAL_AMOUNT_TYPE)


def _revenue_per_month(sales: DataFrame) -> DataFrame:
    return sales.groupBy(sale_month()).agg(
        total("total_amount").alias("monthly_revenue")
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return a single row with the sum of ``total_amount`` as recorded in the source."""
    return sales.agg(total("total_amount").alias("total_revenue"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per month with sales, oldest first. Undated sales form a null month, sorted last."""
    return _revenue_per_month(sales).orderBy(F.asc_nulls_last("sale_month"))


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute revenue growth relative to the previous month with sales.

    ``growth_pct`` is a fraction here (0.13 for 13%), and is null if the previous month's revenue is zero.
    """
    month_order = F.asc_nulls_last("sale_month")
    change = F.col("monthly_revenue") - F.col("prev_month_revenue")
    return (
        _revenue_per_month(sales)
        .withColumn(
            "prev_month_revenue",
            F.lag("monthly_revenue").over(Window.orderBy(month_order)),
        )
        .withColumn("growth_pct", ratio(change, "prev_month_revenue"))
        .orderBy(month_order)
    )


def yoy_growth(sales: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth for each month, as a percentage."""
    return (
        _revenue_per_month(sales.filter(F.col("sale_date").isNotNull()))
        .withColumn("prev_year_revenue", prior_year_value("monthly_revenue"))
        .withColumn(
            "yoy_growth_pct", percent_change("monthly_revenue", "prev_year_revenue")
        )
        .orderBy("sale_month")
    )


def monthly_revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue grouped and sorted by month and region."""
    return (
        revenue_by_region(sales, stores, "sale_month")
        .withColumnRenamed("revenue", "monthly_revenue")
        .orderBy(F.asc_nulls_last("sale_month"), F.asc_nulls_last("region"))
    )


def running_revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each region's revenue per day with sales, and a running total that never resets."""
    return (
        revenue_by_region(sales, stores, "sale_date")
        .withColumnRenamed("revenue", "daily_sales")
        .withColumn(
            "running_total_sales", _running_total_in_region("daily_sales", "sale_date")
        )
        .orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("sale_date"))
    )


def monthly_running_revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each region's revenue per month with sales, and a running total that never resets."""
    return (
        revenue_by_region(sales, stores, "sale_month")
        .withColumnRenamed("revenue", "monthly_revenue")
        .withColumn(
            "running_total_sales",
            _running_total_in_region("monthly_revenue", "sale_month"),
        )
    )


def growth_by_region_category(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    by: Sequence[str] = tuple(GROWTH_BREAKDOWNS),
) -> DataFrame:
    """Compute monthly revenue and percentage growth relative to each group's previous month with sales.

    ``by`` selects from the breakdowns ``region``, ``category`` and ``both``. Each requires a match only
    in the dimensions it groups by. All are derived from a single scan of the sales with a non-null date.
    """
    categories = products.select(
        "product_id", "category", F.lit(True).alias("has_category")
    )
    regions = stores.select("store_id", "region", F.lit(True).alias("has_region"))
    preaggregated = materialize(
        join_dimension(
            sales.filter(F.col("sale_date").isNotNull()), categories, "product_id"
        )
        .groupBy(sale_month(), "store_id", "category", "has_category")
        .agg(total("total_amount").alias("revenue"))
        .join(regions, "store_id", "left")
    )

    def select_breakdown(name: str) -> DataFrame:
        group_cols = GROWTH_BREAKDOWNS[name]
        return preaggregated.dropna(subset=[f"has_{col}" for col in group_cols]).select(
            F.lit(name).alias("breakdown"),
            *[
                F.when(F.lit(col in group_cols), F.col(col)).alias(col)
                for col in ("region", "category")
            ],
            "sale_month",
            "revenue",
        )

    group_window = Window.partitionBy("breakdown", "region", "category").orderBy(
        "sale_month"
    )
    return (
        union_by_name(map(select_breakdown, by))
        .groupBy("breakdown", "region", "category", "sale_month")
        .agg(total("revenue").alias("monthly_revenue"))
        .withColumn("prev_month_revenue", F.lag("monthly_revenue").over(group_window))
        .withColumn(
            "growth_pct", percent_change("monthly_revenue", "prev_month_revenue")
        )
    )


def run_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of all sales."""
    return total_revenue(SourceTables(spark, data_dir).sales)


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per calendar month."""
    return monthly_revenue(SourceTables(spark, data_dir).sales)


def run_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month revenue growth."""
    return monthly_growth(SourceTables(spark, data_dir).sales)


def run_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year revenue growth per month."""
    return yoy_growth(SourceTables(spark, data_dir).sales)


def run_monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per month and region."""
    source = SourceTables(spark, data_dir)
    return monthly_revenue_by_region(source.sales, source.stores)


def run_running_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and cumulative revenue per region."""
    source = SourceTables(spark, data_dir)
    return running_revenue_by_region(source.sales, source.stores)


def run_monthly_running_revenue_by_region(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report monthly and cumulative revenue per region."""
    source = SourceTables(spark, data_dir)
    return monthly_running_revenue_by_region(source.sales, source.stores)


def run_growth_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly growth by region, by category and by both."""
    source = SourceTables(spark, data_dir)
    return growth_by_region_category(source.sales, source.stores, source.products)
