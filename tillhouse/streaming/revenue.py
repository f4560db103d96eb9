"""Streaming revenue aggregates. Late-arriving sales update the day and month of their sale date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import sale_month
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.operators.groups import top_per_group
from tillhouse.reports.targets import target_progress
from tillhouse.sources.scratch import materialize_temporarily
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse, filter_by_partitions, get_partitions
from tillhouse.streaming.runner import StreamJob, replay
from tillhouse.streaming.tables import ChangeTable

DAILY_REGION_REVENUE = "daily_region_revenue"
TARGET_PROGRESS = "target_progress"
MONTHLY_PRODUCT_REVENUE = ChangeTable(
    "monthly_product_revenue", ("sale_month", "product_id"), by=("sale_month",)
)
TOP_PRODUCTS = "monthly_top_products"


def _aggregate_daily_region_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales by day and region. The state is small enough to write in full after every micro-batch."""
    is_late = F.to_date("created_at") > F.col("sale_date")
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy("sale_date", "region")
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("total_amount").alias("revenue"),
            F.count_if(is_late).alias("late_orders"),
            sum_or_zero(F.when(is_late, F.col("total_amount"))).alias("late_revenue"),
        )
    )


def stream_daily_region_revenue(
    sales: DataFrame, stores: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain ``daily_region_revenue``, with subtotals for sales that arrived after their sale date."""

    def write_batch(daily_revenue: DataFrame, _batch_id: int) -> None:
        warehouse.replace(DAILY_REGION_REVENUE, daily_revenue)

    return StreamJob(
        _aggregate_daily_region_revenue(sales, stores), "complete", write_batch
    )


def stream_target_progress(
    sales: DataFrame, stores: DataFrame, targets: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Maintain ``target_progress`` with the amount remaining on each monthly target and the date it was reached."""

    def write_batch(daily_revenue: DataFrame, _batch_id: int) -> None:
        warehouse.replace(TARGET_PROGRESS, target_progress(daily_revenue, targets))

    sales_with_amount = sales.filter(F.col("total_amount").isNotNull())
    return StreamJob(
        _aggregate_daily_region_revenue(sales_with_amount, stores),
        "complete",
        write_batch,
    )


def _with_ranking_key(df: DataFrame) -> DataFrame:
    """Add a (month, category) join key. Using a struct lets null categories match in joins."""
    return df.withColumn("list", F.struct("sale_month", "category"))


def _recompute_rankings(
    warehouse: Warehouse, ranking_keys: DataFrame, categories: DataFrame, n: int
) -> None:
    """Recompute the rankings for ``ranking_keys``, preserving other rankings in the same month partitions."""
    partition_by = ["sale_month"]
    months = get_partitions(ranking_keys.select("list.*"), partition_by)
    revenue_df = filter_by_partitions(
        warehouse.read(MONTHLY_PRODUCT_REVENUE.name), partition_by, months
    )
    candidates_df = (
        _with_ranking_key(revenue_df.join(categories, "product_id"))
        .join(ranking_keys, "list", "left_semi")
        .drop("list")
    )
    order_by = [F.desc("revenue"), F.asc("product_id")]
    top_products = top_per_group(
        MONTHLY_PRODUCT_REVENUE.current(candidates_df),
        ["sale_month", "category"],
        order_by,
        n,
    )
    if warehouse.exists(TOP_PRODUCTS):
        existing_rankings = _with_ranking_key(
            filter_by_partitions(warehouse.read(TOP_PRODUCTS), partition_by, months)
        )
        top_products = top_products.unionByName(
            existing_rankings.join(ranking_keys, "list", "left_anti").drop("list")
        )
    warehouse.replace_partitions(
        TOP_PRODUCTS, top_products.hint("rebalance", *partition_by), partition_by
    )


def stream_top_products(
    sales: DataFrame, products: DataFrame, warehouse: Warehouse, n: int = 3
) -> StreamJob:
    """Maintain the top ``n`` products by revenue per month and category in ``monthly_top_products``.

    Ties go to the lower product ID. Returns can lower a product's rank, so monthly revenue for all
    products is kept in ``monthly_product_revenue``. Each micro-batch writes only the changed totals
    and re-ranks only the affected months and categories.
    """
    monthly_revenue = (
        sales.dropna(subset=["sale_date", "total_amount", "product_id"])
        .groupBy(sale_month(), "product_id")
        .agg(total("total_amount").alias("revenue"))
    )
    categories = products.select("product_id", "category")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialize_temporarily(batch_df) as updates_df:
            MONTHLY_PRODUCT_REVENUE.upsert(warehouse, updates_df, batch_id)
            with materialize_temporarily(
                _with_ranking_key(updates_df.join(categories, "product_id"))
                .select("list")
                .distinct()
            ) as ranking_keys:
                _recompute_rankings(warehouse, ranking_keys, categories, n)

    return StreamJob(monthly_revenue, "update", write_batch)


def run_stream_daily_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the final revenue per day and region."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        source.sales,
        lambda sales: stream_daily_region_revenue(sales, source.stores, warehouse),
    )
    return warehouse.read(DAILY_REGION_REVENUE)


def run_stream_target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the final progress on every regional target."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        source.sales,
        lambda sales: stream_target_progress(
            sales, source.stores, source.targets, warehouse
        ),
    )
    return warehouse.read(TARGET_PROGRESS)


def run_stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the final top three products per month and category."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        source.sales,
        lambda sales: stream_top_products(sales, source.products, warehouse),
    )
    return warehouse.read(TOP_PRODUCTS).select(
        "sale_month", "category", "position", "product_id", "revenue"
    )
