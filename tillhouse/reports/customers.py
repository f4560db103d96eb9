"""Top-customer and customer lifecycle reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import TRADING_PERIOD
from tillhouse.functions.dates import Period, months_since, sale_month
from tillhouse.functions.money import total
from tillhouse.sources.tables import SourceTables


def frequent_buyers(
    sales: DataFrame, customers: DataFrame, min_orders: int = 3, n: int = 10
) -> DataFrame:
    """Return the top ``n`` spenders among known customers with at least ``min_orders`` orders.

    Ties are broken by lowest customer id.
    """
    eligible_buyers = (
        sales.groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            total("total_amount").alias("total_spent"),
        )
        .filter(F.col("total_orders") >= min_orders)
    )
    return (
        customers.select("customer_id", "first_name", "last_name")
        .join(eligible_buyers, "customer_id")
        .orderBy(F.desc_nulls_first("total_spent"), "customer_id")
        .limit(n)
    )


def customer_lifecycle_by_month(sales: DataFrame, period: Period) -> DataFrame:
    """Count new, retained, returning and lapsed customers for each month of ``period``.

    New customers have no earlier purchases, retained customers also bought in the previous month, and
    all other active customers are returning. Lapsed customers bought in the previous month but not in
    the current one. Sales before the period are used as purchase history.
    """
    previous_month = F.lag("sale_month").over(
        Window.partitionBy("customer_id").orderBy("sale_month")
    )
    gap_months = F.col("months_away")
    monthly_counts = (
        sales.filter(
            F.col("customer_id").isNotNull()
            & (F.col("sale_date") <= F.last_day(F.lit(period.last)))
        )
        .select("customer_id", sale_month())
        .distinct()
        .withColumn("months_away", months_since("sale_month", previous_month))
        .groupBy("sale_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(gap_months.isNull()).alias("new_customers"),
            F.count_if(gap_months == 1).alias("retained_customers"),
            F.count_if(gap_months > 1).alias("returning_customers"),
        )
    )
    period_with_lookback = period.reaching_back(period.first.day)
    previous_active_count = F.lag("active_customers").over(Window.orderBy("sale_month"))
    return (
        sales.sparkSession.range(1, numPartitions=1)
        .select(period_with_lookback.each_month().alias("sale_month"))
        .join(monthly_counts, "sale_month", "left")
        .fillna(0)
        .withColumn(
            "lapsed_customers", previous_active_count - F.col("retained_customers")
        )
        .filter(F.col("sale_month") > period_with_lookback.first)
        .orderBy("sale_month")
    )


def run_frequent_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten spenders with at least three orders."""
    source = SourceTables(spark, data_dir)
    return frequent_buyers(source.sales, source.customers)


def run_customer_lifecycle_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers for each month of the trading period."""
    return customer_lifecycle_by_month(
        SourceTables(spark, data_dir).sales, TRADING_PERIOD
    )
