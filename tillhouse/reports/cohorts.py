"""Retention and lifetime value of signup cohorts.

A cohort contains all customers who signed up in the same month, including those with no purchases.
A period is the number of calendar months since the signup month, which is period 0.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import TRADING_PERIOD
from tillhouse.etl.identity import merge_customer_accounts
from tillhouse.functions.dates import month_of, months_since, sale_month
from tillhouse.functions.money import (
    amount_or_zero,
    percentage,
    ratio,
    total,
    sum_or_zero,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables


def _assign_cohorts(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", month_of("signup_date").alias("cohort"))


def _cohort_sizes(customers: DataFrame) -> DataFrame:
    return (
        _assign_cohorts(customers)
        .groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
    )


def _aggregate_cohort_activity(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate ``active_customers`` and ``revenue`` by cohort and period. Undated sales have a null period."""
    return (
        sales.groupBy("customer_id", sale_month())
        .agg(total("total_amount").alias("revenue"))
        .join(_assign_cohorts(customers), "customer_id")
        .groupBy("cohort", months_since("sale_month", "cohort").alias("period"))
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )


def cohort_retention(
    sales: DataFrame, customers: DataFrame, periods: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Count active customers in each of ``periods`` for every cohort with sales, oldest cohort first.

    The count is null for a period with no buyers. ``m1_retention_pct`` divides period 1 buyers by
    period 0 buyers rather than by the cohort size, so it can exceed 100.
    """
    active_by_period = {
        period: F.max(F.when(F.col("period") == period, F.col("active_customers")))
        for period in (0, 1, *periods)
    }
    retention = (
        _aggregate_cohort_activity(sales, customers)
        .groupBy("cohort")
        .agg(
            *[
                active_by_period[period].alias(f"m{period}_customers")
                for period in periods
            ],
            percentage(active_by_period[1], active_by_period[0]).alias(
                "m1_retention_pct"
            ),
        )
    )
    return _cohort_sizes(customers).join(retention, "cohort").orderBy("cohort")


def cohort_retention_matrix(
    sales: DataFrame, customers: DataFrame, end_date: date
) -> DataFrame:
    """Compute each cohort's monthly retention and cumulative value per member up to ``end_date``.

    Periods with no sales are zero-filled. Undated sales and sales before the signup month are ignored.
    """
    last_period = months_since(F.lit(end_date), "cohort")
    periods = (
        _cohort_sizes(customers)
        .filter(last_period >= 0)
        .withColumn("period", F.explode(F.sequence(F.lit(0), last_period)))
    )
    active_customers = F.coalesce("active_customers", F.lit(0))
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort").orderBy("period")
    )
    return (
        periods.join(
            _aggregate_cohort_activity(sales, customers), ["cohort", "period"], "left"
        )
        .withColumn("revenue_so_far", amount_or_zero(cumulative_revenue))
        .select(
            "cohort",
            "period",
            "cohort_size",
            active_customers.alias("active_customers"),
            percentage(active_customers, "cohort_size").alias("retention_pct"),
            amount_or_zero("revenue").alias("revenue"),
            ratio("revenue_so_far", "cohort_size").alias("value_per_member"),
        )
    )


def cohort_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each cohort's buyer count, lifetime revenue and revenue per member.

    Customers with no signup date form a null cohort.
    """
    spend = sales.groupBy("customer_id").agg(sum_or_zero("total_amount").alias("spend"))
    return (
        _assign_cohorts(customers)
        .join(spend, "customer_id", "left")
        .groupBy("cohort")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count("spend").alias("buyers"),
            sum_or_zero("spend").alias("revenue"),
        )
        .withColumn("revenue_per_member", ratio("revenue", "cohort_size"))
    )


def cohort_value_by_person(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute :func:`cohort_value` after merging accounts that belong to the same person.

    Sales are pre-aggregated by account before the merge.
    """
    spend = sales.groupBy("customer_id").agg(
        sum_or_zero("total_amount").alias("total_amount")
    )
    return cohort_value(*merge_customer_accounts(materialize(spend), customers))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's active customers in its first three months."""
    source = SourceTables(spark, data_dir)
    return cohort_retention(source.sales, source.customers)


def run_cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention and value curve through the end of the trading period."""
    source = SourceTables(spark, data_dir)
    return cohort_retention_matrix(source.sales, source.customers, TRADING_PERIOD.last)


def run_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue and revenue per member for each cohort."""
    source = SourceTables(spark, data_dir)
    return cohort_value(source.sales, source.customers)


def run_cohort_value_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort value with each person counted once, in the cohort of their earliest signup."""
    source = SourceTables(spark, data_dir)
    return cohort_value_by_person(source.sales, source.customers)
