"""Sketch-based approximations of metrics whose exact computation would shuffle every customer or sale.

Each task aggregates its rows into a fixed-size, mergeable sketch, and only the sketches are shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF, TRADING_PERIOD
from tillhouse.functions.dates import Period, sale_month
from tillhouse.operators.groups import union_by_name, top_per_group
from tillhouse.operators.lookup import join_dimension
from tillhouse.reports.rfm import QUINTILES, rfm_ranking_columns, rfm_measures_before
from tillhouse.sources.layout import filter_sales_by_period
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

# 2^14 registers give distinct counts a standard error of 0.8%, so a 5% error is six standard errors.
HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _buyer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch")


def approx_active_customers(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute exact order counts and approximate distinct buyers over a cube of region and month.

    Only sales with a customer id, a date and a matching store are included.
    """
    valid_sales = sales.filter(
        F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    breakdown = F.get(
        F.lit(["both", "region", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        join_dimension(
            valid_sales, stores.select("store_id", "region"), "store_id", "inner"
        )
        .groupBy("region", sale_month())
        .agg(F.count("*").alias("orders"), _buyer_sketch())
        .cube("region", "sale_month")
        .agg(
            breakdown.alias("breakdown"),
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("breakdown", "region", "sale_month", "orders", "buyers")
    )


def approx_rolling_active_customers(
    sales: DataFrame, period: Period, window_sizes: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Estimate distinct buyers in trailing windows of ``window_sizes`` days ending on each day of ``period``.

    Sales are scanned once to build daily sketches, which are then merged for each window.
    """
    lookback_days = max(window_sizes) - 1
    exploded_sketches = (
        filter_sales_by_period(sales, period.reaching_back(lookback_days))
        .groupBy("sale_date")
        .agg(_buyer_sketch())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .withColumn("as_of_date", F.date_add("sale_date", "age"))
        .filter(period.holds("as_of_date"))
    )
    date_spine = sales.sparkSession.range(1, numPartitions=1).select(
        period.each_day().alias("as_of_date")
    )

    def estimate_buyers(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("age") < window_days, F.col("sketch"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"buyers_{window_days}d")

    return (
        union_by_name([exploded_sketches, date_spine])
        .groupBy("as_of_date")
        .agg(*map(estimate_buyers, window_sizes))
    )


def approx_order_value_percentiles(
    sales: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact count and approximate percentiles of non-null order amounts per store id.

    Each percentile is an observed amount rather than an interpolated one.
    """
    probabilities = [percent / 100 for percent in percents]
    percentiles = F.percentile_approx(
        "total_amount", probabilities, PERCENTILE_ACCURACY
    )
    return (
        sales.filter(F.col("total_amount").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count("*").alias("orders"),
            *[
                percentiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )


def approx_best_sellers(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top ``n`` products by order count, breaking ties by lowest id.

    The counts are exact because a sketch cannot identify the top products in a near-uniform distribution.
    Each task pre-aggregates by product before the shuffle and emits only its top ``n`` after it.
    """
    counts = (
        sales.select(sale_month(), "product_id")
        .dropna()
        .groupBy("sale_month", "product_id")
        .count()
    )
    return (
        top_per_group(counts, ["sale_month"], [F.desc("count"), F.asc("product_id")], n)
        .join(
            counts.groupBy("sale_month").agg(F.sum("count").alias("month_orders")),
            "sale_month",
        )
        .select(
            "sale_month",
            "position",
            "product_id",
            "month_orders",
            F.col("count").alias("estimated_orders"),
        )
    )


def approx_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score every buyer from 1 to 5 on each RFM measure using approximate quintile boundaries.

    Unlike an exact ``ntile``, this needs no global sort of customers, and tied customers get equal scores.
    Only sales dated before ``as_of`` are included.
    """
    buyers = materialize(rfm_measures_before(sales, as_of))
    measures = {
        score: ranking_col.cast("double")
        for score, ranking_col in rfm_ranking_columns().items()
    }
    probabilities = [step / QUINTILES for step in range(1, QUINTILES)]
    boundaries = buyers.agg(
        *[
            F.percentile_approx(col, probabilities, PERCENTILE_ACCURACY).alias(score)
            for score, col in measures.items()
        ]
    ).first()
    return buyers.withColumns(
        {
            score: sum(
                ((col > boundary).cast("int") for boundary in boundaries[score] or []),
                F.lit(1),
            )
            for score, col in measures.items()
        }
    )


def run_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per region and month, with totals."""
    source = SourceTables(spark, data_dir)
    return approx_active_customers(source.sales, source.stores)


def run_approx_rolling_active_customers(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate distinct buyers over the trailing 7, 30 and 90 days for each day of the trading period."""
    return approx_rolling_active_customers(
        SourceTables(spark, data_dir).sales, TRADING_PERIOD
    )


def run_approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per store."""
    return approx_order_value_percentiles(SourceTables(spark, data_dir).sales)


def run_approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by order count."""
    return approx_best_sellers(SourceTables(spark, data_dir).sales)


def run_approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every buyer's RFM scores using approximate quintile boundaries."""
    return approx_rfm_scores(SourceTables(spark, data_dir).sales, AS_OF)
