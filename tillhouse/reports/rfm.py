"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF, MID_YEAR
from tillhouse.functions.money import (
    amount_or_zero,
    percentage,
    ratio,
    total,
    sum_or_zero,
)
from tillhouse.operators.ordering import with_ntiles_for_subset, with_ntiles
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

QUINTILES = 5
NO_PURCHASE = "No purchase"

_MAX_RECENCY_DAYS = 2**31 - 1

# For subsets up to this size, scoring by counting preceding buyers is cheaper than a global sort.
_BUYER_SUBSET_SIZE = 50


def rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer ID, including the null ID."""
    return sales.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        total("total_amount").alias("monetary"),
    )


def rfm_measures_before(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute RFM measures for non-null customer IDs from sales before ``as_of``. Measures are never null."""
    history = sales.filter(
        F.col("customer_id").isNotNull() & (F.col("sale_date") < as_of)
    )
    return rfm_measures(history, as_of).withColumn(
        "monetary", amount_or_zero("monetary")
    )


def rfm_ranking_columns() -> dict[str, Column]:
    """Map each score to its ranking expression (higher is better). Null recency ranks as least recent."""
    return {
        "r_score": -F.coalesce("recency_days", F.lit(_MAX_RECENCY_DAYS)),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }


def segment() -> Column:
    """Return the first matching segment label for ``r_score``, ``f_score`` and ``m_score``."""
    recency = F.col("r_score")
    min_fm_score = F.least("f_score", "m_score")
    max_fm_score = F.greatest("f_score", "m_score")
    return (
        F.when(F.least(recency, min_fm_score) >= 4, "Champion")
        .when(F.least(recency, min_fm_score) >= 3, "Loyal")
        .when((recency >= 4) & (max_fm_score <= 2), "New")
        .when((recency <= 2) & (min_fm_score >= 3), "At Risk")
        .otherwise("Others")
    )


def _segment_buyers(sales: DataFrame, as_of: date) -> DataFrame:
    scored = with_ntiles(
        rfm_measures(sales, as_of), "customer_id", rfm_ranking_columns(), QUINTILES
    )
    return scored.withColumn("segment", segment())


def rfm_segments(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    n: int | None = 20,
) -> DataFrame:
    """Return exact quintile scores (5 is best) and segments for the top ``n`` spenders, or all if ``n`` is None.

    Recency is relative to ``as_of``, which defaults to today. Ties are broken by customer ID. Null and
    unmatched IDs count towards the quintiles, but only known customers are returned.
    """

    def select_top_customers(buyers: DataFrame) -> DataFrame:
        known_buyers = customers.select("customer_id", "first_name", "last_name").join(
            buyers, "customer_id"
        )
        return (
            known_buyers if n is None else known_buyers.orderBy(*spend_order).limit(n)
        )

    as_of = as_of or date.today()
    spend_order = [F.desc_nulls_first("monetary"), "customer_id"]
    if n is None or n > _BUYER_SUBSET_SIZE:
        return select_top_customers(_segment_buyers(sales, as_of))
    buyers = materialize(rfm_measures(sales, as_of))
    scored = with_ntiles_for_subset(
        select_top_customers(buyers),
        buyers,
        "customer_id",
        rfm_ranking_columns(),
        QUINTILES,
    )
    return scored.withColumn("segment", segment()).orderBy(*spend_order).limit(n)


def rfm_segment_summary(
    sales: DataFrame, customers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Summarize known customers by segment: customer count, orders, revenue, average recency and revenue share."""
    return (
        rfm_segments(sales, customers, as_of, n=None)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("frequency").alias("orders"),
            sum_or_zero("monetary").alias("revenue"),
            ratio(F.sum("recency_days"), F.count("recency_days")).alias(
                "avg_recency_days"
            ),
        )
        .withColumn(
            "revenue_pct",
            percentage("revenue", F.sum("revenue").over(Window.partitionBy())),
        )
    )


def rfm_segment_migration(
    sales: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count known customers per segment transition between two dates, and sum their spend in that period.

    The segments for each date are based on sales strictly before it.
    """
    if end_date < start_date:
        raise ValueError(
            f"the later day, {end_date}, lies before the earlier one, {start_date}"
        )

    def compute_segments(as_of: date) -> DataFrame:
        buyers = _segment_buyers(sales.filter(F.col("sale_date") < as_of), as_of)
        return buyers.select("customer_id", "segment", "monetary")

    segments = map_concurrently(
        sales.sparkSession, compute_segments, [start_date, end_date]
    )
    return (
        segments[end_date]
        .toDF("customer_id", "to_segment", "spend_after")
        .join(customers, "customer_id", "left_semi")
        .join(
            segments[start_date].toDF("customer_id", "from_segment", "spend_before"),
            "customer_id",
            "left",
        )
        .fillna({"from_segment": NO_PURCHASE})
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            total(amount_or_zero("spend_after") - amount_or_zero("spend_before")).alias(
                "period_revenue"
            ),
        )
    )


def run_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RFM scores and segments for the top 20 spenders."""
    source = SourceTables(spark, data_dir)
    return rfm_segments(source.sales, source.customers, AS_OF)


def run_rfm_segments_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RFM scores and segments for all known buyers."""
    source = SourceTables(spark, data_dir)
    return rfm_segments(source.sales, source.customers, AS_OF, n=None)


def run_rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and revenue share of each segment."""
    source = SourceTables(spark, data_dir)
    return rfm_segment_summary(source.sales, source.customers, AS_OF)


def run_rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segment transitions over the last six months of the trading period."""
    source = SourceTables(spark, data_dir)
    return rfm_segment_migration(source.sales, source.customers, MID_YEAR, AS_OF)
