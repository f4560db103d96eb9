"""Reconciliation checks that explain discrepancies between amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import sale_month
from tillhouse.functions.money import TOTAL_AMOUNT_TYPE, total, sum_or_zero
from tillhouse.operators.lookup import with_match_flag
from tillhouse.sources.tables import SourceTables


def check_line_totals(sales: DataFrame) -> DataFrame:
    """Return sales whose total differs from quantity times unit price, classified in ``finding``.

    The finding is ``missing_total``, ``net_of_discount`` (the point of sale already subtracted the
    discount) or ``mismatch``. Sales with a null quantity or price cannot be checked and are skipped.
    """
    actual = F.col("total_amount")
    expected = F.col("expected_amount")
    finding = (
        F.when(actual.isNull(), "missing_total")
        .when(actual == expected - F.col("discount_amount"), "net_of_discount")
        .otherwise("mismatch")
    )
    return (
        sales.withColumn(
            "expected_amount",
            (F.col("quantity") * F.col("unit_price")).cast(TOTAL_AMOUNT_TYPE),
        )
        .filter(expected.isNotNull() & ~actual.eqNullSafe(expected))
        .select(
            "transaction_id",
            "sale_date",
            "total_amount",
            "expected_amount",
            (actual - expected).cast(TOTAL_AMOUNT_TYPE).alias("difference"),
            finding.alias("finding"),
        )
    )


def _state(entity: str) -> Column:
    state = F.when(F.col(f"{entity}_id").isNull(), "missing").when(
        F.col(f"has_{entity}"), "known"
    )
    return state.otherwise("unknown").alias(f"{entity}_state")


def revenue_reconciliation(
    sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate monthly row counts and revenue by the match state of the customer, product and store keys.

    Each key is known (matched), unknown (unmatched) or missing (null), and every sale is counted once.
    A report that joins a dimension covers only the rows where that key is known, which explains why
    totals differ between reports.
    """
    dimensions = {"customer": customers, "product": products, "store": stores}
    for entity, dimension in dimensions.items():
        sales = with_match_flag(sales, dimension, f"{entity}_id", f"has_{entity}")
    return sales.groupBy(sale_month(), *map(_state, dimensions)).agg(
        F.count("*").alias("row_count"), total("total_amount").alias("revenue")
    )


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Summarise arrival delays and the revenue received after month-end for each store id.

    Late-arriving revenue is why monthly reports change after the close. A sale dated after its arrival
    suggests an incorrect point-of-sale clock. Sales with a null date or arrival time are excluded.
    """
    delay_days = F.datediff("arrived_on", "sale_date")
    arrived_after_close = F.col("arrived_on") > F.last_day("sale_date")
    return (
        sales.dropna(subset=["sale_date", "created_at"])
        .withColumn("arrived_on", F.to_date("created_at"))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(delay_days > 0).alias("late_orders"),
            F.count_if(delay_days < 0).alias("future_dated_orders"),
            F.max(delay_days).alias("longest_delay_days"),
            sum_or_zero(F.when(arrived_after_close, F.col("total_amount"))).alias(
                "revenue_after_close"
            ),
        )
    )


def run_check_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose reported total differs from quantity times unit price."""
    return check_line_totals(SourceTables(spark, data_dir).sales)


def run_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by which foreign keys match their dimension tables."""
    source = SourceTables(spark, data_dir)
    return revenue_reconciliation(
        source.sales, source.customers, source.products, source.stores
    )


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and future-dated sales per store."""
    return late_arrivals(SourceTables(spark, data_dir).sales)
