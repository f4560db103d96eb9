"""Regional revenue compared with targets."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, month_of, sale_month
from tillhouse.functions.money import (
    TOTAL_AMOUNT_TYPE,
    amount_or_zero,
    percentage,
    total,
    sum_or_zero,
)
from tillhouse.reports.revenue import revenue_by_region
from tillhouse.sources.layout import filter_sales_by_period
from tillhouse.sources.tables import SourceTables

# Default revenue targets per region, and the month they apply to.
STANDARD_TARGETS = {"North": 50000, "South": 45000, "East": 60000, "West": 55000}
STANDARD_TARGET_PERIOD = Period(date(2023, 1, 1), date(2023, 1, 31))


def create_targets_df(spark: SparkSession, targets: Mapping[str, int]) -> DataFrame:
    """Create a DataFrame from a mapping of ``region`` to ``monthly_target``."""
    rows = [
        F.struct(
            F.lit(region).alias("region"),
            F.lit(target).cast("bigint").alias("monthly_target"),
        )
        for region, target in targets.items()
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _with_target_metrics(targets: DataFrame) -> DataFrame:
    """Replace the nullable ``revenue`` column with ``actual_sales``, ``variance`` and ``achievement_pct``."""
    actual = amount_or_zero("revenue")
    return targets.withColumns(
        {
            "actual_sales": actual,
            "variance": (actual - F.col("monthly_target")).cast(TOTAL_AMOUNT_TYPE),
            "achievement_pct": percentage(actual, "monthly_target"),
        }
    ).drop("revenue")


def target_vs_actual(
    sales: DataFrame,
    stores: DataFrame,
    targets: DataFrame | None = None,
    period: Period = STANDARD_TARGET_PERIOD,
) -> DataFrame:
    """Compare each region's revenue in ``period`` with its ``monthly_target`` (default: ``STANDARD_TARGETS``).

    Targets with no sales report actual sales of 0. Regions with no target are excluded.
    """
    if targets is None:
        targets = create_targets_df(sales.sparkSession, STANDARD_TARGETS)
    actuals = (
        filter_sales_by_period(sales, period)
        .groupBy("store_id")
        .agg(total("total_amount").alias("revenue"))
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy("region")
        .agg(total("revenue").alias("revenue"))
    )
    region_targets = targets.select("region", "monthly_target")
    return _with_target_metrics(region_targets.join(actuals, "region", "left")).orderBy(
        F.asc_nulls_last("region")
    )


def _select_monthly_targets(targets: DataFrame) -> DataFrame:
    month = month_of("target_month").alias("sale_month")
    return targets.select("region", "target_month", "monthly_target", month)


def monthly_target_attainment(
    sales: DataFrame, stores: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compare revenue with each regional monthly target, including year-to-date targets and sales."""
    actuals = revenue_by_region(sales, stores, "sale_month")
    joined = (
        _select_monthly_targets(targets)
        .join(actuals, ["region", "sale_month"], "left")
        .drop("sale_month")
    )
    ytd_window = Window.partitionBy("region", F.year("target_month")).orderBy(
        "target_month"
    )
    return _with_target_metrics(joined).withColumns(
        {
            "ytd_target": F.sum("monthly_target").over(ytd_window),
            "ytd_sales": F.sum("actual_sales").over(ytd_window).cast(TOTAL_AMOUNT_TYPE),
        }
    )


def target_progress(daily_revenue: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute progress towards each monthly target from ``revenue`` per ``region`` and ``sale_date``.

    ``reached_on`` is the first trading day that ended with month-to-date revenue at or above the target.
    It does not change if returns later reduce the total.
    """
    daily_actuals = daily_revenue.select("region", "sale_date", "revenue", sale_month())
    mtd_window = Window.partitionBy("region", "target_month").orderBy("sale_date")
    shortfall = F.col("monthly_target") - sum_or_zero("revenue")
    is_reached = F.col("month_to_date") >= F.col("monthly_target")
    return (
        _select_monthly_targets(targets)
        .join(daily_actuals, ["region", "sale_month"], "left")
        .withColumn("month_to_date", F.sum("revenue").over(mtd_window))
        .groupBy("region", "target_month", "monthly_target")
        .agg(
            sum_or_zero("revenue").alias("actual_sales"),
            F.greatest(shortfall, F.lit(0)).cast(TOTAL_AMOUNT_TYPE).alias("remaining"),
            F.min(F.when(is_reached, F.col("sale_date"))).alias("reached_on"),
        )
    )


def run_target_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual revenue against the four default regional targets."""
    source = SourceTables(spark, data_dir)
    return target_vs_actual(source.sales, source.stores)


def run_monthly_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's revenue against its monthly targets."""
    source = SourceTables(spark, data_dir)
    return monthly_target_attainment(source.sales, source.stores, source.targets)
