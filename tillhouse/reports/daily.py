"""Daily sales reports. Days with no sales are treated as zero revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import TRADING_PERIOD
from tillhouse.etl.calendar import build_date_dimension
from tillhouse.functions.dates import Period, month_of
from tillhouse.functions.money import TOTAL_AMOUNT_TYPE, ratio, total, sum_or_zero
from tillhouse.operators.groups import union_by_name
from tillhouse.reports.revenue import revenue_by_region
from tillhouse.sources.layout import filter_sales_by_period
from tillhouse.sources.tables import SourceTables

# Number of preceding weeks used for a weekday's median baseline revenue. It is odd so that the
# median is an observed value.
BASELINE_WEEKS = 7


def _fill_missing_dates(
    daily_revenue: DataFrame, stores: DataFrame, group_col: str, period: Period
) -> DataFrame:
    """Return zero-filled ``revenue`` for every day of ``period`` and every ``group_col`` value in ``stores``."""
    date_spine = (
        stores.select(group_col).distinct().withColumn("sale_date", period.each_day())
    )
    grouped = union_by_name([daily_revenue, date_spine]).groupBy(group_col, "sale_date")
    return grouped.agg(sum_or_zero("revenue").alias("revenue"))


def weekday_sales_profile(sales: DataFrame, period: Period) -> DataFrame:
    """Aggregate orders, revenue and average revenue per calendar day by quarter and weekday."""
    daily_sales = (
        filter_sales_by_period(sales, period)
        .groupBy(F.col("sale_date").alias("date_id"))
        .agg(F.count("*").alias("orders"), total("total_amount").alias("revenue"))
    )
    return (
        build_date_dimension(sales.sparkSession, period)
        .join(daily_sales, "date_id", "left")
        .groupBy("year", "quarter", "day_of_week", "is_weekend")
        .agg(
            F.count("*").cast("int").alias("calendar_days"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_day", ratio("revenue", "calendar_days"))
    )


def rolling_revenue_by_store(
    sales: DataFrame, stores: DataFrame, period: Period
) -> DataFrame:
    """Compute each store's daily revenue over ``period``, with rolling 7-day, 28-day and month-to-date sums."""
    daily_revenue = (
        filter_sales_by_period(sales, period)
        .groupBy("store_id", "sale_date")
        .agg(total("total_amount").alias("revenue"))
        .join(stores, "store_id", "left_semi")
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    month_to_date_window = Window.partitionBy(
        "store_id", month_of("sale_date")
    ).orderBy("sale_date")

    def sum_trailing_revenue(window_days: int) -> Column:
        trailing_sum = F.col("so_far") - F.lag("so_far", window_days, 0).over(
            store_window
        )
        return trailing_sum.cast(TOTAL_AMOUNT_TYPE).alias(f"revenue_{window_days}d")

    return (
        _fill_missing_dates(daily_revenue, stores, "store_id", period)
        .withColumn("so_far", F.sum("revenue").over(store_window))
        .select(
            "store_id",
            "sale_date",
            F.col("revenue").alias("daily_revenue"),
            sum_trailing_revenue(7),
            sum_trailing_revenue(28),
            F.sum("revenue")
            .over(month_to_date_window)
            .cast(TOTAL_AMOUNT_TYPE)
            .alias("month_to_date"),
        )
    )


def revenue_anomalies(
    sales: DataFrame, stores: DataFrame, period: Period, factor: int = 2
) -> DataFrame:
    """Find days when a region's revenue is above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median revenue for the same weekday over the preceding seven weeks, so the first
    seven weeks of ``period`` are used only as history. Days with a non-positive baseline are never flagged.
    """
    daily_revenue = revenue_by_region(
        filter_sales_by_period(sales, period), stores, "sale_date"
    )
    weekday_window = Window.partitionBy("region", F.weekday("sale_date")).orderBy(
        "sale_date"
    )
    revenue_history = F.collect_list("revenue").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    revenue = F.col("revenue")
    baseline = F.col("usual_revenue")
    direction = F.when(revenue > baseline * factor, "high").when(
        revenue * factor < baseline, "low"
    )
    return (
        _fill_missing_dates(daily_revenue, stores, "region", period)
        .withColumn("earlier", F.sort_array(revenue_history))
        .filter(F.size("earlier") == BASELINE_WEEKS)
        .select(
            "region",
            "sale_date",
            "revenue",
            F.get("earlier", BASELINE_WEEKS // 2).alias("usual_revenue"),
        )
        .withColumn("direction", direction)
        .filter((baseline > 0) & F.col("direction").isNotNull())
    )


def run_weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by weekday and quarter over the trading period."""
    return weekday_sales_profile(SourceTables(spark, data_dir).sales, TRADING_PERIOD)


def run_rolling_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily and rolling revenue over the trading period."""
    source = SourceTables(spark, data_dir)
    return rolling_revenue_by_store(source.sales, source.stores, TRADING_PERIOD)


def run_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in the trading period when a region's revenue was over double or under half its baseline."""
    source = SourceTables(spark, data_dir)
    return revenue_anomalies(source.sales, source.stores, TRADING_PERIOD)
