"""Forecast daily revenue per region as its recent level times a weekday factor and a seasonal factor.

Both factors are estimated from the full history and pooled across the chain, since a small region's own
pattern is mostly noise. All three components are medians, for robustness to outliers. Weeks and years
are weighted by order count, so a few sales misdated by years do not distort the factors. After the first
aggregation, all steps operate on one row per region and day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import PEAK_QUARTER
from tillhouse.functions.dates import Period
from tillhouse.functions.money import amount_or_zero, sum_or_zero
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

_LEVEL_WEEKS = 13
_SMOOTHING_DAYS = 5
_BASELINE_DAYS = 30


def _aggregate_daily_sales_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    return (
        sales.groupBy("store_id", "sale_date")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
        .join(stores.select("store_id", "region").dropna(), "store_id")
        .groupBy("region", "sale_date")
        .agg(F.sum("orders").alias("orders"), sum_or_zero("revenue").alias("revenue"))
    )


def _sum_revenue_if(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("revenue"))).cast("double")


def _estimate_weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's median share of weekly revenue, Monday first, scaled to a mean of 1."""
    weekly_sales = history.groupBy(F.ceil(F.col("days_ago") / 7)).agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.array(
            *[
                _sum_revenue_if(F.weekday("sale_date") == weekday)
                for weekday in range(7)
            ]
        ).alias("taken"),
    )
    medians = [
        F.percentile(F.col("taken")[weekday] / F.col("revenue"), 0.5, F.col("orders"))
        for weekday in range(7)
    ]
    shares = [
        max(share or 0.0, 0.0)
        for share in weekly_sales.filter(F.col("revenue") > 0).agg(*medians).first()
    ]
    return [7 * share / sum(shares) if any(shares) else 1.0 for share in shares]


def _align_prior_years(history: DataFrame, period: Period) -> DataFrame:
    """Return ``orders`` and revenue (``taken``) on the same date in each prior year, for each ``day`` around the period.

    Each year includes only regions that were already trading at the start of its level estimation window.
    """
    padded_period = Period.starting(
        period.first, period.length + _SMOOTHING_DAYS
    ).reaching_back(7 * _LEVEL_WEEKS)
    month_offset = -12 * F.col("years_ago")
    dates = (
        history.agg(F.ceil(F.max("days_ago") / 365).cast("int").alias("years"))
        .select(F.explode(F.sequence(F.lit(1), "years")).alias("years_ago"))
        .withColumn("day", padded_period.each_day())
        .withColumn("sale_date", F.add_months("day", month_offset))
        .filter(F.col("sale_date") < period.first)
    )
    with_open_date = history.withColumn(
        "opened", F.min("sale_date").over(Window.partitionBy("region"))
    )
    is_established = F.col("opened") <= F.add_months(
        F.lit(padded_period.first), month_offset
    )
    return (
        dates.join(with_open_date, "sale_date", "left")
        .groupBy("years_ago", "day", "sale_date")
        .agg(
            F.sum(F.when(is_established, F.col("orders"))).alias("orders"),
            _sum_revenue_if(is_established).alias("taken"),
        )
    )


def _estimate_seasonal_factors(
    history: DataFrame, period: Period, weekday_factor: Column
) -> DataFrame:
    """Estimate ``season`` per ``sale_date`` as the median revenue-to-level ratio of nearby days in prior years.

    The factor is 0 on holidays: dates that usually had no sales in an otherwise open week.
    """
    year_window = Window.partitionBy("years_ago")
    in_level_period = F.col("day") < period.first
    adjusted = F.try_divide("taken", weekday_factor)
    week_is_open = (
        F.count("orders").over(year_window.orderBy("day").rowsBetween(-3, 3)) >= 5
    )
    ratios = _align_prior_years(history, period).select(
        "day",
        F.try_divide(
            adjusted, F.median(F.when(in_level_period, adjusted)).over(year_window)
        ).alias("ratio"),
        F.sum(F.when(in_level_period, F.col("orders")))
        .over(year_window)
        .alias("weight"),
        (F.col("orders").isNull() & week_is_open).alias("was_shut"),
    )
    holiday_vote = F.when(
        F.col("day") == F.col("sale_date"),
        F.when(F.col("was_shut"), 1).otherwise(-1) * F.col("weight"),
    )
    smoothing_dates = F.sequence(
        F.col("day") - _SMOOTHING_DAYS, F.col("day") + _SMOOTHING_DAYS
    )
    return (
        ratios.dropna()
        .withColumn("sale_date", F.explode(smoothing_dates))
        .groupBy("sale_date")
        .agg(
            F.when(F.sum(holiday_vote) > 0, 0.0)
            .otherwise(F.percentile("ratio", 0.5, F.col("weight")))
            .alias("season")
        )
    )


def _levels(history: DataFrame) -> DataFrame:
    """Return each region's level (daily revenue in its median recent week) and a naive 30-day mean baseline."""
    days_ago = F.col("days_ago")
    weekly_revenue = [
        _sum_revenue_if(days_ago.between(7 * week + 1, 7 * week + 7))
        for week in range(_LEVEL_WEEKS)
    ]
    days_open = F.least(F.col("age") - 7 * F.col("week"), F.lit(7))
    return (
        history.groupBy("region")
        .agg(
            F.max(days_ago).alias("age"),
            F.array(*weekly_revenue).alias("weeks"),
            (_sum_revenue_if(days_ago <= _BASELINE_DAYS) / _BASELINE_DAYS).alias(
                "baseline_revenue"
            ),
        )
        .select("*", F.posexplode("weeks").alias("week", "taken"))
        .filter(days_open > 0)
        .groupBy("region", "baseline_revenue")
        .agg(F.median(F.col("taken") / days_open).alias("level"))
    )


def revenue_forecast(sales: DataFrame, stores: DataFrame, period: Period) -> DataFrame:
    """Forecast daily revenue in ``period`` for every non-null region with earlier sales, using only those sales.

    The output also includes the mean of the 30 days before the period and each day's actual revenue.
    Days with no amounts count as 0, and dates with no prior-year data get a seasonal factor of 1.
    """
    daily = materialize(
        _aggregate_daily_sales_by_region(
            sales.filter(F.col("sale_date") <= period.last), stores
        )
    )
    history = daily.withColumn(
        "days_ago", F.datediff(F.lit(period.first), "sale_date")
    ).filter(F.col("days_ago") > 0)
    weekday_factor = F.lit(_estimate_weekday_factors(history))[F.weekday("sale_date")]
    forecast = (
        F.greatest("level", F.lit(0.0))
        * weekday_factor
        * F.coalesce("season", F.lit(1.0))
    )
    return (
        _levels(history)
        .withColumn("sale_date", period.each_day())
        .join(
            _estimate_seasonal_factors(history, period, weekday_factor),
            "sale_date",
            "left",
        )
        .join(daily, ["region", "sale_date"], "left")
        .select(
            "region",
            "sale_date",
            amount_or_zero("revenue").alias("actual_revenue"),
            "baseline_revenue",
            F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
        )
    )


def run_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's forecast and actual daily revenue in the last peak quarter."""
    source = SourceTables(spark, data_dir)
    return revenue_forecast(source.sales, source.stores, PEAK_QUARTER)
