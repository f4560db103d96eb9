"""Product demand forecasting and inventory reorder planning."""

from dataclasses import dataclass
from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import TRADING_PERIOD
from tillhouse.functions.dates import Period
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.layout import filter_sales_by_period
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

_YEAR_DAYS = 365

# Seasonality over the forecast horizon is estimated from the same weekdays a year ago.
_WEEK_ALIGNED_YEAR_DAYS = 52 * 7
_FORECAST_HORIZON_DAYS = 28

# Half-life of the exponentially weighted moving average (EWMA) of daily sales.
_HALF_LIFE_DAYS = 21


@dataclass(frozen=True)
class InventoryPolicy:
    """Store replenishment parameters.

    ``service_level`` is the probability of no stockout during the lead time. ``order_cost`` is the
    handling cost of one order line, and ``holding_rate`` the annual holding cost as a fraction of stock
    value. An order covers at most ``max_cover_days``, rounded up to whole units. A store with no sales
    for ``closed_after_days`` is treated as closed. A store's product range is what it sold in the last
    ``range_days``. Products with forecast demand below ``min_yearly_units`` are not restocked.
    """

    lead_days: int = 7
    service_level: float = 0.95
    order_cost: float = 5.0
    holding_rate: float = 0.25
    max_cover_days: int = 90
    closed_after_days: int = 56
    range_days: int = _YEAR_DAYS
    min_yearly_units: float = 1.0


def _filter_demand_sales(sales: DataFrame, period: Period) -> DataFrame:
    return filter_sales_by_period(sales, period).filter(
        F.col("product_id").isNotNull() & (F.col("quantity") > 0)
    )


def smoothed_product_demand(
    sales: DataFrame, period: Period, smoothing: float = 0.1
) -> DataFrame:
    """Estimate each product's daily demand at the end of ``period`` with Croston's method for intermittent demand.

    Demand size and the interval between days with demand are smoothed separately, and the estimate
    is their ratio. Exponential smoothing is a weighted sum, so it is computed as an aggregate over
    one row per product and day rather than iteratively.
    """
    date_window = Window.partitionBy("product_id").orderBy("sale_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_day = F.coalesce(
        F.lag("sale_date").over(date_window), F.lit(period.first - timedelta(1))
    )
    row_number = F.row_number().over(date_window)
    decay = F.pow(
        F.lit(1 - smoothing), F.count("*").over(unbounded_window) - row_number
    )
    return (
        _filter_demand_sales(sales, period)
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("size"))
        .withColumns(
            {
                "gap": F.datediff("sale_date", previous_day),
                "weight": F.when(row_number == 1, 1.0).otherwise(smoothing) * decay,
            }
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("demand_days"),
            F.sum(F.col("weight") * F.col("size")).alias("smoothed_size"),
            F.sum(F.col("weight") * F.col("gap")).alias("smoothed_gap"),
        )
        .withColumn("daily_demand", F.col("smoothed_size") / F.col("smoothed_gap"))
    )


def _tail_weight(days: Column) -> Column:
    """Return the fraction of total EWMA weight on observations at least ``days`` old."""
    return F.pow(0.5, F.greatest(days, F.lit(0)) / _HALF_LIFE_DAYS)


def _ewma_daily_rate(days_ago: int = 0) -> Column:
    """Return the EWMA of daily units sold as of ``days_ago``. Days without sales count as zero."""
    age = F.col("age") - days_ago
    return F.sum(F.col("quantity") * (_tail_weight(age) - _tail_weight(age + 1)))


def _aggregate_store_history(demand: DataFrame, policy: InventoryPolicy) -> DataFrame:
    """Return each store's ``days_known`` since its first sale, ``days_closed``, and the sales rates for seasonality."""
    inactive_days = F.min("age")
    in_prior_year_horizon = F.col("age").between(
        _WEEK_ALIGNED_YEAR_DAYS - _FORECAST_HORIZON_DAYS, _WEEK_ALIGNED_YEAR_DAYS - 1
    )
    return demand.groupBy("store_id").agg(
        (F.max("age") + 1).alias("days_known"),
        F.when(inactive_days >= policy.closed_after_days, inactive_days)
        .otherwise(0)
        .alias("days_closed"),
        _ewma_daily_rate().alias("now"),
        _ewma_daily_rate(_WEEK_ALIGNED_YEAR_DAYS).alias("a_year_ago"),
        (
            F.sum(F.when(in_prior_year_horizon, F.col("quantity")).otherwise(0))
            / _FORECAST_HORIZON_DAYS
        ).alias("weeks_after"),
    )


def _estimate_seasonal_factor(store_history: DataFrame) -> float:
    """Return the ratio of open stores' sales rate over the forecast horizon a year ago to their EWMA just before it.

    EWMA weight that predates a store's history is imputed with a neutral factor of 1.
    """
    missing_weight = _tail_weight(F.col("days_known") - _WEEK_ALIGNED_YEAR_DAYS)
    imputed = missing_weight * F.col("now")
    after = F.sum((1 - missing_weight) * F.col("weeks_after") + imputed)
    before = F.sum(F.col("a_year_ago") + imputed)
    factor = F.coalesce(F.try_divide(after, before), F.lit(1.0))
    return store_history.filter(F.col("days_closed") == 0).agg(factor).first()[0]


def forecast_store_demand(
    sales: DataFrame, period: Period, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Forecast ``daily_demand`` for the four weeks after ``period``, per open store and product in its range.

    Store-level sales of most products are too sparse to forecast directly. Units per day open are
    therefore multiplied by two chain-wide factors: the product's ``trend_factor`` (its recent rate
    relative to those long-run rates) and the ``season_factor``. Assuming Poisson purchase arrivals,
    ``lumpiness`` is the variance-to-mean ratio of demand.
    """
    demand = _filter_demand_sales(sales, period).withColumn(
        "age", F.datediff(F.lit(period.last), "sale_date")
    )
    store_history = materialize(_aggregate_store_history(demand, policy))
    quantity = F.col("quantity").cast("double")
    store_product_sales = (
        filter_sales_by_period(
            demand, Period.before(period.last + timedelta(1), policy.range_days)
        )
        .groupBy("store_id", "product_id")
        .agg(
            F.sum(quantity).alias("units"),
            _ewma_daily_rate().alias("recent"),
            (F.sum(quantity * quantity) / F.sum(quantity)).alias("lumpiness"),
        )
    )
    observed_days = F.least("days_known", F.lit(policy.range_days))
    closed_days = F.col("days_closed")
    base_rate = F.col("units") / (observed_days - closed_days)
    product_window = Window.partitionBy("product_id")
    baseline_ewma = F.sum(
        base_rate * (_tail_weight(closed_days) - _tail_weight(observed_days))
    ).over(product_window)
    return (
        join_dimension(store_product_sales, store_history, "store_id", "inner")
        .withColumn(
            "trend_factor",
            F.coalesce(
                F.try_divide(F.sum("recent").over(product_window), baseline_ewma),
                F.lit(0.0),
            ),
        )
        .withColumn("season_factor", F.lit(_estimate_seasonal_factor(store_history)))
        .filter(closed_days == 0)
        .withColumn(
            "daily_demand", base_rate * F.col("trend_factor") * F.col("season_factor")
        )
        .select(
            "store_id",
            "product_id",
            "daily_demand",
            "trend_factor",
            "season_factor",
            "lumpiness",
        )
    )


def inventory_reorder_plan(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    period: Period,
    policy: InventoryPolicy = InventoryPolicy(),
) -> DataFrame:
    """Compute reorder points and quantities for every known store and product in :func:`forecast_store_demand`.

    ``reorder_point`` is lead-time demand plus ``safety_stock``. ``order_quantity`` is the economic order
    quantity, capped at the maximum days of cover. ``limited_by_cover`` flags where the cap applies, including
    where unit cost is unknown or zero. All three quantities are 0 for products with negligible demand.
    """
    is_restocked = F.col("daily_demand") * _YEAR_DAYS >= policy.min_yearly_units
    demand = F.when(is_restocked, F.col("daily_demand")).otherwise(0.0)
    lead_time_demand = demand * policy.lead_days
    max_quantity = demand * policy.max_cover_days
    safety_stock = NormalDist().inv_cdf(policy.service_level) * F.sqrt(
        lead_time_demand * F.col("lumpiness")
    )
    holding_cost = F.when(
        F.col("unit_cost") > 0, F.col("unit_cost") * policy.holding_rate
    )
    economic_quantity = F.sqrt(
        2 * policy.order_cost * _YEAR_DAYS * demand / holding_cost
    )
    order_quantity = F.ceil(F.least(economic_quantity, max_quantity))
    return (
        forecast_store_demand(sales, period, policy)
        .join(products.select("product_id", "unit_cost"), "product_id")
        .join(stores.select("store_id", "region"), "store_id")
        .select(
            "store_id",
            "product_id",
            "region",
            "daily_demand",
            "trend_factor",
            "season_factor",
            safety_stock.alias("safety_stock"),
            F.ceil(lead_time_demand + safety_stock).alias("reorder_point"),
            order_quantity.alias("order_quantity"),
            F.coalesce(economic_quantity > max_quantity, is_restocked).alias(
                "limited_by_cover"
            ),
            F.try_divide(order_quantity, demand).alias("days_of_cover"),
            (order_quantity * F.col("unit_cost"))
            .try_cast("decimal(22,2)")
            .alias("order_value"),
        )
    )


def run_smoothed_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's daily demand at the end of the trading period."""
    return smoothed_product_demand(SourceTables(spark, data_dir).sales, TRADING_PERIOD)


def run_inventory_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder points and order quantities at the end of the trading period, using the default policy."""
    source = SourceTables(spark, data_dir)
    return inventory_reorder_plan(
        source.sales, source.products, source.stores, TRADING_PERIOD
    )
