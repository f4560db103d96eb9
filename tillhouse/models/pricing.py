"""Price elasticity and promotion uplift models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.etl.measures import profit_enrich
from tillhouse.functions.money import total
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables

# A category's price is treated as constant if its log price spread is below this threshold.
_MIN_PRICE_SPREAD = 1e-6

# A longer gap between uses of a promotion starts a new run.
_MAX_GAP_DAYS = 28

_PROMOTION_RUN_KEYS = ["promotion_id", "run"]

# Critical value for a two-sided 95% confidence interval under a normal distribution.
_Z_SCORE_95 = 1.96


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(sale price / list price) for each category.

    An ``elasticity`` of -0.5 means that a 1% lower price is associated with 0.5% more units per sale. Only
    positive quantities and prices are used. The coefficients are null where the relative price is constant.
    """
    list_prices = products.filter(F.col("unit_price") > 0).select(
        "product_id", "category", F.col("unit_price").cast("double").alias("list_price")
    )
    valid_sales = sales.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    price_varies = F.max("log_price") - F.min("log_price") >= _MIN_PRICE_SPREAD
    return (
        join_dimension(valid_sales, list_prices, "product_id", "inner")
        .select(
            "category",
            F.log(F.col("unit_price").cast("double") / F.col("list_price")).alias(
                "log_price"
            ),
            F.log("quantity").alias("log_quantity"),
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("observations"),
            F.when(price_varies, F.regr_slope("log_quantity", "log_price")).alias(
                "elasticity"
            ),
            F.when(price_varies, F.regr_intercept("log_quantity", "log_price")).alias(
                "intercept"
            ),
        )
    )


def _aggregate_daily_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate purchases with a known store, date and profit by store, category, day and promotion."""
    purchases = sales.filter((F.col("quantity") > 0) & F.col("sale_date").isNotNull())
    discount = F.coalesce("discount_amount", F.lit(0))
    net_profit = F.col("profit") - discount
    return (
        profit_enrich(purchases, products, also=["category"])
        .filter(F.col("profit").isNotNull())
        .groupBy("store_id", "category", "sale_date", "promotion_id")
        .agg(
            F.count("*").alias("orders"),
            total(discount).alias("discount"),
            total(net_profit).alias("net_profit"),
            F.sum(net_profit.cast("double") ** 2).alias("squares"),
        )
        .join(stores, "store_id", "left_semi")
    )


def _find_promotion_runs(daily_sales: DataFrame) -> DataFrame:
    """Sessionize each promotion's sales into runs, and return each run's date range and totals."""
    aggregates = [
        F.sum("orders").alias("orders"),
        *[total(name).alias(name) for name in ("discount", "net_profit")],
    ]
    date_window = Window.partitionBy("promotion_id").orderBy("sale_date")
    return (
        daily_sales.filter(F.col("promotion_id").isNotNull())
        .groupBy("promotion_id", "sale_date")
        .agg(*aggregates)
        .withColumn(
            "pause", F.datediff("sale_date", F.lag("sale_date").over(date_window))
        )
        .withColumn("run", F.count_if(F.col("pause") > _MAX_GAP_DAYS).over(date_window))
        .groupBy(*_PROMOTION_RUN_KEYS)
        .agg(
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
            *aggregates,
        )
    )


def _compare_profit_to_baseline(runs: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Sum net profit by run, store and category, both ``during`` the run and on the same weekdays just ``before``."""
    offset_days = (7 * F.ceil((F.datediff("last_day", "first_day") + 1) / 7)).cast(
        "int"
    )
    dates = runs.withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    ).select(
        *_PROMOTION_RUN_KEYS,
        F.posexplode(F.array(F.date_sub("day", offset_days), "day")).alias(
            "span", "sale_date"
        ),
    )
    aggregates = [
        F.sum(F.when(F.col("span") == span, F.col(measure)).otherwise(0))
        .cast("double")
        .alias(name + suffix)
        for span, name in enumerate(("before", "during"))
        for measure, suffix in (("net_profit", ""), ("squares", "_squares"))
    ]
    used_promotion = F.col("used_promotion")
    orders = F.col("orders")
    return (
        join_dimension(
            daily_sales.withColumnRenamed("promotion_id", "used_promotion"),
            materialize(dates),
            "sale_date",
            "inner",
        )
        .groupBy(*_PROMOTION_RUN_KEYS, "store_id", "category")
        .agg(
            *aggregates,
            F.sum(
                F.when(used_promotion == F.col("promotion_id"), orders * F.col("span"))
            ).alias("own_orders"),
            F.sum(F.when(used_promotion.isNotNull(), orders * F.col("span"))).alias(
                "promoted_orders"
            ),
        )
    )


def _estimate_effects(profit_comparison: DataFrame) -> DataFrame:
    """Estimate each run's ``effect`` on net profit and its ``variance``, assuming Poisson purchase arrivals."""

    def has_promotion_orders(dimension: str) -> Column:
        return (
            F.count_if(F.col("own_orders") > 0).over(
                Window.partitionBy(*_PROMOTION_RUN_KEYS, dimension)
            )
            > 0
        )

    def sum_treated(measure: str) -> Column:
        return F.sum(F.when(F.col("is_promoted"), F.col(measure)))

    def sum_control(measure: str) -> Column:
        return F.sum(
            F.when(
                ~F.col("is_promoted") & F.col("promoted_orders").isNull(),
                F.col(measure),
            )
        )

    scale = F.when(
        (sum_control("before") > 0) & (sum_control("during") > 0),
        sum_treated("before") / sum_control("before"),
    )
    growth = F.try_divide(sum_control("during"), sum_control("before"))
    order_share = sum_treated("own_orders") / sum_treated("promoted_orders")
    treated_variance, control_variance = (
        sum_fn("during_squares") + growth**2 * sum_fn("before_squares")
        for sum_fn in (sum_treated, sum_control)
    )
    return (
        profit_comparison.repartition(*_PROMOTION_RUN_KEYS)
        .withColumn(
            "is_promoted",
            has_promotion_orders("store_id") & has_promotion_orders("category"),
        )
        .groupBy(*_PROMOTION_RUN_KEYS)
        .agg(
            (
                order_share * (sum_treated("during") - scale * sum_control("during"))
            ).alias("effect"),
            (
                order_share**2 * (treated_variance + scale**2 * control_variance)
            ).alias("variance"),
        )
    )


def promotion_uplift(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Estimate each promotion's incremental profit using difference-in-differences.

    The treatment group is the stores and categories where the promotion was used. The counterfactual assumes
    its total profit net of discounts grew from the pre-period like that of the control group: other stores and
    categories with no promotion. The excess is ``incremental_profit``, which captures extra purchases, larger
    purchases and cannibalisation. Overlapping promotions split it in proportion to their orders.

    ``verdict`` is ``gain``, ``loss`` or ``unclear`` at 95% confidence. Runs without a profitable control group
    cannot be evaluated and are excluded from ``compared_orders``; if no runs remain, the estimate is null.
    Treatment is inferred from usage, which biases the estimate upwards if most stores used it only once or twice.
    """
    daily_sales = materialize(_aggregate_daily_sales(sales, products, stores))
    runs = materialize(_find_promotion_runs(daily_sales))
    uplift = F.col("incremental_profit")
    error_margin = _Z_SCORE_95 * F.col("standard_error")
    return (
        runs.join(
            _estimate_effects(_compare_profit_to_baseline(runs, daily_sales)),
            _PROMOTION_RUN_KEYS,
            "left",
        )
        .groupBy("promotion_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(
                F.when(F.col("effect").isNotNull(), F.col("orders")).otherwise(0)
            ).alias("compared_orders"),
            total("discount").alias("discount"),
            total("net_profit").alias("net_profit"),
            F.sum("effect").alias("incremental_profit"),
            F.sqrt(F.sum("variance")).alias("standard_error"),
        )
        .withColumn(
            "verdict",
            F.when(uplift > error_margin, "gain")
            .when(uplift < -error_margin, "loss")
            .when(error_margin >= 0, "unclear"),
        )
    )


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity."""
    source = SourceTables(spark, data_dir)
    return price_elasticity(source.sales, source.products)


def run_promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental profit."""
    source = SourceTables(spark, data_dir)
    return promotion_uplift(source.sales, source.products, source.stores)
