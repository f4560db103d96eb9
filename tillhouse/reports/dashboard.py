"""Pre-aggregated metrics for a dashboard that filters by month, region and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.etl.measures import profit_enrich
from tillhouse.functions.dates import sale_month
from tillhouse.functions.money import LINE_AMOUNT_TYPE, ratio, total
from tillhouse.operators.groups import union_by_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.session import scale_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Maps each filter column to the flag that marks rows aggregated across all of its values.
FILTERS = {
    "sale_month": "all_months",
    "region": "all_regions",
    "category": "all_categories",
}

_GROUPING_COLUMNS = [*FILTERS.values(), *FILTERS]


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for every grouping set of the filter columns, setting rolled-up columns to null.

    Unlike ``cube``, this preserves the input partitioning, so a subsequent aggregation needs no shuffle.
    """
    for filter_col, flag_col in FILTERS.items():
        df = df.withColumn(flag_col, F.explode(F.lit([False, True])))
        df = df.withColumn(filter_col, F.when(~F.col(flag_col), F.col(filter_col)))
    return df


def _aggregate_customer_sales(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    enriched_sales = profit_enrich(sales, products, also=["category"]).withColumn(
        "sale_month", sale_month()
    )
    return materialize(
        join_dimension(enriched_sales, stores.select("store_id", "region"), "store_id")
        .groupBy("customer_id", *FILTERS)
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.count("total_amount").alias("amounts"),
            total("total_amount").alias("revenue"),
            total("profit").alias("profit"),
        )
    )


def _count_distinct_buyers(customer_sales: DataFrame, num_partitions: int) -> DataFrame:
    """Return the distinct customer ``count`` for each cube cell.

    The partition count is explicit because Spark would otherwise coalesce partitions before the rows are exploded.
    """
    buyers = customer_sales.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", *FILTERS
    )
    return materialize(
        _expand_grouping_sets(buyers.repartition(num_partitions, "customer_id"))
        .distinct()
        .groupBy(*_GROUPING_COLUMNS)
        .count()
    )


def dashboard_extract(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute orders, exact distinct buyers, units, revenue, profit and average order value per filter combination.

    All sales are included; a missing or unmatched month, region or category is null with its flag set to false.
    Sales are scanned once and pre-aggregated by customer and all filter columns, and additive measures
    are rolled up from there. Distinct buyer counts are not additive, so they need one repartition by
    customer. Skew is bounded because no customer can have more cube cells than the dashboard itself.
    """
    with scale_shuffle_partitions(sales) as num_partitions:
        customer_sales = _aggregate_customer_sales(sales, stores, products)
        buyer_counts = _count_distinct_buyers(customer_sales, num_partitions)
    agg_exprs = [
        F.sum(count_col).alias(count_col)
        for count_col in ("orders", "units", "amounts")
    ]
    agg_exprs += [
        total(amount_col).alias(amount_col) for amount_col in ("revenue", "profit")
    ]
    return (
        union_by_name(
            [
                _expand_grouping_sets(customer_sales.groupBy(*FILTERS).agg(*agg_exprs)),
                buyer_counts,
            ]
        )
        .groupBy(*_GROUPING_COLUMNS)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("buyers"), *agg_exprs)
        .withColumn(
            "avg_order_value", ratio("revenue", "amounts").cast(LINE_AMOUNT_TYPE)
        )
        .select(
            *_GROUPING_COLUMNS,
            "orders",
            "buyers",
            "units",
            "revenue",
            "profit",
            "avg_order_value"
        )
    )
