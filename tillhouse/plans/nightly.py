"""Nightly job that loads new sales, applies the three change feeds and publishes regional metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LAST_CLOSE, LOADED_AT, TRADING_PERIOD
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.money import total
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.changes import (
    merge_sales_corrections,
    restate_profit,
    upsert_customers,
)
from tillhouse.plans.incremental import append_delivery
from tillhouse.plans.star_schema import (
    CORRECTIONS,
    read_star_schema_sources,
    write_star_schema,
)
from tillhouse.schema import DIM_CUSTOMER, DIM_PRODUCT, DIM_STORE, SALES_FACT
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse

REGIONAL_FIGURES = "regional_figures"


def regional_figures(warehouse: Warehouse) -> DataFrame:
    """Aggregate the fact table into orders, corrected rows, buyers, revenue and profit per month and region.

    An unknown month or region is null. All sales are included, but only customers in the dimension count as
    buyers. Sales are pre-aggregated per customer before the customer join to avoid skew from hot keys.
    """
    group_columns = ["sale_month", "region"]
    customer_key = DIM_CUSTOMER.key
    regions = warehouse.read(DIM_STORE.name).select(DIM_STORE.key, "region")
    known_customers = (
        warehouse.read(DIM_CUSTOMER.name)
        .select(customer_key, F.lit(True).alias("is_known"))
        .distinct()
    )
    per_customer = (
        join_dimension(warehouse.read(SALES_FACT.name), regions, DIM_STORE.key)
        .groupBy(*group_columns, customer_key)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("delivery") == CORRECTIONS).alias("corrected_rows"),
            F.sum("total_amount").alias("revenue"),
            F.sum("profit").alias("profit"),
        )
    )
    return (
        per_customer.join(known_customers, customer_key, "left")
        .groupBy(*group_columns)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("corrected_rows").alias("corrected_rows"),
            F.count("is_known").alias("buyers"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
        )
    )


def nightly_warehouse_update(
    warehouse: Warehouse,
    delivery: str,
    sales: DataFrame,
    customer_updates: DataFrame,
    corrections: DataFrame,
    cost_updates: DataFrame,
    as_of: date,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append the named delivery of sales, apply the three feeds, then publish and return ``regional_figures``.

    Corrections are merged after the append so that they also apply to the new rows. Profit is restated
    last, so that existing, appended and corrected rows all use the costs effective on ``as_of``. Every
    stage is idempotent: after a failure, rerun the whole update.
    """
    products = warehouse.read(DIM_PRODUCT.name)
    append_delivery(warehouse, delivery, sales, products)
    upsert_customers(warehouse, customer_updates, loaded_at)
    merge_sales_corrections(warehouse, corrections, products)
    restate_profit(warehouse, cost_updates, as_of)
    return warehouse.replace(REGIONAL_FIGURES, regional_figures(warehouse))


def run_nightly_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse as of the last monthly close, run the nightly update, and return the regional metrics."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_before_close = F.col("created_at") < timestamp_ntz_literal(LAST_CLOSE)
    write_star_schema(
        warehouse,
        {
            **read_star_schema_sources(source),
            SALES_FACT: source.sales.filter(is_before_close),
        },
        LOADED_AT,
    )
    new_sales = source.sales.filter(~is_before_close | F.col("created_at").isNull())
    feeds = (source.customer_updates, source.corrections, source.cost_updates)
    return nightly_warehouse_update(
        warehouse, "since-close", new_sales, *feeds, TRADING_PERIOD.last, LOADED_AT
    )
