"""Incremental loading of newly arrived sales, without a full warehouse rebuild."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LAST_CLOSE
from tillhouse.etl.measures import profit_enrich
from tillhouse.functions.dates import sale_month, timestamp_ntz_literal
from tillhouse.functions.money import total
from tillhouse.plans.star_schema import (
    COMPACTED,
    CORRECTIONS,
    DELIVERY_LOG,
    FACT_PARTITIONS,
    FULL_LOAD,
    prepare_fact_rows,
)
from tillhouse.schema import SALES_FACT
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse, filter_by_partitions, get_partitions

MONTHLY_SUMMARY = "monthly_store_summary"

_SUMMARY_PARTITIONS = ["sale_month"]


def _validate_delivery_name(delivery: str) -> None:
    if delivery in (FULL_LOAD, CORRECTIONS, COMPACTED) or not re.fullmatch(
        r"(?!stream-)[A-Za-z0-9][\w.-]*", delivery
    ):
        raise ValueError(f"{delivery!r} cannot name a delivery")


def is_delivered(warehouse: Warehouse, delivery: str) -> bool:
    """Return whether the delivery is complete, meaning it is recorded in ``delivery_log``."""
    _validate_delivery_name(delivery)
    return (delivery,) in warehouse.partitions(DELIVERY_LOG, delivery=delivery)


def write_delivery(
    warehouse: Warehouse, delivery: str, sales: DataFrame, products: DataFrame
) -> None:
    """Enrich the sales with profit and write them to this delivery's fact table partitions.

    Rows are partitioned by sale month, however late they arrive. Rewriting a delivery
    overwrites its partitions and leaves other deliveries' files untouched.
    """
    _validate_delivery_name(delivery)
    fact_rows = prepare_fact_rows(profit_enrich(sales, products), delivery)
    existing_partitions = warehouse.partitions(SALES_FACT.name, delivery=delivery)
    warehouse.replace_partitions(
        SALES_FACT.name, fact_rows, FACT_PARTITIONS, existing_partitions
    )


def append_delivery(
    warehouse: Warehouse, delivery: str, sales: DataFrame, products: DataFrame
) -> bool:
    """Append a named delivery of sales to the fact table exactly once. Return False if already loaded.

    If a run fails before the delivery is logged, a retry overwrites the partial output.
    """
    if is_delivered(warehouse, delivery):
        return False
    write_delivery(warehouse, delivery, sales, products)
    written = warehouse.read(SALES_FACT.name).filter(F.col("delivery") == delivery)
    log_entry = written.agg(F.count("*").alias("row_count")).withColumns(
        {"finished_at": F.localtimestamp(), "delivery": F.lit(delivery)}
    )
    warehouse.replace_partitions(DELIVERY_LOG, log_entry, ["delivery"])
    return True


def delivery_totals(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's row count, revenue and profit per delivery and month."""
    return (
        warehouse.read(SALES_FACT.name)
        .groupBy("delivery", "sale_month")
        .agg(
            F.count("*").alias("row_count"),
            total("total_amount").alias("revenue"),
            total("profit").alias("profit"),
        )
    )


def _with_sale_month(sales: DataFrame) -> DataFrame:
    """Add ``sale_month`` if it is missing. An existing column is kept to preserve partition pruning."""
    return (
        sales
        if "sale_month" in sales.columns
        else sales.withColumn("sale_month", sale_month())
    )


def _aggregate_monthly_store_sales(sales: DataFrame, is_new: Column) -> DataFrame:
    per_customer = sales.groupBy("sale_month", "store_id", "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.when(~is_new, F.col("total_amount"))).alias("previous_revenue"),
        F.count_if(is_new).alias("new_orders"),
    )
    return per_customer.groupBy("sale_month", "store_id").agg(
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("buyers"),
        total("revenue").alias("revenue"),
        total("previous_revenue").alias("previous_revenue"),
        F.sum("new_orders").alias("new_orders"),
    )


def build_monthly_summary(warehouse: Warehouse, sales: DataFrame) -> None:
    """Overwrite ``monthly_store_summary`` with orders, distinct buyers and revenue per month and store."""
    warehouse.replace(
        MONTHLY_SUMMARY,
        _aggregate_monthly_store_sales(_with_sale_month(sales), F.lit(False)),
        _SUMMARY_PARTITIONS,
    )


def refresh_monthly_summary(
    warehouse: Warehouse, sales: DataFrame, since: datetime
) -> None:
    """Incrementally refresh the summary for sales whose ``created_at`` is null or at or after ``since``.

    ``sales`` must contain both old and new rows. Distinct buyer counts are not additive, so every month
    with a new row is fully recomputed, which also makes the refresh idempotent. Other months'
    partitions are untouched. ``previous_revenue`` and ``new_orders`` show what the refresh changed.

    Deleted sales cannot be detected, so rebuild the summary after merging corrections.
    """
    sales = _with_sale_month(sales)
    is_new = F.col("created_at").isNull() | (
        F.col("created_at") >= timestamp_ntz_literal(since)
    )
    affected_sales = filter_by_partitions(
        sales,
        _SUMMARY_PARTITIONS,
        get_partitions(sales.filter(is_new), _SUMMARY_PARTITIONS),
    )
    warehouse.replace_partitions(
        MONTHLY_SUMMARY,
        _aggregate_monthly_store_sales(affected_sales, is_new),
        _SUMMARY_PARTITIONS,
    )


def run_refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary as of the last monthly close, refresh it with later arrivals, and return it."""
    sales = SourceTables(spark, data_dir).sales
    warehouse = Warehouse.scratch(spark)
    build_monthly_summary(
        warehouse, sales.filter(F.col("created_at") < timestamp_ntz_literal(LAST_CLOSE))
    )
    refresh_monthly_summary(warehouse, sales, LAST_CLOSE)
    summary = warehouse.read(MONTHLY_SUMMARY)
    return summary.select("sale_month", *summary.drop("sale_month").columns)
