"""Publish results for consumers outside Spark: standard reports, the dashboard extract and a JDBC export."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.functions.dates import Period
from tillhouse.functions.money import total
from tillhouse.operators.groups import union_by_name
from tillhouse.plans.star_schema import FACT_PARTITIONS, REGION_TARGETS, import_sources
from tillhouse.reports.cohorts import cohort_retention
from tillhouse.reports.customers import frequent_buyers
from tillhouse.reports.dashboard import dashboard_extract
from tillhouse.reports.products import (
    category_store_rollup,
    top_products_by_quantity,
    top_products_by_revenue,
    top_products_per_store,
)
from tillhouse.reports.revenue import (
    monthly_growth,
    monthly_revenue,
    monthly_revenue_by_region,
    running_revenue_by_region,
    total_revenue,
)
from tillhouse.reports.rfm import rfm_segments
from tillhouse.reports.stores import avg_order_value_by_store, daily_store_sales
from tillhouse.reports.targets import STANDARD_TARGET_PERIOD, target_vs_actual
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    LOADED_TABLES,
    SALES_FACT,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.files import escape_glob
from tillhouse.sources.jdbc import Database, jdbc_sink
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse

DASHBOARD_EXTRACT = "dashboard_extract"
DAILY_STORE_SALES = "daily_store_sales"

# Maps each standard report to the column summed for its control total.
STANDARD_REPORTS = {
    "total_revenue": "total_revenue",
    "monthly_revenue": "monthly_revenue",
    "monthly_growth": "growth_pct",
    "running_revenue_by_region": "running_total_sales",
    "top_products_by_quantity": "total_quantity_sold",
    "top_products_by_revenue": "total_revenue",
    "top_products_per_store": "product_revenue",
    "category_store_rollup": "total_revenue",
    "monthly_revenue_by_region": "monthly_revenue",
    "avg_order_value_by_store": "avg_order_value",
    "frequent_buyers": "total_spent",
    "cohort_retention": "m1_retention_pct",
    "rfm_segments": "monetary",
    "target_vs_actual": "variance",
}

_STATE_PROPERTY = "tillhouse.source_state"


def _snapshot_tables(
    warehouse: Warehouse, table_names: Sequence[str]
) -> tuple[dict[str, DataFrame], str]:
    """Return a snapshot of the tables, isolated from later loads, and its fingerprint."""
    folders = {name: warehouse.live_folders(name) for name in table_names}

    def read_snapshot(name: str) -> DataFrame:
        schema = warehouse.read(name).drop(*FACT_PARTITIONS).schema
        return warehouse.spark.read.schema(schema).parquet(
            *map(escape_glob, folders[name])
        )

    return {name: read_snapshot(name) for name in table_names}, hashlib.sha256(
        repr(folders).encode()
    ).hexdigest()


def _report_builders(
    tables: Mapping[str, DataFrame], as_of: date, target_month: date | None
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per report. Eight additive reports share two pre-aggregations to avoid fact table scans."""
    sales = tables[SALES_FACT.name]
    customers = tables[DIM_CUSTOMER.name]
    products = tables[DIM_PRODUCT.name]
    stores = tables[DIM_STORE.name]
    target_period = (
        Period.month_of(target_month) if target_month else STANDARD_TARGET_PERIOD
    )
    targets = (
        tables[REGION_TARGETS].filter(target_period.holds("target_month"))
        if target_month
        else None
    )
    revenue = total("total_amount").alias("total_amount")
    by_day = materialize(sales.groupBy("store_id", "sale_date").agg(revenue))
    by_product = materialize(
        sales.groupBy("product_id").agg(revenue, F.sum("quantity").alias("quantity"))
    )
    return {
        "total_revenue": lambda: total_revenue(by_day),
        "monthly_revenue": lambda: monthly_revenue(by_day),
        "monthly_growth": lambda: monthly_growth(by_day),
        "running_revenue_by_region": lambda: running_revenue_by_region(by_day, stores),
        "top_products_by_quantity": lambda: top_products_by_quantity(
            by_product, products
        ),
        "top_products_by_revenue": lambda: top_products_by_revenue(
            by_product, products
        ),
        "top_products_per_store": lambda: top_products_per_store(
            sales, stores, products
        ),
        "category_store_rollup": lambda: category_store_rollup(sales, products, stores),
        "monthly_revenue_by_region": lambda: monthly_revenue_by_region(by_day, stores),
        "avg_order_value_by_store": lambda: avg_order_value_by_store(sales, stores),
        "frequent_buyers": lambda: frequent_buyers(sales, customers),
        "cohort_retention": lambda: cohort_retention(sales, customers),
        "rfm_segments": lambda: rfm_segments(sales, customers, as_of),
        "target_vs_actual": lambda: target_vs_actual(
            by_day, stores, targets, target_period
        ),
    }


def report_suite(
    warehouse: Warehouse,
    output: Warehouse,
    as_of: date,
    target_month: date | None = None,
) -> DataFrame:
    """Publish the fourteen standard reports to ``output`` from a single snapshot of ``warehouse``.

    Each table records its snapshot fingerprint and report dates, so a rerun computes only the
    missing or stale reports. Returns each published table's row count and control total.
    With ``target_month``, sales are compared with that month's stored targets instead of the standard plan.
    """
    table_names = [table.name for table in LOADED_TABLES]
    tables, fingerprint = _snapshot_tables(
        warehouse, [*table_names, REGION_TARGETS] if target_month else table_names
    )
    source_state = f"{as_of} {target_month} {fingerprint}"
    pending_reports = [
        name
        for name in STANDARD_REPORTS
        if not output.exists(name)
        or output.properties(name).get(_STATE_PROPERTY) != source_state
    ]
    if pending_reports:
        builders = _report_builders(tables, as_of, target_month)

        def publish_report(name: str) -> None:
            output.publish(
                output.stage(
                    name, builders[name](), properties={_STATE_PROPERTY: source_state}
                )
            )

        map_concurrently(output.spark, publish_report, pending_reports)

    return union_by_name(
        output.read(name).agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.sum(control_column).cast("decimal(38,2)").alias("control_total"),
        )
        for name, control_column in STANDARD_REPORTS.items()
    )


def publish_dashboard(
    output: Warehouse, sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Atomically replace the ``dashboard_extract`` table and return it."""
    return output.replace(DASHBOARD_EXTRACT, dashboard_extract(sales, stores, products))


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the sources into a new warehouse and publish the standard reports from it."""
    warehouse = Warehouse.scratch(spark)
    import_sources(SourceTables(spark, data_dir), warehouse)
    return report_suite(warehouse, Warehouse.scratch(spark), AS_OF)


def run_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard metrics for every filter combination."""
    source = SourceTables(spark, data_dir)
    return publish_dashboard(
        Warehouse.scratch(spark), source.sales, source.stores, source.products
    )


def run_jdbc_sink(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write daily store sales to a relational database and return the rows read back from it.

    If ``database`` is omitted, a local session uses an in-memory database visible only to its own process.
    """
    source = SourceTables(spark, data_dir)
    database = database or Database.in_memory(spark)
    return jdbc_sink(
        daily_store_sales(source.sales, source.stores),
        database,
        DAILY_STORE_SALES,
        "store_id",
    )
