"""Create, describe and load the star schema tables.

The fact table has two partition columns in addition to its declared columns. ``sale_month`` enables
partition pruning on date ranges. ``delivery`` isolates each load's rows, so that loads are idempotent.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.etl.calendar import build_sales_calendar
from tillhouse.etl.columns import apply_defaults
from tillhouse.etl.measures import profit_enrich
from tillhouse.functions.dates import sale_month
from tillhouse.operators.groups import union_by_name
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIMENSIONS,
    SALES_FACT,
    STAR_SCHEMA,
    Table,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import StagedTable, Warehouse

FACT_PARTITIONS = ("sale_month", "delivery")

# Reserved delivery names for the last full load, corrected rows and compacted deliveries.
FULL_LOAD = "full"
CORRECTIONS = "corrections"
COMPACTED = "compacted"

# Tables that track appends and changes since the last full load.
DELIVERY_LOG = "delivery_log"
DELIVERY_QUARANTINE = "delivery_quarantine"
LATEST_CORRECTIONS = "latest_sales_corrections"
PENDING_CORRECTIONS = "pending_sales_corrections"
LATEST_CUSTOMER_UPDATES = "latest_customer_updates"
COST_HISTORY = "cost_history"
APPENDED_FILES = "appended_files"
KEY_MAP = "key_map"
PENDING_KEYED_ROWS = "pending_keyed_rows"

REGION_TARGETS = "region_targets"

_REQUIRED_PROPERTY = "tillhouse.required"


def _build_spark_schema(table: Table) -> StructType:
    return StructType(
        [
            StructField(
                field.name,
                DataType.fromDDL(field.data_type),
                metadata={"comment": field.comment} if field.comment else None,
            )
            for field in table.fields
        ]
    )


def conform_to_schema(
    df: DataFrame, table: Table, loaded_at: datetime | None = None
) -> DataFrame:
    """Conform ``df`` to the table's exact columns, types and comments, filling missing columns with defaults."""
    return apply_defaults(df, table, loaded_at).to(_build_spark_schema(table))


def prepare_fact_rows(
    sales: DataFrame, delivery: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Conform sales to the partitioned fact schema. Rebalancing coalesces small months and splits large ones."""
    return (
        conform_to_schema(sales, SALES_FACT, loaded_at)
        .withColumn("sale_month", sale_month())
        .hint("rebalance", "sale_month")
        .withColumn("delivery", F.lit(delivery))
    )


def stage_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame | None,
    loaded_at: datetime | None = None,
) -> StagedTable:
    """Stage a new version of a declared table with its comments. The table is empty if ``df`` is None."""
    input_df = warehouse.spark.range(0) if df is None else df
    if table == SALES_FACT:
        conformed = prepare_fact_rows(input_df, FULL_LOAD, loaded_at)
        partition_by = FACT_PARTITIONS
    else:
        conformed = conform_to_schema(input_df, table, loaded_at)
        partition_by = ()
    properties = {_REQUIRED_PROPERTY: ",".join(table.required)}
    contents = conformed.schema if df is None else conformed
    return warehouse.stage(
        table.name, contents, partition_by, table.comment, properties
    )


def store_table(
    warehouse: Warehouse, table: Table, df: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Overwrite a declared table with ``df``."""
    warehouse.publish(stage_table(warehouse, table, df, loaded_at))


def stage_dimensions(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame],
    loaded_at: datetime | None = None,
) -> dict[Table, StagedTable]:
    """Stage new versions of the customer, store and product dimensions concurrently."""

    def stage(table: Table) -> StagedTable:
        return stage_table(warehouse, table, table_dfs[table], loaded_at)

    return map_concurrently(warehouse.spark, stage, DIMENSIONS)


def _drop_logs(warehouse: Warehouse) -> None:
    append_logs = (
        APPENDED_FILES,
        PENDING_KEYED_ROWS,
        KEY_MAP,
        DELIVERY_LOG,
        DELIVERY_QUARANTINE,
    )
    for log_table in (
        *append_logs,
        LATEST_CORRECTIONS,
        PENDING_CORRECTIONS,
        LATEST_CUSTOMER_UPDATES,
        COST_HISTORY,
    ):
        warehouse.drop(log_table)


def publish_star_schema(warehouse: Warehouse, staged: Iterable[StagedTable]) -> None:
    """Publish the staged tables of a full load. It is a new baseline, so the delivery and change logs are dropped."""
    for table in staged:
        warehouse.publish(table)
    _drop_logs(warehouse)


def write_star_schema(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame],
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite the three dimensions and then the fact table, computing profit from the new products.

    All four tables are staged before any is published, so a failure during staging changes nothing.
    """
    staged = stage_dimensions(warehouse, table_dfs, loaded_at)
    sales = profit_enrich(table_dfs[SALES_FACT], staged[DIM_PRODUCT].read())
    staged[SALES_FACT] = stage_table(warehouse, SALES_FACT, sales, loaded_at)
    publish_star_schema(warehouse, staged.values())


def read_star_schema_sources(source: SourceTables) -> dict[Table, DataFrame]:
    """Return the source DataFrame for each loaded table of the star schema."""
    return {
        DIM_CUSTOMER: source.customers,
        DIM_STORE: source.stores,
        DIM_PRODUCT: source.products,
        SALES_FACT: source.sales,
    }


def import_sources(
    source: SourceTables, warehouse: Warehouse, loaded_at: datetime | None = None
) -> None:
    """Overwrite the dimension and fact tables with all source rows, without validation."""
    write_star_schema(warehouse, read_star_schema_sources(source), loaded_at)


def create_star_schema(warehouse: Warehouse, replace: bool = False) -> None:
    """Create the five tables with types and comments. Existing tables and logs are dropped only on ``replace``."""
    if replace:
        _drop_logs(warehouse)
    for table in STAR_SCHEMA:
        if replace:
            warehouse.drop(table.name)
        if not warehouse.exists(table.name):
            warehouse.publish(stage_table(warehouse, table, None))


def describe_star_schema(warehouse: Warehouse) -> DataFrame:
    """Return one row of catalog metadata per data column of the five tables, with each table's row count."""
    catalog = warehouse.spark.catalog

    def describe(table: Table) -> DataFrame:
        df = warehouse.read(table.name).drop(*FACT_PARTITIONS)
        required_columns = (
            warehouse.properties(table.name).get(_REQUIRED_PROPERTY, "").split(",")
        )
        table_comment = catalog.getTable(warehouse.name(table.name)).description
        columns = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(column.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(column.dataType.simpleString()).alias("data_type"),
                F.lit(column.name in required_columns).alias("required"),
                F.col("row_count"),
                F.lit(table_comment).cast("string").alias("table_comment"),
                F.lit(column.metadata.get("comment"))
                .cast("string")
                .alias("column_comment"),
            )
            for position, column in enumerate(df.schema, start=1)
        ]
        return df.agg(F.count("*").alias("row_count")).select(
            F.inline(F.array(*columns))
        )

    return union_by_name(map(describe, STAR_SCHEMA))


def run_date_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``dim_date`` with one row per day from the first sale to the last, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_table(
        warehouse, DIM_DATE, build_sales_calendar(SourceTables(spark, data_dir).sales)
    )
    return warehouse.read(DIM_DATE.name)
