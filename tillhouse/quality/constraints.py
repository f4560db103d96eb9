"""Star schema constraint checks, each implemented as a query that returns violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.etl.records import raw_records, table_records
from tillhouse.functions.csv_text import misfits
from tillhouse.operators.groups import union_by_name
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FEEDS,
    HEADING_TO_COLUMN,
    LOADED_TABLES,
    SALES_FACT,
    Feed,
    Field,
    Table,
)
from tillhouse.sources.tables import SourceTables

WHOLE_RECORD = "*"


def _count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return ``column_name`` and the ``violations`` count for each named condition, in a single pass."""
    counts = F.array(*[F.count_if(condition) for condition in conditions.values()])
    counts_by_name = df.agg(
        F.map_from_arrays(F.lit(list(conditions)), counts).alias("by_name")
    )
    return counts_by_name.select(
        F.explode("by_name").alias("column_name", "violations")
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count for each of the columns, including zero counts."""
    return _count_violations(df, {column: F.col(column).isNull() for column in columns})


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate or null ``key_value`` with its ``row_count``."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.filter((F.col("row_count") > 1) | F.col("key_value").isNull())


def check_foreign_key(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``key_value`` of the column that is missing from the parent, with its ``row_count``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .join(
            parent.select(F.col(parent_key).alias("key_value")),
            "key_value",
            "left_anti",
        )
    )


def check_foreign_keys(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return the orphaned foreign keys in the sales, by ``constraint_name``.

    If ``calendar`` is given, sale dates are also checked and reported as yyyyMMdd integers.
    """
    orphans = {
        "fk_customer": check_foreign_key(
            sales, "customer_id", customers, "customer_id"
        ),
        "fk_product": check_foreign_key(sales, "product_id", products, "product_id"),
        "fk_store": check_foreign_key(sales, "store_id", stores, "store_id"),
    }
    if calendar is not None:
        orphan_dates = check_foreign_key(sales, "sale_date", calendar, "date_id")
        orphans["fk_date"] = orphan_dates.withColumn(
            "key_value", F.date_format("key_value", "yyyyMMdd").cast("bigint")
        )
    return union_by_name(
        result.select(F.lit(name).alias("constraint_name"), "*")
        for name, result in orphans.items()
    )


def _type_violations(df: DataFrame, table: Table) -> dict[str, Column]:
    def violates_type(column: str, source_type: str, field: Field) -> Column:
        if source_type == "string":
            return misfits(F.col(column), field)
        return (
            F.col(column).isNotNull() & F.col(column).try_cast(field.data_type).isNull()
        )

    return {
        column: violates_type(column, source_type, table.field(name))
        for column, source_type in df.dtypes
        if (name := HEADING_TO_COLUMN.get(column, column)) in table.columns
    }


def check_types(df: DataFrame, table: Table) -> DataFrame:
    """Count the values that are unparsable, out of range or too long in each column ``df`` shares with the table."""
    return _count_violations(df, _type_violations(df, table))


def check_delivered_types(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the :func:`check_types` counts for each feed of a delivery.

    Malformed records are counted only under the column name ``*``.
    """

    def check_feed(feed: Feed) -> DataFrame:
        records = raw_records(lines, feed)
        conditions = _type_violations(records, feed.table) | {
            WHOLE_RECORD: ~F.col("well_formed")
        }
        return _count_violations(records, conditions).select(
            F.lit(feed.name).alias("feed"), "*"
        )

    return union_by_name(map(check_feed, feeds))


def audit_star_schema(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return every declared constraint that is violated, with the number of violating rows."""

    def sum_violations(invalid_keys: DataFrame, column: str) -> DataFrame:
        return invalid_keys.agg(
            F.lit(column).alias("column_name"), F.sum("row_count").alias("violations")
        )

    def audit_table(table: Table) -> DataFrame:
        df = table_dfs[table]
        results = [
            ("not_null", check_not_null(df, table.required)),
            ("type", check_types(df, table)),
            (
                "primary_key",
                sum_violations(check_primary_key(df, table.key), table.key),
            ),
        ]
        for parent in table.parents:
            orphans = check_foreign_key(df, parent.key, table_dfs[parent], parent.key)
            results.append(("foreign_key", sum_violations(orphans, parent.key)))
        name = F.lit(table.name).alias("table_name")
        return union_by_name(
            result.select(name, F.lit(kind).alias("constraint_type"), "*")
            for kind, result in results
        )

    return union_by_name(map(audit_table, table_dfs)).filter(F.col("violations") > 0)


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every source column that the star schema requires."""
    source = SourceTables(spark, data_dir)
    source_to_target = {
        "customer_master": DIM_CUSTOMER,
        "store_master": DIM_STORE,
        "product_master": DIM_PRODUCT,
        "sales_transactions": SALES_FACT,
    }
    return union_by_name(
        check_not_null(source.read(name), table.required).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in source_to_target.items()
    )


def run_check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null primary keys in the sales and in each table of the archived delivery."""
    source = SourceTables(spark, data_dir)
    lines = source.csv_lines
    violations = {"sales_transactions": check_primary_key(source.sales, SALES_FACT.key)}
    for table in LOADED_TABLES:
        violations[table.name] = check_primary_key(
            table_records(lines, table).filter("well_formed"), table.key
        )
    return union_by_name(
        result.select(F.lit(name).alias("source"), "*")
        for name, result in violations.items()
    )


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and store ids in the sales that are missing from their master tables."""
    source = SourceTables(spark, data_dir)
    return check_foreign_keys(
        source.sales, source.customers, source.products, source.stores
    )


def run_check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the archived delivery that violate their column types."""
    return check_delivered_types(SourceTables(spark, data_dir).csv_lines)
