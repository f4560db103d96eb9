"""Partitioning and clustering of stored sales, used in place of database indexes.

Partitioning by month enables partition pruning for date ranges. Sorting each file by a key lets
lookups on that key skip most of a partition using Parquet statistics.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, sale_month
from tillhouse.functions.money import total
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import SourceTables

LOOKUP_KEYS = ("customer_id", "product_id", "store_id", "sale_date")


def filter_sales_by_period(sales: DataFrame, period: Period) -> DataFrame:
    """Filter sales to ``period``, pruning partitions if the data is partitioned by month."""
    if "sale_month" in sales.columns:
        sales = sales.filter(
            F.col("sale_month").between(period.first.replace(day=1), period.last)
        )
    return sales.filter(period.holds("sale_date"))


def clustered_fact_write(
    sales: DataFrame, path: str, sort_by: str = "customer_id"
) -> DataFrame:
    """Overwrite ``path`` with sales partitioned by month and sorted by ``sort_by``, then read them back.

    Rows are range-partitioned by month, sort key and input partition ID, so both large months and
    skewed keys are split across multiple files.
    """
    if sort_by not in LOOKUP_KEYS:
        raise ValueError(f"sort_by must be one of {LOOKUP_KEYS}, not {sort_by!r}")
    sort_cols = [F.col("sale_month"), F.asc_nulls_last(sort_by)]
    clustered = (
        sales.withColumns(
            {"sale_month": sale_month(), "_origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )
    writer = clustered.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("sale_month").parquet(path)
    return sales.sparkSession.read.schema(clustered.schema).parquet(path)


def run_clustered_fact_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales clustered for date and customer lookups, and return statistics for each monthly partition."""
    clustered = clustered_fact_write(
        SourceTables(spark, data_dir).sales, create_scratch_dir(spark, "sales")
    )
    return clustered.groupBy("sale_month").agg(
        F.count("*").alias("row_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
        total("total_amount").alias("revenue"),
    )
