"""Make fact table keys unique by assigning surrogate keys or deduplicating transaction IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse

DROPPED_SALES = "dropped_sales"


def arrival_order_columns(sales_df: DataFrame) -> list[str]:
    """Return the sort columns: ``created_at``, then all other columns as tiebreakers."""
    return [
        "created_at",
        *[column for column in sales_df.columns if column != "created_at"],
    ]


def next_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key plus one, or 1 if there are no positive keys."""
    return max(df.agg(F.max(key_col)).first()[0] or 0, 0) + 1


def add_surrogate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Prepend a 64-bit surrogate key ``key_col``, numbered consecutively from ``start``.

    Keys are assigned in ascending order of the ``order_by`` columns, with nulls last.
    """
    numbered_df = with_row_number(df, [F.asc_nulls_last(column) for column in order_by])
    other_cols = [column for column in df.columns if column != key_col]
    return numbered_df.select(
        (F.col("position") + (start - 1)).alias(key_col), *other_cols
    )


def dedupe_transactions(sales_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into the earliest row per ``transaction_id`` and the dropped duplicates.

    Retained rows gain ``copies``, the row count for their ID, and ``versions``, the number of
    distinct sales among those rows. Dropped rows gain a ``reason``: ``repeat`` if they match the
    retained row when ``created_at`` is ignored, otherwise ``conflict``.

    IDs are counted first, so only rows with duplicate IDs are compared column by column.
    """
    key = "transaction_id"
    duplicate_keys_df = materialize(
        sales_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    duplicates_df = materialize(
        join_dimension(sales_df, duplicate_keys_df, key, "left_semi").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )

    order_cols = arrival_order_columns(sales_df)
    compare_cols = order_cols[1:]
    nulls_last_keys = [
        expr
        for name in order_cols
        for expr in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    earliest_df = materialize(
        duplicates_df.groupBy(*compare_cols)
        .agg(
            F.min(F.struct(*nulls_last_keys, "_row")).alias("_first"),
            F.count("*").alias("copies"),
        )
        .groupBy(key)
        .agg(
            F.min("_first").alias("_first"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
    )

    first_row = F.col("_first")
    one = F.lit(1).cast("bigint")
    unique_df = join_dimension(
        sales_df, duplicate_keys_df, key, "left_anti"
    ).withColumns({"copies": one, "versions": one})
    deduped_df = earliest_df.select(
        *[first_row[name].alias(name) for name in sales_df.columns],
        "copies",
        "versions",
    )

    is_repeat = F.struct(*compare_cols) == F.struct(
        *[first_row[name].alias(name) for name in compare_cols]
    )
    dropped_df = (
        join_dimension(duplicates_df, earliest_df, key, "inner")
        .filter(F.col("_row") != first_row["_row"])
        .select(
            *sales_df.columns,
            F.when(is_repeat, "repeat").otherwise("conflict").alias("reason"),
        )
    )
    return deduped_df.unionByName(unique_df), dropped_df


def run_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale a new ``sale_key`` in arrival order."""
    sales_df = SourceTables(spark, data_dir).sales
    return add_surrogate_keys(sales_df, "sale_key", arrival_order_columns(sales_df))


def run_dedupe_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one sale per transaction ID and overwrite the ``dropped_sales`` quarantine table with the duplicates."""
    deduped_df, dropped_df = dedupe_transactions(SourceTables(spark, data_dir).sales)
    (warehouse or Warehouse.scratch(spark)).replace(DROPPED_SALES, dropped_df)
    return deduped_df
