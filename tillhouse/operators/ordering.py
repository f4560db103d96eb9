"""Global row numbers, running totals and ntiles without a single-partition window over the data.

Rows are range-partitioned, sorted and materialized. A summary with one row per range provides each
range's offset. The size of that summary is bounded by the number of shuffle partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id ``_range`` and a ``_serial`` consecutive within it.

    The result is materialized because range boundaries are sampled and may differ between evaluations.
    Using the input partition id as the last range key lets a large group of tied rows span several ranges.
    """
    return materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )


def _sum_preceding_ranges(subtotal_col: str) -> Column:
    return F.sum(subtotal_col).over(Window.orderBy("_range")) - F.col(subtotal_col)


def _sum_all_ranges(subtotal_col: str) -> Column:
    return F.sum(subtotal_col).over(Window.partitionBy())


def with_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a consecutive, 1-based global row number as ``position`` and the total row count as ``row_total``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    range_offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_range",
            (_sum_preceding_ranges("_rows") - F.col("_first") + 1).alias("_shift"),
            _sum_all_ranges("_rows").alias("row_total"),
        )
    )
    return sorted_df.join(F.broadcast(range_offsets), "_range").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("position"), "row_total"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add ``position``, plus the ``running_total`` and ``grand_total`` of ``amount_col``, which must be non-null."""
    sorted_df = _range_partition_and_sort(df, order_by)
    range_offsets = (
        sorted_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.sum(amount_col).alias("_amount"))
        .select(
            "_range",
            _sum_preceding_ranges("_rows").alias("_rows_before"),
            _sum_preceding_ranges("_amount").alias("_amount_before"),
            _sum_all_ranges("_amount").alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumns(
            {
                "_row": F.row_number().over(running_window),
                "_amount": F.sum(amount_col).over(running_window),
            }
        )
        .join(F.broadcast(range_offsets), "_range")
        .select(
            *df.columns,
            (F.col("_rows_before") + F.col("_row")).alias("position"),
            (F.col("_amount_before") + F.col("_amount")).alias("running_total"),
            "grand_total",
        )
    )


def with_previous_row(
    df: DataFrame, order_by: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns`` in the global order (null for the first row)."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_struct = F.struct(*columns)
    boundary_rows = (
        sorted_df.groupBy("_range")
        .agg(F.max_by(row_struct, "_serial").alias("_last"))
        .select(
            "_range",
            F.lag("_last").over(Window.orderBy("_range")).alias("_before_range"),
        )
    )
    return (
        sorted_df.withColumn(
            "_before",
            F.lag(row_struct).over(Window.partitionBy("_range").orderBy("_serial")),
        )
        .join(F.broadcast(boundary_rows), "_range")
        .select(*df.columns, F.coalesce("_before", "_before_range").alias("previous"))
    )


def _floor_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def ntile_from_position(
    rows_before: Column, total_rows: Column, num_tiles: int
) -> Column:
    """Compute the 1-based tile as SQL's ``NTILE`` does: sizes differ by at most one, with larger tiles first."""
    base_size = _floor_divide(total_rows, num_tiles)
    num_large_tiles = total_rows % num_tiles
    in_large_tile = rows_before < num_large_tiles * (base_size + 1)
    tile_index = F.when(
        in_large_tile, _floor_divide(rows_before, base_size + 1)
    ).otherwise(_floor_divide(rows_before - num_large_tiles, base_size))
    return (tile_index + 1).cast("int")


def with_ntiles(
    df: DataFrame, key: str, measures: Mapping[str, Column], num_tiles: int
) -> DataFrame:
    """Add one column per entry in ``measures`` with the row's exact ``NTILE`` by that measure, ascending.

    Ties are broken by ``key``, which must be unique. Null measures and keys sort last. The measures
    are unpivoted so that a single sort covers all of them.
    """
    unpivoted = df.select(
        "*", F.posexplode(F.array(*measures.values())).alias("_measure", "_value")
    )
    ranked = with_row_number(
        unpivoted, [F.asc_nulls_last(column) for column in ("_measure", "_value", key)]
    )
    total_rows = _floor_divide(F.col("row_total"), len(measures))
    rows_before = F.col("position") - 1 - F.col("_measure") * total_rows
    return (
        ranked.withColumn(
            "_tile", ntile_from_position(rows_before, total_rows, num_tiles)
        )
        .groupBy(*df.columns)
        .agg(
            *[
                F.max(F.when(F.col("_measure") == index, F.col("_tile"))).alias(name)
                for index, name in enumerate(measures)
            ]
        )
    )


def with_ntiles_for_subset(
    subset: DataFrame,
    df: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    num_tiles: int,
) -> DataFrame:
    """Compute :func:`with_ntiles` for a ``subset`` of ``df`` without sorting, by counting preceding rows in one pass.

    The subset is sent to every task and compared with every row, so the caller must limit its size.
    """

    def build_sort_key(measure: Column) -> Column:
        fields = [
            field
            for value in (measure, F.col(key))
            for field in (value.isNull(), value)
        ]
        return F.struct(
            *[field.alias(f"_{index}") for index, field in enumerate(fields)]
        )

    sort_keys = [
        build_sort_key(measure).alias(name) for name, measure in measures.items()
    ]
    subset_array = subset.agg(
        F.collect_list(F.struct(F.struct(*subset.columns).alias("_row"), *sort_keys))
    ).scalar()
    rows_before = {
        name: F.count_if(F.col(name) < F.col("_one")[name]) for name in measures
    }
    return (
        df.select(*sort_keys, F.posexplode(subset_array).alias("_number", "_one"))
        .groupBy("_number", "_one._row")
        .agg(
            *[
                ntile_from_position(rows_before[name], F.count("*"), num_tiles).alias(
                    name
                )
                for name in measures
            ]
        )
        .select("_row.*", *measures)
    )
