"""Helpers for per-group row selection and DataFrame unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation means only one row per key and task is shuffled, regardless of skew.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``.

    With ``keep_ties``, tied rows share a position and a group may return more than ``n`` rows. Spark
    applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    rank_expr = F.rank() if keep_ties else F.row_number()
    ranked = df.withColumn(
        "position", rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("position") <= n)
