"""Skew-resistant joins between a large DataFrame and a dimension table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import fits_broadcast, get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.02

# Salt buckets are hashed to tasks and may collide, so keep each well below one task's share of the rows.
_SALT_BUCKETS_PER_TASK = 4


def _find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Return each ``_hot_key`` that would overload a shuffle task, with its salt bucket count as ``_pieces``.

    A hot key holds more than one task's share of the rows, so there are fewer hot keys than shuffle tasks.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(F.col(join_key).alias("_hot_key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("_hot_key")
        .agg(F.count("*").alias("rows"), (F.grouping_id() == 1).alias("is_total"))
    )
    row_fraction = F.col("rows") / F.max("rows").over(Window.partitionBy())
    return (
        key_counts.orderBy(F.desc("rows"))
        .limit(num_partitions + 1)
        .withColumn(
            "_pieces", F.ceil(row_fraction * num_partitions * _SALT_BUCKETS_PER_TASK)
        )
        .filter(~F.col("is_total") & (F.col("_pieces") > _SALT_BUCKETS_PER_TASK))
        .select("_hot_key", "_pieces")
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Compute ``df.join(dimension, join_key, how)`` with skew handling, for an inner, left, semi or anti join.

    A dimension within the session's broadcast threshold uses a plain join, so Spark does not shuffle
    ``df``. Above the threshold, the rows of each hot key (including null) are salted across as many
    tasks as they need, and only those keys' dimension rows are replicated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    hot_keys = (
        None if fits_broadcast(dimension) else _find_hot_keys(df, join_key).toArrow()
    )
    if not hot_keys:
        return df.join(dimension, join_key, how)

    hot_keys_df = F.broadcast(df.sparkSession.createDataFrame(hot_keys))
    is_hot = F.col(join_key).eqNullSafe(F.col("_hot_key"))
    num_buckets = F.coalesce("_pieces", F.lit(1))
    # Salt by input partition id: it is stable across task retries and spreads out exact duplicates.
    salted = (
        df.withColumn("_origin", F.spark_partition_id())
        .join(hot_keys_df, is_hot, "left")
        .select(*df.columns, (F.col("_origin") % num_buckets).alias("_salt"))
    )
    replicated = dimension.join(hot_keys_df, is_hot, "left").select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_salt"),
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def with_match_flag(
    df: DataFrame, dimension: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether the row's key exists in the dimension. Null keys never match.

    If the dimension is too large to broadcast, ``df`` is joined to the unmatched keys instead. These are
    few unless data quality is very poor, so ``df`` still needs no shuffle.
    """
    dimension_keys = dimension.select(join_key)
    if fits_broadcast(dimension_keys):
        return join_dimension(
            df, dimension_keys.distinct().withColumn(flag_col, F.lit(True)), join_key
        ).fillna({flag_col: False})
    unmatched_keys = materialize(
        df.select(join_key).distinct().join(dimension_keys, join_key, "left_anti")
    )
    flagged = join_dimension(
        df, unmatched_keys.withColumn(flag_col, F.lit(False)), join_key
    )
    return flagged.withColumn(
        flag_col, F.coalesce(flag_col, F.col(join_key).isNotNull())
    )
