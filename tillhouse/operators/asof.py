"""An as-of join by date: each row gets the value that was effective on its date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize


def join_as_of(
    df: DataFrame, changes: DataFrame, join_key: str, day: str, since: str, value: str
) -> DataFrame:
    """Add the ``value`` and ``since`` of the key's latest change on or before the row's ``day``.

    ``changes`` must have at most one row per key and date. A change with a null date is the key's
    initial value: it applies until the first dated change, and to rows with a null date. Every input
    row is kept exactly once, with nulls where no value is in effect.

    A range join would pair each row with all changes for its key. Instead, these are collected into
    one sorted timeline, at most one entry per date, that each row looks up once and binary searches.
    """
    timelines = materialize(
        changes.groupBy(join_key)
        .agg(F.sort_array(F.collect_list(F.struct(since, value))).alias("timeline"))
        .select(
            join_key,
            F.col("timeline")[since].alias("_dates"),
            F.col("timeline")[value].alias("_values"),
        )
    )
    max_length = timelines.agg(F.max(F.size("_dates"))).first()[0] or 0

    has_initial_value = F.col("_dates").isNotNull() & F.get("_dates", 0).isNull()
    joined = join_dimension(df, timelines, join_key).withColumn(
        "_at", F.when(has_initial_value, 0).otherwise(-1)
    )
    for bit in reversed(range(max_length.bit_length())):
        probe_index = F.col("_at") + 2**bit
        is_effective = F.get("_dates", probe_index) <= F.col(day)
        joined = joined.withColumn(
            "_at", F.when(is_effective, probe_index).otherwise(F.col("_at"))
        )
    return joined.select(
        *df.columns,
        F.get("_values", "_at").alias(value),
        F.get("_dates", "_at").alias(since)
    )
