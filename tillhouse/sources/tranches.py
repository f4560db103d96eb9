"""Split a backlog into batches for processing in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of ``arrival_col``, an integer or ``timestamp_ntz`` column.

    Rows with a null arrival value go in the last batch. Each batch uses a simple range predicate,
    so data stored in arrival order can be read without a full scan.
    """
    min_value, max_value = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    batches = []
    for i in range(1, 1 if min_value is None else num_batches):
        end = F.lit(str(min_value + (max_value - min_value) * i // num_batches)).cast(
            df.schema[arrival_col].dataType
        )
        batches.append(df.filter(F.col(arrival_col) < end))
        df = df.filter((F.col(arrival_col) >= end) | F.col(arrival_col).isNull())
    return [*batches, df]
