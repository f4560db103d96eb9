"""Conform DataFrames to a declared table schema."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import parse
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.schema import HEADING_TO_COLUMN, LOAD_TIME, Field, Table


def conform_columns(
    df: DataFrame,
    table: Table,
    renames: Mapping[str, str] = HEADING_TO_COLUMN,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select ``passthrough_cols``, then the table columns present in ``df``, in their declared order and types.

    Strings are parsed strictly, and invalid or out-of-range numbers and dates become null. String
    columns are left unchanged, regardless of length. All other columns are dropped.
    """
    df = df.withColumnsRenamed(dict(renames))
    source_types = dict(df.dtypes)

    def cast_field(field: Field) -> Column:
        column = F.col(field.name)
        is_string = source_types[field.name] == "string"
        return (
            parse(column, field.data_type)
            if is_string
            else column.try_cast(field.data_type)
        )

    present_fields = [field for field in table.fields if field.name in source_types]
    return df.select(
        *passthrough_cols,
        *[cast_field(field).alias(field.name) for field in present_fields]
    )


def apply_defaults(
    df: DataFrame, table: Table, loaded_at: datetime | None = None
) -> DataFrame:
    """Add missing table columns, filled with the load timestamp, the declared default, or null.

    Existing columns are left unchanged, so an explicit null is never replaced by the default.
    ``loaded_at`` defaults to the current time.
    """

    def get_default(field: Field) -> Column:
        if field == LOAD_TIME:
            return timestamp_ntz_literal(loaded_at or datetime.now())
        return F.lit(field.default).cast(field.data_type)

    return df.withColumns(
        {
            field.name: get_default(field)
            for field in table.fields
            if field.name not in df.columns
        }
    )
