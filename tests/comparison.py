"""Helpers for comparing Spark and DuckDB results on the same source tables."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DecimalType, StructField

from tillhouse.sources.tables import SOURCE_SCHEMAS

# DuckDB widens computed decimals. The library uses decimal(22,2) for them, except in these columns.
DECIMAL_TYPE_OVERRIDES = {
    "avg_order_value": "decimal(12,2)",
    "control_total": "decimal(38,2)",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _column_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    def normalize_type(field: StructField) -> str:
        is_widened = (
            isinstance(field.dataType, DecimalType) and field.dataType.precision > 22
        )
        return (
            DECIMAL_TYPE_OVERRIDES.get(field.name, "decimal(22,2)")
            if is_widened
            else field.dataType.simpleString()
        )

    schema = from_arrow_schema(
        relation.limit(0).to_arrow_table().schema, prefer_timestamp_ntz=True
    )
    return [(field.name, normalize_type(field)) for field in schema]


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and values match the DuckDB query. Only floats are compared with a tolerance."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        assert result_df.dtypes == _column_types(relation)
        expected = relation.fetchall()
    actual = [tuple(row) for row in result_df.collect()]
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format each row as space-separated values with ``-`` for null, preserving row order."""
    rows = df.select(*columns or ["*"]).collect()
    return [
        " ".join("-" if value is None else str(value) for value in row) for row in rows
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
