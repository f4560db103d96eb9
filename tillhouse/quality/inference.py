"""Infer column types for each delivered CSV file to detect schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.etl.records import raw_records
from tillhouse.functions.csv_text import has_written_form, parse
from tillhouse.operators.groups import union_by_name
from tillhouse.schema import FEEDS, Feed
from tillhouse.sources.tables import SourceTables

# Ordered from narrowest to widest: each type can represent every value of the preceding types.
INFERRED_TYPES = ["empty", "bigint", "double", "string"]


def _infer_type_index(raw_value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent the value."""
    return (
        F.when(raw_value.isNull(), INFERRED_TYPES.index("empty"))
        .when(parse(raw_value, "bigint").isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(has_written_form(raw_value, "decimal"), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )


def csv_schema_inference(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Infer the narrowest type for each file and column from its well-formed records.

    There is no sampling, so a single outlier anywhere in a file widens the type. Dates are inferred as strings.
    """

    def profile_column(column_name: str) -> Column:
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.get(
                F.lit(INFERRED_TYPES), F.max(_infer_type_index(F.col(column_name)))
            ).alias("inferred_type"),
            F.count("*").alias("records"),
            F.count_if(F.col(column_name).isNull()).alias("null_fields"),
        )

    return union_by_name(
        raw_records(lines, feed)
        .filter("well_formed")
        .groupBy("feed", "file_name")
        .agg(F.array(*map(profile_column, feed.fields)).alias("profiles"))
        .select("feed", "file_name", F.inline("profiles"))
        for feed in feeds
    )


def run_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every file in the archived delivery."""
    return csv_schema_inference(SourceTables(spark, data_dir).csv_lines)
