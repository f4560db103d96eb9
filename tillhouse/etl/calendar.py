"""Build the date dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period, iso_weekday

_SATURDAY = 6


def _calendar_columns(date_col: Column) -> list[Column]:
    timestamp_col = date_col.cast("timestamp_ntz")
    return [
        date_col.alias("date_id"),
        date_col.alias("full_date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        F.date_format(timestamp_col, "MMMM").alias("month_name"),
        F.dayofmonth(date_col).alias("day_of_month"),
        iso_weekday(date_col).alias("day_of_week"),
        F.date_format(timestamp_col, "EEEE").alias("day_name"),
        (iso_weekday(date_col) >= _SATURDAY).alias("is_weekend"),
    ]


def build_date_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """Build one row per date in ``period``, with ISO weekdays, English names and a Saturday/Sunday weekend flag."""
    offsets_df = spark.range(period.length)
    return offsets_df.select(
        *_calendar_columns(F.date_add(F.lit(period.first), F.col("id").cast("int")))
    )


def build_sales_calendar(sales_df: DataFrame) -> DataFrame:
    """Build the date dimension from the earliest to the latest sale date; empty if no sale has a date."""
    date_range_df = sales_df.agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    offsets_df = date_range_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))
    )
    return offsets_df.select(*_calendar_columns(F.date_add("first", "offset")))
