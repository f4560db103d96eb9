"""Streaming ingestion jobs that append incoming sales to tables with exactly-once semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.etl.measures import line_total, profit_enrich
from tillhouse.etl.records import table_records
from tillhouse.functions.dates import sale_month
from tillhouse.functions.logic import any_of
from tillhouse.functions.money import total, sum_or_zero
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.star_schema import FACT_PARTITIONS, prepare_fact_rows
from tillhouse.schema import SALES_FACT, get_table_feeds
from tillhouse.sources.delivery import (
    LINE_COLUMNS,
    header_checks,
    unpack_delivery,
    watch_delivery,
    with_header_marks,
    with_real_names,
)
from tillhouse.sources.scratch import materialize_temporarily, create_scratch_dir
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.tranches import split_into_batches
from tillhouse.sources.warehouse import Warehouse, filter_by_partitions
from tillhouse.streaming.runner import BATCH_BYTES, StreamJob, replay
from tillhouse.streaming.tables import get_batch_name, store_batch

DISTINCT_SALES = "distinct_sales"
ACCEPTED_SALES = "accepted_sales"
QUARANTINED_SALES = "quarantined_sales"
FILE_LOG = "sales_file_log"

WRONG_HEADER = "wrong_header"


def _write_fact_batch(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame, batch_id: int
) -> None:
    fact_df = prepare_fact_rows(
        profit_enrich(sales, products), get_batch_name(warehouse.spark, batch_id)
    )
    store_batch(warehouse, SALES_FACT.name, fact_df, batch_id, ["sale_month"])


def stream_fact_ingest(
    sales: DataFrame, products: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Enrich incoming sales with profit and append them to ``sales_fact``, partitioned by sale month."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_fact_batch(warehouse, batch_df, products, batch_id)

    return StreamJob(sales, "append", write_batch)


def _cluster_by_date_and_id(sales: DataFrame) -> DataFrame:
    return sales.hint("rebalance", "sale_month").sortWithinPartitions(
        "sale_month", "sale_date", SALES_FACT.key
    )


def _filter_duplicate_candidates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Filter existing rows to the date and ID ranges of each month in ``incoming_df``, using predicate pushdown."""
    date_col = F.col("sale_date")
    key_col = F.col(SALES_FACT.key)
    monthly_bounds = (
        incoming_df.groupBy(F.col("sale_month").cast("string"))
        .agg(
            F.min(date_col).cast("string"),
            F.max(date_col).cast("string"),
            F.min(key_col),
            F.max(key_col),
        )
        .collect()
    )

    def is_within_bounds(
        min_date: str | None,
        max_date: str | None,
        min_id: int | None,
        max_id: int | None,
    ) -> Column:
        date_filter = (
            date_col.between(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
            if min_date
            else date_col.isNull()
        )
        return date_filter & (key_col.between(min_id, max_id) | key_col.isNull())

    pruned_df = filter_by_partitions(
        existing_df, ["sale_month"], [bounds[:1] for bounds in monthly_bounds]
    )
    return pruned_df.filter(
        any_of([is_within_bounds(*bounds[1:]) for bounds in monthly_bounds])
    )


def _exclude_existing_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming rows not in ``existing_df``. Both inputs are distinct, so the joins have no hot keys."""
    join_condition = [
        F.col(f"arrived.{column}").eqNullSafe(F.col(f"seen.{column}"))
        for column in incoming_df.columns
    ]
    duplicates_df = (
        _filter_duplicate_candidates(existing_df, incoming_df)
        .alias("seen")
        .join(incoming_df.alias("arrived"), join_condition, "left_semi")
    )
    return incoming_df.alias("arrived").join(
        duplicates_df.alias("seen"), join_condition, "left_anti"
    )


def stream_dedup_sales(sales: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Deduplicate sales into ``distinct_sales``, regardless of how late a duplicate arrives.

    Rows are duplicates if they match on every column but ``created_at``. Without a watermark,
    ``dropDuplicates`` would keep every sale in state, so batches are checked against the target table
    instead. Its files are sorted by date and ID, so each batch scans only the ranges it overlaps.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_prior_batch = F.col("delivery") != get_batch_name(warehouse.spark, batch_id)
        with materialize_temporarily(
            batch_df.drop("created_at")
            .distinct()
            .withColumn("sale_month", sale_month())
        ) as new_sales:
            if warehouse.exists(DISTINCT_SALES):
                new_sales = _exclude_existing_rows(
                    new_sales, warehouse.read(DISTINCT_SALES).filter(is_prior_batch)
                )
            store_batch(
                warehouse,
                DISTINCT_SALES,
                _cluster_by_date_and_id(new_sales),
                batch_id,
                ["sale_month"],
                _cluster_by_date_and_id,
            )

    return StreamJob(sales, "append", write_batch)


def _parse_and_validate_sales(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse sales and recompute totals. If a file lacks the expected header, all its records are marked invalid."""
    return (
        line_total(join_dimension(table_records(lines, SALES_FACT), headers, "path"))
        .withColumn(
            "defect",
            F.when(F.col("is_headed"), F.col("defect")).otherwise(WRONG_HEADER),
        )
        .withColumn(
            "line_text", F.when(F.col("defect").isNotNull(), F.col("line_text"))
        )
        .drop("path")
    )


def _build_csv_outputs(records: DataFrame) -> dict[str, DataFrame]:
    is_valid = F.col("defect").isNull()
    return {
        ACCEPTED_SALES: records.filter(is_valid)
        .select(*SALES_FACT.columns)
        .drop("profit"),
        QUARANTINED_SALES: records.filter(~is_valid).select(
            *LINE_COLUMNS, F.col("defect").alias("reason")
        ),
        FILE_LOG: records.groupBy("feed", "file_name").agg(
            F.count("*").alias("records"),
            F.count_if(is_valid).alias("accepted"),
            F.count_if(~is_valid).alias("quarantined"),
            sum_or_zero(F.when(is_valid, F.col("total_amount"))).alias("revenue"),
        ),
    }


def stream_csv_ingest(
    landing_dir: str,
    warehouse: Warehouse,
    products: DataFrame | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamJob:
    """Ingest sales CSV files in either layout as they arrive in the landing directory.

    Valid records go to ``accepted_sales`` with recomputed totals; keys are not validated. Invalid
    records go to ``quarantined_sales`` with the file, raw line and reason. ``sales_file_log`` is written
    last and holds record counts per file. If ``products`` is provided, valid records are also enriched
    with profit and written to ``sales_fact``.
    """
    lines = watch_delivery(
        warehouse.spark, landing_dir, get_table_feeds(SALES_FACT), batch_bytes
    )
    empty_df = warehouse.spark.createDataFrame([], lines.schema).limit(0)
    for table, df in _build_csv_outputs(
        _parse_and_validate_sales(empty_df, header_checks(with_header_marks(empty_df)))
    ).items():
        if not warehouse.exists(table):
            warehouse.publish(
                warehouse.stage(
                    table, df.schema.add("delivery", "string"), ["delivery"]
                )
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            materialize_temporarily(
                header_checks(with_header_marks(batch_df))
            ) as headers,
            materialize_temporarily(
                _parse_and_validate_sales(
                    with_real_names(batch_df, landing_dir), headers
                )
            ) as records,
        ):
            outputs = _build_csv_outputs(records)
            if products is not None:
                _write_fact_batch(
                    warehouse, outputs[ACCEPTED_SALES], products, batch_id
                )
            for table, df in outputs.items():
                store_batch(warehouse, table, df, batch_id)

    return StreamJob(lines, "append", write_batch)


def run_stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales into a new fact table and return its totals by month and store."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        source.sales,
        lambda sales: stream_fact_ingest(sales, source.products, warehouse),
    )
    return (
        warehouse.read(SALES_FACT.name)
        .groupBy("sale_month", "store_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("profit").isNull()).alias("rows_without_profit"),
            total("total_amount").alias("revenue"),
            total("profit").alias("profit"),
        )
    )


def run_stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the deduplicated rows."""
    warehouse = Warehouse.scratch(spark)
    replay(
        SourceTables(spark, data_dir).sales,
        lambda sales: stream_dedup_sales(sales, warehouse),
    )
    return warehouse.read(DISTINCT_SALES).drop(*FACT_PARTITIONS)


def run_stream_csv_ingest(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Unpack and ingest the archived sales files in batches, and return the ingestion log per file."""
    landing_dir = create_scratch_dir(spark, "landing")
    checkpoint_dir = create_scratch_dir(spark, "stream")
    archive = SourceTables(spark, data_dir).csv_lines
    warehouse = Warehouse.scratch(spark)
    job = stream_csv_ingest(landing_dir, warehouse)
    for lines in split_into_batches(archive, "line_id", num_batches):
        unpack_delivery(lines, landing_dir, get_table_feeds(SALES_FACT))
        job.catch_up(checkpoint_dir)

    count_aggs = [
        F.sum(column).alias(column) for column in ("records", "accepted", "quarantined")
    ]
    return (
        warehouse.read(FILE_LOG)
        .groupBy("feed", "file_name")
        .agg(*count_aggs, total("revenue").alias("revenue"))
    )
