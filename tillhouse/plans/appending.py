"""Validate sales CSV files against an existing warehouse and append them to it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LOADED_AT
from tillhouse.etl.keys import next_key, add_surrogate_keys
from tillhouse.functions.money import total
from tillhouse.operators.groups import union_by_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.incremental import append_delivery, is_delivered
from tillhouse.plans.loading import (
    LOADED,
    LoadRefused,
    load_with_quarantine,
    settle_sales,
    sift_records,
)
from tillhouse.plans.star_schema import APPENDED_FILES, DELIVERY_QUARANTINE
from tillhouse.schema import DIM_PRODUCT, SALES_FACT, get_table_feeds
from tillhouse.sources.delivery import (
    LINE_COLUMNS,
    content_digest,
    read_delivery,
    records_of,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse

_KEY = SALES_FACT.key
_SALES_FEEDS = get_table_feeds(SALES_FACT)

# Columns that uniquely identify a file, and the schema of the log of appended files.
_FILE_KEYS = ["feed", "file_name", "digest"]
_FILE_LOG_SCHEMA = (
    "feed string, file_name string, digest string, run int, delivery string"
)


def _with_stored_flag(sales: DataFrame, existing_sales: DataFrame) -> DataFrame:
    """Set ``is_stored`` on sales whose id already exists. The id range filter lets the scan skip most of the fact table."""
    min_id, max_id = sales.agg(F.min(_KEY), F.max(_KEY)).first()
    ids_in_range = existing_sales.filter(F.col(_KEY).between(min_id, max_id)).select(
        _KEY
    )
    duplicate_ids = join_dimension(
        ids_in_range, materialize(sales.select(_KEY).distinct()), _KEY, "left_semi"
    ).distinct()
    return join_dimension(
        sales, materialize(duplicate_ids.withColumn("is_stored", F.lit(True))), _KEY
    )


def quarantine_delivery(
    warehouse: Warehouse, delivery: str, records: DataFrame
) -> None:
    """Quarantine rejected records with their file, raw line and reason, overwriting any earlier attempt's rows."""
    rejected = records.filter(F.col("status") != LOADED).select(
        "line_id",
        *LINE_COLUMNS,
        F.col("status").alias("reason"),
        F.lit(delivery).alias("delivery"),
    )
    warehouse.replace_partitions(
        DELIVERY_QUARANTINE, rejected, ["delivery"], [(delivery,)]
    )


def _validate_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    existing_sales: DataFrame | None,
    loaded_at: datetime | None,
) -> DataFrame:
    """Parse lines into sales with a ``status``, validated against the dimensions and any ``existing_sales`` ids."""
    parsed = sift_records(lines, SALES_FACT, loaded_at)
    dimensions = {
        table: warehouse.read(table.name).dropDuplicates([table.key])
        for table in SALES_FACT.parents
    }
    if existing_sales is None:
        return settle_sales(parsed, dimensions)
    return settle_sales(
        _with_stored_flag(parsed, existing_sales), dimensions, F.col("is_stored")
    )


def _build_load_report(records: DataFrame, strict: bool) -> DataFrame:
    report = records.groupBy("status").agg(F.count("*").alias("records"))
    if strict and (rejected_count := records.filter(F.col("status") != LOADED).count()):
        raise LoadRefused(rejected_count, report)
    return report


def _read_sales_excluding_delivery(warehouse: Warehouse, delivery: str) -> DataFrame:
    return warehouse.read(SALES_FACT.name).filter(F.col("delivery") != delivery)


def append_csv_delivery(
    warehouse: Warehouse,
    delivery: str,
    csv_dir: str,
    strict: bool = False,
    renumber: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame | None:
    """Append a named delivery of sales files to the fact table exactly once, recomputing totals and adding profit.

    A record must have valid types and all required fields, reference existing customers, products and
    stores, and have a new id. With ``renumber``, an id need only be unique within the delivery, and is
    replaced by a surrogate key that continues from the highest existing one. Invalid records go to
    ``delivery_quarantine``; with ``strict``, they raise :class:`LoadRefused` and nothing changes.
    Returns the number of ``records`` per ``status``, or None if the delivery was already loaded.
    """
    if is_delivered(warehouse, delivery):
        return None
    lines = read_delivery(warehouse.spark, csv_dir, _SALES_FEEDS, numbered=True)
    existing_sales = _read_sales_excluding_delivery(warehouse, delivery)
    records = _validate_sales(
        warehouse, lines, None if renumber else existing_sales, loaded_at
    )
    report = _build_load_report(records, strict)
    quarantine_delivery(warehouse, delivery, records)
    sales = records.filter(F.col("status") == LOADED).select(
        "line_id", *SALES_FACT.columns
    )
    if renumber:
        sales = add_surrogate_keys(
            sales, _KEY, ["line_id"], start=next_key(existing_sales, _KEY)
        )
    append_delivery(warehouse, delivery, sales, _read_deduplicated_products(warehouse))
    return report


def _read_deduplicated_products(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DIM_PRODUCT.name).dropDuplicates([DIM_PRODUCT.key])


def _format_delivery_name(run_number: int) -> str:
    return f"csv-files-{run_number}"


def _get_next_run_number(warehouse: Warehouse, files: DataFrame) -> int:
    """Return the number after the last completed run. An interrupted run's number is reused to overwrite its rows."""
    run_number = files.agg(F.max("run")).first()[0] or 1
    while is_delivered(warehouse, _format_delivery_name(run_number)):
        run_number += 1
    return run_number


def append_csv_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame | None:
    """Append the sales files in ``lines`` that have not been processed yet, as in :func:`append_csv_delivery`.

    ``lines`` must have a ``line_id``. A file is identified by its feed, name and content digest, so a
    landing directory can safely be reprocessed, and a file name reused for different sales is not
    treated as a duplicate. A run's files count as processed only once its delivery completes. Returns
    the number of ``records`` per ``status``, or None if there are no new files.
    """
    file_log = warehouse.read_or_empty(APPENDED_FILES, _FILE_LOG_SCHEMA)
    lines = records_of(lines, _SALES_FEEDS)
    run_number = _get_next_run_number(warehouse, file_log)
    delivery = _format_delivery_name(run_number)
    processed_files = file_log.filter(F.col("run") < run_number)
    incoming_files = lines.groupBy("feed", "file_name").agg(
        content_digest().alias("digest")
    )
    new_files = materialize(
        incoming_files.join(processed_files, _FILE_KEYS, "left_anti")
    )
    if new_files.isEmpty():
        return None

    file_key = F.concat_ws("/", "feed", "file_name").alias("file")
    new_lines = join_dimension(
        lines.select("*", file_key), new_files.select(file_key), "file", "left_semi"
    ).drop("file")
    records = _validate_sales(
        warehouse,
        new_lines,
        _read_sales_excluding_delivery(warehouse, delivery),
        loaded_at,
    )
    report = _build_load_report(records, strict)
    log_entries = new_files.withColumns(
        {"run": F.lit(run_number), "delivery": F.lit(delivery)}
    )
    warehouse.replace(APPENDED_FILES, processed_files.unionByName(log_entries))
    quarantine_delivery(warehouse, delivery, records)
    append_delivery(
        warehouse,
        delivery,
        records.filter(F.col("status") == LOADED),
        _read_deduplicated_products(warehouse),
    )
    return report


def append_csv_files(
    warehouse: Warehouse, csv_dir: str, strict: bool = False
) -> DataFrame | None:
    """Run :func:`append_csv_sales` on a directory of CSV files with headers, in either sales layout."""
    return append_csv_sales(
        warehouse,
        read_delivery(warehouse.spark, csv_dir, _SALES_FEEDS, numbered=True),
        strict,
    )


def run_append_csv_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived delivery's dimensions, append one sales feed per run, and summarize loaded and rejected rows."""
    lines = SourceTables(spark, data_dir).csv_lines
    warehouse = Warehouse.scratch(spark)
    load_with_quarantine(
        warehouse,
        lines.filter(~F.col("feed").isin([feed.name for feed in _SALES_FEEDS])),
        LOADED_AT,
    )
    for feed in _SALES_FEEDS:
        append_csv_sales(warehouse, records_of(lines, [feed]), loaded_at=LOADED_AT)

    delivery_feeds = (
        warehouse.read_or_empty(APPENDED_FILES, _FILE_LOG_SCHEMA)
        .select("delivery", "feed")
        .distinct()
    )
    loaded = join_dimension(
        warehouse.read(SALES_FACT.name), delivery_feeds, "delivery"
    ).withColumn("status", F.lit(LOADED))
    rejected = warehouse.read_or_empty(
        DELIVERY_QUARANTINE, "feed string, reason string"
    )
    return (
        union_by_name(
            [loaded, rejected.select("feed", F.col("reason").alias("status"))]
        )
        .groupBy("feed", "status", "sale_month")
        .agg(
            F.count("*").alias("records"),
            total("total_amount").alias("revenue"),
            total("profit").alias("profit"),
        )
    )
