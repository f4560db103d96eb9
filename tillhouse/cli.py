"""Command-line interface to load, maintain and report on a warehouse, or run a built-in job on source tables."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.etl.calendar import build_sales_calendar
from tillhouse.jobs import discover_jobs
from tillhouse.plans import (
    appending,
    changes,
    compaction,
    history,
    incremental,
    loading,
    nightly,
    publishing,
    rekeying,
    relational,
    star_schema,
    targets,
)
from tillhouse.quality.constraints import audit_star_schema
from tillhouse.schema import DIM_DATE, DIM_PRODUCT, DIM_STORE, LOADED_TABLES, SALES_FACT
from tillhouse.session import build_session
from tillhouse.sources.csv_files import csv_sink
from tillhouse.sources.delivery import DeliveryError, read_delivery
from tillhouse.sources.jdbc import Database, jdbc_sink
from tillhouse.sources.tables import SourceTables, read_source
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import customers, ingest, revenue
from tillhouse.streaming.runner import StreamJob, read_sales_stream

STREAMS = (
    "fact",
    "csv",
    "csv-fact",
    "dedup",
    "daily-revenue",
    "targets",
    "top-products",
    "profiles",
    "spells",
)

_MAX_DISPLAY_ROWS = 50


def _create_schema(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Create the five tables of the star schema."""
    star_schema.create_star_schema(warehouse, given.replace)
    return star_schema.describe_star_schema(warehouse)


def _load(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Overwrite the dimension and fact tables from a directory of CSV files."""
    if given.checks == "strict":
        return loading.load_warehouse_strict(
            warehouse, read_delivery(warehouse.spark, given.csv_dir)
        )
    if given.checks == "quarantine":
        numbered_lines = read_delivery(warehouse.spark, given.csv_dir, numbered=True)
        return (
            loading.load_with_quarantine(warehouse, numbered_lines)
            .groupBy("table_name", "status")
            .count()
        )
    return loading.load_warehouse(warehouse, given.csv_dir)


def _import(warehouse: Warehouse, given: Namespace) -> None:
    """Overwrite the dimension and fact tables from a directory of Parquet source tables."""
    star_schema.import_sources(SourceTables(warehouse.spark, given.data_dir), warehouse)


def _fill_calendar(warehouse: Warehouse, _given: Namespace) -> None:
    """Rebuild the date dimension with one row per day from the earliest stored sale to the latest."""
    star_schema.store_table(
        warehouse, DIM_DATE, build_sales_calendar(warehouse.read(SALES_FACT.name))
    )


def _audit(warehouse: Warehouse, _given: Namespace) -> DataFrame:
    """List constraint violations in the warehouse tables."""
    return audit_star_schema(
        {table: warehouse.read(table.name) for table in LOADED_TABLES}
    )


def _append(warehouse: Warehouse, given: Namespace) -> None:
    """Append a named Parquet sales delivery to the fact table, unless already loaded."""
    sales = read_source(warehouse.spark, "sales_transactions", given.path)
    is_new = incremental.append_delivery(
        warehouse, given.delivery, sales, warehouse.read(DIM_PRODUCT.name)
    )
    print("loaded" if is_new else "already loaded")


def _append_csv(warehouse: Warehouse, given: Namespace) -> DataFrame | None:
    """Validate a named CSV sales delivery and append it to the fact table, unless already loaded."""
    report = appending.append_csv_delivery(
        warehouse, given.delivery, given.csv_dir, given.strict, given.renumber
    )
    if report is None:
        print("already loaded")
    return report


def _append_files(warehouse: Warehouse, given: Namespace) -> DataFrame | None:
    """Validate the unprocessed sales CSV files in a directory and append them to the fact table."""
    report = appending.append_csv_files(warehouse, given.csv_dir, given.strict)
    if report is None:
        print("no new files")
    return report


def _add_source(warehouse: Warehouse, given: Namespace) -> None:
    """Load another source's CSV files, assigning surrogate keys that continue from the existing ones."""
    rekeying.load_folder_with_new_keys(warehouse, given.csv_dir, given.source)


def _load_targets(warehouse: Warehouse, given: Namespace) -> None:
    """Upsert monthly regional targets from CSV files."""
    targets.load_targets(warehouse, given.path)


def _compact(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Compact each month's completed deliveries in the fact table into files of a target size."""
    return compaction.compact_fact_table(
        warehouse, given.file_mb * 2**20, given.min_deliveries
    )


def _nightly(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Append new sales from a directory, apply its three change feeds, and publish the regional metrics."""
    source = SourceTables(warehouse.spark, given.data_dir)
    feeds = (source.customer_updates, source.corrections, source.cost_updates)
    return nightly.nightly_warehouse_update(
        warehouse, given.delivery, source.sales, *feeds, given.as_of
    )


def _track_customers(warehouse: Warehouse, given: Namespace) -> None:
    """Apply a Parquet feed of customer updates to the SCD Type 2 history table."""
    history.update_customer_history(
        warehouse, read_source(warehouse.spark, "customer_updates", given.path)
    )


def _merge_corrections(warehouse: Warehouse, given: Namespace) -> None:
    """Apply a Parquet feed of corrected and voided sales."""
    feed = read_source(warehouse.spark, "sales_corrections", given.path)
    changes.merge_sales_corrections(warehouse, feed, warehouse.read(DIM_PRODUCT.name))


def _upsert_customers(warehouse: Warehouse, given: Namespace) -> None:
    """Apply a Parquet feed of customer inserts, updates and deletes."""
    changes.upsert_customers(
        warehouse, read_source(warehouse.spark, "customer_updates", given.path)
    )


def _restate_profit(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Update product costs from a Parquet feed and restate the stored profit."""
    feed = read_source(warehouse.spark, "cost_updates", given.path)
    return changes.restate_profit(warehouse, feed, given.as_of)


def _summarise(warehouse: Warehouse, given: Namespace) -> None:
    """Build the monthly summary by store, or incrementally refresh it with sales that arrived since a timestamp."""
    sales = warehouse.read(SALES_FACT.name)
    if given.since:
        incremental.refresh_monthly_summary(warehouse, sales, given.since)
    else:
        incremental.build_monthly_summary(warehouse, sales)


def _publish_reports(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Publish the fourteen standard reports as tables in another database."""
    output_warehouse = Warehouse(warehouse.spark, given.output_database)
    return publishing.report_suite(
        warehouse, output_warehouse, given.as_of, given.target_month
    )


def _publish_dashboard(warehouse: Warehouse, _given: Namespace) -> None:
    """Overwrite the table that the dashboard reads."""
    sales, stores, products = (
        warehouse.read(table.name) for table in (SALES_FACT, DIM_STORE, DIM_PRODUCT)
    )
    publishing.publish_dashboard(warehouse, sales, stores, products)


def _export_csv(warehouse: Warehouse, given: Namespace) -> None:
    """Export a table as CSV files with headers, overwriting the output directory."""
    csv_sink(warehouse.read(given.table), given.folder)


def _database(given: Namespace) -> Database:
    return Database(
        given.url, json.loads(given.properties.read_text()) if given.properties else {}
    )


def _export_jdbc(warehouse: Warehouse, given: Namespace) -> None:
    """Export a table over JDBC, overwriting the target table of the same name."""
    jdbc_sink(
        warehouse.read(given.table), _database(given), given.table, given.split_by
    )


def _export_star(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Overwrite the dimension and fact tables in a relational database, using their declared types and keys."""
    return relational.star_to_database(warehouse, _database(given))


def _build_stream_job(warehouse: Warehouse, given: Namespace) -> StreamJob:
    if given.stream in ("csv", "csv-fact"):
        products = (
            warehouse.read(DIM_PRODUCT.name) if given.stream == "csv-fact" else None
        )
        return ingest.stream_csv_ingest(given.landing, warehouse, products)
    sales = read_sales_stream(warehouse.spark, given.landing)
    match given.stream:
        case "fact":
            return ingest.stream_fact_ingest(
                sales, warehouse.read(DIM_PRODUCT.name), warehouse
            )
        case "dedup":
            return ingest.stream_dedup_sales(sales, warehouse)
        case "daily-revenue":
            return revenue.stream_daily_region_revenue(
                sales, warehouse.read(DIM_STORE.name), warehouse
            )
        case "targets":
            targets_df = warehouse.read(given.targets_table)
            return revenue.stream_target_progress(
                sales, warehouse.read(DIM_STORE.name), targets_df, warehouse
            )
        case "top-products":
            return revenue.stream_top_products(
                sales, warehouse.read(DIM_PRODUCT.name), warehouse
            )
        case "profiles":
            return customers.stream_customer_metrics(sales, warehouse)
        case _:
            return customers.stream_customer_sessions(sales, warehouse)


def _stream(warehouse: Warehouse, given: Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    _build_stream_job(warehouse, given).start(
        given.checkpoint, given.every
    ).awaitTermination()


def _run_job(spark: SparkSession, given: Namespace) -> DataFrame | None:
    result = discover_jobs()[given.job](spark, given.data_dir)
    if not given.output:
        return result
    result.write.parquet(given.output)
    return None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_warehouse_command(
        name: str, action: Callable, *positional_args: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(
            action=lambda spark, given: action(Warehouse(spark, given.database), given)
        )
        for arg_name in ("database", *positional_args):
            command.add_argument(arg_name)
        return command

    as_of_options = {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "yyyy-mm-dd; by default today",
    }
    create = add_warehouse_command("create-schema", _create_schema)
    create.add_argument(
        "--replace", action="store_true", help="drop existing tables first"
    )
    load = add_warehouse_command("load", _load, "csv_dir")
    load.add_argument(
        "--checks", choices=("none", "quarantine", "strict"), default="none"
    )
    add_warehouse_command("import", _import, "data_dir")
    add_warehouse_command("fill-calendar", _fill_calendar)
    add_warehouse_command("audit", _audit)
    add_warehouse_command("append", _append, "delivery", "path")
    append_csv = add_warehouse_command("append-csv", _append_csv, "delivery", "csv_dir")
    append_csv.add_argument(
        "--strict",
        action="store_true",
        help="refuse the delivery instead of quarantining records",
    )
    append_csv.add_argument(
        "--renumber",
        action="store_true",
        help="give the sales new keys after the highest stored",
    )
    add_warehouse_command("load-targets", _load_targets, "path")
    append_files = add_warehouse_command("append-files", _append_files, "csv_dir")
    append_files.add_argument(
        "--strict", action="store_true", help="append nothing if any record is rejected"
    )
    add_source = add_warehouse_command("add-source", _add_source, "csv_dir")
    add_source.add_argument(
        "--source",
        default=rekeying.DEFAULT_SOURCE,
        help="the name under which its ids are mapped",
    )
    compact = add_warehouse_command("compact", _compact)
    compact.add_argument("--min-deliveries", type=int, default=2)
    compact.add_argument(
        "--file-mb", type=int, default=compaction.TARGET_FILE_BYTES // 2**20
    )
    add_warehouse_command("nightly", _nightly, "delivery", "data_dir").add_argument(
        "--as-of", **as_of_options
    )
    add_warehouse_command("track-customers", _track_customers, "path")
    add_warehouse_command("merge-corrections", _merge_corrections, "path")
    add_warehouse_command("upsert-customers", _upsert_customers, "path")
    add_warehouse_command("restate-profit", _restate_profit, "path").add_argument(
        "--as-of", **as_of_options
    )
    add_warehouse_command("summarise", _summarise).add_argument(
        "--since", type=datetime.fromisoformat
    )
    reports = add_warehouse_command(
        "publish-reports", _publish_reports, "output_database"
    )
    reports.add_argument("--as-of", **as_of_options)
    reports.add_argument(
        "--target-month",
        type=date.fromisoformat,
        help="a day of the month whose targets to use",
    )
    add_warehouse_command("publish-dashboard", _publish_dashboard)
    add_warehouse_command("export-csv", _export_csv, "table", "folder")

    export_jdbc = add_warehouse_command("export-jdbc", _export_jdbc, "table", "url")
    export_jdbc.add_argument(
        "split_by",
        help="a whole-number column by which to read the table back in parallel",
    )
    for command in (
        export_jdbc,
        add_warehouse_command("export-star", _export_star, "url"),
    ):
        command.add_argument(
            "--properties",
            type=Path,
            help="a JSON file of connection properties and credentials",
        )

    stream = add_warehouse_command("stream", _stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("landing")
    stream.add_argument("checkpoint")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--targets-table", default=star_schema.REGION_TARGETS)

    run = subparsers.add_parser(
        "run", help="Run a ready-made job on a folder of source tables."
    )
    run.set_defaults(action=_run_job)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise a preview is shown",
    )
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a delivery was rejected, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return 0

    # Warehouse tables need a metastore to persist across commands. Tables from built-in jobs must not persist.
    catalog = "in-memory" if args.command == "run" else "hive"
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.sql.catalogImplementation": catalog}
    )
    try:
        result = args.action(spark, args)
    except (loading.LoadRefused, DeliveryError) as error:
        if isinstance(error, loading.LoadRefused):
            error.report.show()
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
