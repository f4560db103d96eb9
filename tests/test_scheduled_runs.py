"""Check the nightly update, customer history and compaction against hand-calculated results. Customers are synthetic."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import format_rows, collect_sorted
from tests.interruption import inject_failure
from tests.shop import day, to_decimal, sale
from tillhouse.cli import main
from tillhouse.operators.ordering import with_previous_row
from tillhouse.plans import compaction, history, nightly
from tillhouse.plans.incremental import append_delivery
from tillhouse.plans.star_schema import import_sources, store_table
from tillhouse.schema import DIM_CUSTOMER
from tillhouse.sources.warehouse import Warehouse


def update(update_id, customer_id, january_day, first_name=None) -> tuple:
    """Build a change record with ``first_name`` and customer 1's other attributes, or a delete if no name is given."""
    record = (
        (first_name, "A", None, None, day("2023-01-05")) if first_name else [None] * 5
    )
    return (
        update_id,
        customer_id,
        datetime(2025, 1, january_day),
        not first_name,
        *record,
    )


def test_nightly_update_recovers_from_failure_between_stages(
    warehouse, shop, source_of
):
    import_sources(shop, warehouse)
    nightly_source = source_of(
        sales_transactions=[
            sale(20, 1, 1, 1, "2024-01-20", 2),
            sale(21, 2, 1, 1, "2024-01-20"),
        ],
        customer_updates=[update(1, 2, 1)],
        sales_corrections=[
            (
                1,
                21,
                datetime(2025, 1, 1),
                False,
                *sale(21, 2, 1, 1, "2024-01-21", 3)[1:8],
            )
        ],
        cost_updates=[
            (1, 1, date(2024, 1, 1), to_decimal(7)),
            (2, 1, date(2025, 2, 1), to_decimal(9)),
        ],
    )
    command = [
        "nightly",
        warehouse.database,
        "tonight",
        nightly_source.data_dir,
        "--as-of",
        "2024-12-31",
    ]
    for stage in (
        "upsert_customers",
        "merge_sales_corrections",
        "restate_profit",
        "regional_figures",
    ):
        with inject_failure(nightly, stage):
            main(command)
        assert not warehouse.exists("regional_figures")
    assert main(command) == 0
    regional_rows = format_rows(warehouse.read("regional_figures"))
    assert "2024-01-01 North 2 1 1 50.00 15.00" in regional_rows
    assert "2023-02-01 South 1 0 1 100.00 30.00" in regional_rows
    assert warehouse.read("sales_fact").count() == 11


def test_late_update_corrects_validity_intervals(
    warehouse, shop, source_of, as_if_large
):
    def apply_updates(*updates):
        stored = history.update_customer_history(
            warehouse, source_of(customer_updates=list(updates)).customer_updates
        )
        versions = stored.filter("customer_id = 1").orderBy("version")
        return format_rows(
            versions.select(
                "version",
                "first_name",
                F.day("valid_from"),
                F.day("valid_to"),
                "is_current",
            )
        )

    store_table(warehouse, DIM_CUSTOMER, shop.customers)
    assert apply_updates(
        update(1, 1, 10, "Ana"), update(2, 1, 20, "Ana"), update(3, 9, 1)
    ) == ["1 Ana - - True"]
    late = [update(4, 1, 5, "Outdated"), update(5, 1, 5, "Anna"), update(6, 1, 15)]
    with inject_failure(warehouse, "replace", call=2):
        apply_updates(*late)
    assert apply_updates(*late, *late) == [
        "1 Ana - 5 False",
        "2 Anna 5 10 False",
        "3 Ana 10 15 False",
        "4 Ana 20 - True",
    ]
    assert warehouse.read("customer_history").count() == 8


def test_with_previous_row_crosses_range_boundaries(spark, as_if_large):
    result = with_previous_row(spark.range(200), [F.desc("id")], ["id"]).select(
        "id", "previous.id"
    )
    assert collect_sorted(result) == [*((i, i + 1) for i in range(199)), (199, None)]


def test_compaction_respects_target_size_and_deletes_only_current_run_files(
    warehouse, shop, source_of
):
    def get_fact_files() -> set[Path]:
        return {
            Path(urlparse(file).path)
            for file in warehouse.read("sales_fact").inputFiles()
        }

    sales = source_of(sales_transactions=[sale(i) for i in range(100)]).sales
    append_delivery(
        Warehouse(warehouse.spark, warehouse.database),
        "earlier-run",
        sales,
        shop.products,
    )
    previous_run_files = get_fact_files()
    for delivery in ("monday", "tuesday"):
        append_delivery(warehouse, delivery, sales, shop.products)
    original_files = get_fact_files()
    total_bytes = sum(file.stat().st_size for file in get_fact_files())

    assert format_rows(
        compaction.compact_fact_table(warehouse, target_bytes=total_bytes - 1)
    ) == ["2023-01-01 3 3 2"]
    assert {file for file in original_files if file.exists()} == previous_run_files
    assert format_rows(compaction.compact_fact_table(warehouse)) == ["2023-01-01 1 2 1"]
    compacted_files = get_fact_files()
    compaction.compact_fact_table(warehouse)
    assert not append_delivery(warehouse, "monday", sales, shop.products)
    assert get_fact_files() == compacted_files
    assert collect_sorted(
        warehouse.read("sales_fact").select(*sales.columns)
    ) == sorted(collect_sorted(sales) * 3)
