"""Warehouse maintenance jobs must handle interruptions, reruns and out-of-order feeds."""

from datetime import date, datetime

import pytest

from tests.comparison import format_rows, collect_sorted
from tests.interruption import inject_failure
from tests.shop import day, to_decimal, sale
from tillhouse.plans import changes, compaction, incremental, publishing
from tillhouse.plans.star_schema import create_star_schema, import_sources, store_table
from tillhouse.schema import SALES_FACT
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def loaded(warehouse, shop):
    import_sources(shop, warehouse)
    return warehouse


def list_data_files(warehouse, table, *months) -> set[str]:
    files = warehouse.read(table).inputFiles()
    return {
        path
        for path in files
        if not months or any(f"sale_month={month}" in path for month in months)
    }


def make_correction(correction_id, transaction_id, january_day, **values) -> tuple:
    """Build a sales correction row, or a void if no values are given."""
    sale_fields = sale(transaction_id, **values)[1:8] if values else [None] * 7
    return (
        correction_id,
        transaction_id,
        datetime(2025, 1, january_day),
        not values,
        *sale_fields,
    )


def test_append_delivery_is_idempotent_and_keeps_existing_files(
    loaded, shop, source_of
):
    late_sales = source_of(
        sales_transactions=[sale(20), sale(20), sale(21, on=None)]
    ).sales
    files_before = list_data_files(loaded, "sales_fact")
    with inject_failure(incremental, "write_delivery", after=True):
        incremental.append_delivery(loaded, "monday", late_sales, shop.products)

    restarted = Warehouse(loaded.spark, loaded.database)
    assert incremental.append_delivery(restarted, "monday", late_sales, shop.products)
    assert not incremental.append_delivery(
        restarted, "monday", shop.sales, shop.products
    )
    monday_totals = incremental.delivery_totals(restarted).filter("delivery = 'monday'")
    assert sorted(format_rows(monday_totals)) == [
        "monday - 1 10.00 4.00",
        "monday 2023-01-01 2 20.00 8.00",
    ]
    assert format_rows(
        restarted.read(incremental.DELIVERY_LOG), "delivery", "row_count"
    ) == ["monday 3"]
    assert files_before < list_data_files(restarted, "sales_fact")


def test_full_load_resets_delivery_and_correction_state(loaded, shop, source_of):
    void_correction = source_of(
        sales_corrections=[make_correction(1, 1, 5)]
    ).corrections
    incremental.append_delivery(loaded, "monday", shop.sales, shop.products)
    changes.merge_sales_corrections(loaded, void_correction)
    import_sources(shop, loaded)
    assert incremental.append_delivery(loaded, "monday", shop.sales, shop.products)
    changes.merge_sales_corrections(loaded, void_correction.limit(0))
    assert loaded.read("sales_fact").count() == 18


@pytest.mark.parametrize(
    ("step", "rows"), [("_add_partitions", 10), ("_rename", 10), ("_promote", 19)]
)
def test_full_load_interrupted_during_table_swap_loses_no_rows(
    loaded, shop, step, rows
):
    with inject_failure(loaded, step):
        store_table(loaded, SALES_FACT, shop.sales.union(shop.sales))
    restarted = Warehouse(loaded.spark, loaded.database)
    incremental.append_delivery(restarted, "monday", shop.sales.limit(1), shop.products)
    assert restarted.read("sales_fact").count() == rows


@pytest.mark.parametrize("step", ["_add_partitions", "_promote"])
def test_compaction_preserves_rows_and_delivery_idempotency(
    spark, shop, tmp_path, step
):
    def collect_fact_rows():
        return collect_sorted(warehouse.read("sales_fact").drop("delivery"))

    warehouse = Warehouse(spark, f"compacting{step}", str(tmp_path / "with space"))
    import_sources(shop, warehouse)
    for name in ("monday", "tuesday"):
        incremental.append_delivery(warehouse, name, shop.sales, shop.products)
    incremental.write_delivery(warehouse, "unfinished", shop.sales, shop.products)
    rows_before = collect_fact_rows()
    properties_before = warehouse.properties("sales_fact")
    with inject_failure(warehouse, step):
        compaction.compact_fact(warehouse)
    assert collect_fact_rows() == rows_before

    compaction.compact_fact(warehouse)
    assert not incremental.append_delivery(
        warehouse, "monday", shop.sales, shop.products
    )
    assert incremental.append_delivery(
        warehouse, "unfinished", shop.sales, shop.products
    )
    assert (collect_fact_rows(), warehouse.properties("sales_fact")) == (
        rows_before,
        properties_before,
    )
    assert {name for _, name in warehouse.partitions("sales_fact")} == {
        "full",
        "compacted",
        "unfinished",
    }


def test_catalog_queries_do_not_grow_with_delivery_count(
    spark, loaded, shop, monkeypatch
):
    def measure_catalog_queries(delivery_name):
        results, original_sql = [], spark.sql
        with monkeypatch.context() as patch:
            patch.setattr(
                spark,
                "sql",
                lambda statement: results.append(original_sql(statement))
                or results[-1],
            )
            incremental.append_delivery(
                loaded, delivery_name, shop.sales, shop.products
            )
            publishing._snapshot_tables(loaded, ["sales_fact"])
        return [len(result.collect()) for result in results]

    _, second_row_counts, _, fourth_row_counts = map(measure_catalog_queries, "abcd")
    assert second_row_counts == fourth_row_counts


def test_recreated_fact_table_accepts_previous_deliveries(warehouse, shop):
    incremental.append_delivery(warehouse, "monday", shop.sales, shop.products)
    create_star_schema(warehouse, replace=True)
    assert incremental.append_delivery(warehouse, "monday", shop.sales, shop.products)
    assert warehouse.read("sales_fact").count() == 9


@pytest.mark.parametrize(
    "name", ["full", "corrections", "compacted", "stream-a-1", "", "a/b"]
)
def test_append_delivery_rejects_reserved_or_unsafe_names(warehouse, shop, name):
    with pytest.raises(ValueError, match="cannot name"):
        incremental.append_delivery(warehouse, name, shop.sales, shop.products)


def test_summary_refresh_rewrites_only_months_with_new_rows(warehouse, source_of):
    old_rows = [sale(1, on="2023-01-05"), sale(2, on="2023-02-05")]
    new_rows = [
        sale(3, on="2023-01-06", arrived="2023-03-01"),
        sale(4, customer=2, on="2023-01-07", arrived=None),
    ]
    incremental.build_monthly_summary(
        warehouse, source_of(sales_transactions=old_rows).sales
    )
    february_files = list_data_files(warehouse, incremental.MONTHLY_SUMMARY, "2023-02")
    sales = source_of(sales_transactions=old_rows + new_rows).sales
    for _ in range(2):
        incremental.refresh_monthly_summary(warehouse, sales, datetime(2023, 3, 1))
    summary = warehouse.read(incremental.MONTHLY_SUMMARY).orderBy("sale_month")
    assert format_rows(summary) == [
        "1 3 2 30.00 10.00 2 2023-01-01",
        "1 1 1 10.00 10.00 0 2023-02-01",
    ]
    assert (
        list_data_files(warehouse, incremental.MONTHLY_SUMMARY, "2023-02")
        == february_files
    )


def test_corrections_update_delete_and_insert_sales(loaded, shop, source_of):
    corrections = [
        make_correction(1, 8, 5, on="2023-05-01", quantity=2),
        make_correction(2, 1, 5),
        make_correction(3, 30, 5, on="2023-01-09"),
        make_correction(4, 99, 5),
    ]
    stale_corrections = [make_correction(5, 8, 4), make_correction(6, 1, 4, quantity=9)]
    february_files = list_data_files(loaded, "sales_fact", "2023-02")
    with inject_failure(loaded, "_add_partitions", call=2, after=True):
        changes.merge_sales_corrections(
            loaded, source_of(sales_corrections=corrections).corrections, shop.products
        )
    for rows in (stale_corrections, corrections):
        changes.merge_sales_corrections(
            loaded, source_of(sales_corrections=rows).corrections, shop.products
        )
        fact = loaded.read("sales_fact").orderBy("transaction_id")
        assert format_rows(fact, "transaction_id") == [
            "2",
            "3",
            "4",
            "5",
            "6",
            "7",
            "8",
            "30",
        ]
        assert format_rows(
            fact.filter("transaction_id = 8"), "sale_month", "profit"
        ) == ["2023-05-01 8.00"]
    assert list_data_files(loaded, "sales_fact", "2023-02") == february_files
    assert {month for month, _ in loaded.partitions("sales_fact")} == {
        "2023-01-01",
        "2023-02-01",
        "2023-05-01",
    }


def test_only_new_corrections_cause_writes(loaded, source_of):
    def merge_and_list_files(*rows):
        changes.merge_sales_corrections(
            loaded, source_of(sales_corrections=rows).corrections
        )
        return list_data_files(loaded, "sales_fact") | list_data_files(
            loaded, changes.LATEST_CORRECTIONS
        )

    applied = [
        make_correction(1, 1, 5, on="2023-05-01"),
        make_correction(2, 2, 5, on="2023-06-01"),
    ]
    assert (
        merge_and_list_files(*applied)
        == merge_and_list_files()
        == merge_and_list_files(*applied, make_correction(3, 1, 4))
    )
    may_files = list_data_files(loaded, "sales_fact", "2023-05")
    merge_and_list_files(make_correction(4, 3, 5, on="2023-06-02"))
    assert list_data_files(loaded, "sales_fact", "2023-05") == may_files
    assert sorted(
        format_rows(
            loaded.read("sales_fact").filter("sale_month = '2023-06-01'"),
            "transaction_id",
        )
    ) == ["2", "3"]


def test_stale_updates_do_not_overwrite_changes_or_restore_deleted_customers(
    loaded, source_of
):
    def make_update(update_id, customer_id, january_day, name=None):
        return (
            update_id,
            customer_id,
            datetime(2025, 1, january_day),
            name is None,
            name,
            None,
            None,
            None,
            None,
        )

    newer = source_of(
        customer_updates=[
            make_update(1, 1, 9, "Anna"),
            make_update(2, 2, 9),
            make_update(3, 6, 9, "Flo"),
        ]
    )
    older = source_of(
        customer_updates=[
            make_update(4, 1, 8),
            make_update(5, 2, 8, "Bob"),
            make_update(6, 3, 8, "Cyd"),
        ]
    )
    rows_before = collect_sorted(loaded.read("dim_customer"))
    with inject_failure(changes, "store_table"):
        changes.upsert_customers(loaded, newer.customer_updates)
    assert collect_sorted(loaded.read("dim_customer")) == rows_before

    changes.upsert_customers(loaded, older.customer_updates)
    rows_after = collect_sorted(loaded.read("dim_customer"))
    assert [row[:3] for row in rows_after] == [
        (1, "Anna", None),
        (3, "Cyd", None),
        (4, "Di", "D"),
        (5, "Ed", "E"),
        (6, "Flo", None),
    ]
    changes.upsert_customers(loaded, newer.customer_updates)
    assert collect_sorted(loaded.read("dim_customer")) == rows_after


def test_retried_restatement_leaves_dimension_and_fact_consistent(loaded, source_of):
    update_rows = [
        (1, 6, day("2024-01-01"), to_decimal(4)),
        (2, 6, day("2025-02-01"), to_decimal(9)),
        (3, 99, day("2024-01-01"), to_decimal(1)),
    ]
    cost_updates = source_of(cost_updates=update_rows).cost_updates
    unaffected_rows = collect_sorted(
        loaded.read("sales_fact").filter("product_id != 6")
    )
    january_files = list_data_files(loaded, "sales_fact", "2023-01")
    with inject_failure(changes, "store_table"):
        changes.restate_profit(loaded, cost_updates, date(2024, 12, 31))

    assert format_rows(
        changes.restate_profit(loaded, cost_updates, date(2024, 12, 31))
    ) == ["6 3.00 4.00 1 2.00 1.00"]
    assert format_rows(
        loaded.read("dim_product").filter("product_id = 6"), "unit_cost"
    ) == ["4.00"]
    assert format_rows(
        loaded.read("sales_fact").filter("product_id = 6"), "profit"
    ) == ["1.00"]
    assert (
        collect_sorted(loaded.read("sales_fact").filter("product_id != 6"))
        == unaffected_rows
    )
    assert list_data_files(loaded, "sales_fact", "2023-01") == january_files
    assert changes.restate_profit(loaded, cost_updates, date(2024, 12, 31)).isEmpty()


def test_future_dated_cost_applies_on_effective_date(loaded, source_of):
    future_update = source_of(
        cost_updates=[(1, 6, day("2025-02-01"), to_decimal(9))]
    ).cost_updates
    assert changes.restate_profit(loaded, future_update, date(2025, 1, 31)).isEmpty()
    assert format_rows(
        changes.restate_profit(loaded, future_update.limit(0), date(2025, 2, 1)),
        "new_cost",
    ) == ["9.00"]


def test_restarted_suite_writes_only_missing_report(spark, loaded):
    output = Warehouse.scratch(spark)
    with inject_failure(output, "publish", call=5):
        publishing.report_suite(loaded, output, date(2024, 2, 1))
    published_files = {
        name: list_data_files(output, name)
        for name in publishing.STANDARD_REPORTS
        if output.exists(name)
    }
    assert len(published_files) == 13
    assert publishing.report_suite(loaded, output, date(2024, 2, 1)).count() == 14
    assert {
        name: list_data_files(output, name) for name in published_files
    } == published_files


def test_reports_read_consistent_snapshot_during_concurrent_load(
    spark, loaded, shop, monkeypatch
):
    output = Warehouse.scratch(spark)
    original_builders = publishing._report_builders

    def simulate_concurrent_load(*args):
        monkeypatch.undo()
        incremental.append_delivery(loaded, "again", shop.sales, shop.products)
        return original_builders(*args)

    def publish_and_get_totals():
        controls = publishing.report_suite(loaded, output, date(2024, 2, 1))
        return format_rows(
            controls.filter("report_name in ('total_revenue', 'rfm_segments')"),
            "control_total",
        )

    monkeypatch.setattr(publishing, "_report_builders", simulate_concurrent_load)
    assert publish_and_get_totals() == ["325.01", "325.01"]
    assert publish_and_get_totals() == ["650.02", "650.02"]
