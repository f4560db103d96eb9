"""Test warehouse creation and full loads. All personal data and corrupt records are synthetic."""

from datetime import datetime

import pytest

from tests.comparison import format_rows, collect_sorted
from tillhouse.plans import appending
from tillhouse.plans.star_schema import (
    create_star_schema,
    describe_star_schema,
    import_sources,
    store_table,
)
from tillhouse.schema import DIM_STORE, FEEDS, LOADED_TABLES, SALES_FEED, STAR_SCHEMA

NOON = datetime(2025, 1, 1, 12)

VALID_RECORDS = {
    "customers": ["1,Ana,A,,Port,2023-01-05"],
    "stores": ["1,Alpha,Port,North,Max"],
    "products": ["1,Pen,Office,Acme,6,10", "2,Ink,Office,Acme,1.5,2"],
    "sales": ["1,1,1,1,2023-01-05,3,10,99"],
    "promo_sales": ["2,001,2,1,2023-02-05,2,2,4,,7"],
}


def write_source_csvs(folder, **extra_records) -> str:
    for feed in FEEDS:
        lines = [
            feed.header,
            *VALID_RECORDS[feed.name],
            *extra_records.get(feed.name, []),
        ]
        (folder / f"{feed.name}_1.csv").write_text("\n".join(lines))
    return str(folder)


def snapshot_tables(warehouse) -> list:
    return [collect_sorted(warehouse.read(table.name)) for table in LOADED_TABLES]


def test_catalog_matches_declared_schema(warehouse):
    create_star_schema(warehouse)
    catalog_rows = describe_star_schema(warehouse).collect()
    assert len(catalog_rows) == 42
    assert [row[:6] for row in catalog_rows] == [
        (table.name, field.name, position, field.data_type, field.required, 0)
        for table in STAR_SCHEMA
        for position, field in enumerate(table.fields, start=1)
    ]
    assert all(row.table_comment for row in catalog_rows)
    assert "unit_cost" in next(
        row.column_comment for row in catalog_rows if row.column_name == "profit"
    )


def test_existing_tables_are_dropped_only_when_replace_is_set(warehouse, shop):
    store_table(warehouse, DIM_STORE, shop.stores)
    create_star_schema(warehouse)
    assert warehouse.read("dim_store").count() == 4
    create_star_schema(warehouse, replace=True)
    assert warehouse.read("dim_store").count() == 0


@pytest.fixture
def further_sales(warehouse, shop, tmp_path):
    import_sources(shop, warehouse)
    records = [
        f"{keys},2024-06-01,2,10,0"
        for keys in ("20,1,1,1", "20,2,1,1", "8,1,1,1", "21,1,99,1", "22,1,1")
    ]
    (tmp_path / "sales.csv").write_text("\n".join([SALES_FEED.header, *records]))
    return str(tmp_path)


def test_surrogate_keys_continue_from_max_existing_key(warehouse, further_sales):
    for delivery in ("first", "second"):
        appending.append_csv_delivery(warehouse, delivery, further_sales, renumber=True)
    appended = (
        warehouse.read("sales_fact")
        .filter("delivery != 'full'")
        .orderBy("transaction_id")
    )
    assert format_rows(appended, "transaction_id", "delivery") == [
        "9 first",
        "10 first",
        "11 second",
        "12 second",
    ]
