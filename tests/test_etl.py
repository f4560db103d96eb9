from datetime import date, datetime

from pyspark.sql import functions as F

from tests.comparison import format_rows, collect_sorted
from tests.shop import sale
from tillhouse.etl.calendar import build_date_dimension
from tillhouse.etl.columns import apply_defaults, conform_columns
from tillhouse.etl.identity import customer_identity_groups
from tillhouse.etl.keys import (
    DROPPED_SALES,
    run_dedupe_transactions,
    add_surrogate_keys,
)
from tillhouse.etl.measures import line_total, profit_enrich
from tillhouse.functions.dates import Period
from tillhouse.quality.constraints import (
    check_foreign_keys,
    check_primary_key,
    check_types,
)
from tillhouse.schema import DIM_PRODUCT, SALES_FACT


def test_conform_columns_renames_reorders_casts_and_drops(spark):
    raw = spark.createDataFrame(
        [("x", "2023-01-05", 2.0, "7")], ["note", "date", "unit_price", "store_id"]
    )
    conformed = conform_columns(raw, SALES_FACT)
    assert conformed.dtypes == [
        ("store_id", "bigint"),
        ("sale_date", "date"),
        ("unit_price", "decimal(10,2)"),
    ]
    assert format_rows(conformed) == ["7 2023-01-05 2.00"]


def test_defaults_apply_only_to_missing_columns(spark):
    columns = ["discount_amount", "promotion_id", "created_at"]
    with_defaults = apply_defaults(spark.range(1), SALES_FACT, datetime(2025, 1, 1))
    assert format_rows(with_defaults, *columns) == ["0.00 - 2025-01-01 00:00:00"]
    explicit_nulls = spark.createDataFrame(
        [(None, None)], "discount_amount decimal(10,2), created_at timestamp_ntz"
    )
    assert format_rows(apply_defaults(explicit_nulls, SALES_FACT), *columns) == [
        "- - -"
    ]


def test_line_total_is_always_recomputed(shop):
    zeroed_totals = shop.sales.withColumn("total_amount", F.lit(0))
    assert collect_sorted(line_total(zeroed_totals)) == collect_sorted(shop.sales)


def test_profit_can_be_negative_and_is_null_for_unknown_product(shop):
    profits = format_rows(
        profit_enrich(shop.sales, shop.products).orderBy("transaction_id", "sale_date"),
        "profit",
    )
    assert profits == [
        "12.00",
        "8.00",
        "12.00",
        "12.00",
        "16.00",
        "2.00",
        "40.00",
        "-7.99",
        "-",
    ]


def test_surrogate_keys_resolve_duplicate_primary_key(shop):
    assert collect_sorted(check_primary_key(shop.sales, "transaction_id")) == [(8, 2)]
    rekeyed = add_surrogate_keys(
        shop.sales, "transaction_id", ["sale_date", "transaction_id"], start=2**40
    )
    assert rekeyed.columns == shop.sales.columns
    assert collect_sorted(rekeyed.select("transaction_id")) == [
        (2**40 + offset,) for offset in range(9)
    ]


def test_duplicate_sales_are_quarantined_with_reason(spark, source_of, warehouse):
    original = sale(1, arrived="2023-01-05")
    duplicates = [
        original,
        sale(1, arrived=None),
        sale(1, customer=None, arrived="2023-01-06"),
    ]
    source = source_of(sales_transactions=[*duplicates, original, sale(2)])
    deduplicated = run_dedupe_transactions(spark, source.data_dir, warehouse)
    assert collect_sorted(deduplicated) == [(*original, 4, 2), (*sale(2), 1, 1)]
    reasons = ["repeat", "repeat", "conflict"]
    assert collect_sorted(warehouse.read(DROPPED_SALES)) == [
        (*row, reason) for row, reason in zip(duplicates, reasons, strict=True)
    ]


def test_date_dimension_handles_leap_days_and_weekends(spark):
    assert format_rows(
        build_date_dimension(spark, Period(date(2024, 2, 29), date(2024, 3, 2))).drop(
            "full_date"
        )
    ) == [
        "2024-02-29 2024 1 2 February 29 4 Thursday False",
        "2024-03-01 2024 1 3 March 1 5 Friday False",
        "2024-03-02 2024 1 3 March 2 6 Saturday True",
    ]


def test_foreign_key_check_supports_date_dimension(spark, shop):
    dim_date = build_date_dimension(spark, Period(date(2023, 1, 1), date(2023, 12, 31)))
    orphans = check_foreign_keys(
        shop.sales, shop.customers, shop.products, shop.stores, dim_date
    )
    assert collect_sorted(orphans) == [("fk_date", 20240115, 1), ("fk_product", 99, 1)]


def test_check_types_validates_string_and_typed_columns(spark):
    rows = [
        ("1", "b" * 100, 99999999.99, "x"),
        ("one", "b" * 101, 1e8, "x"),
        (None, None, float("nan"), "x"),
    ]
    products = spark.createDataFrame(rows, ["product_id", "brand", "unit_cost", "note"])
    assert format_rows(check_types(products, DIM_PRODUCT)) == [
        "product_id 1",
        "brand 1",
        "unit_cost 2",
    ]


def test_links_accounts_transitively_by_email_and_name(source_of):
    # These names and addresses are synthetic.
    accounts = [
        (4, "Åsa", "Oak", "asa@shop.example", "Port", date(2023, 5, 1)),
        (3, " ÅSA", "oak ", "second@shop.example", "PORT", None),
        (2, "A.", "Elm", "Second@shop.example ", None, date(2023, 2, 1)),
        (5, "A.", "Elm", "n/a", None, None),
        (6, "Bo", "Ash", "n/a", "", None),
        (7, "Bo", "Ash", None, "", None),
    ]
    identity_groups = customer_identity_groups(
        source_of(customer_master=accounts).customers
    )
    assert sorted(format_rows(identity_groups)) == [
        *["2 2 3 2023-02-01", "3 2 3 2023-02-01", "4 2 3 2023-02-01"],
        *["5 5 1 -", "6 6 1 -", "7 7 1 -"],
    ]
