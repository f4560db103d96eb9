"""Check the standard reports on the nine-sale fixture against hand-calculated results, including row order."""

from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparison import format_rows, collect_sorted
from tests.shop import day, sale
from tillhouse.functions.dates import Period
from tillhouse.quality.reconciliation import late_arrivals, revenue_reconciliation
from tillhouse.reports import (
    cohorts,
    customers,
    daily,
    products,
    profitability,
    revenue,
    rfm,
    targets,
)
from tillhouse.sources.tables import SourceTables


def test_total_revenue_includes_orphans_and_duplicate_ids(shop):
    assert format_rows(revenue.total_revenue(shop.sales)) == ["325.01"]


def test_monthly_growth_is_a_fraction_and_skips_missing_months(shop):
    assert format_rows(revenue.monthly_growth(shop.sales)) == [
        "2023-01-01 120.00 - -",
        "2023-02-01 135.00 120.00 0.13",
        "2023-04-01 10.01 135.00 -0.93",
        "2024-01-01 60.00 10.01 4.99",
    ]


def test_yoy_growth_is_not_shifted_by_missing_months(shop):
    assert format_rows(revenue.yoy_growth(shop.sales), "yoy_growth_pct") == [
        "-",
        "-",
        "-",
        "-50.00",
    ]


def test_running_totals_aggregate_by_day_and_sort_null_region_last(shop):
    result = revenue.running_revenue_by_region(shop.sales, shop.stores)
    assert format_rows(result, "region", "running_total_sales") == [
        *["North 50.00", "North 90.00", "North 120.00", "North 150.00", "North 155.00"],
        *["South 100.00", "South 110.01", "- 60.00"],
    ]


def test_monthly_revenue_by_region(shop):
    assert format_rows(revenue.monthly_revenue_by_region(shop.sales, shop.stores)) == [
        "2023-01-01 North 120.00",
        "2023-02-01 North 35.00",
        "2023-02-01 South 100.00",
        "2023-04-01 South 10.01",
        "2024-01-01 - 60.00",
    ]


def test_growth_can_be_limited_to_one_breakdown(shop):
    result = revenue.growth_by_region_category(
        shop.sales, shop.stores, shop.products, by=["region"]
    )
    assert sorted(
        format_rows(
            result.filter("growth_pct is not null"), "breakdown", "region", "growth_pct"
        )
    ) == [
        "region North -70.83",
        "region South -89.99",
    ]


def test_top_products_group_and_break_ties_by_name(shop):
    by_quantity = products.top_products_by_quantity(shop.sales, shop.products)
    assert format_rows(by_quantity) == ["Pen 14", "Ball 2", "Kite 1", "Lamp 1", "Mug 1"]
    by_revenue = products.top_products_by_revenue(shop.sales, shop.products, n=3)
    assert format_rows(by_revenue) == ["Pen 150.00", "Ball 40.01", "Lamp 40.00"]


def test_top_products_per_store_includes_ties(shop):
    assert format_rows(
        products.top_products_per_store(shop.sales, shop.stores, shop.products)
    ) == [
        *[
            "Alpha Pen 50.00",
            "Alpha Lamp 40.00",
            "Alpha Ball 30.00",
            "Alpha Kite 30.00",
        ],
        *["Beta Pen 100.00", "Beta Ball 10.01"],
    ]


def test_rollup_separates_null_category_from_grand_total(shop):
    rows = format_rows(
        products.category_store_rollup(shop.sales, shop.products, shop.stores)
    )
    assert len(rows) == 11
    assert rows[-2:] == [
        "ALL CATEGORIES ALL STORES 1 40.00",
        "ALL CATEGORIES ALL STORES 19 265.01",
    ]


def test_profit_margin_by_selected_breakdown(shop):
    result = profitability.profit_margin(
        shop.sales, shop.products, shop.stores, by=["region"]
    )
    assert sorted(format_rows(result)) == [
        "region North 155.00 62.00 40.00 0",
        "region South 110.01 32.01 29.10 1",
    ]


def test_frequent_buyers_applies_order_count_threshold(shop):
    assert format_rows(customers.frequent_buyers(shop.sales, shop.customers)) == [
        "1 Ana A 4 140.00"
    ]
    assert format_rows(
        customers.frequent_buyers(shop.sales, shop.customers, 2, n=2), "customer_id"
    ) == ["1", "4"]


def test_cohort_retention_counts_non_buyers_and_leaves_inactive_periods_null(shop):
    assert format_rows(cohorts.cohort_retention(shop.sales, shop.customers)) == [
        "2022-12-01 1 - 1 1 -",
        "2023-01-01 3 2 1 - 50.00",
        "2023-04-01 1 - - - -",
    ]
    m12_retention = cohorts.cohort_retention(shop.sales, shop.customers, periods=[12])
    assert format_rows(m12_retention, "m12_customers", "m1_retention_pct") == [
        "- -",
        "1 50.00",
        "- -",
    ]


def test_rfm_scores_with_fewer_buyers_than_quintiles(shop):
    result = rfm.rfm_segments(shop.sales, shop.customers, date(2024, 2, 1))
    assert format_rows(
        result,
        "customer_id",
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
        "segment",
    ) == [
        "1 17 4 4 4 Champion",
        "5 351 2 1 3 Others",
        "4 356 1 3 2 Others",
        "2 305 3 2 1 Others",
    ]


def test_every_rfm_score_combination_maps_to_one_segment(spark):
    scores = spark.createDataFrame(
        product(range(1, 6), repeat=3), "r_score int, f_score int, m_score int"
    )
    segment_counts = Counter(row[0] for row in scores.select(rfm.segment()).collect())
    assert segment_counts == {
        "Champion": 8,
        "Loyal": 19,
        "New": 8,
        "At Risk": 18,
        "Others": 72,
    }


def test_targets_without_sales_have_zero_actuals(shop):
    assert format_rows(targets.target_vs_actual(shop.sales, shop.stores)) == [
        "East 60000 0.00 -60000.00 0.00",
        "North 50000 120.00 -49880.00 0.24",
        "South 45000 0.00 -45000.00 0.00",
        "West 55000 0.00 -55000.00 0.00",
    ]


def test_target_vs_actual_supports_custom_and_zero_targets(spark, shop):
    custom_targets = targets.create_targets_df(spark, {"North": 0, "South": 80})
    february = Period(date(2023, 2, 1), date(2023, 2, 28))
    result = targets.target_vs_actual(shop.sales, shop.stores, custom_targets, february)
    assert format_rows(result) == [
        "North 0 35.00 35.00 -",
        "South 80 100.00 20.00 125.00",
    ]


def test_reconciliation_matches_report_totals(spark, small_dir):
    source = SourceTables(spark, small_dir)
    result = revenue_reconciliation(
        source.sales, source.customers, source.products, source.stores
    )
    regional = revenue.monthly_revenue_by_region(source.sales, source.stores)
    assert collect_sorted(result.agg(F.sum("revenue"))) == collect_sorted(
        revenue.total_revenue(source.sales)
    )
    known_stores = result.filter("store_state = 'known'")
    assert collect_sorted(known_stores.agg(F.sum("revenue"))) == collect_sorted(
        regional.agg(F.sum("monthly_revenue"))
    )


def test_cohort_value_counts_non_buyers(shop):
    assert sorted(format_rows(cohorts.cohort_value(shop.sales, shop.customers))) == [
        "2022-12-01 1 1 45.00 45.00",
        "2023-01-01 3 2 180.01 60.00",
        "2023-04-01 1 1 100.00 100.00",
    ]


def test_duplicate_accounts_count_once_in_earliest_cohort(shop, source_of):
    # Synthetic accounts.
    signups = {1: "2023-03-09", 2: "2023-01-20"}
    accounts = [
        (key, None, None, "ana@example.org", None, day(signup_date))
        for key, signup_date in signups.items()
    ]
    result = cohorts.cohort_value_by_person(
        shop.sales, source_of(customer_master=accounts).customers
    )
    assert format_rows(result) == ["2023-01-01 1 1 180.01 180.01"]


def test_retention_matrix_includes_inactive_months_and_cumulative_value(shop):
    retention = cohorts.cohort_retention_matrix(
        shop.sales, shop.customers, date(2023, 4, 30)
    )
    assert sorted(format_rows(retention.filter("cohort >= '2023-01-01'"))) == [
        "2023-01-01 0 3 2 66.67 80.00 26.67",
        "2023-01-01 1 3 1 33.33 30.00 36.67",
        "2023-01-01 2 3 0 0.00 0.00 36.67",
        "2023-01-01 3 3 1 33.33 10.01 40.00",
        "2023-04-01 0 1 0 0.00 0.00 0.00",
    ]


@pytest.fixture
def ladder(source_of):
    """Return sales where customer ``n`` has ``n`` orders on January ``n``, and customer 1 has nine more in March."""
    rows = [
        sale(1, customer, on=f"2023-01-0{customer}")
        for customer in range(1, 6)
        for _ in range(customer)
    ]
    return source_of(sales_transactions=rows + [sale(2, 1, on="2023-03-01")] * 9).sales


def test_rfm_segment_migration_reflects_quintile_shifts(ladder, shop):
    migrations = rfm.rfm_segment_migration(
        ladder, shop.customers, date(2023, 2, 1), date(2023, 4, 1)
    )
    assert sorted(format_rows(migrations)) == [
        *["Champion Champion 1 0.00", "Champion Loyal 1 0.00", "Loyal Others 1 0.00"],
        *["Others Champion 1 90.00", "Others Others 1 0.00"],
    ]


def test_rfm_segment_summary_reports_revenue_share(ladder, shop):
    assert sorted(
        format_rows(rfm.rfm_segment_summary(ladder, shop.customers, date(2023, 3, 1)))
    ) == [
        "Champion 2 15 150.00 27.50 62.50",
        "Loyal 1 4 40.00 56.00 16.67",
        "Others 2 5 50.00 57.50 20.83",
    ]


def test_growth_decomposes_into_volume_price_new_and_lost_products(shop, source_of):
    prev = [sale(1, product=1, quantity=4, price=10), sale(2, product=3, price=30)]
    curr = [
        sale(3, product=1, on="2024-05-01", quantity=6, price=11),
        sale(4, product=2, on="2024-05-01", price=7),
    ]
    drivers = profitability.revenue_growth_drivers(
        source_of(sales_transactions=prev + curr).sales, shop.products, 2024
    )
    assert sorted(format_rows(drivers)) == [
        "Office 40.00 73.00 20.00 6.00 7.00 0.00",
        "Toys 30.00 0.00 0.00 0.00 0.00 -30.00",
    ]


def test_flags_daily_revenue_above_twice_or_below_half_weekday_median(shop, source_of):
    mondays = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(11)]
    daily_revenue = [100] * 7 + [200, 201, 50]
    rows = [
        sale(1, on=str(monday), price=amount)
        for monday, amount in zip(mondays, daily_revenue, strict=False)
    ]
    sales = source_of(sales_transactions=rows).sales
    assert sorted(
        format_rows(
            daily.revenue_anomalies(sales, shop.stores, Period(mondays[0], mondays[10]))
        )
    ) == [
        "North 2023-02-27 201.00 100.00 high",
        "North 2023-03-13 0.00 100.00 low",
    ]


def test_return_rates_use_gross_units_sold(shop, source_of):
    sales = source_of(
        sales_transactions=[
            sale(1, quantity=6),
            sale(2, product=2, quantity=-1, price=20),
        ]
    ).sales
    assert format_rows(products.return_rates(sales, shop.products)) == [
        "Office - 6 1 20.00 16.67"
    ]


def test_late_arrivals_count_as_post_close_only_after_month_end(source_of):
    arrivals = ["2023-01-04", "2023-01-05T23:59", "2023-01-31", "2023-02-01", None]
    sales = source_of(
        sales_transactions=[sale(1, arrived=arrived_at) for arrived_at in arrivals]
    ).sales
    assert format_rows(late_arrivals(sales)) == ["1 4 2 1 27 10.00"]
