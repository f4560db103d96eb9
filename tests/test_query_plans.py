"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_executed_plan
from tests.usage import capture_task_metrics
from tillhouse.jobs import discover_jobs
from tillhouse.reports.cohorts import cohort_value_by_person
from tillhouse.reports.dashboard import dashboard_extract
from tillhouse.session import override_sql_conf

JOBS = discover_jobs()
ANALYSES = [
    name for name, job in JOBS.items() if job.__module__.startswith("tillhouse.reports")
]


@pytest.mark.parametrize("name", ANALYSES)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, small_dir, name):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("total_revenue", {"total_amount"}),
        (
            "monthly_revenue_by_region",
            {"store_id", "sale_date", "total_amount", "region"},
        ),
        ("cohort_retention", {"customer_id", "sale_date", "signup_date"}),
        ("top_products_by_quantity", {"product_id", "quantity", "product_name"}),
    ],
)
def test_reports_prune_unused_columns(spark, small_dir, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(JOBS[name](spark, small_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


def test_date_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "GreaterThanOrEqual(sale_date,2023-01-01)" in get_executed_plan(
        JOBS["target_vs_actual"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["profit_enrich", "line_total", "profit_at_historic_cost"]
)
def test_row_level_jobs_avoid_shuffle_with_small_dimensions(spark, small_dir, name):
    assert not re.search(
        r"\bExchange\b", get_executed_plan(JOBS[name](spark, small_dir))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "profit_enrich",
        "frequent_buyers",
        "revenue_reconciliation",
        "top_products_per_store",
    ],
)
def test_dimensions_above_threshold_are_not_broadcast(spark, small_dir, name):
    broadcast_joins = re.findall(
        "BroadcastHashJoin.*", get_executed_plan(JOBS[name](spark, small_dir))
    )
    assert all("_hot_key" in join for join in broadcast_joins)


@pytest.mark.usefixtures("as_if_large")
def test_price_lookup_shuffles_only_sales_with_null_price(spark, small_dir):
    unshuffled, _, shuffled = get_executed_plan(
        JOBS["line_total"](spark, small_dir)
    ).partition("Exchange")
    assert "IsNotNull(unit_price)" in unshuffled
    assert all(
        "IsNull(unit_price)" in scan
        for scan in re.findall(r"FileScan parquet \[transaction_id.*", shuffled)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("report", [dashboard_extract, cohort_value_by_person])
def test_reports_read_materialized_summary_instead_of_raw_sales(shop, report):
    dimensions = (
        (shop.stores, shop.products)
        if report is dashboard_extract
        else (shop.customers,)
    )
    assert not set(shop.sales.inputFiles()) & set(
        report(shop.sales, *dimensions).inputFiles()
    )


def test_dashboard_counts_distinct_buyers_with_bounded_task_memory(
    spark, shop, tmp_path
):
    first_sale = shop.sales.first()
    constant_columns = {
        name: F.lit(first_sale[name]).cast(dtype)
        for name, dtype in shop.sales.dtypes
        if name != "customer_id"
    }
    sales = spark.range(500_000).toDF("customer_id").withColumns(constant_columns)
    with override_sql_conf(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ), capture_task_metrics(spark, tmp_path) as metrics:
        rows = dashboard_extract(sales, shop.stores, shop.products).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert [row.buyers for row in rows] == [500_000] * 8
    assert metrics.task_memory < 300 << 20


def test_best_sellers_scans_sales_once(spark, small_dir):
    result = JOBS["approx_best_sellers"](spark, small_dir)
    result.collect()
    assert get_executed_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
