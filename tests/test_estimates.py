"""Test that approximate results are within their documented error bounds."""

import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import query_duckdb, collect_sorted
from tillhouse.reports import approximate


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_active_customers(spark, folder):
    groups = query_duckdb(
        folder,
        """SELECT ['both', 'region', 'month', 'all'][grouping(region, month) + 1], region, month,
                  count(*), count(DISTINCT customer_id)
           FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM sales_transactions)
           JOIN store_master USING (store_id)
           WHERE customer_id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (region, month)""",
    )
    estimates = {
        row[:3]: row
        for row in approximate.run_approx_active_customers(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for *group_key, orders, buyers in groups:
        assert estimates[tuple(group_key)].orders == orders
        assert is_close(estimates[tuple(group_key)].buyers, buyers)


def test_rolling_active_customers(spark, folder):
    query = "SELECT sale_date, list(customer_id) FROM sales_transactions WHERE customer_id IS NOT NULL GROUP BY 1"
    buyers_by_day = {day: set(ids) for day, ids in query_duckdb(folder, query) if day}
    estimates = approximate.run_approx_rolling_active_customers(spark, folder).collect()
    assert len({row.as_of_date for row in estimates}) == len(estimates) == 731
    for row in estimates:
        for window_days in (7, 30, 90):
            buyer_sets = [
                ids
                for day, ids in buyers_by_day.items()
                if 0 <= (row.as_of_date - day).days < window_days
            ]
            assert is_close(
                row[f"buyers_{window_days}d"], len(set().union(*buyer_sets))
            )


def test_order_value_percentiles(spark, folder):
    query = "SELECT store_id, list(total_amount) FROM sales_transactions WHERE total_amount IS NOT NULL GROUP BY 1"
    amounts_by_store = dict(query_duckdb(folder, query))
    estimates = approximate.run_approx_order_value_percentiles(spark, folder).collect()
    assert {row.store_id: row.orders for row in estimates} == {
        store: len(amounts) for store, amounts in amounts_by_store.items()
    }
    for row in estimates:
        amounts = amounts_by_store[row.store_id]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert sum(amount < value for amount in amounts) <= (
                quantile + 0.002
            ) * len(amounts)
            assert sum(amount <= value for amount in amounts) >= (
                quantile - 0.002
            ) * len(amounts)


def test_best_sellers(spark, folder):
    counts_by_month = defaultdict(dict)
    for month, product, orders in query_duckdb(
        folder,
        """SELECT date_trunc('month', sale_date)::DATE, product_id, count(*) FROM sales_transactions
           WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL""",
    ):
        counts_by_month[month][product] = orders
    estimates = (
        approximate.run_approx_best_sellers(spark, folder).orderBy("position").collect()
    )
    for month, exact_counts in counts_by_month.items():
        top_rows, orders = [row for row in estimates if row.sale_month == month], sum(
            exact_counts.values()
        )
        assert [row.position for row in top_rows] == list(
            range(1, min(10, len(exact_counts)) + 1)
        )
        assert top_rows == sorted(
            top_rows, key=lambda row: (-row.estimated_orders, row.product_id)
        )
        assert all(row.month_orders == orders for row in top_rows)
        assert all(
            abs(row.estimated_orders - exact_counts[row.product_id]) <= 0.001 * orders
            for row in top_rows
        )
        min_top_count = min(exact_counts.pop(row.product_id) for row in top_rows)
        assert max(exact_counts.values(), default=0) <= min_top_count + 0.002 * orders


def test_month_without_heavy_hitters_uses_exact_counts(spark):
    month = date(2023, 1, 1)
    sales = spark.range(30_000).withColumns(
        {"product_id": F.greatest("id", F.lit(500)), "sale_date": F.lit(month)}
    )
    assert collect_sorted(approximate.approx_best_sellers(sales, n=3)) == [
        (month, 1, 500, 30_000, 501),
        (month, 2, 501, 30_000, 1),
        (month, 3, 502, 30_000, 1),
    ]


def test_rfm_scores(spark, folder):
    result = approximate.run_approx_rfm_scores(spark, folder)
    assert collect_sorted(result.select(result.columns[:4])) == query_duckdb(
        folder,
        """SELECT customer_id, DATE '2025-01-01' - max(sale_date), count(*), coalesce(sum(total_amount), 0)
           FROM sales_transactions WHERE customer_id IS NOT NULL AND sale_date < '2025-01-01'
           GROUP BY 1 ORDER BY 1""",
    )
    buyers = result.toPandas()
    metrics = {
        "r_score": -buyers.recency_days,
        "f_score": buyers.frequency,
        "m_score": buyers.monetary.astype(float),
    }
    for score_column, metric in metrics.items():
        score = buyers[score_column]
        assert score.between(1, 5).all()
        assert (score.groupby(metric).nunique() == 1).all()
        assert score.groupby(metric).first().is_monotonic_increasing
        assert ((metric.rank(method="min") - 1) / len(buyers) <= score / 5 + 0.01).all()
        assert (metric.rank(method="max") / len(buyers) >= (score - 1) / 5 - 0.01).all()
