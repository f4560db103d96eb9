"""Validate the models against holdout sales, synthetic data with known effects and brute-force results."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import query_duckdb, collect_sorted
from tests.shop import sale
from tests.usage import capture_task_metrics
from tillhouse.defaults import MID_YEAR, PEAK_QUARTER, THIRD_QUARTER
from tillhouse.functions.dates import Period
from tillhouse.models import (
    clusters,
    customer_outlook,
    demand,
    forecast,
    pricing,
    recommendations,
)
from tillhouse.session import override_sql_conf
from tillhouse.sources.tables import SourceTables

OUTCOMES_SQL = """
    SELECT customer_id, DATE '2024-07-01' - max(sale_date) FILTER (is_past) AS recency_days,
           bool_and(is_past) AS churned, coalesce(sum(total_amount) FILTER (is_past), 0) AS past_spend,
           coalesce(sum(total_amount) FILTER (NOT is_past), 0) AS actual_spend
    FROM (SELECT *, sale_date < '2024-07-01' AS is_past FROM sales_transactions)
    WHERE customer_id IS NOT NULL AND sale_date < '2024-10-01' GROUP BY 1 HAVING bool_or(is_past)
"""

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, [category, brand], sale_date < '2024-07-01'
    FROM sales_transactions JOIN product_master USING (product_id)
    WHERE quantity > 0 AND customer_id IS NOT NULL AND sale_date IS NOT NULL
"""


@pytest.fixture(scope="module")
def source(spark, medium_dir):
    return SourceTables(spark, medium_dir)


def assert_outcomes_match_sql(result, data_dir):
    columns = result.columns[:3]
    assert collect_sorted(result.select(columns)) == query_duckdb(
        data_dir, f"SELECT {', '.join(columns)} FROM ({OUTCOMES_SQL}) ORDER BY 1"
    )


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_prediction_beats_recency_and_constant_baselines(source):
    result = customer_outlook.churn_prediction(source.sales, THIRD_QUARTER)
    assert_outcomes_match_sql(result, source.data_dir)
    pdf = result.toPandas()
    assert pdf.churn_probability.between(0, 1).all()
    assert area_under_curve(pdf.churn_probability, pdf.churned) > area_under_curve(
        pdf.recency_days, pdf.churned
    )
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < 0.8 * pdf.churned.var(
        ddof=0
    )


def test_value_prediction_beats_past_spend_and_approximates_actual_total(source):
    result = customer_outlook.customer_value_prediction(source.sales, THIRD_QUARTER)
    assert_outcomes_match_sql(result, source.data_dir)
    pdf = result.toPandas().astype(float)
    correlations = pdf.rank().corr().actual_spend
    assert (pdf.predicted_spend >= 0).all()
    assert correlations.predicted_spend > correlations.past_spend
    assert pdf.predicted_spend.sum() == pytest.approx(pdf.actual_spend.sum(), rel=0.2)


def test_customer_models_learn_from_a_single_quarter(spark, large_dir):
    sales = SourceTables(spark, large_dir).sales.where(
        F.col("sale_date") >= date(2024, 4, 1)
    )
    churn = customer_outlook.churn_prediction(sales, THIRD_QUARTER).toPandas()
    auc_scores = [
        area_under_curve(scores, churn.churned)
        for scores in (churn.churn_probability, churn.recency_days)
    ]
    assert auc_scores[0] > auc_scores[1]
    assert ((churn.churn_probability - churn.churned) ** 2).mean() < churn.churned.var(
        ddof=0
    )

    customer_value = (
        customer_outlook.customer_value_prediction(sales, THIRD_QUARTER)
        .toPandas()
        .astype(float)
    )
    correlations = customer_value.rank().corr().actual_spend
    assert correlations.predicted_spend > correlations.past_spend
    assert customer_value.predicted_spend.sum() == pytest.approx(
        customer_value.actual_spend.sum(), rel=0.4
    )


def test_customer_predictions_do_not_leak_future_sales(source):
    with_future, without_future = (
        customer_outlook.predict_spend(sales, THIRD_QUARTER)
        .orderBy("customer_id")
        .toPandas()
        .predicted_spend
        for sales in (source.sales, source.sales.where(F.col("sale_date") < MID_YEAR))
    )
    assert list(with_future) == pytest.approx(list(without_future), rel=1e-6)


@pytest.mark.parametrize(
    "days", [["2024-06-30"], ["2023-01-01"], ["2023-01-01", "2024-06-01"]]
)
def test_customer_predictions_are_finite_with_minimal_history(source_of, days):
    sales = source_of(
        sales_transactions=[sale(1, on=sale_date) for sale_date in days]
    ).sales
    assert (
        0
        < customer_outlook.predict_churn(sales, THIRD_QUARTER).first().churn_probability
        < 1
    )
    assert (
        0
        <= customer_outlook.predict_spend(sales, THIRD_QUARTER).first().predicted_spend
        <= 10
    )


def test_clusters_have_lower_inertia_than_spend_quintiles(spark, medium_dir):
    pdf = (
        clusters.run_customer_clusters(spark, medium_dir)
        .orderBy("monetary", "customer_id")
        .toPandas()
    )
    features = np.log1p(pdf[clusters.RFM_FEATURES].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.cluster).mean()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_cluster == pdf.cluster).mean() >= 0.95
    assert compute_inertia(pdf.cluster) <= 0.85 * compute_inertia(
        np.arange(len(pdf)) * 5 // len(pdf)
    )


def test_customers_with_identical_features_share_a_cluster(source_of):
    sales = source_of(
        sales_transactions=[sale(1, customer=1), sale(2, customer=2)]
    ).sales
    assert collect_sorted(
        clusters.customer_clusters(sales, MID_YEAR).select("cluster")
    ) == [(0,), (0,)]


def test_forecast_beats_flat_baseline_without_data_leakage(source):
    pdf, history_only_pdf = (
        forecast.revenue_forecast(sales, source.stores, PEAK_QUARTER)
        .orderBy("region", "sale_date")
        .toPandas()
        for sales in (
            source.sales,
            source.sales.where(F.col("sale_date") < PEAK_QUARTER.first),
        )
    )
    query = """SELECT region, sale_date, sum(total_amount) FROM sales_transactions JOIN store_master USING (store_id)
               WHERE region IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL"""
    daily_revenue = {
        (region, day): amount
        for region, day, amount in query_duckdb(source.data_dir, query)
    }
    assert (
        len(pdf) == len({region for region, _ in daily_revenue}) * PEAK_QUARTER.length
    )
    for row in pdf.itertuples():
        september_revenue = sum(
            daily_revenue.get((row.region, date(2024, 9, day)), 0)
            for day in range(1, 31)
        )
        assert row.actual_revenue == daily_revenue.get((row.region, row.sale_date), 0)
        assert row.baseline_revenue == pytest.approx(float(september_revenue) / 30)

    actual = pdf.actual_revenue.astype(float)
    assert ((pdf.forecast_revenue - actual) ** 2).sum() <= 0.9 * (
        (pdf.baseline_revenue - actual) ** 2
    ).sum()
    assert list(pdf.forecast_revenue) == pytest.approx(
        list(history_only_pdf.forecast_revenue)
    )


@pytest.mark.parametrize(
    "freak_days", [[], ["2024-03-01"], ["2023-08-15", "2023-12-05", "2024-09-10"]]
)
def test_forecast_recovers_weekend_seasonal_and_holiday_effects(
    source_of, shop, freak_days
):
    def expected_revenue(day: date) -> int:
        return (
            0
            if (day.month, day.day) == (12, 25)
            else 100 * (1 + (day.weekday() == 5)) * (1 + (day.month >= 11))
        )

    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(639)]
    regular_rows = [
        sale(1, on=str(day), price=expected_revenue(day))
        for day in days
        if expected_revenue(day)
    ]
    sales = source_of(
        sales_transactions=regular_rows
        + [sale(2, on=outlier_date, price=50_000) for outlier_date in freak_days]
    ).sales
    rows = forecast.revenue_forecast(sales, shop.stores, PEAK_QUARTER).collect()
    predicted = {row.sale_date: row.forecast_revenue for row in rows}
    for day in (
        date(2024, 10, 9),
        date(2024, 10, 12),
        date(2024, 12, 4),
        date(2024, 12, 7),
        date(2024, 12, 25),
    ):
        assert predicted[day] == pytest.approx(expected_revenue(day), rel=0.05)


def date_range(start_date: str, end_date: str) -> list[date]:
    start = date.fromisoformat(start_date)
    return [
        start + timedelta(offset)
        for offset in range((date.fromisoformat(end_date) - start).days + 1)
    ]


def forecast_by_day(sales, stores) -> dict[str, float]:
    rows = forecast.revenue_forecast(sales, stores, PEAK_QUARTER).collect()
    return {str(row.sale_date): round(row.forecast_revenue, 6) for row in rows}


def test_forecast_treats_days_with_only_null_amounts_as_zero(source_of, shop):
    rows = [
        sale(1, on=str(day), price=100)
        for day in date_range("2023-01-01", "2024-09-30")
    ]
    amount = F.when(F.weekday("sale_date") != 6, F.col("total_amount"))
    sales = source_of(sales_transactions=rows).sales.withColumn("total_amount", amount)
    predicted = forecast_by_day(sales, shop.stores)
    assert (predicted["2024-10-05"], predicted["2024-10-06"]) == (100, 0)


def test_forecast_learns_full_seasonal_spike_from_all_years(source_of, shop):
    def simulate_revenue(day: date) -> int:
        return 1000 if day.year < 2023 and day.month == 12 and day.day <= 14 else 100

    rows = [
        sale(1, on=str(day), price=simulate_revenue(day))
        for day in date_range("2020-01-01", "2024-09-30")
    ]
    predicted = forecast_by_day(source_of(sales_transactions=rows).sales, shop.stores)
    assert (predicted["2024-11-07"], predicted["2024-12-07"]) == (100, 1000)


def load_purchases(data_dir: str):
    """Return each customer's products before mid-year, the holdout purchases, and each product's (category, brand)."""
    history = defaultdict(set)
    holdout = set()
    product_groups = {}
    for customer, product, product_group, is_past in query_duckdb(
        data_dir, PURCHASES_SQL
    ):
        product_groups[product] = tuple(product_group)
        if is_past:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    return history, holdout, product_groups


def test_recommendations_beat_popularity_baseline(source):
    history, holdout, _ = load_purchases(source.data_dir)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        (customer, product) in holdout
        for customer, purchased in history.items()
        for product in [
            product for product in popular_products if product not in purchased
        ][:10]
    )
    rows = recommendations.product_recommendations(
        source.sales, source.products, MID_YEAR
    ).collect()
    assert all(
        row.bought_later == ((row.customer_id, row.product_id) in holdout)
        for row in rows
    )
    assert sum(row.bought_later for row in rows) > baseline_hits


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_candidate_search_matches_exhaustive_scoring(request, spark, monkeypatch, data):
    source = SourceTables(spark, request.getfixturevalue(data))
    history, _, groups = load_purchases(source.data_dir)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    group_counts = Counter(groups[product] for product in buyer_counts.elements())
    prior = Fraction(recommendations.PRIOR_PRODUCTS) / buyer_counts.total()

    monkeypatch.setattr(recommendations, "_STRETCH", 7)
    recommended = defaultdict(list)
    for customer, position, product, _ in collect_sorted(
        recommendations.run_product_recommendations(spark, source.data_dir)
    ):
        recommended[customer].append(product)
        assert position == len(recommended[customer])
    for customer, purchased in history.items():
        affinity = Counter(groups[product] for product in purchased)
        scores = {
            product: (
                Fraction(affinity[groups[product]], group_counts[groups[product]])
                + prior
            )
            * buyer_counts[product]
            for product in buyer_counts.keys() - purchased
        }
        assert len(set(recommended[customer])) == len(recommended[customer])
        assert [scores[product] for product in recommended[customer]] == sorted(
            scores.values(), reverse=True
        )[:10]


def test_search_beyond_top_candidates_returns_same_recommendations(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "_SPARE", 900)
    expected = collect_sorted(
        recommendations.run_product_recommendations(spark, small_dir)
    )
    monkeypatch.setattr(recommendations, "_SPARE", 1)
    monkeypatch.setattr(recommendations, "_STRETCH", 7)
    assert (
        collect_sorted(recommendations.run_product_recommendations(spark, small_dir))
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_candidates_are_not_shuffled_as_individual_rows(
    spark, source_of, tmp_path, broadcast_limit
):
    num_customers = 200
    num_brands = 40
    products_per_brand = 20
    source = source_of(
        product_master=[
            (n, "name", "X", str(n // products_per_brand), None, None)
            for n in range(num_brands * products_per_brand)
        ],
        sales_transactions=[
            sale(
                1, customer, brand * products_per_brand + customer % products_per_brand
            )
            for customer in range(num_customers)
            for brand in range(num_brands)
        ],
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with override_sql_conf(spark, settings), capture_task_metrics(
        spark, tmp_path
    ) as metrics:
        assert (
            recommendations.recommend_products(source.sales, source.products).count()
            == num_customers * 10
        )
    assert metrics.shuffled_rows < num_customers * num_brands * 10


def test_brand_and_category_with_same_name_do_not_collide(source_of):
    product_groups = {1: ("X", None), 2: (None, "X"), 3: ("Y", "Y")}
    purchases = [(1, 1), (2, 2), (3, 3), (4, 3)]
    source = source_of(
        product_master=[
            (product, "name", *group, None, None)
            for product, group in product_groups.items()
        ],
        sales_transactions=[
            sale(1, customer, product) for customer, product in purchases
        ],
    )
    top_product = recommendations.recommend_products(
        source.sales, source.products, n=1
    ).where("customer_id = 1")
    assert top_product.first().product_id == 3


def test_uplift_detects_order_count_and_size_increases_despite_seasonality(
    source_of, shop
):
    def make_promotion_sales(
        month, promotion, order_multiplier=1, quantity=1, discount=0
    ):
        """Build two weeks of sales for two stores with the same baseline. In week two it doubles and store 1 runs the promotion."""
        rows = []
        for day in range(1, 8):
            before = f"2023-{month:02}-{day:02}"
            during = f"2023-{month:02}-{day + 7:02}"
            rows += [
                sale(1, store=1, on=before),
                sale(1, store=2, on=before),
                *[sale(1, store=2, on=during)] * 2,
            ] * 20
            rows += (
                [
                    sale(
                        1,
                        on=during,
                        quantity=quantity,
                        promotion=promotion,
                        discount=discount,
                    )
                ]
                * 40
                * order_multiplier
            )
        return rows

    rows = make_promotion_sales(
        1, 1, order_multiplier=3, discount=1
    ) + make_promotion_sales(3, 2, quantity=3, discount=1)
    rows += [
        *make_promotion_sales(5, 3, discount=3),
        *make_promotion_sales(7, 4),
        sale(1, on="2020-01-01", promotion=5, discount=1),
    ]
    rows.append(sale(1, on="2021-06-01", promotion=1))
    result = pricing.promotion_uplift(
        source_of(sales_transactions=rows).sales, shop.products, shop.stores
    )
    assert collect_sorted(
        result.select(
            "promotion_id", "orders", "compared_orders", "incremental_profit", "verdict"
        )
    ) == [
        (1, 841, 840, 840 * 3 - 280 * 4, "gain"),
        (2, 280, 280, 280 * 11 - 280 * 4, "gain"),
        (3, 280, 280, 280 * -3, "loss"),
        (4, 280, 280, 0, "unclear"),
        (5, 1, 0, None, None),
    ]
    no_uplift_row = result.where("promotion_id = 4").first()
    assert no_uplift_row.standard_error == pytest.approx(
        4 * math.sqrt(2 * (280 + 2**2 * 140))
    )


def test_reorder_plan_matches_safety_stock_and_eoq_formulas(source_of, shop):
    period = Period(date(2024, 1, 1), date(2024, 12, 31))
    days = [str(period.first + timedelta(offset)) for offset in range(period.length)]
    rows = [
        sale(1, store=store, on=day, quantity=units)
        for day in days
        for store, units in ((1, 3), (2, 1))
    ]
    rows += [
        sale(2, product=6, store=3, on="2024-02-01"),
        sale(3, product=99, on=days[-1]),
        sale(4, quantity=-5),
    ]
    sales = source_of(sales_transactions=rows).sales
    plan = (
        demand.inventory_reorder_plan(sales, shop.products, shop.stores, period)
        .orderBy("store_id")
        .collect()
    )
    assert [(row.store_id, row.product_id) for row in plan] == [(1, 1), (2, 1)]
    for row, units in zip(plan, (3, 1), strict=True):
        assert row.daily_demand == pytest.approx(units)
        assert row.safety_stock == pytest.approx(1.645 * units * math.sqrt(7), rel=1e-3)
        assert row.reorder_point == math.ceil(7 * units + row.safety_stock)
        assert row.order_quantity == math.ceil(
            math.sqrt(2 * 5 * 365 * units / (6 * 0.25))
        )
        assert row.order_value == 6 * row.order_quantity


def test_reorder_plan_handles_inactive_product_and_new_store(source_of, shop):
    def make_daily_sales(start_date, end_date, **overrides):
        return [
            sale(1, on=str(day), quantity=10, **overrides)
            for day in date_range(start_date, end_date)
        ]

    rows = make_daily_sales("2023-01-01", "2024-12-31") + make_daily_sales(
        "2023-01-01", "2024-01-31", product=2
    )
    sales = source_of(
        sales_transactions=rows + make_daily_sales("2024-12-01", "2024-12-31", store=2)
    ).sales
    period = Period(date(2023, 1, 1), date(2024, 12, 31))
    policy = demand.InventoryPolicy(max_cover_days=10)
    plan = demand.inventory_reorder_plan(
        sales, shop.products, shop.stores, period, policy
    )
    active, inactive, new_store = plan.orderBy("store_id", "product_id").collect()
    assert (
        inactive.reorder_point,
        inactive.order_quantity,
        inactive.limited_by_cover,
    ) == (0, 0, False)
    for row in (active, new_store):
        assert (row.daily_demand, row.season_factor) == pytest.approx((10, 1), rel=1e-3)
        assert row.reorder_point > 70 and row.limited_by_cover


def test_season_factor_is_weighted_by_available_history(source_of):
    def compute_season_factor(start_date):
        days = date_range(start_date, "2024-12-30")
        rows = [
            sale(
                1,
                on=str(day),
                quantity=1 + (date(2024, 1, 2) <= day < date(2024, 2, 1)),
            )
            for day in days
        ]
        sales = source_of(sales_transactions=rows).sales
        return (
            demand.forecast_store_demand(sales, Period(days[0], days[-1]))
            .first()
            .season_factor
        )

    factors = [
        compute_season_factor(start_date)
        for start_date in ("2024-01-10", "2023-12-12", "2023-01-01")
    ]
    assert factors == pytest.approx([1, 1.5, 2], rel=1e-3)


def test_reorder_plan_forecasts_peak_demand_and_meets_service_level(source):
    history = Period(date(2023, 1, 1), date(2024, 10, 31))
    plan = demand.inventory_reorder_plan(
        source.sales, source.products, source.stores, history
    ).collect()
    weekly_demand = query_duckdb(
        source.data_dir,
        """SELECT store_id, product_id, sum(quantity) FROM sales_transactions
           WHERE quantity > 0 AND sale_date BETWEEN '2024-11-01' AND '2024-11-28'
           GROUP BY store_id, product_id, (day(sale_date) - 1) // 7""",
    )
    assert 28 * sum(row.daily_demand for row in plan) == pytest.approx(
        sum(week[2] for week in weekly_demand), rel=0.2
    )

    top_demand_rows = sorted(plan, key=lambda row: -row.daily_demand)[:120]
    reorder_points = {
        (row.store_id, row.product_id): row.reorder_point for row in top_demand_rows
    }
    stockouts = sum(
        units > reorder_points.get((store, product), units)
        for store, product, units in weekly_demand
    )
    assert len(reorder_points) > 100
    assert stockouts <= 0.05 * 4 * len(reorder_points)
