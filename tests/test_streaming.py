"""Streaming recovery tests: each query fails after writing a micro-batch but before Spark commits it, then restarts."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from tests.comparison import format_rows, get_executed_plan, collect_sorted
from tests.interruption import inject_failure
from tests.shop import sale
from tillhouse.plans import compaction
from tillhouse.schema import PROMO_SALES_FEED, SALES_FEED
from tillhouse.session import override_sql_conf
from tillhouse.streaming import customers, ingest, revenue
from tillhouse.streaming.runner import read_sales_stream


def catch_up_with_restart(job, checkpoint_dir) -> None:
    sink = SimpleNamespace(store=job.store_batch)
    with inject_failure(sink, "store", after=True):
        replace(job, store_batch=sink.store).catch_up(str(checkpoint_dir))
    job.catch_up(str(checkpoint_dir))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def sales(spark, landing):
    return read_sales_stream(spark, str(landing))


@pytest.fixture
def feed(source_of, landing, tmp_path):
    def land_and_process(job, *rows):
        source_of(sales_transactions=rows).sales.write.mode("append").parquet(
            str(landing)
        )
        catch_up_with_restart(job, tmp_path / "checkpoint")

    return land_and_process


def test_fact_ingest_writes_each_sale_exactly_once(sales, feed, shop, warehouse):
    job = ingest.stream_fact_ingest(sales, shop.products, warehouse)
    feed(job, sale(1, on="2024-05-05"), sale(1, on="2024-05-05"))
    feed(job, sale(2, product=99, on="2021-01-01"), sale(3, on=None))
    assert sorted(
        format_rows(
            warehouse.read("sales_fact"), "transaction_id", "sale_month", "profit"
        )
    ) == [
        *["1 2024-05-01 4.00", "1 2024-05-01 4.00"],
        *["2 2021-01-01 -", "3 - 4.00"],
    ]


def test_streams_sharing_a_fact_table_do_not_overwrite_each_other(
    sales, feed, shop, warehouse, tmp_path
):
    job = ingest.stream_fact_ingest(sales, shop.products, warehouse)
    feed(job, sale(1))
    job.catch_up(str(tmp_path / "another checkpoint"))
    assert warehouse.read("sales_fact").count() == 2


def test_deduplicates_across_restarts(sales, feed, warehouse):
    job = ingest.stream_dedup_sales(sales, warehouse)
    feed(job, sale(1), sale(1), sale(2, customer=None, on=None))
    feed(
        job,
        sale(1, arrived="2026-01-01"),
        sale(1, quantity=2),
        sale(2, customer=None, on=None),
    )
    stored = warehouse.read(ingest.DISTINCT_SALES)
    assert sorted(format_rows(stored, "transaction_id", "quantity")) == [
        "1 1",
        "1 2",
        "2 1",
    ]


def test_duplicate_lookup_uses_predicate_pushdown(spark, sales, feed, warehouse):
    feed(
        ingest.stream_dedup_sales(sales, warehouse),
        sale(7),
        sale(9, on="2023-01-06"),
        sale(20, on="2023-02-01"),
    )
    stored = warehouse.read(ingest.DISTINCT_SALES)
    with override_sql_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            ingest._filter_duplicate_candidates(
                stored, stored.filter("transaction_id < 10")
            )
        )
    assert (
        "LessThanOrEqual(sale_date,2023-01-06)" in plan
        and "GreaterThanOrEqual(transaction_id,7)" in plan
    )
    assert "= 2023-01-01" in plan.partition("PartitionFilters")[2]


def test_batch_compaction_does_not_drop_or_duplicate_rows(
    sales, feed, shop, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "BATCHES_PER_MERGE", 2)
    job = ingest.stream_fact_ingest(sales, shop.products, warehouse)
    for i in range(5):
        feed(job, sale(i))
    assert collect_sorted(warehouse.read("sales_fact").select("transaction_id")) == [
        (i,) for i in range(5)
    ]
    assert sorted(
        delivery[-2:] for _, delivery in warehouse.partitions("sales_fact")
    ) == ["-0", "-4"]
    compaction.compact_fact(warehouse, min_deliveries=1)
    assert format_rows(
        warehouse.read("sales_fact").filter("delivery != 'compacted'"), "transaction_id"
    ) == ["4"]


def test_csv_ingest_loads_each_file_exactly_once(landing, warehouse, tmp_path):
    # Intentionally invalid input: the second record is malformed, and the last file has swapped columns.
    job = ingest.stream_csv_ingest(str(landing), warehouse)
    (landing / "sales_1.csv").write_text(
        f"{SALES_FEED.header}\n1,1,1,1,2023-01-05,3,10,99\n2,1,1\n"
    )
    catch_up_with_restart(job, tmp_path / "checkpoint")
    (landing / "promo_sales_1.csv").write_text(
        f"{PROMO_SALES_FEED.header}\n3,1,1,1,2023-01-05,1,5,5,1,7\n"
    )
    swapped_header = SALES_FEED.header.replace(
        "customer_id,product_id", "product_id,customer_id"
    )
    (landing / "sales_2.csv").write_text(
        f"{swapped_header}\n4,1,2,1,2023-01-05,1,5,5\n"
    )
    catch_up_with_restart(job, tmp_path / "checkpoint")

    accepted = warehouse.read(ingest.ACCEPTED_SALES)
    assert sorted(
        format_rows(accepted, "transaction_id", "total_amount", "promotion_id")
    ) == ["1 30.00 -", "3 5.00 7"]
    assert sorted(
        format_rows(
            warehouse.read(ingest.QUARANTINED_SALES), "file_name", "line_text", "reason"
        )
    ) == [
        "sales_1.csv 2,1,1 malformed",
        "sales_2.csv 4,1,2,1,2023-01-05,1,5,5 wrong_header",
        f"sales_2.csv {swapped_header} wrong_header",
    ]
    file_log = format_rows(
        warehouse.read(ingest.FILE_LOG), "file_name", "accepted", "quarantined"
    )
    assert sorted(file_log) == [
        "promo_sales_1.csv 1 0",
        "sales_1.csv 1 1",
        "sales_2.csv 0 2",
    ]


def test_late_sale_restates_daily_revenue(sales, feed, shop, warehouse):
    job = revenue.stream_daily_region_revenue(sales, shop.stores, warehouse)
    feed(job, sale(1))
    assert format_rows(warehouse.read(revenue.DAILY_REGION_REVENUE)) == [
        "2023-01-05 North 1 10.00 0 0.00"
    ]
    feed(job, sale(2, price=5, arrived="2024-12-31"))
    assert format_rows(warehouse.read(revenue.DAILY_REGION_REVENUE)) == [
        "2023-01-05 North 2 15.00 1 5.00"
    ]


def test_returns_do_not_reset_target_reached_date(
    sales, feed, shop, source_of, warehouse
):
    targets = source_of(region_targets=[("North", date(2023, 1, 1), 20)]).targets
    job = revenue.stream_target_progress(sales, shop.stores, targets, warehouse)
    feed(job, sale(1, on="2023-01-10"), sale(2, on="2023-01-20", quantity=-1))
    assert format_rows(warehouse.read(revenue.TARGET_PROGRESS)) == [
        "North 2023-01-01 20 0.00 20.00 -"
    ]
    feed(job, sale(3, on="2023-01-02"))
    assert format_rows(warehouse.read(revenue.TARGET_PROGRESS)) == [
        "North 2023-01-01 20 10.00 10.00 2023-01-10"
    ]


def test_top_product_returns_promote_product_from_outside_top_n(
    sales, feed, shop, warehouse
):
    job = revenue.stream_top_products(sales, shop.products, warehouse, n=1)
    feed(
        job,
        sale(1, product=1, quantity=3),
        sale(2, product=2, quantity=2),
        sale(3, on="2023-02-01"),
    )
    feed(job, sale(5, product=5))
    feed(job, sale(4, product=1, quantity=-2))
    ranking = format_rows(
        warehouse.read(revenue.TOP_PRODUCTS), "sale_month", "product_id", "revenue"
    )
    assert sorted(ranking) == [
        "2023-01-01 2 20.00",
        "2023-01-01 5 10.00",
        "2023-02-01 1 10.00",
    ]


def test_profile_upsert_preserves_unaffected_customers(sales, feed, warehouse):
    job = customers.stream_customer_metrics(sales, warehouse)
    feed(job, sale(1, customer=1), sale(2, customer=2))
    feed(job, sale(3, customer=1, on="2022-12-31"), sale(4, customer=3, on=None))
    assert sorted(
        format_rows(customers.read_customer_metrics(warehouse, date(2023, 1, 6)))
    ) == [
        "1 2 2022-12-31 2023-01-05 1 20.00",
        "2 1 2023-01-05 2023-01-05 1 10.00",
        "3 1 - - - 10.00",
    ]


def test_late_sale_merges_two_sessions(sales, feed, warehouse):
    def get_sessions():
        return sorted(
            format_rows(
                customers.customer_spells(warehouse, date(2023, 9, 29)).drop(
                    "customer_id"
                )
            )
        )

    job = customers.stream_customer_sessions(sales, warehouse)
    feed(
        job,
        sale(1, on="2023-01-01"),
        sale(2, on="2023-04-01"),
        sale(3, on="2023-07-01"),
    )
    assert get_sessions() == [
        "2023-01-01 2023-04-01 2 20.00 True",
        "2023-07-01 2023-07-01 1 10.00 False",
    ]
    feed(job, sale(4, on="2023-04-02"))
    assert get_sessions() == ["2023-01-01 2023-07-01 4 40.00 False"]


@pytest.mark.parametrize(
    "table", ["customer_profiles", "customer_spells", "monthly_product_revenue"]
)
def test_batch_writes_only_changed_rows_until_compaction(
    sales, feed, shop, warehouse, monkeypatch, table
):
    monkeypatch.setattr(compaction, "BATCHES_PER_MERGE", 2)
    job = {
        "customer_profiles": customers.stream_customer_metrics(sales, warehouse),
        "customer_spells": customers.stream_customer_sessions(sales, warehouse),
        "monthly_product_revenue": revenue.stream_top_products(
            sales, shop.products, warehouse
        ),
    }[table]
    feed(job, *[sale(i, customer=i, product=i) for i in range(50)])
    initial_files = set(warehouse.read(table).inputFiles())
    feed(job, sale(50))
    assert initial_files < set(warehouse.read(table).inputFiles())
    assert collect_sorted(warehouse.read(table).groupBy("batch_id").count()) == [
        (0, 50),
        (1, 1),
    ]
    feed(job, sale(51))
    assert collect_sorted(warehouse.read(table).groupBy("batch_id").count()) == [
        (0, 49),
        (1, 1),
        (2, 1),
    ]
