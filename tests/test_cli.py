import uuid

import pytest

from tests.comparison import format_rows, collect_sorted
from tests.shop import sale
from tillhouse.cli import main
from tillhouse.plans.star_schema import import_sources, store_table
from tillhouse.schema import SALES_FEED
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.warehouse import Warehouse


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "total_revenue: Total revenue of all sales."
        in capsys.readouterr().out.splitlines()
    )


def test_run_writes_job_output(spark, shop, tmp_path):
    assert (
        main(
            [
                "run",
                "total_revenue",
                shop.data_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert format_rows(spark.read.parquet(str(tmp_path / "result"))) == ["325.01"]


def test_run_rejects_unknown_job(shop):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", shop.data_dir])


def test_csv_sales_and_targets_propagate_to_reports_and_stream(
    spark, warehouse, shop, tmp_path
):
    database = warehouse.database
    output = Warehouse.scratch(spark)
    targets_path = tmp_path / "targets.csv"
    (tmp_path / "sales.csv").write_text(
        f"{SALES_FEED.header}\n20,1,1,1,2024-06-03,4,10,40\n"
    )
    targets_path.write_text(
        "region,target_month,monthly_target\nNorth,2024-06-01,50\nNorth,2023-01-01,100\n"
    )
    shop.sales.write.parquet(str(tmp_path / "landing"))
    for command in (
        ["import", database, shop.data_dir],
        ["append-csv", database, "june", str(tmp_path), "--strict"],
        ["compact", database, "--min-deliveries", "1"],
        ["load-targets", database, str(targets_path)],
        ["publish-reports", database, output.database, "--target-month", "2024-06-15"],
        [
            "stream",
            database,
            "targets",
            str(tmp_path / "landing"),
            str(tmp_path / "checkpoint"),
        ],
    ):
        assert main(command) == 0
    assert "2024-06-01 40.00" in format_rows(output.read("monthly_revenue"))
    assert format_rows(output.read("target_vs_actual")) == [
        "North 50 40.00 -10.00 80.00"
    ]
    assert "North 2023-01-01 100 120.00 0.00 2023-01-31" in format_rows(
        warehouse.read("target_progress")
    )

    targets_path.write_text(
        "region,target_month,monthly_target\nNorth,2024-06-01,50\nNorth,2024-06-01,60\n"
    )
    assert main(["load-targets", database, str(targets_path)]) == 1


def test_audit_reports_constraint_violations(warehouse, shop, capsys):
    import_sources(shop, warehouse)
    assert main(["audit", warehouse.database]) == 0
    violations = [
        line
        for line in capsys.readouterr().out.replace(" ", "").splitlines()[3:]
        if "|" in line
    ]
    assert violations == [
        "|sales_fact|primary_key|transaction_id|2|",
        "|sales_fact|foreign_key|product_id|1|",
    ]


def test_exports_fact_table_to_jdbc_and_csv(spark, warehouse, shop, tmp_path):
    import_sources(shop, warehouse)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    fact_df = warehouse.read("sales_fact")
    assert (
        main(["export-jdbc", warehouse.database, "sales_fact", url, "transaction_id"])
        == 0
    )
    assert main(["export-csv", warehouse.database, "sales_fact", str(tmp_path)]) == 0
    jdbc_df = spark.read.jdbc(
        url, "sales_fact", properties={"preferTimestampNTZ": "true"}
    )
    assert (
        collect_sorted(jdbc_df)
        == collect_sorted(read_csv(spark, str(tmp_path), fact_df.schema))
        == collect_sorted(fact_df)
    )
