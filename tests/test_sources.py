"""Tests for file, catalog table and database I/O. Corrupt records and credentials are synthetic."""

import csv
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_TEXTS
from tests.comparison import format_rows, get_executed_plan, collect_sorted
from tillhouse.functions.dates import Period
from tillhouse.sources.csv_files import csv_sink, read_csv
from tillhouse.sources.layout import (
    LOOKUP_KEYS,
    clustered_fact_write,
    filter_sales_by_period,
)
from tillhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_temporarily,
    get_checkpoint_dir,
)
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse

TEXTS = [*EDGE_CASE_TEXTS, "\0", "a\0b", "\ufeffmark", "\r", "\n", "\r\n", "\\N", "  "]


@pytest.fixture
def texts(spark):
    rows = [(text, i, text) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "first string, number bigint, last string")


def test_csv_export_preserves_text_and_overwrites_previous_export(
    spark, texts, tmp_path
):
    csv_sink(spark.range(5), str(tmp_path))
    csv_sink(texts, str(tmp_path))
    actual_rows = (
        read_csv(spark, str(tmp_path), texts.schema).orderBy("number").collect()
    )
    assert actual_rows == [
        (text or None, i, text or None) for i, text in enumerate(TEXTS)
    ]

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert {int(record["number"]): record["last"] for record in records} == {
        i: text or "" for i, text in enumerate(TEXTS)
    }


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("id,price,name\n1,2.5,NA\n")
    df = read_csv(spark, str(tmp_path))
    assert (df.dtypes, df.collect()) == (
        [("id", "int"), ("price", "double"), ("name", "string")],
        [(1, 2.5, "NA")],
    )


@pytest.mark.parametrize("key", LOOKUP_KEYS)
def test_clustered_files_are_sorted_and_complete(
    spark, shop, awkward_dir, tmp_path, key
):
    sales = SourceTables(spark, awkward_dir).sales
    clustered_fact_write(shop.sales, str(tmp_path))
    stored = clustered_fact_write(sales, str(tmp_path), key)
    assert collect_sorted(stored.drop("sale_month")) == collect_sorted(sales)
    for path in tmp_path.glob("sale_month=*/*.parquet"):
        values = pq.ParquetFile(path).read([key])[key].to_pylist()
        assert values == sorted(values, key=lambda value: (value is None, value))


def test_date_range_filter_prunes_month_partitions(shop, tmp_path):
    stored = clustered_fact_write(shop.sales, str(tmp_path))
    for path in tmp_path.glob("sale_month=*/*.parquet"):
        if path.parent.name != "sale_month=2023-02-01":
            path.write_text("unreadable")
    filtered_df = filter_sales_by_period(
        stored, Period(date(2023, 2, 5), date(2023, 2, 20))
    )
    assert sorted(format_rows(filtered_df, "transaction_id")) == ["6", "7"]
    assert "GreaterThanOrEqual(sale_date" in get_executed_plan(filtered_df)


def test_large_csv_without_string_columns_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("\n".join(["id", *map(str, range(5000))]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    rows = (
        read_csv(session, str(tmp_path), "id int")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        sorted(row.id for row in rows) == list(range(5000))
        and len({row.task for row in rows}) > 5
    )


def test_replace_overwrites_table_schema(warehouse, shop, texts):
    warehouse.replace("things", shop.stores)
    assert collect_sorted(warehouse.replace("things", texts)) == collect_sorted(texts)
    assert (
        warehouse.spark.table(f"{warehouse.database}.things").columns == texts.columns
    )


def test_failed_write_does_not_affect_table_or_existing_readers(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(
            "numbers",
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "disk on fire").isNull()
            ),
        )
    assert warehouse.read("numbers").count() == 3
    assert warehouse.replace("numbers", snapshot_df.union(snapshot_df)).count() == 6
    assert snapshot_df.count() == 3


def test_partitions_are_replaced_added_dropped_or_preserved(spark, warehouse):
    def create_df(*rows):
        return spark.createDataFrame(rows, "value int, part string")

    warehouse.replace(
        "parts",
        create_df((1, "kept"), (2, "it's 100% a/b"), (3, None), (4, "emptied")),
        ["part"],
    )
    unchanged_files = [
        path for path in warehouse.read("parts").inputFiles() if "kept" in path
    ]
    changes = create_df((5, "it's 100% a/b"), (6, None), (7, "new"))
    warehouse.replace_partitions("parts", changes, ["part"], scope=[("emptied",)])
    assert collect_sorted(warehouse.read("parts")) == [
        (1, "kept"),
        *collect_sorted(changes),
    ]
    assert set(unchanged_files) < set(warehouse.read("parts").inputFiles())
    warehouse.replace_partitions("parts", changes.limit(0), ["part"], scope=[(None,)])
    assert collect_sorted(warehouse.read("parts").select("value")) == [(1,), (5,), (7,)]


def test_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    location = str(tmp_path / "with space")
    previous_run = Warehouse(spark, f"db_{uuid.uuid4().hex}", location)
    previous_run.replace("numbers", spark.range(1))
    previous_run_dirs = previous_run.live_folders("numbers")
    current_run = Warehouse(spark, previous_run.database)
    for row_count in range(2, 6):
        assert (
            current_run.replace("numbers", spark.range(row_count)).count() == row_count
        )
    superseded_dirs = current_run.superseded_folders("numbers")
    assert len(superseded_dirs) == 2
    assert Path(previous_run_dirs[0]).name in [
        Path(path).name for path in superseded_dirs
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    assert all(
        urlparse(path).path.startswith(checkpoint_dir)
        for path in materialize(spark.range(3)).inputFiles()
    )
    with materialize_temporarily(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists()


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert checkpointer.store(first_df.union(first_df)).count() == 6
    assert not file.parent.exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
