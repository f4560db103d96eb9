"""Source table schemas and readers. Each table is a Parquet file or directory under one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SALE_COLUMNS_DDL = (
    "customer_id bigint, product_id bigint, store_id bigint, sale_date date, quantity int, "
    "unit_price decimal(10,2), total_amount decimal(12,2)"
)
_CUSTOMER_COLUMNS_DDL = (
    "first_name string, last_name string, email string, city string, signup_date date"
)

SOURCE_SCHEMAS = {
    "sales_transactions": (
        f"transaction_id bigint, {_SALE_COLUMNS_DDL}, discount_amount decimal(10,2), promotion_id bigint, "
        "created_at timestamp_ntz"
    ),
    "customer_master": f"customer_id bigint, {_CUSTOMER_COLUMNS_DDL}",
    "product_master": (
        "product_id bigint, product_name string, category string, brand string, "
        "unit_cost decimal(10,2), unit_price decimal(10,2)"
    ),
    "store_master": "store_id bigint, store_name string, city string, region string, manager_name string",
    "region_targets": "region string, target_month date, monthly_target bigint",
    "customer_updates": (
        f"update_id bigint, customer_id bigint, changed_at timestamp_ntz, is_deleted boolean, {_CUSTOMER_COLUMNS_DDL}"
    ),
    "cost_updates": "update_id bigint, product_id bigint, effective_date date, unit_cost decimal(10,2)",
    "sales_corrections": (
        f"correction_id bigint, transaction_id bigint, corrected_at timestamp_ntz, is_void boolean, {_SALE_COLUMNS_DDL}"
    ),
    "csv_lines": "line_id bigint, feed string, file_name string, line_text string",
}


def read_source(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the source table's schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path)


@dataclass(frozen=True)
class SourceTables:
    """Reads ``<data_dir>/<table>.parquet`` with the table's declared schema."""

    spark: SparkSession
    data_dir: str

    def read(self, table: str) -> DataFrame:
        return read_source(self.spark, table, f"{self.data_dir}/{table}.parquet")

    @property
    def sales(self) -> DataFrame:
        return self.read("sales_transactions")

    @property
    def customers(self) -> DataFrame:
        return self.read("customer_master")

    @property
    def products(self) -> DataFrame:
        return self.read("product_master")

    @property
    def stores(self) -> DataFrame:
        return self.read("store_master")

    @property
    def targets(self) -> DataFrame:
        return self.read("region_targets")

    @property
    def customer_updates(self) -> DataFrame:
        return self.read("customer_updates")

    @property
    def cost_updates(self) -> DataFrame:
        return self.read("cost_updates")

    @property
    def corrections(self) -> DataFrame:
        return self.read("sales_corrections")

    @property
    def csv_lines(self) -> DataFrame:
        """An archived delivery of CSV files, one row per line."""
        return self.read("csv_lines")
