"""Apply change feeds to the warehouse: sales corrections, customer updates and cost updates.

Changes may arrive duplicated, out of order or across several batches. The latest change per key,
including deletes, is therefore kept in a separate table so that a stale change never takes effect.
Jobs persist pending changes before applying them, so the next run can complete an interrupted one.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LOADED_AT, TRADING_PERIOD
from tillhouse.etl.measures import profit_enrich
from tillhouse.functions.dates import sale_month
from tillhouse.functions.money import line_profit, total
from tillhouse.operators.groups import latest_per_key
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.star_schema import (
    CORRECTIONS,
    COST_HISTORY,
    FACT_PARTITIONS,
    LATEST_CORRECTIONS,
    LATEST_CUSTOMER_UPDATES,
    PENDING_CORRECTIONS,
    conform_to_schema,
    prepare_fact_rows,
    store_table,
)
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    LOAD_TIME,
    SALE_COLUMNS,
    SALES_FACT,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.tranches import split_into_batches
from tillhouse.sources.warehouse import Warehouse, filter_by_partitions, get_partitions

_CORRECTION_ORDER = ["corrected_at", "correction_id"]


def _upsert_latest_changes(
    warehouse: Warehouse,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert the changes into ``table``, keeping the latest per key, and return the updated table."""
    if warehouse.exists(table):
        changes = changes.unionByName(warehouse.read(table))
    return warehouse.replace(table, latest_per_key(changes, keys, order))


def _get_unapplied_corrections(
    warehouse: Warehouse, corrections: DataFrame
) -> DataFrame:
    """Return each transaction's latest incoming or pending correction, if it is newer than the last one applied."""
    key = SALES_FACT.key
    version = F.struct(*_CORRECTION_ORDER)
    if warehouse.exists(PENDING_CORRECTIONS):
        corrections = corrections.unionByName(warehouse.read(PENDING_CORRECTIONS))
    latest = latest_per_key(corrections, [key], _CORRECTION_ORDER)
    if not warehouse.exists(LATEST_CORRECTIONS):
        return latest
    joined = latest.join(
        warehouse.read(LATEST_CORRECTIONS).select(key, version.alias("applied")),
        key,
        "left",
    )
    return joined.filter(
        F.col("applied").isNull() | (version > F.col("applied"))
    ).select(*latest.columns)


def _apply_corrections(
    warehouse: Warehouse, corrections: DataFrame, products: DataFrame | None
) -> None:
    key = SALES_FACT.key
    fact = warehouse.read(SALES_FACT.name)
    corrected = corrections.filter(~F.col("is_void")).withColumnRenamed(
        "corrected_at", LOAD_TIME.name
    )
    insert_partitions = get_partitions(
        corrected.select(sale_month(), F.lit(CORRECTIONS).alias("delivery")),
        FACT_PARTITIONS,
    )
    affected_partitions = insert_partitions | get_partitions(
        join_dimension(fact, corrections.select(key), key, "left_semi"), FACT_PARTITIONS
    )
    unchanged = join_dimension(
        filter_by_partitions(fact, FACT_PARTITIONS, affected_partitions),
        corrections.select(key),
        key,
        "left_anti",
    )
    inserts = prepare_fact_rows(
        corrected if products is None else profit_enrich(corrected, products),
        CORRECTIONS,
    )
    merged = unchanged.hint("rebalance", *FACT_PARTITIONS).unionByName(inserts)
    warehouse.replace_partitions(
        SALES_FACT.name, merged, FACT_PARTITIONS, affected_partitions
    )


def merge_sales_corrections(
    warehouse: Warehouse, corrections: DataFrame, products: DataFrame | None = None
) -> None:
    """Merge each transaction's latest correction into the fact table, breaking ties by highest id.

    All of the transaction's rows are deleted. Unless the correction is a void, one row with its values
    is inserted under its own sale month and the ``corrections`` delivery. That row has no discount or
    promotion, since corrections carry neither, and has a profit if ``products`` is given.
    Corrections applied or superseded in earlier runs are skipped. Only partitions with deletes or
    inserts are rewritten, and finding them reads only the fact table's ids.
    """
    pending = warehouse.replace(
        PENDING_CORRECTIONS, _get_unapplied_corrections(warehouse, corrections)
    )
    if not pending.isEmpty():
        _apply_corrections(warehouse, pending, products)
        _upsert_latest_changes(
            warehouse, LATEST_CORRECTIONS, pending, [SALES_FACT.key], _CORRECTION_ORDER
        )
    warehouse.drop(PENDING_CORRECTIONS)


def upsert_customers(
    warehouse: Warehouse, updates: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Apply each customer's latest update to ``dim_customer``, breaking ties by highest id.

    An update inserts, replaces or deletes the whole record. The dimension is replaced atomically,
    so readers never see a partial run. Existing customers keep their original load timestamp.
    """
    key = DIM_CUSTOMER.key
    latest = _upsert_latest_changes(
        warehouse, LATEST_CUSTOMER_UPDATES, updates, [key], ["changed_at", "update_id"]
    )
    existing = warehouse.read(DIM_CUSTOMER.name)
    first_load_times = existing.groupBy(key).agg(
        F.min(LOAD_TIME.name).alias("first_loaded")
    )
    upserts = (
        conform_to_schema(latest.filter(~F.col("is_deleted")), DIM_CUSTOMER, loaded_at)
        .join(first_load_times, key, "left")
        .withColumn(LOAD_TIME.name, F.coalesce("first_loaded", LOAD_TIME.name))
        .drop("first_loaded")
    )
    store_table(
        warehouse,
        DIM_CUSTOMER,
        existing.join(latest, key, "left_anti").unionByName(upserts),
    )


def read_current_customers(warehouse: Warehouse) -> DataFrame:
    """Read the current customers with ``changed_at``, the timestamp of their latest update, if any."""
    changes = warehouse.read(LATEST_CUSTOMER_UPDATES).select(
        DIM_CUSTOMER.key, "changed_at"
    )
    return (
        warehouse.read(DIM_CUSTOMER.name)
        .drop(LOAD_TIME.name)
        .join(changes, DIM_CUSTOMER.key, "left")
    )


def _upsert_and_get_costs(
    warehouse: Warehouse, cost_updates: DataFrame, as_of: date
) -> DataFrame:
    """Upsert the cost history and return ``old_cost`` and ``new_cost`` per known product with an update in effect."""
    key = DIM_PRODUCT.key
    valid_updates = cost_updates.filter(F.col("unit_cost").isNotNull())
    history = _upsert_latest_changes(
        warehouse, COST_HISTORY, valid_updates, [key, "effective_date"], ["update_id"]
    )
    effective_costs = latest_per_key(
        history.filter(F.col("effective_date") <= as_of), [key], ["effective_date"]
    )
    old_costs = (
        warehouse.read(DIM_PRODUCT.name)
        .groupBy(key)
        .agg(F.max("unit_cost").alias("old_cost"))
    )
    return materialize(
        old_costs.join(
            effective_costs.select(key, F.col("unit_cost").alias("new_cost")), key
        )
    )


def _rewrite_profit(warehouse: Warehouse, costs: DataFrame) -> DataFrame:
    """Rewrite the fact partitions in which a sale's profit is inconsistent with its product's ``new_cost``.

    Returns ``sale_rows``, ``old_profit`` and ``new_profit`` per product, from the same scan that finds those partitions.
    """
    key = DIM_PRODUCT.key
    fact = warehouse.read(SALES_FACT.name)
    expected_profit = F.when(F.col("new_cost").isNull(), F.col("profit")).otherwise(
        line_profit("new_cost")
    )
    profit_stats = materialize(
        join_dimension(fact, costs, key, "inner")
        .groupingSets([[key], FACT_PARTITIONS], key, *FACT_PARTITIONS)
        .agg(
            F.count("*").alias("sale_rows"),
            total(line_profit("old_cost")).alias("old_profit"),
            total(expected_profit).alias("new_profit"),
            F.bool_and(F.col("profit").eqNullSafe(expected_profit)).alias("agrees"),
        )
    )
    per_product = profit_stats.filter(F.col(key).isNotNull())
    per_partition = profit_stats.filter(F.col(key).isNull())
    stale_partitions = get_partitions(
        per_partition.filter(~F.col("agrees")), FACT_PARTITIONS
    )
    rows_to_rewrite = filter_by_partitions(fact, FACT_PARTITIONS, stale_partitions)
    restated = (
        join_dimension(rows_to_rewrite, costs, key)
        .withColumn("profit", expected_profit)
        .select(*fact.columns)
    )
    warehouse.replace_partitions(
        SALES_FACT.name, restated.hint("rebalance", *FACT_PARTITIONS), FACT_PARTITIONS
    )
    return per_product.select(key, "sale_rows", "old_profit", "new_profit")


def restate_profit(
    warehouse: Warehouse, cost_updates: DataFrame, as_of: date
) -> DataFrame:
    """Update ``dim_product`` to the costs effective on ``as_of`` and recompute the fact table's profit to match.

    Updates with a null cost or an unknown product have no effect; future-dated ones are kept for a
    later run. For each product whose cost changed, returns its sales count and its profit at the old
    and new cost. The dimension is written last, so a retry after an interruption detects the same
    changes and skips the partitions already rewritten.
    """
    key = DIM_PRODUCT.key
    costs = _upsert_and_get_costs(warehouse, cost_updates, as_of)
    changed_costs = costs.filter(~F.col("old_cost").eqNullSafe(F.col("new_cost")))
    report = changed_costs.join(_rewrite_profit(warehouse, costs), key, "left").fillna(
        {"sale_rows": 0}
    )

    products = warehouse.read(DIM_PRODUCT.name).join(costs, key, "left")
    store_table(
        warehouse,
        DIM_PRODUCT,
        products.withColumn("unit_cost", F.coalesce("new_cost", "unit_cost")),
    )
    return report


def run_merge_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales into a new warehouse, merge the corrections, and return the full fact table."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_table(warehouse, SALES_FACT, source.sales)
    merge_sales_corrections(warehouse, source.corrections)
    is_corrected = F.col("delivery") == CORRECTIONS
    return warehouse.read(SALES_FACT.name).select(
        *SALE_COLUMNS, is_corrected.alias("corrected")
    )


def run_upsert_customers(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Load the customers into a new warehouse, apply their updates in arrival order, and return the result."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_table(warehouse, DIM_CUSTOMER, source.customers, LOADED_AT)
    for updates in split_into_batches(source.customer_updates, "update_id", runs):
        upsert_customers(warehouse, updates, LOADED_AT)
    return read_current_customers(warehouse)


def run_restate_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products and sales into a new warehouse and restate profit as of the end of the trading period."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_table(warehouse, DIM_PRODUCT, source.products, LOADED_AT)
    store_table(warehouse, SALES_FACT, profit_enrich(source.sales, source.products))
    return restate_profit(warehouse, source.cost_updates, TRADING_PERIOD.last)
