"""Load an additional source, such as an acquired chain, whose ids are unrelated to the warehouse's keys.

Its rows get surrogate keys, and the ``key_map`` table maps each source id to its surrogate key.
A run atomically stages all its keyed rows before modifying any other table. The next run completes
an interrupted one from the staged rows, so keys are never reused or changed.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LOADED_AT
from tillhouse.etl.keys import next_key, add_surrogate_keys
from tillhouse.etl.measures import line_total
from tillhouse.operators.groups import union_by_name
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.appending import quarantine_delivery
from tillhouse.plans.incremental import append_delivery, is_delivered
from tillhouse.plans.loading import (
    ALREADY_STORED,
    LOADED,
    UNKNOWN_REFERENCE,
    sift_records,
)
from tillhouse.plans.star_schema import (
    KEY_MAP,
    PENDING_KEYED_ROWS,
    conform_to_schema,
    import_sources,
    store_table,
)
from tillhouse.schema import (
    DIM_PRODUCT,
    DIMENSIONS,
    FEEDS,
    PROMO_SALES_FEED,
    SALES_FACT,
    Feed,
    Table,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.delivery import (
    content_digest,
    delivered_feeds,
    read_delivery,
    records_of,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.warehouse import Warehouse

DEFAULT_SOURCE = "second"

_MAP_SCHEMA = "source_id bigint, new_key bigint, source string, table_name string, delivery string"
_MAP_PARTITIONS = ["table_name", "delivery"]
_DELIVERY_PROPERTY = "tillhouse.delivery"


def key_map(warehouse: Warehouse, table: Table | None = None) -> DataFrame:
    """Return the ``new_key`` assigned to each ``source`` and ``source_id``, optionally filtered to one table."""
    mappings = warehouse.read_or_empty(KEY_MAP, _MAP_SCHEMA)
    return mappings.filter(F.col("table_name") == table.name) if table else mappings


def _mark_rejected(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    status = F.col("status")
    return records.withColumn(
        "status", F.when((status == LOADED) & condition, reason).otherwise(status)
    )


def _assign_surrogate_keys(
    warehouse: Warehouse, source: str, table: Table, records: DataFrame
) -> DataFrame:
    """Return all records, rekeying the valid ones that no earlier run loaded with a surrogate ``new_key``."""
    mappings = key_map(warehouse, table)
    is_loaded = F.col("status") == LOADED
    source_mappings = mappings.filter(F.col("source") == source).select(
        "source_id", "new_key"
    )
    joined = join_dimension(
        records.withColumnRenamed(table.key, "source_id"), source_mappings, "source_id"
    )
    classified = materialize(
        _mark_rejected(joined, F.isnotnull("new_key"), ALREADY_STORED)
        .withColumn("line_text", F.when(~is_loaded, F.col("line_text")))
        .drop("new_key")
    )
    used_keys = mappings.select("new_key").union(
        warehouse.read(table.name).select(table.key)
    )
    new_rows = add_surrogate_keys(
        classified.filter(is_loaded),
        "new_key",
        ["source_id"],
        next_key(used_keys, "new_key"),
    )
    return union_by_name(
        [
            new_rows.withColumn(table.key, F.col("new_key")),
            classified.filter(~is_loaded),
        ]
    )


def _remap_foreign_keys(
    warehouse: Warehouse,
    source: str,
    sales: DataFrame,
    new_rows: Mapping[Table, DataFrame],
) -> DataFrame:
    """Remap foreign keys to surrogate keys, rejecting sales whose parent is neither stored nor in ``new_rows``."""
    for parent in SALES_FACT.parents:
        parent_keys = warehouse.read(parent.name).select(
            F.col(parent.key).alias("new_key")
        )
        mappings = (
            key_map(warehouse, parent)
            .filter(F.col("source") == source)
            .join(parent_keys, "new_key", "left_semi")
        )
        if parent in new_rows:
            mappings = union_by_name(
                [mappings, new_rows[parent].filter(F.col("status") == LOADED)]
            )
        key_lookup = materialize(
            mappings.select(F.col("source_id").alias(parent.key), "new_key")
        )
        sales = _mark_rejected(
            join_dimension(sales, key_lookup, parent.key),
            F.isnull("new_key"),
            UNKNOWN_REFERENCE,
        )
        sales = sales.drop(parent.key).withColumnRenamed("new_key", parent.key)
    return sales


def _apply_pending_run(warehouse: Warehouse) -> None:
    """Apply the pending run, if any, to the dimension and fact tables. Each step is idempotent."""
    if not warehouse.exists(PENDING_KEYED_ROWS):
        return
    pending = warehouse.read(PENDING_KEYED_ROWS)
    delivery = warehouse.properties(PENDING_KEYED_ROWS)[_DELIVERY_PROPERTY]
    accepted = pending.filter(F.col("status") == LOADED)

    def get_new_rows(table: Table) -> DataFrame:
        return conform_to_schema(
            accepted.filter(F.col("table_name") == table.name), table
        )

    def upsert_dimension(dimension: Table) -> None:
        if not (new_rows := get_new_rows(dimension)).isEmpty():
            unchanged = warehouse.read(dimension.name).join(
                new_rows, dimension.key, "left_anti"
            )
            store_table(warehouse, dimension, unchanged.unionByName(new_rows))

    mappings = accepted.select(
        "source_id",
        "new_key",
        "source",
        "table_name",
        F.lit(delivery).alias("delivery"),
    )
    warehouse.replace_partitions(KEY_MAP, mappings, _MAP_PARTITIONS)
    quarantine_delivery(warehouse, delivery, pending)
    map_concurrently(warehouse.spark, upsert_dimension, DIMENSIONS)
    append_delivery(
        warehouse, delivery, get_new_rows(SALES_FACT), warehouse.read(DIM_PRODUCT.name)
    )
    warehouse.drop(PENDING_KEYED_ROWS)


def load_with_new_keys(
    warehouse: Warehouse,
    lines: DataFrame,
    source: str = DEFAULT_SOURCE,
    feeds: Sequence[Feed] = FEEDS,
    loaded_at: datetime | None = None,
) -> None:
    """Load valid ``source`` records with surrogate keys, remapping the sales' foreign keys and adding profit.

    New rows get consecutive keys in source id order, starting one above the highest key in the table
    or its key map. The lines require a ``line_id`` and are validated together, as in a full load;
    ``feeds`` selects which of them this run loads, so a large source can be loaded in stages.
    A sale may reference rows from earlier runs. Rejected records, including ids already loaded from
    this source, go to ``delivery_quarantine``. Reloading the same records is a no-op.
    """
    _apply_pending_run(warehouse)
    delivery = f"{source}-{records_of(lines, feeds).agg(content_digest()).first()[0]}"
    if is_delivered(warehouse, delivery):
        return

    def validate_records(table: Table) -> DataFrame:
        return sift_records(lines, table, loaded_at).filter(
            F.col("feed").isin([feed.name for feed in feeds])
        )

    def rekey_dimension(table: Table) -> DataFrame:
        return _assign_surrogate_keys(warehouse, source, table, validate_records(table))

    target_tables = {feed.table for feed in feeds}
    keyed = map_concurrently(
        warehouse.spark,
        rekey_dimension,
        [table for table in DIMENSIONS if table in target_tables],
    )
    if SALES_FACT in target_tables:
        sales = _remap_foreign_keys(
            warehouse, source, line_total(validate_records(SALES_FACT)), keyed
        )
        keyed[SALES_FACT] = _assign_surrogate_keys(warehouse, source, SALES_FACT, sales)
    pending = union_by_name(keyed.values()).withColumn("source", F.lit(source))
    properties = {_DELIVERY_PROPERTY: delivery}
    warehouse.publish(
        warehouse.stage(
            PENDING_KEYED_ROWS, pending, ["table_name"], properties=properties
        )
    )
    _apply_pending_run(warehouse)


def load_folder_with_new_keys(
    warehouse: Warehouse, csv_dir: str, source: str = DEFAULT_SOURCE
) -> None:
    """Run :func:`load_with_new_keys` on a directory of CSV files for any subset of the feeds."""
    feeds = delivered_feeds(warehouse.spark, csv_dir)
    load_with_new_keys(
        warehouse,
        read_delivery(warehouse.spark, csv_dir, feeds, numbered=True),
        source,
        feeds,
    )


def run_load_with_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived delivery into a populated warehouse, promo sales last, and return each new row's keys."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_sources(source, warehouse, LOADED_AT)
    for feeds in (
        [feed for feed in FEEDS if feed != PROMO_SALES_FEED],
        [PROMO_SALES_FEED],
    ):
        load_with_new_keys(
            warehouse, source.csv_lines, feeds=feeds, loaded_at=LOADED_AT
        )

    foreign_keys = [parent.key for parent in SALES_FACT.parents]
    sales = warehouse.read(SALES_FACT.name).filter(
        F.col("delivery").startswith(DEFAULT_SOURCE)
    )
    sales = sales.withColumns(
        {"table_name": F.lit(SALES_FACT.name), "new_key": F.col(SALES_FACT.key)}
    )
    new_rows = key_map(warehouse).join(sales, ["table_name", "new_key"], "left")
    return new_rows.select("table_name", "source_id", "new_key", *foreign_keys)
