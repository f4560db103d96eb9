"""SCD Type 2 customer history, maintained alongside the current-state customer dimension.

Late-arriving updates cannot be applied from the versions alone: an update that was a no-op on arrival
may start a version once an older update is inserted before it. The ``customer_states`` table therefore
retains the state from each update, and each run rebuilds the affected customers' versions from it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LOADED_AT
from tillhouse.operators.groups import latest_per_key
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ordering import with_row_number, with_previous_row
from tillhouse.plans.star_schema import store_table
from tillhouse.schema import DIM_CUSTOMER, LOAD_TIME
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SourceTables
from tillhouse.sources.tranches import split_into_batches
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "customer_history"
CUSTOMER_STATES = "customer_states"

_KEY = DIM_CUSTOMER.key
_TRACKED_COLUMNS = [
    column for column in DIM_CUSTOMER.columns if column not in (_KEY, LOAD_TIME.name)
]


def _lag_within_customer(column: str) -> Column:
    return F.when(F.col("previous")[_KEY] == F.col(_KEY), F.col("previous")[column])


def _to_scd2_rows(states: DataFrame, version: Column, valid_to: Column) -> DataFrame:
    return states.select(
        *(_KEY, version.cast("int").alias("version"), "record.*"),
        *(
            F.col("changed_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        ),
    )


def build_customer_versions(states: DataFrame) -> DataFrame:
    """Return one SCD2 row per contiguous period in which a customer exists with the same ``record``.

    ``states`` has one row per customer and ``changed_at``, which is null for the initial record. A null
    record marks a deletion. Uses range sorts instead of window functions, so a customer may span many tasks.
    """
    ascending = [F.asc(_KEY), F.asc_nulls_first("changed_at")]
    descending = [F.asc(_KEY), F.desc_nulls_last("changed_at")]
    lagged = with_previous_row(
        states.select(_KEY, "changed_at", "record"), ascending, [_KEY, "record"]
    )
    changes = lagged.filter(
        ~F.col("record").eqNullSafe(_lag_within_customer("record"))
    ).drop("previous")
    periods = (
        with_previous_row(changes, descending, [_KEY, "changed_at"])
        .select(*changes.columns, _lag_within_customer("changed_at").alias("valid_to"))
        .filter(F.col("record").isNotNull())
    )
    numbered = with_row_number(periods, ascending)
    first_positions = materialize(
        numbered.groupBy(_KEY).agg(F.min("position").alias("first_position"))
    )
    version = F.col("position") - F.col("first_position") + 1
    return _to_scd2_rows(
        join_dimension(numbered, first_positions, _KEY), version, F.col("valid_to")
    )


def _initialise_history(warehouse: Warehouse) -> None:
    null_ts = F.lit(None).cast("timestamp_ntz")
    initial = warehouse.read(DIM_CUSTOMER.name).select(
        _KEY, F.struct(*_TRACKED_COLUMNS).alias("record")
    )
    initial = initial.withColumns(
        {"changed_at": null_ts, "update_id": F.lit(None).cast("bigint")}
    )
    warehouse.replace(
        CUSTOMER_HISTORY,
        _to_scd2_rows(warehouse.replace(CUSTOMER_STATES, initial), F.lit(1), null_ts),
    )


def update_customer_history(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge a feed of customer updates into ``customer_history`` and return the table.

    The first run seeds the initial versions from ``dim_customer``, so it must precede the first upsert.
    Updates with the same customer and timestamp are deduplicated by highest id. A no-op update creates no
    version, and a deletion leaves a gap. Updates may be duplicated, late or split across runs.
    After a failure, rerun with the same feed.
    """
    if not warehouse.exists(CUSTOMER_HISTORY):
        _initialise_history(warehouse)
    record = F.when(~F.col("is_deleted"), F.struct(*_TRACKED_COLUMNS)).alias("record")
    affected_keys = materialize(updates.select(_KEY).distinct())
    existing = warehouse.read(CUSTOMER_STATES)
    incoming = updates.select(_KEY, record, "changed_at", "update_id")
    combined = incoming.unionByName(
        join_dimension(existing, affected_keys, _KEY, "left_semi")
    )
    states = materialize(latest_per_key(combined, [_KEY, "changed_at"], ["update_id"]))
    for table, rebuilt in (
        (CUSTOMER_STATES, states),
        (CUSTOMER_HISTORY, build_customer_versions(states)),
    ):
        warehouse.replace(
            table,
            join_dimension(
                warehouse.read(table), affected_keys, _KEY, "left_anti"
            ).unionByName(rebuilt),
        )
    return warehouse.read(CUSTOMER_HISTORY)


def run_customer_history(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load the customers into a new warehouse, apply their updates in arrival order, and return all versions."""
    source = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_table(warehouse, DIM_CUSTOMER, source.customers, LOADED_AT)
    for updates in split_into_batches(
        source.customer_updates, "update_id", num_batches
    ):
        update_customer_history(warehouse, updates)
    return warehouse.read(CUSTOMER_HISTORY)
