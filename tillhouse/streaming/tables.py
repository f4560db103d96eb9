"""Idempotent streaming sinks: each micro-batch writes its own partitions, which a retry overwrites."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.groups import latest_per_key
from tillhouse.plans.compaction import (
    LayoutTransform,
    format_batch_delivery_name,
    merge_earlier_batches,
)
from tillhouse.sources.warehouse import Warehouse


def _get_query_id(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_batch_name(spark: SparkSession, batch_id: int) -> str:
    """Return a name for the running query's micro-batch that is stable across retries and unique across queries."""
    return format_batch_delivery_name(_get_query_id(spark), batch_id)


def store_batch(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    batch_id: int,
    parent_partition_cols: Sequence[str] = (),
    layout_transform: LayoutTransform | None = None,
) -> None:
    """Write a micro-batch, partitioned by ``parent_partition_cols`` and then by batch name (``delivery``).

    Files from earlier batches are untouched except for periodic compaction, which applies ``layout_transform``.
    """
    partition_by = [*parent_partition_cols, "delivery"]
    batch_name = get_batch_name(warehouse.spark, batch_id)
    merge_earlier_batches(
        warehouse,
        table,
        partition_by,
        _get_query_id(warehouse.spark),
        batch_id,
        layout_transform,
    )
    warehouse.replace_partitions(
        table, df.withColumn("delivery", F.lit(batch_name)), partition_by
    )


@dataclass(frozen=True)
class ChangeTable:
    """A merge-on-read table with one current row per key, to which a stream writes only changed rows.

    The row with the highest ``batch_id`` for a key is current. Compaction drops the older versions.
    The partition columns ``by`` must be a subset of ``keys``.
    """

    name: str
    keys: tuple[str, ...]
    by: tuple[str, ...] = ()

    def upsert(
        self, warehouse: Warehouse, updates_df: DataFrame, batch_id: int
    ) -> None:
        """Upsert a micro-batch's changes. A new stream starts with empty state, so batch 0 recreates the table."""
        if batch_id == 0:
            warehouse.drop(self.name)
        sorted_df = self._in_key_order(
            updates_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        store_batch(warehouse, self.name, sorted_df, batch_id, self.by, self._condensed)

    def current(self, changelog_df: DataFrame) -> DataFrame:
        """Return the latest row per key from the table's stored changes, which may be pre-filtered by key."""
        return self._latest(changelog_df.drop("delivery")).drop("batch_id")

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.current(warehouse.read(self.name))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, ["batch_id"])

    def _condensed(self, df: DataFrame) -> DataFrame:
        return self._in_key_order(self._latest(df))

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.by).sortWithinPartitions(*self.keys)
