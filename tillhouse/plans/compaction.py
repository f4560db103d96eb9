"""Compaction to bound the partition count, which grows with every delivery and streaming micro-batch.

Only completed deliveries are merged: those in the delivery log, and a stream's batches before its
latest. The others may be retried, and a retry must still overwrite them. Each merge is atomic.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.star_schema import COMPACTED, DELIVERY_LOG, FACT_PARTITIONS
from tillhouse.schema import SALES_FACT
from tillhouse.sources.warehouse import Partition, Warehouse, filter_by_partitions

BATCHES_PER_MERGE = 16
TARGET_FILE_BYTES = 128 * 2**20

# Transforms merged rows into their table's storage layout and sort order.
LayoutTransform = Callable[[DataFrame], DataFrame]


def format_batch_delivery_name(stream: str, batch_id: int) -> str:
    """Return the delivery name for a stream's micro-batch."""
    return f"stream-{stream}-{batch_id}"


def _parse_stream_batches(
    partitions: Collection[Partition],
) -> dict[Partition, tuple[str, int]]:
    matches = {
        partition: re.fullmatch(r"stream-(.+)-(\d+)", partition[-1])
        for partition in partitions
    }
    return {
        partition: (match[1], int(match[2]))
        for partition, match in matches.items()
        if match
    }


def _merge_partitions(
    warehouse: Warehouse,
    table: str,
    partition_by: Sequence[str],
    partitions: Collection[Partition],
    delivery: str,
    apply_layout: LayoutTransform | None = None,
) -> None:
    df = filter_by_partitions(
        warehouse.read(table), partition_by, partitions
    ).withColumn("delivery", F.lit(delivery))
    df = apply_layout(df) if apply_layout else df.hint("rebalance", *partition_by)
    warehouse.exchange_partitions(table, df, partition_by, partitions)


def merge_earlier_batches(
    warehouse: Warehouse,
    table: str,
    partition_by: Sequence[str],
    stream: str,
    batch_id: int,
    apply_layout: LayoutTransform | None,
) -> None:
    """Run tiered compaction: merge the previous 16 batches before every 16th, 256 before every 256th, and so on.

    Both the stream's delivery count and the number of rewrites per row grow logarithmically with
    the number of batches. ``partition_by`` must end with ``delivery``.
    """
    span = 1
    while batch_id and batch_id % (span * BATCHES_PER_MERGE) == 0:
        span *= BATCHES_PER_MERGE
    if span > 1:
        batches = _parse_stream_batches(warehouse.partitions(table))
        batch_range = range(batch_id - span, batch_id)
        partitions_to_merge = [
            partition
            for partition, (name, number) in batches.items()
            if name == stream and number in batch_range
        ]
        target_delivery = format_batch_delivery_name(stream, batch_range.start)
        if any(partition[-1] != target_delivery for partition in partitions_to_merge):
            _merge_partitions(
                warehouse,
                table,
                partition_by,
                partitions_to_merge,
                target_delivery,
                apply_layout,
            )


def _group_finished_partitions_by_month(
    warehouse: Warehouse, partitions: Collection[Partition]
) -> dict[str | None, list[Partition]]:
    finished_deliveries = {
        COMPACTED,
        *(name for (name,) in warehouse.partitions(DELIVERY_LOG)),
    }
    batches = _parse_stream_batches(partitions)
    latest_batch_ids = dict(sorted(batches.values()))
    finished_partitions = {
        partition for partition in partitions if partition[-1] in finished_deliveries
    }
    finished_partitions |= {
        partition
        for partition, (stream, batch_id) in batches.items()
        if batch_id < latest_batch_ids[stream]
    }
    by_month = defaultdict(list)
    for partition in finished_partitions:
        by_month[partition[0]].append(partition)
    return by_month


def _repartition_for_write(
    sales: DataFrame, files: Mapping[str | None, int]
) -> DataFrame:
    """Repartition each month's sales evenly into its target number of ``files``, sorted by date and id."""

    def lookup_by_month(values: Sequence[int]) -> Column:
        months = F.lit([month or "" for month in files])
        return F.map_from_arrays(months, F.lit(values))[
            F.coalesce(F.col("sale_month").cast("string"), F.lit(""))
        ]

    file_counts = list(files.values())
    *partition_offsets, num_partitions = accumulate(file_counts, initial=0)
    # Hashing the input partition id spreads out rows that share an id and is stable across task retries.
    partition_id = lookup_by_month(partition_offsets) + F.pmod(
        F.hash(SALES_FACT.key, F.spark_partition_id()), lookup_by_month(file_counts)
    )
    repartitioned = (
        sales.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )
    return repartitioned.sortWithinPartitions(
        *FACT_PARTITIONS, "sale_date", SALES_FACT.key
    )


def compact_fact(
    warehouse: Warehouse, min_deliveries: int = 2, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each month's completed deliveries into the ``compacted`` delivery, in files of about ``target_bytes``.

    A month is compacted if it has at least ``min_deliveries`` of them, or several files that average under
    half the target size. Other months, the full load and the corrections are untouched. The data and the
    delivery log are unchanged, so a resubmitted delivery is still skipped. Replaced files are deleted
    if this run wrote them, and otherwise left for the retention job.
    """
    partition_sizes = warehouse.partition_sizes(SALES_FACT.name, FACT_PARTITIONS)
    partitions_to_merge = []
    target_file_counts = {}
    for month, partitions in _group_finished_partitions_by_month(
        warehouse, partition_sizes
    ).items():
        num_files, total_bytes = map(
            sum,
            zip(*(partition_sizes[partition] for partition in partitions), strict=True),
        )
        has_small_files = num_files > 1 and total_bytes < num_files * target_bytes / 2
        if has_small_files or (
            len(partitions) >= min_deliveries and partitions != [(month, COMPACTED)]
        ):
            partitions_to_merge += partitions
            target_file_counts[month] = math.ceil(total_bytes / target_bytes)
    if partitions_to_merge:
        _merge_partitions(
            warehouse,
            SALES_FACT.name,
            FACT_PARTITIONS,
            partitions_to_merge,
            COMPACTED,
            partial(_repartition_for_write, files=target_file_counts),
        )
        warehouse.free_partitions(SALES_FACT.name, FACT_PARTITIONS, partitions_to_merge)


def describe_fact_layout(warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of the fact table's layout: ``deliveries``, ``files`` and ``bytes`` per ``sale_month``."""
    partition_sizes = warehouse.partition_sizes(SALES_FACT.name, FACT_PARTITIONS)
    rows = [(month, *size) for (month, _), size in partition_sizes.items()]
    return (
        warehouse.spark.createDataFrame(
            rows, "month string, files bigint, bytes bigint"
        )
        .groupBy(F.col("month").cast("date").alias("sale_month"))
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
    )


def compact_fact_table(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES, min_deliveries: int = 2
) -> DataFrame:
    """Run :func:`compact_fact` and return each month's original ``deliveries`` count and file counts before and after."""
    before = describe_fact_layout(warehouse).select(
        "sale_month", "deliveries", F.col("files").alias("files_before")
    )
    compact_fact(warehouse, min_deliveries, target_bytes)
    after = describe_fact_layout(warehouse).select(
        F.col("sale_month").alias("month"), F.col("files").alias("files_after")
    )
    return before.join(after, F.col("sale_month").eqNullSafe(F.col("month"))).drop(
        "month"
    )
