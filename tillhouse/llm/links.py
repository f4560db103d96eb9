"""Shared helpers for similarity joins: content deduplication, bounded-size tiling and connected components.

Joins never emit matching pairs. Instead, each tile reports *link stats*: each node's link count (``links``)
and component ``root`` within that tile. This preserves both link counts and connectivity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize

# A group either joins LEFT members with RIGHT members, or is a self-join with every member marked BOTH.
LEFT, BOTH, RIGHT = -1, 0, 1

LINK_STATS_SCHEMA = "node long, links long, root long"

_EDGES_PER_TASK = 500_000


def distinct_nodes(
    df: DataFrame, id_column: str, content_columns: list[str]
) -> DataFrame:
    """Materialize one row per non-null ``digest``, with a ``node`` id, row count (``copies``), ``first_id`` and content."""
    return materialize(
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(id_column).alias("first_id"),
            *[F.first(column).alias(column) for column in content_columns],
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each group into ``left_blocks`` by ``right_blocks`` tiles, so every pair occurs in exactly one tile.

    Members need a ``node`` and a ``side``. Each is replicated to its tiles, keyed by ``left_block`` and ``right_block``.
    """
    side = F.col("side")
    own_block = F.col("own_block")
    other_block = F.col("other_block")
    n_own_blocks = F.when(side == RIGHT, F.col("right_blocks")).otherwise(
        F.col("left_blocks")
    )
    n_other_blocks = F.when(side == RIGHT, F.col("left_blocks")).otherwise(
        F.col("right_blocks")
    )
    return (
        members.withColumn("own_block", F.pmod(F.xxhash64("node"), n_own_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_other_blocks - 1)))
        .withColumn(
            "side",
            F.when(
                side == BOTH, F.signum(own_block - other_block).cast("int")
            ).otherwise(side),
        )
        .withColumn(
            "left_block", F.when(side == RIGHT, other_block).otherwise(own_block)
        )
        .withColumn(
            "right_block", F.when(side == RIGHT, own_block).otherwise(other_block)
        )
    )


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest index in its connected component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def summarise_links(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> Columns:
    """Compute a tile's link stats from edges between members ``src[i]`` and ``dst[i]``, counting every copy of a neighbour."""
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    linked = np.flatnonzero(link_counts)
    return (
        nodes[linked],
        link_counts[linked].astype(np.int64),
        nodes[label_components(len(nodes), src, dst)[linked]],
    )


def _to_star_edges(edges: list[pa.RecordBatch]) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate(pa.concat_batches(edges).columns), return_inverse=True
    )
    return nodes, nodes[label_components(len(nodes), *np.split(endpoints, 2))]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract bounded-size chunks of edges into star graphs, preserving connectivity."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_TASK:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def find_components(materialized_edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on a two-column edge list. Contracting each partition first saves most iterations."""
    n_partitions = materialized_edges.count() // _EDGES_PER_TASK + 1
    star_edges = map_batches(
        materialized_edges.coalesce(n_partitions),
        _contract_edges,
        "leaf long, centre long",
    )
    return connected_components(star_edges, "leaf", "centre")


def with_components(
    df: DataFrame, id_column: str, nodes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the smallest id in the component), joining rows to nodes on ``digest``.

    Exact duplicates are linked to each other. A row with no matching node has no links and is its own component.
    """
    link_stats = materialize(link_stats)
    linked_nodes = materialize(
        nodes.join(
            link_stats.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(find_components(link_stats.select("node", "root")), "node", "left")
        .select(
            "digest",
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .filter(F.col("n_links") > 0)
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_dimension(linked_nodes, component_ids, "component").select(
        "digest", "n_links", "component_id"
    )
    return join_dimension(df, component_lookup, "digest").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", id_column),
        }
    )
